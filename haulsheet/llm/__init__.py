"""Operators that prepare a text corpus for training language models.

Input documents have an integer ``doc_id`` and a ``text`` column. Nothing else in the library
imports this package. These conventions apply unless an operator documents otherwise:

- Texts are never truncated. A null text is treated as empty.
- Rows are identified by the composite key of ID and text. Null and duplicate IDs are therefore
  allowed, and duplicate rows get identical results.
- Ties are broken by lowest ID (nulls first), then by lowest text hash.
- Empty input produces an empty result.
- Other columns are ignored, regardless of name. Operators that return documents pass them through,
  overwriting any that share a name with an output column.
"""
