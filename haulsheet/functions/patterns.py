"""Regex flags, helpers and pattern builders shared by all document extraction rules."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
)

# Case-insensitive for ASCII only; the dot matches newlines and \s matches any Unicode whitespace.
FLAGS = "(?isU-u)"

# Unicode letters, numbers and the underscore. U+20000 is already a letter, but is listed because
# Java lookbehinds only use whole code points if the pattern contains a character above U+FFFF.
WORD_CHARS = "\\p{L}\\p{N}_\U00020000"
WORD_START = f"(?<![{WORD_CHARS}])"
WORD_END = f"(?![{WORD_CHARS}])"

# Characters allowed between a label and its value.
SEPARATOR_CHAR = r"[:\s]"
SEPARATORS = f"{SEPARATOR_CHAR}*"

_NAMED_GROUP_START = re.compile(r"\(\?<(\w+)>")


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Return the given capture group of the first match, or ``''`` if there is no match."""
    return regexp_extract(text, FLAGS + pattern, group)


def all_matches(text: Column, pattern: str, group: int = 1) -> Column:
    """Return the given capture group of every non-overlapping match, from left to right."""
    return regexp_extract_all(text, lit(FLAGS + pattern), group)


def extract_named_groups(text: Column, pattern: str) -> Column:
    """Return the first match's named groups in a single pass, or an empty array if none matches.

    Carriage returns delimit the groups, so the text must be normalized and must not contain any.
    """
    group_names = _NAMED_GROUP_START.findall(pattern)
    replacement = "".join(f"\r${{{name}}}" for name in group_names) + "\r"
    return F.slice(
        split(regexp_replace(text, FLAGS + pattern, replacement), "\r"),
        2,
        len(group_names),
    )


def escape_regex(text: Column) -> Column:
    """Escape regex metacharacters so that labels read from a table match literally."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def terminator_lookahead(terminators: Iterable[str]) -> str:
    """Build a lookahead for any of the terminators or the end of the text."""
    return rf"(?={'|'.join(terminators)}|\z)"


def _scan_step_pattern(labels: Sequence[str]) -> str:
    """Build a pattern that consumes one character and skips to the next possible label start.

    Skipping only applies if every label starts with a literal word. The skip is greedy because Java
    matches greedy quantifiers in a tight loop, while lazy and possessive ones take several calls
    per character. Repeat this step in an atomic or possessive group to prevent backtracking.
    """
    if not all(re.fullmatch(r"[A-Za-z]{2}[^|]*", label) for label in labels):
        return "."
    first_chars = "".join(sorted({label[0].lower() for label in labels}))
    return f".[^{first_chars}]*"


def text_up_to(terminators: Sequence[str]) -> str:
    """Build a pattern that matches up to the first terminator or the end of the text.

    If all terminators start with a literal word, they are only tested where a first letter matches.
    """
    return f"(?:(?!{'|'.join(terminators)}){_scan_step_pattern(terminators)})*+"


class CharRunField(NamedTuple):
    """A labelled field whose character class can also match the next label."""

    name: str
    label: str
    skip: str
    chars: str


class LabelledField(NamedTuple):
    """A field whose ``value`` is a run of ``chars`` followed by a required suffix or terminator.

    The label also consists of ``chars``.
    """

    label: str
    chars: str
    value: str


def _to_non_capturing(pattern: str) -> str:
    return _NAMED_GROUP_START.sub("(?:", pattern)


def first_labelled(field: LabelledField) -> str:
    """Build a pattern that matches all text up to and including the first labelled value.

    A naive search would rescan a long character run from every label in it. If the run has no valid
    ending for its first label, it has none for the others either, so it is skipped. The exception
    is a trailing label whose value starts after the run.
    """
    label, chars, value = field
    last_label = f"{label}(?:(?={chars}){SEPARATOR_CHAR})*+{SEPARATOR_CHAR}"
    unmatched_run = f"{label}(?:(?!{last_label}){chars})*+"
    return f"(?>(?>{unmatched_run}|{_scan_step_pattern([label])})*?{label}{SEPARATORS}{value})"


PatternItem = str | CharRunField | LabelledField


def sequence_pattern(items: Sequence[PatternItem]) -> str:
    """Build a pattern that matches the items in order, with arbitrary text between them.

    Each item matches as early, and each character run as greedily, as the remaining items allow.
    Joining the items with lazy wildcards is equivalent, but causes catastrophic backtracking when a
    later item is missing, which takes minutes on one long document. Here every step is atomic. This
    is safe because items that cannot match after an earlier position cannot match after a later
    one, and a run only backtracks as far as a label of the next item.
    """

    def gap_pattern(label: str) -> str:
        return f"(?>{_scan_step_pattern([label])})*?"

    def earliest_match_pattern(item: PatternItem) -> str:
        if isinstance(item, CharRunField):
            return f"(?>{gap_pattern(item.label)}{item.label}{item.skip}?{item.chars})"
        return (
            first_labelled(item)
            if isinstance(item, LabelledField)
            else f"(?>{gap_pattern(item)}{item})"
        )

    def lookahead_pattern(item: PatternItem) -> str:
        if isinstance(item, CharRunField):
            return f"(?={item.label}{item.skip}?{item.chars})"
        if isinstance(item, str):
            return f"(?={_to_non_capturing(item)})"
        label, chars, value = item
        return f"(?!{label}{chars}*?{label}{chars})(?={label}{SEPARATORS}{_to_non_capturing(value)})"

    def item_pattern(item: PatternItem, remaining_items: Sequence[PatternItem]) -> str:
        if not isinstance(item, CharRunField):
            return earliest_match_pattern(item)
        value = f"{item.label}{item.skip}(?<{item.name}>{item.chars}+)"
        boundary = (
            f"(?:(?!{item.chars})|{lookahead_pattern(remaining_items[0])})"
            if remaining_items
            else ""
        )
        remainder = _to_non_capturing(
            "".join(map(earliest_match_pattern, remaining_items))
        )
        return f"(?>{gap_pattern(item.label)}{lookahead_pattern(item)})(?>{value}{boundary}(?={remainder}))"

    return r"\A" + "".join(
        item_pattern(item, items[i + 1 :]) for i, item in enumerate(items)
    )
