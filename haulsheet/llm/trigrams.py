"""Build an inverted trigram index and search it with Boolean queries derived from regexes.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012. A trigram is three UTF-8
bytes, with ASCII letters lower-cased, packed into one integer.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial, reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline_outer,
    lit,
    map_from_entries,
    struct,
    xxhash64,
)
from xxhash import xxh128_digest

from haulsheet.llm.batches import slice_batches, text_bytes

# A trigram, an (operator, operands) tuple, or None for a match-all query.
Query = int | tuple[str, tuple] | None

# A subpattern that expands to more exact strings than this is treated as a wildcard.
MAX_EXACT_STRINGS = 16

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


def _combine(operator: str, queries: Iterable[Query]) -> Query:
    operands = tuple(dict.fromkeys(queries))
    if None in operands:
        operands = (
            () if operator == "or" else tuple(q for q in operands if q is not None)
        )
    return (operator, operands) if len(operands) > 1 else next(iter(operands), None)


def _any_literal_query(literals: set[bytes]) -> Query:
    return _combine(
        "or",
        (
            _combine(
                "and", (int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
            )
            for text in sorted(literals)
        ),
    )


def _analyse_item(opcode: object, value: object) -> tuple[set[bytes] | None, Query]:
    """Return a regex item's exact match set (None if unknown) and a query its matches satisfy."""
    if opcode is syntax.LITERAL:
        return {chr(value).encode(errors="surrogatepass").lower()}, None
    if opcode in _ZERO_WIDTH:
        return {b""}, None
    if opcode in (syntax.IN, syntax.BRANCH):
        alternatives = (
            [[member] for member in value] if opcode is syntax.IN else value[1]
        )
        literals, queries = zip(*map(_analyse, alternatives))
        return None if None in literals else set().union(*literals), _combine(
            "or", queries
        )
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyse(value[3])
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = value
        literals, query = _analyse(body)
        if (min_repeats, max_repeats) == (0, 1) and literals:
            return literals | {b""}, None
        return None, query if min_repeats else None
    return None, None


def _analyse(items: Iterable[tuple]) -> tuple[set[bytes] | None, Query]:
    """Analyse a sequence of items, concatenating adjacent match sets up to the size limit."""
    prefixes, required, is_exact = {b""}, [], True
    for item in items:
        literals, query = _analyse_item(*item)
        if literals and len(prefixes) * len(literals) <= MAX_EXACT_STRINGS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
        else:
            required += [_any_literal_query(prefixes), query]
            prefixes, is_exact = {b""}, False
    return prefixes if is_exact else None, _combine(
        "and", [*required, _any_literal_query(prefixes)]
    )


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that matches ``pattern`` under ``re.ASCII``."""
    return _analyse(syntax.parse(pattern, re.ASCII))[1]


def trigrams_of(query: Query) -> set[int]:
    """Return the trigrams referenced by a query."""
    if isinstance(query, tuple):
        return set().union(*map(trigrams_of, query[1]))
    return set() if query is None else {query}


def _index_segments(
    trigrams: list[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    is_indexed = np.zeros(1 << 24, bool)
    is_indexed[slice(None) if trigrams is None else trigrams] = True
    for segment in slice_batches(batches):
        texts, digests = segment["text"].to_pylist(), segment["digest"].to_numpy()
        data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(is_indexed[codes])
        doc_ends = np.cumsum([len(text) for text in texts])
        doc_idx = np.searchsorted(doc_ends, positions, "right")
        postings = np.unique(
            (codes[positions].astype(np.int64) << 32 | doc_idx)[
                positions + 2 < doc_ends[doc_idx]
            ]
        )
        unique_trigrams, starts = np.unique(postings >> 32, return_index=True)
        offsets = pa.array(np.append(starts, len(postings)), pa.int32())
        yield pa.record_batch(
            {
                "segment": pa.repeat(
                    xxh128_digest(digests.tobytes()), len(unique_trigrams)
                ),
                "trigram": pa.array(unique_trigrams, pa.int32()),
                "digests": pa.ListArray.from_arrays(
                    offsets, digests[postings & 0xFFFFFFFF]
                ),
            }
        )


def build_index(
    documents: DataFrame, trigrams: Collection[int] | None = None
) -> DataFrame:
    """Return ``segment, trigram, digests``: the ``xxhash64`` of the texts containing each trigram.

    Each megabyte of text is a segment with its own posting lists, which keeps them short even for
    the most frequent trigrams. Index all trigrams to persist the result for future rules, or only
    those that the current rules reference.
    """
    texts = documents.select(
        xxhash64("text").alias("digest"), text_bytes(col("text")).alias("text")
    )
    index_partition = partial(
        _index_segments, None if trigrams is None else sorted(trigrams)
    )
    return texts.mapInArrow(
        index_partition, "segment binary, trigram int, digests array<long>"
    )


def _query_to_sql(query: Query) -> str:
    if isinstance(query, int):
        return f"nvl(postings[{query}], array())"
    function = "array_intersect" if query[0] == "and" else "array_union"
    return reduce(
        lambda left, right: f"{function}({left}, {right})", map(_query_to_sql, query[1])
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return ``digest, names``: each matching text and the names of the queries it satisfies."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    segments = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(
            map_from_entries(collect_set(struct("trigram", "digests"))).alias(
                "postings"
            )
        )
    )
    match_structs: list[Column] = [
        struct(lit(name).alias("name"), expr(_query_to_sql(query)).alias("digests"))
        for name, query in queries.items()
    ]
    return (
        segments.select(
            array(*match_structs).cast("array<struct<name:string,digests:array<long>>>")
        )
        .toDF("answers")
        .select(inline_outer("answers"))
        .select("name", explode("digests").alias("digest"))
        .groupBy("digest")
        .agg(collect_set("name").alias("names"))
    )
