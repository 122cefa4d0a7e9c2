"""Helpers for operators that process text in Python, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

SLICE_BYTES = 1 << 20
SHINGLE_SEED = 42

_ASCII_SEPARATOR_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SEPARATORS = regex.compile(r"[^\x00-\x7f](?<![\p{L}\p{M}\p{N}])")


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MiB to bound memory usage during processing."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def text_bytes(text: Column) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(text.cast("binary"), lit(b""))


def map_text_bytes(
    func_factory: Callable[[], Callable[[bytes], object]],
    text: Column,
    return_type: str,
) -> Column:
    """Apply a function to the bytes of each text using an Arrow UDF.

    Each task calls ``func_factory`` once to create the function.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(value.as_py()) for value in texts], arrow_type)

    return arrow_udf(apply, spark_type)(text_bytes(text))


def normalize_words(text: bytes) -> bytes:
    """Lowercase the text and replace each non-alphanumeric character with a space."""
    if text.isascii():
        return text.lower().translate(_ASCII_SEPARATOR_TABLE)
    lowered = text.decode(errors="replace").lower()
    return (
        _NON_ASCII_SEPARATORS.sub(" ", lowered)
        .encode()
        .translate(_ASCII_SEPARATOR_TABLE)
    )


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of ``width`` words.

    A non-empty input with fewer than ``width`` words produces a single shingle.
    """
    shingles = zip(*(words[start:] for start in range(min(width, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), np.uint64
    )
