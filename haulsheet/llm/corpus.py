"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from haulsheet.operators.skew import flag_bloom_matches, bloom_prefilter

# Letters, marks and digits. The most common characters come first, as they are cheapest to match.
WORD_CHARACTER = r"[a-z\p{L}\p{M}\p{N}]"

# Matches text containing only Latin-1 words, spaces, commas and periods. Java uses a lookup table
# for individually listed characters, which is several times faster than ranges or categories.
_LATIN_1 = "".join(filter(str.isalnum, map(chr, range(256))))
_SIMPLE_PROSE = rf"\A(?>[ ,.{_LATIN_1}]*)\z"


def split_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words.

    Simple prose takes a fast path that splits on spaces, producing the same tokens at a much lower
    cost than one regex match per word.
    """
    lowered, space = lower(text), lit(" ")
    normalized = replace(replace(lowered, lit(","), space), lit("."), space)
    split_tokens = array_remove(split(normalized, " "), "")
    regex_tokens = regexp_extract_all(lowered, lit(f"{WORD_CHARACTER}+"), 0)
    return when(text.rlike(_SIMPLE_PROSE), split_tokens).otherwise(regex_tokens)


def row_key(df: DataFrame, id_column: str = "doc_id") -> Column:
    """Build a composite ``struct<id, digest>`` key from the row's ID and text hash."""
    return struct(
        df[id_column].cast("long").alias("id"), xxhash64(df["text"]).alias("digest")
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return distinct ``doc_id, text`` rows, shuffling text only for possibly duplicated IDs."""
    texts = documents.select("doc_id", "text")
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return texts
    unique_docs = (
        flag_bloom_matches(texts, duplicate_ids, ["doc_id"], "suspect")
        .filter("NOT suspect")
        .drop("suspect")
    )
    return unique_docs.union(
        bloom_prefilter(texts, duplicate_ids, ["doc_id"]).distinct()
    )


def join_on_row_key(documents: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow lookup table whose ``row`` column holds the row key.

    The lookup table is the build side of a shuffle hash join, which avoids sorting document text.
    """
    lookup = lookup.hint("shuffle_hash")
    return documents.join(lookup, row_key(documents) == lookup["row"], how)
