"""Joins, rankings and running totals that handle skew, such as one key with a third of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from haulsheet.sources.workspace import materialize

BROADCAST_ROWS = 100_000
CROWD_BUCKETS = 4096

# Number of 64-bit words in a Bloom filter. The lowest three 6-bit groups of a hash each select
# a bit, and the higher bits select the word.
BLOOM_WORDS = 1 << 19
BLOOM_BIT_SHIFTS = (0, 6, 12)
BLOOM_WORD_SHIFT = 18


def has_few_splits(df: DataFrame) -> bool:
    """Return whether ``df`` has so few partitions that at least half of the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    A large table already has enough partitions and is returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, key) if has_few_splits(df) else df


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROWS, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``max_rows`` rows.

    If ``df`` collects another table's rows into arrays, pass that table as ``size_proxy`` to count.
    """
    rows = df if size_proxy is None else size_proxy
    return broadcast(df) if rows.select().offset(max_rows).isEmpty() else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so neither side is broadcast.

    Spark estimates sizes from compressed files and column counts, and a checkpoint inherits that
    estimate. Exploded rows and arrays can be hundreds of times larger and exhaust driver memory.
    """
    return df.hint("merge")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A table just grouped by the same keys does not, unless the join keys differ from the grouping
    keys. Null-safe equality makes them differ. It also matches null to null, so if that is not
    wanted, the lookup table must not contain null keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _bloom_cell(key_hash: Column) -> tuple[Column, Column]:
    bits = lit(0)
    for shift in BLOOM_BIT_SHIFTS:
        position = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return shiftright(key_hash, BLOOM_WORD_SHIFT).bitwiseAND(BLOOM_WORDS - 1), bits


def bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of 64-bit hashes as at most ``BLOOM_WORDS`` rows of ``_word, _bits``."""
    word, bits = _bloom_cell(key_hash)
    return df.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))


def _join_bloom(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word, bits = _bloom_cell(key_hash)
    may_match = (word == F.col("_word")) & (bits.bitwiseAND(bitwise_not("_bits")) == 0)
    return rows.join(broadcast(bloom_filter(lookup, key_hash)), may_match, how)


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys may be in ``lookup``.

    Wide rows are filtered at the scan, before an exact join shuffles them. Only a fixed-size Bloom
    filter is broadcast, so the false positive rate grows with the size of the lookup table.
    """
    return _join_bloom(rows, lookup, keys, "semi")


def flag_bloom_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that ``bloom_prefilter`` would keep."""
    flagged = _join_bloom(rows, lookup, keys, "left").withColumn(
        flag_col, isnotnull("_word")
    )
    return flagged.drop("_word", "_bits")


def may_be_hot_key(rows: DataFrame, keys: Sequence[str], max_rows: int) -> Column:
    """Build a predicate that matches every hot key and every key with over ``max_rows`` rows.

    Rows are counted in a fixed number of hash buckets, and a bucket over twice the average size is
    hot. Rare keys that hash to such a bucket are false positives.
    """
    bucket = pmod(xxhash64(*keys), lit(CROWD_BUCKETS))
    sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = min(max_rows, 2 * sum(sizes.values()) / CROWD_BUCKETS)
    return bucket.isin(
        [bucket_id for bucket_id, size in sizes.items() if size > threshold]
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most
    ``count`` rows for a hot key.
    """
    ranked = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"`{rank}` <= {count}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Unlike ``min_by`` on a struct, this allows column pruning."""
    return top_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add a per-key running sum for each ``{name: column}`` in ``totals``.

    ``chunk`` must be non-decreasing in ``order_by`` and split every key into chunks that fit in a
    task. Sums are computed within each chunk and offset by the totals of preceding chunks, so no
    task sorts an entire key. ``final_<name>`` is the sum over all rows for the key. Keys must not
    be null.
    """
    chunked = materialize(rows.withColumn("_chunk", chunk))
    key_window = Window.partitionBy(*keys)
    preceding = key_window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    chunk_offsets = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(F.sum(col).alias(name) for name, col in totals.items()))
        .withColumns({f"final_{name}": F.sum(name).over(key_window) for name in totals})
        .withColumns(
            {name: coalesce(F.sum(name).over(preceding), lit(0)) for name in totals}
        )
    )
    # Compute the window sums before the join so that both share a single sort.
    local_sums = {
        f"_within_{name}": F.sum(col).over(running_window)
        for name, col in totals.items()
    }
    return (
        chunked.withColumns(local_sums)
        .join(hint_shuffle_join(chunk_offsets), [*keys, "_chunk"])
        .withColumns({name: F.col(name) + F.col(f"_within_{name}") for name in totals})
        .drop("_chunk", *local_sums)
    )
