"""Generate word n-grams and count how many each line shares with the rest of the corpus.

Each line has ``codes`` (one hash per word), ``words`` (the word count), ``form`` (a 64-bit hash of
all its words) and ``place`` (an identifier that distinguishes it from its duplicates).
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from haulsheet.operators.skew import BROADCAST_ROWS
from haulsheet.sources.workspace import store, with_setting

TAG_BITS = 38
NGRAMS_PER_BIN = 1 << 17
RUNS_PER_TASK = 2_000_000
BINS_PER_TASK = 1 << 17
MIN_PASSES = 2
SAMPLE_STRIDE = 4096
MIN_SAMPLE_HITS = 4
NEIGHBOUR_SCAN_LIMIT = 8

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SORT_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def _padding(n: int) -> int:
    """Return the padding at each end of a line that gives it at least as many n-grams as words."""
    return min(n - 1, (n + 1) // 2)


def ngram_count(words: Column, n: int) -> Column:
    """Return how many n-grams ``word_ngrams`` produces for a line with the given word count."""
    return words + 2 * _padding(n) - n + 1


def word_ngrams(lines: DataFrame, n: int) -> DataFrame:
    """Explode ``codes`` into one row per n-gram, with its position ``at`` and its hash ``run``."""
    padding, position = _padding(n), col("at")
    word_hashes = (
        coalesce(get("codes", position + (i - padding)), lit(0)) for i in range(n)
    )
    positions = sequence(lit(0), ngram_count(size("codes"), n) - 1)
    exploded = lines.withColumn("at", explode(positions))
    return exploded.withColumn("run", xxhash64(*word_hashes)).drop("codes")


def form_tag() -> Column:
    """Return the low bits of ``form`` that are packed into one long with an n-gram hash."""
    return col("form").bitwiseAND((1 << TAG_BITS) - 1)


def _frequent_ngrams(lines: DataFrame, n: int) -> DataFrame:
    """Return ``run, hits`` for n-grams that are frequent in a sample and could skew the bins."""
    offset = pmod(xxhash64("place"), lit(SAMPLE_STRIDE))
    return (
        word_ngrams(lines.filter(offset < ngram_count(col("words"), n)), n)
        .filter(col("at") % SAMPLE_STRIDE == offset)
        .groupBy("run")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= MIN_SAMPLE_HITS)
        .orderBy(desc("hits"), "run")
        .limit(BROADCAST_ROWS)
    )


def _binned_entries(lines: DataFrame, n: int, num_bins: int) -> DataFrame:
    """Return ``bin, entry`` per n-gram. An entry packs the hash's low bits above the line's tag.

    Frequent n-grams are assumed shared, so their hash bits are zeroed and their bins are salted.
    """
    frequent = broadcast(store(_frequent_ngrams(lines, n)))
    ngrams = word_ngrams(lines, n).join(frequent, "run", "left")
    bin_key = f"if(hits IS NULL, shiftright(run, {64 - TAG_BITS}), xxhash64(place, at))"
    hash_bits = expr(f"if(hits IS NULL, shiftleft(run, {TAG_BITS}), 0)")
    return ngrams.select(
        expr(f"pmod({bin_key}, {num_bins}) AS bin"),
        hash_bits.bitwiseOR(form_tag()).alias("entry"),
    )


def _may_be_shared(direction: int) -> str:
    """Build a SQL predicate for whether the n-gram of ``entry`` may also occur under another tag.

    Scans the sorted ``entries`` in one direction, skipping equal entries from duplicate lines. If
    the scan limit is reached, the n-gram is conservatively treated as shared.
    """
    predicate = "true"
    for distance in range(NEIGHBOUR_SCAN_LIMIT, 0, -1):
        neighbour = f"get(entries, at + {direction * distance})"
        same_ngram = f"shiftright({neighbour} ^ entry, {TAG_BITS}) <=> 0"
        predicate = f"({same_ngram} AND ({neighbour} != entry OR {predicate}))"
    return predicate


def _count_shared(entries: DataFrame) -> DataFrame:
    is_frequent = f"shiftright(entry, {TAG_BITS}) = 0"
    return (
        entries.groupBy("bin")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .selectExpr("entries", "posexplode(entries) AS (at, entry)")
        .filter(f"{is_frequent} OR {_may_be_shared(-1)} OR {_may_be_shared(1)}")
        .groupBy(expr(f"entry & {(1 << TAG_BITS) - 1} AS tag"))
        .count()
    )


def shared_ngram_counts(lines: DataFrame, n: int) -> DataFrame:
    """Return ``tag, count`` rows that sum to an upper bound on the n-grams shared with other tags.

    N-grams are shuffled as one array of longs per bin, which is much cheaper than one row each.
    Bins are counted in multiple passes, so only a subset is on disk at a time. Each task holds its
    arrays in memory, so ``lines`` should be a materialized table that splits into small partitions;
    otherwise more passes are needed.
    """
    spark = lines.sparkSession
    ngram_sum = F.sum(ngram_count(col("words"), n)).alias("runs")
    total = lines.agg(ngram_sum).first()[0] or 1
    num_tasks = max(
        ceil(total / MIN_PASSES / RUNS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    with (
        with_setting(spark, _MIN_PARTITIONS_SETTING, num_tasks),
        with_setting(
            spark,
            _SHUFFLE_PARTITIONS_SETTING,
            max(num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))),
        ),
        with_setting(spark, _SORT_FALLBACK_SETTING, BINS_PER_TASK),
    ):
        max_per_partition = (
            lines.groupBy(spark_partition_id())
            .agg(ngram_sum)
            .agg(F.max("runs"))
            .first()[0]
            or 0
        )
        num_passes = max(MIN_PASSES, ceil(max_per_partition / (2 * RUNS_PER_TASK)))
        entries = _binned_entries(
            lines, n, max(ceil(total / NGRAMS_PER_BIN), num_passes * num_tasks)
        )
        chunks = (
            entries.filter(f"bin % {num_passes} = {i}") for i in range(num_passes)
        )
        return reduce(
            DataFrame.union, (store(_count_shared(chunk)) for chunk in chunks)
        )
