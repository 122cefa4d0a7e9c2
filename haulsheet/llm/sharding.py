"""Deal records into shards of nearly equal size by sampled splitters. Built-in functions only.

Records are ordered by a hashed key. A sample that favours large records gives quantiles of that
order, which cut it into many more ranges than shards. The ranges are then measured exactly, and the
overfull ones are sampled and cut again. A shard is a run of consecutive ranges, so no task ever
holds a whole shard.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    row_number,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from haulsheet.sources.workspace import store

RANGES_PER_SHARD = 64
RANGE_BYTES = 1 << 30
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 16
MAX_RANGE_SIZE_FACTOR = 2

# A shard takes this share more or less rather than part the records of a group.
GROUP_TOLERANCE = 1 / 16

_GROUP_DIGITS = 16


def _hex_hash(value: Column) -> Column:
    return lpad(F.hex(xxhash64(value)), _GROUP_DIGITS, "0")


def _string_array_literal(values: Sequence) -> Column:
    """A constant array of strings, passed to the JVM in one piece."""
    return split(lit(",".join(map(str, values))), ",")


def _range_index(starts: Sequence[str]) -> Column:
    """The position of the last of the sorted starts that is at most ``key``, by binary search."""
    steps = [1 << power for power in reversed(range(len(starts).bit_length()))]

    def advance(position: Column, step: Column) -> Column:
        reached = get(_string_array_literal(starts), position + step) <= col("key")
        return when(reached, position + step).otherwise(position)

    return aggregate(lit(steps), lit(0), advance)


def _collect_range_stats(keys: DataFrame, starts: Sequence[str]) -> list[Row]:
    """The ranges that hold records, in order, each with its first and last key and its totals."""
    totals = keys.groupBy(_range_index(starts).alias("range")).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sum("size").alias("size"),
        count("*").alias("rows"),
    )
    return sorted(totals.collect())


def _sample_split_keys(
    keys: DataFrame, ranges: list[Row], overfull: list[int], target: float
) -> Iterator:
    """Keys that cut the overfull ranges into pieces of about ``target`` bytes.

    One record is drawn per ``stride`` bytes, and stands for that many or for its own size. The draw
    depends on the key alone, so a repeated task draws the same sample.
    """
    stride = target / SAMPLES_PER_RANGE
    chance = shiftrightunsigned(xxhash64("key", lit(len(ranges))), 11) / 2.0**53
    sample = (
        keys.filter(chance * stride < col("size"))
        .withColumn("range", _range_index([found.first for found in ranges]))
        .filter(
            array_contains(
                _string_array_literal(overfull).cast("array<int>"), col("range")
            )
        )
        .groupBy("range", "key")
        .agg(F.sum(greatest("size", lit(math.ceil(stride)))))
    )
    uncut = set(overfull)
    for position, drawn in groupby(sorted(sample.collect()), lambda row: row.range):
        filled = 0
        for _, key, weight in drawn:
            if filled and filled + weight > target:
                uncut.discard(position)
                filled = 0
                yield key
            filled += weight
    # Where the sample was too thin to cut a range, its last key still makes it smaller.
    yield from (ranges[position].last for position in uncut)


def plan_ranges(keys: DataFrame, shards: int) -> list[Row]:
    """Ranges of ``key`` whose ``size`` is at most twice the target, unless they hold one key.

    The target gives each shard ``RANGES_PER_SHARD`` ranges, or more if those would be over
    ``RANGE_BYTES``. Beyond ``MAX_RANGES`` they grow instead, which bounds the collected sample.
    """
    ranges = _collect_range_stats(keys, [""])
    total = sum(found.size for found in ranges)
    target = total / min(
        MAX_RANGES, max(shards * RANGES_PER_SHARD, total / RANGE_BYTES)
    )
    while overfull := [
        position
        for position, found in enumerate(ranges)
        if found.size > MAX_RANGE_SIZE_FACTOR * target and found.first < found.last
    ]:
        starts = {found.first for found in ranges} | {
            *_sample_split_keys(keys, ranges, overfull, target)
        }
        ranges = _collect_range_stats(keys, sorted(starts))
    return ranges


def _group_ranges(ranges: list[Row], slack: float) -> Iterator[list[Row]]:
    """The ranges, bundled where a group runs on from one to the next and the bundle stays small."""
    bundles = []
    for found in ranges:
        if (
            not bundles
            or bundles[-1][-1].last[:_GROUP_DIGITS] != found.first[:_GROUP_DIGITS]
        ):
            bundles.append([])
        bundles[-1].append(found)
    for bundle in bundles:
        small = sum(found.size for found in bundle) <= slack
        yield from [bundle] if small else ([found] for found in bundle)


def _assign_ranges_to_shards(
    ranges: list[Row], shards: int
) -> Iterator[tuple[int, int, int]]:
    """Each range's position, shard and first slot. A unit goes where its middle byte falls."""
    total = max(1, sum(found.size for found in ranges))
    rows, position, before = [0] * shards, 0, 0
    for unit in _group_ranges(ranges, GROUP_TOLERANCE * total / shards):
        size = sum(found.size for found in unit)
        shard = min(shards - 1, (2 * before + size) * shards // (2 * total))
        before += size
        for found in unit:
            yield position, shard, rows[shard]
            rows[shard] += found.rows
            position += 1


def assign_shards(
    records: DataFrame, shards: int, size: Column, group: Column, identity: Column
) -> DataFrame:
    """The records with their ``shard`` from 0, and their ``slot`` in it, gapless from 0.

    Up to 1,500 shards differ from the mean of ``size`` by at most a sixteenth, or by one record if
    that is more. Records of one ``group`` are neighbours, and are parted only if the balance needs
    it. Those that agree in ``identity`` as well count as one record, and take consecutive slots.
    Null is a group and an identity like any other; a null or negative size counts as zero. The
    result does not depend on how the input is partitioned.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = records.select(
        concat(_hex_hash(group), _hex_hash(identity)).alias("key"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        struct("*").alias("record"),
    )
    ranges = plan_ranges(store(keyed.select("key", "size")), shards)
    places = list(_assign_ranges_to_shards(ranges, shards)) or [(0, 0, 0)]
    _, shard_of, first_slot_of = (
        _string_array_literal(values) for values in zip(*places)
    )
    rank = row_number().over(Window.partitionBy("range").orderBy("key"))
    record = (
        col("record")
        .withField("shard", shard_of[col("range")].cast("int"))
        .withField("slot", first_slot_of[col("range")].cast("long") + col("rank") - 1)
    )
    return (
        keyed.withColumn(
            "range", _range_index([found.first for found in ranges] or [""])
        )
        .withColumn("rank", rank)
        .select(record.alias("record"))
        .select("record.*")
    )


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to ``shard=<n>`` in a new folder, without a shuffle."""
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
