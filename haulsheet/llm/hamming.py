"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Trie nodes are traversed in pairs while counting bit errors, and a pair is pruned as soon as it
exceeds the error budget. The budget grows with depth. If k errors are allowed and the bits are
split into k + 1 blocks, some cyclic rotation has no errors in the first block, at most one in the
first two, and so on (Qin and Xiao, "Pigeonring", 2018). One trie is therefore built per rotation,
and the budget increases by one after each block.

Spark expands the upper trie levels until each node pair fits in a task. Each task then traverses
the remaining levels locally.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
)

from haulsheet.sources.workspace import store, store_with

BITS = 64
LEAVES_PER_PAIR = 1_000_000
BITS_PER_SHUFFLE = 4
LEAVES_PER_TRAVERSAL = 100_000
PAIRS_PER_STEP = 100_000

_NODE_PAIR_COLUMNS = ["rotation", "depth", "low", "high"]


def _block_bits(max_distance: int) -> int:
    return BITS // (max_distance + 1)


def _error_budget(depth: int, max_distance: int) -> int:
    """Return the number of bit errors allowed in the first ``depth`` bits of two paths."""
    return min(max_distance, (depth - 1) // _block_bits(max_distance))


def _traverse_node_pairs(
    paths: np.ndarray, initial_pairs: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the leaf pairs reachable from ``initial_pairs`` within the error budget.

    A node is an index range into the sorted ``paths``. Each column of ``initial_pairs`` is a node
    pair, stored as two ranges and an error count. An oversized frontier is split in half, and the
    halves are processed one at a time.
    """
    stack = [(0, initial_pairs)]
    while stack:
        depth, pairs = stack.pop()
        a_start, a_end, b_start, b_end, errors = pairs
        if len(errors) > PAIRS_PER_STEP:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
        elif depth == BITS:
            yield pairs[[0, 2]]
        elif len(errors):
            cumulative_ones = np.concatenate(
                [[0], np.cumsum(paths >> (BITS - 1 - depth) & 1)]
            )
            a_bounds = (
                a_start,
                a_end - (cumulative_ones[a_end] - cumulative_ones[a_start]),
                a_end,
            )
            b_bounds = (
                b_start,
                b_end - (cumulative_ones[b_end] - cumulative_ones[b_start]),
                b_end,
            )
            children = np.hstack(
                [
                    [*a_bounds[a : a + 2], *b_bounds[b : b + 2], errors + (a != b)]
                    for a in (0, 1)
                    for b in (0, 1)
                ]
            )
            a_start, a_end, b_start, b_end, errors = children
            is_nonempty = (a_start < a_end) & (b_start < b_end)
            has_ordered_leaf_pair = (a_start <= b_start) & (a_start + 1 < b_end)
            is_valid = (
                is_nonempty
                & has_ordered_leaf_pair
                & (errors <= _error_budget(depth + 1, max_distance))
            )
            stack.append((depth + 1, children[:, is_valid]))


def _union_components(roots: np.ndarray, links: np.ndarray) -> None:
    """Merge linked components in place so ``roots`` maps each leaf to its component's minimum."""
    while (links := roots[links[:, roots[links[0]] != roots[links[1]]]]).size:
        np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _pair_start_offsets(leaves: pa.Table) -> np.ndarray:
    keys = np.array([leaves[name].to_numpy() for name in _NODE_PAIR_COLUMNS])
    return np.flatnonzero(
        np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    )


def _rebatch_by_node_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted leaves so that no node pair is split across tables."""
    buffer, new_row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (new_row_count := new_row_count + batch.num_rows) >= LEAVES_PER_TRAVERSAL:
            leaves = pa.Table.from_batches(buffer)
            if last_pair_start := _pair_start_offsets(leaves)[-1]:
                yield leaves.slice(0, last_pair_start)
            buffer = leaves.slice(last_pair_start).to_batches()
            new_row_count = 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _spanning_links(max_distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for leaves in _rebatch_by_node_pair(batches):
        starts = _pair_start_offsets(leaves)
        ends = np.append(starts[1:], len(leaves))
        low_counts, high_counts = (
            np.add.reduceat(leaves[side].to_numpy().astype(int), starts)
            for side in ("in_low", "in_high")
        )
        pairs = np.array(
            [starts, starts + low_counts, ends - high_counts, ends, 0 * starts]
        )
        roots = np.arange(len(leaves))
        for links in _traverse_node_pairs(
            leaves["path"].to_numpy(), pairs, max_distance
        ):
            _union_components(roots, links)
        non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
        fingerprints = leaves["fingerprint"].to_numpy()
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def _expand_node_pairs(
    leaves: DataFrame, depth: int, step: int, max_distance: int
) -> DataFrame:
    """Descend ``step`` levels, emitting each leaf once per within-budget pair that contains it."""
    return (
        leaves.withColumn("own", shiftrightunsigned("path", BITS - depth - step))
        .withColumn("flips", explode(sequence(lit(0), lit(2**step - 1))))
        .withColumn("differing", expr(f"shiftleft(low ^ high, {step}) | flips"))
        .filter(bit_count("differing") <= _error_budget(depth + step, max_distance))
        .selectExpr(
            "rotation",
            f"{depth + step} AS depth",
            "least(own, own ^ differing) AS low",
            "greatest(own, own ^ differing) AS high",
            "path",
            "fingerprint",
        )
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, leaves_per_pair: int = LEAVES_PER_PAIR
) -> DataFrame:
    """Return ``a, b`` links forming the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct longs in its ``fingerprint`` column. Tasks return spanning
    trees instead of every matching pair. No task receives a node pair with more than
    ``leaves_per_pair`` leaves.
    """
    depth = _block_bits(max_distance)
    shift_expr = f"rotation * {depth}"
    leaves = (
        fingerprints.selectExpr(
            "fingerprint", f"explode(sequence(0, {max_distance})) AS rotation"
        )
        .withColumn(
            "path",
            expr(
                f"shiftleft(fingerprint, {shift_expr}) | shiftrightunsigned(fingerprint, -{shift_expr})"
            ),
        )
        .withColumns(
            dict.fromkeys(("low", "high"), shiftrightunsigned("path", BITS - depth))
        )
        .withColumn("depth", lit(depth))
    )
    ready_leaves = []
    while depth < BITS:
        pair_sizes = leaves.groupBy(*_NODE_PAIR_COLUMNS).count()
        oversized_pairs, metrics = store_with(
            pair_sizes.filter(f"count > {leaves_per_pair}"), pairs=count("*")
        )
        if not metrics["pairs"]:
            break
        ready_leaves.append(leaves.join(oversized_pairs, _NODE_PAIR_COLUMNS, "anti"))
        step = min(BITS_PER_SHUFFLE, BITS - depth)
        leaves = store(
            _expand_node_pairs(
                leaves.join(oversized_pairs, _NODE_PAIR_COLUMNS, "semi"),
                depth,
                step,
                max_distance,
            )
        )
        depth += step
    path_prefix = expr(f"shiftrightunsigned(path, {BITS} - depth)")
    return (
        reduce(lambda acc, df: acc.unionByName(df), ready_leaves, leaves)
        .withColumns(
            {"in_low": path_prefix == col("low"), "in_high": path_prefix == col("high")}
        )
        .repartition(*_NODE_PAIR_COLUMNS)
        .sortWithinPartitions(*_NODE_PAIR_COLUMNS, "path")
        .mapInArrow(partial(_spanning_links, max_distance), "a long, b long")
    )
