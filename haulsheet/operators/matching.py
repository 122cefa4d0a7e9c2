"""Record linkage for ground-truth records whose load number matches no stored record.

Candidates share the record's *block*: its carrier and first pickup time. The best candidate matches
on the most fields. Each field is encoded as a *token*, a 64-bit hash of the block, field and
normalized value. Small blocks are compared pairwise. Large blocks are searched through an inverted
index of tokens, which finds the same best match without comparing all pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    row_number,
    sort_array,
    transform,
    xxhash64,
)

from haulsheet.functions.text import folded
from haulsheet.operators.skew import lookup_join, hint_shuffle_join, bloom_prefilter
from haulsheet.operators.validation import (
    actual_records,
    expected_records,
    filter_by_load_key,
)
from haulsheet.schema import TRUTH_FIELDS
from haulsheet.sources.workspace import materialize, materialize_with, store, store_with

BLOCKING_KEY = ["carrier_mc", "pickup_start_datetime_1"]
SMALL_GROUP = 32

# Each search iteration probes tokens up to this many times as frequent as the rarest remaining one.
STEP_FACTOR = 8
CANDIDATES_PER_TASK = 2048


def missing_records(truth: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the ground-truth records whose load number is blank or absent from the loads table."""
    return filter_by_load_key(
        expected_records(truth), hint_shuffle_join(actual_records(loads)), "left_anti"
    )


def _blocking_columns(values_col: str) -> dict[str, Column]:
    return {
        name: folded(get(values_col, TRUTH_FIELDS.index(name))) for name in BLOCKING_KEY
    }


def _tokens(values_col: str) -> Column:
    return transform(
        values_col, lambda value, index: xxhash64(*BLOCKING_KEY, index, folded(value))
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    score_expr = " + ".join(
        f"int(expected[{n}] = actual[{n}])" for n in range(len(TRUTH_FIELDS))
    )
    return pairs.selectExpr("truth_id", "target_file", f"{score_expr} AS score")


def _select_best_match(scores: DataFrame) -> DataFrame:
    return scores.groupBy("truth_id").agg(
        expr("min_by(target_file, struct(-score, target_file)) AS target_file"),
        F.max("score").alias("score"),
    )


def _score_token_matches(
    queries: DataFrame,
    query_tokens: DataFrame,
    candidates: DataFrame,
    postings: DataFrame,
) -> DataFrame:
    """Score each query record against the candidates that ``postings`` lists for its query tokens.

    High-frequency tokens (large ``holders``) are salted to spread their comparisons across tasks.
    """
    num_salts = f"(1 + holders div {CANDIDATES_PER_TASK})"
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_side = query_tokens.join(hint_shuffle_join(queries), "truth_id").selectExpr(
        "truth_id",
        "expected",
        "token",
        f"explode(sequence(0L, {num_salts} - 1)) AS salt",
    )
    hits = lookup_join(
        hint_shuffle_join(postings),
        query_tokens.select("token", "holders").distinct(),
        ["token"],
        "inner",
    )
    candidate_side = hits.join(hint_shuffle_join(candidates), "target_file").selectExpr(
        "target_file",
        "actual",
        "token",
        f"pmod(xxhash64(target_file), {num_salts}) AS salt",
    )
    join_keys = ["token", "salt"]
    query_side, candidate_side = (
        df.repartition(num_partitions, *join_keys)
        for df in (query_side, candidate_side)
    )
    return _score_pairs(query_side.join(hint_shuffle_join(candidate_side), join_keys))


def _search_large_blocks(
    queries: DataFrame, candidates: DataFrame, small_group: int
) -> DataFrame:
    """Find the best candidate for each query record in a large block.

    Each query is first scored against every candidate sharing a rare token and one candidate per
    frequent token, giving a lower bound on its best score. Any other candidate can match only on
    frequent tokens. Candidates with the same frequent tokens are then equivalent, so the smallest
    file name represents the class. To score n, a candidate must also share a token outside the
    query's n - 1 most frequent (prefix filtering). Those tokens are probed rarest first, and each
    improvement in score prunes more of the remaining ones.
    """
    query_tokens = queries.select("truth_id", explode("expected").alias("token"))
    postings = hint_shuffle_join(
        candidates.select("target_file", explode("actual").alias("token"))
    )
    token_stats = materialize(
        lookup_join(
            postings, query_tokens.select("token").distinct(), ["token"], "left_semi"
        )
        .groupBy("token")
        .agg(count("*").alias("holders"), F.min("target_file").alias("first_holder"))
    )
    query_tokens = materialize(
        lookup_join(
            hint_shuffle_join(query_tokens),
            token_stats.drop("first_holder"),
            ["token"],
            "inner",
        )
    )
    postings = lookup_join(postings, token_stats, ["token"], "inner")
    is_frequent = col("holders") > small_group

    seed_postings = postings.filter(
        ~is_frequent | expr("target_file = first_holder")
    ).drop("holders")
    best_matches = materialize(
        _select_best_match(
            _score_token_matches(queries, query_tokens, candidates, seed_postings)
        )
    )
    representative_postings = materialize(
        postings.filter(is_frequent)
        .groupBy("target_file")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .groupBy("tokens")
        .agg(F.min("target_file").alias("target_file"))
        .select("target_file", explode("tokens").alias("token"))
    )
    query_window = Window.partitionBy("truth_id")
    frequency_rank = row_number().over(query_window.orderBy(desc("holders"), "token"))
    pending_tokens = query_tokens.filter(is_frequent).withColumn(
        "place", frequency_rank
    )
    while True:
        pending_tokens, metrics = store_with(
            pending_tokens.join(
                hint_shuffle_join(best_matches.select("truth_id", "score")), "truth_id"
            )
            .filter("place >= score")
            .drop("score")
            .withColumn(
                "due",
                col("holders") <= STEP_FACTOR * F.min("holders").over(query_window),
            ),
            tokens=count("*"),
        )
        if not metrics["tokens"]:
            return best_matches
        new_scores = _score_token_matches(
            queries, pending_tokens.filter("due"), candidates, representative_postings
        )
        best_matches = store(_select_best_match(best_matches.union(new_scores)))
        pending_tokens = pending_tokens.filter("NOT due")


def match_missing_records(
    truth: DataFrame, loads: DataFrame, small_group: int = SMALL_GROUP
) -> DataFrame:
    """Return each missing ground-truth record with its candidate count and best match.

    ``small_group`` is the threshold between pairwise comparison and indexed search. It does not
    affect the result.
    """
    missing = missing_records(truth, loads).withColumns(_blocking_columns("expected"))
    queries = materialize(missing.withColumn("expected", _tokens("expected")))
    stored = (
        actual_records(loads)
        .select("target_file", "actual")
        .withColumns(_blocking_columns("actual"))
    )
    blocks = queries.select(*BLOCKING_KEY).dropna()
    candidates = materialize(
        lookup_join(
            bloom_prefilter(stored, blocks, BLOCKING_KEY),
            hint_shuffle_join(blocks.distinct()),
            BLOCKING_KEY,
            "left_semi",
        )
        .withColumn("actual", _tokens("actual"))
        .distinct()
    )
    block_sizes = hint_shuffle_join(
        candidates.groupBy(*BLOCKING_KEY).agg(count("*").alias("candidates"))
    )
    is_large_block = col("candidates") > small_group
    queries, metrics = materialize_with(
        lookup_join(queries, block_sizes, BLOCKING_KEY).fillna({"candidates": 0}),
        crowded=count_if(is_large_block),
    )
    best_matches = _select_best_match(
        _score_pairs(
            lookup_join(
                queries.filter(~is_large_block),
                hint_shuffle_join(candidates),
                BLOCKING_KEY,
                "inner",
            )
        )
    )
    if metrics["crowded"]:
        best_matches = best_matches.union(
            _search_large_blocks(
                queries.filter(is_large_block), candidates, small_group
            )
        )
    return queries.join(hint_shuffle_join(best_matches), "truth_id", "left").selectExpr(
        "truth_id",
        "load_key",
        "candidates",
        "target_file AS best_source_file",
        "score AS matched_fields",
    )
