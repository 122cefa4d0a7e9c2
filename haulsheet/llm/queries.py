"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from haulsheet.llm.decontamination import flag_contaminated
from haulsheet.llm.line_dedup import drop_repeated_lines
from haulsheet.llm.pseudonyms import pseudonymize
from haulsheet.llm.quality import assess_quality
from haulsheet.llm.secret_scan import GENERIC_RULES, find_secrets
from haulsheet.llm.sharding import assign_shards
from haulsheet.llm.simhash import near_duplicate_groups
from haulsheet.llm.tokenization import encode_documents, load_model
from haulsheet.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

log = logging.getLogger(__name__)

SHARDS = 16
FOLDS = 5
PSEUDONYM_SETTING = "spark.haulsheet.pseudonym.secret"
DEMO_KEY = "a public key for trials"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout split. Null ids are never held out."""
    return (crc32(col(id_col).cast("string")) % FOLDS).eqNullSafe(0)


def build_toxicity_model(
    spark: SparkSession, data_dir: str, documents: DataFrame
) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` using the labels table, excluding the holdout split."""
    return fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return encode_documents(read_corpus_table(spark, data_dir), load_model())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards. Null text is sized as empty."""
    manifest = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "nvl(crc32(text), 0) AS text_crc32",
        "xxhash64(text) AS digest",
    )
    assignments = assign_shards(
        manifest, SHARDS, col("size"), col("digest"), col("doc_id")
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, with the underlying metrics."""
    return assess_quality(read_corpus_table(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report which item matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret key from the session config."""
    key = spark.conf.get(PSEUDONYM_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SETTING
        )
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return pseudonymize(documents, key or DEMO_KEY).withColumn(
        "n_replaced", size("pii_kinds")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model fit without the holdout labels."""
    documents = read_corpus_table(spark, data_dir)
    return score_toxicity(
        documents, build_toxicity_model(spark, data_dir, documents)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )
