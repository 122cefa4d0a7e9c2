"""Clean, deduplicate and tokenize raw documents for model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. Every stage except
the last preserves its input columns. See ``haulsheet.llm`` for how nulls, duplicate rows and empty
tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from haulsheet.functions.expressions import pushdown_barrier
from haulsheet.llm.corpus import WORD_CHARACTER
from haulsheet.llm.decontamination import drop_contaminated
from haulsheet.llm.line_dedup import drop_repeated_lines
from haulsheet.llm.queries import read_corpus_table, build_toxicity_model
from haulsheet.llm.simhash import drop_near_duplicates
from haulsheet.llm.tokenization import encode_documents, load_model
from haulsheet.llm.toxicity import drop_toxic
from haulsheet.session import build_session
from haulsheet.sources.tables import next_version, write_new
from haulsheet.sources.workspace import OUTPUT_SETTING, output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ones. No-op without labels."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir, docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left without words, and update ``n_chars``.

    Documents whose text was already null or had no words are kept unchanged.
    """
    metadata = struct("*").withField("text", lit("")).alias("document")
    deduped_df = drop_repeated_lines(docs.select("doc_id", "text", metadata))
    deduped_df = deduped_df.withColumn("text", pushdown_barrier(col("text")))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", length)
    filtered_df = deduped_df.filter(
        (col("n_dropped_lines") == 0) | col("text").rlike(WORD_CHARACTER)
    )
    return filtered_df.select(document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check the round trip. Null and empty texts have no token IDs."""
    return encode_documents(docs, load_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next to read."""
    version_dir = next_version(spark, output_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_new(stage(spark, docs, sf_dir), f"{version_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output_dir", help="each stage is written to corpus/v<n>/<stage> in here"
    )
    args = parser.parse_args()
    run(build_session("corpus", {OUTPUT_SETTING: args.output_dir}), args.data_dir)
