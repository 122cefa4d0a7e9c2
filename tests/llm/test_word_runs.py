from pyspark.sql import functions as F

from haulsheet.llm import word_runs


def create_encoded_lines_df(spark, lines: list[tuple[int, list[int]]]):
    rows = [
        (position, form_id, len(word_codes), word_codes)
        for position, (form_id, word_codes) in enumerate(lines)
    ]
    return spark.createDataFrame(
        rows, "place int, form long, words int, codes array<int>"
    )


def count_shared_runs_by_tag(lines_df) -> dict:
    return dict(
        word_runs.shared_ngram_counts(lines_df, 2).groupBy("tag").sum("count").collect()
    )


def test_counts_ngrams_shared_across_distinct_lines_but_not_duplicates(spark):
    lines = [(1, [1, 2, 3])] * 3 + [(2, [4, 5, 6, 5, 6, 7])] * 2 + [(3, [8, 5, 6, 9])]
    assert count_shared_runs_by_tag(create_encoded_lines_df(spark, lines)) == {
        2: 4,
        3: 1,
    }


def test_counts_all_ngrams_in_multiple_passes_when_task_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(word_runs, "RUNS_PER_TASK", 10)
    lines_df = create_encoded_lines_df(
        spark, [(1, [*range(1, 50), 60]), (2, [*range(1, 50), 61])]
    ).coalesce(1)
    assert count_shared_runs_by_tag(lines_df) == {1: 49, 2: 49}


def test_hot_ngram_is_counted_and_distributed_across_bins(spark, monkeypatch):
    monkeypatch.setattr(word_runs, "SAMPLE_STRIDE", 16)
    lines_df = create_encoded_lines_df(
        spark, [(n, [n, 1, 2, -n]) for n in range(10, 2010)]
    )
    bin_sizes_df = word_runs._binned_entries(lines_df, 2, 100).groupBy("bin").count()
    assert bin_sizes_df.agg(F.max("count")).first()[0] < 200
    assert count_shared_runs_by_tag(lines_df) == dict.fromkeys(range(10, 2010), 1)
