from collections import Counter

from haulsheet.llm import queries
from haulsheet.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    tokenize_words,
    prose,
)
from tests.support import data_dir, read_rows


def shingles(text: str | None) -> set:
    words = tokenize_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_overlaps_brute_force(texts: dict, items: dict) -> dict:
    shingles_by_item = {
        item_id: shingles(text)
        for item_id, text in items.items()
        if tokenize_words(text)
    }
    return {
        (doc_id, item_id): len(doc_shingles & item_shingles) / len(item_shingles)
        for doc_id, doc_shingles in zip(texts, map(shingles, texts.values()))
        for item_id, item_shingles in shingles_by_item.items()
        if 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    }


def benchmark(spark, rows, add_conflicting_columns: bool = False):
    return documents(spark, rows, add_conflicting_columns).withColumnRenamed(
        "doc_id", "item_id"
    )


def test_sample_documents_match_brute_force(spark):
    dataset_dir = data_dir("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(dataset_dir, "documents")}
    items = {row["item_id"]: row["text"] for row in read_rows(dataset_dir, "benchmark")}
    match_counts = Counter(
        doc_id for doc_id, _ in find_overlaps_brute_force(texts, items)
    )
    assert match_counts
    result = queries.benchmark_contamination(spark, dataset_dir).collect()
    assert sorted(row[:3] for row in result) == [
        (d, d in match_counts, match_counts[d]) for d in sorted(texts)
    ]


def test_containment_matches_brute_force_for_full_truncated_and_reformatted_items(
    spark,
):
    template = "which one of the following statements is true of"
    items = [
        prose(n, num_words)
        for n, num_words in enumerate([5, 6, 14, 24, 60, 400], start=900)
    ]
    items += [f"{template} {prose(n, 3)}" for n in range(950, 965)] + [
        template,
        "two words",
        "?!",
    ]
    texts = [template, "Two words!", "two words within others"]
    for n, item in enumerate(items[:8]):
        words = item.split()
        excerpts = [
            words,
            words[:-1],
            words[: len(words) * 5 // 6],
            words[: len(words) // 2],
        ]
        for prefix_length, excerpt in zip([30_000, 10, 800, 100], excerpts):
            texts.append(
                f"{prose(n, prefix_length)} {'!! — '.join(excerpt).upper()} {prose(n + 50, 10)}"
            )
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    expected = find_overlaps_brute_force(dict(enumerate(texts)), dict(enumerate(items)))
    assert {(row.row.id, row.item_id): row.containment for row in matches} == expected
    assert 0.8 in expected.values()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    leaked_text = prose(5).split("\n")[0]
    items = [
        (2, leaked_text),
        (2, leaked_text),
        (1, leaked_text),
        (3, None),
        (4, ""),
        (None, prose(7)),
    ]
    corpus_df = documents(spark, EDGE_CASE_ROWS, True)
    items = benchmark(spark, items, True)
    flag_counts = Counter(map(tuple, flag_contaminated(corpus_df, items).collect()))
    assert flag_counts.total() == len(EDGE_CASE_ROWS)
    assert {row: n for row, n in flag_counts.items() if row[1]} == {
        (5, True, 2, 1, 1.0): 2,
        (6, True, 1, None, 1.0): 1,
    }
    assert Counter(
        map(tuple, drop_contaminated(corpus_df, items).collect())
    ) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in EDGE_CASE_ROWS
        if row[1] not in (prose(5), prose(7))
    )


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [prose(1)])
    ).isEmpty()
    result_df = flag_contaminated(documents(spark, [prose(1)]), benchmark(spark, []))
    assert result_df.collect() == [(0, False, 0, None, 0.0)]
