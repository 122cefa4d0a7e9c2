import random
import time
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from xxhash import xxh64

from haulsheet.llm import line_dedup, word_runs
from haulsheet.llm.line_dedup import drop_repeated_lines, fingerprint_lines
from haulsheet.sources import workspace
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    RARE_WORDS,
    find_components_brute_force,
    assert_native_plan,
    collect_by_doc_id,
    documents,
    tokenize_words,
    prose,
)
from tests.support import stage_totals


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, start=1):
        prev_row, row = row, [i]
        for diagonal, up, right_token in zip(prev_row, prev_row[1:], right):
            row.append(min(row[-1] + 1, up + 1, diagonal + (left_token != right_token)))
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    words = line.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(RARE_WORDS)
    return " ".join(words)


def test_keeps_first_occurrence_ignoring_case_and_punctuation(spark):
    texts = [
        "Accept all cookies!\nfirst\n\n---\nfirst",
        "second\nACCEPT  all, cookies\n\n---",
        "first",
    ]
    result_df = drop_repeated_lines(documents(spark, texts))
    assert_native_plan(result_df)
    assert sorted(result_df.collect()) == [
        (0, "Accept all cookies!\nfirst\n\n---", 1),
        (1, "second\n\n---", 1),
        (2, "", 1),
    ]


def test_fingerprints_match_reference_simhash_across_line_lengths(spark):
    words = [f"w{n}" for n in range(2**16)]
    sizes = [1, 2, 15, 16, 126, 127, 128, 254, 255, 256, 2**16 - 1, 2**16]
    fingerprints_df = fingerprint_lines(
        documents(spark, [" ".join(words[:size] + ["W0"]) for size in sizes])
    )
    hash_bits = [f"{xxh64(word.encode(), seed=42).intdigest():064b}" for word in words]
    assert [
        f"{row.fingerprint % 2**64:064b}" for row in sorted(fingerprints_df.collect())
    ] == [
        "".join("01"[2 * votes.count("1") > size] for votes in zip(*hash_bits[:size]))
        for size in sizes
    ]


def test_duplicate_rows_do_not_affect_fingerprints(spark):
    rows = [(1, prose(1, 300, 200)), (1, prose(2)), (None, prose(3)), (2, prose(4))]
    expected = Counter(fingerprint_lines(documents(spark, rows)).collect())
    assert (
        Counter(fingerprint_lines(documents(spark, rows[:3] * 9 + rows)).collect())
        == expected
    )
    assert expected.total() == 14


def test_clusters_match_brute_force(spark, monkeypatch):
    """Small blocks and tiles overfill the buckets, so most matches do not involve a pivot."""
    monkeypatch.setattr(line_dedup, "FORMS_PER_TILE", 4)
    rng, lines = random.Random(3), []
    for seed in range(12):
        line = prose(seed, rng.choice([5, 10, 24]))
        for _ in range(15):
            lines += [
                line := apply_random_edits(rng, line, rng.choice([0, 1, 1, 2])),
                apply_random_edits(rng, line, 4),
            ]
        lines.append(" ".join(reversed(line.split())))
    rng.shuffle(lines)
    corpus_df = documents(
        spark, ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    )

    def is_near_duplicate(left_idx: int, right_idx: int) -> bool:
        a = tokenize_words(lines[left_idx])
        b = tokenize_words(lines[right_idx])
        return 5 * edit_distance(a, b) <= max(len(a), len(b))

    roots = find_components_brute_force(range(len(lines)), is_near_duplicate)
    expected_lines = {doc_id: [] for doc_id in range(len(lines) // 4)}
    for i in sorted(set(roots.values())):
        expected_lines[i // 4].append(lines[i])
    assert 12 < len(set(roots.values())) < 0.8 * len(set(lines))
    result = collect_by_doc_id(
        drop_repeated_lines(corpus_df, blocks=8, max_distance=7), "text"
    )
    assert result == {
        doc_id: "\n".join(doc_lines) for doc_id, doc_lines in expected_lines.items()
    }


@pytest.mark.parametrize(
    ("settings", "percent"), [({}, 20), ({"min_similarity": 0.6}, 40)]
)
def test_finds_all_near_duplicate_lines(spark, settings, percent):
    """Evenly spaced edits, at and just above the threshold, leave the fewest n-grams intact."""
    rng, lines = random.Random(6), []
    for size in [*range(1, 17), 19, 20, 24, 25, 40, 57, 100]:
        for added, removed in [(1, 1), (1, 0), (0, 1)]:
            max_edits = size * percent // (100 if removed else 100 - percent)
            for num_edits in (max_edits, max_edits + 1):
                words = tokenize_words(prose(len(lines), size, size))
                lines.append(" ".join(words))
                for pos in reversed(
                    [(2 * n + 1) * size // (2 * num_edits) for n in range(num_edits)]
                ):
                    words[pos : pos + removed] = rng.sample(RARE_WORDS, added)
                lines.append(" ".join(words))
    lines += [" ".join(rng.choices("abc", k=rng.randint(3, 11))) for _ in range(150)]
    lines = list(filter(None, lines))
    rng.shuffle(lines)

    def is_near_duplicate(left_idx: int, right_idx: int) -> bool:
        a = lines[left_idx].split()
        b = lines[right_idx].split()
        max_edits = max(len(a), len(b)) * percent // 100
        return (
            len(set(a) ^ set(b)) <= 2 * max_edits and edit_distance(a, b) <= max_edits
        )

    roots = find_components_brute_force(range(len(lines)), is_near_duplicate)
    drop_counts = collect_by_doc_id(
        drop_repeated_lines(documents(spark, lines), **settings), "n_dropped_lines"
    )
    assert drop_counts == {i: int(i != root) for i, root in roots.items()}


def test_words_with_colliding_char_encodings_still_count_as_edits(spark):
    words_by_hash = {}
    for word in RARE_WORDS:
        words_by_hash.setdefault(
            xxh64(word.encode(), seed=42).intdigest() & 0x3F3F3F, []
        ).append(word)
    word_a, word_b = next(words for words in words_by_hash.values() if len(words) == 2)
    texts = [f"it was the {word_a} here", f"it was the {word_b} there", word_a, word_b]
    assert collect_by_doc_id(
        drop_repeated_lines(documents(spark, texts)), "text"
    ) == dict(enumerate(texts))


def test_deduplicates_large_cluster_and_keeps_unique_lines(spark):
    rng = random.Random(4)
    boilerplate = prose(0, 150, 150)
    reordered_line = " ".join(sorted(boilerplate.split()))
    unique_lines = [prose(seed, 20) for seed in range(1, 601)] + [reordered_line]
    texts = [
        f"{line}\n{apply_random_edits(rng, boilerplate, 1)}" for line in unique_lines
    ]
    result = collect_by_doc_id(drop_repeated_lines(documents(spark, texts)), "text")
    assert [result[n].split("\n")[0] for n in range(len(unique_lines))] == unique_lines
    assert sum("\n" in text for text in result.values()) <= 6


def test_deduplicates_very_long_lines_within_time_limit(spark):
    long_line = prose(1, 300_000, 300_000)
    shifted_line = prose(2, 1000, 1000)
    texts = [
        long_line,
        "more " + apply_random_edits(random.Random(5), long_line, 50),
        shifted_line,
        "a " * 150 + shifted_line,
    ]
    start_time = time.monotonic()
    drop_counts = collect_by_doc_id(
        drop_repeated_lines(documents(spark, texts)), "n_dropped_lines"
    )
    assert (
        drop_counts == {0: 0, 1: 1, 2: 0, 3: 1} and time.monotonic() - start_time < 120
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    corpus_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    result_df = drop_repeated_lines(
        corpus_df.selectExpr("*", "'old' AS n_dropped_lines")
    )
    assert result_df.columns == [*corpus_df.columns, "n_dropped_lines"]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*r, *CONFLICTING_COLUMN_NAMES, 0) for r in EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_shared_passages_and_repeated_phrases_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_links = line_dedup._links

    def spy_links(pairs_df, *args):
        pair_counts.append(pairs_df.toDF("one", "other").distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_links", spy_links)
    passage = prose(0, 60, 60)
    lines = [f"{prose(seed, 30, 30)} {passage}" for seed in range(1, 201)]
    lines += [f"the {word} " * 30 for word in sorted(set(RARE_WORDS))[:200]]
    near_duplicates = [f"{prose(seed, 10, 10)} {passage}" for seed in range(201, 301)]
    drop_counts = collect_by_doc_id(
        drop_repeated_lines(documents(spark, lines + near_duplicates)),
        "n_dropped_lines",
    )
    assert drop_counts == {i: int(i > len(lines)) for i in range(500)}
    assert sum(pair_counts) < 10 * len(drop_counts)


def test_ngrams_of_unrelated_lines_are_not_persisted(spark, monkeypatch):
    """The vocabulary is so small that most trigrams occur in several lines."""
    written_tables = []
    original_write_new = workspace.write_new

    def spy_write_new(df, folder):
        written_df = original_write_new(df, folder)
        written_tables.append(
            (Path(urlparse(folder).path), written_df.columns, written_df.count())
        )
        return written_df

    monkeypatch.setattr(workspace, "write_new", spy_write_new)
    rng = random.Random(7)
    lines = [" ".join(rng.choices(RARE_WORDS[:30], k=100)) for _ in range(200)]
    assert collect_by_doc_id(
        drop_repeated_lines(documents(spark, lines)), "text"
    ) == dict(enumerate(lines))
    assert max(row_count for _, _, row_count in written_tables) == len(lines)
    assert not any(
        path.exists()
        for path, columns, row_count in written_tables
        if row_count and "codes" in columns
    )


def test_compares_all_candidate_pairs_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PAIRS_PER_PASS", 1)
    lines = [(n, f"{prose(n % 2, 10, 10)} w{n}") for n in range(10)]
    encoded_df = line_dedup._with_char_encodings(
        spark.createDataFrame(lines, "first int, line string")
    )
    pairs = [(left, right) for left in range(10) for right in range(left)]
    edges_df = line_dedup._links(
        spark.createDataFrame(pairs, "a int, b int"), encoded_df, 0.8
    )
    assert sorted(edges_df.collect()) == [
        (left, right) for left, right in pairs if left % 2 == right % 2
    ]


def generate_near_duplicate_lines(num_lines: int) -> list[str]:
    """Prefix one passage with rare and a few common words, at and just above the edit threshold."""
    rng = random.Random(8)
    common_words = ["the", "of", "and", "to", "in", "is"]
    passage = tokenize_words(prose(0, 26, 26)) + common_words
    lines = []
    for _ in range(num_lines):
        prefix = rng.sample(RARE_WORDS, rng.choice([7, 8, 9, 10, 12, 13]))
        for pos in rng.sample(range(len(prefix)), rng.randint(0, 4)):
            prefix[pos] = rng.choice(common_words)
        lines.append(" ".join(prefix + passage))
    return lines


def test_clusters_near_similarity_threshold_match_brute_force(spark, monkeypatch):
    """Whether two of these lines match depends on the positions of their common words."""
    monkeypatch.setattr(line_dedup, "FORMS_PER_TILE", 3)
    monkeypatch.setattr(line_dedup, "TRIAL_GROWTH", 3)
    lines = generate_near_duplicate_lines(300)

    def is_near_duplicate(left_idx: int, right_idx: int) -> bool:
        a = lines[left_idx].split()
        b = lines[right_idx].split()
        return 5 * edit_distance(a[:-32], b[:-32]) <= max(len(a), len(b))

    roots = find_components_brute_force(range(len(lines)), is_near_duplicate)
    assert 30 < len(set(roots.values())) < 200
    drop_counts = collect_by_doc_id(
        drop_repeated_lines(documents(spark, lines)), "n_dropped_lines"
    )
    assert drop_counts == {i: int(i != root) for i, root in roots.items()}


def test_comparisons_per_line_are_bounded_near_similarity_threshold(spark, monkeypatch):
    pair_counts = []
    original_links = line_dedup._links

    def spy_links(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_links", spy_links)
    lines = generate_near_duplicate_lines(1500)
    drop_repeated_lines(documents(spark, lines))
    _, *post_pivot_counts = pair_counts
    assert sum(post_pivot_counts) < 10 * len(lines)


def test_length_filter_prunes_candidate_pairs(spark, monkeypatch):
    """All four lines have the same set of words, and therefore the same fingerprint."""
    compared_pairs = set()
    original_links = line_dedup._links

    def spy_links(pairs_df, *args):
        compared_pairs.update(
            frozenset(pair) for pair in pairs_df.collect() if pair[0] != pair[1]
        )
        return original_links(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_links", spy_links)
    lines = [" ".join([prose(0, 10, 10)] * repeats) for repeats in (5, 6, 20, 21)]
    drop_counts = collect_by_doc_id(
        drop_repeated_lines(documents(spark, lines)), "n_dropped_lines"
    )
    assert drop_counts == {0: 0, 1: 1, 2: 0, 3: 1}
    assert len(compared_pairs) == 2


def test_shuffle_bytes_per_word_are_bounded_for_unrelated_lines(spark, tmp_path):
    texts = [prose(seed, 2000, 200) for seed in range(200)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents"))
    corpus_df = spark.read.parquet(str(tmp_path / "documents"))
    with stage_totals(spark) as metrics:
        result = collect_by_doc_id(drop_repeated_lines(corpus_df), "text")
    assert result == dict(enumerate(texts))
    assert 0 < metrics["bytes_shuffled"] < 11 * 2000 * len(texts)


def test_finds_near_duplicates_despite_tag_collisions(spark, monkeypatch):
    monkeypatch.setattr(word_runs, "TAG_BITS", 4)
    lines = [f"{prose(n // 2, 10, 10)} w{n}" for n in range(200)]
    drop_counts = collect_by_doc_id(
        drop_repeated_lines(documents(spark, lines)), "n_dropped_lines"
    )
    assert drop_counts == {n: n % 2 for n in range(200)}


def test_lines_at_similarity_threshold_match_regardless_of_duplicate_count(spark):
    lines, first_indices = [], []
    for copies in (1, 2, 8, 9, 30):
        for edited_copies in (1, 3, 20):
            words = tokenize_words(prose(len(lines), 20, 20))
            edited_words = [
                f"new{i}" if i % 5 == 2 else word for i, word in enumerate(words)
            ]
            first_indices.append(len(lines))
            lines += [" ".join(words)] * copies + [
                " ".join(edited_words)
            ] * edited_copies
    drop_counts = collect_by_doc_id(
        drop_repeated_lines(documents(spark, lines)), "n_dropped_lines"
    )
    assert drop_counts == {i: int(i not in first_indices) for i in range(len(lines))}


def test_frequent_passage_does_not_shuffle_one_row_per_ngram(spark):
    passage = prose(0, 350, 350)
    lines = [f"{prose(seed, 650, 650)} {passage}" for seed in range(1, 201)]
    with stage_totals(spark) as metrics:
        result = collect_by_doc_id(drop_repeated_lines(documents(spark, lines)), "text")
    assert result == dict(enumerate(lines))
    assert 0 < metrics["rows_shuffled"] < 1000 * len(lines)


def test_counts_frequent_and_rare_ngrams_exactly(spark, monkeypatch):
    """Sampling finds more n-grams than the broadcast limit, including some unique to one cluster."""
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 10)
    rng = random.Random(9)
    roots = dict.fromkeys(range(1, 50), 0)
    encoded_lines = [
        rng.choices(range(1, 200), k=30) + [500 + (n < 50)] * 5 for n in range(100)
    ]
    rows = [
        (form_id, len(word_codes), word_codes)
        for form_id, word_codes in enumerate(encoded_lines)
    ]
    forms_df = spark.createDataFrame(rows, "form long, words int, codes array<long>")
    clusters_df = spark.createDataFrame(list(roots.items()), "node long, root long")
    ngrams = word_runs.word_ngrams(forms_df, 1).select("form", "words", "run").collect()
    ngram_counts = Counter(row.run for row in ngrams)
    cluster_counts = Counter(
        ngram
        for ngram, _ in {(row.run, roots.get(row.form, row.form)) for row in ngrams}
    )
    expected = Counter(
        (*row, ngram_counts[row.run]) for row in ngrams if cluster_counts[row.run] > 1
    )
    assert (
        Counter(line_dedup._shared_shingles(forms_df, clusters_df, 1).collect())
        == expected
    )


def test_finds_near_duplicates_with_null_and_int32_doc_ids(spark):
    doc_ids = [None, -3, 7]
    corpus_df = documents(
        spark,
        [(doc_id, f"{prose(0, 20, 20)} w{n}") for n, doc_id in enumerate(doc_ids)],
    )
    result_df = drop_repeated_lines(
        corpus_df.selectExpr("int(doc_id) AS doc_id", "text")
    )
    assert collect_by_doc_id(result_df, "n_dropped_lines") == {None: 0, -3: 1, 7: 1}
