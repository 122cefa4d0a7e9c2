"""All credentials here are made up for the tests."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from haulsheet.llm import queries
from haulsheet.llm.secret_scan import RULES, SecretRule, find_secrets
from haulsheet.llm.trigrams import build_index, search_index, trigram_query
from tests.llm.support import EDGE_CASE_ROWS, collect_by_doc_id, documents
from tests.support import data_dir, read_rows

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_SECRETS = {
    "assign": "PassWord : 'not-real'",
    "access": "AKIA" + "EXAMPLE0" * 2,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\n"
    + "bm90IHJlYWw" * 4
    + "\n-----END",
    "jwt": "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9,
    "bearer": "Bearer " + "notreal" * 3,
    "url_password": "https://someone:notreal@example.com/",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0-notreal" * 2,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
}


def compute_reference_findings(text: str | None) -> tuple:
    rules = [
        ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[rule[0]] for rule in rules),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def matches_trigram_query(query, text: str) -> bool:
    if isinstance(query, tuple):
        return (all if query[0] == "and" else any)(
            matches_trigram_query(subquery, text) for subquery in query[1]
        )
    return query is None or query.to_bytes(3) in text.encode().lower()


PATTERNS = st.recursive(
    st.sampled_from(
        ["abc", "Bca", "a", "é", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda alternatives: f"(?:{'|'.join(alternatives)})"
        ),
        st.builds(
            "({}){}".format, inner, st.sampled_from(["?", "{0,2}", "{1,2}", "{2}"])
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=7,
)
TEXT_FRAGMENTS = st.sampled_from(["abc", "ABC", "Bca", "a", "b", "é", " "])
TEXTS = st.lists(TEXT_FRAGMENTS, max_size=12).map("".join)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(PATTERNS, st.lists(TEXTS, min_size=5, max_size=5))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = trigram_query(pattern)
    assert all(
        matches_trigram_query(query, text)
        for text in texts
        if re.search(pattern, text, re.ASCII)
    )


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) is None] == [
        "hex"
    ]


def test_index_search_returns_only_texts_with_matching_trigrams(spark):
    texts = ["a TOKEN", "tok", "en", "api_key AKIA", "nothing here"]
    corpus_df = documents(spark, texts)
    queries_by_kind = {rule.kind: trigram_query(rule.pattern) for rule in RULES[:2]}
    candidates_df = search_index(build_index(corpus_df.coalesce(1)), queries_by_kind)
    kinds_by_id = collect_by_doc_id(
        corpus_df.join(candidates_df, xxhash64("text") == candidates_df.digest), "names"
    )
    assert {doc_id: sorted(kinds) for doc_id, kinds in kinds_by_id.items()} == {
        0: ["assign"],
        3: ["access", "assign"],
    }


def test_sample_and_edge_case_texts_match_full_scan(spark, tmp_path):
    edge_case_texts = [
        "token:token:abcdefg",
        f"🙂é secret={FAKE_SECRETS['access']} apikey={FAKE_SECRETS['hex']}",
        "toKen = abcdefgh, token = short, AKIA123 " + "a" * 23,
    ]
    sample_rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir("sf0.01"), "documents")
    ]
    rows = sample_rows + EDGE_CASE_ROWS + [(7000, text) for text in edge_case_texts] * 2
    documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.secret_spans(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, result)) == Counter(
        (doc_id, *compute_reference_findings(text)) for doc_id, text in rows
    )
    assert sum(row.n_assign for row in result) > 10


def test_each_rule_detects_its_secret_with_prebuilt_index(spark):
    corpus_df = documents(
        spark, [f"ü {secret} more" for secret in FAKE_SECRETS.values()]
    )
    spans = collect_by_doc_id(
        find_secrets(corpus_df, index=build_index(corpus_df)), "spans"
    )
    assert [[span.kind for span in spans[n]] for n in range(len(spans))] == [
        [kind] for kind in FAKE_SECRETS
    ]


@pytest.mark.parametrize("pattern", [r"\d{4}", r"pin \d{4}"])
def test_supports_scan_only_and_index_only_rule_sets(spark, pattern):
    findings_df = find_secrets(
        documents(spark, ["pin 1234", "pin"]), [SecretRule("pin", pattern)]
    )
    spans = collect_by_doc_id(findings_df, "spans")
    assert [[span.end for span in spans[n]] for n in (0, 1)] == [[8], []]


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark):
    texts = ["🙂 Token = 'abcdef'", "password=short"]
    spans = collect_by_doc_id(find_secrets(documents(spark, texts)), "spans")
    assert spans == {0: [("assign", 2, 17)], 1: []}
