"""Find credentials in documents, using a trigram index to prefilter the texts each rule scans."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulsheet.llm.batches import slice_batches, text_bytes
from haulsheet.llm.corpus import row_key
from haulsheet.llm.trigrams import build_index, search_index, trigram_query, trigrams_of
from haulsheet.operators.skew import lookup_join, bloom_prefilter
from haulsheet.sources.workspace import store


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: matches of ``pattern`` whose ``group`` is at least ``min_length`` long.

    Matches are leftmost and non-overlapping. Character classes and case folding are ASCII-only.
    The reported span covers the capture group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common keys and tokens.
SHAPE_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]{32,})",
        1,
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\b[Bb]earer ([\w.~+/-]{20,}=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
)

RULES = GENERIC_RULES + SHAPE_RULES

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "rule": pa.int32(),
            "end": pa.int64(),
            "kind": pa.string(),
        }
    )
)


def _verify_batches(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    compiled = {
        r.kind: (i, r, re.compile(r.pattern, re.ASCII)) for i, r in enumerate(rules)
    }

    def find_spans(text: str, kinds: list[str]) -> Iterator[tuple]:
        for rule_index, rule, pattern in map(compiled.get, kinds):
            for match in pattern.finditer(text):
                start, end = match.span(rule.group)
                if end - start >= rule.min_length:
                    start, end = match.span() if rule.whole_match else (start, end)
                    yield start, rule_index, end, rule.kind

    for batch in slice_batches(batches):
        rows = zip(batch["text"].to_pylist(), batch["names"].to_pylist())
        spans = [
            list(find_spans(text.decode(errors="replace"), kinds))
            for text, kinds in rows
        ]
        yield batch.select(["row"]).append_column("spans", pa.array(spans, _SPANS_TYPE))


def _verify(candidates: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run the rules listed in each row's ``names`` and return the matches as ``row, spans``."""
    return candidates.select("row", "text", "names").mapInArrow(
        partial(_verify_batches, rules),
        "row struct<id: long, digest: long>,"
        "spans array<struct<start: long, rule: int, end: long, kind: string>>",
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id, spans`` for every row. Null and empty texts have no spans.

    A span is ``kind, start, end``, with offsets in code points and an exclusive end. Spans are
    sorted by start and then by rule order, and spans of different kinds may overlap. A rule with no
    required trigrams scans every text. Other rules scan only their candidates from ``index``, a
    full ``trigrams.build_index`` of these documents. If omitted, an index is built for these rules.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("Each rule needs a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query is not None
    }
    if index is None:
        index = store(
            build_index(
                documents, set().union(*map(trigrams_of, indexed_queries.values()))
            )
        )
    candidates = store(search_index(index, indexed_queries))
    texts = documents.select(
        row_key(documents).alias("row"), text_bytes(col("text")).alias("text")
    ).withColumn("digest", col("row.digest"))
    verified = _verify(
        bloom_prefilter(texts, candidates, ["digest"]).join(candidates, "digest"), rules
    )
    unindexed_kinds = lit(
        [kind for kind in queries if kind not in indexed_queries]
    ).cast("array<string>")
    scanned = _verify(texts.withColumn("names", unindexed_kinds), rules)
    return lookup_join(
        scanned, verified.distinct().toDF("row", "verified"), ["row"]
    ).selectExpr(
        "row.id AS doc_id",
        """transform(
            sort_array(concat(spans, nvl(verified, array()))),
            span -> named_struct('kind', span.kind, 'start', span.start, 'end', span.end)
        ) AS spans""",
    )
