"""Judge documents by how far they are from the usual prose of their language. Built-ins only.

Each document is reduced to two histograms: its characters by class, and its words by which of the
language's most common words they are. Both are compared with the language's reference by
Jensen-Shannon distance. Shouting, symbol soup and tables stand out in the first; keyword lists and
text in the wrong language in the second.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    length,
    lit,
    log2,
    lower,
    median,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from haulsheet.functions.expressions import bind
from haulsheet.llm.corpus import WORD_CHARACTER, split_words
from haulsheet.operators.skew import broadcast_if_small, top_per_key
from haulsheet.sources.workspace import store

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# A character belongs to the first class that matches it. White space and the rest are two more.
CHARACTER_CLASSES = {
    "small": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "capital": r"\p{L}",
    "digit": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#*%&!]]",
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COMMON_WORDS = 20
MIN_REFERENCE_DOCUMENTS = 10
MAX_CHARACTER_DISTANCE = 0.22
MAX_WORD_DISTANCE = 0.3

# Chance alone gives n draws a squared distance of about 0.18 * bins / n. A document is allowed
# several times that on top of the limits, so short ones are not rejected for being short.
NOISE_PER_BIN = 0.5

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sorted_trigrams(words: Column) -> Column:
    """Every run of three words with its position, sorted so that equal runs are neighbours."""
    count = greatest(size(words) - 2, lit(0))
    starts = F.slice(sequence(lit(0), count), 1, count).alias("start")
    shifted = (
        F.slice(words, at, count).alias(name) for at, name in enumerate("abc", start=1)
    )
    return sort_array(arrays_zip(*shifted, starts))


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs more than once."""

    def same(one: Column, other: Column) -> Column:
        return (one.c == other.c) & (one.b == other.b) & (one.a == other.a)

    def covered(at: Column) -> Column:
        return array(
            *(windows[at - back].start + n for back in (0, 1) for n in range(3))
        )

    repeats = F.filter(
        sequence(lit(1), size(windows) - 1),
        lambda at: same(windows[at], windows[at - 1]),
    )
    positions = array_distinct(flatten(transform(repeats, covered)))
    return when(size(windows) > 1, size(positions)).otherwise(0)


def _prepare_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, text`` without nulls in the last two. Documents need not have a ``lang``."""
    lang = col("lang").cast("string") if "lang" in documents.columns else lit("")
    return documents.select(
        "doc_id", coalesce(lang, lit("")).alias("lang"), expr("nvl(text, '') AS text")
    )


def _matching_words(pattern: Column) -> Column:
    """The lower-cased words of ``text`` that a pattern matches from end to end."""
    bounded = f"(?<!{WORD_CHARACTER})(?={WORD_CHARACTER})(?:%s)(?!{WORD_CHARACTER})"
    return regexp_extract_all(lower("text"), format_string(bounded, pattern), 0)


def common_words(documents: DataFrame, count: int = COMMON_WORDS) -> DataFrame:
    """``lang, vocabulary``: the words that occur in most of each language's documents."""
    spread = (
        _prepare_texts(documents)
        .select("lang", explode(array_distinct(split_words(col("text")))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top = top_per_key(spread, ["lang"], [desc("count"), "word"], count, "rank")
    return top.groupBy("lang").agg(sort_array(collect_list("word")).alias("vocabulary"))


def profile_documents(documents: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Each row's ``BASE_COLUMNS``, ``base_failed`` and two histograms, without a shuffle."""
    texts = (
        _prepare_texts(documents)
        .join(broadcast_if_small(vocabularies, max_rows=10_000), "lang", "left")
        .withColumn("vocabulary", expr("nvl(vocabulary, array())"))
        .withColumn("words", regexp_extract_all("text", lit(WORD), 0))
        .withColumn("ink", concat_ws("", "words"))
    )
    remains = ["text", "ink"]
    for name, characters in CHARACTER_CLASSES.items():
        texts = texts.withColumn(
            f"no_{name}", regexp_replace(remains[-1], f"{characters}+", "")
        )
        remains.append(f"no_{name}")
    parts = texts.select(
        "doc_id",
        "lang",
        "vocabulary",
        size("words").alias("n_words"),
        regexp_count("no_small", lit(SYMBOLS)).alias("n_symbols"),
        array(*map(length, remains)).alias("remaining"),
        _matching_words(concat_ws("|", "vocabulary")).alias("common"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        _sorted_trigrams(col("words")).alias("windows"),
    )
    counts = parts.withColumns(
        {
            "word_chars": col("remaining")[1],
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_repeat_words": _count_repeated_words(col("windows")),
        }
    ).selectExpr(
        "doc_id",
        "lang",
        *(f"CAST({name} AS long) AS {name}" for name in BASE_COLUMNS),
        "transform(remaining, (n, at) -> n - nvl(get(remaining, at + 1), 0)) AS characters",
        """array_append(
            transform(vocabulary, word -> size(common) - size(array_remove(common, word))),
            greatest(n_words - size(common), 0)
        ) AS words""",
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts.withColumn("base_failed", expr(failed))


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0.0), lambda total, count: total + count)


def _normalize_counts(counts: Column) -> Column:
    return bind(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def build_reference_histograms(profiles: DataFrame) -> DataFrame:
    """``lang, usual_characters, usual_words``: the histograms of each language's sound documents.

    Documents that fail the base rules are left out, and copies count once. Character shares are
    medians, which junk cannot move until it is half of a language; they are rounded so that the
    aggregate stays small. Words are summed, since most are absent from any one short document.
    """
    sound = (
        profiles.filter("NOT base_failed")
        .select("lang", "characters", "words")
        .distinct()
    )
    bins = sound.select(
        "lang",
        posexplode(
            arrays_zip(_normalize_counts(col("characters")).alias("share"), "words")
        ),
    )
    usual = bins.groupBy("lang", "pos").agg(
        median(F.round("col.share", 3)).alias("share"),
        F.sum("col.words").alias("words"),
        F.count("*").alias("documents"),
    )
    return (
        usual.filter(col("documents") >= MIN_REFERENCE_DOCUMENTS)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "share", "words"))).alias("bins"))
        .selectExpr(
            "lang",
            "array_compact(bins.share) AS usual_characters",
            "array_compact(bins.words) AS usual_words",
        )
    )


def jensen_shannon_distance(counts: Column, others: Column) -> Column:
    """The distance of two histograms: 0 if alike, 1 if disjoint, and null if either is empty."""

    def term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalize_counts(counts),
        _normalize_counts(others),
        lambda p, q: (term(p, q) + term(q, p)) / 2,
    )
    return sqrt(F.abs(_array_sum(terms)))


def _threshold_ratio(distance: str, counts: str, limit: float) -> Column:
    noise = try_divide(NOISE_PER_BIN * (size(counts) - 1), _array_sum(col(counts)))
    return zeroifnull(col(distance) ** 2 / (limit**2 + noise))


def assess_quality(
    documents: DataFrame,
    trusted: DataFrame | None = None,
    max_character_distance: float = MAX_CHARACTER_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """``doc_id``, the ``BASE_COLUMNS``, ``base_failed``, ``kept`` and both distances for each row.

    A document fails the base rules with under ``MIN_WORDS`` words, as null and empty ones have, or
    if over half of its words lie in three-word windows that it repeats. The others are kept unless
    one distance is over its limit, or both are near theirs. References come from all ``trusted``
    documents, by default from all documents. A null or missing ``lang`` is one more language. One
    with too few sound documents has no reference: distances are null, and only base rules apply.
    """
    vocabularies = store(common_words(documents if trusted is None else trusted))
    profiles = store(profile_documents(documents, vocabularies))
    examples = (
        profiles if trusted is None else store(profile_documents(trusted, vocabularies))
    )
    references = broadcast_if_small(
        store(build_reference_histograms(examples)), max_rows=10_000
    )
    measured = profiles.join(references, "lang", "left").withColumns(
        {
            "character_distance": jensen_shannon_distance(
                col("characters"), col("usual_characters")
            ),
            "word_distance": jensen_shannon_distance(col("words"), col("usual_words")),
        }
    )
    used = _threshold_ratio("character_distance", "characters", max_character_distance)
    used += _threshold_ratio("word_distance", "words", max_word_distance)
    return measured.withColumn("kept", ~col("base_failed") & (used <= 1)).select(
        "doc_id",
        *BASE_COLUMNS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )
