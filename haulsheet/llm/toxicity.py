"""Score toxicity by comparing toxic and ordinary (non-toxic) Kneser-Ney bigram models.

Both models map each word to its *stem*: its longest prefix whose frequency differs significantly
between the two classes. This generalizes from the variants of an insult in the labeled data to
related ones. Words without such a prefix map to the empty stem, so sampling noise from thousands of
neutral words does not outweigh the few discriminative ones. Each class has its own bigram counts.
They are discounted, and rare or unseen bigrams back off to continuation counts shared by both
classes.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cache, lru_cache, partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from haulsheet.llm.batches import map_text_bytes, shingle_hashes, normalize_words
from haulsheet.operators.skew import first_per_key
from haulsheet.sources.workspace import store, store_with

MAX_EXAMPLES = 20_000
DISCOUNT = 0.75
LONGEST_STEM = 16

# A prefix is a stem if a likelihood-ratio test (Dunning, 1993) gives at least MIN_EVIDENCE that its
# odds of being toxic differ from the baseline by more than MIN_FACTOR. Smaller factors come from
# the mix of languages and topics among the examples.
MIN_EVIDENCE = 15.0
MIN_FACTOR = 2.0

# Pseudocount of neutral words added to every text, so one word cannot dominate a short text's score.
PRIOR_WORDS = 50

CACHED_WORDS = 400_000

# Examples that share any of their bottom-k shingle hashes are treated as near duplicates.
_COPY_MARKS, _COPY_SHINGLE_WORDS = 3, 5

_CLASSES = ("toxic", "ordinary")

Bigram = tuple[bytes, bytes]


class KneserNey:
    """An interpolated Kneser-Ney bigram model for one class, over a vocabulary of stems."""

    def __init__(
        self, counts: Mapping[Bigram, int], continuation: Mapping[bytes, float]
    ):
        self.counts = counts
        self.continuation = continuation
        self.totals, self.followers = Counter(), Counter()
        for (prev_stem, _), count in counts.items():
            self.totals[prev_stem] += count
            self.followers[prev_stem] += 1

    def probability(self, prev_stem: bytes, stem: bytes) -> float:
        """Return the conditional probability of ``stem`` given ``prev_stem``."""
        if not (total := self.totals[prev_stem]):
            return self.continuation[stem]
        discounted = max(self.counts.get((prev_stem, stem), 0) - DISCOUNT, 0)
        return (
            discounted + DISCOUNT * self.followers[prev_stem] * self.continuation[stem]
        ) / total


def _make_bigram_counter(stems: frozenset[bytes]) -> Callable[[bytes], Counter[Bigram]]:
    """Return a function that counts a text's stem bigrams. The empty stem is the start token."""
    lengths = sorted(set(map(len, stems)), reverse=True)

    @lru_cache(CACHED_WORDS)
    def get_stem(word: bytes) -> bytes:
        word += b" "
        return next(word[:length] for length in lengths if word[:length] in stems)

    return lambda text: Counter(
        pairwise([b"", *map(get_stem, normalize_words(text).split())])
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration of their log-likelihood ratio."""

    stems: frozenset[bytes]
    toxic: KneserNey
    ordinary: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def _scorer(self) -> Callable[[bytes], tuple]:
        count_bigrams = _make_bigram_counter(self.stems)
        prob_fns = [cache(model.probability) for model in (self.toxic, self.ordinary)]

        def score(text: bytes) -> tuple:
            bigrams = count_bigrams(text)
            likelihoods = (
                sum(
                    (
                        count * math.log(prob_fn(*bigram))
                        for bigram, count in bigrams.items()
                    ),
                    0.0,
                )
                for prob_fn in prob_fns
            )
            return *likelihoods, bigrams.total()

        return score

    def likelihoods(self, text: Column) -> Column:
        """Return ``struct<toxic, ordinary, words>``: both log-likelihoods and the word count."""
        return map_text_bytes(
            self._scorer, text, "struct<toxic: double, ordinary: double, words: long>"
        )

    def chance(self, likelihoods: Column) -> Column:
        """Return the calibrated probability that a text with these log-likelihoods is toxic."""
        return 1 / (
            1 + exp(-(self.slope * _log_likelihood_ratio(likelihoods) + self.intercept))
        )


def _log_likelihood_ratio(likelihoods: Column) -> Column:
    """Return the smoothed per-word log-likelihood ratio of the toxic model to the ordinary one."""
    return (likelihoods.toxic - likelihoods.ordinary) / (
        likelihoods.words + PRIOR_WORDS
    )


def _sample_by_class(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, dict]:
    """Return ``doc_id, text, toxic`` for up to ``max_per_class`` ids per class, and class sizes."""
    valid_labels, class_sizes = store_with(
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic")),
        toxic=count_if("toxic"),
        ordinary=count_if(~col("toxic")),
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    toxic, ordinary = (
        valid_labels.filter(
            (col("toxic") == (name == "toxic"))
            & (uniform_hash * class_sizes[name] < 2 * max_per_class)
        )
        .orderBy(uniform_hash, "doc_id")
        .limit(max_per_class)
        for name in _CLASSES
    )
    sample = documents.select("doc_id", "text").join(
        broadcast(toxic.union(ordinary)), "doc_id"
    )
    return store(first_per_key(sample, ["doc_id"], [xxhash64("text")])), class_sizes


def _near_duplicate_signature(text: bytes) -> np.ndarray:
    hashes = shingle_hashes(normalize_words(text).split(), _COPY_SHINGLE_WORDS).view(
        np.int64
    )
    return np.sort(hashes)[:_COPY_MARKS]


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near duplicates of lower ids in each class, as they would inflate word significance."""
    signature = map_text_bytes(
        lambda: _near_duplicate_signature, col("text"), "array<long>"
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "mark"))
    hashes = examples.select("doc_id", "toxic", explode(signature).alias("mark"))
    duplicate_ids = store(
        hashes.withColumn("first", min_doc_id).filter("doc_id > first").select("doc_id")
    )
    return examples.join(broadcast(duplicate_ids), "doc_id", "anti")


def _distinct_words(text: bytes) -> list[bytes]:
    return list(dict.fromkeys(normalize_words(text).split()))


def _likelihood_ratio(toxic: Column, ordinary: Column, usual_odds: Column) -> Column:
    """Return the G-test statistic for a null of odds within ``MIN_FACTOR`` of ``usual_odds``."""
    total = toxic + ordinary
    min_rate, max_rate = (
        1 - 1 / (1 + usual_odds * MIN_FACTOR**power) for power in (-1, 1)
    )
    expected_rate = least(greatest(toxic / total, min_rate), max_rate)
    cells = ((toxic, total * expected_rate), (ordinary, total * (1 - expected_rate)))
    return 2 * sum(
        observed * log(greatest(observed, lit(1)) / expected)
        for observed, expected in cells
    )


def find_stems(
    examples: DataFrame, min_evidence: float = MIN_EVIDENCE
) -> frozenset[bytes]:
    """Find prefixes whose odds differ from their parent prefix's, or that refine a toxic parent.

    A parent is one character shorter. Each selected prefix is extended to the longest common prefix
    of its words, so related words pool their counts without matching words that merely start with
    the same letter. Words are terminated with a space and count once per example.
    """
    words = map_text_bytes(lambda: _distinct_words, col("text"), "array<string>")
    prefix_counts, class_totals = store_with(
        examples.select("toxic", explode(words).alias("word"))
        .groupBy(concat("word", lit(" ")).alias("word"))
        .agg(
            count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("ordinary")
        )
        .withColumn(
            "end", expr(f"explode(sequence(1, least(length(word), {LONGEST_STEM})))")
        )
        .groupBy(left("word", "end").alias("stem"))
        .agg(*(F.sum(name).alias(name) for name in _CLASSES)),
        **{
            name: expr(f"nvl(sum(if(length(stem) = 1, {name}, 0)), 0)")
            for name in _CLASSES
        },
    )
    sibling_window = Window.partitionBy(expr("left(stem, length(stem) - 1)"))
    sibling_odds = (F.sum("toxic").over(sibling_window) + 1) / (
        F.sum("ordinary").over(sibling_window) + 1
    )
    overall_odds = lit((class_totals["toxic"] + 1) / (class_totals["ordinary"] + 1))
    g_statistic = partial(_likelihood_ratio, col("toxic"), col("ordinary"))
    has_higher_odds = col("toxic") / (col("ordinary") + 1) > math.sqrt(
        MIN_FACTOR
    ) * col("sibling_odds")
    significant_prefixes = prefix_counts.withColumn(
        "sibling_odds", sibling_odds
    ).filter(
        (g_statistic(col("sibling_odds")) >= min_evidence)
        | (has_higher_odds & (g_statistic(overall_odds) >= min_evidence))
    )
    stems = (
        prefix_counts.join(
            broadcast(significant_prefixes.withColumnRenamed("stem", "start")),
            list(_CLASSES),
        )
        .filter("startswith(stem, start)")
        .groupBy("start")
        .agg(F.max("stem").alias("stem"))
    )
    return frozenset(row.stem.encode() for row in stems.collect()) | {b""}


def _fit_language_models(
    examples: DataFrame, stems: frozenset[bytes]
) -> Iterator[KneserNey]:
    """Fit the toxic and ordinary models, pooling continuation counts across both classes."""

    def make_extractor() -> Callable[[bytes], list]:
        count_bigrams = _make_bigram_counter(stems)
        return lambda text: [
            (*bigram, count) for bigram, count in count_bigrams(text).items()
        ]

    bigrams = map_text_bytes(
        make_extractor, col("text"), "array<struct<a: string, b: string, n: long>>"
    )
    counts = (
        examples.select("toxic", inline(bigrams)).groupBy("toxic", "a", "b").sum("n")
    )
    by_class = {True: {}, False: {}}
    for toxic, prev_stem, stem, count in counts.collect():
        by_class[toxic][prev_stem.encode(), stem.encode()] = count
    continuation_counts = Counter(
        [*stems, *(stem for _, stem in by_class[True] | by_class[False])]
    )
    total = continuation_counts.total()
    continuation = {stem: count / total for stem, count in continuation_counts.items()}
    return (
        KneserNey(bigram_counts, continuation) for bigram_counts in by_class.values()
    )


def _calibrate(
    margins: np.ndarray, toxic: np.ndarray, class_sizes: dict
) -> tuple[float, float]:
    """Fit slope and intercept by Platt scaling, adjusted to the full label set's class prior."""
    positives, negatives = toxic.sum(), (~toxic).sum()
    if not (positives and negatives and margins.any()):
        return 0.0, -math.log(2 + class_sizes["ordinary"] / (1 + class_sizes["toxic"]))
    target = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.array([margins, np.ones_like(margins)])
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(weights @ features / 2)) / 2
        hessian = features * (probs * (1 - probs) + 1e-4) @ features.T
        weights += np.linalg.lstsq(hessian, features @ (target - probs))[0] / 2
    prior_correction = math.log(
        class_sizes["toxic"] / class_sizes["ordinary"] * negatives / positives
    )
    return float(weights[0]), float(weights[1] + prior_correction)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_evidence: float = MIN_EVIDENCE,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that appear in ``labels`` (``doc_id, toxic``).

    At most ``max_examples`` ids per class are sampled by hash, with one text per id. This bounds
    the size of the model and of all broadcast or collected data. Null labels and ids are ignored,
    and an id with conflicting labels is treated as toxic. If either class has no examples, the
    model classifies nothing as toxic.
    """
    sample, class_sizes = _sample_by_class(documents, labels, max_examples)
    examples = _drop_near_duplicates(sample)
    stems = find_stems(examples, min_evidence)
    model = ToxicityModel(stems, *_fit_language_models(examples, stems))
    scored = examples.select(
        _log_likelihood_ratio(model.likelihoods(col("text"))).alias("margin"), "toxic"
    )
    margins, toxic = scored.toArrow().sort_by(
        [("margin", "ascending"), ("toxic", "ascending")]
    )
    slope, intercept = _calibrate(margins.to_numpy(), toxic.to_numpy(), class_sizes)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` and both per-word log-likelihoods for each row, using only its text.

    Null text and text without words get the intercept-only score and null log-likelihoods.
    """
    likelihoods = col("likelihoods")
    return documents.select(
        "doc_id", model.likelihoods(col("text")).alias("likelihoods")
    ).select(
        "doc_id",
        model.chance(likelihoods).alias("score"),
        *(
            try_divide(likelihoods[name], likelihoods.words).alias(
                f"{name}_log_likelihood"
            )
            for name in _CLASSES
        ),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below ``threshold``, without a shuffle."""
    return documents.filter(
        model.chance(model.likelihoods(documents["text"])) < threshold
    )
