"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

A line's *form* is its normalized sequence of words: lower-cased, without punctuation. Two forms are
linked if their word-level edit similarity is at least ``min_similarity``. The search has no false
negatives.

A prefilter first drops the forms that share too few shingles (word n-grams) with the corpus to have
a link, which is most of them. The rest are bucketed. LSH on SimHash blocks of their distinct words
and on MinHashes of their shingles builds initial connected components of close duplicates. Prefix
filtering on the rarest shingles or words then finds every candidate pair across components.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    arrays_zip,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    max_by,
    nvl,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from haulsheet.functions.expressions import bind, pushdown_barrier
from haulsheet.llm.components import connected_components
from haulsheet.llm.corpus import deduplicate_documents, split_words, row_key
from haulsheet.llm.word_runs import (
    form_tag,
    ngram_count,
    shared_ngram_counts,
    word_ngrams,
)
from haulsheet.operators.skew import (
    BROADCAST_ROWS,
    lookup_join,
    hint_shuffle_join,
    bloom_prefilter,
)
from haulsheet.sources.workspace import store, store_with, stored_briefly, with_setting

BITS = 64
BLOCKS = 4
MAX_DISTANCE = 2
MIN_SIMILARITY = 0.8
SHINGLE_WORDS = 3
PREFILTER_SHINGLE_WORDS = 4
NUM_MINHASHES = 3
FORM_SAMPLE_STRIDE = 16
CHUNK_WORDS = 400
LARGE_BUCKET_THRESHOLD = 16
TRIAL_GROWTH = 16
SKETCH_LONGS = 32
FORMS_PER_TILE = 1000
PAIRS_PER_PASS = 500_000
BROADCAST_LINES = 1_000_000
ROW_GROUP_BYTES = 4 << 20


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> (BITS - 1) << BITS)).cast("long")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Explode documents into ``place, line`` rows.

    The pushdown barrier on the row key avoids rehashing the whole text for each line.
    """
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    rows = documents.select(pushdown_barrier(row_key(documents)).alias("row"), "text")
    return rows.select("row", exploded).select(
        struct("row", "line_no").alias("place"), "line"
    )


def _encode_lines(
    lines: DataFrame, hash_fn: Callable[[Column], Column], *keys: str
) -> DataFrame:
    """Hash each word and return ``keys, form, words, codes``, skipping lines with no words."""
    return (
        lines.select(*keys, pushdown_barrier(split_words(col("line"))).alias("plain"))
        .filter("size(plain) > 0")
        .withColumns({"form": xxhash64("plain"), "words": size("plain")})
        .withColumn("codes", transform("plain", lambda word: hash_fn(word)))
        .drop("plain")
    )


def _compute_simhashes(encoded: DataFrame, *keys: str) -> DataFrame:
    """Compute the SimHash of each line's distinct 64-bit word hashes. ``keys`` identify a line.

    A line's words are in one partition, so their votes are aggregated before the shuffle. Each half
    of a long counts the votes for one bit. Subtracting a majority from half the word count goes
    negative and flips the top bit. A guard bit keeps the lower half from borrowing from the upper.
    """
    top_bit = BITS // 2 - 1
    ones, guard = 2 << top_bit | 1, 1 << top_bit
    sums = ", ".join(
        f"sum(shiftright(code, {bit}) & {ones})" for bit in range(top_bit, -1, -1)
    )
    majority = f"shiftright(((voters div 2 * {ones} | {guard}) - tally) ^ {guard}, {top_bit}) & {ones}"
    bits = f"aggregate(tallies, 0L, (bits, tally) -> shiftleft(bits, 1) | {majority})"
    return (
        encoded.selectExpr(*keys, "explode(array_distinct(codes)) AS code")
        .groupBy(*keys)
        .agg(expr(f"array({sums}) AS tallies"), count("*").alias("voters"))
        .selectExpr(*keys, f"{bits} AS fingerprint")
    )


def fingerprint_lines(documents: DataFrame) -> DataFrame:
    """Return ``place, form, fingerprint`` for each line that has at least one word.

    Input rows are deduplicated first. ``place`` holds the row key and line number, and ``form`` is
    a 64-bit hash of the line's words.
    """
    encoded = _encode_lines(
        _explode_lines(deduplicate_documents(documents)), xxhash64, "place"
    )
    return _compute_simhashes(encoded, "place", "form")


def _bucket_keys(fingerprint: Column, blocks: int, max_distance: int) -> Column:
    """Return an LSH bucket key for each combination of ``blocks - max_distance`` blocks."""
    if not 0 <= max_distance < blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than max_distance, and at most {BITS}"
        )
    masks = [
        (1 << BITS * (n + 1) // blocks) - (1 << BITS * n // blocks)
        for n in range(blocks)
    ]
    key_masks = (
        _signed_long_literal(sum(subset))
        for subset in combinations(masks, blocks - max_distance)
    )
    return array(*(xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in key_masks))


def _max_edits(words: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance allowed, given the word count of the longer form."""
    return floor(words * (1 - min_similarity) + 1e-9).cast("int")


def _shingle_width(max_width: int, min_similarity: float) -> int:
    """Return the largest shingle width, up to ``max_width``, for which ``_prefix_length`` holds.

    A longer match is allowed more edits, but its extra words are insertions, which each break one
    fewer shingle. The width is capped so that these effects cancel out and at least one shingle
    always stays intact.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    return max(n for n in range(1, max_width + 1) if n * (1 - min_similarity) <= 1)


def _count_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Return ``run, uses``: the total count of each shingle found in multiple components."""
    is_shared = expr("min(root) != max(root) AS several")
    counts = shingles.groupBy("run").agg(count("*").alias("uses"), is_shared)
    return counts.filter("several").drop("several")


def _frequent_shingles(forms: DataFrame, width: int) -> DataFrame:
    """Return the top shingles in a 1-in-``FORM_SAMPLE_STRIDE`` sample, capped to broadcast size."""
    sample = forms.filter(f"pmod(form, {FORM_SAMPLE_STRIDE}) = 0")
    recurring = word_ngrams(sample, width).groupBy("run").count().filter("count > 1")
    return store(
        recurring.orderBy(desc("count"), "run").limit(BROADCAST_ROWS).select("run")
    )


def _shared_shingles(forms: DataFrame, components: DataFrame, width: int) -> DataFrame:
    """Return ``form, words, run, uses`` for each occurrence of a shingle shared across components.

    To avoid skew on boilerplate phrases, frequent shingles are aggregated map-side and only the
    rest are shuffled. Both counts are exact: the sample only decides which path a shingle takes.
    """
    frequent = broadcast(_frequent_shingles(forms, width))
    shingles = word_ngrams(_with_component_root(forms, components), width)
    counts = broadcast(
        store(_count_shared_shingles(shingles.join(frequent, "run", "semi")))
    )
    window = Window.partitionBy("run")
    columns = ["form", "words", "run", "uses"]
    is_shared = F.min("root").over(window) != F.max("root").over(window)
    rare = (
        shingles.join(frequent, "run", "anti")
        .withColumns({"uses": count("*").over(window), "several": is_shared})
        .filter("several")
        .select(columns)
    )
    return (
        word_ngrams(forms, width)
        .join(counts, "run")
        .select(columns)
        .union(rare.repartition("form"))
    )


def _prefix_length(num_shared: Column, width: int, min_similarity: float) -> Column:
    """Return how many shared shingles to index so that any similar form contains one of them.

    A form has no link if the result is not positive. An edit breaks at most ``width`` shingles, and
    the shingles unique to the form must be among those broken.
    """
    num_unique = ngram_count(col("words"), width) - num_shared
    return _max_edits(width * col("words"), min_similarity) + 1 - num_unique


def _prefilter_forms(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``form, occurrences, first, linkable`` for each duplicated or linkable form.

    A form is ``linkable`` if it shares enough shingles with other forms to be similar to one. The
    count cannot distinguish forms whose tags collide, so all of those pass.
    """
    width = _shingle_width(PREFILTER_SHINGLE_WORDS, min_similarity)
    tagged = lines.select(form_tag().alias("tag"), "form", "words", "place")
    is_long_enough = _max_edits(col("words") + 1, min_similarity) > 0
    has_enough_overlap = (
        _prefix_length(expr("nvl(shared, 0) div lines"), width, min_similarity) > 0
    )
    candidate_tags = store(
        tagged.unionByName(shared_ngram_counts(lines, width), allowMissingColumns=True)
        .groupBy("tag")
        .agg(
            count("form").alias("lines"),
            F.max("words").alias("words"),
            F.sum("count").alias("shared"),
            (F.min("form") != F.max("form")).alias("mixed"),
        )
        .withColumn("linkable", col("mixed") | is_long_enough & has_enough_overlap)
        .filter("linkable OR lines > 1")
        .select("tag", "linkable")
    )
    return (
        bloom_prefilter(tagged, candidate_tags, ["tag"])
        .groupBy("form")
        .agg(count("*").alias("occurrences"), F.min("place").alias("first"))
        .join(hint_shuffle_join(candidate_tags), form_tag() == col("tag"))
        .drop("tag")
    )


def _prefix_shingles(
    shared_shingles: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Return ``form, bucket, onward`` for the shingles in each form's prefix.

    Shingles are ranked in one global order, rarest first, so the first one that two similar forms
    share is in both prefixes. Every occurrence takes a rank, so a repetitive line need not index
    its common shingles. ``onward`` counts the form's shingles from this one on, which bounds the
    overlap if no earlier shingle is shared.

    ``bucket`` packs the log frequency above the shingle hash, since longs sort much faster than
    structs. Rows are grouped by ``form`` alone for the same reason. The input should be partitioned
    by form.
    """
    prefix_length = _prefix_length(size("shared"), width, min_similarity)
    bucket = expr("shiftleft(floor(8 * log2(uses)), 54) | shiftrightunsigned(run, 10)")
    return (
        shared_shingles.select("form", "words", bucket.alias("bucket"))
        .groupBy("form")
        .agg(F.max("words").alias("words"), collect_list("bucket").alias("shared"))
        .filter(prefix_length > 0)
        .withColumn("rarest", F.slice(sort_array("shared"), 1, prefix_length))
        .selectExpr("form", "rarest", "size(shared) AS runs")
        .selectExpr("*", "posexplode_outer(rarest) AS (rank, bucket)")
        .filter("NOT bucket <=> get(rarest, rank - 1)")
        .selectExpr("form", "bucket", "runs - rank AS onward")
    )


def _bucket_members(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets and deduplicate buckets with the same forms, keeping the rarest."""
    entries = store(entries)
    buckets = store(
        entries.groupBy("bucket")
        .agg(
            count("*").alias("forms"),
            bit_xor("form").alias("digest"),
            F.max("onward").alias("onward"),
        )
        .filter("forms > 1")
        .groupBy("forms", "digest")
        .agg(max_by("bucket", "onward").alias("bucket"))
    )
    return (
        bloom_prefilter(entries, buckets, ["bucket"])
        .join(buckets, "bucket")
        .select(entries.columns)
    )


def _hash_word_occurrences(forms: DataFrame) -> DataFrame:
    """Return ``form, words, root, run``, hashing each word with its occurrence number in the form.

    Even a word found in every line then yields rare hashes where it is repeated unusually often.
    """
    keys = ["form", "words", "root"]
    words = forms.repartition("form").select(*keys, explode("codes").alias("code"))
    return (
        store(words.groupBy(*keys, "code").count())
        .selectExpr(*keys, "code", "explode(sequence(1L, count)) AS nth")
        .selectExpr(*keys, "xxhash64(code, nth) AS run")
    )


def _build_sketches(words: DataFrame) -> DataFrame:
    """Return ``form, sketch``: a fixed-size bitmap in which each word occurrence sets one bit."""
    slot = f"pmod(shiftright(run, 6), {SKETCH_LONGS})"
    bit = "shiftleft(1L, int(run & 63))"
    longs = (expr(f"bit_or(if({slot} = {n}, {bit}, 0L))") for n in range(SKETCH_LONGS))
    return words.groupBy("form").agg(array(*longs).alias("sketch"))


def _encode_words_as_chars(hashes: Column, shift: int) -> Column:
    """Encode each word as one character, so that ``levenshtein`` counts word-level edits.

    Each character is a four-byte UTF-8 sequence that holds 18 bits of the word's hash.
    """
    characters = transform(
        hashes,
        lambda word: F.hex(
            shiftright(word, shift).bitwiseAND(0x3F3F3F).bitwiseOR(0xF1808080)
        ),
    )
    return unhex(concat_ws("", characters)).cast("string")


def _with_char_encodings(
    lines: DataFrame, columns: Sequence[str] = ("first",)
) -> DataFrame:
    """Return ``columns`` and ``spellings``: two encodings per line, with different collisions."""
    encodings = array(
        *(_encode_words_as_chars(col("codes"), shift) for shift in (0, 32))
    )
    return _encode_lines(lines, xxhash64, *lines.columns).select(
        *columns, encodings.alias("spellings")
    )


def _is_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two encoded lines reach ``min_similarity``, defined as 1 - distance / words.

    Exact edit distance takes quadratic time. Summing it over chunks gives a linear-time upper
    bound, which is enough to accept most near-duplicates of a long line. The cost also grows with
    the edit limit, so a quarter of the limit is tried first to accept close duplicates cheaply.
    """
    max_words = (greatest(octet_length(left), octet_length(right)) / 4).cast("int")
    max_edits = _max_edits(max_words, min_similarity)

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        chunks = (
            substr(encoding, start, lit(CHUNK_WORDS)) for encoding in (left, right)
        )
        return acc + levenshtein(*chunks)

    def is_within_distance(limit: Column) -> Column:
        return call_function("levenshtein", left, right, limit) >= 0

    upper_bound = aggregate(
        sequence(lit(1), max_words, lit(CHUNK_WORDS)), lit(0), add_chunk_distance
    )
    exact_check = is_within_distance(shiftright(max_edits, 2)) | is_within_distance(
        max_edits
    )
    return when(
        (max_words > 2 * CHUNK_WORDS) & (upper_bound <= max_edits), True
    ).otherwise(exact_check)


def _links(pairs: DataFrame, spellings: DataFrame, min_similarity: float) -> DataFrame:
    """Deduplicate candidate pairs across buckets and return those that are similar.

    Pairs are shuffled along with their encodings, so they are verified in batches whose size scales
    with the number of forms. Only one batch is on disk at a time.
    """
    distinct_pairs = pairs.toDF("one", "other").filter("one != other").distinct()
    distinct_pairs, totals = store_with(distinct_pairs, pairs=count("*"))
    num_batches = 1 + totals["pairs"] // max(PAIRS_PER_PASS, 2 * spellings.count())
    encoding_pairs = arrays_zip("ones", "others")
    is_similar = forall(
        encoding_pairs, lambda pair: _is_similar(pair.ones, pair.others, min_similarity)
    )

    def verify_batch(batch_id: int) -> DataFrame:
        batch = distinct_pairs.filter(
            f"pmod(xxhash64(one, other), {num_batches}) = {batch_id}"
        )
        for side in ("one", "other"):
            batch = batch.join(spellings.toDF(side, f"{side}s"), side)
        return batch.filter(is_similar).select("one", "other")

    stored_batches = (
        store(verify_batch(batch_id)) for batch_id in range(1, num_batches)
    )
    return reduce(DataFrame.union, stored_batches, verify_batch(0))


def _passes_length_filter(min_similarity: float) -> Column:
    """Check whether the lengths of two distinct forms, ``line`` and ``other``, allow a match."""
    min_edits = expr("greatest(abs(line.words - other.words), 1)")
    return min_edits <= _max_edits(
        greatest("line.words", "other.words"), min_similarity
    )


def _pairs_with_pivots(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each member with its bucket's most frequent form, to build components in linear time.

    Ties go to the shortest form, since it adds the least to what the members have in common.
    """
    pivot = expr("max(struct(occurrences, -words, form, words)) AS other")
    pivots = (
        members.groupBy("bucket")
        .agg(pivot, count("*").alias("forms"))
        .filter("forms > 1")
    )
    lines = members.selectExpr("bucket", "struct(form, words) AS line")
    pairs = lookup_join(lines, pivots, ["bucket"], "inner").filter(
        _passes_length_filter(min_similarity)
    )
    return pairs.select("line.form", "other.form")


def _with_component_root(forms: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each form's component. An unlinked form is its own root."""
    with_roots = forms.join(
        hint_shuffle_join(components.toDF("form", "root")), "form", "left"
    )
    return with_roots.withColumn("root", nvl("root", "form"))


def _unresolved_members(
    members: DataFrame, forms: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds ``words``, the bucket size ``forms``, and ``family``, a component key that sorts by size.
    ``rivals`` counts the bucket's members in higher-sorting components, which are the ones this
    member must be compared with.
    """
    form_components = lookup_join(
        _with_component_root(forms, components),
        components.groupBy("root").count(),
        ["root"],
    )
    form_components = form_components.selectExpr(
        "form", "words", "nvl(count, 0) AS size", "root"
    )
    members = store(members.join(hint_shuffle_join(form_components), "form"))
    window = Window.partitionBy("bucket")
    num_candidates = F.sum("count").over(
        window.orderBy(desc("size"), desc("root"))
    ) - col("count")
    mixed_buckets = (
        members.groupBy("bucket", "size", "root")
        .count()
        .withColumns({"forms": F.sum("count").over(window), "rivals": num_candidates})
        .filter("forms > count")
        .drop("size", "count")
    )
    unresolved = lookup_join(members, mixed_buckets, ["bucket", "root"], "inner")
    return store(
        unresolved.withColumn("family", struct("size", "root")).drop("size", "root")
    )


def _is_candidate_pair(width: int, min_similarity: float) -> Column:
    """Check whether ``line`` must be compared with ``other``.

    The positional filter assumes they were joined on the first shingle they share.
    """
    max_words = greatest("line.words", "other.words")
    min_overlap = ngram_count(max_words, width) - width * _max_edits(
        max_words, min_similarity
    )
    return (
        expr("line.family < other.family")
        & _passes_length_filter(min_similarity)
        & (least("line.onward", "other.onward") >= min_overlap)
    )


def _max_word_overlap(left: str, right: str) -> Column:
    """Return a sketch-based upper bound on how many words of ``left`` occur in ``right``."""
    missing_bits = (
        f"zip_with({left}.sketch, {right}.sketch, (own, its) -> bit_count(own & ~its))"
    )
    return expr(
        f"aggregate({missing_bits}, {left}.words, (words, bits) -> words - bits)"
    )


def _pairs_in_small_buckets(
    members: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Self-join on bucket to find unconnected pairs that may share enough shingles."""
    return (
        members.filter("rivals > 0")
        .alias("line")
        .join(hint_shuffle_join(members).alias("other"), "bucket")
        .filter(_is_candidate_pair(width, min_similarity))
        .select("line.form", "other.form")
    )


def _pairs_in_large_buckets(
    members: DataFrame,
    sketches: DataFrame,
    stride: int,
    width: int,
    min_similarity: float,
) -> DataFrame:
    """Return the ``line``, ``other`` candidate pairs in large buckets, with their sketches.

    Shingle buckets and ``by_word`` buckets each cover all of a form's links, so it probes whichever
    kind has fewer candidates. Shingles separate lines made of common words, while words separate
    lines that only quote the same passage. One in every ``stride`` forms is indexed.

    Members with equal ``words`` and ``onward`` form a group (``shelf``) and are pruned together.
    Large groups are salted by ``tile`` to spread them over many tasks.
    """
    group_keys = ["bucket", "words", "onward"]
    sampled = members.filter(f"pmod(xxhash64(form), {stride}) = 0")
    groups = sampled.groupBy(*group_keys).agg(
        F.max("family").alias("family"),
        F.ceil(count("*") / FORMS_PER_TILE).alias("tiles"),
    )
    use_word_buckets = expr("sum(if(by_word, -rivals, rivals)) > 0 AS by_word")
    word_filter, shingle_filter = (
        _is_candidate_pair(n, min_similarity) for n in (1, width)
    )
    probes = (
        members.filter("rivals > 0")
        .join(
            hint_shuffle_join(members.groupBy("form").agg(use_word_buckets)),
            ["form", "by_word"],
        )
        .alias("line")
        .join(hint_shuffle_join(groups).alias("other"), "bucket")
        .filter(when(col("by_word"), word_filter).otherwise(shingle_filter))
        .selectExpr(
            "line.form",
            "line.words",
            "line.family",
            "xxhash64(bucket, other.words, other.onward) AS shelf",
            "explode(sequence(0L, tiles - 1)) AS tile",
        )
    )
    indexed = lookup_join(
        sampled, hint_shuffle_join(groups.drop("family")), group_keys, "inner"
    ).select(
        "form",
        "words",
        "family",
        xxhash64(*group_keys).alias("shelf"),
        pmod("form", "tiles").alias("tile"),
    )
    probes = store(probes)
    sides = probes, bloom_prefilter(indexed, probes, ["shelf"])
    left, right = (side.join(hint_shuffle_join(sketches), "form") for side in sides)
    joined = left.alias("line").join(
        hint_shuffle_join(right).alias("other"), ["shelf", "tile"]
    )
    return joined.filter("line.family < other.family")


def _filter_by_word_overlap(candidates: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the pairs of forms whose sketches allow enough word overlap to be similar."""
    max_words = greatest("line.words", "other.words")
    max_overlap = least(
        _max_word_overlap("line", "other"), _max_word_overlap("other", "line")
    )
    filtered = candidates.filter(
        max_words - max_overlap <= _max_edits(max_words, min_similarity)
    )
    return filtered.select("line.form", "other.form")


def _num_sampling_rounds(members: DataFrame) -> int:
    """Choose the number of sampling rounds so the first has no more comparisons than members.

    Each round scans all members, which is not worthwhile when there are few comparisons anyway.
    """
    candidate_sums = "sum(if(by_word, rivals, 0)), sum(if(by_word, 0, rivals))"
    forms = members.groupBy("form").agg(
        expr(f"least({candidate_sums}) meetings"), expr("count(*) rows")
    )
    pairs_per_member = forms.selectExpr(
        "greatest(sum(meetings) / sum(rows), 1)"
    ).first()[0]
    return (
        ceil(log(pairs_per_member, TRIAL_GROWTH))
        if pairs_per_member > TRIAL_GROWTH
        else 0
    )


def _merge_components(
    shingle_entries: DataFrame,
    forms: DataFrame,
    spellings: DataFrame,
    components: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Merge all components that have a link between them.

    One link is enough to join a component, so large buckets are first probed against growing
    samples of their members. The final round covers every member, but few forms still need to probe.
    """
    width = _shingle_width(SHINGLE_WORDS, min_similarity)

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        return connected_components(
            components.union(_links(pairs, spellings, min_similarity))
        )

    unresolved = _unresolved_members(shingle_entries, forms, components)
    is_large = col("forms") > LARGE_BUCKET_THRESHOLD
    small_bucket_pairs = _pairs_in_small_buckets(
        unresolved.filter(~is_large), width, min_similarity
    )
    max_bucket_size = unresolved.agg(F.max("forms")).first()[0] or 0
    if max_bucket_size <= LARGE_BUCKET_THRESHOLD:
        return verify_and_merge(small_bucket_pairs)

    shingle_entries = unresolved.filter(is_large).select(shingle_entries.columns)
    form_keys = shingle_entries.select("form").distinct()
    large_bucket_forms = store(
        bloom_prefilter(forms, form_keys, ["form"]).join(
            hint_shuffle_join(form_keys), "form"
        )
    )
    words = _hash_word_occurrences(_with_component_root(large_bucket_forms, components))
    shared_words = lookup_join(
        words, hint_shuffle_join(_count_shared_shingles(words)), ["run"], "inner"
    )
    word_entries = _prefix_shingles(shared_words.repartition("form"), 1, min_similarity)
    entries = store(
        shingle_entries.withColumn("by_word", lit(False)).union(
            word_entries.select("*", lit(True))
        )
    )
    sketches = store(_build_sketches(words))
    members = _unresolved_members(entries, large_bucket_forms, components)
    for rounds_left in range(_num_sampling_rounds(members), -1, -1):
        candidates = _pairs_in_large_buckets(
            members, sketches, TRIAL_GROWTH**rounds_left, width, min_similarity
        )
        pairs = _filter_by_word_overlap(candidates, min_similarity)
        components = verify_and_merge(
            pairs if rounds_left else pairs.union(small_bucket_pairs)
        )
        if rounds_left:
            members = _unresolved_members(entries, large_bucket_forms, components)
    return components


def _lsh_candidate_pairs(
    forms: DataFrame, block_keys: Column, min_similarity: float
) -> DataFrame:
    """Generate a few likely candidate pairs per form from SimHash blocks and MinHashes."""
    keys = ["form", "words", "occurrences"]
    minhashes = array(
        *(F.min(xxhash64("run", lit(seed))) for seed in range(NUM_MINHASHES))
    )
    minhash_buckets = (
        word_ngrams(forms, _shingle_width(PREFILTER_SHINGLE_WORDS, min_similarity))
        .groupBy(*keys)
        .agg(minhashes)
    )
    simhash_buckets = _compute_simhashes(forms, *keys).select(
        *keys, block_keys.alias("buckets")
    )
    members = store(simhash_buckets.union(minhash_buckets)).select(
        *keys, explode("buckets").alias("bucket")
    )
    return _pairs_with_pivots(members, min_similarity)


def _find_near_duplicates(
    forms: DataFrame, block_keys: Column, min_similarity: float
) -> DataFrame:
    """Return the ``first`` position of each form that is not the earliest in its component."""
    width = _shingle_width(SHINGLE_WORDS, min_similarity)
    spellings = forms.select("form", "spellings")
    forms = forms.drop("spellings")
    lsh_pairs = _lsh_candidate_pairs(forms, block_keys, min_similarity)
    components = connected_components(_links(lsh_pairs, spellings, min_similarity))
    shared_shingles = _shared_shingles(forms, components, width)
    shingle_entries = store(
        _bucket_members(_prefix_shingles(shared_shingles, width, min_similarity))
    )
    with_roots = _with_component_root(
        forms,
        _merge_components(
            shingle_entries, forms, spellings, components, min_similarity
        ),
    )
    earliest = with_roots.groupBy("root").agg(F.min("first").alias("earliest"))
    return (
        lookup_join(with_roots, hint_shuffle_join(earliest), ["root"])
        .filter("first != earliest")
        .select("first")
    )


def _find_exact_duplicates(encoded: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the ``place`` of each line that is not the first occurrence of its form."""
    duplicated_forms = forms.filter("occurrences > 1")
    lines = bloom_prefilter(encoded, duplicated_forms, ["form"]).join(
        duplicated_forms, "form"
    )
    return lines.filter("place != first").select("place")


def _encode_linkable_forms(documents: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the linkable forms with their ``spellings``, tokenizing only first occurrences.

    Documents that contain none of these are filtered out before being split into lines.
    """
    linkable = forms.filter("linkable").select("first", "occurrences")
    documents = documents.withColumn("id", col("doc_id").cast("long"))
    lines = _explode_lines(
        bloom_prefilter(documents, linkable.select("first.row.id"), ["id"])
    )
    first_occurrences = bloom_prefilter(
        lines.toDF("first", "line"), linkable, ["first"]
    )
    columns = ["form", "words", "codes", *linkable.columns]
    return _with_char_encodings(
        first_occurrences.join(hint_shuffle_join(linkable), "first"), columns
    )


def find_repeated_lines(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    blocks: int = BLOCKS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``row, line_no`` for every line that is not the first in its connected component.

    ``blocks`` and ``max_distance`` affect performance, not the result. The default 32-bit SimHash
    keys separate unrelated lines in corpora of up to a few billion lines. Six ``blocks`` give
    42-bit keys, enough for a thousand times as many.
    """
    block_keys = _bucket_keys(col("fingerprint"), blocks, max_distance)
    spark = documents.sparkSession
    unique_docs = deduplicate_documents(documents)
    # Small row groups let many tasks read one file, and hashes gain little from dictionary encoding.
    with (
        with_setting(spark, "parquet.block.size", ROW_GROUP_BYTES),
        with_setting(spark, "parquet.enable.dictionary", "false"),
    ):
        with stored_briefly(
            _encode_lines(_explode_lines(unique_docs), F.hash, "place")
        ) as encoded:
            forms = store(_prefilter_forms(encoded, min_similarity))
            exact_duplicates = store(_find_exact_duplicates(encoded, forms))
        near_duplicates = _find_near_duplicates(
            store(_encode_linkable_forms(unique_docs, forms)),
            block_keys,
            min_similarity,
        )
    return exact_duplicates.select("place.*").union(near_duplicates.select("first.*"))


def drop_repeated_lines(documents: DataFrame, **settings: float) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` and count them in ``n_dropped_lines``.

    Each duplicate group keeps its earliest occurrence in the document with the lowest id. Lines are
    split on line feeds. Lines with no words are always kept, so null and empty texts are unchanged;
    a text that loses every line becomes empty. Duplicate rows count as one document and get the
    same edits. Texts are shuffled once to join with the dropped line numbers, unless those are few
    enough to broadcast.
    """
    dropped, totals = store_with(
        find_repeated_lines(documents, **settings)
        .groupBy("row")
        .agg(collect_set("line_no").alias("dropped")),
        lines=expr("nvl(sum(size(dropped)), 0)"),
    )
    join_strategy = (
        "broadcast" if totals["lines"] <= BROADCAST_LINES else "shuffle_hash"
    )

    def remove_dropped_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return concat_ws("\n", transform(kept_indices, lambda line_no: lines[line_no]))

    text = col("document.text")
    deduped_text = when(isnull("dropped"), text).otherwise(
        bind(split(text, "\n"), remove_dropped_lines)
    )
    num_dropped = coalesce(array_size("dropped"), lit(0))
    document = (
        col("document")
        .withField("text", deduped_text)
        .withField("n_dropped_lines", num_dropped)
    )
    return (
        documents.select(row_key(documents).alias("row"), struct("*").alias("document"))
        .join(dropped.hint(join_strategy), "row", "left")
        .select(document.alias("document"))
        .select("document.*")
    )
