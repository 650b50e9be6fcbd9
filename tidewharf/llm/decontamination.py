"""Detect benchmark contamination in documents using SimHash over sliding windows.

Each window has the same word count as a benchmark item. Its SimHash is looked up in a multi-index
of item fingerprints (Norouzi, Punjani and Fleet, 2012), which returns every item within a Hamming
radius. Candidates are then verified by the exact weighted Jaccard similarity of their word shingles.

Windows have a stride of one word. Those that share no shingle with the benchmark have similarity 0
with every item, so they are filtered out before fingerprinting. Only built-in DataFrame functions
are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tidewharf.llm.frames import (
    MAX_BROADCAST_ROWS,
    Store,
    broadcast_if_small,
    working_tables,
)
from tidewharf.operators.frames import union_all
from tidewharf.session import cut_lineage

BITS = 64
WORD = r"[\p{L}\p{M}\p{N}]+"
# Weights are scaled to integers so that sums are exact and independent of row order.
WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class SimHash:
    """SimHash matching configuration.

    A window matches an item if their fingerprints are within Hamming distance ``radius`` and their
    similarity is at least ``min_similarity``.

    Fingerprints are split into ``blocks``. Two fingerprints within the radius differ by at most
    ``radius // blocks`` bits in at least one block, so each item is indexed under all such variants
    of its blocks. The default radius gives about 99% recall for windows right at the similarity
    threshold, and finds every exact match.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or not 2 <= self.blocks <= BITS:
            raise ValueError(
                f"similarity must be within (0, 1], and blocks from 2 to {BITS}"
            )

    def block_keys(self, fingerprint_col: str, flips: int = 0) -> Column:
        """Return an array of keys encoding each block's index and value, with up to ``flips`` bit flips."""
        boundaries = [BITS * block // self.blocks for block in range(self.blocks + 1)]
        keys = []
        for block, (low, high) in enumerate(pairwise(boundaries)):
            bits = [1 << bit for bit in range(high - low)]
            masks = (
                sum(flipped)
                for n in range(flips + 1)
                for flipped in combinations(bits, n)
            )
            value = f"(shiftrightunsigned({fingerprint_col}, {low}) & {sum(bits)}L)"
            variants = ", ".join(f"{block << 32 | mask}L" for mask in masks)
            keys.append(
                expr(f"transform(array({variants}), variant -> variant ^ {value})")
            )
        return concat(*keys)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a benchmark with ``item_id`` and ``text``.

    ``matches`` holds the best window for each matched item, most similar first, with its
    ``similarity``, ``item_id``, ``first_word`` (zero-based), ``n_words`` and Hamming ``distance``.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and
    whitespace. Shingles are weighted by inverse frequency across items, which down-weights shared
    instructions. An item shorter than a shingle must match exactly. A text shorter than an item is
    treated as a single window, and long texts are never truncated.

    Texts and items that are null or have no words never match. Items with identical words are
    deduplicated, keeping the smallest id. Every row is evaluated on its own text, including
    duplicate rows and rows with a null id. Existing ``contaminated`` and ``matches`` columns are
    overwritten and all others pass through. Empty ``docs`` produces an empty result, and an empty
    benchmark flags nothing.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    texts = docs.select(doc_key.alias("document"), "text")
    with working_tables() as materialize:
        items = materialize(_deduplicate_items(benchmark))
        item_shingles = materialize(_count_shingles(items, "item", config, "n_words"))
        windows = materialize(_find_candidate_windows(texts, item_shingles, config))

        passages = windows.select("passage", "n_words", "words").distinct()
        candidates = materialize(
            _match_within_radius(materialize(passages), items, config, materialize)
        )
        verified = materialize(
            _verify_candidates(
                candidates, item_shingles, items.count(), config, materialize
            )
        )
        best_matches = broadcast_if_small(
            cut_lineage(_select_best_matches(windows, verified, items)), "matches"
        )

    # Reuse the output column names for the join, as any other name could collide with an input column.
    return (
        docs.drop("matches")
        .withColumn("contaminated", doc_key)
        .join(best_matches.toDF("contaminated", "matches"), "contaminated", "left")
        .withColumn("contaminated", col("matches").isNotNull())
        .withColumn("matches", coalesce("matches", array()))
    )


def _tokenize_words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD), 0)


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    return (
        benchmark.groupBy(_tokenize_words().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": xxhash64("words"), "n_words": size("words")})
        .filter("n_words > 0")
    )


def _explode_shingles(df: DataFrame, width: int, *kept: str) -> DataFrame:
    """Explode ``words`` into ``position`` and ``shingle`` hash; short inputs yield one shingle."""
    words = col("words")
    shifted = (F.slice(words, i + 1, size(words)).alias(f"w{i}") for i in range(width))
    word_cols = [col("shingle")[f"w{i}"] for i in range(width)]
    return (
        df.select(*kept, posexplode(arrays_zip(*shifted)).alias("position", "shingle"))
        .filter(word_cols[-1].isNotNull() | (col("position") == 0))
        .withColumn("shingle", xxhash64(*word_cols))
    )


def _count_shingles(df: DataFrame, key: str, config: SimHash, *kept: str) -> DataFrame:
    shingles = _explode_shingles(df, config.shingle_words, key, *kept)
    return shingles.groupBy(key, *kept, "shingle").agg(F.count("*").alias(f"in_{key}"))


def _find_candidate_windows(
    texts: DataFrame, item_shingles: DataFrame, config: SimHash
) -> DataFrame:
    """Return every window that shares a shingle with an item of the same word count.

    Each matching shingle carries an excerpt covering all of its windows. Nearby shingles share the
    same excerpt, so it is shuffled only once.
    """
    window_size = col("n_words")
    position = col("position")
    first_word = col("first_word")
    shingle_width = least(window_size, lit(config.shingle_words))
    lookup = item_shingles.select("shingle", "n_words").distinct()
    counts_by_width = dict(lookup.groupBy(shingle_width).count().collect()) or {
        config.shingle_words: 0
    }

    offset = position - position % window_size - window_size
    excerpt = F.slice("words", greatest(offset, lit(0)) + 1, 3 * window_size)
    excerpts = union_all(
        _find_shingle_matches(
            texts,
            lookup.filter(shingle_width == width),
            width,
            count <= MAX_BROADCAST_ROWS,
        ).select(
            "document",
            "n_words",
            "position",
            offset.alias("offset"),
            excerpt.alias("excerpt"),
        )
        for width, count in counts_by_width.items()
    )
    starts = sequence(
        greatest(F.min(position) + shingle_width - window_size, lit(0)), F.max(position)
    )
    window = F.slice(
        "excerpt", first_word - greatest("offset", lit(0)) + 1, window_size
    )
    return (
        excerpts.groupBy("document", "n_words", "offset", "excerpt")
        .agg(starts.alias("starts"))
        .withColumn("first_word", explode("starts"))
        .select("document", "n_words", "first_word", window.alias("words"))
        .filter((size("words") == window_size) | (first_word == 0))
        .withColumn("passage", xxhash64(window_size, "words"))
    )


def _find_shingle_matches(
    texts: DataFrame, lookup: DataFrame, width: int, use_broadcast: bool
) -> DataFrame:
    """Return the positions of shingles found in ``lookup``, along with each document's ``words``.

    Broadcasting a small lookup table avoids shuffling the texts. Otherwise the shingles are
    shuffled on their own and the matches are joined back to the texts.
    """
    if use_broadcast:
        shingles = _explode_shingles(
            texts.withColumn("words", _tokenize_words()), width, "document", "words"
        )
        return shingles.join(broadcast(lookup), "shingle")
    hits = _explode_shingles(
        texts.withColumn("words", _tokenize_words()), width, "document"
    ).join(lookup, "shingle")
    hit = struct("position", "n_words")
    hits_by_doc = hits.groupBy("document").agg(collect_list(hit).alias("hits"))
    tokenized = texts.join(hits_by_doc, "document").withColumn(
        "words", _tokenize_words()
    )
    return tokenized.select("document", "words", inline("hits"))


def _compute_fingerprints(df: DataFrame, key: str) -> DataFrame:
    """Compute each row's SimHash as the bitwise majority of its distinct word hashes."""
    words = df.select(key, "n_words", explode(array_distinct("words")).alias("word"))
    bit_exprs = (
        f"shiftleft(bigint(2 * sum(getbit(hash, {i})) > count(*)), {i})"
        for i in range(BITS)
    )
    return (
        words.withColumn("hash", xxhash64("word"))
        .groupBy(key, "n_words")
        .agg(expr(" | ".join(bit_exprs)).alias(f"{key}_print"))
    )


def _match_within_radius(
    passages: DataFrame, items: DataFrame, config: SimHash, materialize: Store
) -> DataFrame:
    """Pair each passage with every same-length ``item`` within the radius, adding their ``distance``."""
    variants = config.block_keys("item_print", flips=config.radius // config.blocks)
    index = materialize(
        _compute_fingerprints(items, "item").withColumn("block", explode(variants))
    )
    distance = bit_count(col("passage_print").bitwiseXOR(col("item_print")))
    candidate_pairs = (
        _compute_fingerprints(passages, "passage")
        .withColumn("block", explode(config.block_keys("passage_print")))
        .join(broadcast_if_small(index), ["n_words", "block"])
        .select("passage", "item", distance.alias("distance"))
        .filter(col("distance") <= config.radius)
        .distinct()
    )
    return candidate_pairs.join(passages, "passage")


def _verify_candidates(
    candidates: DataFrame,
    item_shingles: DataFrame,
    n_items: int,
    config: SimHash,
    materialize: Store,
) -> DataFrame:
    """Return the candidates whose weighted Jaccard ``similarity`` meets the threshold."""

    def compute_idf(item_frequency: Column) -> Column:
        return ceil(WEIGHT_SCALE * log1p(n_items / item_frequency))

    weights = materialize(
        item_shingles.groupBy("shingle").agg(compute_idf(F.count("*")).alias("weight"))
    )
    item_weights = (
        item_shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(F.sum(col("weight") * col("in_item")).alias("item_weight"))
    )
    # Shingles absent from the benchmark are weighted as if they occurred in exactly one item.
    weight = coalesce("weight", compute_idf(lit(1)))
    intersection_count = least("in_passage", coalesce("in_item", lit(0)))
    union_weight = col("passage_weight") + col("item_weight") - col("common_weight")
    return (
        _count_shingles(
            candidates.repartition("passage"), "passage", config, "item", "distance"
        )
        .join(broadcast_if_small(weights), "shingle", "left")
        .join(broadcast_if_small(item_shingles), ["item", "shingle"], "left")
        .groupBy("passage", "item", "distance")
        .agg(
            F.sum(weight * col("in_passage")).alias("passage_weight"),
            F.sum(weight * intersection_count).alias("common_weight"),
        )
        .join(item_weights, "item")
        .withColumn("similarity", col("common_weight") / union_weight)
        .filter(col("similarity") >= config.min_similarity)
    )


def _select_best_matches(
    windows: DataFrame, verified: DataFrame, items: DataFrame
) -> DataFrame:
    """Collect each item's most similar window per ``document``, preferring the earliest on ties."""
    match = struct("similarity", "item_id", "first_word", "n_words", "distance")
    best_match = max_by(match, struct("similarity", -col("first_word")))
    return (
        windows.join(verified.join(items.select("item", "item_id"), "item"), "passage")
        .groupBy("document", "item")
        .agg(best_match.alias("match"))
        .groupBy("document")
        .agg(sort_array(collect_list("match"), asc=False).alias("matches"))
    )
