"""Near-duplicate document detection using MinHash LSH with exact Jaccard verification.

1. Compute a MinHash signature per text, and deduplicate texts with identical shingle sets.
2. Assign signatures that match on an entire band to the same LSH bucket.
3. Compare each bucket member with the most central one (the pivot), first by signature and then by
   full shingle set. This connects a cluster of any size with one comparison per member.
4. Compare candidates that share a pivot but remain in different components, to recover edges that
   step 3 missed. An overlap upper bound prunes most of them; the rest are compared in bounded tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tidewharf.llm.arrays import is_run_start, mix64, rolling_hashes, hash_words
from tidewharf.llm.components import connected_components
from tidewharf.llm.frames import (
    Store,
    broadcast_if_small,
    deduplicate_by_id,
    text_bytes,
    with_row_udf_columns,
    working_tables,
)
from tidewharf.operators.skew import prepare_for_skew_join
from tidewharf.session import cut_lineage

SHINGLES_PER_STEP = 512
# Target size of a tile block, in shingles. Each member adds a fixed overhead of MEMBER_WEIGHT.
BLOCK_WEIGHT = 1_000_000
MEMBER_WEIGHT = 1_000

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. ``percent`` is the Jaccard similarity threshold on word shingles.

    With the defaults, the false negative rate is about 6 in a million at the threshold, and 5 in
    a hundred million at 80 percent similarity. Lower thresholds need more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Required signature matches: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return math.floor(
            self.hashes * threshold
            - 5 * math.sqrt(self.hashes * threshold * (1 - threshold))
        )

    def is_link(
        self,
        overlap: ColumnOrArray,
        left_size: ColumnOrArray,
        right_size: ColumnOrArray,
    ) -> ColumnOrArray:
        """Return whether two sets with the given overlap and sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        word_hashes = hash_words(text.lower().split())
        width = max(1, min(self.shingle_words, len(word_hashes)))
        hashes = np.sort(rolling_hashes(word_hashes, width).view(np.int64))
        return hashes[is_run_start(hashes)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature using universal multiply-add-shift hashing."""
        multipliers, increments = self._coefficients
        keys = shingles.view(np.uint64) >> np.uint64(32)
        minima = np.full(self.hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), SHINGLES_PER_STEP):
            hashes = multipliers * keys[start : start + SHINGLES_PER_STEP]
            hashes += increments
            np.minimum(minima, hashes.min(axis=1), out=minima)
        return (minima >> np.uint64(32)).astype(np.int32)

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return mix64(np.arange(2 * self.hashes)).reshape(2, -1, 1)


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    The component id is the smallest id in the connected component, and only that document is kept.
    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle is
    treated as a single shingle. Long texts are not truncated.

    Null texts and texts without words never match. Rows are deduplicated by id, keeping the maximum
    text. Rows with a null id never match, have a null component and are kept. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    with working_tables() as store:
        signatures = store(_compute_signatures(texts, minhash))
        representatives = store(
            signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"))
        )
        deduplicated = signatures.join(
            representatives, col("doc_id") == col("node"), "left_semi"
        )
        candidates = store(_find_pivot_candidates(deduplicated, minhash, store))
        candidate_ids = candidates.select(
            explode(F.array("doc_id", "pivot")).alias("doc_id")
        ).distinct()
        shingle_sets = store(
            _compute_shingle_sets(
                texts.join(broadcast_if_small(candidate_ids), "doc_id"), minhash
            )
        )

        components = connected_components(
            _verify_pivot_edges(candidates, shingle_sets, minhash), store
        )
        unresolved = _find_unresolved_members(
            candidates, components, shingle_sets, minhash, store
        )
        if not unresolved.isEmpty():
            tile_edges = _find_tile_edges(unresolved, shingle_sets, minhash)
            components = connected_components(components.union(tile_edges), store)

        component_id = when(
            col("doc_id").isNotNull(), coalesce("component", "node", "doc_id")
        )
        return cut_lineage(
            signatures.join(
                representatives.join(components, "node", "left"), "digest", "left"
            )
            .select("doc_id", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return deduplicate_by_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple[int, bytes, np.ndarray]:
        shingles = minhash.shingles(text)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            minhash.signature(shingles),
        )

    schema = "n_shingles long, digest binary, signature array<int>"
    return with_row_udf_columns(texts, compute_sketch, schema, text_bytes()).drop(
        "text"
    )


def _compute_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the shingle set and signature of each text.

    Shingle sets are larger than their texts, so they are recomputed and stored only for candidates.
    """

    def compute_shingle_set(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        shingles = minhash.shingles(text)
        return shingles, minhash.signature(shingles)

    schema = "shingles array<long>, signature array<int>"
    return with_row_udf_columns(texts, compute_shingle_set, schema, text_bytes()).drop(
        "text"
    )


def _find_pivot_candidates(
    signatures: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` of each of its LSH buckets, excluding self-pairs.

    The pivot is the member with the most bucket collisions across all bands. Among variants of one
    original document, this selects the one closest to the original.
    """
    band_hashes = [
        xxhash64(lit(start), F.slice("signature", start + 1, minhash.band_rows))
        for start in range(0, minhash.hashes, minhash.band_rows)
    ]
    doc_buckets = signatures.select(
        "doc_id", explode(F.array(*band_hashes)).alias("bucket")
    )
    shared_buckets = prepare_for_skew_join(
        doc_buckets.groupBy("bucket").count().filter("count > 1")
    )
    collision_count = F.sum("count").over(Window.partitionBy("doc_id"))
    members = store(
        doc_buckets.join(shared_buckets, "bucket").withColumn(
            "company", collision_count
        )
    )
    pivots = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("company"), "doc_id")).alias("pivot")
    )
    pairs = members.join(prepare_for_skew_join(pivots), "bucket").select(
        "doc_id", "pivot"
    )
    return pairs.filter("doc_id != pivot").distinct()


def _verify_pivot_edges(
    candidates: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the candidate-pivot pairs that pass the signature filter and exact Jaccard check."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        values = shingle_sets.select("doc_id", column)
        doc_values = values.toDF("doc_id", "own")
        pivot_values = values.toDF("pivot", "other")
        return (
            pairs.select("doc_id", "pivot")
            .join(doc_values, "doc_id")
            .join(pivot_values, "pivot")
        )

    def size(array: Column | str) -> Column:
        return F.size(array).cast("long")

    num_matches = size(
        array_remove(zip_with("own", "other", lambda a, b: a == b), False)
    )
    likely_pairs = join_both_sides(candidates, "signature").filter(
        num_matches >= minhash.min_agreement
    )
    is_similar = minhash.is_link(
        size(array_intersect("own", "other")), size("own"), size("other")
    )
    return (
        join_both_sides(likely_pairs, "shingles")
        .filter(is_similar)
        .select("doc_id", "pivot")
    )


def _find_unresolved_members(
    candidates: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    store: Store,
) -> DataFrame:
    """Return candidates that may still match another with the same pivot in a different component.

    Result rows include ``component`` and ``size``. A match requires at least ``percent`` of the
    candidate's shingles to occur in other components. This prunes documents that only share a
    passage, regardless of how many there are.
    """
    labelled = candidates.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    cross_component = store(_filter_cross_component_keys(labelled, "pivot"))
    if cross_component.isEmpty():
        return cross_component
    shingles = (
        cross_component.select("doc_id", "component")
        .distinct()
        .join(shingle_sets, "doc_id")
        .selectExpr(
            "doc_id",
            "component",
            "size(shingles) AS size",
            "explode(shingles) AS shingle",
        )
    )
    eligible_docs = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("doc_id", "size")
        .count()
        .filter(minhash.is_link(col("count"), col("count"), col("size")))
    )
    return store(cross_component.join(eligible_docs.drop("count"), "doc_id"))


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in more than one component."""
    key_flags = rows.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    return rows.join(prepare_for_skew_join(key_flags.filter("spans")), key, "left_semi")


def _find_tile_edges(
    unresolved: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges between components to connect all matching unresolved candidates."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile, minhash)

    return (
        _assign_tiles(unresolved)
        .join(shingle_sets, "doc_id")
        .groupBy("pivot", "tile_row", "tile_column")
        .applyInArrow(find_edges, "node long, component long")
    )


def _assign_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign each candidate to a block and replicate it to every tile containing that block.

    A tile is a pair of blocks with the same pivot. Each pivot's largest component gets dedicated
    blocks, which do not need to be compared with each other.
    """
    weights = unresolved.groupBy("pivot", "component").agg(
        F.sum(col("size") + MEMBER_WEIGHT).alias("weight")
    )
    layouts = weights.groupBy("pivot").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("mixed_blocks"),
        ceil(F.max("weight") / BLOCK_WEIGHT).alias("own_blocks"),
    )
    num_mixed = col("mixed_blocks")
    num_dedicated = col("own_blocks")
    doc_hash = xxhash64("doc_id")
    in_largest = col("component") == col("largest")
    block = when(in_largest, num_mixed + pmod(doc_hash, num_dedicated)).otherwise(
        pmod(doc_hash, num_mixed)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, num_mixed).otherwise(num_mixed + num_dedicated) - 1
    )
    return (
        unresolved.join(
            prepare_for_skew_join(layouts.filter("mixed_blocks > 0")), "pivot"
        )
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
        .filter("partner != block")
        .select(
            "pivot",
            least("block", "partner").alias("tile_row"),
            greatest("block", "partner").alias("tile_column"),
            "doc_id",
            "component",
        )
    )


def _build_spanning_forest(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Build a spanning forest of the tile's similarity graph, skipping already connected pairs."""
    components = tile["component"].to_numpy()
    signatures = np.stack(tile["signature"].to_numpy())
    shingle_sets = tile["shingles"].to_numpy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    labels, edges = components.copy(), []
    for i, shingles in enumerate(shingle_sets):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        num_matches = np.count_nonzero(signatures[candidates] == signatures[i], axis=1)
        candidates = candidates[num_matches >= minhash.min_agreement]
        if not len(candidates):
            continue
        candidate_shingles = np.concatenate(shingle_sets[candidates])
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=int
        )
        for j in candidates[minhash.is_link(overlap, sizes[candidates], sizes[i])]:
            if labels[j] != labels[i]:
                edges.append((components[i], components[j]))
                labels[labels == labels[j]] = labels[i]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "component"]
    )
