"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Two texts share an edge if the weighted Jaccard similarity of their word shingles reaches a threshold,
and a cluster is a connected component of the resulting graph. The steps are:

1. Compute each shingle's document frequency over the whole corpus, and TF-IDF weights for every text.
2. Deduplicate identical texts, draw consistent weighted samples, and hash them into LSH bands.
3. Verify the candidates that share a band hash, a *bucket*, in tiles of bounded size. A tile returns only
   enough edges to connect its similar texts, never all pairs.
4. A large bucket is first split into slices that are each compared with its most typical text, the
   *leader*, which connects most of a group of duplicates in linear time. Texts still outside the bucket's
   largest cluster are then compared with the whole bucket, so no edge is missed because of bucket size.

A text shorter than a shingle counts as one shingle. Texts without words are clustered only with identical
texts, treating null as empty. Texts are never truncated for comparison. Extra columns, whatever their
names, are ignored by ``find_near_duplicate_clusters`` and preserved by ``drop_near_duplicates``.
Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    deduplicate_pairs,
    flatten_binary_column,
    to_list_array,
)
from scorebook.llm.documents import keeps_columns, select_text_columns
from scorebook.llm.key_tables import DocumentBlocks, KeySpace, compare_with_totals
from scorebook.llm.storage import materialize
from scorebook.llm.tasks import Columns, map_batches, map_groups
from scorebook.llm.weighted_sets import WeightedSets
from scorebook.llm.words import TokenizedTexts
from scorebook.operators.graphs import connected_components
from scorebook.operators.joins import lookup_join, salted_lookup_join, with_group_totals

# Key width within a bucket when counting document frequencies. Texts are compared by full 64-bit hashes.
_FREQUENCY_KEY_BITS = 40

# Sampling is fastest on batches that fit in the CPU cache.
_SAMPLING_BYTES = 2**19

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for two texts to share an edge.
        shingle_words: Number of words per shingle.
        smoothing: Fraction of the corpus size added to every document frequency. Shingles much rarer than
            this get similar weights, so a typo does not outweigh the text shared by a large duplicate cluster.
        bands, band_samples: LSH banding. The defaults find a pair at similarity 0.8 with probability 0.9996.
        slice_texts, slice_shingles: Approximate maximum number of texts and shingles per bucket slice.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    smoothing: float = 0.05
    bands: int = 20
    band_samples: int = 5
    slice_texts: int = 256
    slice_shingles: int = 2**18

    def idf(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the smoothed IDF weight of one shingle occurrence for each document frequency."""
        pseudocount = 1 + self.smoothing * num_docs
        return (
            1 + np.log((num_docs + pseudocount) / (doc_freqs + pseudocount))
        ).astype(np.float32)


def _text_digest() -> Column:
    return F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))


class _ShingledBlock:
    """All shingles in a block's texts, and each distinct shingle's document frequency within the block."""

    def __init__(
        self, space: KeySpace, shingle_words: int, block: pa.RecordBatch
    ) -> None:
        tokens = TokenizedTexts(block["text"])
        text_ids = tokens.texts()
        is_complete = (
            tokens.places() >= (np.minimum(tokens.counts, shingle_words) - 1)[text_ids]
        )
        self.shingles = tokens.ngram_hashes(shingle_words)[-1][is_complete]
        self.texts = text_ids[is_complete]
        self.keys, self.key_numbers = np.unique(
            space.keys(self.shingles), return_inverse=True
        )
        self.frequencies = np.bincount(
            deduplicate_pairs(self.key_numbers, self.texts)[0]
        )


def _compute_weighted_shingles(
    texts: DataFrame, num_docs: int, rule: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Compute weighted shingles for each distinct text that could have a near duplicate.

    Similarity is bounded by the fraction of a text's weight that also occurs in other documents, so
    texts whose fraction is below the threshold can be safely pruned.
    """
    blocks = DocumentBlocks(texts, block_bytes)
    space = KeySpace(blocks.count, _FREQUENCY_KEY_BITS)

    def count_doc_freqs(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingled = _ShingledBlock(space, rule.shingle_words, block)
        return shingled.keys, shingled.frequencies

    def compute_weights(
        block: pa.RecordBatch, other_block_freqs: np.ndarray
    ) -> Columns:
        shingled = _ShingledBlock(space, rule.shingle_words, block)
        doc_freqs = (shingled.frequencies + other_block_freqs)[shingled.key_numbers]
        weights = rule.idf(doc_freqs, num_docs)
        sum_per_text = partial(np.bincount, shingled.texts, minlength=block.num_rows)
        sizes = sum_per_text()
        is_candidate = sum_per_text(weights * (doc_freqs > 1)) > (
            rule.threshold - _ROUNDING_TOLERANCE
        ) * sum_per_text(weights)
        typicality = sum_per_text(np.log(doc_freqs))[is_candidate] / sizes[is_candidate]
        indices = np.flatnonzero(is_candidate[shingled.texts])
        indices = indices[
            np.lexsort((shingled.shingles[indices], shingled.texts[indices]))
        ]
        offsets = lengths_to_offsets(sizes[is_candidate])
        vectors = to_binary_array(shingled.shingles[indices], offsets), to_binary_array(
            weights[indices], offsets
        )
        return (
            block["digest"].filter(is_candidate),
            typicality,
            sizes[is_candidate],
            *vectors,
        )

    other_block_freqs = compare_with_totals(
        blocks.postings(space, count_doc_freqs), np.add, np.subtract
    )
    schema = (
        "digest string, typicality double, size bigint, shingles binary, weights binary"
    )
    return blocks.with_answers(
        other_block_freqs, compute_weights, schema
    ).dropDuplicates(["digest"])


def _to_weighted_sets(batch: pa.RecordBatch) -> WeightedSets:
    shingles, offsets = flatten_binary_column(batch["shingles"], np.uint64)
    return WeightedSets(
        shingles, flatten_binary_column(batch["weights"], np.float32)[0], offsets
    )


def _add_lsh_buckets(vectors: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def hash_bands(batch: pa.RecordBatch) -> Columns:
        samples = _to_weighted_sets(batch).samples(rule.bands * rule.band_samples)
        buckets = samples.reshape(-1, rule.band_samples).sum(axis=1).view(np.int64)
        return *batch.columns, to_list_array(
            buckets, np.arange(batch.num_rows + 1) * rule.bands
        )

    return map_batches(
        vectors,
        hash_bands,
        f"{vectors.schema.toDDL()}, buckets array<bigint>",
        _SAMPLING_BYTES,
    )


def _get_bucket_members(vectors: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the members of each bucket with multiple texts, with each text's ``load`` as a fraction of a slice.

    Buckets with identical members, which are common for close duplicates, are deduplicated.
    """
    load = F.least(
        F.greatest(F.col("size") / rule.slice_shingles, F.lit(1 / rule.slice_texts)),
        F.lit(1.0),
    )
    # Decimal sums are order-independent, so a retried task computes the same slices.
    members = vectors.select(
        "digest",
        "typicality",
        load.cast("decimal(7, 6)").alias("load"),
        F.explode("buckets").alias("bucket"),
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("texts"),
            F.bit_xor(F.xxhash64("digest")).alias("membership"),
            F.ceil(F.sum("load")).cast("bigint").alias("slices"),
            F.max(F.struct("typicality", "digest"))["digest"].alias("leader"),
        )
        .filter("texts > 1")
        .groupBy("membership", "slices", "leader")
        .agg(F.min("bucket").alias("bucket"))
    )
    lookup_cols = {"slices": "slices", "leader": "leader"}
    return salted_lookup_join(
        members.drop("typicality"),
        buckets,
        {"bucket": "bucket"},
        lookup_cols,
        ["digest"],
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    sliced = members.selectExpr(
        "bucket", "pmod(xxhash64(digest, bucket), slices) AS tile", "digest", "leader"
    )
    tile_members = sliced.selectExpr(
        "bucket", "tile", "explode(array(digest, leader)) AS digest"
    ).distinct()
    return tile_members.withColumn("label", F.col("digest"))


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each text outside its bucket's largest cluster with every other text in the bucket."""
    clusters = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    buckets = (
        clusters.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "label")).alias("main"),
            F.sum("load").alias("load"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
        .selectExpr(
            "bucket",
            "main.label AS main",
            "bigint(ceil(load - main.load)) AS stray_slices",
            "bigint(ceil(main.load)) AS main_slices",
        )
    )
    lookup_cols = {name: name for name in ("main", "stray_slices", "main_slices")}
    own_slice_expr = "IF(label = main, stray_slices + pmod(xxhash64(digest), main_slices), pmod(xxhash64(digest), stray_slices))"
    other_slice_expr = (
        "explode(sequence(0L, stray_slices + IF(label = main, 0, main_slices) - 1))"
    )
    tile_expr = (
        "least(own, other) * (stray_slices + main_slices) + greatest(own, other)"
    )
    return (
        salted_lookup_join(
            members, buckets, {"bucket": "bucket"}, lookup_cols, ["digest"]
        )
        .selectExpr("*", f"{own_slice_expr} AS own", f"{other_slice_expr} AS other")
        .selectExpr("bucket", f"{tile_expr} AS tile", "digest", "label")
    )


def _find_tile_components(threshold: float, tile: pa.RecordBatch) -> Columns:
    """Return edges from each label in a tile to the lowest label in its connected component within the tile."""
    tile = tile.sort_by("label")
    adjacency = (
        _to_weighted_sets(tile).similarities() >= threshold - _ROUNDING_TOLERANCE
    )
    roots = np.arange(tile.num_rows)
    while (
        (min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    labels = tile["label"].to_pylist()
    edges = {
        (label, labels[root])
        for label, root in zip(labels, roots, strict=True)
        if label != labels[root]
    }
    return [source for source, _ in edges], [target for _, target in edges]


def _merge_labels(
    labels: DataFrame, tiles: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify the candidates in each tile and merge connected labels into a single ``label``."""
    tile_vectors = tiles.join(vectors.select("digest", "shingles", "weights"), "digest")
    verified = map_groups(
        tile_vectors,
        ["bucket", "tile"],
        partial(_find_tile_components, threshold),
        "source string, target string",
    )
    edges = materialize(verified.distinct())
    if edges.isEmpty():
        return labels
    components = connected_components(edges)
    merged = salted_lookup_join(
        labels,
        components,
        {"label": "node"},
        {"merged": "component"},
        ["digest"],
        "left",
    )
    return materialize(
        merged.withColumn("label", F.coalesce("merged", "label")).drop("merged")
    )


def _cluster_documents(
    docs: DataFrame, rule: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and for each digest its cluster's ``class_size`` and ``first`` row."""
    texts = select_text_columns(docs).withColumn("digest", _text_digest())
    doc_digests = materialize(texts.drop("text"))
    vectors = materialize(
        _add_lsh_buckets(
            _compute_weighted_shingles(texts, doc_digests.count(), rule, block_bytes),
            rule,
        )
    )
    members = materialize(_get_bucket_members(vectors, rule))

    labels = vectors.selectExpr("digest", "digest AS label")
    labels = _merge_labels(
        labels, _build_leader_tiles(members), vectors, rule.threshold
    )
    large_bucket_members = members.filter("slices > 1")
    if not large_bucket_members.isEmpty():
        labels = _merge_labels(
            labels,
            _build_residual_tiles(
                materialize(large_bucket_members.join(labels, "digest"))
            ),
            vectors,
            rule.threshold,
        )

    digest_counts = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    labelled = lookup_join(
        digest_counts, labels, {"digest": "digest"}, {"label": "label"}, "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "digest"))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    clusters = with_group_totals(
        labelled,
        ["label"],
        ["digest"],
        {"class_size": F.col("copies")},
        {"first": sort_key},
    )
    return doc_digests, clusters.select("digest", "class_size", "first")


def find_near_duplicate_clusters(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its cluster) and ``class_size``.

    Repeated rows count as duplicates. Rows with null ids are clustered too; a cluster of only those has a null id.
    """
    doc_digests, clusters = _cluster_documents(docs, rule, block_bytes)
    lookup_cols = {"first": "first", "class_size": "class_size"}
    joined = salted_lookup_join(
        doc_digests, clusters, {"digest": "digest"}, lookup_cols, ["doc_id"]
    )
    return joined.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


@keeps_columns
def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster, exactly once even if it is repeated."""
    _, clusters = _cluster_documents(docs, rule, block_bytes)
    canonical_keys = clusters.filter("digest = first.digest").select(
        F.concat_ws(" ", "digest", "first.doc_id").alias("row")
    )
    keyed_docs = docs.withColumn("row", F.concat_ws(" ", _text_digest(), "doc_id"))
    return keyed_docs.join(canonical_keys, "row", "semi").dropDuplicates(["row"])
