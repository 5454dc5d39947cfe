"""Approximate nearest neighbour search by Euclidean distance, using one small-world graph per shard.

Vector tables have an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
A row is skipped if its id is null or its vector is null, empty, all zeros or contains a null or
non-finite value. Vectors are compared only with those of the same dimension. Rows are sharded by id,
so duplicate vectors cause no skew, and duplicates within a shard share one node.
An empty table produces an empty index, which returns no results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.constants import collection_literal
from scorebook.llm import small_world
from scorebook.llm.arrays import to_list_array, ranges, find_run_offsets
from scorebook.llm.storage import MAX_BROADCAST_BYTES, SideTable
from scorebook.llm.tasks import Columns, map_groups, map_partitions

MAX_LINKS = 16
EF_CONSTRUCTION = 80
EF_SEARCH = 160

SHARD_BYTES = 8 * 2**20

# A small table is still split to use the whole cluster, but not into shards below this size.
_MIN_SHARD_ROWS = 512

_INDEX_SCHEMA = "dimensions int, links int, vectors array<double>, neighbours array<int>, ids array<bigint>, id_bounds array<int>"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows that are valid for indexing and search, with embeddings cast to double precision."""
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


class _VectorScaler:
    """Centres and scales vectors so that those in one shard stay distinguishable in single precision."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._centre = np.median(vectors, axis=0)
        self._scale = np.median(np.abs(vectors - self._centre).max(axis=1)) or 1.0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1e15, 1e15).astype(
            np.float32
        )


def _build_shard(links: int, width: int, rows: pa.RecordBatch) -> Columns:
    vectors, inverse_indices = np.unique(
        _to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes, ids = np.unique(
        np.stack([np.argsort(permutation)[inverse_indices], rows["vec_id"].to_numpy()]),
        axis=1,
    )
    layers = small_world.build(_VectorScaler(vectors)(vectors), links, width)
    flat_arrays = (
        vectors.ravel(),
        np.concatenate([layer.ravel() for layer in layers]),
        ids,
        find_run_offsets(nodes),
    )
    return (
        [vectors.shape[1]],
        [links],
        *(to_list_array(values, np.array([0, len(values)])) for values in flat_arrays),
    )


def build_index(
    vectors: DataFrame,
    links: int = MAX_LINKS,
    width: int = EF_CONSTRUCTION,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index all valid vectors. The index has one row of flat arrays per shard and can be stored as Parquet."""
    valid_df = filter_valid_vectors(vectors).withColumn(
        "dimensions", F.size("embedding")
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    shards_by_dim = {
        dimensions: max(
            ceil(count * 8 * (dimensions + links) / shard_bytes),
            min(parallelism, count // _MIN_SHARD_ROWS),
        )
        for dimensions, count in valid_df.groupBy("dimensions").count().collect()
    }
    shard_count = F.try_element_at(
        collection_literal(shards_by_dim, "map<string, bigint>"),
        F.col("dimensions").cast("string"),
    )
    sharded = valid_df.withColumn("shard", F.pmod(F.xxhash64("vec_id"), shard_count))
    partitioned = sharded.repartition(
        2 * sum(shards_by_dim.values()) + 1, "dimensions", "shard"
    )
    return map_groups(
        partitioned,
        ["dimensions", "shard"],
        partial(_build_shard, links, width),
        _INDEX_SCHEMA,
    )


class _IndexShard:
    """A searchable shard, deserialized from one row of the index."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.dimensions = row["dimensions"][0].as_py()
        vectors, neighbours, self._ids, self._id_bounds = (
            row[name].flatten().to_numpy()
            for name in ("vectors", "neighbours", "ids", "id_bounds")
        )
        self._vectors = vectors.reshape(-1, self.dimensions)
        self._frame = _VectorScaler(self._vectors)
        self._points = self._frame(self._vectors)
        self._layers = []
        for num_nodes, max_degree in small_world.compute_layer_shapes(
            len(self._vectors), row["links"][0].as_py()
        ):
            layer, neighbours = np.split(neighbours, [num_nodes * max_degree])
            self._layers.append(layer.reshape(num_nodes, max_degree))

    def nearest(self, queries: pa.RecordBatch, count: int, width: int) -> Columns:
        """Return the ``count`` nearest neighbours found for each query, re-ranked using the original vectors."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["embedding"])
        beams = small_world.search(
            self._points,
            self._layers,
            self._frame(query_vectors),
            max(width, count + 1),
        )
        distances = np.stack(
            [
                np.linalg.norm(self._vectors[nodes] - query_vectors, axis=1)
                for nodes in beams.T
            ],
            axis=1,
        )
        query_idx, beam_idx = np.nonzero(beams >= 0)
        nodes = beams[query_idx, beam_idx]

        # Duplicate vectors tie on distance, so only a node's lowest ids can reach the top k.
        ids_per_node = np.minimum(np.diff(self._id_bounds)[nodes], count + 1)
        ids = self._ids[ranges(self._id_bounds[nodes], ids_per_node)]
        hit_query_ids = np.repeat(query_ids[query_idx], ids_per_node)
        scores = np.repeat(distances[query_idx, beam_idx], ids_per_node)
        indices = np.lexsort((scores, ids, hit_query_ids))
        indices = indices[find_run_offsets(hit_query_ids[indices], ids[indices])[:-1]]
        indices = indices[ids[indices] != hit_query_ids[indices]]
        indices = indices[np.lexsort((scores[indices], hit_query_ids[indices]))]
        offsets = find_run_offsets(hit_query_ids[indices])
        indices = indices[ranges(offsets[:-1], np.minimum(np.diff(offsets), count))]
        return hit_query_ids[indices], ids[indices], scores[indices]


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 10,
    width: int = EF_SEARCH,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and the distance ``score``.

    Every shard runs all queries in batches, and the top ``count`` results across shards are kept. A query
    never matches its own id, and ties go to the lower id. An id indexed several times is returned once,
    at its minimum distance. Queries are deduplicated by id, keeping the vector that sorts first.
    """
    unique_queries = (
        filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    query_table = SideTable(
        unique_queries, "8L * size(embedding) + 16", broadcast_bytes
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in map(_IndexShard, batches):
            for block in query_table.blocks(SHARD_BYTES):
                same_dim_queries = block.filter(
                    block["embedding"].value_lengths().to_numpy() == shard.dimensions
                )
                for start in range(
                    0, same_dim_queries.num_rows, small_world.SEARCH_BATCH_SIZE
                ):
                    yield shard.nearest(
                        same_dim_queries.slice(start, small_world.SEARCH_BATCH_SIZE),
                        count,
                        width,
                    )

    candidates = map_partitions(
        index,
        search_shards,
        "query_id bigint, vec_id bigint, score double",
        batch_bytes=0,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )
