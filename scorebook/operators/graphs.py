"""Graph algorithms on edge lists with ``source`` and ``target`` columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.constants import collection_literal
from scorebook.operators.joins import lookup_join
from scorebook.sources.scratch import truncate_lineage, interim_table

# Maximum number of one node's edges to process in a single task.
EDGES_PER_TASK = 1_000_000

# Planning time grows superlinearly with plan size, so long iterations truncate lineage at this interval.
STEPS_PER_CHECKPOINT = 5


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times. It should reference its input DataFrame only once."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STEPS_PER_CHECKPOINT == 0:
            state = truncate_lineage(state)
    return state


class MessagePassingGraph:
    """A materialized edge list for repeatedly sending node values along edges.

    To handle skew, the edges of high-degree nodes are salted and the node's value is replicated to each salt bucket.
    """

    def __init__(self, edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> None:
        self._links = interim_table(edges)
        skewed_nodes = (
            self._links.groupBy("source")
            .count()
            .filter(F.col("count") > links_per_task)
            .collect()
        )
        self._slices = {
            node: ceil(degree / links_per_task) for node, degree in skewed_nodes
        }

    def _slice_count(self, node_col: str) -> Column:
        num_salts = F.try_element_at(
            collection_literal(self._slices, "map<string, bigint>"),
            F.col(node_col).cast("string"),
        )
        return F.coalesce(num_salts, F.lit(1))

    def senders(self) -> DataFrame:
        """Return every ``node`` that has an outgoing edge."""
        return self._links.selectExpr("source AS node").distinct()

    def send(self, nodes: DataFrame, value_col: str) -> DataFrame:
        """Join each edge to its source's ``value_col``, looked up by the ``node`` column of ``nodes``."""
        senders = nodes.selectExpr("node AS source", value_col)
        edges = self._links
        join_keys = ["source"]
        if self._slices:
            num_salts = self._slice_count("source")
            senders = senders.withColumn(
                "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            edges = edges.withColumn("_slice", F.pmod(F.xxhash64("target"), num_salts))
            join_keys.append("_slice")
        # A shuffle hash join built on the nodes avoids sorting the much larger edge list in every iteration.
        return senders.hint("shuffle_hash").join(edges, join_keys).drop("_slice")

    def exchange(self, nodes: DataFrame, value_col: str) -> DataFrame:
        """Like :meth:`send`, but also add the target's value as ``own``.

        Requires a graph in which all edges are bidirectional and every node has a self-loop.
        """
        messages = self.send(nodes, value_col)
        target_value = f"max(CASE WHEN source = target THEN {value_col} END)"
        if not self._slices:
            return messages.selectExpr(
                "*", f"{target_value} OVER (PARTITION BY target) AS own"
            )
        # Salt a high-degree node's incoming messages too, and replicate its self-loop message to every bucket.
        num_salts = self._slice_count("target")
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        hashed_salt = F.array(F.pmod(F.xxhash64("source"), num_salts))
        salts = F.when(F.expr("source = target"), all_salts).otherwise(hashed_salt)
        salted = messages.withColumn("_slice", F.explode(salts))
        with_target_value = salted.selectExpr(
            "*", f"{target_value} OVER (PARTITION BY target, _slice) AS own"
        )
        return with_target_value.filter("source <> target OR _slice = 0").drop("_slice")


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Find connected components within each partition, mapping every ``node`` to its local ``root``."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_batches = list(batches)
        if not partition_batches:
            return
        endpoints = pa.concat_arrays(
            [
                batch[column]
                for column in ("source", "target")
                for batch in partition_batches
            ]
        )
        encoded = endpoints.field("node").dictionary_encode()
        codes = encoded.indices.to_numpy()
        priorities = np.empty(len(encoded.dictionary), np.int64)
        priorities[codes] = endpoints.field("priority").to_numpy()

        # Reindex nodes by priority, so that the lowest index in each component is its root.
        priority_order = np.argsort(priorities)
        sources, targets = np.split(np.argsort(priority_order)[codes], 2)
        roots = np.arange(len(priorities))
        while (roots[sources] != roots[targets]).any():
            edge_roots = roots[sources], roots[targets]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        nodes = encoded.dictionary.take(priority_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})

    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    # Rebalancing co-locates each node's edges but splits partitions skewed by a high-degree node.
    rebalanced = symmetric_edges.hint("rebalance", "source")
    endpoint_exprs = (
        f"({column} AS node, xxhash64({seed}, {column}) AS priority) AS {column}"
        for column in ("source", "target")
    )
    return rebalanced.selectExpr(*endpoint_exprs).mapInArrow(
        union_find, "node string, root string"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` (a string) in the edge list with its ``component``, identified by one of its members.

    Each pass contracts the partition-local components and continues with the edges between their
    roots. Roots are chosen by a reseeded hash in every pass, which shrinks even a long chain by a
    constant factor, so the number of passes is logarithmic in the size of the graph.
    """
    contractions = []
    for seed in count():
        # The collected set is bounded: a node has at most one root per partition.
        roots = truncate_lineage(
            _find_local_components(edges, seed)
            .groupBy("node")
            .agg(F.collect_set("root").alias("roots"))
        )
        contractions.append(roots.selectExpr("node", "array_min(roots) AS component"))
        edges = roots.selectExpr(
            "array_min(roots) AS source", "explode(roots) AS target"
        ).filter("source <> target")
        if edges.isEmpty():
            break
        edges = edges.distinct()

    components = contractions.pop()
    for contraction in reversed(contractions):
        joined = lookup_join(
            contraction,
            components,
            {"component": "node"},
            {"merged": "component"},
            "left",
        )
        components = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components
