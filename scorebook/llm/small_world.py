"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for a single shard.

Nodes are numbered in random order, and each layer contains a prefix of the nodes in the layer below.
A layer is a matrix with one adjacency list per node, padded with -1. Queries traverse the graph in
lockstep and nodes are inserted in batches, so each step is a few vectorized operations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from scorebook.llm.arrays import ranges, find_run_offsets

SEARCH_BATCH_SIZE = 256

# Beam entries are packed to sort by distance: distance in the upper 32 bits, then the node id, then an "expanded" bit.
_EMPTY_ENTRY = np.uint64(2**64 - 1)


def compute_layer_shapes(num_nodes: int, num_links: int) -> list[tuple[int, int]]:
    """Return the node count and maximum degree of each layer, from the bottom up."""
    shapes = [(num_nodes, 2 * num_links)]
    while shapes[-1][0] >= 2 * num_links:
        shapes.append((shapes[-1][0] // num_links, num_links))
    return shapes


def _encode_entries(
    queries: np.ndarray, node_vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    diffs = queries - node_vectors
    sq_distances = np.einsum("ij,ij->i", diffs, diffs)
    return (
        sq_distances.view(np.uint32).astype(np.uint64) << 32
        | nodes.astype(np.uint64) << 1
    )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.uint32).view(np.int32) >> 1


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found by best-first search from each entry point, nearest first."""
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = visited[active, entry_points] = True
    beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    beams[:, 0] = _encode_entries(queries, vectors[entry_points], entry_points)
    while True:
        unexpanded = beams[active] & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        best_idx = unexpanded.argmax(axis=1)[has_unexpanded]
        if not len(active):
            return _decode_node_ids(beams)
        beams[active, best_idx] |= 1
        neighbours = layer[_decode_node_ids(beams[active, best_idx])]
        rows, columns = np.nonzero(~visited[active[:, None], neighbours])
        unvisited = neighbours[rows, columns]
        visited[active[rows], unvisited] = True
        new_entries = np.full(neighbours.shape, _EMPTY_ENTRY)
        new_entries[rows, columns] = _encode_entries(
            queries[active[rows]], vectors[unvisited], unvisited
        )
        beams[active] = np.sort(np.hstack([beams[active], new_entries]))[:, :beam_width]


def search(
    vectors: np.ndarray,
    layers: Sequence[np.ndarray],
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Descend greedily through the upper layers, then search the base layer with a beam of ``beam_width`` nodes."""
    entry_points = np.zeros(len(queries), np.int32)
    for layer in reversed(layers[1:]):
        entry_points = _search_layer(vectors, layer, queries, entry_points, 1)[:, 0]
    return _search_layer(vectors, layers[0], queries, entry_points, beam_width)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select ``count`` candidates per node, preferring those closer to the node than to any already selected neighbour."""
    diffs = vectors[candidates] - vectors[nodes][:, None]
    sq_distances = np.where(
        candidates < 0, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
    )
    rows = np.arange(len(nodes))[:, None]
    order = np.argsort(sq_distances)
    candidates = candidates[rows, order]
    sq_distances = sq_distances[rows, order]
    diffs = diffs[rows, order]
    occludes = 2 * (diffs @ diffs.transpose(0, 2, 1)) > sq_distances[:, :, None]
    pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        pruned[:, rank + 1 :] |= occludes[:, rank, rank + 1 :] & ~pruned[:, rank, None]
    return candidates[rows, np.argsort(pruned, kind="stable")[:, :count]]


def _add_reverse_links(
    vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray
) -> None:
    """Add new nodes to their neighbours' adjacency lists, and prune the lists that exceed the maximum degree."""
    max_degree = layer.shape[1]
    # Use column-major order, so that a node with too many incoming links keeps those from nodes that rank it highest.
    columns, rows = np.nonzero(layer[nodes].T >= 0)
    targets = layer[nodes[rows], columns]
    order = np.argsort(targets, kind="stable")
    run_offsets = find_run_offsets(targets[order])
    targets = targets[order[run_offsets[:-1]]]
    incoming_counts = np.minimum(np.diff(run_offsets), max_degree)
    degrees = np.count_nonzero(layer[targets] >= 0, axis=1)
    adjacency = np.pad(layer[targets], ((0, 0), (0, max_degree)), constant_values=-1)
    incoming_nodes = nodes[rows[order[ranges(run_offsets[:-1], incoming_counts)]]]
    adjacency[
        np.repeat(np.arange(len(targets)), incoming_counts),
        ranges(degrees, incoming_counts),
    ] = incoming_nodes
    layer[targets] = adjacency[:, :max_degree]

    new_degrees = degrees + incoming_counts
    overflow_idx = np.argsort(new_degrees)[
        np.count_nonzero(new_degrees <= max_degree) :
    ]
    for start in range(0, len(overflow_idx), SEARCH_BATCH_SIZE):
        batch_idx = overflow_idx[start : start + SEARCH_BATCH_SIZE]
        layer[targets[batch_idx]] = _select_diverse_neighbours(
            vectors,
            targets[batch_idx],
            adjacency[batch_idx, : new_degrees[batch_idx[-1]]],
            max_degree,
        )


def build(vectors: np.ndarray, num_links: int, beam_width: int) -> list[np.ndarray]:
    """Build the layers over shuffled float32 vectors, linking each node to ``num_links`` of the ``beam_width`` nearest found."""
    layers: list[np.ndarray] = []
    for shape in reversed(compute_layer_shapes(len(vectors), num_links)):
        layer, num_inserted = np.full(shape, -1, np.int32), 1
        while num_inserted < len(layer):
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
            nodes = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted // 8 + 1, SEARCH_BATCH_SIZE),
                    len(layer),
                ),
            )
            upper_layers = [upper for upper in layers if len(upper) <= num_inserted]
            candidates = search(
                vectors,
                [layer[:num_inserted], *upper_layers],
                vectors[nodes],
                max(min(beam_width, num_inserted), num_links),
            )
            layer[nodes, :num_links] = _select_diverse_neighbours(
                vectors, nodes, candidates, num_links
            )
            _add_reverse_links(vectors, layer, nodes)
            num_inserted += len(nodes)
        layers.insert(0, layer)
    return layers
