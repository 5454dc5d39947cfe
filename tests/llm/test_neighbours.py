"""Tests for graph-based nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from scorebook.llm.neighbours import build_index, search_index
from tests.llm.corpus import with_conflicting_columns
from tests.support.frames import df_from_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def nearest(spark, rows, query_ids, **options):
    vectors_df = with_conflicting_columns(df_from_tuples(spark, VECTOR_SCHEMA, rows))
    neighbours_df = search_index(
        build_index(vectors_df),
        vectors_df.filter(vectors_df.vec_id.isin(query_ids)),
        **options,
    )
    return [tuple(row) for row in neighbours_df.orderBy("query_id", "rank").collect()]


@pytest.mark.parametrize("spread", [None, 0.02], ids=["uniform", "tight clusters"])
def test_recall_and_exact_distances(spark, tmp_path, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12_000, 48))
    if spread:
        points = 1000 + points[rng.integers(40, size=len(points))] + spread * points
    vectors_df = df_from_tuples(spark, VECTOR_SCHEMA, list(enumerate(points.tolist())))
    build_index(vectors_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert (
        index_df.selectExpr("sum(size(ids))").first()[0] == len(points)
        and index_df.count() > 1
    )

    results = search_index(index_df, vectors_df.filter("vec_id % 40 = 0")).collect()
    distances = {
        query_id: np.linalg.norm(points - points[query_id], axis=1)
        for query_id in range(0, len(points), 40)
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, row in distances.items()
        for vec_id in np.argsort(row)[1:11]
    }
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.97 * len(ground_truth)
    assert all(
        row.score == pytest.approx(distances[row.query_id][row.vec_id], rel=1e-12)
        for row in results
    )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    random_vectors = np.random.default_rng(2).normal(size=(3000, 4)).tolist()
    rows = [
        (vec_id, [1.0, 2.0, 3.0, 4.0] if vec_id % 2 else vector)
        for vec_id, vector in enumerate(random_vectors)
    ]
    assert nearest(spark, rows, [5], count=4) == [
        (5, rank, vec_id, 0.0) for rank, vec_id in enumerate([1, 3, 7, 9], 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["streamed", "broadcast"])
def test_ignores_invalid_and_duplicate_rows(spark, broadcast_bytes):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), (20, [1.0, 1.0, 1.0])]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [4.0, 5.0]),
        (2, [7.0, 9.0]),
        (3, [1.0, 2.0]),
    ]
    results = nearest(
        spark, rows, [1, 20, *range(10, 16)], broadcast_bytes=broadcast_bytes
    )
    assert results == [(1, 1, 3, 1.0), (1, 2, 2, 5.0)]


def test_empty_table(spark):
    assert nearest(spark, [], [0]) == []
