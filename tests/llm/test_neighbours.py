import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import read_table_rows
from tests.support import get_sample_data_dir
from txrisk.llm import queries
from txrisk.llm.neighbours import CONFIDENCE, Quantizer, build_index
from txrisk.sources.tables import create_literal_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, vectors, k):
    neighbours_by_query, hits = {}, 0
    for row in sorted(results):
        neighbours_by_query.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        ground_truth = brute_force.find_nearest_neighbours(vectors, query_id, k)
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & {vec_id for _, vec_id in ground_truth}
        )
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize("dimensions", [16, 64, 300])
def test_distance_estimates_are_unbiased_and_within_error_bounds(dimensions):
    rng = np.random.default_rng(0)
    vectors = 3 + rng.normal(size=(3000, dimensions)) * rng.uniform(0.5, 2, (3000, 1))
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=0)
    codes, errors = quantizer.encode(vectors[20:]), []
    for query in vectors[:20]:
        estimates, deviations = quantizer.squared_distances(query, *codes)
        errors.append(
            (estimates - ((vectors[20:] - query) ** 2).sum(axis=1)) / deviations
        )
    assert abs(np.mean(errors)) < 0.05 and 0.8 < np.std(errors) < 1.1
    assert np.mean(np.array(errors) > CONFIDENCE) < 0.015


def test_blockwise_search_finds_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 32))
    points = centres[rng.integers(8, size=1500)] + rng.normal(size=(1500, 32))
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = create_literal_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id % 5 = 0"), k=5, block_values=32 * 150
    )
    rows = result_df.collect()
    assert len(rows) == 5 * 300 and compute_recall(rows, vectors, 5) > 0.98
    assert [row.vec_id for row in sorted(rows) if row.query_id == 15] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_search_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_literal_df(
        spark, rows + list(enumerate(invalid_vectors, 10)), VECTORS_SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS code", "2 AS score", "3 AS query_block"
    )
    assert sorted(build_index(vectors_df).search(vectors_df).collect()) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 6.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, 6.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]], ids=len)
def test_search_returns_no_rows_for_fewer_than_two_vectors(spark, rows):
    vectors_df = create_literal_df(spark, rows, VECTORS_SCHEMA)
    result_df = build_index(vectors_df).search(vectors_df)
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_nearest_neighbours_query_meets_recall_threshold(spark):
    data_dir = get_sample_data_dir("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    rows = queries.nearest_neighbours(spark, data_dir).collect()
    assert {row.query_id for row in rows} == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert compute_recall(rows, vectors, 10) >= 0.95
