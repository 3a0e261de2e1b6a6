import math
from dataclasses import replace
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tillflow.llm import neighbours
from tillflow.llm.neighbours import build_index, measure_recall, search
from tillflow.llm.pstable import HashTables
from tillflow.llm.queries import nearest_neighbours
from tillflow.llm.tables import read_table
from tillflow.schemas import DOUBLE, LONG, build_schema

VECTOR_SCHEMA = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int = 10
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        for rank, (distance, vec_id) in enumerate(nearest[:k], start=1):
            rows.append((query_id, rank, vec_id, pytest.approx(distance, rel=1e-12)))
    return rows


def compute_recall(results: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {row[:3:2] for row in results} & {row[:3:2] for row in ground_truth}
    ) / len(ground_truth)


def test_probes_return_neighbouring_buckets_ordered_by_distance():
    tables = HashTables(np.eye(3).reshape(3, 1, 3), np.zeros((1, 3)))
    query = np.array([0.1, 5.75, -2.6])

    def distance_to_bucket(offsets: tuple) -> float:
        corner = np.floor(query) + offsets
        return math.dist(query, query.clip(corner, corner + 1))

    nearest_offsets = np.array(
        sorted(product([-1, 0, 1], repeat=3), key=distance_to_bucket)[:12]
    )
    assert (
        tables.probes(query[None], 12)[0].tolist()
        == tables.buckets(query + nearest_offsets).T.tolist()
    )


def test_search_has_high_recall_and_exact_scores_on_sample_embeddings(spark, samples):
    export_dir = str(samples / "sf0.1")
    vectors = dict(
        collect_rows(read_table(spark, export_dir, "embeddings"), "vec_id", "embedding")
    )
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )

    results = collect_rows(nearest_neighbours(spark, export_dir))

    assert [row[:2] for row in results] == [row[:2] for row in ground_truth]
    assert compute_recall(results, ground_truth) >= 0.9
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )


def test_clustered_vectors_reach_high_recall_with_few_candidates_across_shards_and_blocks(
    spark,
):
    rng = np.random.default_rng(2)
    points = 1000 * rng.normal(size=(60, 16)).repeat(20, 0) + 30 * rng.normal(
        size=(1200, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(vectors_df, shard_components=10_000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    with patch.object(neighbours, "_QUERIES_PER_BLOCK", 25):
        results = collect_rows(search(index, queries_df))

    recall = compute_recall(
        results, brute_force_neighbours(vectors, range(0, 1200, 20))
    )
    candidate_mask = np.isin(
        index.tables.buckets(points), index.tables.probes(points[:1], index.probes)
    )
    assert index.shards > 1 and candidate_mask.any(axis=1).mean() < 0.05
    assert 0.9 <= recall == pytest.approx(measure_recall(index, queries_df))


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {vec_id: [1.0, 2.0] for vec_id in range(30)} | {
        30: [1e6, -1e6],
        31: [1.0, 2.5],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 2.0],
        [1.0],
    ]
    rows = [
        *valid.items(),
        (3, valid[3]),
        (None, [1.0, 2.0]),
        *enumerate(invalid, start=-9),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "score", "query_id", "shard", "rank"
    )

    assert collect_rows(
        search(build_index(vectors_df), vectors_df)
    ) == brute_force_neighbours(valid, valid)


def test_search_falls_back_to_brute_force_with_too_few_candidates(spark):
    vectors = {vec_id: [float(vec_id) ** 2, 1.0] for vec_id in range(5)}
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    narrow_bucket_index = replace(
        build_index(vectors_df), tables=HashTables.random(2, 1e-6, 2, 4), probes=1
    )

    assert collect_rows(
        search(narrow_bucket_index, vectors_df)
    ) == brute_force_neighbours(vectors, vectors)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)

    assert search(build_index(vectors_df), vectors_df).collect() == []
