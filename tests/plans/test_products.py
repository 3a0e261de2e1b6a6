"""Test the product reports that avoid pairwise comparison against brute-force implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_rows, run_duckdb
from tests.support.rows import make_lake_df, lake_row
from tests.support.work import logged_tasks
from tillflow.crosscheck import build_duckdb_sql
from tillflow.plans.products.also_bought import rank_co_purchases
from tillflow.plans.products.baskets import find_frequent_itemsets
from tillflow.plans.products.sequences import product_next_purchase_rank
from tillflow.plans.products.spellings import cluster_product_names
from tillflow.sources.tables import read_lake


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left.lower(), right.lower()), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    deletion_variants = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) - len(shorter) == 1 and shorter in deletion_variants


def test_name_clusters_match_brute_force_comparison(spark):
    rng, title = Random(5), "Long title " * 400
    names = [
        *("".join(rng.choices("abC ", k=rng.randint(4, 6))) for _ in range(80)),
        *[
            "Lamp",
            "Lamp",
            "LAMP",
            "Lmap",
            "Lam\n",
            "Clamp",
            "Clamps",
            "x",
            "😀",
            "😀😁",
            "É",
            "é",
        ],
        *[f"{title}end", f"{title}and", f"{title}xyz"],
    ]
    lake_df = make_lake_df(
        spark, [lake_row(product=name) for name in [*names, "", "Unknown"]]
    )

    row_counts = Counter(names)
    clusters = {name: {name} for name in row_counts}
    for left, right in combinations(row_counts, 2):
        if within_one_edit(left, right):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))

    def summarize_cluster(cluster: set[str]) -> tuple:
        canonical_name = min(cluster, key=lambda name: (-row_counts[name], name))
        return canonical_name, len(cluster), sum(row_counts[name] for name in cluster)

    expected = sorted(
        (name, row_counts[name], *summarize_cluster(cluster))
        for name, cluster in clusters.items()
    )
    assert collect_rows(cluster_product_names(lake_df)) == expected


def test_next_purchase_scores_match_exact_pagerank_solution(spark, odd_export):
    sequences = run_duckdb(
        odd_export,
        f"""SELECT list(product ORDER BY event_at, purchase_id, product) AS products
        FROM ({build_duckdb_sql("lake_rows")})
        WHERE event_at IS NOT NULL AND 'Unknown' NOT IN (user_id, product) GROUP BY user_id""",
    )["products"].to_pylist()
    products = sorted({product for sequence in sequences for product in sequence})
    size = len(products)
    weights = np.zeros((size, size))
    for sequence in sequences:
        for source, target in pairwise(sequence):
            weights[products.index(source), products.index(target)] += source != target
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.ones(size) / size for row in weights]
    )
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    assert collect_rows(product_next_purchase_rank(spark, odd_export)) == [
        (
            name,
            weights[:, i].sum(),
            weights[i].sum(),
            pytest.approx(scores[i], abs=1e-9),
        )
        for i, name in enumerate(products)
    ]


def test_co_purchase_ranking_is_independent_of_slice_size(spark, odd_export):
    sliced_df = rank_co_purchases(read_lake(spark, odd_export), slice_size=2)

    assert_same_rows(
        sliced_df.toArrow(),
        run_duckdb(odd_export, build_duckdb_sql("products_also_bought")),
    )


def max_task_shuffle_share(tasks) -> float:
    rows_per_stage = Counter()
    for task in tasks:
        rows_per_stage[task.stage] += task.rows_shuffled
    return max(task.rows_shuffled for task in tasks) / max(rows_per_stage.values())


def test_co_purchases_avoid_task_skew_for_buyers_with_many_products(spark, tmp_path):
    rows = [
        lake_row(user_id=user, product=f"{n:04}") for user in "ab" for n in range(2000)
    ]

    with logged_tasks(spark, tmp_path / "log") as tasks:
        actual = collect_rows(rank_co_purchases(make_lake_df(spark, rows), places=1))

    assert actual == [(f"{n:04}", 1, f"{n == 0:04}", 2, 1.0) for n in range(2000)]
    assert max_task_shuffle_share(tasks) < 2 / 8


def test_frequent_itemsets_avoid_task_skew_for_buyer_with_large_baskets(
    spark, tmp_path
):
    rng = Random(6)
    timestamps = [
        f"2026-{month:02}-{day:02}T10:00:00"
        for month in range(1, 7)
        for day in range(1, 29)
    ]
    rows = [
        lake_row(timestamp, product=str(n))
        for timestamp in timestamps
        for n in rng.sample(range(900), 80)
    ]

    with logged_tasks(spark, tmp_path / "log") as tasks:
        find_frequent_itemsets(
            make_lake_df(spark, rows), min_baskets=6, max_size=3
        ).count()

    assert max_task_shuffle_share(tasks) < 2 / 8
