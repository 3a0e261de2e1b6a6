from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tests.support.work import (
    UNOPTIMIZED_SHUFFLE_CONF,
    max_task_row_share,
    logged_tasks,
)
from tillflow.operators.graph import connected_components
from tillflow.schemas import LONG, build_schema
from tillflow.session import settings


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    chain_nodes = Random(3).sample(range(40), 40)
    star_edges = [(150, leaf) for leaf in range(100, 110)]
    edges = [*pairwise(chain_nodes), *star_edges, *star_edges, (200, 200)]

    components = connected_components(
        make_df(spark, build_schema(node=LONG, other=LONG), edges)
    )

    star_component = [(node, 100) for node in [*range(101, 110), 150]]
    assert collect_rows(components) == [
        *((node, 0) for node in range(1, 40)),
        *star_component,
    ]


@pytest.mark.parametrize("hub", [1, 10**6])
def test_high_degree_node_does_not_cause_task_skew(spark, tmp_path, hub):
    edges = spark.range(0, 10_000, 2).select(
        F.col("id").alias("node"), F.lit(hub).alias("other")
    )

    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF), logged_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        components = connected_components(edges)

    assert collect_rows(components.groupBy("component").count()) == [(0, 5000)]
    assert max_task_row_share(tasks, min_rows=2500) < 1 / 3
