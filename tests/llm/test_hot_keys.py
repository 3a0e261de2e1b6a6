"""Test that hot keys are spread across tasks even without broadcast or skew join optimization."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.work import (
    UNOPTIMIZED_SHUFFLE_CONF,
    max_task_row_share,
    logged_tasks,
)
from tillflow.llm import hot_keys
from tillflow.llm.boilerplate import remove_boilerplate
from tillflow.llm.hot_keys import KEY_ROW_COUNT_COLUMN, join_salted
from tillflow.llm.near_duplicates import TaskSizes, find_near_duplicate_groups
from tillflow.llm.warc.writer import write_archives
from tillflow.session import settings
from tillflow.workspace import materialize

NUM_ROWS = 60_000


def lines_removed(copies, folder):
    return remove_boilerplate(copies).agg(F.sum("n_removed"))


def members_of_the_first_group(copies, folder):
    return find_near_duplicate_groups(copies).agg(
        F.count_if(F.col("component_id") == 0)
    )


def records_written(copies, folder):
    pages_df = copies.toDF("page_id", "url", "html")
    return write_archives(pages_df, folder, gzip_level=None).agg(F.sum("records"))


@pytest.mark.parametrize(
    "total", [lines_removed, members_of_the_first_group, records_written]
)
def test_exact_duplicates_are_distributed_across_tasks(spark, tmp_path, total):
    df = spark.range(NUM_ROWS).select(
        "id", (F.col("id") % 50).cast("string"), F.lit("same text")
    )
    duplicates_df = materialize(df.toDF("doc_id", "source", "text"))

    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF), logged_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        result = total(duplicates_df, str(tmp_path / "out")).first()[0]

    assert result == NUM_ROWS
    assert max(task.rows_fetched for task in tasks) < NUM_ROWS / 2


def test_near_duplicates_are_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hot_keys, "_ROWS_PER_PART", 50)
    text = F.concat(F.lit("".join(f"w{i} " for i in range(100))), "id")
    duplicates_df = materialize(
        spark.range(3000).select("id", text).toDF("doc_id", "text")
    )

    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF), logged_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        groups_df = find_near_duplicate_groups(
            duplicates_df, sizes=TaskSizes(home_documents=64)
        )

    assert collect_rows(groups_df.groupBy("component_id").count()) == [(0, 3000)]
    assert max_task_row_share(tasks, min_rows=1500) < 1 / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr(hot_keys, "_ROWS_PER_PART", 3)
    monkeypatch.setattr(hot_keys, "_MAX_HOT_KEYS", 2)
    df = spark.range(200).withColumn(
        "key", F.nullif(F.sqrt("id").cast("int"), F.lit(5))
    )
    key_stats_df = df.groupBy("key").agg(
        F.count("*").alias(KEY_ROW_COUNT_COLUMN), F.min("id").alias("first")
    )
    key_stats_df = key_stats_df.filter(~F.col("key").eqNullSafe(7))

    joined_df = join_salted(df, key_stats_df, "key", ["id"], how)

    assert collect_rows(joined_df) == collect_rows(
        df.join(key_stats_df, "key", how).drop(KEY_ROW_COUNT_COLUMN)
    )
