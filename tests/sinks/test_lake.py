from datetime import date
from pathlib import Path

import pytest

from tests.support.compare import collect_column, get_query_plan
from tests.support.rows import make_lake_df, lake_row, message, make_messages_df
from tillflow.operators.columns import create_single_row_df
from tillflow.operators.enrich import enrich_messages
from tillflow.operators.metrics import daily_metrics
from tillflow.session import settings
from tillflow.sinks.lake import HOUR_PARTITION, Lake

DAYS = [
    "2025-12-31",
    "2026-03-08",
    "2026-03-09",
    "2026-03-10",
    "2026-10-01",
    "2027-01-01",
]


@pytest.fixture(scope="module")
def lake(spark):
    dated_rows = [lake_row(f"{day}T10:00:00", purchase_id=day) for day in DAYS]
    return Lake.holding(
        make_lake_df(spark, [*dated_rows, lake_row("pending", purchase_id="undated")])
    )


def test_partitions_by_hour_with_undated_rows_in_null_partition(lake):
    assert Path(lake.path, "year=2026/month=3/day=9/hour=10").is_dir()
    assert collect_column(lake.read().filter("year IS NULL"), "purchase_id") == [
        "undated"
    ]


@pytest.mark.parametrize(
    "first", ["2026-03-09", "2026-04-01", "2024-01-01", "2027-01-02"]
)
def test_read_since_prunes_earlier_partitions(lake, first):
    df = lake.read_since(date.fromisoformat(first))

    expected = [day for day in DAYS if day >= first]
    assert collect_column(df, "purchase_id") == expected
    assert len(df.inputFiles()) == len(expected)


def test_read_hours_lists_only_requested_partitions(spark, lake):
    df = lake.read_hours(
        create_single_row_df(spark, folder="year=2026/month=3/day=9/hour=10")
    )

    assert collect_column(df, "purchase_id") == ["2026-03-09"]
    assert len(df.inputFiles()) == 1


def test_daily_metrics_prunes_columns_and_partitions(lake):
    plan = get_query_plan(daily_metrics(lake.read(), since=date(2026, 3, 9)))

    columns = "purchase_id:string,user_id:string,quantity:int,total_amount:double"
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "> 2026" in plan.partition("PartitionFilters: [")[2].splitlines()[0]


def test_writes_large_partition_to_multiple_files_and_small_partition_to_one(spark):
    hours = ("11" if i % 2000 == 0 else "10" for i in range(8000))
    rows = [
        lake_row(f"2026-03-02T{hour}:00:00", user_id=str(i))
        for i, hour in enumerate(hours)
    ]

    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        lake = Lake.holding(make_lake_df(spark, rows))

    assert len(list(Path(lake.path).glob("*/*/*/hour=10/*.parquet"))) > 2
    assert len(list(Path(lake.path).glob("*/*/*/hour=11/*.parquet"))) == 1


def test_retrying_partial_append_adds_only_missing_rows(spark, folder):
    messages = [
        message(0),
        message(1, timestamp=None),
        message(2),
        message(1, partition=1),
    ]
    lake = Lake(spark, f"{folder}/lake")
    lake.append(enrich_messages(make_messages_df(spark, messages[:2])))

    lake.append_missing(enrich_messages(make_messages_df(spark, messages)))
    lake.append_missing(enrich_messages(make_messages_df(spark, [])))

    assert collect_column(lake.read(), "purchase_id") == [
        "p0-0",
        "p0-1",
        "p0-2",
        "p1-1",
    ]


def test_appends_to_lake_written_by_another_job(spark, folder):
    existing_df = make_lake_df(
        spark, [lake_row("2026-04-01T10:00:00+00:00", purchase_id="earlier")]
    )
    existing_df.write.partitionBy(*HOUR_PARTITION).parquet(f"{folder}/lake")
    lake = Lake(spark, f"{folder}/lake")

    lake.append_missing(enrich_messages(make_messages_df(spark, [message(0)])))

    assert collect_column(lake.read(), "purchase_id") == ["earlier", "p0-0"]
