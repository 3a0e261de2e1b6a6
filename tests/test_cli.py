"""End-to-end tests that run CLI commands in-process, as a scheduler would invoke them."""

import shlex
from unittest.mock import patch

import pytest

from tests.support.compare import collect_column, collect_rows
from tests.support.rows import make_lake_df, lake_row, message, make_messages_df
from tests.support.streams import publish_and_read_stream
from tillflow.catalog import QUERIES
from tillflow.cli import build_parser, main
from tillflow.sinks.lake import Lake
from tillflow.sources.topic import KafkaTopic


@pytest.fixture
def tillflow(spark):
    return lambda command: main(shlex.split(command))


def test_pipeline_publishes_metrics_from_purchase_records(
    tillflow, spark, odd_export, folder
):
    topic_args = f"--topic-files {folder}/topic"
    lake_args = f"--lake {folder}/lake"
    heartbeat_args = f"--heartbeats {folder}/beats"
    sink_args = f"--store {folder}/days --state {folder}/at"
    commands = [
        f"publish --purchases {odd_export}/pending_purchases.parquet {topic_args}",
        f"ingest {topic_args} {lake_args} {heartbeat_args} --checkpoint {folder}/checkpoint --until-caught-up"
        f" --index-format json --index-option path={folder}/index",
        f"health-check {heartbeat_args}",
        f"daily-metrics {lake_args} {sink_args} --since 2026-04-01",
        f"daily-metrics {lake_args} {sink_args} --lookback-days 60",
        f"export-metrics --store {folder}/days --output {folder}/exported",
        f"drain {topic_args} --landing {folder}/raw --commits {folder}/commits --limit 2",
    ]

    assert [tillflow(command) for command in commands] == [0] * len(commands)

    metrics_df = spark.read.parquet(f"{folder}/exported")
    assert collect_rows(metrics_df, "doc_id", "total_revenue") == [
        ("2026-03-08", None),
        ("2026-04-14", 5.0),
    ]
    assert collect_column(spark.read.json(f"{folder}/index"), "purchase_id") == [
        "a",
        "b",
        "c",
    ]
    assert spark.read.parquet(f"{folder}/raw").count() == 2
    assert tillflow(f"health-check {heartbeat_args} --at 2999-01-01T00:00:00") == 1


def test_kafka_drain_resumes_from_committed_offsets(tillflow, spark, folder):
    table_args = f"--landing {folder}/raw --commits {folder}/commits"
    messages_df = make_messages_df(spark, [message(41, partition=1)])

    with (
        patch.object(KafkaTopic, "retained", return_value={1: range(40, 50)}),
        patch.object(
            KafkaTopic, "read_ranges", return_value=messages_df
        ) as read_ranges,
    ):
        for _ in range(2):
            assert tillflow(f"drain --kafka-topic purchases {table_args}") == 0

    requested_ranges = [call.args[0] for call in read_ranges.call_args_list]
    assert requested_ranges == [{1: range(40, 50)}, {1: range(42, 50)}]


@pytest.mark.parametrize("kind", ["date-file", "state"])
def test_daily_metrics_resumes_from_migrated_state(
    tillflow, spark, odd_export, tmp_path, kind
):
    (tmp_path / "_last_date").write_text("2026-03-17\r\n")
    legacy_state_paths = {
        "date-file": f"{tmp_path}/_last_date",
        "state": f"{odd_export}/metrics_state.parquet",
    }
    rows = [lake_row(f"2026-03-{day}T10:00:00") for day in ("02", "16", "17", "18")]
    lake = Lake.holding(make_lake_df(spark, rows))
    sink_args = f"--store {tmp_path}/s --state {tmp_path}/at"
    legacy_store_path = f"{odd_export}/daily_metrics_store.parquet"
    commands = [
        *[
            f"take-over --old-store {legacy_store_path} --old-{kind} {legacy_state_paths[kind]} {sink_args}"
        ]
        * 2,
        f"daily-metrics --lake {lake.path} {sink_args}",
        f"export-metrics --store {tmp_path}/s --output {tmp_path}/exported",
    ]

    assert [tillflow(command) for command in commands] == [0] * len(commands)

    daily_revenue = collect_rows(
        spark.read.parquet(f"{tmp_path}/exported"), "day", "total_revenue"
    )
    assert daily_revenue == [
        (2, None),
        (17, 10.0),
        (18, 10.0),
        (19, 5.0),
        (20, 5.0),
        (21, 5.0),
    ]


def test_index_raw_is_idempotent(tillflow, spark, folder):
    publish_and_read_stream(spark, folder, message(0), message(1, country="FRA"))
    command = f"index-raw --topic-files {folder}/topic --index {folder}/index"

    assert [tillflow(command), tillflow(command)] == [0, 0]
    assert collect_column(spark.read.parquet(f"{folder}/index"), "country") == [
        "ESP",
        "FRA",
    ]


def test_archives_old_partitions_and_anonymizes_inactive_buyers(
    tillflow, spark, odd_export, folder
):
    rows = [
        lake_row("2026-03-02T10:00:00"),
        lake_row("2026-03-03T10:00:00", user_id="lapsed"),
    ]
    lake_args = f"--lake {Lake.holding(make_lake_df(spark, rows)).path}"
    sink_args = f"--store {folder}/days --state {folder}/at"
    commands = [
        f"daily-metrics {lake_args} {sink_args}",
        f"archive-days {lake_args} {sink_args} --archive {folder}/archive --before 2026-04-01",
        f"erase-lapsed {lake_args} --documents {odd_export}/purchase_index.parquet --output {folder}/new"
        f" --topic-files {odd_export}/purchase_topic.parquet --active-since 2026-04-01",
    ]

    assert [tillflow(command) for command in commands] == [0] * len(commands)

    assert collect_column(spark.read.parquet(f"{folder}/archive"), "day") == [2]
    assert collect_rows(spark.read.parquet(f"{folder}/new/lake"), "day", "user_id") == [
        (3, "Unknown")
    ]


def test_snapshot_exports_streaming_job_output(tillflow, spark, folder):
    publish_and_read_stream(spark, folder, message(0), message(1, price="free"))
    job_args = f"quarantine --folder {folder}/job"

    assert (
        tillflow(f"stream {job_args} --topic-files {folder}/topic --until-caught-up")
        == 0
    )
    assert tillflow(f"snapshot {job_args} --output {folder}/rejected") == 0

    assert collect_column(spark.read.parquet(f"{folder}/rejected"), "reason") == [
        "bad_price"
    ]


def test_repair_lake_writes_copy_and_rejects_existing_output(tillflow, spark, folder):
    lake = Lake.holding(make_lake_df(spark, [lake_row()] * 2))
    command = f"repair-lake copies --lake {lake.path} --output {folder}/repaired"

    assert [tillflow(command), tillflow(command)] == [0, 1]
    assert (lake.read().count(), Lake(spark, f"{folder}/repaired").read().count()) == (
        2,
        1,
    )


def test_maintenance_commands_rebuild_lake_and_index(tillflow, spark, folder):
    topic_args = f"--topic-files {folder}/topic"
    lake_args = f"--lake {folder}/lake"
    index_args = f"--index {folder}/index"
    since_args = "--since 2026-04-01"
    publish_and_read_stream(spark, folder, message(0))
    tillflow(
        f"ingest {topic_args} {lake_args} {index_args} --checkpoint {folder}/lost --until-caught-up"
    )
    publish_and_read_stream(spark, folder, message(1))
    commands = [
        f"merge {topic_args} {lake_args}",
        f"compact {lake_args}",
        f"backfill {topic_args} {lake_args} {since_args}",
        f"repair-index {lake_args} {index_args} --documents {folder}/index {since_args}",
    ]

    assert [tillflow(command) for command in commands] == [0] * len(commands)

    for sink in ("lake", "index"):
        assert collect_column(
            spark.read.parquet(f"{folder}/{sink}"), "purchase_id"
        ) == ["p0-0", "p0-1"]


def test_query_runs_report_on_exported_tables(tillflow, spark, odd_export, folder):
    assert (
        tillflow(
            f"query weekday_hour_heatmap --tables {odd_export} --output {folder}/grid"
        )
        == 0
    )

    assert spark.read.parquet(f"{folder}/grid").count() == 168


def test_missing_lake_path_exits_with_error(tillflow, folder, caplog):
    assert tillflow(f"compact --lake {folder}/nowhere") == 1
    assert "there is no lake" in caplog.text


def test_connector_options_resolve_environment_variables(monkeypatch):
    # Dummy password, used only in this test.
    monkeypatch.setenv("STORE_PASSWORD", "not=real")
    command = "daily-metrics --lake l --state s --store-elasticsearch days --store-option".split()

    args = build_parser().parse_args([*command, "password=env:STORE_PASSWORD"])

    assert args.store_option == [("password", "not=real")]
    monkeypatch.delenv("STORE_PASSWORD")
    with pytest.raises(SystemExit):
        build_parser().parse_args([*command, "password=env:STORE_PASSWORD"])


def test_query_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])

    help_text = capsys.readouterr().out
    assert all(name in help_text for name in QUERIES)
