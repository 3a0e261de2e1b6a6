import math
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support.compare import collect_column, collect_rows
from tests.support.rows import (
    make_df,
    make_lake_df,
    lake_row,
    message,
    make_messages_df,
)
from tillflow.errors import JobError
from tillflow.plans.lake import reindex
from tillflow.plans.lake.archiving import archive_days
from tillflow.plans.lake.compaction import compact, count_files_per_hour
from tillflow.plans.lake.erasure import anonymize_inactive_buyers
from tillflow.plans.lake.reload import backfill, merge_missing
from tillflow.plans.lake.repair import (
    category_backfill,
    lake_single_zone_calendar,
    without_copies,
)
from tillflow.schemas import (
    DAILY_METRICS_SCHEMA,
    INDEX_DOCUMENT_SCHEMA,
    JOB_STATE_SCHEMA,
)
from tillflow.sinks.folder_swap import FolderSwap
from tillflow.sinks.lake import Lake
from tillflow.sources.files import Location
from tillflow.sources.tables import read_lake


@pytest.fixture
def fragmented(spark):
    """A lake with two files each in one hourly partition and the null partition, and one file in another hour."""
    repeated_rows = [lake_row("2026-03-02T10:00:00"), lake_row("pending")]
    lake = Lake.holding(
        make_lake_df(spark, [*repeated_rows, lake_row("2026-03-02T11:00:00")])
    )
    lake.append(make_lake_df(spark, repeated_rows))
    return lake


def test_compaction_merges_files_preserves_rows_and_skips_compacted_partitions(
    fragmented,
):
    rows = collect_rows(fragmented.read())
    (untouched_file,) = Path(fragmented.path).glob("*/*/*/hour=11/*.parquet")

    counts_before_df = compact(fragmented)

    assert collect_column(counts_before_df, "files") == [1, 2, 2]
    assert collect_column(count_files_per_hour(fragmented), "files") == [1, 1, 1]
    assert collect_rows(fragmented.read()) == rows
    assert untouched_file.exists()


def test_compaction_splits_large_partition_of_identical_rows(spark):
    duplicates_df = make_lake_df(spark, [lake_row()] * 100).coalesce(1)
    lake = Lake.holding(duplicates_df)
    for _ in range(3):
        lake.append(duplicates_df)
    (partition_bytes,) = collect_column(count_files_per_hour(lake), "bytes")

    compact(lake, target_bytes=math.ceil(partition_bytes / 3))

    assert collect_column(count_files_per_hour(lake), "files") == [3]
    assert lake.read().count() == 400


def test_interrupted_compaction_loses_no_rows(fragmented):
    rows = collect_rows(fragmented.read())
    original_move_to = Location.move_to

    def fail_on_staged_partition(source, target):
        if "/new/year=2026" in str(source):
            raise OSError
        original_move_to(source, target)

    with patch.object(FolderSwap, "decide", side_effect=OSError), pytest.raises(
        OSError
    ):
        compact(fragmented)
    assert collect_rows(fragmented.read()) == rows

    with patch.object(Location, "move_to", fail_on_staged_partition), pytest.raises(
        OSError
    ):
        compact(fragmented)
    with pytest.raises(JobError, match="being replaced"):
        fragmented.read()

    compact(fragmented)
    assert collect_rows(fragmented.read()) == rows
    assert collect_column(count_files_per_hour(fragmented), "files") == [1, 1, 1]


def test_backfill_overwrites_only_from_start_date_and_is_idempotent(spark):
    timestamps = {
        "earlier": "2026-03-30T10:00:00",
        "stale": "2026-03-31T05:00:00",
        "undated": "",
    }
    rows = [
        lake_row(timestamp, purchase_id=purchase_id)
        for purchase_id, timestamp in timestamps.items()
    ]
    lake = Lake.holding(make_lake_df(spark, rows))
    messages = [
        message(0),
        message(1, purchase_id="p0-0"),
        message(2, timestamp=timestamps["earlier"]),
    ]

    for _ in range(2):
        backfill(lake, make_messages_df(spark, messages), date(2026, 3, 31))
        assert collect_column(lake.read(), "purchase_id") == [
            "earlier",
            "p0-0",
            "p0-0",
            "undated",
        ]


def test_merging_twice_inserts_each_missing_purchase_once(spark):
    lake = Lake.holding(make_lake_df(spark, [lake_row(purchase_id="held", quantity=9)]))
    messages = [
        message(0, purchase_id="held"),
        message(1, purchase_id="new", quantity=2, sent_at="2026-04-01T11:00"),
        message(2, purchase_id="new", quantity=3, sent_at="2026-04-01T10:30"),
        message(3, purchase_id=None),
    ]

    for _ in range(2):
        merge_missing(lake, make_messages_df(spark, messages))
        assert collect_rows(lake.read(), "purchase_id", "quantity") == [
            ("held", 9),
            ("new", 3),
        ]


def test_upsert_does_not_overwrite_newer_document_with_older_message(spark, folder):
    index = reindex.open_keyed_index(spark, folder)
    older = message(0, purchase_id="a", quantity=1, sent_at="2026-04-01T10:00")
    newer = message(1, purchase_id="a", quantity=None, sent_at="2026-04-01T11:00")
    reindex.upsert_messages(index, make_messages_df(spark, [older, newer]))
    documents = collect_rows(index.read())

    reindex.upsert_messages(index, make_messages_df(spark, [older]))

    assert collect_rows(index.read()) == documents
    assert collect_column(index.read(), "quantity") == [None]


def test_index_repair_restores_missing_duplicates_and_is_idempotent(spark):
    indexed_rows = [
        lake_row(purchase_id=purchase_id) for purchase_id in ("a", "c", "Unknown")
    ]
    missing_rows = [
        *[lake_row(purchase_id="b")] * 2,
        indexed_rows[1] | {"quantity": 2},
        indexed_rows[2],
    ]
    lake_df = make_lake_df(spark, indexed_rows + missing_rows)
    since = date(2026, 3, 1)
    index_df = make_df(
        spark, INDEX_DOCUMENT_SCHEMA, [{"doc_key": "k", **row} for row in indexed_rows]
    )

    restored_df = reindex.build_missing_documents(lake_df, index_df, since)

    assert collect_rows(restored_df.drop("doc_key")) == collect_rows(
        make_lake_df(spark, missing_rows)
    )
    assert len(set(collect_column(restored_df, "doc_key"))) == len(missing_rows)
    assert reindex.build_missing_documents(
        lake_df, index_df.unionByName(restored_df), since
    ).isEmpty()


def test_timezone_and_category_repairs_write_complete_lakes(spark, folder):
    month_end = lake_row("2026-02-28T23:30:00+00:00")
    uncategorised = lake_row(category="Unknown")
    undated = lake_row("pending", product="Kite")
    make_lake_df(spark, [month_end, uncategorised, undated]).write.parquet(
        f"{folder}/purchase_lake.parquet"
    )

    lake_single_zone_calendar(spark, folder, output=f"{folder}/one-zone")
    category_backfill(spark, folder, output=f"{folder}/filled")

    expected = {
        "one-zone": [month_end | {"month": 3, "day": 1}, uncategorised, undated],
        "filled": [month_end, uncategorised | {"category": "Lighting"}, undated],
    }
    for name, rows in expected.items():
        assert collect_rows(
            Lake(spark, f"{folder}/{name}").purchases()
        ) == collect_rows(make_lake_df(spark, rows))
    assert Path(folder, "one-zone/year=2026/month=3/day=1/hour=0").is_dir()


def test_archiving_resumes_after_failure_and_includes_late_arriving_rows(spark, folder):
    rows = [
        lake_row("pending"),
        *(lake_row(f"2026-03-0{day}T10:00:00") for day in range(1, 5)),
    ]
    lake = Lake.holding(make_lake_df(spark, rows))
    archive = Lake(spark, f"{folder}/archive")
    metrics_df = make_df(
        spark,
        DAILY_METRICS_SCHEMA,
        [{"doc_id": f"2026-03-0{day}"} for day in (1, 2, 4)],
    )
    state_df = make_df(spark, JOB_STATE_SCHEMA, [("daily_metrics", "2026-03-04")])
    original_move_to = Location.move_to

    def fail_on_second_day(source, target):
        if str(source).endswith("day=2"):
            raise OSError
        original_move_to(source, target)

    assert archive_days(lake, archive, date.max, metrics_df, state_df.limit(0)) == []
    with patch.object(Location, "move_to", fail_on_second_day), pytest.raises(OSError):
        archive_days(lake, archive, date.max, metrics_df, state_df)
    lake.append(make_lake_df(spark, rows[1:2]))
    archive_days(lake, archive, date.max, metrics_df, state_df)

    assert collect_column(archive.read(), "day") == [1, 1, 2]
    assert collect_column(lake.read(), "day") == [None, 3, 4]


def test_erasure_interrupted_between_sinks_completes_on_rerun(spark, folder):
    old_rows = [lake_row(user_id=user) for user in ("lapsed", "indexed", "7")]
    recent_document = {
        "doc_key": "b",
        **lake_row("2026-03-24T10:00:00", user_id="indexed"),
    }
    inputs = (
        make_lake_df(spark, [*old_rows, lake_row("pending", user_id="lapsed")]),
        make_df(
            spark,
            INDEX_DOCUMENT_SCHEMA,
            [{"doc_key": "a", **old_rows[0]}, recent_document],
        ),
        make_messages_df(spark, [message(0, user_id=7)]),
    )
    original_move_to = Location.move_to

    def fail_on_index(source, target):
        if str(target).endswith("index"):
            raise OSError
        original_move_to(source, target)

    with patch.object(Location, "move_to", fail_on_index), pytest.raises(OSError):
        anonymize_inactive_buyers(*inputs, date(2026, 3, 24), folder)
    lake, index = anonymize_inactive_buyers(*inputs, date(2026, 3, 24), folder)

    assert collect_column(lake.read(), "user_id") == [
        "7",
        "Unknown",
        "Unknown",
        "indexed",
    ]
    assert collect_rows(index.read(), "doc_key", "user_id") == [
        ("a", "Unknown"),
        ("b", "indexed"),
    ]
    all_files_df = spark.read.parquet(folder, recursiveFileLookup=True)
    assert "lapsed" not in collect_column(all_files_df, "user_id")


def test_deduplication_is_idempotent(spark, odd_export):
    deduplicated_df = without_copies(read_lake(spark, odd_export))

    assert collect_rows(without_copies(deduplicated_df)) == collect_rows(
        deduplicated_df
    )
