import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tillflow.errors import JobError
from tillflow.schemas import LONG, STRING, build_schema
from tillflow.sinks.keyed_table import KeyedTable

ENTRY_SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture
def table(spark, folder):
    return KeyedTable(spark, folder, ENTRY_SCHEMA, ["key"], fold_after=3)


def make_entries_df(spark, **values):
    return make_df(spark, ENTRY_SCHEMA, values.items())


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert collect_rows(table.read()) == []


def test_compaction_preserves_upserts_and_deletes(spark, table):
    table.replace(make_entries_df(spark, kept=1, nulled=1, gone=1, back=1))
    table.upsert(
        make_entries_df(spark, nulled=None, added=2),
        removed=make_entries_df(spark, gone=0, back=0),
    )
    table.upsert(
        make_entries_df(spark, back=3, added=3), removed=make_entries_df(spark, added=0)
    )
    uncompacted_df = table.read()
    table.upsert(make_entries_df(spark), batch_id=5)

    expected = [("added", 3), ("back", 3), ("kept", 1), ("nulled", None)]
    assert collect_rows(uncompacted_df) == collect_rows(table.read()) == expected
    assert set(uncompacted_df.inputFiles()).isdisjoint(table.read().inputFiles())
    assert table.has_applied(5) and not table.has_applied(6)


def test_small_deltas_are_compacted_without_rewriting_large_snapshot(spark, table):
    expected = {f"k{i}": i for i in range(5000)}
    table.replace(make_entries_df(spark, **expected))
    snapshot_files = set(table.read().inputFiles())

    for batch_id in range(10):
        updates = {"k0": batch_id, f"new{batch_id}": 0}
        deleted_key = f"k{batch_id + 1}"
        deletes_df = make_entries_df(spark, **{deleted_key: 0})
        table.upsert(
            make_entries_df(spark, **updates), removed=deletes_df, batch_id=batch_id
        )
        expected |= updates
        del expected[deleted_key]

    assert collect_rows(table.read()) == sorted(expected.items())
    assert snapshot_files < set(files := table.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in files}) <= 5
    assert table.has_applied(9)


@pytest.mark.parametrize("asked", [0, 3, 500, 501])
def test_key_lookup_returns_current_rows_for_small_and_large_key_sets(
    spark, folder, asked
):
    table = KeyedTable(spark, folder, ENTRY_SCHEMA, ["key"], order=["key"])
    table.replace(make_entries_df(spark, **{f"k{i}": i for i in range(3000)}))
    table.upsert(
        make_entries_df(spark, k0=-1, k2999=-1), removed=make_entries_df(spark, k1=0)
    )
    keys_df = make_entries_df(spark, **{f"k{i}": 0 for i in range(asked)})

    with table.matching(keys_df.union(keys_df), "key") as matched_df:
        assert collect_rows(matched_df) == collect_rows(
            table.read().join(keys_df, "key", "left_semi")
        )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(make_entries_df(spark, a=1), batch_id=0)
    failing_df = spark.range(1).select(
        F.lit("a").alias("key"), (1 / F.col("id")).alias("value")
    )

    with pytest.raises(PySparkException):
        table.upsert(failing_df, batch_id=1)
    with pytest.raises(PySparkException):
        table.replace(failing_df)

    assert collect_rows(table.read()) == [("a", 1)]
    assert not table.has_applied(1)
    table.upsert(make_entries_df(spark, a=2), batch_id=1)
    assert collect_rows(table.read()) == [("a", 2)]


def test_rejects_stream_with_different_checkpoint(spark, table):
    table.upsert(make_entries_df(spark, a=1), batch_id=4)

    with pytest.raises(JobError, match="another checkpoint"):
        table.has_applied(0)


def test_rejects_directory_with_unrelated_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").touch()

    with pytest.raises(JobError, match="aren't part of a keyed table"):
        table.replace(make_entries_df(spark, a=1))
