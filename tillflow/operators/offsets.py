"""Operators for message offsets and the committed offsets of consumer groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.columns import on_all_tasks
from tillflow.schemas import POSITION_SCHEMA

# Two total orderings of messages: by offset (preserves per-partition order) and by send time.
OFFSET_ORDER = ("msg_offset", "msg_partition")
SEND_ORDER = ("sent_at", "msg_partition", "msg_offset")

_OFFSET_BLOCK_BITS = 14


def position_key() -> Column:
    """Concatenate a message's partition and offset to form its document id."""
    return F.concat_ws("-", *POSITION_SCHEMA.names)


def has_position() -> Column:
    """Return whether a stored row came from a message rather than from an import."""
    return F.col("msg_offset").isNotNull()


def offset_block() -> Column:
    """Bucket offsets into blocks of 16,384 to spread a skewed partition across tasks."""
    return F.shiftright("msg_offset", _OFFSET_BLOCK_BITS)


def get_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the ``first_offset`` and ``last_offset`` of ``messages`` in each partition."""
    return messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def filter_by_offset_ranges(messages: DataFrame, offset_ranges: DataFrame) -> DataFrame:
    """Keep messages within their partition's offset range. ``offset_ranges`` is read twice.

    The overall min and max offsets are pushed down to the scan to skip row groups outside them.
    """
    offset = F.col("msg_offset")
    min_offset, max_offset = offset_ranges.agg(
        F.min("first_offset"), F.max("last_offset")
    ).first()
    return (
        messages.filter(offset.between(min_offset, max_offset))
        .join(offset_ranges, "msg_partition")
        .filter(offset.between(F.col("first_offset"), F.col("last_offset")))
        .select(*messages.columns)
    )


def count_stored_and_missing(messages: DataFrame, stored: DataFrame) -> tuple[int, int]:
    """Count messages present in and missing from ``stored``, matching on partition and offset."""
    message_positions = messages.select(
        *POSITION_SCHEMA.names, F.lit(False).alias("is_stored")
    )
    stored_positions = stored.select(
        *POSITION_SCHEMA.names, F.lit(True).alias("is_stored")
    )
    # AQE would coalesce these narrow rows into a few partitions, each needing a large sort.
    combined = on_all_tasks(
        message_positions.unionByName(stored_positions), *POSITION_SCHEMA.names
    )
    has_match = F.bool_or("is_stored").over(Window.partitionBy(*POSITION_SCHEMA.names))
    flagged = combined.withColumn("held", has_match).filter(~F.col("is_stored"))
    return flagged.agg(F.count_if("held"), F.count_if(~F.col("held"))).first()


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest ``committed_offset`` per group and partition (highest offset on ties).

    ``set_back`` is true if the group was rewound from a higher committed offset.
    """
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_id", "msg_partition").agg(
        latest_offset.alias("committed_offset"),
        (F.max("next_offset") > latest_offset).alias("set_back"),
    )


def get_group_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return a consumer group's ``committed_offset`` for each partition where it has a commit."""
    latest_commits = get_latest_commits(commits.filter(F.col("group_id") == group_id))
    return latest_commits.select("msg_partition", "committed_offset")


def filter_unconsumed(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Keep messages at or above their partition's committed offset, or all if it has none."""
    committed_offset = F.col("committed_offset")
    return (
        messages.join(committed_offsets, "msg_partition", "left")
        .filter(committed_offset.isNull() | (F.col("msg_offset") >= committed_offset))
        .drop("committed_offset")
    )


def filter_consumed(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Keep messages below their partition's committed offset."""
    return (
        messages.join(committed_offsets, "msg_partition")
        .filter(F.col("msg_offset") < F.col("committed_offset"))
        .drop("committed_offset")
    )
