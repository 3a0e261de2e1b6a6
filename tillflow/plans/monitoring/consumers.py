"""Checks for consumer lag and topic offset gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.offsets import offset_block, get_latest_commits
from tillflow.operators.ordering import pair_with_previous
from tillflow.schemas import POSITION_SCHEMA
from tillflow.sources.tables import read_table, read_topic
from tillflow.workspace import materialize

# Sentinel offset for a consumer group that has never committed.
_MIN_OFFSET = -(2**63)


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread message count and oldest unread timestamp per group and partition.

    Offsets have gaps, so lag is measured by counting messages. Committed offsets split each
    partition into ranges, and each range is aggregated once regardless of the number of groups.
    """
    latest_commits = materialize(get_latest_commits(commits))
    boundaries = latest_commits.groupBy("msg_partition").agg(
        F.collect_set("committed_offset").alias("cuts")
    )
    range_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    offset_ranges = (
        messages.join(boundaries, "msg_partition", "left")
        .groupBy(
            "msg_partition", F.coalesce(range_start, F.lit(_MIN_OFFSET)).alias("start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("oldest"),
            F.max("msg_offset").alias("last"),
        )
    )
    partitions = offset_ranges.groupBy("msg_partition").agg(
        (F.max("last") + 1).alias("end_offset"),
        F.collect_list(F.struct("start", "messages", "oldest")).alias("stretches"),
    )
    committed_offset = F.coalesce("committed_offset", F.lit(_MIN_OFFSET))
    pending_ranges = F.filter(
        "stretches", lambda offset_range: offset_range["start"] >= committed_offset
    )
    return (
        partitions.withColumn(
            "groups", latest_commits.agg(F.collect_set("group_id")).scalar()
        )
        .withColumn("group_id", F.explode("groups"))
        .join(latest_commits, ["group_id", "msg_partition"], "left")
        .select(
            "group_id",
            "msg_partition",
            "committed_offset",
            "end_offset",
            F.aggregate(
                pending_ranges["messages"], F.lit(0).cast("long"), F.try_add
            ).alias("pending"),
            F.array_min(pending_ranges["oldest"]).alias("oldest_pending_at"),
            F.coalesce("set_back", F.lit(False)).alias("set_back"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition."""
    pairs = pair_with_previous(
        messages.select(*POSITION_SCHEMA.names, "sent_at"),
        key=["msg_partition"],
        block=offset_block(),
        order=["msg_offset"],
    )
    previous_offset = F.col("previous.msg_offset")
    current_offset = F.col("msg_offset")
    return pairs.filter(current_offset - previous_offset > 1).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        F.col("previous.sent_at").alias("sent_before"),
        F.col("sent_at").alias("sent_after"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and the timestamp of its oldest unread message."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return compute_consumer_lag(read_topic(spark, data_dir), commits)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the topic's offsets, which may indicate message loss."""
    return find_offset_gaps(read_topic(spark, data_dir))
