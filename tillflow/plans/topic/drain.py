"""Raw ingestion: copy topic messages to a landing table with their payloads unchanged."""

import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.decode import with_raw_id
from tillflow.operators.grouping import top_per_group
from tillflow.operators.offsets import get_group_offsets, filter_unconsumed
from tillflow.plans.topic.documents import as_documents
from tillflow.schemas import (
    BINARY,
    COMMIT_SCHEMA,
    POSITION_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.connector import Connector
from tillflow.sources.tables import open_exported_topic, read_table
from tillflow.sources.topic import FileTopic, KafkaTopic
from tillflow.workspace import cached, generate_scratch_path

DRAIN_GROUP = "raw_drain"
MESSAGES_PER_RUN = 200

# Offsets have gaps, so a run reads ahead by these multiples of the per-partition quota, and then
# to the end of the partition if needed.
_LOOKAHEAD_FACTORS = (2, 64, 4096)

LANDING_SCHEMA = build_schema(
    POSITION_SCHEMA, sent_at=TIMESTAMP, purchase_id=STRING, payload=BINARY
)

log = logging.getLogger(__name__)


class Drain:
    """A consumer group that writes messages to a landing sink before committing their offsets.

    A failure between the two steps leaves messages written but uncommitted; the next run finds
    them in the landing table and only commits their offsets. Tables use ``LANDING_SCHEMA`` and
    connectors use ``SEARCH_DOCUMENT_SCHEMA``. Both preserve the payload byte for byte.
    """

    def __init__(
        self,
        landing: AppendTable | Connector,
        commits: AppendTable,
        group: str = DRAIN_GROUP,
    ):
        self.landing = landing
        self._commits = commits
        self._group = group

    def positions(self) -> DataFrame:
        """Return the group's ``committed_offset`` for each partition."""
        return get_group_offsets(self._commits.read(), self._group)

    def is_settled(self) -> bool:
        """Return whether unconsumed messages can be written without checking for duplicates."""
        if isinstance(self.landing, Connector) or not self.landing.exists():
            return True
        max_offset = F.max("msg_offset").alias("msg_offset")
        max_offsets_df = self.landing.read().groupBy("msg_partition").agg(max_offset)
        return filter_unconsumed(max_offsets_df, self.positions()).isEmpty()

    def run_once(
        self, topic: KafkaTopic | FileTopic, limit: int = MESSAGES_PER_RUN
    ) -> int:
        """Ingest up to ``limit`` unconsumed messages, round-robin across partitions.

        Only a small offset range of each partition is read, regardless of the backlog size.
        """
        with self._log_summary() as (committed_offsets, last_commit_at):
            backlog = topic.backlog(dict(committed_offsets.collect()))
        initial_ranges = _plan_initial_ranges(backlog, limit)
        with cached(topic.read_ranges(initial_ranges)) as candidates:
            additional_ranges = _plan_additional_ranges(
                topic,
                candidates,
                _remaining_offset_ranges(initial_ranges, backlog),
                limit,
            )
            if any(additional_ranges.values()):
                candidates = candidates.unionByName(
                    topic.read_ranges(additional_ranges)
                )
            ranked_df = top_per_group(
                candidates, ["msg_partition"], ["msg_offset"], limit
            )
            batch_df = ranked_df.orderBy("place", "msg_partition").limit(limit)
            return self._land(batch_df, last_commit_at, settled=False)

    def take_unread(self, messages: DataFrame, *, settled: bool = False) -> int:
        """Ingest all unconsumed ``messages``, which must continue from the previous batch.

        When processing many batches, call ``is_settled`` once and pass the result as ``settled``.
        """
        with self._log_summary() as (committed_offsets, last_commit_at):
            return self._land(
                filter_unconsumed(messages, committed_offsets),
                last_commit_at,
                settled=settled,
            )

    @contextmanager
    def _log_summary(self) -> Iterator[tuple[DataFrame, Column]]:
        """Yield the committed offsets and the timestamp that the next commit must exceed.

        Both come from a single scan of the commit log.
        """
        is_own_group = F.col("group_id") == self._group
        is_future_commit = F.col("committed_at") >= F.current_timestamp()
        latest_commits = (
            self._commits.read()
            .filter(is_own_group | is_future_commit)
            .groupBy("group_id", "msg_partition")
            .agg(F.max(F.struct("committed_at", "next_offset")).alias("latest"))
        )
        with cached(
            latest_commits.select("group_id", "msg_partition", "latest.*")
        ) as commits:
            # This materializes the cache, so joins with the offsets get accurate size statistics.
            (micros,) = commits.agg(F.unix_micros(F.max("committed_at"))).first()
            last_commit_at = F.timestamp_micros(F.lit(micros).cast("long"))
            yield get_group_offsets(commits, self._group), last_commit_at

    def _land(
        self, messages: DataFrame, last_commit_at: Column, *, settled: bool
    ) -> int:
        append = self.landing.append if settled else self.landing.append_missing
        to_sink_format = (
            as_documents if isinstance(self.landing, Connector) else with_raw_id
        )
        with cached(
            messages.select(*POSITION_SCHEMA.names, "sent_at", "payload")
        ) as batch_df:
            message_count = batch_df.count()
            if message_count:
                append(to_sink_format(batch_df))
                self._commit_past(batch_df, last_commit_at)
        log.info("group %s landed %d messages", self._group, message_count)
        return message_count

    def _commit_past(self, messages: DataFrame, last_commit_at: Column) -> None:
        # The latest commit takes precedence, so the timestamp must increase despite clock skew.
        committed_at = F.greatest(
            F.current_timestamp(), last_commit_at + F.expr("INTERVAL 1 MICROSECOND")
        )
        self._commits.append(
            messages.groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("next_offset"))
            .withColumns({"group_id": F.lit(self._group), "committed_at": committed_at})
        )


def create_drain_from_export(spark: SparkSession, data_dir: str) -> Drain:
    """Create a drain with an empty landing table and a copy of the exported commit log."""
    scratch_dir = generate_scratch_path(spark, "drain")
    commits = AppendTable(spark, f"{scratch_dir}/commits", COMMIT_SCHEMA)
    commits.append(read_table(spark, data_dir, "consumer_commits"))
    return Drain(AppendTable(spark, f"{scratch_dir}/landing", LANDING_SCHEMA), commits)


def raw_drain_run(
    spark: SparkSession, data_dir: str, limit: int = MESSAGES_PER_RUN
) -> DataFrame:
    """Run the drain once and return the ingested messages with the committed offsets."""
    drain = create_drain_from_export(spark, data_dir)
    drain.run_once(open_exported_topic(spark, data_dir), limit)
    ingested_df = drain.landing.read().join(drain.positions(), "msg_partition")
    next_offset = F.col("committed_offset").alias("next_offset")
    return ingested_df.select(
        *POSITION_SCHEMA.names, "purchase_id", "payload", next_offset
    )


def _plan_initial_ranges(backlog: Mapping[int, range], limit: int) -> dict[int, range]:
    """Return the offset ranges to read first, which are usually enough to fill a batch.

    They total a small multiple of ``limit``, regardless of how many partitions have a backlog.
    """
    pending_partitions = sorted(
        partition for partition, offsets in backlog.items() if offsets
    )
    initial_size, *_ = _lookahead_sizes(len(backlog), limit)
    return _slice_offset_ranges(
        backlog, pending_partitions[: limit * _LOOKAHEAD_FACTORS[0]], initial_size
    )


def _plan_additional_ranges(
    topic: KafkaTopic | FileTopic,
    initial_df: DataFrame,
    remaining: Mapping[int, range],
    limit: int,
) -> dict[int, range]:
    """Return the ranges to read from ``remaining`` for partitions underfilled in ``initial_df``."""
    ranges = _slice_offset_ranges(remaining, [])
    _, *larger_sizes = _lookahead_sizes(len(remaining), limit)
    counts, chunk_df = Counter(), initial_df
    for size in [*larger_sizes, None]:
        if not any(remaining.values()):
            break
        counts.update(dict(chunk_df.groupBy("msg_partition").count().collect()))
        underfilled = _find_underfilled_partitions(remaining, counts, limit)
        remaining = _slice_offset_ranges(remaining, underfilled)
        # Most underfilled partitions have simply caught up. The emptiness check is cheap because
        # each task stops at its first message.
        if not underfilled or topic.read_ranges(remaining).isEmpty():
            break
        next_ranges = _slice_offset_ranges(remaining, underfilled, size)
        ranges |= {
            partition: range(ranges[partition].start, next_ranges[partition].stop)
            for partition in underfilled
        }
        chunk_df = topic.read_ranges(next_ranges)
        remaining = _remaining_offset_ranges(next_ranges, remaining)
    return ranges


def _lookahead_sizes(num_partitions: int, limit: int) -> list[int]:
    partition_quota = limit // max(num_partitions, 1) + 1
    return [partition_quota * factor for factor in _LOOKAHEAD_FACTORS]


def _slice_offset_ranges(
    ranges: Mapping[int, range], partitions: Iterable[int], size: int | None = None
) -> dict[int, range]:
    """Return the first ``size`` offsets of each given partition, and empty ranges for the rest."""
    empty_ranges = {partition: offsets[:0] for partition, offsets in ranges.items()}
    return empty_ranges | {
        partition: ranges[partition][:size] for partition in partitions
    }


def _remaining_offset_ranges(
    scanned: Mapping[int, range], ranges: Mapping[int, range]
) -> dict[int, range]:
    return {
        partition: offsets[len(scanned[partition]) :]
        for partition, offsets in ranges.items()
    }


def _find_underfilled_partitions(
    remaining: Mapping[int, range], counts: Counter[int], limit: int
) -> list[int]:
    """Return partitions with remaining offsets that could contribute more messages to the batch."""
    rounds = _count_rounds_to_fill(list(counts.values()), limit)
    # The first round-robin pass stops after at most ``limit`` non-empty partitions.
    non_empty = sorted(counts)
    eligible = (
        partition
        for partition in remaining
        if bisect_left(non_empty, partition) < limit
    )
    return [
        partition
        for partition in eligible
        if remaining[partition] and counts[partition] < rounds
    ]


def _count_rounds_to_fill(counts: list[int], limit: int) -> int:
    """Count the round-robin passes needed to fill a batch, or return ``limit`` if impossible."""
    return bisect_left(
        range(limit), limit, key=lambda rounds: sum(min(n, rounds) for n in counts)
    )
