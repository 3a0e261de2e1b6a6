"""Daily metrics, bootstrapped from the lake and updated incrementally from the stream."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.text import fill_unknown
from tillflow.functions.times import parse_local_date
from tillflow.operators.metrics import (
    DISTINCT_COUNTS,
    TOTALS_SCHEMA,
    total_aggregates,
    with_day_keys,
    with_sums_and_means,
)
from tillflow.operators.purchases import filter_by_date_range, decode_timestamped_sales
from tillflow.schemas import DAILY_METRICS_SCHEMA, DATE, LONG, STRING, build_schema
from tillflow.session import use_disk_state_store
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import read_lake, stream_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.streaming.sightings import deduplicate_stream
from tillflow.workspace import cached, generate_scratch_path

# Store the totals used to compute each day's means, so batches can be merged incrementally.
_STORED_DAILY_METRICS = build_schema(
    DAILY_METRICS_SCHEMA, TOTALS_SCHEMA, purchase_date=DATE
)
_ADDITIVE_COLUMNS = (*TOTALS_SCHEMA.names, *DISTINCT_COUNTS)
_TOTALS_KIND = "sums"
# Lake snapshot taken when a date is initialized: one row per ID, plus one row of sums and counts.
_INITIAL_STATE = build_schema(
    TOTALS_SCHEMA,
    **dict.fromkeys(DISTINCT_COUNTS, LONG),
    purchase_date=DATE,
    fact=STRING,
)


class LiveDailyMetrics(StreamJob):
    """Maintain metrics for every date seen in the stream, with exact distinct counts.

    The state store tracks the IDs seen per date, so a batch only adds its sums and new IDs to the
    affected dates; no date is recomputed. A date's initial sums and IDs are read from ``lake``
    once, when it first appears in the stream, so the lake can safely keep growing.
    """

    def __init__(self, spark: SparkSession, folder: str, lake: DataFrame):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/days", _STORED_DAILY_METRICS, ["doc_id"]
        )
        self._openings = KeyedTable(
            spark,
            f"{folder}/openings",
            _INITIAL_STATE,
            ["fact", "purchase_date"],
            order=["fact"],
        )
        self._lake = lake

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        new_facts = deduplicate_stream(
            _extract_facts(messages),
            ["purchase_date", "kind", "id"],
            *total_aggregates(),
        )
        with use_disk_state_store(messages.sparkSession):
            return run.for_each_batch(new_facts, self._write, "update")

    def result(self) -> DataFrame:
        return self.table.read().select(*DAILY_METRICS_SCHEMA.names)

    def _write(self, batch: MicroBatch) -> None:
        date_col = F.col("purchase_date")
        kind_col = F.col("kind")
        with cached(_with_fact_key(batch.rows)) as new_facts:
            dates = new_facts.agg(F.collect_set(date_col)).first()[0]
            if not dates or self.table.has_applied(batch.id):
                return
            existing = self.table.read().filter(date_col.isin(dates))
            new_dates = sorted(
                set(dates) - set(existing.agg(F.collect_list(date_col)).first()[0])
            )
            if new_dates and not self._openings.has_applied(batch.id):
                self._openings.upsert(self._lake_facts(new_dates), batch_id=batch.id)
            with self._openings.matching(
                new_facts, "fact", among=date_col.isin(dates)
            ) as lake_facts:
                lake_ids = lake_facts.filter(F.col("amount_rows").isNull())
                deltas = new_facts.join(lake_ids, "fact", "left_anti").withColumns(
                    {name: (kind_col == name).cast(LONG) for name in DISTINCT_COUNTS}
                )
                totals = _aggregate_by_date(
                    existing, lake_facts.filter(date_col.isin(new_dates)), deltas
                )
                self.table.upsert(
                    with_day_keys(with_sums_and_means(totals)), batch_id=batch.id
                )

    def _lake_facts(self, dates: list[date]) -> DataFrame:
        date_col = F.col("purchase_date")
        lake = filter_by_date_range(self._lake, since=dates[0]).filter(
            date_col.isin(dates)
        )
        distinct_counts = (
            F.count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNTS.items()
        )
        totals = (
            lake.groupBy(date_col)
            .agg(*total_aggregates(), *distinct_counts)
            .withColumn("kind", F.lit(_TOTALS_KIND))
        )
        ids = lake.select(date_col, F.inline(F.array(*_build_id_facts()))).distinct()
        return _with_fact_key(totals.unionByName(ids, allowMissingColumns=True))


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each date in the stream, combining its messages with the lake's rows."""
    job = LiveDailyMetrics(
        spark, generate_scratch_path(spark, "live-metrics"), read_lake(spark, data_dir)
    )
    return job.catch_up(stream_topic(spark, data_dir))


def _with_fact_key(facts: DataFrame) -> DataFrame:
    """Add ``fact``, a composite key of date, kind and ID. Totals rows share one key per date."""
    id_col = F.when(F.col("kind") != _TOTALS_KIND, F.col("id"))
    return facts.withColumn("fact", F.concat_ws(" ", "purchase_date", "kind", id_col))


def _aggregate_by_date(*partial_totals: DataFrame) -> DataFrame:
    combined = reduce(
        DataFrame.union,
        (df.select("purchase_date", *_ADDITIVE_COLUMNS) for df in partial_totals),
    )
    return combined.groupBy("purchase_date").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    )


def _build_fact(kind: str, id_col: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), id_col.alias("id"))


def _build_id_facts() -> list[Column]:
    return [
        _build_fact(name, fill_unknown(column))
        for name, column in DISTINCT_COUNTS.items()
    ]


def _extract_facts(messages: DataFrame) -> DataFrame:
    """Explode each timestamped message into three rows: order ID, user ID and totals.

    The totals row holds the amount and quantity. Its ID is the batch timestamp, so totals are
    never deduplicated across batches.
    """
    totals_fact = _build_fact(
        _TOTALS_KIND, F.unix_micros(F.current_timestamp()).cast("string")
    )
    is_totals = F.col("kind") == _TOTALS_KIND
    return (
        decode_timestamped_sales(messages, *DISTINCT_COUNTS.values())
        .select(
            parse_local_date(F.col("timestamp"), F.col("event_at")).alias(
                "purchase_date"
            ),
            "total_amount",
            "quantity",
            F.array(totals_fact, *_build_id_facts()).alias("facts"),
        )
        .select("*", F.inline("facts"))
        .withColumns(
            {
                name: F.when(is_totals, F.col(name))
                for name in ("total_amount", "quantity")
            }
        )
    )
