"""Kafka and Parquet implementations of the purchase topic. Both return ``MESSAGE_SCHEMA`` rows."""

import json
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.columns import conform_to_schema, add_missing_columns
from tillflow.operators.offsets import get_offset_ranges
from tillflow.schemas import MESSAGE_SCHEMA
from tillflow.sources.files import Location

# Large partitions are split into tasks of this size, and a micro-batch has one task per core.
MESSAGES_PER_TASK = 1_000_000

# Producer settings: wait for all replicas, retry five times, batch for 10 ms.
_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "10"}

_MAX_OFFSET = 2**63 - 1

_CLIENT_PREFIX = "kafka."
_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"

_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "payload",
    "timestamp": "sent_at",
    "timestampType": "timestamp_type",
}

# The low 33 bits of a monotonically increasing ID hold the row index within the task.
_ROW_IN_TASK_MASK = 2**33 - 1


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return conform_to_schema(records.withColumnsRenamed(_KAFKA_COLUMNS), MESSAGE_SCHEMA)


class KafkaTopic:
    """A Kafka topic. ``options`` (brokers, credentials, limits) are passed to the connector."""

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        self._spark = spark
        self._name = name
        self._read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
            **options,
        }
        self._write_options = {"topic": name, **_PRODUCER_OPTIONS, **options}

    def read(self) -> DataFrame:
        """Read all retained messages."""
        reader = self._spark.read.format("kafka")
        return from_kafka_records(reader.load(**self._read_options))

    def backlog(self, positions: Mapping[int, int]) -> dict[int, range]:
        """Return each partition's retained offsets at or after its consumer position."""
        return {
            partition_id: offsets[
                max(positions.get(partition_id, 0) - offsets.start, 0) :
            ]
            for partition_id, offsets in self.retained().items()
        }

    def retained(self) -> dict[int, range]:
        """Fetch each partition's retained offset range using the connector's Kafka client."""
        config = {
            name.removeprefix(_CLIENT_PREFIX): value
            for name, value in self._read_options.items()
            if name.startswith(_CLIENT_PREFIX)
        }
        config |= {
            "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
            "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
        }
        kafka = self._spark._jvm.org.apache.kafka
        with closing(kafka.clients.consumer.KafkaConsumer(config)) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self._name)
            ]
            partitions = [
                kafka.common.TopicPartition(self._name, partition_id)
                for partition_id in partition_ids
            ]
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
        return {
            partition_id: range(starts[tp], ends[tp])
            for partition_id, tp in zip(partition_ids, partitions)
        }

    def read_ranges(self, offset_ranges: Mapping[int, range]) -> DataFrame:
        """Read the given offset ranges. The connector requires a range for every partition."""
        starts = {
            partition_id: offsets.start
            for partition_id, offsets in offset_ranges.items()
        }
        ends = {
            partition_id: offsets.stop
            for partition_id, offsets in offset_ranges.items()
        }
        options = self._read_options | {
            "startingOffsets": json.dumps({self._name: starts}),
            "endingOffsets": json.dumps({self._name: ends}),
        }
        return from_kafka_records(self._spark.read.format("kafka").load(**options))

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offsets, unless resuming from a checkpoint."""
        batch_size = self._spark.sparkContext.defaultParallelism * MESSAGES_PER_TASK
        reader = self._spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", batch_size
        )
        return from_kafka_records(reader.load(**self._read_options))

    def publish(self, payloads: DataFrame) -> None:
        """Send each ``payload`` as a message without a key."""
        values = payloads.select(F.col("payload").alias("value"))
        values.write.format("kafka").mode("append").save(**self._write_options)


class FileTopic:
    """A Parquet-backed topic. ``options`` configure the file stream, e.g. maxFilesPerTrigger."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._options = dict(options or {})

    def read(self) -> DataFrame:
        """Read all stored messages."""
        return self._spark.read.schema(MESSAGE_SCHEMA).parquet(self._path)

    def backlog(self, positions: Mapping[int, int]) -> dict[int, range]:
        """Return an offset range per partition covering all messages from its consumer position.

        Only partitions without a position are looked up; the rest get open-ended ranges.
        """
        untracked = self.read().filter(~F.col("msg_partition").isin(list(positions)))
        offset_bounds = get_offset_ranges(untracked).collect()
        full_ranges = {
            partition_id: range(first, last + 1)
            for partition_id, first, last in offset_bounds
        }
        return full_ranges | {
            partition_id: range(start, _MAX_OFFSET)
            for partition_id, start in positions.items()
        }

    def read_ranges(self, offset_ranges: Mapping[int, range]) -> DataFrame:
        """Read the given offset ranges. Predicate pushdown skips Parquet pages outside them."""
        # A SQL string sends the bounds of thousands of partitions to the JVM in a single call.
        predicates = [
            f"msg_partition = {partition_id} AND msg_offset >= {offsets.start} AND msg_offset < {offsets.stop}"
            for partition_id, offsets in offset_ranges.items()
            if offsets
        ]
        return self.read().filter(" OR ".join(predicates) or "false")

    def stream(self) -> DataFrame:
        """Stream messages, oldest files first."""
        path = self._path
        if Location(self._spark, path).is_file():
            # The file stream source only accepts directories and glob patterns.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        return (
            self._spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**self._options)
            .parquet(path)
        )

    def publish(self, payloads: DataFrame) -> None:
        """Append each ``payload`` as a message without a key; each task writes one partition."""
        row_in_task = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        messages = payloads.select(
            "payload",
            F.spark_partition_id().alias("msg_partition"),
            (row_in_task + self._end_offset()).alias("msg_offset"),
            F.lit(self._path.rpartition("/")[2]).alias("topic"),
            F.current_timestamp().alias("sent_at"),
            F.lit(0).alias("timestamp_type"),
        )
        conform_to_schema(
            add_missing_columns(messages, MESSAGE_SCHEMA), MESSAGE_SCHEMA
        ).write.parquet(self._path, mode="append")

    def _end_offset(self) -> int:
        if not Location(self._spark, self._path).exists():
            return 0
        return self.read().agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0))).first()[0]
