"""Spark session creation and configuration. None of these settings affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# For jobs with a dedicated Spark application: disable the UI and share the codegen cache across
# streams. Call site capture is disabled because queries are replanned for every micro-batch.
_HEADLESS_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unlike Spark's default INT96 encoding, this one has statistics that allow row group skipping.
_PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_SMALL_STATE_PARTITIONS = 16
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a headless Spark session. Master and memory come from spark-submit or ``config``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_HEADLESS_CONF, **(config or {})}).getOrCreate()
    for name, value in _get_unset_defaults(spark, _PARQUET_TIMESTAMP_CONF).items():
        spark.conf.set(name, value)
    return spark


def use_disk_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for streams started in this context, so their state can exceed memory.

    A state store configured on the cluster is not overridden.
    """
    return settings(spark, _get_unset_defaults(spark, _ROCKSDB_STATE_CONF))


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the state partitions of streams started in this context, regardless of cluster size.

    Every partition writes files in every micro-batch, even if it is empty.
    """
    num_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), _SMALL_STATE_PARTITIONS
    )
    return settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)})


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    spark_conf = spark.sparkContext.getConf()
    return {
        name: value for name, value in defaults.items() if not spark_conf.contains(name)
    }
