"""Stateful stream deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the first micro-batch containing it, with that batch's ``aggregates``.

    Requires update mode. Streaming ``dropDuplicates`` shuffles every duplicate of a key to one
    task; this aggregation combines them before the shuffle. A key is new if its earliest and
    latest batch timestamps are equal. State is never evicted, so use a disk-backed state store.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_columns)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"), *aggregates
        )
        .filter("_is_new")
        .drop("_is_new")
    )
