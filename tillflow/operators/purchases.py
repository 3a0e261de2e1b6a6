"""Common purchase filters and derived columns used by most jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import divide_cents, line_amount, to_cents
from tillflow.functions.times import (
    parse_event_time,
    has_lake_date,
    lake_date,
    on_or_after,
)
from tillflow.operators.columns import with_computed_once
from tillflow.operators.decode import decode
from tillflow.schemas import UNKNOWN


def filter_by_date_range(
    lake: DataFrame, *, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Keep rows whose year, month and day form a date in range, and add it as ``purchase_date``."""
    condition = has_lake_date()
    if since is not None:
        condition &= on_or_after(since)
    if before is not None:
        condition &= ~on_or_after(before)
    return lake.filter(condition).withColumn("purchase_date", lake_date())


def with_event_time(df: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string into ``event_at``, which is null if parsing fails."""
    return with_computed_once(df, "event_at", parse_event_time(F.col("timestamp")))


def filter_valid_event_time(df: DataFrame) -> DataFrame:
    """Keep rows with a parseable ``timestamp`` and add the parsed value as ``event_at``."""
    return with_event_time(df).filter(F.col("event_at").isNotNull())


def drop_unknown(lake: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is 'Unknown' or null."""
    for column in columns:
        lake = lake.filter(F.col(column) != UNKNOWN)
    return lake


def with_amount(decoded: DataFrame) -> DataFrame:
    """Add ``total_amount`` to decoded messages as the message's price times its quantity."""
    return decoded.withColumn(
        "total_amount", line_amount(F.col("price"), F.col("quantity"))
    )


def decode_timestamped_sales(messages: DataFrame, *fields: str) -> DataFrame:
    """Return decoded messages with a valid ``event_at``, plus ``total_amount`` and ``fields``."""
    return with_amount(
        filter_valid_event_time(
            decode(messages, ["timestamp", "price", "quantity", *fields])
        )
    )


def filter_sales(lake: DataFrame) -> DataFrame:
    """Keep rows with a positive amount and quantity, which excludes refunds and gifts."""
    return lake.filter((F.col("total_amount") > 0) & (F.col("quantity") > 0))


def with_unit_price(lake: DataFrame) -> DataFrame:
    """Add ``unit_price``: the amount per item, rounded half-up to cents."""
    return lake.withColumn("unit_price", divide_cents(to_cents(), F.col("quantity")))
