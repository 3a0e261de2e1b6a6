"""Enrich decoded purchases for the data lake. Shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import price_factor, sent_price, apply_price_factor
from tillflow.functions.text import normalize_name
from tillflow.functions.times import (
    SHOP_ZONE,
    month_name,
    to_local_timestamp,
    weekday_name,
    parse_local_date,
)
from tillflow.operators.decode import decode
from tillflow.operators.purchases import with_amount, with_event_time
from tillflow.schemas import ENRICHED_SCHEMA, POSITION_SCHEMA, STRING, UNKNOWN


def with_calendar(purchases: DataFrame, zone: str | None = None) -> DataFrame:
    """Derive year, month, day, hour and the month and weekday names from ``timestamp``.

    By default, the date is taken as written in the string, while the hour and names use the shop's
    time zone. A late-evening UTC event can therefore have hour 1 with the previous day's date. If
    ``zone`` is set, all six columns use that zone. All are null if the timestamp can't be parsed.
    """
    local_ts = to_local_timestamp(F.col("event_at"), zone or SHOP_ZONE)
    date = (
        local_ts.cast("date")
        if zone
        else parse_local_date(F.col("timestamp"), F.col("event_at"))
    )
    return (
        with_event_time(purchases)
        .withColumns({"_clock": local_ts, "_day": date})
        .withColumns(
            {
                **date_parts(F.col("_day")),
                "hour": F.hour("_clock"),
                "month_string": month_name(F.col("_clock")),
                "day_of_week": weekday_name(F.col("_clock")),
            }
        )
        .drop("_clock", "_day")
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Extract the year, month and day columns from a date."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def fill_unknown(purchases: DataFrame) -> DataFrame:
    """Fill nulls in the enriched schema's string columns with 'Unknown'; numeric nulls remain."""
    return purchases.fillna(
        UNKNOWN, [field.name for field in ENRICHED_SCHEMA if field.dataType == STRING]
    )


def with_normalized_names(purchases: DataFrame) -> DataFrame:
    """Normalize case and trim whitespace in ``product`` and ``category``."""
    return purchases.withColumns(
        {name: normalize_name(name) for name in ("product", "category")}
    )


def with_prices(purchases: DataFrame, factor: Column) -> DataFrame:
    """Add ``total_amount`` from the original price, then adjust ``price`` by ``factor``."""
    return with_amount(purchases).withColumn(
        "price", apply_price_factor(sent_price(F.col("price")), factor)
    )


def enrich(decoded: DataFrame, factor: Column, zone: str | None = None) -> DataFrame:
    """Add calendar columns, fill nulls, normalize names and compute prices for decoded purchases.

    All rows and any extra columns are preserved.
    """
    extra_cols = [name for name in decoded.columns if name not in ENRICHED_SCHEMA.names]
    cleaned = with_normalized_names(fill_unknown(with_calendar(decoded, zone)))
    return with_prices(cleaned, factor).select(*extra_cols, *ENRICHED_SCHEMA.names)


def enrich_messages(
    messages: DataFrame, factor: Column | None = None, zone: str | None = None
) -> DataFrame:
    """Return one enriched purchase per message, keeping its position columns and ``sent_at``.

    If ``factor`` is None, a price factor is derived from each message's position.
    """
    if factor is None:
        factor = price_factor(*POSITION_SCHEMA.names)
    purchases = enrich(decode(messages), factor, zone)
    return purchases.select(*POSITION_SCHEMA.names, "sent_at", *ENRICHED_SCHEMA.names)
