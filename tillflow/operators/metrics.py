"""The six published sales metrics, computed for any grouping of purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import divide_cents, to_cents
from tillflow.operators.enrich import date_parts
from tillflow.operators.purchases import filter_by_date_range
from tillflow.schemas import (
    DAILY_METRICS_SCHEMA,
    DOUBLE,
    LONG,
    MEASURES_SCHEMA,
    build_schema,
)

# Intermediate totals used to derive sums and means. Unlike means, they are additive.
TOTALS_SCHEMA = build_schema(
    cents=DOUBLE, amount_rows=LONG, items=LONG, quantity_rows=LONG
)

# Maps each distinct-count metric to its source column.
DISTINCT_COUNTS = {"orders_count": "purchase_id", "distinct_users": "user_id"}


def total_aggregates() -> list[Column]:
    """Return the expressions that aggregate purchases into the ``TOTALS_SCHEMA`` columns."""
    return [
        F.sum(to_cents()).alias("cents"),
        F.count("total_amount").alias("amount_rows"),
        F.sum("quantity").alias("items"),
        F.count("quantity").alias("quantity_rows"),
    ]


def with_sums_and_means(totals: DataFrame) -> DataFrame:
    """Derive revenue and quantity metrics from ``TOTALS_SCHEMA``; null if nothing was summed."""
    return totals.withColumns(
        {
            "total_revenue": F.col("cents") / 100,
            "average_revenue": divide_cents(F.col("cents"), F.col("amount_rows")),
            "total_quantity": F.col("items"),
            "average_quantity": divide_cents(
                F.col("items") * 100.0, F.col("quantity_rows")
            ),
        }
    )


def aggregate_measures(purchases: DataFrame, *key: str) -> DataFrame:
    """Compute the six metrics grouped by ``key``.

    Duplicate rows contribute to sums and means but not to distinct counts, which treat 'Unknown'
    as one id. Distinct counts shuffle by key and id, so a skewed group is spread across all tasks.
    """
    distinct_counts = [
        F.count_distinct(column).alias(name) for name, column in DISTINCT_COUNTS.items()
    ]
    totals = purchases.groupBy(*key).agg(*total_aggregates(), *distinct_counts)
    return with_sums_and_means(totals).select(*key, *MEASURES_SCHEMA.names)


def doc_id() -> Column:
    """Return the published document id: ``purchase_date`` formatted as yyyy-MM-dd."""
    return F.col("purchase_date").cast("string")


def with_day_keys(df: DataFrame) -> DataFrame:
    """Add the metrics store keys (year, month, day and ``doc_id``) from ``purchase_date``."""
    return df.withColumns({**date_parts(F.col("purchase_date")), "doc_id": doc_id()})


def daily_metrics(
    lake: DataFrame, *, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Return one metrics document for each date in the range that has rows in the lake."""
    metrics = aggregate_measures(
        filter_by_date_range(lake, since=since, before=before), "purchase_date"
    )
    return with_day_keys(metrics).select(*DAILY_METRICS_SCHEMA.names)
