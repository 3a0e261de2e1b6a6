"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_dates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Ensure each key has a row for every ``purchase_date`` between the global min and max.

    Other columns are null in the added rows. ``df`` is scanned three times.
    """
    date_range = df.agg(
        F.sequence(F.min("purchase_date"), F.max("purchase_date"))
    ).scalar()
    return (
        df.select(*key_cols)
        .distinct()
        .withColumn("_days", date_range)
        .select(*key_cols, F.explode("_days").alias("purchase_date"))
        .join(df, [*key_cols, "purchase_date"], "left")
    )
