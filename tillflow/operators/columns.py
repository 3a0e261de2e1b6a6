"""DataFrame helpers for columns, schemas and partitioning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.session import SHUFFLE_PARTITIONS


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters don't re-evaluate it.

    Predicate pushdown inlines a regular column's expression into every filter. Wrapping the
    expression in a generator prevents this.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def on_all_tasks(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit count so AQE won't coalesce the small input."""
    return rows.repartition(int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *key)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``."""
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def add_missing_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each ``schema`` field missing from ``rows``."""
    existing_cols = set(rows.columns)
    missing = [field for field in schema if field.name not in existing_cols]
    return rows.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return add_missing_columns(spark.range(1).select().limit(0), schema)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literals or column expressions."""
    df = spark.range(1, numPartitions=1)
    return df.select(*(F.lit(value).alias(name) for name, value in values.items()))
