"""Integer surrogate keys for products, whose names can be thousands of characters long."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.ordering import with_running_sums
from tillflow.workspace import materialize


def assign_product_numbers(products: DataFrame) -> DataFrame:
    """Add a sequential ``number`` in name order and materialize. Expects one row per ``product``."""
    numbered = with_running_sums(products, {"number": F.lit(1)}, order=["product"])
    return materialize(numbered.withColumn("number", F.col("number").cast("int")))
