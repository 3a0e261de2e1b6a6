"""PageRank over product transitions in buyers' purchase sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE, time_bucket
from tillflow.operators.graph import page_rank
from tillflow.operators.ordering import pair_with_previous
from tillflow.operators.purchases import drop_unknown, filter_valid_event_time
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize


def compute_product_page_rank(lake: DataFrame) -> DataFrame:
    """Score products by PageRank, with edges from each purchased product to the buyer's next one."""
    sort_columns = ["event_at", "purchase_id", "product"]
    purchases = filter_valid_event_time(
        drop_unknown(lake, "user_id", "product")
    ).select("user_id", *sort_columns)
    minute_bucket = time_bucket(F.col("event_at"), MINUTE)
    edges = materialize(
        pair_with_previous(
            purchases.distinct(),
            key=["user_id"],
            block=minute_bucket,
            order=sort_columns,
        )
        .groupBy(
            F.col("previous.product").alias("source"), F.col("product").alias("target")
        )
        .agg(F.count("*").alias("weight"))
        .filter(F.col("source") != F.col("target"))
    )

    def sum_edge_weights(endpoint: str, output_column: str) -> DataFrame:
        return edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(output_column)
        )

    return (
        page_rank(purchases.select(F.col("product").alias("node")).distinct(), edges)
        .join(sum_edge_weights("target", "in_weight"), "node", "left")
        .join(sum_edge_weights("source", "out_weight"), "node", "left")
        .fillna({"in_weight": 0, "out_weight": 0})
        .select(F.col("node").alias("product"), "in_weight", "out_weight", "score")
    )


def product_next_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's PageRank in the next-purchase graph."""
    return compute_product_page_rank(read_lake(spark, data_dir))
