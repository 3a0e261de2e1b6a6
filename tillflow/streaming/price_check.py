"""Alerts for incoming prices that deviate sharply from a product's reference price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import sent_price
from tillflow.functions.text import normalize_name
from tillflow.operators.decode import decode
from tillflow.plans.products.prices import get_modal_prices
from tillflow.schemas import DOUBLE, POSITION_SCHEMA, STRING, build_schema
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import read_lake, stream_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import generate_scratch_path

# Alert when a price is above or below the reference price by more than this factor.
PRICE_ALERT_RATIO = 2

PRICE_ALERT = build_schema(
    POSITION_SCHEMA,
    purchase_id=STRING,
    product=STRING,
    sent_price=DOUBLE,
    usual_price=DOUBLE,
)
_REFERENCE_PRICE = build_schema(product=STRING, usual_price=DOUBLE)


class PriceAnomalyDetector(StreamJob):
    """Flag messages whose price is more than twice or less than half the product's reference price.

    The first run stores each product's modal price in ``lake`` as its reference price, so a
    replayed batch produces the same alerts.
    """

    def __init__(self, spark: SparkSession, folder: str, lake: DataFrame):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/alerts", PRICE_ALERT)
        self._prices = KeyedTable(
            spark, f"{folder}/usual_prices", _REFERENCE_PRICE, ["product"]
        )
        self._lake = lake

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        if not self._prices.exists():
            self.refresh_prices()
        incoming_prices = decode(messages, ["purchase_id", "product", "price"]).select(
            *POSITION_SCHEMA.names,
            "purchase_id",
            normalize_name("product").alias("product"),
            sent_price(F.col("price")).alias("sent_price"),
        )
        return run.for_each_batch(incoming_prices, self._write)

    def refresh_prices(self) -> None:
        """Recompute the reference prices from the lake, effective from the next batch."""
        self._prices.replace(get_modal_prices(self._lake).toDF(*_REFERENCE_PRICE.names))

    def _write(self, batch: MicroBatch) -> None:
        ref_price = F.col("usual_price")
        is_in_range = F.col("sent_price").between(
            ref_price / PRICE_ALERT_RATIO, ref_price * PRICE_ALERT_RATIO
        )
        batch.append(
            self.table,
            self._prices.read().join(batch.rows, "product").filter(~is_in_range),
        )


def stream_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return alerts for anomalous prices."""
    job = PriceAnomalyDetector(
        spark, generate_scratch_path(spark, "price-check"), read_lake(spark, data_dir)
    )
    return job.catch_up(stream_topic(spark, data_dir))
