"""Row builders for each table, with default values that tests can override."""

import json
from collections.abc import Iterable
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.schemas import ENRICHED_SCHEMA, MESSAGE_SCHEMA

MADRID = ZoneInfo("Europe/Madrid")

_DEFAULT_PURCHASE = {
    "purchase_id": "p1",
    "timestamp": "2026-04-01T10:00:00+00:00",
    "user_id": "7",
    "product": "Desk Lamp",
    "category": "Lighting",
    "price": 10.0,
    "quantity": 1,
    "country": "ESP",
    "payment_method": "card",
    "device_type": "mobile",
}


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def document(**fields: object) -> str:
    """Serialize a purchase as JSON, with ``fields`` overriding the defaults."""
    return json.dumps({**_DEFAULT_PURCHASE, **fields}, ensure_ascii=False)


def raw_message(
    offset: int,
    payload: bytes | None,
    partition: int = 0,
    sent_at: str = "2026-04-01T10:00:01",
) -> dict:
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "topic": "purchases",
        "payload": payload,
        "sent_at": utc(sent_at),
        "timestamp_type": 0,
    }


def message(
    offset: int,
    partition: int = 0,
    sent_at: str = "2026-04-01T10:00:01",
    **fields: object,
) -> dict:
    """Build a purchase message whose default ``purchase_id`` is unique per partition and offset."""
    payload = document(**{"purchase_id": f"p{partition}-{offset}", **fields}).encode()
    return raw_message(offset, payload, partition, sent_at)


def lake_row(timestamp: str = "2026-03-02T10:00:00+00:00", **columns: object) -> dict:
    """Build an enriched purchase row with calendar columns derived from ``timestamp``."""
    derived = {
        "timestamp": timestamp,
        "total_amount": 10.0,
        **_calendar_fields(timestamp),
    }
    return {**_DEFAULT_PURCHASE, **derived, **columns}


def offset_commit_row(
    partition: int, next_offset: int, committed_at: str, group_id: str = "raw_drain"
) -> dict:
    return {
        "group_id": group_id,
        "msg_partition": partition,
        "next_offset": next_offset,
        "committed_at": utc(committed_at),
    }


def heartbeat_row(stream_id: int, batch_id: int, heartbeat_at: str) -> dict:
    return {"stream_id": stream_id, "batch_id": batch_id, "beat_at": utc(heartbeat_at)}


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_messages_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, MESSAGE_SCHEMA, rows)


def make_lake_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, ENRICHED_SCHEMA, rows)


def _calendar_fields(timestamp: str) -> dict:
    try:
        parsed = datetime.fromisoformat(timestamp)
    except ValueError:
        return {"month_string": "Unknown", "day_of_week": "Unknown"}
    local_time = parsed.astimezone(MADRID) if parsed.tzinfo else parsed
    return {
        "year": parsed.year,
        "month": parsed.month,
        "day": parsed.day,
        "hour": local_time.hour,
        "month_string": f"{local_time:%B}",
        "day_of_week": f"{local_time:%A}",
    }
