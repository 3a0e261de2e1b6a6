"""Search documents for raw messages, so any field, in the schema or not, can be filtered and charted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillflow.functions.payload import flatten_json, payload_text
from tillflow.operators.columns import conform_to_schema
from tillflow.operators.decode import decode
from tillflow.operators.offsets import position_key
from tillflow.schemas import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    POSITION_SCHEMA,
    PURCHASE_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.connector import Connector
from tillflow.sources.tables import read_topic
from tillflow.workspace import generate_scratch_path

FIELD_SCHEMA = build_schema(
    field_path=STRING, text_value=STRING, number_value=DOUBLE, flag_value=BOOLEAN
)
SEARCH_DOCUMENT_SCHEMA = build_schema(
    build_schema(doc_key=STRING),
    POSITION_SCHEMA,
    build_schema(sent_at=TIMESTAMP, readable=BOOLEAN),
    PURCHASE_SCHEMA,
    fields=ArrayType(FIELD_SCHEMA),
    payload=BINARY,
)


def as_documents(messages: DataFrame) -> DataFrame:
    """Convert each message to a ``SEARCH_DOCUMENT_SCHEMA`` document, keyed by its topic position.

    Fields declared in the schema become columns. ``fields`` holds every value, flattened by path and
    type, so producers can add fields or change their types without breaking the index mapping.
    ``payload`` preserves the raw bytes, even if they aren't valid JSON or UTF-8.
    """
    flattened_fields = flatten_json(
        F.when(F.col("readable"), payload_text(F.col("payload")))
    )
    documents = decode(messages).withColumns(
        {"doc_key": position_key(), "fields": flattened_fields}
    )
    return conform_to_schema(documents, SEARCH_DOCUMENT_SCHEMA)


def index_messages(messages: DataFrame, index: AppendTable | Connector) -> None:
    """Append documents for the messages that are not already indexed."""
    index.append_missing(as_documents(messages))


def raw_documents_searchable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index of raw messages and return its flattened fields and any unreadable payloads."""
    index = AppendTable(
        spark, generate_scratch_path(spark, "documents"), SEARCH_DOCUMENT_SCHEMA
    )
    index_messages(read_topic(spark, data_dir), index)
    unreadable_payload = F.when(~F.col("readable"), F.col("payload")).alias(
        "raw_payload"
    )
    return index.read().select(
        *POSITION_SCHEMA.names, F.inline_outer("fields"), unreadable_payload
    )
