"""Parse JSON payloads into typed purchase fields, preserving the original values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.payload import (
    is_container,
    unwrap_padded,
    parse_padded,
    payload_text,
    quote_numbers,
)
from tillflow.operators.columns import with_computed_once
from tillflow.schemas import PURCHASE_SCHEMA, STRING

# Placeholder key for raw messages and documents that have no purchase ID.
NO_ID = "no_id"


def decode(
    rows: DataFrame,
    fields: Sequence[str] = tuple(PURCHASE_SCHEMA.names),
    *,
    source: str = "payload"
) -> DataFrame:
    """Add the purchase ``fields`` parsed from JSON column ``source``, plus a ``readable`` flag.

    If the payload isn't a single complete JSON object, the row is kept with all fields null and
    ``readable`` false. A type mismatch nulls only the affected field. Request only the fields a
    job needs so the parser can skip the rest.
    """
    text, quoted, parsed, unquoted = map(F.col, ["_text", "_quoted", "_sent", "_plain"])
    schema = StructType([PURCHASE_SCHEMA[name] for name in fields])
    # Nested objects are returned as JSON strings, so the numbers inside them must stay unquoted.
    unquoted_expr = F.when(F.locate("{", text, 2) > 0, F.from_json(text, schema))

    def extract_field(name: str) -> Column:
        if schema[name].dataType != STRING:
            return parsed[name].alias(name)
        return (
            F.when(is_container(unquoted[name]), unquoted[name])
            .otherwise(parsed[name])
            .alias(name)
        )

    return (
        rows.withColumn("_text", payload_text(F.col(source)))
        .withColumn("_quoted", quote_numbers(text))
        .transform(with_computed_once, "_parsed", parse_padded(quoted, schema))
        .withColumn("_sent", unwrap_padded(F.col("_parsed"), quoted))
        .transform(with_computed_once, "_plain", unquoted_expr)
        .select(
            *rows.columns,
            parsed.isNotNull().alias("readable"),
            *map(extract_field, fields)
        )
    )


def with_raw_id(rows: DataFrame, *, source: str = "payload") -> DataFrame:
    """Add ``readable`` and ``purchase_id``, defaulting to 'no_id' if the payload has no ID."""
    return decode(rows, ["purchase_id"], source=source).fillna({"purchase_id": NO_ID})
