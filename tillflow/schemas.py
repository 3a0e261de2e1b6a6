"""Schemas for all tables shared between jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Placeholder stored in the lake's string columns when the message has no value.
UNKNOWN = "Unknown"


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The partition and offset uniquely identify a message.
POSITION_SCHEMA = build_schema(msg_partition=LONG, msg_offset=LONG)

MESSAGE_SCHEMA = build_schema(
    POSITION_SCHEMA,
    topic=STRING,
    msg_key=BINARY,
    payload=BINARY,
    sent_at=TIMESTAMP,
    timestamp_type=INT,
)

# Payload fields. Producers send user ids and prices as numbers or strings, so both use STRING.
PURCHASE_SCHEMA = build_schema(
    purchase_id=STRING,
    timestamp=STRING,
    user_id=STRING,
    product=STRING,
    category=STRING,
    price=STRING,
    quantity=INT,
    country=STRING,
    payment_method=STRING,
    device_type=STRING,
)

ENRICHED_SCHEMA = build_schema(
    purchase_id=STRING,
    timestamp=STRING,
    user_id=STRING,
    product=STRING,
    category=STRING,
    price=DOUBLE,
    quantity=INT,
    country=STRING,
    payment_method=STRING,
    device_type=STRING,
    year=INT,
    month=INT,
    month_string=STRING,
    day=INT,
    hour=INT,
    day_of_week=STRING,
    total_amount=DOUBLE,
)

PENDING_PURCHASE_SCHEMA = build_schema(
    purchase_id=STRING,
    created_at=TIMESTAMP,
    user_id=LONG,
    product=STRING,
    category=STRING,
    price=STRING,
    quantity=INT,
    country=STRING,
    payment_method=STRING,
    device_type=STRING,
)

MEASURES_SCHEMA = build_schema(
    total_revenue=DOUBLE,
    average_revenue=DOUBLE,
    total_quantity=LONG,
    average_quantity=DOUBLE,
    orders_count=LONG,
    distinct_users=LONG,
)

DAILY_METRICS_SCHEMA = build_schema(
    build_schema(year=INT, month=INT, day=INT), MEASURES_SCHEMA, doc_id=STRING
)
JOB_STATE_SCHEMA = build_schema(job_name=STRING, last_date=STRING)
INDEX_DOCUMENT_SCHEMA = build_schema(build_schema(doc_key=STRING), ENRICHED_SCHEMA)
RAW_DOCUMENT_SCHEMA = build_schema(doc_key=STRING, document=STRING)
COMMIT_SCHEMA = build_schema(
    group_id=STRING, msg_partition=LONG, next_offset=LONG, committed_at=TIMESTAMP
)
HEARTBEAT_SCHEMA = build_schema(stream_id=LONG, batch_id=LONG, beat_at=TIMESTAMP)
