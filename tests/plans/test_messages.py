import json

import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_column, collect_rows
from tests.support.rows import document, make_df, message, make_messages_df, raw_message
from tillflow.operators.enrich import enrich_messages
from tillflow.plans.topic.publish import purchases_publish
from tillflow.plans.topic.reprocess import enrich_documents, repeatable_price_factor
from tillflow.plans.topic.senders import profile_payload_fields
from tillflow.schemas import ENRICHED_SCHEMA, PURCHASE_SCHEMA, RAW_DOCUMENT_SCHEMA


def test_published_payloads_are_json_with_all_fields_in_schema_order(spark, odd_export):
    payloads = collect_column(purchases_publish(spark, odd_export), "payload")

    pending_rows = pq.read_table(f"{odd_export}/pending_purchases.parquet").to_pylist()
    timestamped_rows = [
        {**row, "timestamp": row["created_at"].isoformat()} for row in pending_rows
    ]
    assert [list(json.loads(payload).items()) for payload in payloads] == [
        [(name, row[name]) for name in PURCHASE_SCHEMA.names]
        for row in timestamped_rows
    ]


def test_document_enrichment_matches_message_enrichment(spark):
    fields = {
        "purchase_id": "a",
        "product": " VR HEADSET",
        "price": "1.005",
        "country": None,
    }
    compared_columns = [name for name in ENRICHED_SCHEMA.names if name != "price"]

    from_index_df = enrich_documents(
        make_df(spark, RAW_DOCUMENT_SCHEMA, [("key", document(**fields))])
    )
    from_topic_df = enrich_messages(make_messages_df(spark, [message(0, **fields)]))

    assert collect_rows(from_index_df, *compared_columns) == collect_rows(
        from_topic_df, *compared_columns
    )


def test_messages_with_same_purchase_id_share_price_factor(spark, odd_export):
    priced_rows = repeatable_price_factor(spark, odd_export).toArrow().to_pylist()

    factors = {row["purchase_id"]: row["factor"] for row in priced_rows}
    assert (
        len(priced_rows)
        == pq.read_metadata(f"{odd_export}/purchase_topic.parquet").num_rows
    )
    assert len(set(factors.values())) == len(factors) < len(priced_rows)
    for row in priced_rows:
        assert 0.2 <= row["factor"] == factors[row["purchase_id"]] < 2.0
        if row["sent_price"] is None:
            assert row["price"] is None
        else:
            assert row["price"] == pytest.approx(
                row["sent_price"] * row["factor"], abs=0.005
            )


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    payloads = [
        b'{"a": 1, "a": "17"}',
        b'{"a": "x", "b": {"c": 1}}',
        b'{"a": null, "b": []}',
    ]
    messages_df = make_messages_df(
        spark, (raw_message(*offset_payload) for offset_payload in enumerate(payloads))
    )

    assert collect_rows(
        profile_payload_fields(messages_df), "field_name", "json_type", "messages"
    ) == [
        ("a", "null", 1),
        ("a", "string", 2),
        ("b", "array", 1),
        ("b", "object", 1),
    ]
