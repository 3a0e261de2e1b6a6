import re

from pyspark.sql import functions as F

from tests.support.compare import collect_column, get_query_plan, collect_rows
from tests.support.rows import message, make_messages_df, raw_message
from tillflow.operators.enrich import enrich_messages
from tillflow.schemas import ENRICHED_SCHEMA, STRING
from tillflow.sources.tables import read_topic

CALENDAR_COLUMNS = ("year", "month", "day", "hour", "month_string", "day_of_week")


def test_date_is_unconverted_while_hour_and_names_use_shop_time_zone(spark):
    messages = make_messages_df(
        spark, [message(0, timestamp="2026-03-31T23:30:00.123456+00:00")]
    )

    assert collect_rows(enrich_messages(messages), *CALENDAR_COLUMNS) == [
        (2026, 3, 31, 1, "April", "Wednesday")
    ]


def test_explicit_time_zone_applies_to_all_calendar_columns(spark):
    messages = make_messages_df(
        spark, [message(0, timestamp="2026-02-28T23:30:00+00:00")]
    )

    enriched = enrich_messages(messages, zone="Asia/Tokyo")

    assert collect_rows(enriched, *CALENDAR_COLUMNS) == [
        (2026, 3, 1, 8, "March", "Sunday")
    ]


def test_unparseable_timestamp_is_preserved_with_null_or_unknown_calendar_columns(
    spark,
):
    enriched = enrich_messages(
        make_messages_df(spark, [message(0, timestamp="garbage")])
    )

    assert collect_rows(enriched, "timestamp", *CALENDAR_COLUMNS) == [
        ("garbage", None, None, None, None, "Unknown", "Unknown")
    ]


def test_malformed_message_yields_unknown_strings_and_null_numbers(spark):
    enriched = enrich_messages(make_messages_df(spark, [raw_message(0, b"not json")]))

    expected = tuple(
        "Unknown" if field.dataType == STRING else None for field in ENRICHED_SCHEMA
    )
    assert collect_rows(enriched, *ENRICHED_SCHEMA.names) == [expected]


def test_normalizes_only_product_and_category(spark):
    names = {
        "YO-YO ": "Yo-yo",
        " a  b": "A  B",
        "\tmug": "\tmug",
        "ÉCLAIR": "Éclair",
        " ": "",
    }
    messages = [
        message(offset, product=name, category=name, country=name)
        for offset, name in enumerate(names)
    ]

    rows = collect_rows(
        enrich_messages(make_messages_df(spark, messages)),
        "country",
        "product",
        "category",
    )

    assert rows == sorted(
        (raw, normalized, normalized) for raw, normalized in names.items()
    )


def test_total_amount_uses_original_price_not_adjusted_price(spark):
    messages = [
        message(0, price=900, quantity=3),
        message(1, price=" 250.0 ", quantity=1.0),
        message(2, price="abc"),
    ]

    enriched = enrich_messages(make_messages_df(spark, messages), factor=F.lit(0.5))

    assert collect_rows(enriched, "msg_offset", "price", "total_amount") == [
        (0, 450.0, 2700.0),
        (1, 125.0, None),
        (2, None, None),
    ]


def test_price_factor_varies_per_message(spark):
    duplicates = [
        message(offset, purchase_id="same", price=1000) for offset in range(200)
    ]

    prices = collect_column(
        enrich_messages(make_messages_df(spark, duplicates)), "price"
    )

    assert 200 <= prices[0] < 300 and 1900 < prices[-1] <= 2000
    assert len(set(prices)) > 190


def test_enrichment_needs_no_shuffle(spark, odd_export):
    assert "Exchange" not in get_query_plan(
        enrich_messages(read_topic(spark, odd_export))
    )


def test_codegen_method_size_is_below_jit_limit(spark, odd_export):
    code = get_query_plan(enrich_messages(read_topic(spark, odd_export)), "codegen")

    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
