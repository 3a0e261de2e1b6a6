from tests.support.compare import collect_column, get_query_plan, collect_rows
from tests.support.rows import make_messages_df, raw_message
from tillflow.operators.decode import decode, with_raw_id
from tillflow.schemas import PURCHASE_SCHEMA
from tillflow.sources.tables import read_topic


def decode_payloads(spark, payloads, *columns):
    messages = make_messages_df(
        spark,
        (
            raw_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ),
    )
    return [row[1:] for row in collect_rows(decode(messages), "msg_offset", *columns)]


def test_payload_is_unreadable_unless_single_valid_json_object(spark):
    # These payloads are corrupted on purpose.
    payloads = [
        None,
        b"",
        b"null",
        b'"text"',
        b"not json",
        b'{"purchase_id": "a", "quantity": 1',
        b'[{"purchase_id": "a"}]',
        b'{"purchase_id": "a"} trailing',
        b'{"purchase_id": "a"}{"purchase_id": "b"}',
        b'{"purchase_id": "a"}, {"purchase_id": "b"}',
        b'{"purchase_id":"a"},{}] junk',
        b'{"purchase_id":"a"},{"_seal":"0"}]',
        b'{"price": 01.50}',
        b'{"price": 1.5.5}',
        b'{"price": -01}',
        b'{1.5: "a"}',
        b"{'purchase_id': 'a'}",
        b'{"purchase_id": "a", "price": NaN}',
        b'{"purchase_id": "\xff"}',
    ]

    rows = decode_payloads(spark, payloads, "readable", *PURCHASE_SCHEMA.names)

    assert rows == [(False, *[None] * len(PURCHASE_SCHEMA))] * len(payloads)


def test_reads_only_top_level_keys_with_exact_name(spark):
    payloads = [
        b" {} ",
        b'{"User_id": 1}',
        b'{"extra": {"user_id": 1}}',
        b'{"user_id": null}',
    ]

    assert decode_payloads(spark, payloads, "readable", "user_id") == [
        (True, None)
    ] * len(payloads)


def test_preserves_numeric_literals_verbatim(spark):
    numbers = [
        "900",
        "150.0",
        "12.50",
        "0.0001",
        "1e3",
        "-0.0",
        "12345678.9",
        "1" + "0" * 25,
    ]
    numbers += ["-0", "1e999", "-1.0E-400"]
    payloads = [
        f'{{"price": {number} , "user_id":{number}}}'.encode() for number in numbers
    ]

    assert decode_payloads(spark, payloads, "price", "user_id") == [
        (text, text) for text in numbers
    ]


def test_preserves_string_resembling_key_value_pair(spark):
    payload = r'{"product": "say \"price\": 1.50, café", "price": 2.50}'.encode()

    assert decode_payloads(spark, [payload], "product", "price") == [
        ('say "price": 1.50, café', "2.50")
    ]


def test_preserves_string_starting_with_colon_and_number(spark):
    payload = b'{"product":": 1.50, ", "price" :\n2.50}'

    assert decode_payloads(spark, [payload], "product", "price") == [
        (": 1.50, ", "2.50")
    ]


def test_ignores_numeric_literals_of_nested_or_overridden_keys(spark):
    payloads = [
        b'{"old": {"price": 1.10}, "price": 2.50}',
        b'{"price": 1.10, "price": 2.50}',
    ]

    assert decode_payloads(spark, payloads, "price") == [("2.50",)] * 2


def test_equal_nested_number_does_not_replace_top_level_literal(spark):
    payloads = [
        b'{"price":"12.5","old":{"price":12.50}}',
        b'{"old":{"price":1e2},"price":100.0,"quantity":2}',
        b'{"pric\\u0065": 1.50, "quantity": -0}',
    ]

    rows = decode_payloads(spark, payloads, "price", "quantity")

    assert rows == [("12.5", None), ("100.0", 2), ("1.50", 0)]


def test_object_valued_field_decodes_to_json_string(spark):
    payload = b'{"product": "{a: 1.50}", "price": {"net": 1.5}, "user_id": 1.50}'

    rows = decode_payloads(spark, [payload], "product", "price", "user_id")

    assert rows == [("{a: 1.50}", '{"net":1.5}', "1.50")]


def test_decodes_payload_with_many_keys_and_escapes(spark):
    members = "".join(f'"m{i}": "\\"", ' for i in range(50_000))
    payload = '{%s"product": "%s", "price": 1.50}' % (members, "\\n" * 50_000)

    assert decode_payloads(spark, [payload.encode()], "price") == [("1.50",)]


def test_quantity_type_mismatch_does_not_affect_other_fields(spark):
    values = ['"2"', "2.0", "3000000000", "true", "[1]", '{"price": "9"}', '""']
    payloads = [
        f'{{"user_id": 1, "quantity": {value}, "price": 5}}'.encode()
        for value in values
    ]

    rows = decode_payloads(spark, payloads, "readable", "user_id", "quantity", "price")

    assert rows == [(True, "1", None, "5")] * len(values)


def test_raw_messages_without_id_get_placeholder_id(spark):
    payloads = [b'{"purchase_id": 12}', b'{"purchase_id": null}', b"{}", b"oops", None]
    messages = make_messages_df(
        spark,
        (
            raw_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ),
    )

    assert collect_column(with_raw_id(messages), "purchase_id") == [
        "12",
        *["no_id"] * 4,
    ]


def test_filtering_on_fields_does_not_reparse_payloads(spark, odd_export):
    filtered = decode(read_topic(spark, odd_export)).filter(
        "quantity > 1 AND country = 'ESP'"
    )

    plan = get_query_plan(filtered)
    nested_object_parses = plan.count("> 0) THEN from_json(")
    assert (plan.count("from_json("), nested_object_parses) == (2, 1)
