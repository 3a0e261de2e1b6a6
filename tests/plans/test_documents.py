import json
from collections import Counter
from collections.abc import Iterator

import pytest

from tests.support.compare import collect_rows
from tests.support.rows import make_messages_df, raw_message
from tillflow.plans.topic.documents import raw_documents_searchable
from tillflow.schemas import POSITION_SCHEMA
from tillflow.sources.tables import read_topic

# Synthetic payloads; the last few are deliberately malformed.
PAYLOADS = [
    b' \n{"a": "2", "b": 2, "c": 2.0, "d": true, "e": "true", "f": null, "g": "", "": {"": -0.5}}',
    b'{"a": 1, "b": {"c": 1, "c": {"d": [1, 1, [false, {"e": "x"}], null]}}, "a": "last"}',
    b'{"a": {"gone": 1}, "a": null, "empty": [{}, []], "big": 1e999, "in": [1e999]}',
    r"""{"q\"é.": "{\"not\": [\"json\"]} \\", "'": "'\t😀 茶"}""".encode(),
    b'{"deep":' * 60 + b"7" + b"}" * 60,
    b"{}",
    b'{"a": 1},{}] junk',
    b'[{"a": 1}]',
    b'{"a": "\xff"}',
    b"",
    None,
]


def values(node: object, path: tuple[str, ...] = ()) -> Iterator[tuple]:
    if isinstance(node, dict):
        for key, child in node.items():
            yield from values(child, (*path, key))
    elif isinstance(node, list):
        for element in node:
            yield from values(element, path)
    elif node is not None:
        yield ".".join(path), *(
            node if type(node) is value_type else None
            for value_type in (str, float, bool)
        )


def expected_rows(partition: int, offset: int, payload: bytes | None) -> list[tuple]:
    try:
        parsed = json.loads((payload or b"").decode(), parse_int=float)
    except ValueError:
        parsed = None
    leaves, raw_payload = (
        (list(values(parsed)), None) if isinstance(parsed, dict) else ([], payload)
    )
    return [(partition, offset, *leaf, raw_payload) for leaf in leaves or [(None,) * 4]]


@pytest.mark.parametrize("source", ["made up", "sample"])
def test_flattened_values_match_stdlib_json(spark, samples, folder, source):
    export_dir = str(samples / "sf0.01") if source == "sample" else folder
    synthetic_messages = make_messages_df(
        spark,
        (
            raw_message(*offset_and_payload)
            for offset_and_payload in enumerate(PAYLOADS)
        ),
    )
    synthetic_messages.write.parquet(f"{folder}/purchase_topic.parquet")

    actual = collect_rows(raw_documents_searchable(spark, export_dir))

    messages = collect_rows(
        read_topic(spark, export_dir), *POSITION_SCHEMA.names, "payload"
    )
    assert Counter(actual) == Counter(
        row for message in messages for row in expected_rows(*message)
    )
