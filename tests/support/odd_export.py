"""A small synthetic export with a high rate of edge cases and data quality issues."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.rows import (
    make_arrow_table,
    offset_commit_row,
    heartbeat_row,
    lake_row,
    message,
    raw_message,
    utc,
)
from tillflow.schemas import ENRICHED_SCHEMA, STRING
from tillflow.sources.tables import TABLE_SCHEMAS

# The shared guest account is a skewed key with a third of the rows. The last two product names
# sort differently by code point than by UTF-16 code unit.
_USERS = ["guest"] * 5 + ["1", "2", "3", "4", "5", "6", "07", "7", "", "Unknown"]
_PRODUCTS = ["Lamp"] * 4 + [
    "Lamb",
    "Lamps",
    "Rake",
    "Rake\t",
    "Mug",
    "",
    "Unknown",
    "ｚ",
    "😀",
]
_CATEGORIES = ["Lighting", "Lighting", "Garden", "Kitchen", "", "Unknown"]
_COUNTRIES = ["ESP", "ESP", " esp", "FRA", " ", "Unknown"]
_METHODS = ["card", "card", "wallet", "Card ", "Unknown"]
_DEVICES = ["mobile", "desktop", "Unknown"]
_QUANTITIES = [1, 1, 1, 2, 3, 0, -1, None]

# Start times cover month, week, shop-local day and DST boundaries, with gaps between dates.
_LAKE_VISIT_STARTS = [
    "2026-02-27T09:00",
    "2026-02-28T23:50",
    "2026-03-01T22:50",
    "2026-03-02T09:00",
    "2026-03-16T09:00",
    "2026-03-17T09:00",
    "2026-03-24T09:00",
    "2026-03-29T00:50",
    "2026-03-31T08:50",
]
_TOPIC_VISIT_STARTS = [
    "2026-03-31T08:50",
    "2026-03-31T09:35",
    "2026-03-31T23:50",
    "2026-04-02T09:55",
]

_MALFORMED_TIMESTAMPS = [
    "",
    "pending",
    "31/03/2026 10:15",
    "2026-02-30T10:00:00",
    "Unknown",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"17",
    b"plain text",
    b'{"purchase_id": "cut',
    b'[{"purchase_id": "in-array"}]',
    b'{"purchase_id": "trailing"} x',
    b"\x1f\x8b\x08\xff",
]


def write_edge_case_export(export_dir: Path) -> None:
    """Write all export tables as Parquet, using a fixed seed for reproducibility."""
    rng = Random(7)
    lake_rows, topic_rows = _lake(rng), _topic(rng)
    tables = {
        "purchase_lake": lake_rows,
        "purchase_topic": topic_rows,
        "purchase_index": _make_index_rows(lake_rows),
        "raw_index": _make_raw_index_rows(topic_rows),
        "consumer_commits": _commits(),
        "pending_purchases": _make_pending_rows(),
        "stream_heartbeats": _make_heartbeat_rows(),
        "daily_metrics_store": _make_store_rows(),
        "metrics_state": [("daily_metrics", " 2026-03-17\n"), ("other", None)],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), export_dir / f"{name}.parquet"
        )


def _random_visit_time(rng: Random, visit_start: str) -> datetime:
    return datetime.fromisoformat(visit_start) + timedelta(minutes=rng.randrange(15))


def _lake(rng: Random) -> list[dict]:
    rows = []
    for i in range(400):
        visit_index = rng.randrange(len(_LAKE_VISIT_STARTS))
        quantity = rng.choice(_QUANTITIES)
        unit_price = rng.choice([10.0, 10.0, 10.0, 12.35, 0.01, 1000.0])
        rows.append(
            lake_row(
                f"{_random_visit_time(rng, _LAKE_VISIT_STARTS[visit_index]).isoformat()}+00:00",
                purchase_id=rng.choice([f"l{i}"] * 6 + ["reused", "Unknown"]),
                user_id=rng.choice([*_USERS, f"new{visit_index}"]),
                product=rng.choice(_PRODUCTS),
                category=rng.choice(_CATEGORIES),
                price=rng.choice([None, 3.5, 7.25, 19.99]),
                quantity=quantity,
                country=rng.choice(_COUNTRIES),
                payment_method=rng.choice(_METHODS),
                device_type=rng.choice(_DEVICES),
                total_amount=(
                    None if quantity is None else round(unit_price * quantity, 2)
                ),
            )
        )
    all_unknown = {
        field.name: "Unknown" for field in ENRICHED_SCHEMA if field.dataType == STRING
    }
    return [
        *rows,
        *rows[:10],
        *({**row, "price": 1.11} for row in rows[5:25]),
        *(
            lake_row(timestamp, purchase_id="l1", user_id="undated")
            for timestamp in _MALFORMED_TIMESTAMPS
        ),
        *[all_unknown] * 2,
        lake_row(purchase_id="no-such-date", month=2, day=30, hour=24),
        lake_row("2026-03-02T10:05:00", purchase_id="no-offset", country="JPN"),
        lake_row(purchase_id="alone", user_id="once", product="Kite", category="Toys"),
        lake_row("2026-03-20T09:00:00+00:00", quantity=None, total_amount=None),
    ]


def _topic(rng: Random) -> list[dict]:
    def sample_raw_value(values: list[str]) -> str | None:
        value = rng.choice(values)
        return None if value == "Unknown" else rng.choice([value, f" {value.upper()} "])

    rows = []
    for i in range(240):
        sent_at = _random_visit_time(rng, _TOPIC_VISIT_STARTS[i // 60])
        delay = rng.choice([0] * 12 + [-1800, 0.25, 3600, 2 * 86400])
        rows.append(
            message(
                offset=16_300 + i,
                partition=rng.choice([0, 0, 0, 0, 1, 5]),
                sent_at=sent_at.isoformat(),
                purchase_id=rng.choice([f"t{i}"] * 9 + [f"l{i}", "t0", None]),
                timestamp=f"{(sent_at - timedelta(seconds=delay)).isoformat()}Z",
                user_id=rng.choice([*_USERS, 7, None]),
                product=sample_raw_value(_PRODUCTS),
                category=sample_raw_value(_CATEGORIES),
                price=rng.choice(
                    [10, 10.0, " 10.50 ", "1.005", 5, 20, 1000, -3, "12,50", None]
                ),
                quantity=rng.choice([*_QUANTITIES, "2", 2.0, 3_000_000_000]),
                country=sample_raw_value(_COUNTRIES),
            )
        )
    edge_case_payloads = [
        *(row["payload"] for row in rows[:30:3] * 2),
        *(
            message(0, timestamp=timestamp)["payload"]
            for timestamp in [None, *_MALFORMED_TIMESTAMPS]
        ),
        message(0, purchase_id="Unknown", timestamp="2026-04-02T12:00:00")["payload"],
        message(0, extra={"price": 1}, tags=[1], gift=True)["payload"],
        message(0, extra="text", Price=99)["payload"],
        b"{}",
        *_MALFORMED_PAYLOADS,
    ]
    return rows + [
        raw_message(40_000 + i, payload, i % 2, "2026-04-02T10:10:00")
        for i, payload in enumerate(edge_case_payloads)
    ]


def _make_index_rows(lake_rows: list[dict]) -> list[dict]:
    mismatched_rows = [{**row, "total_amount": 0.5} for row in lake_rows[60:80]]
    index_only_row = lake_row("2026-03-17T09:00:00+00:00", purchase_id="only-indexed")
    rows = [*mismatched_rows, *lake_rows[80:], *lake_rows[100:130], index_only_row]
    return [{"doc_key": f"k{i}", **row} for i, row in enumerate(rows)]


def _make_raw_index_rows(topic_rows: list[dict]) -> list[tuple]:
    documents = [
        row["payload"].decode()
        for row in topic_rows[10:80] + topic_rows[20:25] + topic_rows[260:269]
    ]
    return [(f"r{i}", text) for i, text in enumerate([*documents, "{}", "[]", "oops"])]


def _commits() -> list[dict]:
    rewind_commits = [
        offset_commit_row(0, 16_400, "2026-04-01T10:00"),
        offset_commit_row(0, 16_340, "2026-04-01T11:00"),
    ]
    tied_commits = [
        offset_commit_row(1, 16_320, "2026-04-01T10:00"),
        offset_commit_row(1, 16_350, "2026-04-01T10:00"),
    ]
    other_group_commits = [
        offset_commit_row(5, 99_999, "2026-04-03", "audit"),
        offset_commit_row(9, 1, "2026-04-03", "Raw_drain"),
    ]
    return [*rewind_commits, *rewind_commits, *tied_commits, *other_group_commits]


def _make_pending_rows() -> list[tuple]:
    title = 'Ceramic "Tea" \\ Pot\t茶 😀 ' * 200
    return [
        (
            "a",
            utc("2026-04-14T10:00:00"),
            7,
            title,
            " kitchen",
            " 2.50 ",
            2,
            "ESP",
            "card",
            "tv",
        ),
        (
            "b",
            utc("2026-03-08T02:30:00.000100"),
            2**40,
            "",
            "",
            '"price": 1.50',
            -1,
            "",
            "",
            "",
        ),
        ("c", utc("1969-12-31T23:59:59.500000"), *[None] * 8),
    ]


def _make_heartbeat_rows() -> list[dict]:
    return [
        heartbeat_row(1, 7, "2026-04-12T23:42:00"),
        heartbeat_row(1, 8, "2026-04-12T23:47:00"),
        heartbeat_row(1, 8, "2026-04-13T00:30:00"),
        heartbeat_row(1, 0, "2026-04-13T23:55:00"),
        heartbeat_row(1, 1, "2026-04-13T23:55:00"),
        *[heartbeat_row(2, 3, "2026-04-13T23:50:00")] * 2,
        heartbeat_row(3, 5, "2026-04-13T23:45:00.000002"),
        heartbeat_row(3, 6, "2026-04-13T23:50:00.000001"),
        heartbeat_row(4, 0, "2026-04-13T23:57:00"),
    ]


def _make_store_rows() -> list[tuple]:
    return [
        (2026, 1, 19, 5.0, 5.0, 1, 1.0, 1, 1, "2026-01-19"),
        (2026, 3, 2, None, None, 4, 2.0, 2, 2, "2026-03-02"),
        (2026, 3, 17, 5.0, 5.0, 1, 1.0, 1, 1, "2026-03-17"),
        (2026, 3, 20, 5.0, 5.0, 1, 1.0, 1, 1, "2026-03-20"),
        (2026, 3, 21, 5.0, 5.0, 1, 1.0, 1, 1, "2026-03-21"),
    ]
