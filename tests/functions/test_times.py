from datetime import date
from itertools import product

from pyspark.sql import functions as F

from tests.support.compare import collect_column, collect_rows
from tests.support.rows import make_df, utc
from tillflow.functions.times import (
    HOUR,
    parse_event_time,
    format_iso_utc,
    lake_date,
    on_or_after,
    time_bucket,
)
from tillflow.schemas import INT, STRING, TIMESTAMP, build_schema

CALENDAR_SCHEMA = build_schema(year=INT, month=INT, day=INT)


def date_or_none(year, month, day) -> date | None:
    try:
        return date(year, month, day)
    except (TypeError, ValueError):
        return None


def test_parse_event_time_accepts_only_iso_timestamps(spark):
    valid = {
        "2026-03-31T23:30:00.123456+00:00": utc("2026-03-31T23:30:00.123456"),
        "2026-03-31T23:30:00.5Z": utc("2026-03-31T23:30:00.500"),
        "2026-03-31T23:30:00-05:00": utc("2026-04-01T04:30:00"),
        "2026-03-29T01:59:59": utc("2026-03-29T00:59:59"),
        "2026-03-29T03:00:00": utc("2026-03-29T01:00:00"),
    }
    invalid = [
        None,
        "",
        "now",
        "2026-03-31",
        "2026-03-31 10:00:00",
        "2026-03-31T10:00",
        "2026-03-31T24:00:00",
        "2026-02-30T10:00:00",
        "2026-03-31T10:00:00.1234567",
        "2026-03-31T10:00:00Z\n",
    ]
    df = make_df(
        spark, build_schema(text=STRING), [(text,) for text in [*valid, *invalid]]
    )

    parsed = dict(collect_rows(df.withColumn("at", parse_event_time(F.col("text")))))

    assert parsed == valid | dict.fromkeys(invalid)


def test_timestamps_are_formatted_and_bucketed_in_utc(spark):
    # 02:30 on 8 March falls in the DST gap of the session time zone.
    texts = [
        "1969-12-31T23:59:59.500000",
        "2026-03-08T02:30:00",
        "2026-04-14T00:00:00.000001",
    ]
    timestamps = [utc(text) for text in texts]
    df = make_df(spark, build_schema(at=TIMESTAMP), [(ts,) for ts in timestamps])

    result_df = df.select(format_iso_utc(F.col("at")), time_bucket(F.col("at"), HOUR))

    assert collect_rows(result_df) == [
        (ts.isoformat(), ts.timestamp() // HOUR) for ts in timestamps
    ]


def test_lake_date_matches_python_date(spark):
    rows = list(
        product([None, 0, 1900, 2000, 2024, 2026], range(14), [None, 0, *range(28, 33)])
    )

    dates_df = make_df(spark, CALENDAR_SCHEMA, rows).withColumn("date", lake_date())

    assert set(collect_rows(dates_df)) == {(*ymd, date_or_none(*ymd)) for ymd in rows}


def test_on_or_after_matches_date_comparison(spark):
    rows = list(product([2025, 2026, 2027], [2, 3, 4], [15, 16, 17]))
    start_date = date(2026, 3, 16)

    filtered_df = (
        make_df(spark, CALENDAR_SCHEMA, rows)
        .filter(on_or_after(start_date))
        .withColumn("date", lake_date())
    )

    assert collect_column(filtered_df, "date") == [
        date(*ymd) for ymd in rows if date(*ymd) >= start_date
    ]
