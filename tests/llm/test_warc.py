"""Test WARC I/O on synthetic pages, some of which deliberately embed or mimic WARC records."""

import base64
import gzip
import hashlib
from itertools import accumulate
from pathlib import Path

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_column, collect_rows
from tests.support.rows import make_df
from tests.support.work import (
    UNOPTIMIZED_SHUFFLE_CONF,
    max_task_row_share,
    logged_tasks,
)
from tillflow.errors import JobError
from tillflow.llm import hot_keys
from tillflow.llm.queries import warc_round_trip
from tillflow.llm.tables import read_table
from tillflow.llm.warc.reader import find_candidates, list_archives, read_archives
from tillflow.llm.warc.writer import write_archives
from tillflow.schemas import LONG, STRING, build_schema
from tillflow.session import settings

PAGE_SCHEMA = build_schema(page_id=LONG, url=STRING, html=STRING)


def make_warc_header(content_length: int) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: %d\r\n\r\n"
        % content_length
    )


def plain(block: bytes) -> bytes:
    return make_warc_header(len(block)) + block + b"\r\n\r\n"


def stored_in_gzip(block: bytes) -> bytes:
    return gzip.compress(plain(block), compresslevel=0)


# The third block's fake record ends at the same offset as the real one, so a real record follows both.
BLOCKS = [
    b"first",
    plain(b"quoted") * 9,
    b"x" * 300 + make_warc_header(4) + b"tail",
    stored_in_gzip(b"quoted") * 3,
    make_warc_header(10**9) + b"WARC/1.1\r\n" * 5 + b"\x1f\x8b\x08\xff",
    b"",
] * 3


def expected_report(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    max_id_by_payload = {payload: page_id for page_id, payload in payloads}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]


@pytest.mark.parametrize(
    ("framed", "split_bytes"), [(plain, 97), (plain, 2**20), (stored_in_gzip, 1000)]
)
def test_reads_only_records_reachable_from_archive_start(
    spark, tmp_path, framed, split_bytes
):
    records = list(map(framed, BLOCKS))
    (tmp_path / "from elsewhere.warc").write_bytes(b"".join(records))
    archives = list_archives(spark, str(tmp_path))

    result = read_archives(archives.union(archives), split_bytes=split_bytes)

    offsets = accumulate(map(len, records), initial=0)
    assert collect_rows(result, "offset", "payload") == list(zip(offsets, BLOCKS))
    assert find_candidates(archives, split_bytes).count() > 3 * len(BLOCKS)


def test_truncated_archive_raises_or_is_partially_read_with_allow_damage(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        plain(b"whole") + plain(plain(b"quoted") * 3)[:-9]
    )
    (tmp_path / "empty.warc").touch()
    archives = list_archives(spark, str(tmp_path))

    with pytest.raises(JobError, match="cut.warc is cut off"):
        read_archives(archives)
    assert collect_column(read_archives(archives, allow_damage=True), "payload") == [
        b"whole"
    ]


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_writer_rolls_over_archives_and_deduplicates_payloads(
    spark, folder, gzip_level
):
    htmls = ["tiny", "tiny", "a longer page", "a longer page", "another page"]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    pages = make_df(spark, PAGE_SCHEMA, rows)

    archives = write_archives(
        pages.coalesce(1),
        folder,
        min_revisit_bytes=5,
        gzip_level=gzip_level,
        archive_bytes=600,
    )

    files = [Path(path).read_bytes() for path in collect_column(archives, "path")]
    content = b"".join(map(gzip.decompress, files) if gzip_level else files)
    assert len(files) > 1 and (
        content.count(b"tiny"),
        content.count(b"a longer page"),
    ) == (2, 1)
    Path(folder, "left-by-a-lost-executor.warc").write_bytes(files[0])
    records = (
        read_archives(archives, split_bytes=200).orderBy("fields.page-id").collect()
    )
    revisit = records[2].fields
    response = records[3].fields
    assert [record.payload.decode() for record in records] == [
        *htmls[:2],
        "",
        *htmls[3:],
    ]
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )


def test_edge_case_pages_round_trip(spark, folder):
    htmls = [
        None,
        "",
        "é😀\0",
        "\r\n\r\n",
        plain(b"quoted").decode(),
        "long" * 3_000_000,
    ]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls * 2, start=-3)]
    rows += [rows[0], rows[-2], (None, "http://example.org/\r\nPage-ID: 99", "é😀\0")]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows), "payload", "sha1", "response"
    )
    pages.write.parquet(f"{folder}/pages.parquet")

    report = warc_round_trip(spark, folder)

    assert collect_rows(report) == expected_report(
        collect_rows(pages, "page_id", "html")
    )


def test_sample_pages_round_trip(spark, corpus):
    pages = collect_rows(read_table(spark, corpus, "pages"), "page_id", "html")

    assert collect_rows(warc_round_trip(spark, corpus)) == expected_report(pages)


def test_many_revisits_of_one_response_do_not_cause_task_skew(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hot_keys, "_ROWS_PER_PART", 50)
    pages = make_df(
        spark, PAGE_SCHEMA, [(page_id, None, "same") for page_id in range(3000)]
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")

    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF), logged_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        report = collect_rows(warc_round_trip(spark, str(tmp_path)))

    assert report == expected_report(collect_rows(pages, "page_id", "html"))
    assert max_task_row_share(tasks, min_rows=1500) < 1 / 3


def test_empty_input_produces_no_archives_or_records(spark, folder):
    archives = write_archives(make_df(spark, PAGE_SCHEMA, []), folder)

    assert archives.collect() == read_archives(archives).collect() == []
