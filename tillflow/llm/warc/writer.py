"""Write pages as WARC response records, deduplicating payloads with revisit records."""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.hot_keys import KEY_ROW_COUNT_COLUMN, join_salted
from tillflow.llm.tasks import map_batches
from tillflow.llm.warc.records import RECORD_END, compress, resolve_filesystem
from tillflow.workspace import materialize

# WARC extension field that stores a record's page_id.
PAGE_ID_FIELD = "Page-ID"

# Standard profile URI for a revisit whose payload is identical to the referenced record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "records": pa.int64()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    archive_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row (``page_id``, ``url``, ``html``) to archives in ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the response record
    and the rest become revisit records. Rows tied on that ID are all responses, and null IDs sort
    lowest. A null URL is written as ``about:blank``. Other columns are ignored, and empty input
    produces no archives. If ``gzip_level`` is None, the archives are uncompressed.

    Returns a manifest with each archive's ``path``, ``size`` and ``records``. Each task attempt
    writes its own files, and only those from committed attempts are listed. Read from the manifest
    rather than listing the folder, which may contain orphaned files after an executor is lost.
    """
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    responses = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(F.struct("page_id", "url")).alias("response"),
            F.count("*").alias(KEY_ROW_COUNT_COLUMN),
        )
    )
    duplicates = materialize(responses.filter(F.col(KEY_ROW_COUNT_COLUMN) > 1))
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with_responses = join_salted(
        payloads, duplicates, "sha1", ["page_id", "url"], "left"
    )
    records = with_responses.select(_build_record(date).alias("record"))
    write_partition = partial(
        _write_records, folder.rstrip("/"), gzip_level, archive_bytes
    )
    return materialize(map_batches(records, write_partition, _ARCHIVE_SCHEMA))


def base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 form used in WARC headers, 40 bits at a time."""
    parts = [
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*parts), _SPARK_DIGITS, _BASE32_DIGITS)


def _build_record(date: str) -> Column:
    page_id = F.col("page_id")
    url = F.col("url")
    response = F.col("response")
    is_revisit = response.isNotNull() & ~page_id.eqNullSafe(response.page_id)
    http_head = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, url),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(response.page_id, response.url)
        ),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _escape_target_uri(response.url)
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: page_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(body),
    }
    return F.concat(
        _format_header("WARC/1.1", fields), http_head, body, F.lit(RECORD_END)
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header: the start line, the non-null fields and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    digest = F.md5(F.concat_ws(" ", "sha1", page_id, url))
    groups = [
        digest.substr(*span) for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string("<urn:uuid:%s-%s-3%s-8%s-%s>", *groups)


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode line breaks in the URL to prevent header injection."""
    escaped = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    return F.coalesce(escaped, F.lit("about:blank"))


def _write_records(
    folder: str,
    gzip_level: int | None,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    records = (
        record for batch in batches for record in batch["record"].to_numpy(False)
    )
    if gzip_level is not None:
        records = (compress(record, gzip_level) for record in records)
    fs, fs_path = resolve_filesystem(folder)
    for first_record in records:
        filename = uuid.uuid4().hex + (".warc" if gzip_level is None else ".warc.gz")
        size = count = 0
        fs.create_dir(fs_path)
        with fs.open_output_stream(
            f"{fs_path}/{filename}", None, buffer_size=2**20
        ) as archive:
            for record in chain([first_record], records):
                size, count = size + archive.write(record), count + 1
                if size >= archive_bytes:
                    break
        yield {"path": [f"{folder}/{filename}"], "size": [size], "records": [count]}
