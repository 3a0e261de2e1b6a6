"""Read WARC archives in parallel splits by verifying the chain of record boundaries.

A task that starts mid-archive can't distinguish a real record from one embedded in a payload, so it
only emits candidates: every offset that parses as a record, along with its successor's offset. The
real records are those reachable from offset 0 by following successors. Each task first compresses
its candidates' chains to the offset where they exit its split. Pointer jumping over those links
then finds the first real record of every split, using a number of joins logarithmic in the number
of splits per file. Only offsets are shuffled, never payloads.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.errors import JobError
from tillflow.llm.tasks import map_batches
from tillflow.llm.warc.records import (
    LINE_END,
    MAX_MAGIC_BYTES,
    MAGIC,
    Record,
    resolve_filesystem,
    read_record,
)
from tillflow.workspace import materialize

SPLIT_BYTES = 8 * 2**20

_SPLITS_PER_TASK = 16
_BATCH_BYTES = 4 * 2**20

_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(["size", "offset", "successor", "exit"], pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``size`` of each file in a directory or matching a glob pattern."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("path", F.col("length").alias("size"))


def read_archives(
    archives: DataFrame, *, split_bytes: int = SPLIT_BYTES, allow_damage: bool = False
) -> DataFrame:
    """Read the records of ``archives`` (``path``, ``size``), uncompressed or gzipped per record.

    Each record has a ``path``, ``offset``, stored ``length``, header ``fields`` keyed by lowercase
    name, and ``payload``. For HTTP messages, the start line and headers are returned separately in
    ``http_head``. Duplicate archives are read once, and empty or null ones are skipped.

    Raises ``JobError`` if an archive's record chain doesn't reach the end of the file. With
    ``allow_damage``, the records before the corruption are returned instead.
    """
    files = _distinct_files(archives)
    first_records = _find_first_records(find_candidates(files, split_bytes))
    if not allow_damage:
        valid_files = first_records.filter(F.col("exit") == F.col("size")).select(
            "path"
        )
        if corrupt_file := files.join(valid_files, "path", "left_anti").first():
            raise JobError(
                f"{corrupt_file.path} is cut off, damaged or no WARC archive"
            )
    return map_batches(
        _repartition_splits(first_records, "offset"), _read_records, _RECORD_SCHEMA
    )


def find_candidates(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Find every ``offset`` that parses as a record, even inside a payload, and its ``successor``.

    ``exit`` is the offset where the candidate's chain leaves its split or breaks.
    """
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")
    )
    splits = _distinct_files(archives).select(
        "path", "size", F.explode(starts).alias("start")
    )
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "size"))
    return map_batches(
        _repartition_splits(splits, "start"), _scan_splits, _CANDIDATE_SCHEMA
    )


def _distinct_files(archives: DataFrame) -> DataFrame:
    non_empty = archives.filter(F.col("path").isNotNull() & (F.col("size") > 0))
    return non_empty.select("path", F.col("size").cast("long")).distinct()


def _repartition_splits(splits: DataFrame, offset_col: str) -> DataFrame:
    """Repartition so AQE doesn't coalesce small rows that each represent megabytes of input."""
    parallelism = splits.sparkSession.sparkContext.defaultParallelism
    return splits.repartition(
        max(parallelism, splits.count() // _SPLITS_PER_TASK), "path", offset_col
    )


def _find_first_records(candidates: DataFrame) -> DataFrame:
    """Find each split's first real record and its ``exit`` offset by pointer jumping."""
    join_keys = ["path", "offset"]
    materialized = materialize(candidates.drop("successor"))
    exits = materialized.select(
        "path", F.explode(F.array("exit", F.lit(0))).alias("offset")
    )
    nodes = materialize(
        materialized.join(exits.distinct(), join_keys).select(
            "*",
            F.nullif("exit", "size").alias("jump"),
            (F.col("offset") == 0).alias("reached"),
        )
    )
    is_active = F.col("reached") & F.col("jump").isNotNull()
    while not nodes.filter(is_active).isEmpty():
        targets = (
            nodes.filter(is_active)
            .select("path", "jump", "reached")
            .toDF(*join_keys, "landed")
        )
        next_jumps = nodes.select(*join_keys, "jump").toDF(
            "path", "jump", "double_jump"
        )
        nodes = materialize(
            nodes.join(targets, join_keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .withColumns(
                {
                    "jump": F.col("double_jump"),
                    "reached": F.coalesce("landed", "reached"),
                }
            )
            .drop("landed", "double_jump")
        )
    return nodes.filter("reached").select("path", "size", "offset", "exit")


def _open(path: str, buffer_bytes: int) -> BinaryIO:
    fs, fs_path = resolve_filesystem(path)
    return io.BufferedReader(
        fs.open_input_file(fs_path), buffer_bytes + io.DEFAULT_BUFFER_SIZE
    )


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        successors = _find_successors(**split)
        exits: dict[int, int] = {}
        for offset, successor in reversed(successors.items()):
            exits[offset] = exits.get(successor, successor)
        yield {
            "path": [split["path"]] * len(exits),
            "size": [split["size"]] * len(exits),
            "offset": list(exits),
            "successor": [successors[offset] for offset in exits],
            "exit": list(exits.values()),
        }


def _find_successors(path: str, size: int, start: int, end: int) -> dict[int, int]:
    with _open(path, end - start) as file:
        file.seek(start)
        matches = MAGIC.finditer(file.read(end - start + MAX_MAGIC_BYTES))
        offsets = (
            start + match.start() for match in matches if start + match.start() < end
        )
        return {
            offset: record.end
            for offset in offsets
            if (record := read_record(file, offset, size, with_block=False))
        }


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        path = split["path"]
        offset = split["offset"]
        rows = []
        buffered_bytes = 0
        with _open(path, split["exit"] - offset) as file:
            while offset < split["exit"]:
                record = read_record(file, offset, split["size"], with_block=True)
                if record is None:
                    raise JobError(f"{path} changed while it was read")
                rows.append(
                    (
                        path,
                        offset,
                        record.end - offset,
                        record.fields,
                        *_split_http_message(record),
                    )
                )
                offset, buffered_bytes = record.end, buffered_bytes + len(record.block)
                if buffered_bytes >= _BATCH_BYTES or offset >= split["exit"]:
                    yield dict(zip(_RECORD_SCHEMA.names, zip(*rows)))
                    rows, buffered_bytes = [], 0


def _split_http_message(record: Record) -> tuple[str | None, bytes]:
    """Split the content block into its HTTP head (None for non-HTTP records) and payload."""
    if not record.fields.get("content-type", "").lower().startswith("application/http"):
        return None, record.block
    head, _, payload = record.block.partition(2 * LINE_END)
    return head.decode("latin-1"), payload
