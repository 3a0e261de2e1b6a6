"""Running numpy and Arrow code inside Spark tasks, on slices of bounded size."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillflow.operators.columns import with_computed_once

# The arrays made from a slice are many times its size, and should still fit a core's cache.
_SLICE_LENGTH = 2**20

# A batch of this size takes seconds. So a worker that neither reads nor writes for minutes has
# stalled, and is ended to have its task retried; Spark would otherwise wait for it for ever.
_WORKER_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "180",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def sanitize_text(column: Column | str) -> Column:
    """The text as the operators see it: null is empty, and bytes that aren't UTF-8 are U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def sliced_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: pa.DataType
) -> Callable[..., Column]:
    """A column function that calls ``compute`` with a slice of each of its arguments.

    Slices are cut by the length of the first argument's values, which must not be null.
    """
    configure_workers(spark)

    def run(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(*part) for part in iter_slices(*columns)])

    run.__name__ = compute.__name__
    return F.arrow_udf(run, from_arrow_type(returns))


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Give each task's batches to ``compute``, which yields its results as columns by name."""
    configure_workers(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, schema) for columns in compute(batches)
        )

    return rows.mapInArrow(run, from_arrow_schema(schema))


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], list[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """The rows that ``compute`` makes of each group; the caller keeps the groups small.

    Unlike ``applyInArrow`` this moves many groups in one batch, which matters for tiny groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _rebatch_by_group(batches, key):
            bounds = run_offsets(batch[key].to_numpy())
            made = [
                row
                for start, end in pairwise(bounds)
                for row in compute(batch[start:end])
            ]
            if made:
                yield dict(zip(schema.names, zip(*made)))

    return map_batches(rows.repartition(key).sortWithinPartitions(key), run, schema)


def iter_slices(values: pa.Array, *others: pa.Array) -> Iterator[list[pa.Array]]:
    """The columns in slices of about a million bytes or list elements; no value is ever cut."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    numbers = np.cumsum(measure(values).to_numpy()) // _SLICE_LENGTH
    for start, end in pairwise(run_offsets(numbers)):
        yield [column[start:end] for column in (values, *others)]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a costly struct as columns, in place of any of the same names."""
    name = unique_column_name(rows, "_result")
    added = with_computed_once(rows, name, struct)
    fields = added.schema[name].dataType.names
    return added.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a helper column that clashes with none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def configure_workers(spark: SparkSession) -> None:
    """Keep Arrow batches small and end stalled workers, unless the session says otherwise.

    Local workers are also shown where a checkout lies. On a cluster the library must be installed
    on the executors or be given with ``--py-files``.
    """
    for setting, value in _WORKER_DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, root])
        )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The sorted rows, batched anew so that no group is divided."""
    unfinished = []
    for batch in batches:
        rows = pa.concat_batches([*unfinished, batch])
        last_start = run_offsets(rows[key].to_numpy())[-2]
        unfinished = [rows[last_start:]]
        yield rows[:last_start]
    yield from unfinished
