"""Scratch storage and caching for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillflow.errors import JobError
from tillflow.session import settings

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Let AQE coalesce cached results; otherwise even a few rows keep the full shuffle partition count.
_ADAPTIVE_CACHE_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise JobError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tillflow/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage, pins nondeterministic values across retries, and gives the planner
    accurate size statistics, so it broadcasts the result in a join only if it really is small.
    """
    spark = df.sparkSession
    path = generate_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame, *, measure: bool = False) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed.

    ``measure`` populates the cache eagerly, so joins in the block are planned with its actual size.
    """
    with settings(df.sparkSession, _ADAPTIVE_CACHE_CONFIG):
        df.persist()
    try:
        if measure:
            df.count()
        yield df
    finally:
        df.unpersist()
