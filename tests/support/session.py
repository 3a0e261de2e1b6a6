"""Helpers for creating a local Spark session and running small test jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillflow.session import build_session

_CONCURRENT_CASES = 5
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a session in a time zone far from UTC and shop time to expose time zone bugs."""
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tillflow tests", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, run_case: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case(session, **params)`` for each selected test that uses the calling fixture.

    On small tables, single-threaded query planning dominates, so running jobs concurrently is
    much faster. Yields the futures keyed by test case name.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    _warm_up_streaming(spark)
    with ThreadPoolExecutor(_CONCURRENT_CASES) as pool:
        yield {
            case.name: pool.submit(run_case, spark.newSession(), **case.callspec.params)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def _warm_up_streaming(spark: SparkSession) -> None:
    # PySpark initializes foreachBatch lazily, and that initialization is not thread-safe.
    writer = (
        spark.readStream.format("rate").load().writeStream.trigger(availableNow=True)
    )
    writer.foreachBatch(lambda batch_df, batch_id: None).start().awaitTermination()
