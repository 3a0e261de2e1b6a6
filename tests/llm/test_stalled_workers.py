"""An unresponsive Python worker fails its task instead of hanging the job."""

import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillflow.llm.tasks import sliced_udf
from tillflow.session import settings


def test_stalled_worker_is_killed_after_configured_idle_timeout(spark):
    def stall(texts: pa.Array) -> pa.Array:
        time.sleep(60)
        return texts

    with settings(spark, {"spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "2"}):
        stalled = sliced_udf(spark, stall, pa.string())(F.col("id").cast("string"))

        with pytest.raises(Exception, match="idle timeout"):
            spark.range(1, numPartitions=1).select(stalled).collect()
