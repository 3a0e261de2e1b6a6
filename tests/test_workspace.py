from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tillflow.errors import JobError
from tillflow.session import (
    SHUFFLE_PARTITIONS,
    settings,
    limit_state_partitions,
    use_disk_state_store,
)
from tillflow.workspace import cached, materialize, get_shared_folder

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None

    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_unpersists_and_restores_config_on_error(spark):
    df = spark.range(3)

    with pytest.raises(KeyError), cached(df), settings(spark, {"tillflow.test": "on"}):
        raise KeyError

    assert not df.is_cached
    assert spark.conf.get("tillflow.test", None) is None


def test_rocksdb_state_store_is_enabled_only_within_context(spark):
    with use_disk_state_store(spark):
        assert "RocksDB" in spark.conf.get(STATE_STORE_PROVIDER_KEY)
    assert "RocksDB" not in spark.conf.get(STATE_STORE_PROVIDER_KEY)


def test_coalesces_small_cached_results_and_caps_state_partitions(spark):
    with settings(spark, {SHUFFLE_PARTITIONS: "100"}):
        with cached(
            spark.range(50).groupBy(F.col("id") % 7).count(), measure=True
        ) as counts_df:
            assert counts_df.select(F.spark_partition_id()).distinct().count() == 1
        with limit_state_partitions(spark):
            assert spark.conf.get(SHUFFLE_PARTITIONS) == "16"
