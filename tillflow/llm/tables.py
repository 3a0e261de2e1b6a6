"""Read the exported corpus tables (one ``NAME.parquet`` each) and locate tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.errors import JobError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, excluding held-out rows."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out).select("doc_id", F.col(label_col).alias("label"))


def in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for ``crc32(string(doc_id)) % folds == fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise JobError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)
