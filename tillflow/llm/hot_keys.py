"""Salted joins against a per-key lookup table, for heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column on the lookup side of the join that holds each key's row count.
KEY_ROW_COUNT_COLUMN = "key_rows"

_ROWS_PER_PART = 2_000
# Caps the broadcast at a few megabytes. Any other key holds at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 50_000


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join on ``key``, salting hot keys and dropping ``KEY_ROW_COUNT_COLUMN``.

    A hot key's rows are salted by a hash of ``salt_cols``, so task retries are deterministic, and
    its ``lookup`` row is replicated for each salt. The row counts affect only the distribution.
    Adaptive query execution can't fix skew in a join whose partitioning the next step relies on.
    """
    num_salts = F.greatest(
        F.ceil(F.col(KEY_ROW_COUNT_COLUMN) / _ROWS_PER_PART), F.lit(1)
    )
    hot_keys = (
        lookup.filter(F.col(KEY_ROW_COUNT_COLUMN) > _ROWS_PER_PART)
        .orderBy(F.desc(KEY_ROW_COUNT_COLUMN), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, num_salts.alias("_parts"))
    )
    salt = F.pmod(F.xxhash64(*salt_cols), F.coalesce("_parts", F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), key, "left").withColumn("_part", salt)
    replicated_lookup = lookup.withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_part"], how).drop(
        "_parts", "_part", KEY_ROW_COUNT_COLUMN
    )
