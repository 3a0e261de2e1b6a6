"""Cleaning functions for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import UNKNOWN


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with 'Unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def normalize_name(text: Column | str) -> Column:
    """Trim surrounding spaces and convert each space-separated word to title case.

    Hyphens and tabs are not word separators, and tabs are not trimmed: 'YO-YO ' becomes 'Yo-yo'.
    """
    return F.initcap(F.trim(text))
