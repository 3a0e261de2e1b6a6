"""Line deduplication by spread: a line that stands on many different sites is boilerplate.

How often one site repeats a line doesn't matter. Each line's sites go into a HyperLogLog sketch,
and the sketches merge in the aggregation, so a line in every document costs a few kilobytes per
task. Only lines whose estimate lies near the threshold have their sites counted exactly. Joins on
lines are salted, and all of it is built-in functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.hot_keys import KEY_ROW_COUNT_COLUMN, join_salted
from tillflow.llm.tasks import unique_column_name
from tillflow.workspace import materialize

MIN_SITES = 5

# An estimate is trusted once it is this many standard errors from the threshold.
_STANDARD_ERRORS = 6
_TRIM_CHARS = " \t\r"
_LINE_KEY_COLUMNS = ("document", "position")


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    *,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = 12,
    removed: str = "n_removed",
) -> DataFrame:
    """Take the lines that at least ``min_sites`` sites have out of ``text``.

    Lines end at line feeds and are compared without outer spaces, tabs and carriage returns. Blank
    lines always stay. With ``keep_first`` a line also stays in the least ``doc_id`` that has it, so
    that an article which many sites carry isn't lost to all of them.

    Every row comes back, repeated ones and those without an id too, with its number of removed
    lines in the column ``removed``. A null text stays null, and a text that loses all its lines is
    empty. A null site adds to no line's spread, but its documents lose boilerplate like any other.
    """
    lines = materialize(_explode_lines(docs, site))
    boilerplate = materialize(_find_boilerplate_lines(lines, min_sites, sketch_bits))
    unwanted = join_salted(lines, boilerplate, "line", _LINE_KEY_COLUMNS)
    if keep_first:
        unwanted = unwanted.filter(
            ~F.col("document.doc_id").eqNullSafe(F.col("first_doc_id"))
        )
    name = unique_column_name(docs, "_cuts")
    cuts = (
        unwanted.groupBy("document")
        .agg(F.collect_set("position").alias("positions"))
        .select(F.struct("document", "positions").alias(name))
    )
    positions = F.col(name).positions
    cleaned = F.when(positions.isNull(), F.col("text")).otherwise(
        _remove_lines(positions)
    )
    joined = docs.join(cuts, F.col(name).document == _document_key(), "left")
    count = F.coalesce(F.array_size(positions), F.lit(0)).cast("long")
    return joined.withColumns({"text": cleaned, removed: count}).drop(name)


def _document_key() -> Column:
    """What tells documents apart even if ids are null or repeat; structs compare nulls as equal."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """The ``document``, ``site``, ``position`` and 128-bit digest of each line that isn't blank."""
    keyed = docs.select(_document_key(), F.col(site).cast("string"), "text")
    keyed = keyed.toDF("document", "site", "text")
    lines = keyed.select("document", "site", F.posexplode(F.split("text", "\n")))
    line = F.btrim("col", F.lit(_TRIM_CHARS))
    return lines.filter(line != "").select(
        "document",
        "site",
        F.col("pos").alias("position"),
        F.unhex(F.md5(line)).alias("line"),
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Each ``line`` that enough sites have, with its ``first_doc_id`` and its occurrences."""
    margin = max(1.0, _STANDARD_ERRORS * min_sites * 1.04 / math.sqrt(2**sketch_bits))
    # A sketch ignores empty strings, so it gets the sites' hashes.
    site = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    estimated = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, sketch_bits)).alias("sites"),
        F.min("document.doc_id").alias("first_doc_id"),
        F.count("*").alias(KEY_ROW_COUNT_COLUMN),
    )
    candidates = materialize(estimated.filter(F.col("sites") >= min_sites - margin))
    is_certain = F.col("sites") > min_sites + margin
    # The certain lines are left out only after the join, as the hot ones to salt are among them.
    counted = (
        join_salted(lines, candidates, "line", _LINE_KEY_COLUMNS)
        .filter(~is_certain)
        .groupBy("line")
        .agg(F.count_distinct("site").alias("exact_sites"))
    )
    settled = candidates.join(counted, "line", "left")
    is_widespread = F.coalesce("exact_sites", "sites") >= min_sites
    return settled.filter(is_widespread).drop("sites", "exact_sites")


def _remove_lines(positions: Column) -> Column:
    def keep_others(lines: Column) -> Column:
        others = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(others, lambda position: lines[position]), "\n")

    # As a lambda's argument the text is split once, and not again for every line that stays.
    return F.transform(F.array(F.split("text", "\n")), keep_others)[0]
