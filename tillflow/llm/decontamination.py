"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words by lowercasing A-Z and splitting on non-alphanumeric ASCII. A window
is an n-gram of ``window`` words from a benchmark item, or the whole of a shorter non-empty item.
The items are compiled into a broadcast suffix automaton, and each task streams its documents' words
through it. A match must cover a full window or a whole item. The corpus is not shuffled.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillflow.llm.arrays import concat_ranges
from tillflow.llm.hashing import HashTable
from tillflow.llm.suffix_automaton import SuffixAutomaton
from tillflow.llm.tasks import (
    run_offsets,
    sliced_udf,
    unique_column_name,
    sanitize_text,
)
from tillflow.llm.words import PUNCTUATION_TRANSLATION, Words
from tillflow.operators.columns import with_computed_once
from tillflow.workspace import materialize

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
# An automaton needs about 30x its items' text size in worker memory, and 100x while being built.
AUTOMATON_TEXT_BYTES = 4 * 2**20

_UNKNOWN_WORD_ID = -1

_SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64()))
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": _SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each full ``text``'s overlap with ``benchmark`` (``item_id``, ``text``).

    - ``n_words`` and ``n_hit``: the total word count and the number of words in a matched window;
    - ``spans``: runs of matched words, as word indices and UTF-8 byte offsets, end-exclusive;
    - ``item_ids``: the distinct ids of items with a matched window, as sorted strings;
    - ``contaminated``: whether at least one word, and at least ``max_hit_percent`` of all, matched.

    Existing columns with these names are replaced. Rows are evaluated independently, and null text
    has no words. Items with a null id still match but are omitted from ``item_ids``. A benchmark
    larger than ``automaton_text_bytes`` is split into shards of that size, at one corpus scan each.
    """
    matched, matches_col = _with_matches(docs, benchmark, window, automaton_text_bytes)
    columns = {field: F.col(matches_col)[field] for field in _MATCHES_TYPE.names}
    columns["contaminated"] = _is_contaminated(F.col(matches_col), max_hit_percent)
    return matched.withColumns(columns).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and remove matched spans from the rest.

    Texts with no matches, including null and empty ones, are unchanged, as are all other columns.
    """
    matched, matches_col = _with_matches(docs, benchmark, window, automaton_text_bytes)
    spans = F.col(matches_col)["spans"]
    text_bytes = sanitize_text("text").cast("binary")
    unmatched_segments = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text_bytes).cast("long")),
        lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
    )
    cleaned_text = F.when(
        F.size(spans) > 0, F.array_join(unmatched_segments, "")
    ).otherwise(F.col("text"))
    retained_docs = matched.where(
        ~_is_contaminated(F.col(matches_col), max_hit_percent)
    )
    return retained_docs.withColumn("text", cleaned_text).drop(matches_col)


class _BenchmarkMatcher:
    """A suffix automaton over a set of benchmark items, with its word-to-id lookup table."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
        unique_hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
        sequences = [
            word_ids[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        item_ids = items["item_id"].to_pylist()
        item_lengths = np.diff(words.bounds)
        self._numbers = HashTable(
            unique_hashes,
            np.arange(len(unique_hashes), dtype=np.int32),
            _UNKNOWN_WORD_ID,
        )
        self._automaton = SuffixAutomaton(list(zip(item_ids, sequences)), window)
        # Length of the shortest window containing each word; the last entry is for unknown words.
        self._shortest = np.full(len(unique_hashes) + 1, window)
        np.minimum.at(self._shortest, word_ids, np.repeat(item_lengths, item_lengths))

    def match(self, texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        """Return each text's matches, merged with the spans found by other automata."""
        words = Words.of(texts, PUNCTUATION_TRANSLATION)
        word_ids = self._numbers.get(words.hashes())
        positions = self._worth_walking(word_ids)
        rows = words.texts_at(positions)
        matches_by_row = {
            rows[start]: self._find(word_ids, positions[start:end])
            for start, end in pairwise(run_offsets(rows))
        }
        results = []
        for row, row_prior_spans in enumerate(prior_spans.to_pylist()):
            row_start, row_end = words.bounds[row : row + 2].tolist()
            spans, item_ids = matches_by_row.get(row, ([], set()))
            for span in row_prior_spans or ():
                spans.append(
                    (row_start + span["first_word"], row_start + span["end_word"])
                )
            merged_spans = _merged(spans)
            row_spans = [
                (a - row_start, b - row_start, *words.byte_range(row, a, b))
                for a, b in merged_spans
            ]
            n_hit = sum(end - start for start, end in merged_spans)
            results.append(
                (row_end - row_start, n_hit, row_spans, sorted(item_ids - {None}))
            )
        return pa.array(results, _MATCHES_TYPE)

    def _worth_walking(self, word_ids: np.ndarray) -> np.ndarray:
        """Return positions in known-word runs long enough to match, plus each run's terminator."""
        offsets = run_offsets(word_ids == _UNKNOWN_WORD_ID)
        starts, ends = offsets[:-1], offsets[1:]
        min_lengths = np.minimum.reduceat(self._shortest[word_ids], starts)
        is_candidate = (word_ids[starts] != _UNKNOWN_WORD_ID) & (
            ends - starts >= min_lengths
        )
        return concat_ranges(
            starts[is_candidate], np.minimum(ends[is_candidate] + 1, len(word_ids))
        )

    def _find(
        self, word_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[list[tuple], set]:
        spans, item_ids = self._automaton.find(word_ids[positions].tolist())
        return [
            (int(positions[start]), int(positions[end - 1]) + 1) for start, end in spans
        ], item_ids


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged_spans: list[list[int]] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    return merged_spans


def _is_contaminated(matches: Column, max_hit_percent: float) -> Column:
    return (matches.n_hit > 0) & (
        100 * matches.n_hit >= max_hit_percent * matches.n_words
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, automaton_text_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark matches; return the DataFrame and the column's name."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_bytes / automaton_text_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    *prior_shards, last_shard = (
        items.where(shard_id == shard).distinct() for shard in range(num_shards)
    )
    matches_col = unique_column_name(docs, "_matches")
    if not prior_shards:
        return (
            with_computed_once(docs, matches_col, _matches(last_shard, window)),
            matches_col,
        )

    prior_col = unique_column_name(docs, "_earlier")
    prior_matches = F.col(prior_col)
    hits = _hits_by_digest(docs, prior_shards, window).select(
        F.struct("*").alias(prior_col)
    )
    joined = docs.join(hits, prior_matches.digest == F.md5("text"), "left")
    matched = with_computed_once(
        joined, matches_col, _matches(last_shard, window, prior_matches.spans)
    )
    item_ids = F.array_union(
        F.col(matches_col).item_ids, F.coalesce(prior_matches.item_ids, F.array())
    )
    all_matches = F.col(matches_col).withField("item_ids", F.sort_array(item_ids))
    return matched.withColumn(matches_col, all_matches).drop(prior_col), matches_col


def _hits_by_digest(docs: DataFrame, shards: list[DataFrame], window: int) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for texts matching any shard, keyed by text ``digest``."""

    def find_hits(items: DataFrame) -> DataFrame:
        matched = with_computed_once(
            docs.select("text"), "found", _matches(items, window)
        )
        hits = matched.select(
            F.md5("text").alias("digest"), "found.spans", "found.item_ids"
        )
        return materialize(hits.where(F.size("spans") > 0).distinct())

    aggregations = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    ]
    return (
        reduce(DataFrame.union, map(find_hits, shards))
        .groupBy("digest")
        .agg(*aggregations)
    )


def _matches(
    items: DataFrame, window: int, prior_spans: Column | None = None
) -> Column:
    spark = items.sparkSession
    broadcast_matcher = spark.sparkContext.broadcast(
        _BenchmarkMatcher(items.toArrow(), window)
    )

    def match_benchmark(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return broadcast_matcher.value.match(texts, spans)

    spans = F.lit(prior_spans).cast(from_arrow_type(_SPANS_TYPE))
    return sliced_udf(spark, match_benchmark, _MATCHES_TYPE)(
        sanitize_text("text"), spans
    )
