"""Toxicity scoring using maximal scoring segments.

Each word is scored by its log-odds of appearing in toxic versus clean text, so a toxic passage is a
maximal scoring segment regardless of how much benign text surrounds it. Under the null model, clean
text of ``n`` words is expected to have ``rate * n * exp(-decay * score)`` segments at or above a
given score (the E-value), and its top score follows an extreme value distribution (Karlin and
Altschul, 1990). A text's evidence is based on the sum of negative log E-values over its significant
passages, and is calibrated to a probability with Platt scaling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.arrays import offsets_to_row_indices
from tillflow.llm.examples import get_labelled_examples
from tillflow.llm.hashing import HashTable, compute_fingerprints, mix64
from tillflow.llm.segments import find_maximal_segments
from tillflow.llm.tasks import (
    map_batches,
    run_offsets,
    sliced_udf,
    iter_slices,
    sanitize_text,
    with_struct_fields,
)
from tillflow.llm.words import PUNCTUATION_TRANSLATION, Words
from tillflow.operators.columns import on_all_tasks
from tillflow.workspace import cached

# Prefix length used as a stem, so that unseen inflections of a word still match.
_STEM_BYTES = 5
# Calibration uses out-of-fold scores: each example is scored by a lexicon built without its fold.
_NUM_FOLDS = 5
# Dirichlet prior added to each token's document count, split in proportion to class size.
_SMOOTHING_PSEUDOCOUNT = 1.0
# Minimum likelihood-ratio statistic and log-odds for a token to be included in the lexicon.
_MIN_DEVIANCE = 12.0
_MIN_LOG_ODDS = 2.0
_MAX_BACKGROUND_LOG_ODDS = -1e-3
# A passage is significant if its E-value, for clean text of the same length, is below this.
_MAX_E_VALUE = 1.0

_TOKEN_COUNTS_SCHEMA = pa.schema(
    {"token": pa.int64(), "cell": pa.int64(), "texts": pa.int64()}
)
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "passages": pa.list_(_SEGMENT_TYPE)}
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic words and stems, with a pooled background score for all other tokens."""

    log_odds: HashTable
    background: float


@dataclass(frozen=True)
class NullDistribution:
    """Null model for clean text: segments per word and the exponential decay of their scores."""

    rate: float
    decay: float

    def significant(self, passages: Column, n_words: Column) -> Column:
        """Return the significant passages, adding ``surprise`` (negative log E-value) to each."""
        log_expected = F.log(self.rate * n_words)
        scored_passages = F.transform(
            passages,
            lambda p: p.withField("surprise", self.decay * p.log_odds - log_expected),
        )
        return F.filter(scored_passages, lambda p: p.surprise > -math.log(_MAX_E_VALUE))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and the Platt scaling parameters."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_tokens: int = 200_000,
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` documents with ``label`` 1 (toxic) or 0 (clean).

    The lexicon is limited to the ``max_tokens`` most discriminative words and stems, which bounds
    the data collected and broadcast. If either class has no examples, the model finds no passages
    and scores every text as the smoothed fraction of toxic examples (0.5 with no examples at all).
    """
    spark = docs.sparkSession
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    examples = on_all_tasks(get_labelled_examples(docs, labels, max_examples), "text")
    with cached(examples.withColumn("fold", fold)) as training_data:
        *fold_lexicons, lexicon = _build_fold_lexicons(training_data, max_tokens)
        scan_result = _scan_text(spark, fold_lexicons, "text", F.col("fold"))
        with cached(
            with_struct_fields(training_data, scan_result).drop("text")
        ) as scanned:
            null_dist = _fit_null_distribution(scanned.filter(F.col("label") == 0))
            evidence = _evidence_score(
                null_dist.significant(F.col("passages"), F.col("n_words"))
            )
            histogram = scanned.groupBy(F.round(evidence, 2), "label").count().collect()
    return ToxicityModel(lexicon, null_dist, *_fit_platt_scaling(sorted(histogram)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_words`` and the significant ``passages``, without a shuffle.

    Each passage has ``start`` and ``end`` (UTF-8 byte offsets), ``log_odds`` and ``surprise``. Rows
    are scored independently on their full text. Null or empty text gets the same score as any text
    with no passages. Existing columns with these three names are overwritten; others are preserved.
    """
    scanned = with_struct_fields(
        docs, _scan_text(docs.sparkSession, [model.lexicon], text_col, F.lit(0))
    )
    passages = model.chance.significant(F.col("passages"), F.col("n_words"))
    logit = model.intercept + model.slope * _evidence_score(F.col("passages"))
    return scanned.withColumn("passages", passages).withColumn(
        "score", 1 / (1 + F.exp(-logit))
    )


def _evidence_score(passages: Column) -> Column:
    return F.log1p(F.aggregate(passages, F.lit(0.0), lambda acc, p: acc + p.surprise))


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of each word and its stem."""
    stem_ends = np.minimum(words.ends, words.starts + _STEM_BYTES)
    return words.hashes(), mix64(
        compute_fingerprints(words.data, words.starts, stem_ends)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield partial document frequencies by token and cell, where a cell is a (fold, label) pair."""
    for batch in batches:
        for texts, folds, labels in iter_slices(
            batch["text"], batch["fold"], batch["label"]
        ):
            words = Words.of(texts, PUNCTUATION_TRANSLATION)
            row_indices = np.tile(offsets_to_row_indices(words.bounds), 2)
            cells = 2 * folds.to_numpy() + labels.to_numpy()
            tokens = np.concatenate(_tokens(words)).view(np.int64)
            occurrences = pa.table(
                {"token": tokens, "cell": cells[row_indices], "row": row_indices}
            )
            counts = occurrences.group_by(
                ["token", "cell"], use_threads=False
            ).aggregate([("row", "count_distinct")])
            yield {
                name: column.to_numpy()
                for name, column in zip(_TOKEN_COUNTS_SCHEMA.names, counts.columns)
            }


def _build_fold_lexicons(examples: DataFrame, max_tokens: int) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    cell_cols = [f"cell_{i}" for i in range(2 * _NUM_FOLDS)]
    cell_sums = [
        F.sum(F.when(F.col("cell") == i, F.col("texts")).otherwise(0)).alias(name)
        for i, name in enumerate(cell_cols)
    ]
    per_token = (
        map_batches(examples, _count_tokens, _TOKEN_COUNTS_SCHEMA)
        .groupBy("token")
        .agg(*cell_sums)
    )
    with cached(per_token) as token_counts:
        totals = np.array(
            [total or 0 for total in token_counts.groupBy().sum(*cell_cols).first()]
        )
        toxic_prior = (totals[1::2].sum() + 1) / (totals.sum() + 2)
        toxic_count = sum(map(F.col, cell_cols[1::2]))
        total_count = sum(map(F.col, cell_cols))
        residual = (toxic_count - float(toxic_prior) * total_count) / F.sqrt(
            total_count
        )
        ranked = token_counts.filter((toxic_count > 1) & (residual > 0)).orderBy(
            residual.desc(), "token"
        )
        table = ranked.limit(max_tokens).toArrow()
    tokens = table["token"].to_numpy().view(np.uint64)
    counts = np.column_stack([table[name].to_numpy() for name in cell_cols]).reshape(
        -1, _NUM_FOLDS, 2
    )
    totals = totals.reshape(_NUM_FOLDS, 2)
    fold_masks = [
        np.arange(_NUM_FOLDS) != held_out for held_out in range(_NUM_FOLDS + 1)
    ]
    return [
        _build_lexicon(tokens, counts[:, mask].sum(1), totals[mask].sum(0))
        for mask in fold_masks
    ]


def _build_lexicon(
    tokens: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Build a lexicon from per-token (clean, toxic) counts and the class totals."""
    priors = (totals + 1) / (totals.sum() + 2)
    rates = (counts + _SMOOTHING_PSEUDOCOUNT * priors) / priors
    log_odds = np.log(rates[:, 1] / rates[:, 0])
    expected = np.maximum(counts.sum(1, keepdims=True), 1) * priors
    deviance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(1)
    selected = (deviance >= _MIN_DEVIANCE) & (log_odds >= _MIN_LOG_ODDS)
    clean_remainder, toxic_remainder = 1 - counts[selected].sum(0) / (totals + 1)
    background = min(
        math.log(toxic_remainder / clean_remainder), _MAX_BACKGROUND_LOG_ODDS
    )
    return Lexicon(
        HashTable(tokens[selected], log_odds[selected], default=background), background
    )


def _scan_text(
    spark: SparkSession, lexicons: list[Lexicon], text_col: str, lexicon_index: Column
) -> Column:
    """Compute each text's ``n_words`` and maximal segments with the lexicon at ``lexicon_index``."""
    broadcast_lexicons = spark.sparkContext.broadcast(lexicons)

    def scan_texts(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION_TRANSLATION)
        word_hashes, stem_hashes = _tokens(words)
        word_lexicon_indices = np.repeat(
            lexicon_indices.to_numpy(), np.diff(words.bounds)
        )
        passages = [[] for _ in range(len(texts))]
        for i, lexicon in enumerate(broadcast_lexicons.value):
            scores = np.maximum(
                lexicon.log_odds.get(word_hashes), lexicon.log_odds.get(stem_hashes)
            )
            hits = np.flatnonzero((scores > 0) & (word_lexicon_indices == i))
            row_indices = words.texts_at(hits)
            for start, end in pairwise(run_offsets(row_indices)):
                row, row_hits = row_indices[start], hits[start:end]
                scored_hits = zip(row_hits.tolist(), scores[row_hits].tolist())
                segments = find_maximal_segments(scored_hits, lexicon.background)
                passages[row] = [
                    (*words.byte_range(row, *seg[:2]), seg.score) for seg in segments
                ]
        return pa.array(
            list(zip(np.diff(words.bounds).tolist(), passages)), _SCAN_RESULT_TYPE
        )

    return sliced_udf(spark, scan_texts, _SCAN_RESULT_TYPE)(
        sanitize_text(text_col), lexicon_index
    )


def _fit_null_distribution(clean_docs: DataFrame) -> NullDistribution:
    """Fit by maximum likelihood, smoothed with one extra word and one extra segment of score 1."""
    score = F.aggregate("passages", F.lit(0.0), lambda acc, p: acc + p.log_odds)
    deterministic_sum = F.sum(score.cast("decimal(24,6)"))
    sums = clean_docs.agg(
        F.sum("n_words"), F.sum(F.size("passages")), deterministic_sum
    )
    n_words, n_segments, total_score = (float(total or 0) + 1 for total in sums.first())
    return NullDistribution(rate=n_segments / n_words, decay=n_segments / total_score)


def _fit_platt_scaling(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit an intercept and slope to (evidence, label, count) rows using Platt's smoothed targets."""
    evidence, labels, counts = np.array(histogram, float).reshape(-1, 3).T
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (counts * probs * (1 - probs)) @ features + 0.1 * np.eye(
            2
        )
        weights += (
            np.linalg.solve(hessian, features.T @ (counts * (targets - probs))) / 2
        )
    return float(weights[0]), float(weights[1])
