"""A quality classifier based on supervised subword embeddings (Joulin et al., 2016).

Words and their character n-grams are hashed to rows of an embedding table. A text is represented
by its mean embedding, which a softmax layer classifies as high or low quality. Each task trains a
model replica on its shard of the examples with stochastic gradient descent (SGD), and the replicas'
weights are averaged after every epoch (McDonald et al., 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.arrays import lengths_to_offsets, from_binary, concat_ranges, row_sums
from tillflow.llm.examples import get_labelled_examples
from tillflow.llm.hashing import compute_fingerprints
from tillflow.llm.tasks import (
    map_batches,
    map_groups,
    sliced_udf,
    iter_slices,
    sanitize_text,
)
from tillflow.workspace import cached

_NGRAM_LENGTHS = (3, 4, 5)
# Fibonacci hashing: a prime near 2**32 / golden ratio spreads small inputs across the high bits.
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Mean pooling ignores word order, so consecutive repeats of a word are replaced with this marker.
_REPEAT_MARKER = "\t\t\t\t"
_NUM_CLASSES = 2
_LEARNING_RATE = 0.1
# Target minimum examples per shard. Smaller datasets are repeated to reach this many SGD steps.
_MIN_STEPS = 500

# Weight averaging is also distributed across tasks, in chunks of this many weights.
_WEIGHTS_PER_PART = 2**13
_WEIGHT_PART_SCHEMA = pa.schema({"part": pa.int64(), "weights": pa.binary()})


@dataclass(frozen=True)
class Subwords:
    """Embedding row indices for a batch of texts, computed once per distinct word."""

    words: np.ndarray
    word_bounds: np.ndarray
    rows: np.ndarray
    row_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table_size: int) -> "Subwords":
        """Split on whitespace, preserving case, and hash each word wrapped in ``<`` and ``>``."""
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words = tokens.flatten().filter(is_non_empty).dictionary_encode()
        word_offsets = lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ]
        vocabulary = pa.concat_arrays(
            [words.dictionary.cast(pa.string()), pa.array([_REPEAT_MARKER])]
        )
        word_ids = words.indices.to_numpy()
        is_repeat = np.diff(word_ids, prepend=-1, append=-1) == 0
        is_repeat[word_offsets] = False
        word_ids = np.where(is_repeat[:-1], len(vocabulary) - 1, word_ids)
        return cls(
            word_ids, word_offsets, *_hash_ngram_features(vocabulary, table_size)
        )

    def shares(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct embedding row indices and their relative frequencies."""
        word_ids = self.words[
            self.word_bounds[text_index] : self.word_bounds[text_index + 1]
        ]
        row_indices = self.rows[
            concat_ranges(self.row_bounds[word_ids], self.row_bounds[word_ids + 1])
        ]
        unique_indices, counts = np.unique(row_indices, return_counts=True)
        return unique_indices, (counts / max(len(row_indices), 1)).astype(np.float32)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per embedding row) for each text; texts with no words get 0."""
        word_sums = np.add.reduceat(values.take(self.rows), self.row_bounds[:-1])
        sums = row_sums(word_sums[self.words], self.word_bounds)
        counts = row_sums(np.diff(self.row_bounds)[self.words], self.word_bounds)
        return sums / np.maximum(counts, 1)


@dataclass(frozen=True)
class QualityModel:
    """The biases, output weights and embedding table, concatenated into one flat array."""

    weights: np.ndarray
    dimensions: int

    @classmethod
    def untrained(cls, table_size: int, dimensions: int) -> "QualityModel":
        """Initialise a model with zero embeddings, so unseen subwords contribute no signal."""
        num_weights = _NUM_CLASSES + (_NUM_CLASSES + table_size) * dimensions
        model = cls(np.zeros(num_weights, np.float32), dimensions)
        _, output_weights, _ = model.layers()
        output_weights[:] = np.random.default_rng(0).normal(
            size=output_weights.shape
        ) / math.sqrt(dimensions)
        return model

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the biases, output weights and embeddings."""
        matrix = self.weights[_NUM_CLASSES:].reshape(-1, self.dimensions)
        return self.weights[:_NUM_CLASSES], matrix[:_NUM_CLASSES], matrix[_NUM_CLASSES:]

    def descend(
        self,
        row_indices: np.ndarray,
        freqs: np.ndarray,
        label: int,
        learning_rate: float,
    ) -> None:
        """Take one SGD step on a text's cross-entropy loss, normalised for text length."""
        biases, output_weights, embeddings = self.layers()
        text_embeddings = embeddings.take(row_indices, axis=0)
        mean_embedding = freqs @ text_embeddings
        logits = output_weights @ mean_embedding + biases
        exp_logits = np.exp(logits - logits.max())
        step = np.float32(learning_rate) * (
            (np.arange(_NUM_CLASSES) == label) - exp_logits / exp_logits.sum()
        )
        if len(row_indices):
            embeddings[row_indices] = text_embeddings + np.outer(
                freqs / (freqs @ freqs), step @ output_weights
            )
        output_weights += np.outer(step, mean_embedding)
        biases += step


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    epochs: int = 4,
    max_shards: int = 8,
    table_size: int = 2**18,
    dimensions: int = 8,
) -> QualityModel:
    """Train on at most ``max_examples`` documents whose ``label`` is 1 (high quality) or 0.

    Shard assignment and sort order are derived from a hash of the text, so the model is unaffected
    by input partitioning or task retries. With no examples, the model scores every text 0.5.
    """
    model = QualityModel.untrained(table_size, dimensions)
    with cached(get_labelled_examples(docs, labels, max_examples)) as examples:
        num_examples = examples.count()
        if num_examples == 0:
            return model
        num_shards = min(max(num_examples // _MIN_STEPS, 1), max_shards)
        text_hash = F.xxhash64("text")
        partitioned = examples.repartitionById(
            num_shards, F.pmod(text_hash, F.lit(num_shards)).cast("int")
        )
        with cached(partitioned.sortWithinPartitions(text_hash, "label")) as sharded:
            for epoch in range(epochs):
                learning_rate = _LEARNING_RATE * (1 - epoch / epochs)
                model = _train_epoch(
                    sharded,
                    model,
                    learning_rate,
                    passes=math.ceil(_MIN_STEPS / num_examples),
                )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the text is high quality, without a shuffle.

    Each row is scored independently on its full text. Null or blank text maps to the zero vector,
    so its score depends only on the biases.
    """
    return docs.withColumn(
        "score", _build_score_column(docs.sparkSession, model, text_col)
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, with all columns unchanged."""
    return docs.filter(
        _build_score_column(docs.sparkSession, model, "text") >= threshold
    )


def _hash_ngram_features(
    words: pa.Array, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices for each word and its n-grams, plus per-word offsets.

    Each n-gram hash is built incrementally from the (n-1)-gram hash, taking one pass per length.
    No n-gram starts at a word's last character, so that slot stores the whole-word hash.
    """
    delimited_words = pc.binary_join_element_wise("<", words, ">", "")
    data, offsets = from_binary(delimited_words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    word_lengths = pc.utf8_length(delimited_words).to_numpy()
    last_indices = np.cumsum(word_lengths) - 1
    hashes = np.empty((len(code_points), len(_NGRAM_LENGTHS)), np.uint32)
    is_valid = np.empty(hashes.shape, bool)
    ngram_hashes = np.ones(len(code_points), np.uint32)
    is_in_word = np.ones(len(code_points), bool)
    for shift in range(max(_NGRAM_LENGTHS)):
        ngram_hashes[: len(code_points) - shift] += code_points[shift:]
        ngram_hashes *= _NGRAM_HASH_MULTIPLIER
        if shift + 1 in _NGRAM_LENGTHS:
            column = _NGRAM_LENGTHS.index(shift + 1)
            hashes[:, column], is_valid[:, column] = ngram_hashes, is_in_word
        is_in_word[last_indices - shift] = False
    hashes[last_indices, 0], is_valid[last_indices, 0] = (
        compute_fingerprints(data, offsets[:-1], offsets[1:]),
        True,
    )
    feature_counts = 1 + sum(
        np.maximum(word_lengths - length + 1, 0) for length in _NGRAM_LENGTHS
    )
    return hashes[is_valid] // math.ceil(2**32 / table_size), lengths_to_offsets(
        feature_counts
    )


def _build_score_column(
    spark: SparkSession, model: QualityModel, text_col: str
) -> Column:
    # The output layer is linear, so it can be applied to the embeddings before mean pooling.
    biases, output_weights, embeddings = model.layers()
    margins_bc = spark.sparkContext.broadcast(
        embeddings @ (output_weights[1] - output_weights[0])
    )
    bias = float(biases[1] - biases[0])

    def quality_margin(texts: pa.Array) -> pa.Array:
        return pa.array(
            Subwords.of(texts, len(margins_bc.value)).means(margins_bc.value) + bias
        )

    return 1 / (
        1
        + F.exp(
            -sliced_udf(spark, quality_margin, pa.float64())(sanitize_text(text_col))
        )
    )


def _train_epoch(
    sharded: DataFrame, initial_model: QualityModel, learning_rate: float, passes: int
) -> QualityModel:
    model_bc = sharded.sparkSession.sparkContext.broadcast(initial_model)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        model = QualityModel(model_bc.value.weights.copy(), model_bc.value.dimensions)
        *_, embeddings = model.layers()
        for batch in batches:
            for texts, labels in iter_slices(batch["text"], batch["label"]):
                subwords = Subwords.of(texts, len(embeddings))
                for text_index, label in list(enumerate(labels.to_pylist())) * passes:
                    model.descend(*subwords.shares(text_index), label, learning_rate)
        parts = np.array_split(
            model.weights, math.ceil(len(model.weights) / _WEIGHTS_PER_PART)
        )
        yield {"part": range(len(parts)), "weights": [part.tobytes() for part in parts]}

    shard_weights = map_batches(sharded, train_shard, _WEIGHT_PART_SCHEMA)
    averaged_parts = sorted(
        map_groups(
            shard_weights, "part", _average_weights, _WEIGHT_PART_SCHEMA
        ).collect()
    )
    model_bc.destroy()
    weights = np.frombuffer(
        b"".join(part.weights for part in averaged_parts), np.float32
    )
    return QualityModel(weights, initial_model.dimensions)


def _average_weights(copies: pa.RecordBatch) -> list[tuple]:
    """Average one weight chunk across replicas, sorting first to make rounding deterministic."""
    data, _ = from_binary(copies["weights"])
    weights = np.sort(data.view(np.float32).reshape(len(copies), -1), axis=0)
    return [(copies["part"][0], weights.mean(axis=0).tobytes())]
