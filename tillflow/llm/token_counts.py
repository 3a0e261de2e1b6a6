"""Compute exact token counts without encoding the full corpus.

A text's token count is the sum of its pre-tokens' token counts. Each task uses a two-tier lookup:
a broadcast hash table of frequent pre-tokens, then a per-worker cache. The tokenizer only encodes
pre-tokens that miss both tiers. Pre-tokens are never shuffled.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillflow.llm import pretokens
from tillflow.llm.arrays import lengths_to_offsets, from_binary
from tillflow.llm.hashing import HashTable, compute_fingerprints
from tillflow.llm.tasks import map_batches, sliced_udf, iter_slices, sanitize_text

_MISSING = 0
_MAX_TABLE_TOKEN_COUNT = np.iinfo(np.uint8).max
_SAMPLE_TASKS = 4

_FREQUENT_PRETOKEN_SCHEMA = pa.schema(
    {"fingerprint": pa.int64(), "length": pa.int32(), "count": pa.int64()}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    *,
    table_size: int = 250_000,
    cache_size: int = 500_000,
    sample_docs: int = 10_000,
) -> DataFrame:
    """Add or replace ``n_tokens``, matching the ``tokenizers`` library's count for the full text.

    No special tokens are added, and there is no truncation or padding. A special token's string in
    the text counts as that token, and null or empty text has zero tokens. Rows are counted
    independently. The broadcast table holds up to ``table_size`` pre-tokens sampled from about
    ``sample_docs`` documents; these two settings and ``cache_size`` only affect performance.
    """
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(
        _Encoder(Path(tokenizer_path), cache_size)
    )

    def count_sample_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        yield _find_frequent_pretokens(batches, encoder_bc.value, table_size)

    sample = docs.select(text).sample(
        min(sample_docs / max(docs.count(), 1), 1.0), seed=0
    )
    sample_texts = sample.select(sanitize_text(text).alias("text")).repartition(
        _SAMPLE_TASKS
    )
    frequent_pretokens = map_batches(
        sample_texts, count_sample_pretokens, _FREQUENT_PRETOKEN_SCHEMA
    ).toArrow()
    lookup_bc = spark.sparkContext.broadcast(
        _build_token_count_table(frequent_pretokens, table_size)
    )

    def token_count(texts: pa.Array) -> pa.Array:
        pieces, offsets = pretokens.split(texts, encoder_bc.value.specials)
        token_counts = lookup_bc.value.get(_fingerprint_pretokens(pieces)).astype(
            np.int64
        )
        miss_indices = np.flatnonzero(token_counts == _MISSING)
        misses = pieces.take(miss_indices).dictionary_encode()
        token_counts[miss_indices] = encoder_bc.value.lengths(misses.dictionary)[
            misses.indices.to_numpy()
        ]
        return pa.array(np.diff(lengths_to_offsets(token_counts)[offsets]))

    return docs.withColumn(
        "n_tokens", sliced_udf(spark, token_count, pa.int64())(sanitize_text(text))
    )


class _Encoder:
    """The second lookup tier. It is broadcast so that its cache persists across a worker's tasks."""

    def __init__(self, tokenizer_path: Path, cache_size: int):
        config = json.loads(tokenizer_path.read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_path} doesn't split texts as plain byte-level BPE does"
            )
        self.specials = [token["content"] for token in config["added_tokens"]]
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._cache_size = cache_size

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return np.fromiter(
            map(self._cache.__getitem__, pieces.to_numpy(False)), np.int64
        )

    @cached_property
    def _cache(self) -> pretokens.PretokenCache:
        encode = Tokenizer.from_str(self._definition).encode
        return pretokens.PretokenCache(
            lambda piece: len(encode(piece.decode(), add_special_tokens=False)),
            self._cache_size,
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    )


def _fingerprint_pretokens(pieces: pa.Array) -> np.ndarray:
    data, offsets = from_binary(pieces)
    return compute_fingerprints(data, offsets[:-1], offsets[1:])


def _find_frequent_pretokens(
    batches: Iterator[pa.RecordBatch], encoder: _Encoder, top_k: int
) -> dict:
    """Return the fingerprint, token count and frequency of a partition's most common pre-tokens."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for (texts,) in iter_slices(batch["text"]):
            pieces, _ = pretokens.split(texts, encoder.specials)
            unique_pieces, freqs = pieces.value_counts().flatten()
            counts.update(
                dict(zip(unique_pieces.to_numpy(False), freqs.to_numpy().tolist()))
            )
            if len(counts) > 2 * top_k:
                counts = Counter(dict(counts.most_common(top_k)))
    top_counts = counts.most_common(top_k)
    eligible_counts = {
        piece: count
        for piece, count in top_counts
        if count > 1 and len(piece) <= _MAX_TABLE_TOKEN_COUNT
    }
    pieces = pa.array(list(eligible_counts), pa.binary())
    return {
        "fingerprint": _fingerprint_pretokens(pieces).view(np.int64),
        "length": encoder.lengths(pieces),
        "count": list(eligible_counts.values()),
    }


def _build_token_count_table(
    frequent_pretokens: pa.Table, max_entries: int
) -> HashTable:
    total_counts = frequent_pretokens.group_by(["fingerprint", "length"]).aggregate(
        [("count", "sum")]
    )
    top_pretokens = total_counts.sort_by([("count_sum", "descending")])[:max_entries]
    fingerprints = top_pretokens["fingerprint"].to_numpy()
    token_counts = top_pretokens["length"].to_numpy()
    return HashTable(
        fingerprints.view(np.uint64), token_counts.astype(np.uint8), _MISSING
    )
