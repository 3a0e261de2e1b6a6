"""Shuffle-free byte-level BPE encoding and decoding using a rank file.

Each task applies BPE merges once per distinct pre-token in a slice, reusing results cached on its
worker, and assembles each text's token ids from those results.
"""

import base64
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import pretokens
from tillflow.llm.arrays import from_binary, from_lists, to_binary, to_lists
from tillflow.llm.rank_queue import merge_pairs
from tillflow.llm.tasks import sliced_udf, sanitize_text, with_struct_fields

ID_BYTES = 4

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Vocabulary:
    """A ranked BPE vocabulary. When broadcast, it and its cache are reused across a worker's tasks."""

    def __init__(self, ranks: Mapping[bytes, int], cache_size: int = 800_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for every single byte"
            )
        self._ranks = dict(ranks)
        self._size = max(ranks.values()) + 1
        self._cache_size = cache_size

    @classmethod
    def read(cls, rank_file: str) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, text_offsets = pretokens.split(texts)
        dict_encoded = pieces.dictionary_encode()
        piece_ids = [
            self._cache[piece] for piece in dict_encoded.dictionary.to_numpy(False)
        ]
        packed, piece_offsets = from_binary(
            pa.array(piece_ids, pa.binary()).take(dict_encoded.indices)
        )
        return to_lists(packed.view(np.int32), piece_offsets[text_offsets] // ID_BYTES)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        if id_lists.flatten().null_count:
            raise ValueError("the vocabulary has no token for a null id")
        ids, list_offsets = from_lists(id_lists)
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < self._size), ids, self._size)
        )
        if tokens.null_count:
            raise ValueError(
                f"the vocabulary has no token {ids[np.asarray(tokens.is_null())][0]}"
            )
        data, token_offsets = from_binary(tokens)
        return to_binary(data, token_offsets[list_offsets])

    @cached_property
    def _cache(self) -> pretokens.PretokenCache:
        return pretokens.PretokenCache(
            lambda piece: array("i", merge_pairs(piece, self._ranks)).tobytes(),
            self._cache_size,
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [token_by_rank.get(rank) for rank in range(self._size + 1)], pa.binary()
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full text; null or empty text yields no ids.

    Rows are encoded independently, and special-token strings are treated as ordinary text.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def bpe_encode(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(texts)

    encode_udf = sliced_udf(docs.sparkSession, bpe_encode, _TOKEN_IDS_TYPE)
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` by decoding the token ids; a null or empty list yields no bytes.

    The result is binary because a partial token sequence may end in the middle of a character.
    A null or out-of-vocabulary id fails the job.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    decode_udf = sliced_udf(docs.sparkSession, bpe_decode, pa.binary())
    return docs.withColumn(
        "decoded", decode_udf(F.coalesce(ids_col, F.array()).cast("array<int>"))
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    *,
    packed: bool = False,
) -> DataFrame:
    """Encode and decode in a single pass, adding or replacing ``token_ids`` and ``decoded``.

    Each task needs one Python worker and one cache instead of two, and the ids are sent to the JVM
    only once. With ``packed``, ids are binary little-endian uint32, the format that trainers load.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    result_type = pa.struct(
        {
            "token_ids": pa.binary() if packed else _TOKEN_IDS_TYPE,
            "decoded": pa.binary(),
        }
    )

    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        id_lists = broadcast_vocab.value.encode(texts)
        columns = [
            _pack_token_ids(id_lists) if packed else id_lists,
            broadcast_vocab.value.decode(id_lists),
        ]
        return pa.StructArray.from_arrays(columns, result_type.names)

    round_trip_udf = sliced_udf(docs.sparkSession, bpe_round_trip, result_type)
    return with_struct_fields(docs, round_trip_udf(sanitize_text(text_col)))


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    ids, offsets = from_lists(id_lists)
    return to_binary(ids.astype("<u4").view(np.uint8), offsets * ID_BYTES)
