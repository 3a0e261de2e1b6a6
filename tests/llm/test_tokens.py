"""Check pre-tokenization, token counts, encoding and decoding against the tokenizer libraries."""

import base64
import hashlib
import struct
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import get_query_plan, collect_rows
from tillflow.llm import bpe, pretokens
from tillflow.llm.queries import RANKS, TOKENIZER, bpe_round_trip, token_counts
from tillflow.llm.rank_queue import merge_pairs
from tillflow.llm.tables import read_table, resolve_tokenizer_path
from tillflow.llm.token_counts import count_tokens

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKENIZER = pre_tokenizers.Split(Regex(PATTERN), "isolated")
EDGE_CASE_TEXT_STRATEGY = st.text(
    "'strevmldS \n\t\x1c\x85\xa0\u3000\u0301\x001²!é茶😀", max_size=24
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "He'll say it's  'done'\n\n  twice ",
    "a <|endoftext|> b<|endoftext|><|endoftext|>'s  <|endoftext",
    "|> " + " " * 3000 + "1" * 3000,
    "".join(Random(1).choices("etaoinsh", k=30_000)),
]


def matches(text: str) -> list[str]:
    return [match for match, _ in PRE_TOKENIZER.pre_tokenize_str(text)]


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_path(RANKS))


@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_pretokens_equal_regex_matches(texts):
    pieces, offsets = pretokens.split(pa.array(texts))

    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == list(map(matches, texts))


def test_character_classes_match_reference_pre_tokenizer():
    code_points = [
        code_point for code_point in range(0x40000) if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)

    pieces, _ = pretokens.split(pa.array([text]))

    assert pieces.cast(pa.string()).to_pylist() == matches(text)


@given(
    st.text("ab", min_size=1),
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
)
def test_merge_pairs_matches_naive_bpe_for_any_rank_order(text, tokens):
    ranks = {token.encode(): i**3 for i, token in enumerate([*tokens, "a", "b"])}
    parts = [text.encode()] if text in tokens else [letter.encode() for letter in text]
    while candidates := [
        i for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        best = min(candidates, key=lambda i: ranks[parts[i] + parts[i + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]

    merged = merge_pairs(text.encode(), ranks)

    assert merged == [ranks[part] for part in parts]


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    vocab = bpe.Vocabulary.read(resolve_tokenizer_path(name))
    reference = load_tiktoken_encoding(name)
    docs = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "token_ids", "decoded"
    )

    result = bpe.decode(bpe.encode(docs, vocab), vocab)

    assert collect_rows(result, "doc_id", "token_ids", "decoded") == [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(TEXTS)
    ]
    assert "Exchange" not in get_query_plan(result)


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_uses_one_python_worker_per_task(spark, vocabulary, packed):
    docs = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "token_ids", "decoded"
    )
    expected_ids = load_tiktoken_encoding(RANKS).encode_ordinary_batch(
        [text or "" for text in TEXTS]
    )

    result = bpe.round_trip(docs, vocabulary, packed=packed)

    assert collect_rows(result, "doc_id", "token_ids", "decoded") == [
        (
            doc_id,
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids,
            (text or "").encode(),
        )
        for doc_id, (ids, text) in enumerate(zip(expected_ids, TEXTS))
    ]
    assert get_query_plan(result, "simple").count("ArrowEvalPython") == 1


def test_very_long_pretoken_round_trips():
    vocab = bpe.Vocabulary.read(resolve_tokenizer_path(RANKS))
    text = "ab" * 50_000 + "a" * 200_001

    assert vocab.decode(vocab.encode(pa.array([text]))).to_pylist() == [text.encode()]


@pytest.mark.parametrize("unknown", [-1, 50_256, None])
def test_decode_rejects_unknown_token_id(unknown):
    vocab = bpe.Vocabulary.read(resolve_tokenizer_path(RANKS))

    with pytest.raises(ValueError, match="no token"):
        vocab.decode(pa.array([[5, unknown]], pa.list_(pa.int32())))


def test_null_token_ids_and_empty_input_return_empty_results(spark, vocabulary):
    empty_docs = make_documents_df(spark, [])
    without_ids = make_documents_df(spark, ["text"]).withColumn(
        "token_ids", F.lit(None)
    )

    assert collect_by_doc_id(bpe.decode(without_ids, vocabulary), "decoded") == [b""]
    assert bpe.encode(empty_docs, vocabulary).collect() == []
    assert bpe.round_trip(empty_docs, vocabulary).collect() == []
    assert count_tokens(empty_docs, resolve_tokenizer_path(TOKENIZER)).collect() == []


@pytest.mark.parametrize(
    "sizes", [{}, {"table_size": 2, "cache_size": 3, "sample_docs": 9}]
)
def test_token_counts_match_reference_regardless_of_table_and_cache_size(spark, sizes):
    path = resolve_tokenizer_path(TOKENIZER)
    texts = TEXTS * 5
    docs = with_conflicting_columns(make_documents_df(spark, texts), "n_tokens")

    counted = count_tokens(docs, path, **sizes)

    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    assert collect_by_doc_id(counted, "n_tokens") == list(map(len, encoded))
    assert "Exchange" not in get_query_plan(counted)


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_count_and_round_trip_reports_match_tiktoken_on_sample_corpus(spark, corpus):
    reference = load_tiktoken_encoding(RANKS)
    expected_counts = []
    expected_digests = []
    for doc_id, text in collect_rows(
        read_table(spark, corpus, "documents"), "doc_id", "text"
    ):
        ids = reference.encode_ordinary(text)
        text_bytes = text.encode()
        hashes = map(hashlib.sha256, [struct.pack(f"<{len(ids)}I", *ids), text_bytes])
        expected_counts.append((doc_id, len(text_bytes), len(ids), len(ids) > 1024))
        expected_digests.append(
            (doc_id, len(ids), *(digest.hexdigest() for digest in hashes))
        )

    assert collect_rows(token_counts(spark, corpus)) == expected_counts
    assert collect_rows(bpe_round_trip(spark, corpus)) == expected_digests
