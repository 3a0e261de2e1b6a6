import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_column, get_query_plan, collect_rows
from tests.support.rows import make_df
from tillflow.llm.examples import get_labelled_examples
from tillflow.llm.quality import (
    Subwords,
    filter_by_quality_score,
    score_quality,
    train_quality,
)
from tillflow.llm.queries import quality_scores
from tillflow.llm.tables import read_table

TABLE_SIZE = 2**14


def low_quality_text(rng: Random, num_words: int) -> str:
    return random_text(rng, num_words, 500).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(3)
    texts = [
        random_text(rng, 40, 500) if doc_id % 3 else low_quality_text(rng, 40)
        for doc_id in range(1100)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(1100)]
    edge_case_labels = [(1, 1), (None, 1), (2, None), (1100, 0), (1101, 1), (9999, 1)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS), "label"
    )
    return docs, make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(training):
    return train_quality(*training, table_size=TABLE_SIZE)


def test_word_has_one_embedding_row_plus_one_per_3_to_5_char_ngram():
    subwords = Subwords.of(pa.array([" étés  a ", "", "a"]), 2**30)

    assert np.diff(subwords.row_bounds)[subwords.words].tolist() == [
        1 + 4 + 3 + 2,
        1 + 1,
        1 + 1,
    ]
    assert subwords.word_bounds.tolist() == [0, 2, 2, 3]


@given(
    st.lists(
        st.text("ab\0é茶😀", min_size=1, max_size=9),
        min_size=2,
        max_size=5,
        unique=True,
    )
)
def test_words_share_one_embedding_row_per_common_ngram(words):
    def char_ngrams(word: str) -> set[str]:
        padded = f"<{word}>"
        return {
            padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)
        }

    last_word_rows, _ = Subwords.of(pa.array(words[-1:]), 2**30).shares(0)
    subwords = Subwords.of(pa.array(words), 2**30)

    for text_index, word in enumerate(words):
        shared_rows = np.intersect1d(last_word_rows, subwords.shares(text_index)[0])
        assert len(shared_rows) == len(char_ngrams(word) & char_ngrams(words[-1])) + (
            word == words[-1]
        )


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(Random(4), 50, 500),
        low_quality_text(Random(4), 50),
    ]
    biases, output_weights, embeddings = model.layers()

    scores = collect_by_doc_id(
        score_quality(make_documents_df(spark, texts), model), "score"
    )

    for text, score in zip(texts, scores, strict=True):
        rows, row_weights = Subwords.of(pa.array([text or ""]), TABLE_SIZE).shares(0)
        exp_logits = np.exp(output_weights @ (row_weights @ embeddings[rows]) + biases)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_filter_scores_full_text_and_leaves_passing_rows_unchanged(spark, model):
    rng = Random(5)
    good_text = random_text(rng, 20_000, 500)
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [good_text, f"{good_text} {low_quality_text(rng, 200_000)}"]
        ),
        "score",
    )

    filtered = filter_by_quality_score(docs.union(docs), model, 0.3)

    assert collect_rows(filtered) == collect_rows(docs.filter("doc_id = 0")) * 2
    assert "Exchange" not in get_query_plan(filtered)


def test_model_is_independent_of_input_partitioning(training, model):
    docs, labels = training

    retrained = train_quality(
        docs.repartition(3), labels.repartition(5), table_size=TABLE_SIZE
    )

    assert np.array_equal(retrained.weights, model.weights)


def test_sample_size_is_capped_at_max_examples(training):
    assert 45 <= get_labelled_examples(*training, max_examples=50).count() <= 50


def test_model_trained_without_labels_scores_one_half(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    empty_docs = make_documents_df(spark, [])
    untrained = train_quality(
        empty_docs, make_df(spark, LABEL_SCHEMA, []), table_size=TABLE_SIZE
    )

    assert collect_column(score_quality(docs, untrained), "score") == [0.5] * len(
        EDGE_CASE_TEXTS
    )
    assert score_quality(empty_docs, untrained).collect() == []


def test_classifies_held_out_documents_accurately(spark, samples):
    export_dir = str(samples / "sf0.1")
    scored = quality_scores(spark, export_dir).join(
        read_table(spark, export_dir, "labels"), "doc_id"
    )

    rows = collect_rows(scored, "doc_id", "held_out", "quality", "predicted")

    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [
        (quality, predicted) for _, held_out, quality, predicted in rows if held_out
    ]
    assert outcomes.count((1, 1)) > 99 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 19 * outcomes.count((0, 1))
