import zlib
from random import Random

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
    words,
)
from tests.support.compare import get_query_plan, collect_rows
from tests.support.rows import make_df
from tillflow.llm.queries import toxicity_scores
from tillflow.llm.segments import find_maximal_segments
from tillflow.llm.tables import read_table
from tillflow.llm.toxicity import score_toxicity, train_toxicity

# These insults are made up for the test.
INSULTS = ["grobnik", "snarfle", "blorpish", "zunkhead"]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = Random(1), []
    for doc_id in range(300):
        doc_words = words(rng, 80, 300) + rng.choices(INSULTS, k=4 * (doc_id % 4 == 0))
        rng.shuffle(doc_words)
        texts.append(" ".join(doc_words))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    edge_case_labels = [(0, 1), (None, 1), (1, None), (300, 0), (301, 0), (999, 1)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS), "label", "fold"
    )
    return train_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels + edge_case_labels))


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the top-scoring segment by brute force (shortest on ties), then recurse on each side."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    scored_spans = [(sum(scores[a:b]), a - b, a, b) for a, b in spans]
    score, _, a, b = max(scored_spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b, score),
        *reference_maximal_segments(scores, b, end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]

    segments = find_maximal_segments(hits, background=-2)

    assert [
        (*segment[:2], segment.score) for segment in segments
    ] == reference_maximal_segments(scores, 0, len(scores))


def test_finds_all_toxic_passages_in_long_benign_text(spark, model):
    rng = Random(2)
    first = "Grobnik w1 snarfle, zunkhead"
    last = "blorpish grobnik snarfle"
    text = f"é {random_text(rng, 9000, 300)} {first} {random_text(rng, 200_000, 300)} {last}!"

    (scored,) = score_toxicity(make_documents_df(spark, [text]), model).collect()

    assert [
        text.encode()[passage.start : passage.end].decode()
        for passage in scored.passages
    ] == [first, last]
    assert scored.score > 0.7


def test_detects_unseen_insult_inflections_by_stem(spark, model):
    docs = make_documents_df(
        spark, ["w1 grobniks w2 snarfling w3 zunkheaded", "w1 w2 unseen w3"]
    )

    inflected_score, benign_score = collect_by_doc_id(
        score_toxicity(docs, model), "score"
    )

    assert benign_score < 0.1 and inflected_score > 0.7


def test_edge_case_texts_score_as_benign_without_shuffle(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "score", "passages"
    )

    scored = score_toxicity(docs.union(docs), model)

    assert len(scores := collect_by_doc_id(scored, "score")) == 2 * len(EDGE_CASE_TEXTS)
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.1
    assert "Exchange" not in get_query_plan(scored)


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([0, 0], 0.25), ([1, 1], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs = make_documents_df(spark, ["some text", "some more text"])

    scored = score_toxicity(
        docs, train_toxicity(docs, make_df(spark, LABEL_SCHEMA, enumerate(labels)))
    )

    assert collect_by_doc_id(scored, "score") == pytest.approx([share] * 2)


def test_empty_input_returns_no_scores(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_classifies_held_out_documents_accurately(spark, samples):
    export_dir = str(samples / "sf0.1")
    scored = toxicity_scores(spark, export_dir).join(
        read_table(spark, export_dir, "labels"), "doc_id"
    )

    rows = collect_rows(scored, "doc_id", "held_out", "toxic", "predicted")

    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [
        (toxic, predicted) for _, held_out, toxic, predicted in rows if held_out
    ]
    assert outcomes.count((1, 1)) > 9 * outcomes.count((1, 0))
    assert outcomes.count((1, 1)) > 19 * outcomes.count((0, 1))
