import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import get_query_plan, collect_rows
from tests.support.rows import make_df
from tillflow.llm.decontamination import decontaminate, find_contamination
from tillflow.llm.suffix_automaton import SuffixAutomaton

SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_window_hits(
    text: list, items: list[tuple], window_size: int
) -> tuple[set, set]:
    hit_positions, matched_ids = set(), set()
    for item_id, tokens in items:
        size = min(window_size, len(tokens))
        windows = [
            tokens[start : start + size] for start in range(len(tokens) - size + 1)
        ]
        for start in range(len(text) - size + 1):
            if tokens and text[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return hit_positions, matched_ids


@given(
    st.lists(SEQUENCES, max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 6),
)
def test_suffix_automaton_matches_brute_force(sequences, text, window_size):
    items = list(enumerate(sequences))
    automaton = SuffixAutomaton(items, window_size)

    spans, matched_ids = automaton.find(text)

    hit_positions = {position for span in spans for position in range(*span)}
    assert (hit_positions, matched_ids) == brute_force_window_hits(
        text, items, window_size
    )
    for end, (_, length) in enumerate(automaton.walk(text), start=1):
        suffixes = [bytes(text[start:end]) for start in range(end)]
        match_lengths = [
            len(suffix)
            for suffix in suffixes
            for seq in sequences
            if suffix in bytes(seq)
        ]
        assert length == max(match_lengths, default=0)


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 150])
def test_find_contamination_matches_brute_force_with_one_or_more_automata(
    spark, automaton_text_bytes
):
    rng = Random(6)
    items = [
        (item_id, random_text(rng, rng.randint(3, 12), 4)) for item_id in range(5, 20)
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "ONE"),
        (22, "?!"),
        (23, None),
        (None, "byte"),
    ]
    texts = [
        *(random_text(rng, rng.randint(1, 60), 5) for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "n_hit", "spans", "found", "digest"
    )

    result_df = find_contamination(
        docs,
        make_df(spark, BENCHMARK_ITEM_SCHEMA, items),
        window=5,
        automaton_text_bytes=automaton_text_bytes,
    )

    expected = []
    tokenized_items = [(item_id, split(text)) for item_id, text in items]
    for doc_id, tokens in enumerate(map(split, texts)):
        hit_positions, matched_ids = brute_force_window_hits(tokens, tokenized_items, 5)
        item_ids = sorted(map(str, matched_ids - {None}))
        contaminated = 20 * len(hit_positions) >= len(tokens) > 0
        expected.append(
            (doc_id, len(tokens), len(hit_positions), item_ids, contaminated)
        )
    assert (
        collect_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    rng = Random(7)
    item = random_text(rng, 13)
    long_text = random_text(rng, 300_000)
    reformatted_item = item.upper().replace(" ", ", ")
    padding = random_text(rng, 247)
    texts = [
        f"{item} {padding}",
        f"{item} é {padding}",
        f"é {item} {long_text} ({reformatted_item}).",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]), "spans", "contaminated"
    )

    cleaned_df = decontaminate(docs, make_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, item)]))

    expected_texts = [f" é {padding}", f"é  {long_text} ().", *EDGE_CASE_TEXTS]
    assert collect_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(expected_texts, start=1)
    )
    assert cleaned_df.columns == docs.columns
    assert "Exchange" not in get_query_plan(cleaned_df)
    assert get_query_plan(cleaned_df, "simple").count("ArrowEvalPython") == 1


def test_windows_do_not_cross_document_boundaries(spark):
    docs = make_documents_df(spark, ["a b", "c d"]).coalesce(1)

    result_df = find_contamination(
        docs, make_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, "b c")])
    )

    assert collect_rows(result_df, "n_hit") == [(0,), (0,)]


def test_empty_benchmark_or_corpus_yields_no_contamination(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    empty_df = make_documents_df(spark, [])

    assert collect_rows(
        decontaminate(docs, make_df(spark, BENCHMARK_ITEM_SCHEMA, []))
    ) == collect_rows(docs)
    assert (
        find_contamination(
            empty_df, make_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, "one")])
        ).collect()
        == []
    )
