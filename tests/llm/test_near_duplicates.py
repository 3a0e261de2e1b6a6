from fractions import Fraction
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    brute_force_components,
    document,
    make_documents_df,
    random_text,
    shingles,
    with_conflicting_columns,
    words,
)
from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tillflow.llm import near_duplicates
from tillflow.llm.minhash import SignatureLayout
from tillflow.llm.near_duplicates import (
    SimilarityConfig,
    TaskSizes,
    drop_near_duplicates,
    find_near_duplicate_groups,
)

LAYOUT = SignatureLayout.for_threshold(Fraction(85, 100), miss_rate=1e-5)
TINY_TASKS = TaskSizes(home_documents=4, home_shingles=1000, tile_signatures=8)


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        (edited[position],) = words(rng, 1)
    return edited


def make_near_duplicate_texts() -> list[str | None]:
    """Generate a loose cluster, a transitive chain with disjoint ends, and near-threshold pairs."""
    rng = Random(8)
    base_words = words(rng, 120)
    chain_words = words(rng, 300)
    pair_words = words(rng, 23)
    cluster = [
        apply_random_edits(rng, base_words, rng.randint(0, 5)) for _ in range(90)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 200, 6)]
    at_threshold = [pair_words[:19], pair_words[:22]]
    below_threshold = [pair_words[::-1][:19], pair_words[::-1]]
    texts = [
        *map(" ".join, cluster + chain + at_threshold + below_threshold),
        *EDGE_CASE_TEXTS * 2,
        "A\tb",
        "a b",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "threshold", "sizes"),
    [(3, "0.85", TaskSizes()), (3, "0.85", TINY_TASKS), (5, "0.8", TINY_TASKS)],
)
def test_groups_match_brute_force_components(spark, size, threshold, sizes):
    texts = make_near_duplicate_texts()
    similarity = SimilarityConfig(size, float(threshold))

    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), similarity, sizes
    )

    components = brute_force_components(texts, size, threshold)
    assert collect_rows(groups_df) == [
        (doc_id, len(shingles(texts[doc_id], size)), component, component == doc_id)
        for doc_id, component in enumerate(components)
    ]


def test_signatures_at_radius_share_a_key_with_evenly_distributed_errors(spark):
    rng, signatures = Random(9), [[0] * LAYOUT.chunks]
    for matching_chunk in [*range(LAYOUT.chunks), None]:
        error_counts = [
            LAYOUT.chunk_errors + (chunk != matching_chunk)
            for chunk in range(LAYOUT.chunks)
        ]
        error_positions = [
            rng.sample(range(LAYOUT.chunk_symbols), count) for count in error_counts
        ]
        signatures.append(
            [
                sum(1 << pos * LAYOUT.bits for pos in positions)
                for positions in error_positions
            ]
        )
    signatures_df = spark.createDataFrame(
        enumerate(signatures), "doc_id long, signature array<long>"
    )

    keys = collect_rows(LAYOUT.keys(signatures_df))

    base_keys = {key for doc_id, key in keys if doc_id == 0}
    is_close = LAYOUT.within_radius(np.array(signatures[:1]), np.array(signatures))[0]
    assert {doc_id for doc_id, key in keys if key in base_keys} == set(
        np.flatnonzero(is_close)
    )
    assert is_close.tolist() == [True] * (LAYOUT.chunks + 1) + [False]


def test_symbol_mismatches_are_independent_with_rate_equal_to_jaccard_distance():
    shingle_hashes = np.random.default_rng(1).integers(
        2**64, size=(4000, 40), dtype=np.uint64
    )
    differences = LAYOUT.sign(list(shingle_hashes[:, :37])) ^ LAYOUT.sign(
        list(shingle_hashes[:, 3:])
    )

    shifts = LAYOUT.bits * np.arange(LAYOUT.chunk_symbols)
    distances = ((differences[:, :, None] >> shifts) % 2**LAYOUT.bits != 0).sum(
        axis=(1, 2)
    )

    num_symbols = LAYOUT.chunks * LAYOUT.chunk_symbols
    assert distances.mean() == pytest.approx(num_symbols * 0.15, rel=0.02)
    assert distances.var() == pytest.approx(num_symbols * 0.15 * 0.85, rel=0.1)


def test_large_component_is_processed_in_bounded_cells_with_linear_work(spark):
    base_text = random_text(Random(10), 200)
    docs = make_documents_df(spark, [f"{base_text} {i}" for i in range(1500)])

    with patch.object(
        near_duplicates, "map_groups", wraps=near_duplicates.map_groups
    ) as spy:
        groups_df = find_near_duplicate_groups(docs, sizes=TaskSizes(home_documents=50))

    count_dfs = [
        call.args[0].groupBy(call.args[1]).count() for call in spy.call_args_list
    ]
    cell_sizes = [size for count_df in count_dfs for _, size in count_df.collect()]
    assert collect_by_doc_id(groups_df, "component_id") == [0] * 1500
    assert max(cell_sizes) < 200 and sum(cell_sizes) <= 2 * 1500


def test_long_texts_are_compared_without_truncation(spark):
    rng = Random(11)
    prefix = random_text(rng, 100_000)
    suffix = random_text(rng, 50_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {random_text(rng, 50_000)}",
        f"{prefix} x {suffix}",
    ]

    assert collect_by_doc_id(
        find_near_duplicate_groups(make_documents_df(spark, texts)), "component_id"
    ) == [0, 1, 0]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(Random(12), 100)
    expected = [
        document(-5, text),
        document(3, None),
        document(4, ""),
        document(None, text),
    ]
    rows = [
        *expected,
        document(-5, text),
        document(1, text.upper()),
        document(2, f"{text} more"),
    ]
    extra_cols = ["kept", "rows", "signature", "home"]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows), *extra_cols)

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert collect_rows(deduped_df) == collect_rows(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, expected), *extra_cols)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
