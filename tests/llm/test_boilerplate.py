import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document,
    with_conflicting_columns,
)
from tests.support.compare import get_query_plan, collect_rows
from tests.support.rows import make_df
from tillflow.llm.boilerplate import remove_boilerplate


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        document(1, "footer\nown 1\n\nlocal\nfooter", "a"),
        document(2, "local\n  footer\r\n\nlocal", "b"),
        document(3, "footer", ""),
        document(4, "local\nFooter\n", "a"),
        document(5, "local\n\nfooter", None),
    ]

    cleaned_df = remove_boilerplate(make_df(spark, DOCUMENT_SCHEMA, rows), min_sites=3)

    assert collect_rows(cleaned_df, "doc_id", "n_removed", "text") == [
        (1, 2, "own 1\n\nlocal"),
        (2, 1, "local\n\nlocal"),
        (3, 1, ""),
        (4, 0, "local\nFooter\n"),
        (5, 1, "local\n"),
    ]
    assert "Python" not in get_query_plan(cleaned_df)


@pytest.mark.parametrize("sketch_bits", [4, 7])
def test_threshold_is_exact_regardless_of_sketch_precision(spark, sketch_bits):
    site_counts = [*range(90, 111), 5, 400]

    def make_text(site: int, upper_bound: int) -> str:
        return "\n".join(
            f"on {count} sites" for count in site_counts if site < count < upper_bound
        )

    rows = [
        document(site, make_text(site, upper_bound=1000), f"site {site}")
        for site in range(400)
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)

    cleaned_df = remove_boilerplate(docs, min_sites=100, sketch_bits=sketch_bits)

    assert collect_by_doc_id(cleaned_df, "text") == [
        make_text(site, upper_bound=100) for site in range(400)
    ]


def test_keep_first_preserves_syndicated_text_in_first_document(spark):
    rows = [document(9 - site, "title\nbody", str(site)) for site in range(5)]

    cleaned_df = remove_boilerplate(
        make_df(spark, DOCUMENT_SCHEMA, rows), keep_first=True
    )

    assert collect_by_doc_id(cleaned_df, "text") == ["title\nbody", "", "", "", ""]


def test_preserves_edge_case_rows_and_their_non_boilerplate_text(spark):
    many_lines = "\n".join(map(str, range(100_000)))
    bodies = [
        (None, "no id"),
        (None, "no id either"),
        (7, "same id"),
        (7, many_lines),
        (8, "twice"),
    ]
    bodies.append(bodies[-1])
    rows = [document(doc_id, f"{text}\nfooter", text[:9]) for doc_id, text in bodies]
    unchanged = list(enumerate(EDGE_CASE_TEXTS, start=10))
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [*rows, *(document(*row) for row in unchanged)]
    )

    cleaned_df = remove_boilerplate(
        with_conflicting_columns(docs, "line", "site", "document", "n_removed")
    )

    expected_df = make_df(
        spark, DOCUMENT_SCHEMA, [document(*row) for row in bodies + unchanged]
    )
    assert collect_rows(cleaned_df, "doc_id", "text") == collect_rows(
        expected_df, "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_df(spark, DOCUMENT_SCHEMA, [])).collect() == []
