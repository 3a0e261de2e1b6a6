"""Test that every query expressible in SQL matches DuckDB on the sample and edge-case exports."""

import pytest

from tests.support.compare import assert_same_rows, get_query_plan, run_duckdb
from tests.support.session import side_by_side
from tests.support.work import written_plans
from tillflow.catalog import QUERIES
from tillflow.crosscheck import build_duckdb_sql, sql_files

# Partially checked queries, mapped to (reference SQL name, columns excluded from the comparison).
PARTIAL_SQL_REFERENCES = {
    "lake_compaction": ("rows_per_hour", ["files_before", "files_after"]),
    "purchases_publish": ("published_fields", ["payload"]),
    "raw_index_enrich": ("enriched_raw_documents", ["price"]),
    "stream_deduplicate": ("purchase_versions", ["msg_partition", "msg_offset"]),
    "stream_enrich_to_lake": ("enriched_messages", ["price"]),
}
SQL_REFERENCES = {
    name: (name, []) for name in QUERIES if name in sql_files()
} | PARTIAL_SQL_REFERENCES
# Dropped rows depend on batch boundaries unless messages arrive in order, as in both exports.
SQL_REFERENCES["stream_closed_hour_revenue"] = ("hours_of_orderly_topic", [])

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def exports(samples, odd_export):
    return {"sample": str(samples / "sf0.001"), "odd": odd_export}


@pytest.fixture(scope="module")
def query_runs(request, spark, exports):
    def run_query(session, name, export):
        result_df = QUERIES[name](session, exports[export])
        return (
            "".join([*plans_by_session.pop(session, []), get_query_plan(result_df)]),
            result_df.toArrow(),
        )

    with written_plans() as plans_by_session, side_by_side(
        request, spark, run_query
    ) as futures:
        yield futures
    micro_batch_plans = "".join(
        plan for plans in plans_by_session.values() for plan in plans
    )
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in micro_batch_plans
    ] == []


@pytest.mark.parametrize("name", sorted(SQL_REFERENCES))
@pytest.mark.parametrize("export", ["odd", "sample"])
def test_query_matches_reference_sql(request, query_runs, exports, name, export):
    sql_name, ignored_columns = SQL_REFERENCES[name]
    expected = run_duckdb(exports[export], build_duckdb_sql(sql_name))
    plan, result = query_runs[request.node.name].result()

    actual = result.drop_columns(ignored_columns)
    assert_same_rows(
        actual, expected.select(actual.column_names) if ignored_columns else expected
    )
    assert (
        len(result) > 0 or export == "sample"
    ), "the odd export must exercise every query"
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
