from tests.support.compare import collect_rows
from tillflow.operators.columns import create_single_row_df
from tillflow.schemas import DAILY_METRICS_SCHEMA, STRING, build_schema
from tillflow.sinks.connector import Connector


def test_connector_applies_options_and_writes_only_schema_columns(spark, folder):
    sink = Connector(
        "csv", build_schema(key=STRING, value=STRING), {"path": folder, "sep": ";"}
    )

    sink.append(create_single_row_df(spark, value=1, private="x", key="a"))

    assert collect_rows(spark.read.text(folder)) == [("a;1",)]


def test_elasticsearch_connector_maps_key_to_document_id():
    index = Connector.elasticsearch(
        "days", DAILY_METRICS_SCHEMA, "doc_id", {"es.port": "9201"}
    )

    assert index.options == {
        "es.resource": "days",
        "es.mapping.id": "doc_id",
        "es.port": "9201",
    }
