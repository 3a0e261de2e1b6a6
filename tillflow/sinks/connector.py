"""External data stores accessed through a Spark connector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillflow.operators.columns import conform_to_schema

ELASTICSEARCH_FORMAT = "org.elasticsearch.spark.sql"


class Connector:
    """An external store keyed by document id, such as a search index.

    ``options`` contains the endpoint, the credentials and the connector's id column setting.
    The store overwrites documents with the same id, so all writes are idempotent.
    """

    def __init__(
        self, source_format: str, schema: StructType, options: Mapping[str, str]
    ):
        self.format = source_format
        self.schema = schema
        self.options = dict(options)

    @classmethod
    def elasticsearch(
        cls, index: str, schema: StructType, id_column: str, options: Mapping[str, str]
    ) -> "Connector":
        """Create a connector for an Elasticsearch index, using ``id_column`` as the document id."""
        index_options = {"es.resource": index, "es.mapping.id": id_column}
        return cls(ELASTICSEARCH_FORMAT, schema, {**index_options, **options})

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows into the store directly from the executors."""
        conform_to_schema(df, self.schema).write.save(
            format=self.format, mode="append", **self.options
        )

    append = upsert

    def append_missing(
        self, df: DataFrame, offset_ranges: DataFrame | None = None
    ) -> None:
        """Upsert all rows. ``offset_ranges`` is ignored because the store deduplicates by id."""
        self.upsert(df)
