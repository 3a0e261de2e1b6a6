"""Purchase-event ingestion, metrics and monitoring on Apache Spark."""
