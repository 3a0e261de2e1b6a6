"""Labelled training examples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tasks import sanitize_text


def get_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct (``text``, ``label``) rows for at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``; rows with a null id or a label other than 0 or 1 are
    ignored. Labels are sampled by a hash of the id. The sample is deterministic and small enough
    to broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.select("doc_id", F.col("label").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.select(sanitize_text("text").alias("text"), "label").distinct()
