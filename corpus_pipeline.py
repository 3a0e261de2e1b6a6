"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including extra ones, and keep ``n_chars`` in sync with the text. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe
from tillflow.llm.boilerplate import remove_boilerplate
from tillflow.llm.decontamination import decontaminate
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.quality import filter_by_quality_score
from tillflow.llm.queries import MIN_QUALITY_SCORE, RANKS, quality_model
from tillflow.llm.tables import read_table, resolve_tokenizer_path
from tillflow.llm.tasks import unique_column_name
from tillflow.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return filter_by_quality_score(
        docs, quality_model(spark, sf_dir), MIN_QUALITY_SCORE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from all but the first document containing them.

    Documents left empty or whitespace-only by the removal are dropped.
    """
    removed_col = unique_column_name(docs, "_removed")
    cleaned_df = remove_boilerplate(docs, keep_first=True, removed=removed_col)
    filtered_df = cleaned_df.filter(
        (F.col(removed_col) == 0) | F.col("text").rlike(r"\S")
    )
    return _with_char_count(filtered_df.drop(removed_col))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark word overlap and remove matches from the rest."""
    return _with_char_count(decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``token_ids``, token count, and whether its text round-trips."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANKS))
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, preserving the existing value where ``text`` is null."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
