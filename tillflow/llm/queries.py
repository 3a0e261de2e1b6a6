"""Queries that run each operator on a full exported table and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe, neighbours
from tillflow.llm.boilerplate import remove_boilerplate
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.hot_keys import KEY_ROW_COUNT_COLUMN, join_salted
from tillflow.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tillflow.llm.pii import find_pii
from tillflow.llm.quality import QualityModel, score_quality, train_quality
from tillflow.llm.tables import (
    in_fold,
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.toxicity import score_toxicity, train_toxicity
from tillflow.llm.warc.reader import read_archives
from tillflow.llm.warc.writer import PAGE_ID_FIELD, base32, write_archives
from tillflow.workspace import materialize, generate_scratch_path

MIN_TOXIC_SCORE = 0.7
MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

_TOXICITY_TEST_FOLD = {"fold": 1, "folds": 3}
_QUALITY_TEST_FOLD = {"fold": 0, "folds": 5}
_IDS_PER_QUERY = 100


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(**_TOXICITY_TEST_FOLD)
    model = train_toxicity(
        docs, read_training_labels(spark, data_dir, "toxic", is_held_out)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(is_held_out, MIN_TOXIC_SCORE), "passages"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    docs = read_table(spark, data_dir, "documents")
    return remove_boilerplate(docs).select("doc_id", "n_removed", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged as ``base``."""
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return _array_size(F.filter(base_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_base_spans, ["email", "ip", "card", "phone"]),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % _IDS_PER_QUERY == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANKS, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, vocabulary, packed=True).select(
        "doc_id",
        (F.length("token_ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarise each record.

    Revisit records have no payload, so their size and digest come from the referenced response.
    """
    archives = write_archives(
        read_table(spark, data_dir, "pages"), generate_scratch_path(spark, "warc")
    )
    fields = F.col("fields")
    records = materialize(
        read_archives(archives).select(
            fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "sha1")
    revisited_responses = revisits.groupBy("response").agg(
        F.count("*").alias(KEY_ROW_COUNT_COLUMN)
    )
    revisited_responses = materialize(
        revisited_responses.join(response_lookup, "response")
    )
    resolved_revisits = join_salted(
        revisits, revisited_responses, "response", ["page_id"]
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a fifth of the labels."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(in_fold(**_QUALITY_TEST_FOLD), MIN_QUALITY_SCORE)
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels outside the test fold."""
    labels = read_training_labels(
        spark, data_dir, "quality", in_fold(**_QUALITY_TEST_FOLD)
    )
    return train_quality(read_table(spark, data_dir, "documents"), labels)


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _array_size(array_col: Column) -> Column:
    return F.size(array_col).cast("long")
