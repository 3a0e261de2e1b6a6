from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    document,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tillflow.llm import bpe
from tillflow.llm.queries import RANKS
from tillflow.llm.tables import resolve_tokenizer_path
from tillflow.schemas import INT, LONG, build_schema


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write an export that exercises every stage; return its path and the expected texts by ID."""
    rng = Random(13)
    export_dir = tmp_path_factory.mktemp("planted")
    clean_texts = dict(enumerate(random_text(rng, 300, 2000) for _ in range(60)))
    benchmark_text = random_text(rng, 14, 2000)
    footer = random_text(rng, 8, 2000)
    low_quality_texts = {
        100 + i: random_text(rng, 300, 2000).replace(" ", "### ") for i in range(30)
    }
    texts = {
        **clean_texts,
        **low_quality_texts,
        **{i: f"{clean_texts[i]}\n{footer}" for i in range(10, 16)},
        **{200 + i: clean_texts[20] for i in range(6)},
        30: f"{clean_texts[30]} {benchmark_text}",
        210: f"{clean_texts[21]} w1",
        211: clean_texts[22],
        220: f"{benchmark_text} {random_text(rng, 50, 2000)}",
    }
    rows = [
        document(doc_id, text, f"site {doc_id % 7}") for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in clean_texts))
        for doc_id in [*clean_texts, *low_quality_texts]
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        f"{export_dir}/documents.parquet"
    )
    make_df(spark, build_schema(doc_id=LONG, quality=INT), labels).write.parquet(
        f"{export_dir}/labels.parquet"
    )
    make_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, benchmark_text)]).write.parquet(
        f"{export_dir}/benchmark.parquet"
    )
    return str(export_dir), clean_texts | {10: texts[10], 30: f"{clean_texts[30]} "}


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, planted):
    export_dir, expected = planted

    encoded_df = corpus_pipeline.run(spark, export_dir)

    decoded_df = bpe.decode(
        encoded_df, bpe.Vocabulary.read(resolve_tokenizer_path(RANKS))
    )
    assert collect_rows(decoded_df, "doc_id", "decoded", "round_trips") == [
        (doc_id, text.encode(), True) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    export_dir, clean_texts = planted
    rows = [
        document(None, clean_texts[0], None),
        *(document(*row) for row in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows * 2), "score", "kept", "spans", "token_ids"
    )

    result_df = stage(spark, docs, export_dir)

    if name == "bpe_encoding":
        assert collect_rows(result_df, "round_trips") == [(True,)] * len(rows) * 2
    else:
        assert result_df.dtypes == docs.dtypes
        output_rows = set(collect_rows(result_df))
        assert (
            set(collect_rows(docs.filter(F.isnull("doc_id"))))
            <= output_rows
            <= set(collect_rows(docs))
        )
    assert stage(spark, docs.limit(0), export_dir).collect() == []
