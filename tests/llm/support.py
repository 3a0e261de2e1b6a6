"""Test corpus builders and reference implementations of the operators. All texts are synthetic."""

import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import make_df
from tillflow.schemas import INT, LONG, STRING, build_schema

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
LABEL_SCHEMA = build_schema(doc_id=LONG, label=INT)
BENCHMARK_ITEM_SCHEMA = build_schema(item_id=LONG, text=STRING)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "one",
    "nul\0byte",
    "İé 茶 😀 x",
    "z" * 70_000,
]


def document(
    doc_id: int | None, text: str | None, source: str | None = "site"
) -> tuple:
    return doc_id, text, None, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, DOCUMENT_SCHEMA, (document(*row) for row in enumerate(texts)))


def with_conflicting_columns(docs: DataFrame, *col_names: str) -> DataFrame:
    """Add the given columns, ones that collide with operator internals, and a dotted column."""
    extra_cols = [
        "_result",
        "_cuts",
        "_matches",
        "_earlier",
        "_removed",
        "pos",
        "col",
        "a.b",
    ]
    return docs.withColumns(dict.fromkeys([*col_names, *extra_cols], F.lit("extra")))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def words(rng: Random, num_words: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def random_text(rng: Random, num_words: int, vocab_size: int = 10**6) -> str:
    return " ".join(words(rng, num_words, vocab_size))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + size]) for start in starts}


def brute_force_components(
    texts: list[str | None], shingle_size: int, threshold: str
) -> list[int]:
    """Label each text with the lowest index in its component using all-pairs Jaccard similarity."""
    shingle_sets, labels = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and (intersection_size := len(left & right)):
            if Fraction(intersection_size, len(left | right)) >= Fraction(threshold):
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
