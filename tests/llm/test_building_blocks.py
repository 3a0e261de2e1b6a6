import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import lower_ascii
from tests.support.compare import collect_rows
from tillflow.llm.hashing import HashTable, mix64
from tillflow.llm.tasks import map_groups, iter_slices
from tillflow.llm.words import PUNCTUATION_TRANSLATION, Words
from tillflow.session import settings

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "7", " ", "-", "\n", "\0", "abcdefgh", "x" * 63]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [re.findall(pattern, lower_ascii(text)) for text in texts]

    words = Words.of(pa.array(["skipped", *texts])[1:], PUNCTUATION_TRANSLATION)

    all_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@given(st.sets(st.integers(1, 500)))
def test_hash_table_returns_stored_value_or_default(stored_keys):
    values = np.array(sorted(stored_keys), np.int64)
    lookup_keys = np.arange(1, 501)

    actual = HashTable(mix64(values), values, default=-1).get(mix64(lookup_keys))

    assert actual.tolist() == [key if key in stored_keys else -1 for key in lookup_keys]


def test_iter_slices_bounds_slice_size_without_splitting_texts():
    texts = [
        "x" * size for size in (0, 400_000, 400_000, 3_000_000, 5, 900_000, 900_000)
    ]

    batches = [batch.to_pylist() for (batch,) in iter_slices(pa.array(texts))]

    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[1:])) < 2**20 for batch in batches)


def test_map_groups_reassembles_groups_spanning_arrow_batches(spark):
    df = spark.range(100).withColumn("key", F.floor(F.sqrt("id")))
    schema = pa.schema({"key": pa.int64(), "size": pa.int64()})

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        sizes = collect_rows(
            map_groups(df, "key", lambda group: [(group["key"][0], len(group))], schema)
        )

    assert sizes == [(key, 2 * key + 1) for key in range(10)]
