"""Approximate nearest neighbour search using multi-probe p-stable LSH.

Vectors are sharded by id, and each shard holds all the hash tables for its vectors, so a hot bucket
can't overload a single task. Queries are sent to every shard in blocks. Within a shard, each query
probes its buckets, merges the candidates from all tables, and ranks them by exact distance. Only a
bounded tuning sample is collected to the driver, and no vectors are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import from_matrix, concat_ranges, to_matrix
from tillflow.llm.pstable import HashTables
from tillflow.llm.tasks import map_batches, configure_workers
from tillflow.operators.columns import create_empty_df, on_all_tasks
from tillflow.operators.grouping import top_per_group
from tillflow.workspace import materialize

_TABLES, _FUNCTIONS = 24, 14
# Initial slot width, as a multiple of the 75th percentile neighbour distance.
_WIDTH_PER_DISTANCE = 3.0
_MAX_PROBES = 128

_QUERIES_PER_BLOCK = 2048
# Probe keys take many times more space than the query, so workers emit them in small batches.
_QUERIES_PER_BATCH = 256

_PROBE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.list_(pa.float64()),
        "probes": pa.list_(pa.int64()),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """Indexed vectors with their shard count, LSH tables and number of probes per table."""

    vectors: DataFrame
    shards: int
    tables: HashTables
    probes: int


def build_index(
    vectors: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.98,
    sample_size: int = 200,
    shard_components: int = 2**20,
) -> VectorIndex:
    """Index each valid ``embedding`` by ``vec_id``, tuned for the target ``recall`` at ``k``.

    Slot width and probe count are tuned on the exact neighbours of ``sample_size`` vectors,
    computed over all rows. Duplicate rows count once. Rows with a null id are dropped, as are
    vectors that are null or zero, contain a null or non-finite value, or don't have the most
    common length.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        1,
    )
    indexed = valid_vectors.where(F.size("embedding") == dimensions)
    num_shards = math.ceil(count * (dimensions + _TABLES) / shard_components)
    sample = materialize(
        _as_queries(indexed.orderBy(F.xxhash64("vec_id")).limit(sample_size))
    )
    ground_truth = (
        _nearest(indexed, num_shards, sample, k)
        .join(sample, "query_id")
        .join(indexed, "vec_id")
    )
    pairs = (
        ground_truth.select("query", "embedding", "score")
        .where(F.col("score") > 0)
        .toArrow()
    )
    return VectorIndex(
        indexed, num_shards, *_tune_hash_tables(pairs, dimensions, recall)
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries have ``vec_id`` and ``embedding`` columns and are validated like indexed vectors. The
    score is the exact Euclidean distance. Ranks start at 1, ties go to the lower id, and a query
    never matches its own id. Queries with fewer than ``k`` candidates fall back to brute force.
    """
    valid_queries = _prepare_queries(index, queries)
    query_probes = map_batches(
        valid_queries, partial(_with_probes, index.tables, index.probes), _PROBE_SCHEMA
    )
    results = materialize(
        _nearest(index.vectors, index.shards, query_probes, k, index.tables)
    )
    complete_ids = results.where(F.col("rank") == k).select("query_id")
    fallback_queries = materialize(
        valid_queries.join(complete_ids, "query_id", "left_anti")
    )
    complete_results = results.join(complete_ids, "query_id", "left_semi")
    return complete_results.union(
        _nearest(index.vectors, index.shards, fallback_queries, k)
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall at ``k`` of ``search`` against brute-force ground truth."""
    ground_truth = _nearest(
        index.vectors, index.shards, _prepare_queries(index, queries), k
    )
    results = search(index, queries, k).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    hits = ground_truth.join(results, ["query_id", "vec_id"], "left")
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero).distinct()


def _as_queries(vectors: DataFrame) -> DataFrame:
    return vectors.toDF("query_id", "query")


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries).where(
        F.size("embedding") == len(index.tables.directions)
    )
    return materialize(_as_queries(valid_queries))


def _tune_hash_tables(
    pairs: pa.Table, dimensions: int, recall: float
) -> tuple[HashTables, int]:
    """Return hash tables and the fewest probes per table that reach ``recall`` on the true pairs."""
    if len(pairs) == 0:
        return HashTables.random(dimensions, 1.0, _TABLES, _FUNCTIONS), 1
    queries, query_indices = np.unique(
        to_matrix(pairs["query"]), axis=0, return_inverse=True
    )
    width = _WIDTH_PER_DISTANCE * np.quantile(pairs["score"], 0.75)
    while True:
        tables = HashTables.random(dimensions, width, _TABLES, _FUNCTIONS)
        probes = tables.probes(queries, _MAX_PROBES)
        buckets = tables.buckets(to_matrix(pairs["embedding"]))
        hits = [
            (probes[query].T == keys).any(axis=1)
            for query, keys in zip(query_indices, buckets)
        ]
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= min(
            recall, 1.0
        )
        if meets_recall.any():
            return tables, int(meets_recall.argmax()) + 1
        width *= 1.25


def _with_probes(
    tables: HashTables, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            ids, queries = batch[start : start + _QUERIES_PER_BATCH].columns
            keys = tables.probes(to_matrix(queries), probes).reshape(len(ids), -1)
            yield {"query_id": ids, "query": queries, "probes": from_matrix(keys)}


def _nearest(
    vectors: DataFrame,
    num_shards: int,
    queries: DataFrame,
    k: int,
    tables: HashTables | None = None,
) -> DataFrame:
    """Return each query's top ``k`` from its probed buckets, or by brute force without ``tables``."""
    spark = vectors.sparkSession
    configure_workers(spark)
    num_blocks = math.ceil(queries.count() / _QUERIES_PER_BLOCK)

    def hash_partition(column: str, num_partitions: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")

    def replicate(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        tiled = df.select("*", block.alias("block"), shard.alias("shard"))
        return on_all_tasks(tiled, "block", "shard").groupBy("block", "shard")

    results = create_empty_df(spark, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    if num_blocks:
        results = (
            group_by_tile(
                queries, hash_partition("query_id", num_blocks), replicate(num_shards)
            )
            .cogroup(
                group_by_tile(
                    vectors, replicate(num_blocks), hash_partition("vec_id", num_shards)
                )
            )
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, k, tables),
                results.schema,
            )
        )
    top_k = top_per_group(results, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, tables: HashTables | None
) -> pa.Table:
    if len(block) == 0 or len(shard) == 0:
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = to_matrix(shard["embedding"])
    if tables:
        candidate_masks = map(
            _BucketIndex(tables.buckets(vectors)).members, to_matrix(block["probes"])
        )
    else:
        candidate_masks = [np.ones(len(ids), bool)] * len(block)
    query_ids = block["query_id"].to_numpy()
    queries = to_matrix(block["query"])
    results = []
    for query_id, query, is_candidate in zip(query_ids, queries, candidate_masks):
        candidates = np.flatnonzero(is_candidate & (ids != query_id))
        differences = vectors[candidates] - query
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        top_k = _smallest_k_indices(distances, k)
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, breaking ties by lowest index."""
    cutoff = np.partition(values, k)[k] if len(values) > k else math.inf
    candidates = np.flatnonzero(values <= cutoff)
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]


class _BucketIndex:
    """A shard's hash tables, stored as sorted bucket keys for binary search."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, axis=None)
        self._size, num_tables = keys.shape
        self._keys = keys.ravel()[order]
        self._vectors = order // num_tables

    def members(self, probes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the vectors in any of the probed buckets."""
        starts, ends = (
            np.searchsorted(self._keys, probes, side) for side in ("left", "right")
        )
        is_member = np.zeros(self._size, bool)
        is_member[self._vectors[concat_ranges(starts, ends)]] = True
        return is_member
