"""Near-duplicate document detection using a multi-index Hamming join of MinHash signatures.

Every pair whose signatures are within the layout's radius is either compared on its full shingle
sets or already connected through other edges. Pairs are never enumerated, because one duplicate
group may be a third of the corpus. Instead, documents are compared within bounded-size partitions
(``cell``), and each cell emits only the edges of a spanning forest:

1. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Assign documents that share a join key to a home partition, based on the lowest id they share a
   key with. Oversized partitions are salted twice, with different seeds, so that their cells
   overlap. This connects most groups, including very large ones, in linear time.
3. Run a tiled Hamming join on buckets that still contain multiple components. A bucket's largest
   component isn't compared with itself. Candidate pairs are verified in a cell keyed by their two
   home partitions.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    lengths_to_offsets,
    from_matrix,
    concat_ranges,
    to_matrix,
)
from tillflow.llm.hot_keys import KEY_ROW_COUNT_COLUMN, join_salted
from tillflow.llm.minhash import SignatureLayout, shingle_sets
from tillflow.llm.tasks import (
    map_groups,
    run_offsets,
    sliced_udf,
    sanitize_text,
    with_struct_fields,
)
from tillflow.operators.graph import connected_components
from tillflow.workspace import materialize

_MINHASH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "signature": pa.list_(pa.int64()),
    }
)
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
_CANDIDATE_GROUP_SCHEMA = pa.schema(
    {"home": pa.int64(), "other_home": pa.int64(), "ids": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria: shingle sets must have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. ``miss_rate`` is the false negative
    rate at the threshold; more similar pairs are missed far less often. Pairs below the threshold
    never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or self.miss_rate <= 0:
            raise ValueError(f"{self} is out of range")

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, so rounding doesn't exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def layout(self) -> SignatureLayout:
        """The signature layout for this threshold and miss rate."""
        return SignatureLayout.for_threshold(self.fraction, self.miss_rate)


@dataclass(frozen=True)
class TaskSizes:
    """Approximate partition and tile sizes. These bound task memory without affecting results."""

    home_documents: int = 256
    home_shingles: int = 500_000
    tile_signatures: int = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the lowest id in the connected component, and that document is kept. A text
    shorter than a shingle counts as one shingle. Null or blank texts never match. Rows with a null
    id never match either; they are kept with a null component. Duplicate rows get the same result.
    Rows with the same id but different text may cause their groups to merge.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    signatures = materialize(_compute_signatures(texts, config))
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    unique_docs = materialize(
        signatures.filter(is_matchable)
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias(KEY_ROW_COUNT_COLUMN))
    )
    components = _find_components(unique_docs, texts, config, sizes)
    groups = materialize(
        unique_docs.join(components, "doc_id", "left").select(
            "set_digest",
            KEY_ROW_COUNT_COLUMN,
            F.coalesce("component", "doc_id").alias("component_id"),
        )
    )
    grouped = join_salted(
        signatures.filter(is_matchable), groups, "set_digest", ["doc_id"]
    )
    unmatchable = signatures.filter(~is_matchable).withColumn(
        "component_id", F.col("doc_id")
    )
    is_kept = F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept")
    return grouped.unionByName(unmatchable).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows ``find_near_duplicate_groups`` keeps, deduplicated, with columns unchanged."""
    id_stats = (
        find_near_duplicate_groups(docs, config)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicate_ids = materialize(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    repeated_docs = docs.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    deduplicated = unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))
    column_order_template = docs.limit(0)
    return column_order_template.unionByName(deduplicated)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    layout = config.layout

    def minhash(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, config.shingle_words)
        sizes = list(map(len, sets))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        columns = [pa.array(sizes), pa.array(digests), from_matrix(layout.sign(sets))]
        return pa.StructArray.from_arrays(columns, _MINHASH_TYPE.names)

    return with_struct_fields(
        texts, sliced_udf(texts.sparkSession, minhash, _MINHASH_TYPE)("text")
    ).drop("text")


def _find_components(
    unique_docs: DataFrame, texts: DataFrame, config: SimilarityConfig, sizes: TaskSizes
) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` that is connected to a lower id."""
    keys = config.layout.keys(unique_docs)
    bucket_size = F.count("*").alias(KEY_ROW_COUNT_COLUMN)
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), bucket_size)
    shared_buckets = materialize(buckets.filter(F.col(KEY_ROW_COUNT_COLUMN) > 1))
    bucket_entries = materialize(join_salted(keys, shared_buckets, "key", ["doc_id"]))
    candidates = materialize(
        _assign_home_partitions(bucket_entries, unique_docs, sizes)
        .join(texts, "doc_id")
        .distinct()
    )

    cells = F.explode(F.array_distinct(F.array("home", "second_home")))
    initial_components = connected_components(
        _links(candidates.withColumn("cell", cells), config)
    )
    members = candidates.join(
        initial_components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "home",
        "signature",
        F.coalesce("component", "doc_id").alias("component"),
    )
    tiles = _replicate_to_tiles(
        bucket_entries.drop("leader"), materialize(members), sizes.tile_signatures
    )
    candidate_groups = map_groups(
        tiles,
        "tile",
        partial(_find_candidate_pairs, config.layout),
        _CANDIDATE_GROUP_SCHEMA,
    )
    cell_assignments = (
        candidate_groups.groupBy(F.xxhash64("home", "other_home").alias("cell"))
        .agg(F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))
        .select("cell", F.explode("ids").alias("doc_id"))
    )
    edges = _links(cell_assignments.join(candidates, "doc_id"), config).union(
        initial_components
    )
    return connected_components(edges).toDF("doc_id", "component")


def _assign_home_partitions(
    bucket_entries: DataFrame, unique_docs: DataFrame, sizes: TaskSizes
) -> DataFrame:
    """Return ``signature``, ``home`` and ``second_home`` for each document that shares a join key."""
    weight = F.greatest(
        "n_shingles", F.lit(sizes.home_shingles // sizes.home_documents)
    )
    weighted_docs = materialize(
        bucket_entries.groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
        .join(unique_docs, "doc_id")
        .select("doc_id", "leader", "signature", weight.alias("room"))
    )
    partition_counts = weighted_docs.groupBy("leader").agg(
        F.ceil(F.sum("room") / sizes.home_shingles).alias("homes"),
        F.count("*").alias(KEY_ROW_COUNT_COLUMN),
    )
    oversized_groups = materialize(partition_counts.filter(F.col("homes") > 1))

    def partition_key(deal: int) -> Column:
        return F.xxhash64("leader", _part(F.coalesce("homes", F.lit(1)), deal))

    return join_salted(
        weighted_docs, oversized_groups, "leader", ["doc_id"], "left"
    ).select(
        "doc_id",
        "signature",
        partition_key(1).alias("home"),
        partition_key(2).alias("second_home"),
    )


def _part(num_partitions: Column | str, deal: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(deal)), num_partitions)


def _replicate_to_tiles(
    bucket_entries: DataFrame, members: DataFrame, side: int
) -> DataFrame:
    """Replicate the members of multi-component buckets to each ``tile`` they belong to.

    Each bucket is split into a grid. Rows partition the members outside its largest component
    (flagged ``outsider``) and columns partition all members, so every (outsider, member) pair
    appears in at least one tile.
    """
    labelled_entries = bucket_entries.join(
        members.select("doc_id", "component"), "doc_id"
    )
    unresolved_buckets = (
        labelled_entries.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "component")).component.alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / side).alias("rows"),
            F.ceil(F.sum("count") / side).alias("columns"),
            F.sum("count").alias(KEY_ROW_COUNT_COLUMN),
        )
        .filter(F.col("rows") > 0)
    )

    def index_range(count_column: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1)

    row = _part("rows", deal=3)
    column = _part("columns", deal=4)
    column_tiles = F.transform(
        index_range("rows"), lambda i: F.xxhash64("key", i, column)
    )
    row_tiles = F.transform(index_range("columns"), lambda j: F.xxhash64("key", row, j))
    is_outside_largest = F.col("component") != F.col("largest")
    tiles = F.when(
        is_outside_largest, F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    return (
        join_salted(bucket_entries, materialize(unresolved_buckets), "key", ["doc_id"])
        .join(members, "doc_id")
        .select(
            *members.columns,
            is_outside_largest.alias("outsider"),
            F.explode(tiles).alias("tile"),
        )
    )


def _find_candidate_pairs(layout: SignatureLayout, tile: pa.RecordBatch) -> list[tuple]:
    """Return ids in candidate pairs not yet compared or connected, grouped by home partition pair."""
    ids, partitions, components = (
        tile[name].to_numpy() for name in ("doc_id", "home", "component")
    )
    probe_rows = np.flatnonzero(tile["outsider"])
    needs_check = (partitions[probe_rows, None] != partitions) & (
        components[probe_rows, None] != components
    )
    if not needs_check.any():
        return []
    signatures = to_matrix(tile["signature"])
    is_candidate = np.zeros((len(ids), len(ids)), bool)
    is_candidate[probe_rows] = needs_check & layout.within_radius(
        signatures[probe_rows], signatures
    )
    is_candidate = is_candidate | is_candidate.T
    candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
    candidate_groups = []
    for left_rows in _group_by_home_partition(candidate_rows, partitions):
        for right_rows in _group_by_home_partition(
            np.flatnonzero(is_candidate[left_rows].any(axis=0)), partitions
        ):
            candidate_groups.append(
                (
                    *sorted([partitions[left_rows[0]], partitions[right_rows[0]]]),
                    ids[right_rows],
                )
            )
    return candidate_groups


def _group_by_home_partition(
    rows: np.ndarray, partitions: np.ndarray
) -> list[np.ndarray]:
    sorted_rows = rows[np.argsort(partitions[rows])]
    return [
        sorted_rows[start:end]
        for start, end in pairwise(run_offsets(partitions[sorted_rows]))
    ]


def _links(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return verified edges (``node``, ``other``) spanning the components within each ``cell``."""
    cells = candidates.select("cell", "doc_id", "signature", "text")
    return map_groups(
        cells,
        "cell",
        partial(_find_spanning_edges, config, config.layout),
        _EDGE_SCHEMA,
    )


def _find_spanning_edges(
    config: SimilarityConfig, layout: SignatureLayout, cell: pa.RecordBatch
) -> list[tuple]:
    """Link documents to their component's root by breadth-first search, skipping visited ones."""
    ids = cell["doc_id"].to_numpy()
    signatures = to_matrix(cell["signature"])
    is_candidate = layout.within_radius(signatures, signatures)
    unvisited = is_candidate.sum(axis=1) > 1
    if not unvisited.any():
        return []
    shingle_index = _ShingleSetIndex(
        shingle_sets(cell["text"], config.shingle_words), config.fraction
    )
    edges = []
    for root in np.argsort(ids):
        queue = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in queue:
            matches = shingle_index.similar_to(
                node, np.flatnonzero(is_candidate[node] & unvisited)
            )
            unvisited[matches] = False
            queue.extend(matches)
        edges += [(ids[node], ids[root]) for node in queue[1:]]
    return edges


class _ShingleSetIndex:
    """Shingle sets, dictionary-encoded so that a one-to-many intersection takes a single lookup."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        shingles = pa.array(np.concatenate(sets)).dictionary_encode()
        self._numbers = shingles.indices.to_numpy()
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        self._is_marked = np.zeros(len(shingles.dictionary), bool)
        self._threshold = threshold

    def similar_to(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the query set meets the threshold."""
        if len(candidates) == 0:
            return candidates
        query_codes = self._numbers[self._bounds[query] : self._bounds[query + 1]]
        candidate_codes = self._numbers[
            concat_ranges(self._bounds[candidates], self._bounds[candidates + 1])
        ]
        self._is_marked[query_codes] = True
        intersection = np.diff(
            lengths_to_offsets(self._is_marked[candidate_codes])[
                lengths_to_offsets(self._sizes[candidates])
            ]
        )
        self._is_marked[query_codes] = False
        union = self._sizes[query] + self._sizes[candidates] - intersection
        return candidates[
            self._threshold.denominator * intersection
            >= self._threshold.numerator * union
        ]
