"""Graph algorithms implemented as iterative joins that run until convergence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.columns import create_single_row_df
from tillflow.workspace import materialize

_JUMP_NODE = -1
_STEPS_PER_PASS = 8
_SALT_BUCKETS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), set each node's ``component`` to its minimum reachable node.

    The minimum node of each component is omitted. Alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until every component is
    a star. This takes few iterations even for long chains and never increases the edge count.
    """
    stars = materialize(_orient_edges(edges).distinct())
    while not _is_star_forest(stars):
        stars = materialize(_small_star(materialize(_large_star(stars))))
    return stars.toDF("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank over edges (``source``, ``target``, ``weight``).

    The random walk follows an edge with probability ``damping``; otherwise, or at a dangling node,
    it teleports to a random node. Teleports go through a virtual node, making each step a simple
    join and sum so that several steps run as one job. Iteration stops when the L1 change in ranks
    over a pass is below ``tolerance``.
    """
    indexed_nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    transitions = materialize(_build_transitions(indexed_nodes, edges, damping))
    ranks = create_single_row_df(
        nodes.sparkSession, id=F.lit(_JUMP_NODE).cast("long"), share=1.0
    )
    delta = 1.0
    while delta >= tolerance:
        previous_ranks = ranks
        for _ in range(_STEPS_PER_PASS):
            ranks = (
                transitions.join(ranks, "id")
                .groupBy(F.col("to").alias("id"))
                .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
            )
        ranks = materialize(ranks)
        delta = _l1_distance(previous_ranks, ranks)
    real_node_mass = (
        ranks.filter(F.col("id") != _JUMP_NODE).agg(F.sum("share")).scalar()
    )
    score = F.col("share") / real_node_mass
    return indexed_nodes.join(ranks, "id").select("node", score.alias("score"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``least``: the minimum neighbour of the ``node_col`` endpoint, or null if none is smaller.

    The join is salted to avoid skew on high-degree nodes, with one lookup per node and salt bucket.
    """
    min_neighbours = edges.groupBy(F.col("node").alias(node_col)).agg(
        F.min("other").alias("least")
    )
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("node", "other"), F.lit(_SALT_BUCKETS))
    )
    lookup = salted.select(node_col, "salt").distinct().join(min_neighbours, node_col)
    return salted.join(lookup, [node_col, "salt"], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    with_min = _with_min_neighbour(edges, "other")
    return with_min.select(
        "node", F.coalesce("least", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    with_min = _with_min_neighbour(edges, "node")
    return with_min.select(
        child.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("hangs", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("edges") > 1)).isEmpty()


def _build_transitions(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the transition probabilities (``id``, ``to``, ``chance``), including the virtual node."""
    jump_id = F.lit(_JUMP_NODE).cast("long")
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    sources = indexed_nodes.join(out_weights, "node", "left").withColumnRenamed(
        "node", "source"
    )
    edge_transitions = (
        edges.join(sources, "source")
        .join(indexed_nodes.toDF("target", "to"), "target")
        .select(
            "id", "to", (damping * F.col("weight") / F.col("total")).alias("chance")
        )
    )
    to_jump = sources.select(
        "id", jump_id, F.when(F.col("total").isNull(), 1).otherwise(1 - damping)
    )
    from_jump = indexed_nodes.select(
        jump_id, "id", damping / indexed_nodes.groupBy().count().scalar()
    )
    self_loop = create_single_row_df(
        edges.sparkSession, id=jump_id, to=jump_id, chance=1 - damping
    )
    return edge_transitions.union(to_jump).union(from_jump).union(self_loop)


def _l1_distance(previous: DataFrame, current: DataFrame) -> float:
    signed_ranks = current.unionByName(previous.withColumn("share", -F.col("share")))
    deltas = signed_ranks.groupBy("id").agg(F.abs(F.sum("share")).alias("change"))
    return deltas.agg(F.sum("change")).first()[0]
