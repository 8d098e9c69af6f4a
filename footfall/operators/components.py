"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and each iteration roughly halves the length of a path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import MAX_HOT_KEYS, NUM_SALTS, salted_join
from footfall.sources.storage import make_alternating_stager


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each `node` with the minimum node of its `component`. The minimum nodes themselves are omitted."""
    oriented_edges = edges.where(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    checkpoint = make_alternating_stager(edges.sparkSession)
    oriented_edges = checkpoint(oriented_edges.distinct())
    while (hubs := _hubs_unless_converged(oriented_edges)) is not None:
        oriented_edges = checkpoint(
            _small_star(_large_star(oriented_edges, hubs), hubs)
        )
    return oriented_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _hubs_unless_converged(edges: DataFrame) -> list | None:
    """Return the high-degree nodes to salt next iteration, or None once every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    # All non-hub nodes share a single group with a null key.
    hub_stats = degrees.groupBy(
        F.when(F.col("links") >= NUM_SALTS, F.col("node")).alias("hub")
    ).agg(
        F.max("links").alias("links"),
        F.expr("bool_or(is_high = 1 AND links > 1) AS tangled"),
    )
    top_groups = (
        hub_stats.orderBy(F.desc("tangled"), F.desc("links"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return (
        [row.hub for row in top_groups if row.hub is not None]
        if any(row.tangled for row in top_groups)
        else None
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hubs: list) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _min_neighbours(edges, "low"), "low", "high", hubs, "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hubs: list) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges, "high"), "high", "low", hubs)
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
