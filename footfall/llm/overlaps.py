"""Exact set similarity join that finds edges between components without materialising candidate pairs.

Candidates are pruned with prefix and positional filtering, following Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). Here the filters are applied between a set and a block of sets. The remaining
candidates from two blocks form a tile, which a single task compares using matrix multiplication.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.prefix_sums import with_prefix_sum
from footfall.llm.tasks import ship_library
from footfall.operators.skew import find_hot_keys, salted_join, sample_for_hot_keys
from footfall.sources.storage import stage

# Maximum sets and shingles per block. The shingle limit excludes the block's last set.
BLOCK_SETS = 256
BLOCK_SHINGLES = 2**20

# Floating-point tolerance, so that pairs exactly on a bound are not pruned.
EPSILON = 1e-6

_MATRIX_COLUMNS = 4096


def min_required_overlap(weight, other_weight, threshold: float):
    """Return the overlap two sets of these sizes need to meet a Jaccard threshold. Accepts columns or arrays."""
    return (weight + other_weight) * (threshold / (1 + threshold)) - EPSILON


def find_shared_entries(entries: DataFrame, key: str) -> tuple[DataFrame, list]:
    """Return the entries whose key is shared by multiple nodes (with the node `count`), and the hot keys."""
    hot_keys = find_hot_keys(sample_for_hot_keys(entries), key)
    return (
        salted_join(
            entries,
            entries.groupBy(key).count().where("count > 1"),
            key,
            "node",
            hot_keys,
        ),
        hot_keys,
    )


def find_component_edges(
    nodes: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return enough (`component`, `other`) edges to connect all components that contain similar sets.

    Each `node` has a `component` and a `weight`, the size of its `shingles` in `shingle_sets`. Nodes are packed into
    blocks in `home` order. This does not affect the result, but keeping similar nodes adjacent yields fewer tiles.
    """
    padded_weight = F.greatest("weight", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    with_offsets = with_prefix_sum(nodes, [], ["home", "node"], padded_weight)
    blocks = with_offsets.selectExpr(
        "node", "component", "weight", f"before div {BLOCK_SHINGLES} AS block"
    )
    block_sets = stage(blocks.join(shingle_sets, "node"))
    tiles = (
        _seats(block_sets, threshold)
        .join(block_sets.select("node", "component", "shingles"), "node")
        .groupBy("tile")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, threshold)

    ship_library(shingle_sets.sparkSession)
    return tiles.applyInArrow(find_edges, "component bigint, other bigint")


def _seats(placed: DataFrame, threshold: float) -> DataFrame:
    """Assign each `node` to every `tile` where it may match a node from another component.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by their suffix lengths from
    the first shared shingle. Each shingle's `reach` is the maximum weight of a matching set for which it is that
    first shared shingle. The smaller set of a pair needs `reach >= weight`, which holds only for a short prefix.
    """
    entries, hot_keys = find_shared_entries(
        placed.withColumn("shingle", F.explode("shingles")).drop("shingles"), "shingle"
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = entries.withColumn(
        "reach", suffix_length * (1 + 1 / threshold) - F.col("weight") + EPSILON
    ).drop("count")
    probe_prefix = stage(ranked.where(F.col("reach") >= threshold * F.col("weight")))
    index_prefix = probe_prefix.where("reach >= weight")

    bound_aggs = [
        F.min("weight").alias("least_weight"),
        F.max("reach").alias("greatest_reach"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_component"
        ),
    ]
    is_candidate = "least_weight <= reach AND weight <= greatest_reach AND component IS DISTINCT FROM only_component"
    index_bounds = index_prefix.groupBy(
        "shingle", F.col("block").alias("opposite")
    ).agg(*bound_aggs)
    probe_hits = salted_join(
        probe_prefix, index_bounds, "shingle", "node", hot_keys
    ).where(is_candidate)
    probe_groups = probe_hits.groupBy(
        "shingle", F.col("opposite").alias("block"), F.col("block").alias("opposite")
    )
    index_hits = index_prefix.join(
        probe_groups.agg(*bound_aggs), ["shingle", "block"]
    ).where(is_candidate)
    tile = F.sort_array(F.array("block", "opposite")).alias("tile")
    return (
        probe_hits.select("node", tile)
        .union(index_hits.select("node", tile))
        .distinct()
    )


def _find_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges from each component to the smallest component id it is connected to within the tile."""
    shingle_sets = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy()
    weights = shingle_sets.value_lengths().to_numpy()
    adjacency = _pairwise_overlaps(shingle_sets) >= min_required_overlap(
        weights[:, None], weights, threshold
    )
    adjacency |= components[:, None] == components
    labels = components
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return pa.table({"component": components, "other": labels}).filter(
        labels < components
    )


def _pairwise_overlaps(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    _, columns, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[columns]
    rows = pc.list_parent_indices(sets).to_numpy()[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        in_chunk = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        matrix = np.zeros((len(sets), columns[in_chunk].max() - start + 1), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps
