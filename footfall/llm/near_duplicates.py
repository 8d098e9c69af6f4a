"""Near-duplicate clustering with DartMinHash and locality-sensitive hashing (LSH).

Each text is represented as a bag of word shingles weighted by frequency. Two texts share an edge if their
weighted Jaccard similarity meets the threshold, and clusters are the connected components of that graph.

1. Compute signatures map-side and collapse exact duplicates into one node.
2. Bucket nodes by LSH band and compare each node only with its bucket's most central node.
3. Most buckets are now resolved. Nodes in the rest go through the exact similarity join in `overlaps`, where
   boilerplate shared by millions of texts adds no comparisons, so no bucket is capped or expanded into all pairs.

Every edge is verified against the full bags. With the default bands, the LSH false negative rate is three in
a million at a similarity of exactly 0.8, and seven in a billion at 0.85.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import keyed_texts, revise_rows
from footfall.llm.darts import WeightedSets, band_keys, compute_signatures
from footfall.llm.overlaps import (
    EPSILON,
    find_component_edges,
    min_required_overlap,
    find_shared_entries,
)
from footfall.llm.tasks import Columns, map_texts
from footfall.llm.words import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    positions_within_runs,
    mix64,
    split_words,
)
from footfall.operators.components import connected_components
from footfall.operators.lookups import bloom_semi_join
from footfall.operators.skew import (
    find_hot_keys,
    hot_keys_from_counts,
    salted_join,
    sample_for_hot_keys,
)
from footfall.operators.versions import latest_per_key
from footfall.sources.storage import stage, stage_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and all sizes positive: {self}"
            )

    def bags(self, texts: pa.Array) -> WeightedSets:
        """Return each text's distinct shingles and their counts. A text shorter than a shingle yields one shingle."""
        words = split_words(texts)
        padding = self.shingle_words - 1
        padded = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners] = words.hashes()
        lengths = np.maximum(words.lengths - padding, words.lengths > 0)
        starts = np.repeat(
            lengths_to_offsets(words.lengths + padding)[:-1], lengths
        ) + positions_within_runs(lengths)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = shingles * GOLDEN_GAMMA + padded[starts + offset]
        for text_shingles in np.split(shingles, lengths_to_offsets(lengths)[1:-1]):
            text_shingles.sort()
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        run_starts = np.flatnonzero(
            (shingles != np.roll(shingles, 1)) | (np.diff(text_indices, prepend=-1) > 0)
        )
        return WeightedSets(
            text_indices[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each text's total weight and its LSH bucket key for every band."""
        bags = self.bags(texts)
        keys = band_keys(
            compute_signatures(bags, len(texts), self.bands * self.band_size),
            self.bands,
        )
        return [
            _total_weights(bags, len(texts)),
            to_list_array(keys.reshape(-1), np.full(len(texts), self.bands)),
        ]

    def occurrences(self, texts: pa.Array) -> Columns:
        """Expand each bag into a set of numbered occurrences, reducing weighted Jaccard to unweighted Jaccard."""
        bags = self.bags(texts)
        numbered = np.repeat(mix64(bags.elements), bags.weights).view(
            np.int64
        ) + positions_within_runs(bags.weights)
        return [to_list_array(numbered, _total_weights(bags, len(texts)))]


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its cluster id (`class_id`) and a `keep` flag for the cluster representative.

    The smallest id is the representative and the cluster id; nulls sort last and the text digest breaks ties.
    Case and punctuation are ignored. Texts without words, including nulls, cluster only with identical texts.
    Duplicate rows get the same result, other columns are ignored, and empty input gives empty output.
    """
    return stage_result(
        docs.sparkSession,
        lambda: _assign_clusters(docs, config).select("key.doc_id", "class_id", "keep"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster from `find_near_duplicate_clusters`. Repeated rows are also deduplicated."""
    dup_keys = stage_result(
        docs.sparkSession, lambda: _keys_with_duplicates(_assign_clusters(docs, config))
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        ranked = rows.withColumn("rest", F.to_json(F.col("row").dropFields("text")))
        # Unlike an anti join, a left join is not pushed below the map-side deduplication.
        return (
            latest_per_key(ranked, ["key"], ["rest"])
            .join(dup_keys, "key", "left")
            .where("keep IS NOT FALSE")
        )

    return revise_rows(docs, dup_keys, deduplicate)


def _keys_with_duplicates(clusters: DataFrame) -> DataFrame:
    """Return the keys with rows to drop: all of the key's rows, or all but one if `keep` is true."""
    return (
        clusters.groupBy("key", "keep")
        .count()
        .where("NOT keep OR count > 1")
        .drop("count")
    )


def _total_weights(bags: WeightedSets, text_count: int) -> np.ndarray:
    return np.bincount(bags.owners, bags.weights, text_count).astype(np.int64)


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = keyed_texts(docs)
    sketches = stage(
        map_texts(texts, config.sketch, "weight bigint, buckets array<bigint>")
    )
    distinct_texts = sketches.groupBy("key.digest").agg(
        F.min("key.doc_id").alias("doc_id"),
        F.count("*").alias("count"),
        F.first("weight").alias("weight"),
        F.first("buckets").alias("buckets"),
    )
    nodes = stage(distinct_texts.withColumn("node", F.monotonically_increasing_id()))

    components = _find_components(texts, nodes, config)
    assigned = _with_component(nodes.select("node", "doc_id", "digest"), components)
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
        "first"
    )
    clusters = (
        assigned.groupBy("component")
        .agg(representative, F.count("*").alias("size"))
        .where("size > 1")
    )
    hot_components = find_hot_keys(sample_for_hot_keys(components), "component")
    with_representative = salted_join(
        assigned, clusters, "component", "node", hot_components, "left"
    )
    is_singleton = F.isnull("first")
    labels = with_representative.select(
        "digest",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("first.doc_id"))
        .alias("class_id"),
        (is_singleton | (F.col("first.digest") == F.col("digest"))).alias("first_text"),
    )
    joined = salted_join(
        sketches.select("key", "key.digest"),
        labels,
        "digest",
        "key",
        hot_keys_from_counts(nodes, "digest"),
    )
    return joined.select(
        "key",
        "class_id",
        F.expr("first_text AND key.doc_id <=> class_id").alias("keep"),
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    entries = nodes.where("weight > 0").select(
        "node", "weight", F.explode("buckets").alias("bucket")
    )
    shared, hot_buckets = find_shared_entries(entries, "bucket")
    # A widely copied original has more bucket collisions than any of its copies.
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = stage(shared.withColumn("centrality", centrality))
    bags = _shingles_for_nodes(texts, nodes.join(members, "node", "left_semi"), config)

    hubs = [
        row.centre.node
        for row in _select_bucket_centres(
            members.where(F.col("bucket").isin(hot_buckets))
        ).collect()
    ]
    centre_edges = _linked(
        _pairs_with_centres(members, hot_buckets, config.threshold),
        bags,
        hubs,
        config.threshold,
    )
    components = connected_components(centre_edges, "node", "other")
    merge_edges = find_component_edges(
        _find_unresolved_nodes(members, hot_buckets, components), bags, config.threshold
    )
    return connected_components(merge_edges.union(components), *merge_edges.columns)


def _shingles_for_nodes(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute `shingles` for the given nodes, filtering out other texts before the shuffle."""
    node_keys = nodes.select("node", F.struct("doc_id", "digest").alias("key"))
    node_texts = (
        bloom_semi_join(texts, node_keys.select("key"))
        .dropDuplicates(["key"])
        .join(node_keys, "key")
    )
    return stage(
        map_texts(
            node_texts.select("node", "text"),
            config.occurrences,
            "shingles array<bigint>",
        )
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _select_bucket_centres(members: DataFrame) -> DataFrame:
    return members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "weight")).alias("centre")
    )


def _pairs_with_centres(members: DataFrame, hot: list, threshold: float) -> DataFrame:
    pairs = salted_join(
        members, _select_bucket_centres(members), "bucket", "node", hot
    ).where("node != centre.node")
    similar_size = F.least(
        "weight", "centre.weight"
    ) + EPSILON >= threshold * F.greatest("weight", "centre.weight")
    return pairs.where(similar_size).select("node", F.col("centre.node").alias("other"))


def _linked(
    pairs: DataFrame, bags: DataFrame, hubs: list, threshold: float
) -> DataFrame:
    """Keep (`node`, `other`) pairs whose exact similarity meets the threshold. `hubs` are hot keys of `other`."""
    other_bags = bags.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")
    )
    joined = salted_join(
        pairs.distinct().join(bags, "node"), other_bags, "other", "node", hubs
    )
    min_overlap = min_required_overlap(
        F.size("shingles"), F.size("other_shingles"), threshold
    )
    return joined.where(
        F.size(F.array_intersect("shingles", "other_shingles")) >= min_overlap
    ).select("node", "other")


def _find_unresolved_nodes(
    members: DataFrame, hot: list, components: DataFrame
) -> DataFrame:
    """Return nodes in buckets that span multiple components and still contain uncompared pairs.

    `home` holds the node's largest such bucket and whether the node shares a component with that bucket's centre.
    """
    assigned = _with_component(members.where("count > 2"), components)
    is_mixed = F.min("component") < F.max("component")
    central = F.max(F.struct("centrality", "component"))["component"]
    mixed_buckets = (
        assigned.groupBy("bucket")
        .agg(is_mixed.alias("mixed"), central.alias("central"))
        .where("mixed")
    )
    unresolved = salted_join(assigned, mixed_buckets, "bucket", "node", hot).groupBy(
        "node", "component", "weight"
    )
    sort_key = F.struct(
        (F.col("component") == F.col("central")).alias("is_central"),
        "bucket",
        "component",
    ).alias("home")
    return unresolved.agg(F.max(F.struct("count", sort_key))["home"].alias("home"))
