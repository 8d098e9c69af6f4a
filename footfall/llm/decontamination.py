"""Detect and remove documents that contain benchmark test items, verbatim or lightly edited.

An index of item segments is broadcast to the tasks that scan the corpus, so no text is shuffled and tasks emit
only verified leaks. Benchmarks of any size are processed in bounded blocks, with one corpus scan per block.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import (
    KEY_TYPE,
    keyed_texts,
    join_findings,
    revise_rows,
    clean_text,
)
from footfall.llm.edit_matching import WORD_SET_BYTES, PieceIndex
from footfall.llm.prefix_sums import with_prefix_sum
from footfall.llm.tasks import Columns, map_slices
from footfall.operators.frames import empty_frame, union_all
from footfall.sources.storage import stage, stage_result

_LEAK_SCHEMA = (
    f"key {KEY_TYPE}, item_id bigint, distance int, item_words int, end_word int"
)


@dataclass(frozen=True)
class LeakRule:
    """An item has leaked if a span of text differs from it in at most `error_rate` of its words, rounded down.

    Case and punctuation are ignored. Items with fewer than `min_words` words, such as 'Yes.', are too short to
    indicate a leak and never match. `block_bytes` limits the item data per scan and does not affect the result.
    """

    error_rate: float = 0.2
    min_words: int = 5
    block_bytes: int = 8 * 2**20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or min(self.min_words, self.block_bytes) < 1:
            raise ValueError(
                f"the error rate must be in [0, 1) and the sizes positive: {self}"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its `leaks` of benchmark items (`item_id`, `text`).

    Each leak holds the item ID, the word-level edit distance, the item length and the word offset at which the
    closest match ends in the document. Ties resolve to the first match. Null and empty texts never match on either
    side, and duplicate items count once. Duplicate documents get the same result, other columns are ignored, and
    an empty benchmark flags no documents.
    """
    leak = F.struct("item_id", "distance", "item_words", "end_word")
    leaks_df = (
        _match_benchmark(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )
    return join_findings(docs, leaks_df).select(
        "doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    contaminated_keys_df = stage_result(
        docs.sparkSession,
        lambda: _match_benchmark(docs, benchmark, rule).select("key").distinct(),
    )
    return revise_rows(
        docs,
        contaminated_keys_df,
        lambda df: df.join(contaminated_keys_df, "key", "left_anti"),
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    spark = docs.sparkSession
    items_df = (
        benchmark.select(F.col("item_id").cast("bigint"), clean_text().alias("text"))
        .where("text != ''")
        .distinct()
    )
    item_offsets_df = with_prefix_sum(
        items_df,
        [],
        ["item_id", "text"],
        F.greatest(F.octet_length("text"), F.lit(WORD_SET_BYTES)),
    )
    blocks_df = stage(
        item_offsets_df.withColumn("block", F.expr(f"before div {rule.block_bytes}"))
    )

    leak_dfs = [empty_frame(spark, _LEAK_SCHEMA)]
    for (block_id,) in blocks_df.select("block").distinct().collect():
        block = blocks_df.where(F.col("block") == block_id).toArrow()
        index = PieceIndex(
            block["text"].combine_chunks(), rule.error_rate, rule.min_words
        )
        broadcast_index = spark.sparkContext.broadcast(
            (block["item_id"].combine_chunks(), index)
        )
        leak_dfs.append(
            stage(
                map_slices(
                    keyed_texts(docs),
                    partial(_find_leaks_in_slice, broadcast_index),
                    _LEAK_SCHEMA,
                )
            )
        )
        broadcast_index.unpersist()
    return union_all(leak_dfs)


def _find_leaks_in_slice(shared: Broadcast, part: pa.RecordBatch) -> Columns:
    item_ids, index = shared.value
    matches = index.matches(part["text"])
    if not matches:
        return []
    text_indices, item_indices, distances, end_offsets = map(list, zip(*matches))
    return [
        part["key"].take(text_indices),
        item_ids.take(item_indices),
        distances,
        index.lengths[item_indices],
        end_offsets,
    ]
