"""Pipeline that converts raw documents into training-ready token IDs.

Each stage reads the previous stage's output. Results are materialized as Parquet in the shared scratch
directory, so upstream stages are not recomputed and losing an executor only reruns its own tasks. Once a
result is written, the stage's intermediate tables and the previous stage's output are cleaned up.

Null text is treated as empty, extra columns pass through regardless of name, and empty input gives empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_table
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.queries import (
    build_default_mix,
    train_default_toxicity_model,
    store_and_verify,
)
from footfall.session import build_session
from footfall.sources.storage import stage_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Duplicate rows are kept or dropped together."""
    return train_default_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. All empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to meet its budget. Empty texts are dropped."""
    return build_default_mix(docs).documents()


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token IDs for every row, including duplicates, and return their locations, lengths and checksums."""
    return store_and_verify(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", store_token_ids),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    The token store is written to `token_dir`, which must be a new directory, or to the scratch directory by default.
    """
    *cleaning_stages, store_stage = (stage_fn for _, stage_fn in STAGES)
    return _run_stages(
        [*cleaning_stages, partial(store_stage, folder=token_dir)], spark, sf_dir
    )


def _run_stages(
    stages: Sequence[Callable[..., DataFrame]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, last_stage = stages
    return stage_result(
        spark,
        lambda: last_stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="the folder that holds the tables documents, labels and benchmark"
    )
    parser.add_argument("tokens", help="a new folder for the token store")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data, options.tokens).selectExpr(
        "count(*)", "sum(n_tokens)"
    ).show()
