"""Helpers for reading corpus tables and joining findings back to their documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.lookups import bloom_semi_join, bloom_anti_join

KEY_TYPE = "struct<doc_id: bigint, digest: binary>"

_HASH_BUCKETS = 2**62


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table: `documents`, `pages`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def clean_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a join key from the ID and text digest. Unlike the ID alone, it handles null and duplicate IDs."""
    return F.struct(doc_id(), F.unhex(F.sha2(clean_text(), 256)).alias("digest")).alias(
        "key"
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), clean_text().alias("text"))


def revise_rows(
    docs: DataFrame, findings: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents after `transform` has updated or dropped those whose `key` is in the stored findings.

    `transform` receives each `key` and the full `row` as a struct, which avoids column name collisions, and returns
    the `row`s to keep. It also receives a few Bloom filter false positives, which it must leave unchanged. All other
    documents pass straight through, so the corpus is not shuffled even if the findings are too large to broadcast.
    """
    keyed_df = docs.select(doc_id(), document_key(), F.struct("*").alias("row"))
    finding_ids_df = findings.select("key.doc_id")
    transformed_df = transform(
        bloom_semi_join(keyed_df, finding_ids_df).select("key", "row")
    )
    return (
        bloom_anti_join(keyed_df, finding_ids_df)
        .select("row")
        .union(transformed_df.select("row"))
        .select("row.*")
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each row's `doc_id` left-joined to its findings on the document key, with nulls where none match."""
    return (
        docs.select(doc_id(), document_key()).join(findings, "key", "left").drop("key")
    )


def deterministic_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the column values to a pseudorandom number in [0, 1) that is stable across reruns and retries."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_HASH_BUCKETS)) / (
        _HASH_BUCKETS * (1 + 2**-50)
    )
