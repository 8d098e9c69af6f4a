"""Predefined corpus jobs over a folder containing the `documents`, `pages`, `labels` and `benchmark` tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import read_table
from footfall.llm.decontamination import find_leaks
from footfall.llm.fingerprints import fingerprint_documents
from footfall.llm.identifiers import BASE_KINDS
from footfall.llm.licences import scan_licences
from footfall.llm.mixing import MixPlan, plan_mix
from footfall.llm.near_duplicates import find_near_duplicate_clusters
from footfall.llm.personal_data import find_personal_data
from footfall.llm.token_store import read_tokens, write_tokens
from footfall.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from footfall.llm.url_filter import ALLOW, BLOCK, classify_urls
from footfall.llm.warc import read_warc, write_warc
from footfall.sources.storage import scratch_path

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted Jaccard threshold of 0.8."""
    return find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default data mix."""
    return build_default_mix(read_table(spark, data_dir, "documents")).shares()


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's paragraph fingerprint for comparison with later versions."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the blocklist globs."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read back each record's metadata."""
    folder = folder or str(scratch_path(spark, "archive"))
    write_warc(read_table(spark, data_dir, "pages"), folder, datetime.now(UTC))
    records = read_warc(spark, folder).where("record_type != 'warcinfo'")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's format-validated PII spans, plus a list of all its spans."""
    findings = find_personal_data(
        read_table(spark, data_dir, "documents")
    ).by_document()
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% of an item's words to differ."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences that each document matches or contains."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents' token ids, then read them back and return each document's offset, length and checksum."""
    return store_and_verify(read_table(spark, data_dir, "documents"), folder)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_default_toxicity_model(
        docs, read_table(spark, data_dir, "labels")
    ).scores(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 5, 2 and 1, a 150% word budget and at most two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), volume=1.5, max_epochs=2)


def train_default_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out a third of the labels for evaluation."""
    return train_toxicity(docs, labels.where(~_is_held_out()))


def store_and_verify(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and summarise it. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or str(scratch_path(docs.sparkSession, "tokens"))
    write_tokens(
        docs,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    tokens = read_tokens(docs.sparkSession, folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
