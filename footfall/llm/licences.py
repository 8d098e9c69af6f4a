"""Licence detection by hashing the canonical form of a text.

Documents and known licences go through the same normalisation, loosely based on the SPDX matching guidelines, and
are joined on their digests. Matching is exact except for case, punctuation, layout, copyright lines and spelling
variants, so a licence with an extra clause, or a sentence that only mentions a licence, does not match.
"""

import re
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import keyed_texts, join_findings, clean_text
from footfall.llm.licence_catalogue import FAMILIES, known_digests, known_licences
from footfall.llm.tasks import Columns, map_texts
from footfall.llm.words import to_list_array, lengths_to_offsets, split_words
from footfall.sources.storage import stage

# Maps spelling variants to their canonical form.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noderivatives": "no derivatives",
    "noderivs": "no derivatives",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "organisation": "organization",
    "percent": "per cent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "sharealike": "share alike",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# Common notice prefixes, all normalised to "licensed under".
_LICENCE_PREAMBLE = re.compile(
    rb"(?:(?:this|the) (?:work|file|software|code|project|page|document|content|text|dataset) is )?"
    rb"(?:licensed|released|distributed|published|provided|available) under (?:the terms of )?(?:the |an? )?"
)
# Require a symbol or year after "copyright", so wrapped licence lines starting with "copyright notice" do not match.
_COPYRIGHT_LINE = r"(?i)^\W*(?:copyright\W*(?:\(c\)|©|\d{4}|year|yyyy)|©|\(c\)\W*\d{4}|all rights reserved\W*$)"
_LIST_MARKER = r"(?i)^\W*(?:\d{1,2}|[a-h])[.)]\s"


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's `doc_id`, full-text `licence` match, all matched `licences` and their strictest `family`.

    Each paragraph and line is looked up as well as the full text, which detects source file headers and article
    footers. `catalogue` has `licence`, `family` and `text` columns and defaults to the built-in catalogue; an
    optional hex `canonical_digest` overrides a row's text. If several licences share a text, all are listed and
    `licence` is the first in sort order. A family that is not in `FAMILIES` is treated as the strictest.

    Text that is null or has no words yields an empty `licences` and null `licence` and `family`. Duplicate rows
    get the same result, other columns are ignored, and empty input yields empty output.
    """
    lookup_df = (
        F.broadcast(_hash_catalogue(built_in_catalogue(docs.sparkSession)))
        if catalogue is None
        else _hash_catalogue(catalogue)
    )
    digests_df = map_texts(
        keyed_texts(docs), canonical_digests, "digests array<binary>"
    )
    matches = digests_df.select(
        "key", F.posexplode("digests").alias("unit", "digest")
    ).join(lookup_df, "digest")
    strictness = F.coalesce(
        F.nullifzero(F.array_position(F.lit(list(FAMILIES)), F.col("family"))),
        F.lit(99),
    )
    findings = matches.groupBy("key").agg(
        F.min(F.when(F.col("unit") == 0, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.max(F.struct(strictness, "family"))["family"].alias("family"),
    )
    return join_findings(docs, findings).withColumn(
        "licences", F.coalesce("licences", F.array())
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the catalogue of common software and Creative Commons licences. Append rows to detect others."""
    texts = pa.table(list(zip(*known_licences())), names=["licence", "family", "text"])
    digests = pa.table(
        list(zip(*known_digests())), names=["licence", "family", "canonical_digest"]
    )
    return spark.createDataFrame(
        pa.concat_tables([texts, digests], promote_options="default")
    )


def canonical_digests(texts: pa.Array) -> Columns:
    """Return the distinct digests of each full text, its paragraphs and its lines, in that order."""
    line_lists = pc.split_pattern(texts, "\n")
    raw_lines = line_lists.flatten()
    lines = list(
        zip(
            _canonicalize_lines(raw_lines),
            pc.match_substring_regex(raw_lines, r"\S").to_numpy(zero_copy_only=False),
        )
    )
    offsets = lengths_to_offsets(line_lists.value_lengths())
    return [
        [_compute_digests(lines[start:end]) for start, end in zip(offsets, offsets[1:])]
    ]


def _canonicalize_lines(lines: pa.Array) -> list[bytes]:
    lines = pc.if_else(pc.match_substring_regex(lines, _COPYRIGHT_LINE), "", lines)
    words = split_words(
        pc.replace_substring(
            pc.replace_substring_regex(lines, _LIST_MARKER, ""), "&", " and "
        )
    )
    variant_indices = pc.index_in(words.vocabulary, pa.array(list(_SPELLINGS)))
    canonical_vocab = pc.coalesce(
        pa.array(list(_SPELLINGS.values())).take(variant_indices), words.vocabulary
    ).cast(pa.binary())
    return (
        pc.binary_join(
            to_list_array(canonical_vocab.take(words.codes), words.lengths), b" "
        )
        .to_numpy(False)
        .tolist()
    )


def _compute_digests(lines: list[tuple[bytes, bool]]) -> list[bytes]:
    """Hash a text, its paragraphs and its lines from (canonical line, non-blank) pairs. Blank lines end paragraphs."""
    non_empty_lines = [line for line, _ in lines if line]
    paragraphs = [
        b" ".join(line for line, _ in group if line)
        for _, group in groupby(lines, key=lambda line: line[1])
    ]
    segments = dict.fromkeys(
        segment
        for segment in (b" ".join(non_empty_lines), *paragraphs, *non_empty_lines)
        if segment
    )
    return [
        blake2b(_normalize_phrases(segment), digest_size=16).digest()
        for segment in segments
    ]


def _normalize_phrases(segment: bytes) -> bytes:
    if preamble := _LICENCE_PREAMBLE.match(segment):
        segment = b"licensed under " + segment[preamble.end() :]
    return segment.replace(b"copyright owner", b"copyright holder")


def _hash_catalogue(catalogue: DataFrame) -> DataFrame:
    precomputed_digest = (
        F.unhex("canonical_digest")
        if "canonical_digest" in catalogue.columns
        else F.lit(None).cast("binary")
    )
    entries = catalogue.select(
        "licence",
        "family",
        precomputed_digest.alias("stated"),
        clean_text().alias("text"),
    )
    digests_df = map_texts(entries, canonical_digests, "digests array<binary>")
    digest = F.coalesce("stated", F.get("digests", 0)).alias("digest")
    return stage(digests_df.select("licence", "family", digest).distinct())
