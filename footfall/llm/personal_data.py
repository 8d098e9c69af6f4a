"""Detection of personal data (PII), first by format and then by surrounding context.

Uses Snowball-style bootstrapping (Agichtein and Gravano, 2000), with identifiers of a known kind as seeds. The
words around each candidate identifier form patterns, giving a corpus-wide bipartite graph of patterns and distinct
values. A pattern is trusted for a kind if most of its values are of that kind, and a value is scored from the
patterns it appears in; each round of joins updates both scores in turn. For example, if "call" precedes
international phone numbers in a corpus, local numbers that follow "call" are detected too.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.counting import total
from footfall.llm import identifiers
from footfall.llm.corpus import (
    KEY_TYPE,
    keyed_texts,
    join_findings,
    revise_rows,
    clean_text,
)
from footfall.llm.identifiers import BASE_KINDS, SECRET
from footfall.llm.tasks import Columns, map_slices
from footfall.operators.skew import hot_keys_from_counts, salted_join
from footfall.sources.storage import stage

_MENTION_SCHEMA = f"key {KEY_TYPE}, start int, end int, value string, seed string, fits array<string>, patterns array<string>"
# Pseudocount of negative values per pattern, so that a few chance matches do not make a pattern trusted.
_CONFIDENCE_SMOOTHING = 2
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class PiiFindings:
    """PII detection results: `spans` by document key, trusted `patterns` and the `values` inferred from them."""

    docs: DataFrame
    spans: DataFrame
    patterns: DataFrame
    values: DataFrame

    def by_document(self) -> DataFrame:
        """Return each row's `doc_id` and `spans` (kind, start and end offsets in code points, and `base` flag).

        Spans are sorted by kind, with `BASE_KINDS` first, and then by start offset.
        """
        return join_findings(self.docs, self.spans).withColumn(
            "spans", F.coalesce("spans", F.array())
        )

    def redacted(self) -> DataFrame:
        """Return the rows with each span replaced by its kind, e.g. `<email>`. Overlapping spans share one label."""
        spans = stage(self.spans)
        text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
            _redact(clean_text("row.text"), F.col("spans"))
        )
        redacted_row = F.col("row").withField("text", text).alias("row")
        return revise_rows(
            self.docs,
            spans,
            lambda df: df.join(spans, "key", "left").select(redacted_row),
        )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    max_rounds: int = 3,
) -> PiiFindings:
    """Find email and IP addresses, card and phone numbers, secrets, and any custom kinds given in `seeds`.

    `seeds` has `kind` and `value` columns holding examples, such as a few customer numbers. Format-validated spans
    are always kept, and inferred spans never overlap them. An inferred value is tagged wherever it occurs.
    Bootstrapping stops after `max_rounds` rounds, to limit semantic drift, or once total confidence stops growing.

    Null and empty texts have no spans. Support is counted over distinct values, so duplicate texts and rows add
    none and get the same spans. Ties between kinds go to the name that sorts last. Other columns are ignored, and
    empty input gives empty output.
    """
    if max_rounds < 1:
        raise ValueError("bootstrapping takes at least one round")
    mentions = stage(map_slices(keyed_texts(docs), _extract_mentions, _MENTION_SCHEMA))
    edges = stage(
        mentions.select(
            F.explode("patterns").alias("pattern"), "value", "fits"
        ).distinct()
    )
    graph = _PatternValueGraph(edges, stage(edges.groupBy("pattern").count()))

    format_seeds = mentions.where("seed IS NOT NULL").select(
        "value", F.col("seed").alias("kind")
    )
    examples = (
        format_seeds.limit(0)
        if seeds is None
        else seeds.select("value", "kind").dropna()
    )
    user_seeds = examples.withColumn("confidence", F.lit(1.0))
    all_seeds = stage(
        format_seeds.withColumn("confidence", F.lit(1.0)).union(user_seeds).distinct()
    )
    hot_values = hot_keys_from_counts(mentions.groupBy("value").count(), "value")
    hot_patterns = hot_keys_from_counts(graph.sizes, "pattern")

    known = all_seeds
    total_confidence = all_seeds.count()
    for _ in range(max_rounds):
        patterns = stage(
            graph.score_patterns(known, hot_values).where(
                F.col("confidence") >= min_confidence
            )
        )
        inferred = graph.score_values(patterns, hot_patterns)
        known = stage(inferred.join(all_seeds, "value", "left_anti").union(all_seeds))
        previous_total = total_confidence
        total_confidence = known.agg(total("confidence")).first()[0]
        if total_confidence - previous_total < _MIN_GAIN:
            break

    values = stage(_most_likely_kind(inferred.union(user_seeds)))
    is_base = F.col("seed").isin(list(BASE_KINDS))
    base_spans = mentions.where(is_base).select(
        "key", F.col("seed").alias("kind"), "start", "end"
    )
    candidates = mentions.where(F.isnull("seed") | (F.col("seed") == SECRET))
    inferred_spans = salted_join(candidates, values, "value", "key", hot_values).select(
        *base_spans.columns
    )
    spans = base_spans.withColumn("base", F.lit(True)).union(
        inferred_spans.withColumn("base", F.lit(False))
    )
    return PiiFindings(
        docs,
        _collect_spans(spans),
        patterns,
        values.join(all_seeds, "value", "left_anti"),
    )


@dataclass(frozen=True)
class _PatternValueGraph:
    """Bipartite graph of pattern-value co-occurrences, with the number of values per pattern."""

    edges: DataFrame
    sizes: DataFrame

    def score_patterns(self, known_values: DataFrame, hot_values: list) -> DataFrame:
        """Score each pattern and kind by the smoothed fraction of the pattern's values known to be of that kind."""
        matches = salted_join(self.edges, known_values, "value", "pattern", hot_values)
        support = matches.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support")
        )
        confidence = F.round(
            F.col("support") / (F.col("count") + _CONFIDENCE_SMOOTHING), 9
        )
        return support.join(self.sizes, "pattern").select(
            "pattern", "kind", confidence.alias("confidence")
        )

    def score_values(self, patterns: DataFrame, hot_patterns: list) -> DataFrame:
        """Score each value by the probability that at least one of its trusted patterns is correct (noisy-OR)."""
        matches = salted_join(self.edges, patterns, "pattern", "value", hot_patterns)
        plausible = matches.where(
            ~F.col("kind").isin(list(BASE_KINDS))
            | F.array_contains("fits", F.col("kind"))
        )
        confidence = F.round(1 - F.product(1 - F.col("confidence")), 9)
        return _most_likely_kind(
            plausible.groupBy("value", "kind").agg(confidence.alias("confidence"))
        )


def _most_likely_kind(scores: DataFrame) -> DataFrame:
    best = scores.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _extract_mentions(part: pa.RecordBatch) -> Columns:
    part = part.filter(
        pc.match_substring_regex(part["text"], identifiers.PREFILTER_PATTERN)
    )
    texts = part["text"].to_pylist()
    mentions = [
        (index, *mention)
        for index, text in enumerate(texts)
        for mention in identifiers.find_mentions(text)
    ]
    if not mentions:
        return []
    row_indices, *columns = map(list, zip(*mentions))
    return [part["key"].take(row_indices), *columns]


def _collect_spans(spans: DataFrame) -> DataFrame:
    rank = F.coalesce(
        F.nullifzero(F.array_position(F.lit(list(BASE_KINDS)), F.col("kind"))),
        F.lit(99),
    )
    ranked = F.struct(rank, F.struct("kind", "start", "end", "base").alias("span"))
    return (
        spans.distinct()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(ranked))["span"].alias("spans"))
    )


def _redact(text: Column, spans: Column) -> Column:
    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.when(
            span["start"] >= acc["end"],
            F.concat(preceding_text, F.lit("<"), span["kind"], F.lit(">")),
        )
        return F.struct(
            F.concat_ws("", acc["text"], segment).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    by_start = F.array_sort(spans, lambda left, right: left["start"] - right["start"])
    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        by_start,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )
