"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget. It is repeated for as many full epochs as fit in the budget, followed by a partial
epoch in pseudorandom hash order that stops when the budget runs out. Prefix sums over document sizes locate that
cutoff. A document's allocation depends only on its source's cutoff, so the texts never need to be sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import doc_id, clean_text
from footfall.llm.prefix_sums import with_prefix_sum
from footfall.operators.frames import from_rows
from footfall.operators.skew import hot_keys_from_counts, salted_join
from footfall.sources.storage import stage

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. `sources` holds each source's size, weight, target, full epochs and cutoff."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def shares(self) -> DataFrame:
        """Return each row's `size`, its source's size and `target`, and the words `taken` from it across all epochs."""
        sampled_words = F.col("whole") * F.col("size") + F.col("part")
        return self._allotted(self.sizes).select(
            "place.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset with all input columns, repeating each row once per epoch it is sampled in.

        The document at a source's cutoff is truncated, and its `n_chars` is updated if that column exists.
        Documents without words are dropped.
        """
        non_empty_docs = self.docs.where(clean_text().rlike(_WORD))
        allocations = self._allotted(
            non_empty_docs.select(
                _source_key(), _sampling_key(self.seed), F.struct("*").alias("row")
            )
        )
        num_copies = F.col("whole") + (F.col("part") > 0).cast("bigint")
        exploded = allocations.where(num_copies > 0).withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), num_copies))
        )
        truncated_text = F.array_join(
            F.slice(
                F.split(clean_text("row.text"), _WORD_END), 1, F.col("part").cast("int")
            ),
            "",
        )
        truncated_row = F.col("row").withField("text", truncated_text)
        if "n_chars" in self.docs.columns:
            truncated_row = truncated_row.withField(
                "n_chars",
                F.length(truncated_text).cast(self.docs.schema["n_chars"].dataType),
            )
        row = F.when(F.col("epoch") <= F.col("whole"), F.col("row")).otherwise(
            truncated_row
        )
        return exploded.select(row.alias("row")).select("row.*")

    def _allotted(self, df: DataFrame) -> DataFrame:
        """Add each row's number of full copies (`whole`) and the word count of its truncated copy (`part`)."""
        joined = salted_join(
            df,
            self.sources,
            "group",
            "place",
            hot_keys_from_counts(self.sources, "group"),
        )
        full_copies = F.col("epochs") + F.when(
            F.col("place") < F.col("cut"), 1
        ).otherwise(0)
        partial_words = F.when(
            F.col("place") == F.col("cut"), F.col("cut_words")
        ).otherwise(0)
        return joined.withColumns({"whole": full_copies, "part": partial_words})


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
) -> MixPlan:
    """Allocate `volume` times the corpus word count across the values of `source`, in proportion to their weights.

    `weights` is either a mapping from source to weight (unlisted sources are excluded) or a sequence assigned
    round-robin to the sources in code point order. Each target is capped at `max_epochs` times the source size.
    The excess is redistributed by weight, and dropped only if all sources are capped. Words are delimited by
    ASCII whitespace.

    Null is a separate source and sorts last. Null or blank text has size 0 and contributes nothing. Duplicate rows
    all count; if the cutoff falls on them, they split the remaining words equally, rounding down. Otherwise each
    source contributes exactly its rounded target. The sampling order depends only on `seed`, ID and text. Empty
    input yields an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, volume, max_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and no weight, volume or number of epochs may be negative"
        )
    word_count = F.regexp_count(clean_text(), F.lit(_WORD)).cast("bigint").alias("size")
    sizes = stage(docs.select(_source_key(), _sampling_key(seed), word_count))
    totals = sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")
    )
    weighted_sources = stage(_assign_weights(totals, weights))

    max_words = F.col("source_size") * float(max_epochs)
    target = F.least(
        F.col("weight") * _solve_words_per_weight(weighted_sources, volume, max_words),
        max_words,
    )
    budgets = weighted_sources.withColumns(
        {"target": target, "budget": F.floor(F.least(target + 0.5, max_words))}
    ).withColumns(
        {
            "source": F.when(
                F.col("group").startswith("0"), F.substr("group", F.lit(2))
            ),
            "epochs": F.expr("budget div greatest(source_size, 1)"),
            "rest": F.expr("budget % greatest(source_size, 1)"),
        }
    )
    return MixPlan(
        docs,
        sizes,
        stage(budgets.join(_find_epoch_cutoffs(sizes, budgets), "group", "left")),
        seed,
    )


def _source_key() -> Column:
    """Encode `source` as a non-null join key that sorts the null source last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("group")


def _sampling_key(seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), doc_id(), clean_text()).alias("lot"), doc_id()
    ).alias("place")


def _assign_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = from_rows(
            totals.sparkSession, list(weights.items()), "source string, weight double"
        )
        return totals.join(
            weights_df.select(_source_key(), "weight"), "group", "left"
        ).fillna({"weight": 0.0})
    ranked = with_prefix_sum(stage(totals), [], ["group"], F.lit(1))
    weight_index = (F.col("before") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    ).drop("before")


def _solve_words_per_weight(
    sources: DataFrame, volume: float, max_words: Column
) -> float:
    """Solve for words per unit weight by water-filling, redistributing the excess from capped to uncapped sources."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        remaining_words, uncapped_weight = sources.agg(
            F.sum(F.col("source_size")) * volume
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _find_epoch_cutoffs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the sampling key where each source's partial epoch ends, and the words to take per row at that key."""
    key_totals = sizes.groupBy("group", "place").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    prefix_sums = with_prefix_sum(key_totals, ["group"], ["place"], F.col("words"))
    joined = salted_join(
        prefix_sums,
        budgets.select("group", "rest"),
        "group",
        "place",
        hot_keys_from_counts(budgets, "group"),
    )
    cutoffs = joined.where("before <= rest AND rest < before + words")
    return cutoffs.selectExpr(
        "`group`", "place AS cut", "(rest - before) div copies AS cut_words"
    )
