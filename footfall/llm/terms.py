"""Term feature selection: find the words and stems that predict a label, and count them in texts."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tasks import Columns, map_slices
from footfall.llm.words import WordBatch, split_words
from footfall.sources.storage import stage

# Prefix lengths for stemming. A word at least this long also counts as its stem (e.g. "idiot*") to cover inflections.
STEM_LENGTHS = (5, 7)

_MIN_PRECISION = 0.6
_MIN_COVERAGE_HITS = 2


def select_covering_terms(
    examples: DataFrame, limit: int, max_rounds: int = 3
) -> list[str]:
    """Select terms by sequential covering: each round adds terms for the positive examples not yet covered.

    Uncovered positives are rare, so a few are enough to make a term significant, which low-resource languages need.
    """
    terms: list[str] = []
    for _ in range(max_rounds):
        new_terms = select_discriminative_terms(examples, limit - len(terms), terms)
        if not new_terms:
            break
        terms = terms + new_terms
    return terms


def select_discriminative_terms(
    examples: DataFrame, limit: int, known: Sequence[str] = ()
) -> list[str]:
    """Return up to `limit` terms most strongly associated with label 1, given `text` and soft `label` columns.

    To correct for multiple testing, a term's likelihood ratio against the base rate must exceed the number of terms
    tested, so none is expected to pass by chance. Examples already covered by `known` terms are excluded.
    """
    counts = map_slices(
        examples,
        partial(_count_terms, known),
        "term string, texts bigint, positive double",
    )
    terms = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("positive").alias("positive")
    )
    terms = stage(terms.where("texts > 1"))
    base_rate, term_count = terms.selectExpr(
        "max(if(term IS NULL, positive / texts, NULL))", "count(*)"
    ).first()
    if not base_rate or base_rate >= 1:
        return []
    rate = F.least(F.col("positive") / F.col("texts"), F.lit(1 - 1e-12))
    log_ratio = F.col("texts") * (
        rate * F.log(rate / base_rate)
        + (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    significant = terms.where(
        (rate >= max(_MIN_PRECISION, base_rate)) & (log_ratio > math.log1p(term_count))
    )
    top_terms = (
        significant.orderBy(F.round(log_ratio, 6).desc(), "term").limit(limit).collect()
    )
    return [row.term for row in top_terms if row.term not in known]


def find_terms(words: WordBatch, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first matching term index for each word that matches a term exactly or by stem."""
    term_array = pa.array(terms, words.vocabulary.type)
    term_indices = pc.min_element_wise(
        *[pc.index_in(form, term_array) for form in _words_and_stems(words.vocabulary)]
    )
    term_indices = term_indices.fill_null(-1).to_numpy()[words.codes]
    matches = np.flatnonzero(term_indices >= 0)
    return words.owners[matches], term_indices[matches]


def _words_and_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the vocabulary and one array of stems per stem length, with nulls for words that are too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, size),
            pc.utf8_replace_slice(vocabulary, size, 2**31 - 1, "*"),
            None,
        )
        for size in STEM_LENGTHS
    ]
    return [vocabulary, *stems]


def _count_terms(known: Sequence[str], part: pa.RecordBatch) -> Columns:
    """Compute each term's document frequency and label sum over uncovered texts. The null term holds the totals."""
    words = split_words(part["text"])
    labels = part["label"].to_numpy()
    is_uncovered = (
        np.bincount(find_terms(words, known)[0], minlength=len(part))
        < _MIN_COVERAGE_HITS
    )
    forms = _words_and_stems(words.vocabulary)
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_codes = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        .reshape(len(forms), len(words.vocabulary))
    )
    pairs = term_codes[:, words.codes] * len(part) + words.owners
    pairs = np.sort(pairs[(pairs >= 0) & is_uncovered[words.owners]])
    term_indices, text_indices = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(part)
    )
    term_count = len(terms.dictionary)
    return [
        pa.concat_arrays([terms.dictionary, pa.nulls(1, terms.dictionary.type)]),
        np.append(np.bincount(term_indices, minlength=term_count), is_uncovered.sum()),
        np.append(
            np.bincount(term_indices, labels[text_indices], term_count),
            labels[is_uncovered].sum(),
        ),
    ]
