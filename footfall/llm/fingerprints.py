"""Fingerprints for finding the paragraphs that differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (IBLT) of the text's paragraph digests, following Eppstein et al.,
"What's the Difference? Efficient Set Reconciliation without Prior Context" (2011). Each digest is inserted into
one cell in each of three rows. Subtracting two tables cancels out any number of shared paragraphs. The difference
is decoded by peeling: a digest is recovered from a pure cell (one with a single digest) and removed from the table,
which exposes more pure cells. If peeling stalls, the table is too small and is retried at a larger width.

A paragraph is a non-blank line with surrounding whitespace trimmed. Order and duplicates are ignored.
Everything is implemented as per-row SQL array expressions, so no text is shuffled and no Python runs on the
executors. Tables are sorted and sparse, so cost scales with the paragraph count rather than the table width.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.errors import CheckFailed
from footfall.llm.corpus import doc_id, clean_text
from footfall.operators.frames import union_all
from footfall.operators.lookups import bloom_semi_join
from footfall.operators.versions import latest_per_key
from footfall.sources.storage import stage

SKETCH_ROWS = 3
# Cells per row in a stored fingerprint; enough to decode about 25 differing paragraphs.
SKETCH_WIDTH = 16
# The widest table has more cells than any text has paragraphs.
_RETRY_WIDTHS = [SKETCH_WIDTH * 4**retry for retry in range(1, 16)]
# Decoding is treated as failed if peeling needs more rounds than this.
_MAX_PEEL_ROUNDS = 24


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, a string of at most 2 KB ('' for null or blank text)."""
    return docs.select(
        doc_id(),
        _serialize_table(_build_table(paragraph_digests(clean_text()))).alias(
            "fingerprint"
        ),
    )


def compare_versions(
    docs: DataFrame, versions: Sequence[str], keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Compare each row's `text` with each of the columns named in `versions`.

    Returns the `keep` columns, the text's `fingerprint`, and one struct column named after each version. The struct
    holds the version's `fingerprint`, the digests of the `removed` and `added` paragraphs, the table `width` at which
    the diff was decoded, and `likeness`, the Jaccard similarity of the two paragraph sets.

    Null text is treated as empty, and two texts without paragraphs have `likeness` 1. Rows are processed
    independently, so duplicates are preserved and empty input yields empty output. Other columns are ignored.
    """
    text_cols = ["text", *versions]
    digests = [
        paragraph_digests(clean_text(name)).alias(f"digests_{n}")
        for n, name in enumerate(text_cols)
    ]
    tables = {
        f"table_{n}": _build_table(F.col(f"digests_{n}")) for n in range(len(text_cols))
    }
    diffs = {f"change_{n}": _diff_version(n) for n in range(1, len(text_cols))}
    diff_df = (
        docs.select(F.struct(*keep).alias("kept"), *digests)
        .withColumns(tables)
        .withColumns(diffs)
    )

    def build_result(n: int) -> Column:
        fingerprint = _serialize_table(F.col(f"table_{n}")).alias("fingerprint")
        return F.struct(
            fingerprint, *_diff_columns(F.col(f"change_{n}"), F.size("digests_0"))
        )

    result_cols = [build_result(n).alias(name) for n, name in enumerate(versions, 1)]
    return diff_df.select(
        "kept.*", _serialize_table(F.col("table_0")).alias("fingerprint"), *result_cols
    )


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two corpus snapshots by `doc_id`, returning `removed` and `added` digests, `width` and `likeness`.

    Only the IBLTs are joined, so each document shuffles a few cells regardless of its length. Documents whose
    diff fails to decode are retried by rescanning the snapshots, with tables 16 times wider on each attempt.

    Null text and documents missing from a snapshot are treated as empty. The join on `doc_id` is null-safe. Rows
    with the same ID are deduplicated by keeping the greatest text hash. Other columns are ignored, and empty
    input yields empty output.
    """
    snapshots = [
        docs.select(F.struct(doc_id()).alias("id"), clean_text().alias("text"))
        for docs in (old, new)
    ]
    decoded_dfs, pending_ids = [], None
    for width in (SKETCH_WIDTH, *_RETRY_WIDTHS[1::2]):
        old_df, new_df = (
            df if pending_ids is None else bloom_semi_join(df, pending_ids)
            for df in snapshots
        )
        pairs = _build_sketches(old_df, width, "old").join(
            _build_sketches(new_df, width, "new"), "id", "full"
        )
        diff_df = stage(
            _decode_sketch_pairs(
                (
                    pairs
                    if pending_ids is None
                    else pairs.join(pending_ids, "id", "left_semi")
                ),
                width,
            )
        )
        decoded_dfs.append(
            diff_df.where("peeled").select(
                "id.doc_id", "removed", "added", "width", "likeness"
            )
        )
        pending_ids = diff_df.where("NOT peeled").select("id")
        if pending_ids.isEmpty():
            return union_all(decoded_dfs)
    raise CheckFailed(
        f"the differences of {pending_ids.count()} documents peel at no width"
    )


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Decode the `removed` and `added` digests from two stored fingerprints, or null if the diff is too large."""

    def build_result(state: Column) -> Column:
        diff_cols = [
            F.sort_array(state[name]).alias(name) for name in ("removed", "added")
        ]
        return F.when(F.size(state["cells"]) == 0, F.struct(*diff_cols))

    return _let(
        _peel(
            _subtract_tables(_deserialize_table(old), _deserialize_table(new)),
            F.lit(SKETCH_WIDTH),
        ),
        build_result,
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\v"))
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda paragraph: F.xxhash64(paragraph))
    )


def _build_sketches(texts: DataFrame, width: int, output_col: str) -> DataFrame:
    """Return one row per `id`, with a struct of its paragraph count (`paragraphs`) and IBLT (`table`)."""
    digests_df = texts.select(
        "id",
        F.xxhash64("text").alias("hash"),
        paragraph_digests(F.col("text")).alias("digests"),
    )
    sketch = F.struct(
        F.size("digests").alias("paragraphs"),
        _build_table(F.col("digests"), width).alias("table"),
    )
    return latest_per_key(
        digests_df.select("id", "hash", sketch.alias(output_col)), ["id"], ["hash"]
    ).drop("hash")


def _decode_sketch_pairs(pairs: DataFrame, width: int) -> DataFrame:
    old, new = (F.coalesce(f"{name}.table", F.array()) for name in ("old", "new"))
    diff_df = pairs.withColumn(
        "change", _peel(_subtract_tables(old, new), F.lit(width))
    )
    is_decoded = (F.size("change.cells") == 0).alias("peeled")
    return diff_df.select(
        "id",
        is_decoded,
        *_diff_columns(F.col("change"), F.coalesce("old.paragraphs", F.lit(0))),
    )


def _diff_columns(diff: Column, old_paragraph_count: Column) -> list[Column]:
    jaccard = F.try_divide(
        old_paragraph_count - F.size(diff["removed"]),
        old_paragraph_count + F.size(diff["added"]),
    )
    return [
        F.sort_array(diff["removed"]).alias("removed"),
        F.sort_array(diff["added"]).alias("added"),
        diff["width"].alias("width"),
        F.coalesce(jaccard, F.lit(1.0)).alias("likeness"),
    ]


def _diff_version(version: int) -> Column:
    """Decode the diff between the base text and a version, retrying with wider tables on failure."""
    old = F.col("digests_0")
    new = F.col(f"digests_{version}")

    def retry(state: Column, width: Column) -> Column:
        should_retry = (F.size(state["cells"]) > 0) & (
            F.abs(F.size(old) - F.size(new)) < width * SKETCH_ROWS
        )
        wider_table = _sum_entries(
            F.concat(_build_entries(old, 1, width), _build_entries(new, -1, width))
        )
        return F.when(should_retry, _peel(wider_table, width)).otherwise(state)

    initial_state = _peel(
        _subtract_tables(F.col("table_0"), F.col(f"table_{version}")),
        F.lit(SKETCH_WIDTH),
    )
    return F.aggregate(F.lit(_RETRY_WIDTHS), initial_state, retry)


def _peel(cells: Column, width: Column) -> Column:
    """Decode a difference table into its `removed` and `added` digests and any undecoded `cells`."""

    def make_state(
        remaining: Column, removed: Column, added: Column, progressed: Column
    ) -> Column:
        fields = {
            "cells": remaining,
            "removed": removed,
            "added": added,
            "moving": progressed,
            "width": width.cast("bigint"),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def get_pure_digests(table: Column, count: int) -> Column:
        pure_cells = F.filter(
            table,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == _checksum(cell["digests"])),
        )
        return F.array_distinct(pure_cells["digests"])

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            progressed = F.size(removed) + F.size(added) > 0
            updated = _sum_entries(
                F.concat(
                    state["cells"],
                    _build_entries(removed, -1, width),
                    _build_entries(added, 1, width),
                )
            )
            remaining = F.when(progressed, updated).otherwise(state["cells"])
            return make_state(
                remaining,
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
                progressed,
            )

        pure_digests = F.array(
            get_pure_digests(state["cells"], 1), get_pure_digests(state["cells"], -1)
        )
        return F.when(state["moving"], _let(pure_digests, remove_digests)).otherwise(
            state
        )

    empty = F.array().cast("array<bigint>")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_ROUNDS)),
        make_state(cells, empty, empty, F.lit(True)),
        peel_round,
    )


def _make_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    """Build an IBLT cell. Its `digests` and `checks` fields are XORed over all entries in the cell."""
    return F.struct(
        index.alias("place"),
        count.alias("count"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 24)


def _build_entries(digests: Column, count: int, width: Column) -> Column:
    def hash_to_cells(digest: Column) -> Column:
        indices = [
            F.pmod(F.xxhash64(F.lit(row), digest), width) + width * row
            for row in range(SKETCH_ROWS)
        ]
        return F.array(
            *[
                _make_cell(index, F.lit(count), digest, _checksum(digest))
                for index in indices
            ]
        )

    return F.flatten(F.transform(digests, hash_to_cells))


def _build_table(digests: Column, width: int = SKETCH_WIDTH) -> Column:
    return _sum_entries(_build_entries(digests, 1, F.lit(width)))


def _subtract_tables(table: Column, other: Column) -> Column:
    negated = F.transform(
        other,
        lambda cell: _make_cell(
            cell["place"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _sum_entries(F.concat(table, negated))


def _sum_entries(entries: Column) -> Column:
    """Sum the entries by cell index and drop the cells that cancel out."""

    def merge_cells(acc: Column, entry: Column) -> Column:
        digest_xor, checksum_xor = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
        )
        return _make_cell(
            acc["place"], acc["count"] + entry["count"], digest_xor, checksum_xor
        )

    def sum_by_index(sorted_entries: Column) -> Column:
        def sum_runs(run_starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                last_index = (
                    F.coalesce(F.get(run_starts, run_index + 1), F.size(sorted_entries))
                    - 1
                )
                first_entry = F.get(sorted_entries, start)
                total = F.aggregate(
                    F.sequence(start + 1, last_index),
                    first_entry,
                    lambda acc, i: merge_cells(acc, F.get(sorted_entries, i)),
                )
                return F.when(last_index > start, total).otherwise(first_entry)

            return F.transform(run_starts, sum_run)

        start_markers = F.transform(
            sorted_entries,
            lambda entry, i: F.when(
                entry["place"] == F.get(sorted_entries, i - 1)["place"], -1
            ).otherwise(i),
        )
        return _let(F.array_remove(start_markers, -1), sum_runs)

    return F.filter(
        _let(F.sort_array(entries), sum_by_index),
        lambda cell: (cell["count"] != 0) | (cell["digests"] != 0),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`; Spark does not eliminate common subexpressions in lambdas."""
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, body)


def _serialize_table(table: Column) -> Column:
    fields = ("place", "count", "digests", "checks")
    return F.array_join(
        F.transform(
            table,
            lambda cell: F.concat_ws(":", *[F.hex(cell[name]) for name in fields]),
        ),
        ",",
    )


def _deserialize_table(fingerprint: Column) -> Column:
    def parse_cell(cell: Column) -> Column:
        index, count, digest_xor, checksum_xor = (
            F.conv(F.split(cell, ":")[i], 16, -10).cast("bigint") for i in range(4)
        )
        return _make_cell(index, count.cast("int"), digest_xor, checksum_xor)

    return F.transform(F.array_remove(F.split(fingerprint, ","), ""), parse_cell)
