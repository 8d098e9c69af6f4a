import random

import pytest
from pyspark.sql import functions as F

from footfall.llm.fingerprints import (
    SKETCH_WIDTH,
    compare_snapshots,
    compare_versions,
    fingerprint_difference,
    fingerprint_documents,
    paragraph_digests,
)
from tests.llm.corpora import (
    make_frame,
    sort_rows,
    physical_plan,
    collect_sorted,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, new string"


def versions(shared: int, removed: int, added: int) -> tuple[str, str]:
    def make_paragraphs(prefix: str, count: int) -> list[str]:
        return [
            f"{prefix} paragraph {n} of {shared} {removed} {added}"
            for n in range(count)
        ]

    common = make_paragraphs("shared", shared)
    return "\n".join(common + make_paragraphs("old", removed)), "\n\n".join(
        make_paragraphs("new", added) + common
    )


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    sizes = [
        (20_000, 2, 1),
        (0, 900, 900),
        (5, 0, 400),
        *((rng.randrange(1, 30), n % 40, n // 9) for n in range(300)),
    ]
    docs = make_frame(
        spark, [(doc_id, *versions(*size)) for doc_id, size in enumerate(sizes)], SCHEMA
    )
    keep_cols = [
        "doc_id",
        paragraph_digests(F.col("text")).alias("before"),
        paragraph_digests(F.col("new")).alias("after"),
    ]
    rows = sorted(compare_versions(docs, ["new"], keep_cols).collect())
    for row, size in zip(rows, sizes, strict=True):
        assert row.new.removed == sorted(set(row.before) - set(row.after))
        assert row.new.added == sorted(set(row.after) - set(row.before))
        assert row.new.likeness == pytest.approx(size[0] / sum(size))
    assert rows[0].new.width == SKETCH_WIDTH < rows[1].new.width
    assert max(len(row.fingerprint) for row in rows) <= 2048


def test_stored_fingerprints_recover_small_diffs_only(spark):
    docs = make_frame(
        spark,
        [(1, *versions(500, 3, 2)), (2, *versions(0, 90, 90)), (3, None, "")],
        SCHEMA,
    )
    compared = compare_versions(docs, ["new"])
    diff_col = fingerprint_difference(
        F.col("fingerprint"), F.col("new.fingerprint")
    ).alias("stored")
    small, large, empty = sorted(compared.select("doc_id", "new", diff_col).collect())
    assert tuple(small.stored) == (small.new.removed, small.new.added)
    assert large.stored is None and tuple(empty.stored) == ([], [])


def test_compare_snapshots_is_exact_and_widens_sketches_for_large_diffs(spark):
    sizes = [
        (5000, 2, 1),
        (3, 700, 600),
        (4, 0, 0),
        *((n % 7 + 1, n % 40, n // 3) for n in range(90)),
    ]
    docs = make_frame(
        spark, [(doc_id, *versions(*size)) for doc_id, size in enumerate(sizes)], SCHEMA
    )
    digests = docs.select(
        "doc_id", paragraph_digests(F.col("text")), paragraph_digests(F.col("new"))
    )
    rows = sorted(
        compare_snapshots(docs, docs.selectExpr("doc_id", "new AS text")).collect()
    )
    for row, (_, before, after), size in zip(
        rows, sorted(digests.collect()), sizes, strict=True
    ):
        assert (row.removed, row.added) == (
            sorted({*before} - {*after}),
            sorted({*after} - {*before}),
        )
        assert row.likeness == pytest.approx(size[0] / sum(size))
    assert [row.width for row in rows[:3]] == [
        SKETCH_WIDTH,
        SKETCH_WIDTH * 16**2,
        SKETCH_WIDTH,
    ]


def test_handles_edge_case_snapshots(spark):
    old = with_conflicting_columns(
        make_frame(
            spark,
            [
                (1, "gone"),
                (3, None),
                (None, "a\nb"),
                (4, "x"),
                (4, "y"),
                *[(5, "a")] * 9,
            ],
        )
    )
    new = with_conflicting_columns(
        make_frame(
            spark,
            [
                (2, "came"),
                (3, ""),
                (None, "a"),
                (4, "y"),
                (4, "x"),
                (5, "b" * 2_000_000),
            ],
        )
    )
    changes = compare_snapshots(old, new).selectExpr(
        "doc_id", "size(removed)", "size(added)", "likeness"
    )
    assert collect_sorted(changes) == sort_rows(
        [
            (1, 1, 0, 0),
            (2, 0, 1, 0),
            (3, 0, 0, 1),
            (None, 1, 0, 0.5),
            (4, 0, 0, 1),
            (5, 1, 1, 0),
        ]
    )
    assert compare_snapshots(old.limit(0), new.limit(0)).collect() == []


def test_plan_has_no_shuffle_or_python_udfs(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text", "'1' AS new")
    plan = physical_plan(compare_versions(docs, ["new"]))
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, None),
        (2, " \n", "a"),
        (None, "a\nb\na", " b\r\na"),
        *[(3, long_text, long_text + "y")] * 2,
    ]
    docs = with_conflicting_columns(make_frame(spark, rows, SCHEMA))
    compared = compare_versions(docs, ["new"])
    assert collect_sorted(compared.select("doc_id", "new.likeness")) == sort_rows(
        [(1, 1), (2, 0), (None, 1), (3, 0), (3, 0)]
    )
    assert collect_sorted(fingerprint_documents(docs)) == collect_sorted(
        compared.select("doc_id", "fingerprint")
    )
    assert {
        row.doc_id
        for row in compared.collect()
        if row.fingerprint == row.new.fingerprint
    } == {1, None}
    assert compare_versions(docs.limit(0), ["new"]).collect() == []
