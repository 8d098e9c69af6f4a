import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.corpus import keyed_texts, revise_rows
from footfall.llm.prefix_sums import with_prefix_sum
from footfall.llm.tasks import (
    BATCH_BYTES,
    create_file,
    kept_for_step,
    map_partitions,
    slice_batch,
)
from footfall.llm.words import split_words
from tests.llm.corpora import (
    make_frame,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)


def test_split_words_ignores_case_and_punctuation_in_any_script():
    texts = pa.array(
        ["skipped", " Größe, «Été»—x_1\n", "", "?!", "日本 a\N{NO-BREAK SPACE}B"]
    ).slice(1)
    words = split_words(texts)
    assert words.vocabulary.take(words.codes).to_pylist() == [
        "größe",
        "été",
        "x",
        "1",
        "日",
        "本",
        "a",
        "b",
    ]
    assert words.lengths.tolist() == [4, 0, 0, 4]


def test_slice_batch_covers_all_rows_without_splitting_long_texts():
    texts = ["a" * size for size in (0, 5, 100, 0, 3, 3, 3, 3)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_batch(pa.record_batch({"text": texts}), 10)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) <= 10 for chunk in chunks)


def test_map_partitions_limits_batch_size_for_long_texts(spark):
    texts = spark.range(400, numPartitions=1).select(
        F.repeat(F.lit("a"), 100_000).alias("text")
    )
    sizes = map_partitions(
        texts,
        lambda batches: ([[b.nbytes], [len(b)]] for b in batches),
        "size long, texts long",
    )
    max_bytes, row_count = sizes.agg(F.max("size"), F.sum("texts")).first()
    assert max_bytes < 2 * BATCH_BYTES and row_count == 400


def test_worker_cache_is_scoped_to_one_step(spark):
    def use_cached_list(batches):
        for _ in batches:
            kept_for_step(list, "").append(1)
            yield [[len(kept_for_step(list, ""))]]

    def get_max_use_count(num_tasks: int) -> int:
        return (
            map_partitions(
                spark.range(num_tasks, numPartitions=num_tasks),
                use_cached_list,
                "uses long",
            )
            .agg(F.max("uses"))
            .first()[0]
        )

    assert get_max_use_count(100) > 1
    assert get_max_use_count(1) == 1


def test_failed_attempt_does_not_commit_file(tmp_path):
    with pytest.raises(InterruptedError), create_file(
        tmp_path.as_uri(), "part"
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with create_file(tmp_path.as_uri(), "part") as file:
            file.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"


def test_prefix_sums_span_range_partitions_and_reset_per_group(spark, many_tasks):
    rng = random.Random(1)
    group_sizes = {"hot": 400, None: 30, "small": 1}
    amounts = {
        group: [rng.randrange(9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    expected = [
        (group, position, amount, prefix_sum)
        for group, group_amounts in amounts.items()
        for position, (amount, prefix_sum) in enumerate(
            zip(group_amounts, accumulate(group_amounts, initial=0))
        )
    ]
    df = make_frame(
        spark, [row[:3] for row in expected], "name string, place int, amount int"
    )
    assert collect_sorted(
        with_prefix_sum(df, ["name"], ["place"], F.col("amount"))
    ) == sort_rows(expected)


def test_revise_rows_changes_only_matched_documents_and_preserves_schema(spark):
    unmatched_rows = [(doc_id, f"text {doc_id}") for doc_id in range(200)] + [
        (0, None)
    ] * 2
    docs = with_conflicting_columns(
        make_frame(
            spark, [*unmatched_rows, (500, "found"), (500, "found"), (None, "found")]
        )
    )
    result = revise_rows(
        docs, keyed_texts(docs).where("text = 'found'"), lambda df: df.limit(0)
    )
    assert result.dtypes == docs.dtypes
    assert collect_sorted(result.select("doc_id", "text")) == sort_rows(unmatched_rows)
