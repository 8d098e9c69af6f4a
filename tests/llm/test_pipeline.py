"""The abusive sentences in this module are synthetic test data."""

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from footfall.sources.storage import stage
from tests.llm.corpora import (
    apply_random_edits,
    make_frame,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, folder, documents, labels, benchmark) -> str:
    with_conflicting_columns(make_frame(spark, documents, SCHEMA)).drop(
        "a.map"
    ).write.parquet(f"{folder}/documents.parquet")
    make_frame(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_frame(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    clean = {doc_id: random_text(rng, 120) for doc_id in range(150)}
    toxic = {
        doc_id: f"{random_text(rng, 40)} stupid {random_text(rng, 40)} scum"
        for doc_id in range(200, 230)
    }
    duplicates = {
        300 + doc_id: apply_random_edits(rng, clean[doc_id], doc_id % 2)
        for doc_id in range(20)
    }
    contaminated = {
        400
        + num_edits: f"{random_text(rng, 90)} {apply_random_edits(rng, benchmark_text, num_edits)}"
        for num_edits in range(5)
    }
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text))
        for doc_id, text in (clean | toxic | duplicates | contaminated).items()
    ]
    rows += [
        rows[0],
        (500, None, None, None, None),
        (501, "", "en", "src0", 0),
        (None, random_text(rng, 50), None, None, 0),
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(stage(run_stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, stored = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )
    assert raw - non_toxic == Counter(list(toxic))
    assert non_toxic - deduplicated == Counter([*duplicates, 0, 501])
    assert deduplicated - decontaminated == Counter(list(contaminated))
    assert (
        mixed.keys() < decontaminated.keys()
        and max(mixed.values()) == 2
        and stored == mixed
    )
    words_before_mix, words_after_mix = (
        sum(len((row.text or "").split()) for row in df.collect())
        for df in results[3:5]
    )
    assert abs(words_after_mix - 1.5 * words_before_mix) <= 2


def test_handles_empty_input_and_cleans_up_intermediate_outputs(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("stage*"))
    result = corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, [], [], [])
    )
    assert len(set(checkpoint_dir.glob("stage*")) - existing_dirs) == 1
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
