from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from footfall.sources.storage import (
    SharedPath,
    scratch_path,
    stage,
    make_alternating_stager,
    stage_result,
    temporary_stages,
)


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_stage_result_keeps_output_and_deletes_intermediate_stages(spark):
    staged_dfs = []

    def compute() -> DataFrame:
        staged_dfs.append(stage(spark.range(5)))
        staged_dfs.append(
            make_alternating_stager(spark)(staged_dfs[-1].where("id > 0"))
        )
        staged_dfs.append(stage_result(spark, lambda: staged_dfs[-1].where("id > 1")))
        return staged_dfs[-1].where("id > 2")

    assert sorted(row.id for row in stage_result(spark, compute).collect()) == [3, 4]
    assert all(
        get_input_files(df) and not any(map(Path.exists, get_input_files(df)))
        for df in staged_dfs
    )


def test_cleanup_preserves_named_and_preexisting_stages(spark, tmp_path):
    existing_df = stage(spark.range(1))
    with temporary_stages(spark):
        named_df = stage(existing_df, SharedPath(spark, tmp_path / "named"))
        output_df = stage(existing_df, scratch_path(spark, "output"))
    assert [df.count() for df in (existing_df, named_df, output_df)] == [1, 1, 1]


def test_failed_context_keeps_its_stages_and_restores_staging_directory(spark):
    with pytest.raises(InterruptedError), temporary_stages(spark):
        staged_df = stage(spark.range(1))
        raise InterruptedError
    assert staged_df.count() == 1
    assert (
        get_input_files(stage(staged_df))[0].parents[1]
        == get_input_files(staged_df)[0].parents[2]
    )
