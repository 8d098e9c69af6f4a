from footfall.llm.__main__ import main
from footfall.llm.corpus import read_table


def test_jobs_write_reports_and_files_to_specified_paths(spark, small_dir, tmp_path):
    def run_and_count(job: str, *extra_args: str) -> int:
        main(
            [job, "--data", small_dir, "--output", str(tmp_path / job), *extra_args],
            spark,
        )
        return spark.read.parquet(str(tmp_path / job)).count()

    assert (
        run_and_count("document_fingerprints")
        == read_table(spark, small_dir, "documents").count()
    )
    assert (
        run_and_count("archived_pages", "--folder", f"{tmp_path}/warc")
        == read_table(spark, small_dir, "pages").count()
    )
    assert list((tmp_path / "warc").glob("*.warc.gz"))
