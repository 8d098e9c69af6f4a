"""SparkSession defaults and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These defaults do not affect results and can be overridden through spark-submit.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run has far more stages than the default codegen cache holds (100), and micro-batches reuse their code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one set by spark-submit."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    # The spark-submit configuration is only readable once the JVM gateway is initialised.
    SparkContext._ensure_initialized(conf=conf)
    submit_conf = SparkConf()
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, submit_conf.get(key, value))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
