import os
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import pytest

from footfall.layers.warehouse import Warehouse
from footfall.session import build_session
from footfall.sources.inputs import SCHEMAS
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.buffer.pageSize": "1m",
            # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Prevent old stages from being evicted while `rows_read` sums their metrics.
            "spark.appStateStore.asyncTracking.enable": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(settings: dict[str, str]):
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_tasks(configured):
    """Disable partition coalescing so that small inputs run across several tasks, as large ones do."""
    with configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    ):
        yield


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and returns its stage metrics."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def collect_stage_metrics(action: Callable[[], object]) -> list:
        first_job_id = jvm_context.dagScheduler().numTotalJobs()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
        )
        stage_ids = {
            stage_id
            for job in jobs
            if job
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return [
            jvm_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
        ]

    return collect_stage_metrics


@pytest.fixture
def rows_read(stages_of):
    """Return a function that runs an action and counts the rows its tasks read from files."""
    return lambda action: sum(stage.inputRecords() for stage in stages_of(action))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


def tables(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_inputs(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_inputs(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
    )
