"""The standard batch pipeline from raw messages to the quality summary. Stops at the first failed check."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import CheckFailed
from footfall.layers.tables import (
    ENTITY_TABLES,
    QUALITY_SUMMARY,
    QUARANTINE_TABLES,
    RAW_TABLES,
    TYPED_TABLES,
    Table,
)
from footfall.layers.warehouse import Warehouse
from footfall.operators.frames import from_rows, union_all
from footfall.plans import loads
from footfall.quality.counts import typed_quality
from footfall.quality.integrity import link_counts

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
ORPHAN_CHECK_STEP = "check_dds_integrity"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    number: int
    name: str
    status: str
    measure: int | None


@dataclass(frozen=True)
class RunReport:
    steps: tuple[StepResult, ...]

    def require_success(self) -> None:
        for step in self.steps:
            if step.status == FAILED:
                raise CheckFailed(
                    f"step {step.name} failed with measure {step.measure}"
                )

    def passed(self, step_name: str) -> bool:
        return any(
            step.name == step_name and step.status == SUCCESS for step in self.steps
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "step_no int, step_name string, status string, measure bigint"
        return from_rows(spark, [astuple(step) for step in self.steps], schema)


def run_gated(
    warehouse: Warehouse, load_time: datetime, full_refresh: bool = True
) -> RunReport:
    """Load the typed and entity tables, then the summary if there are no orphan events.

    Each step's measure is a row count from the stored tables. A failed check is recorded in the report
    without a retry, and the remaining steps are skipped. Spark and storage errors propagate, after which
    the pipeline is safe to rerun.
    """

    def count_rows(tables: Iterable[Table]) -> int:
        return union_all(warehouse.read(table).select() for table in tables).count()

    def check_raw() -> int:
        warehouse.verify()
        return count_rows(RAW_TABLES)

    def load_typed() -> int:
        loads.load_typed(warehouse)
        return count_rows(TYPED_TABLES)

    def report_quality() -> int:
        report = {row.table_name: row for row in typed_quality(warehouse).collect()}
        for name, row in report.items():
            log.info(
                "%s: %d of %d rows marked", name, row.rows_with_errors, row.total_rows
            )
        return sum(report[table.name].total_rows for table in QUARANTINE_TABLES)

    def load_entities() -> int:
        loads.load_entities(warehouse, load_time, full_refresh)
        return count_rows(ENTITY_TABLES)

    steps = (
        ("check_stg", check_raw, _is_positive),
        ("load_ods", load_typed, _accept_any),
        ("check_ods_quality", report_quality, _accept_any),
        ("load_dds", load_entities, _accept_any),
        (
            ORPHAN_CHECK_STEP,
            lambda: link_counts(warehouse).first().orphan_events,
            _is_zero,
        ),
        (
            "load_dm_summary",
            lambda: loads.write_summary(warehouse, load_time).count(),
            _accept_any,
        ),
        ("validate_dm_summary", lambda: count_rows([QUALITY_SUMMARY]), _is_positive),
    )
    results, status = [], SUCCESS
    for number, (name, action, is_valid) in enumerate(steps, start=1):
        status, measure = (
            _run_step(action, is_valid) if status == SUCCESS else (SKIPPED, None)
        )
        log.info("step %d, %s: %s (%s)", number, name, status, measure)
        results.append(StepResult(number, name, status, measure))
    return RunReport(tuple(results))


def _run_step(
    action: Callable[[], int], is_valid: Callable[[int], bool]
) -> tuple[str, int | None]:
    try:
        measure = action()
    except CheckFailed as exc:
        log.error("%s", exc)
        return FAILED, None
    return SUCCESS if is_valid(measure) else FAILED, measure


def _is_positive(rows: int) -> bool:
    return rows > 0


def _is_zero(rows: int) -> bool:
    return rows == 0


def _accept_any(rows: int) -> bool:
    return True
