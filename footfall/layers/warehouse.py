"""Parquet-backed warehouse: tables under a single root directory and their write operations.

Rows are staged before any stored data is modified, so a failed write leaves the table readable, and every write
is idempotent. Each table supports only one rewrite job at a time, with no concurrent appends.
"""

import math
import re
import uuid
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from footfall.errors import CheckFailed
from footfall.layers.access import ALL_DAYS, DateRange, Layers, filter_range
from footfall.layers.catalog import VIEW_LAYER, Catalog
from footfall.layers.feeds import Feed
from footfall.layers.marts import MARTS
from footfall.layers.tables import (
    ALL_TABLES,
    ENTITY_TABLES,
    EVENTS,
    LAYERS,
    REQUIRED_TABLES,
    VISITS,
    Table,
    quarantine_table,
    raw_table,
    typed_table,
)
from footfall.layers.typed import get_latest_versions, get_latest_persisted_versions
from footfall.operators.frames import empty_frame, union_all
from footfall.operators.lookups import (
    bloom_semi_join,
    selective_semi_join,
    bloom_anti_join,
)
from footfall.operators.skew import find_hot_keys, sample_for_hot_keys, sample_files
from footfall.session import run_concurrently
from footfall.sources.splits import SPLIT_BYTES
from footfall.sources.storage import DurableState, SharedPath, scratch_path, stage

FULL_LOAD_ID = "full"

# Compaction merges files up to this size. Sorting their rows takes about seven times as much memory.
TARGET_FILE_BYTES = 32 * 1024**2

# In a keyed table, keys are unique across all loads whose ID has this prefix.
_UNIQUE_PREFIX = "unique-"
_WORK_DIR = "_work"
_STAGED_PARTS_DIR = "parts"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse(Layers):
    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = SharedPath(spark, root).qualified()
        self.catalog = Catalog(self.root, prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the session's shared scratch directory, with unique database names."""
        root = scratch_path(spark, "warehouse")
        return cls(spark, str(root), prefix=root.name.replace("-", "_") + "_")

    def initialise(self) -> "Warehouse":
        """Create any missing layers, tables and views, preserving existing ones and their data."""
        for folder in [
            *(self.root / layer for layer in LAYERS),
            *map(self.folder, REQUIRED_TABLES),
        ]:
            folder.make_folder()
        self._register()
        self.verify()
        return self

    def attach(self) -> "Warehouse":
        """Register an earlier session's tables for SQL access when there is no metastore. Writes no data."""
        if not self._is_catalogued():
            self._register()
        return self

    def verify(self) -> None:
        """Raise `CheckFailed` if a required table or view is missing. Modifies neither storage nor the catalog.

        The catalog is checked if it is persistent or already lists this warehouse. Otherwise only storage is checked.
        """
        is_catalogued = self._is_catalogued()
        registered_layers = {layer for layer in LAYERS if self.catalog.has_layer(layer)}
        required = [
            (table.layer, table.name, self.folder(table)) for table in REQUIRED_TABLES
        ]
        required += [(VIEW_LAYER, mart.name, self.root / VIEW_LAYER) for mart in MARTS]
        missing = [
            f"{layer}.{name}"
            for layer, name, folder in required
            if not folder.exists()
            or (
                is_catalogued
                and not (layer in registered_layers and self.catalog.has(layer, name))
            )
        ]
        if missing:
            raise CheckFailed(
                f"the warehouse in {self.root} lacks {', '.join(missing)}"
            )

    def folder(self, table: Table) -> SharedPath:
        return self.root / table.layer / table.name

    def stored_tables(self) -> list[Table]:
        return [table for table in ALL_TABLES if self.folder(table).exists()]

    def parts(self, table: Table) -> dict[str, str]:
        """The folders that hold a table's rows, such as `month_id=202503/load_id=a`, each with one of its files."""
        depth = len(table.partitions)
        return {
            "/".join(file.split("/")[-depth - 1 : -1]): file
            for file in self._files(table).inputFiles()
        }

    def scan(
        self, table: Table, partition_paths: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, including its layout-only columns, optionally limited to the given partitions or months."""
        df = self._files(table)
        if rewrite := self._journal(table).read():
            df = df.where(~_partition_filter(table, rewrite["folders"])).unionByName(
                self._set_aside(table, rewrite)
            )
        return (
            df
            if partition_paths is None
            else df.where(_partition_filter(table, partition_paths))
        )

    def read(self, table: Table) -> DataFrame:
        return self.scan(table).select(*table.columns)

    def raw(self, feed: Feed) -> DataFrame:
        return self.read(raw_table(feed))

    def typed(self, feed: Feed) -> DataFrame:
        table = typed_table(feed)
        if self._appended_parts(table):
            return get_latest_versions(self.scan(table), feed).select(*table.columns)
        return self.read(table)

    def quarantine(self, feed: Feed) -> DataFrame:
        return self.read(quarantine_table(feed))

    def visits(self) -> DataFrame:
        return self.read(VISITS)

    def events(self, *columns: str, days: DateRange = ALL_DAYS) -> DataFrame:
        return filter_range(self.scan(EVENTS), "event_date", *days).select(
            *columns or EVENTS.columns
        )

    def hot_visits(self) -> list[str]:
        return find_hot_keys(
            sample_for_hot_keys(sample_files(self.events("click_id"))), "click_id"
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table with `rows` and return the stored table."""
        self._finish_rewrite(table)
        old_partitions = self.parts(table)
        _write(
            table, _apply_table_layout(table, rows, FULL_LOAD_ID), self.folder(table)
        )
        if old_partitions:
            # Dynamic overwrite replaces partitions once all rows are written, but skips those that receive no rows.
            current_files = set(self._files(table).inputFiles())
            self._empty(
                table,
                [
                    partition
                    for partition, file in old_partitions.items()
                    if file in current_files
                ],
            )
        self.catalog.table_rewritten(table)
        return self.read(table)

    def append(self, table: Table, rows: DataFrame, load_id: str) -> None:
        """Append one load. Idempotent for the same rows and `load_id`."""
        if table.divided_by != "load_id" or table in ENTITY_TABLES:
            raise ValueError(f"{table} takes no appends")
        _validate_load_id(load_id)
        self._finish_rewrite(table)
        _write(
            table,
            _with_partition_columns(table, rows, F.lit(load_id)),
            self.folder(table),
        )
        self.catalog.load_appended(table, load_id)

    def stored_load(self, table: Table, load_id: str) -> DataFrame | None:
        """Return the rows stored under `load_id`, or None if that load was never appended."""
        _validate_load_id(load_id)
        paths = [
            str(folder)
            for folder in self.folder(table).glob(f"month_id=*/load_id={load_id}")
        ]
        return self.spark.read.schema(table.schema).parquet(*paths) if paths else None

    def rows_in_load(self, table: Table, load_id: str) -> int:
        """Count the rows stored under `load_id`. Runs no Spark job if that load was never appended."""
        load_df = self.stored_load(table, load_id)
        return 0 if load_df is None else load_df.count()

    def merge(self, table: Table, rows: DataFrame, load_time: datetime) -> DataFrame:
        """Upsert one entity load, skipping keys updated after `load_time`, and return the stored table."""
        newer_df = self.scan(table).where(F.col("dds_update_ts") > load_time)
        return self.upsert(
            table,
            rows if newer_df.isEmpty() else rows.join(newer_df, table.key, "left_anti"),
        )

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert `rows`, replacing all existing rows with matching keys, and return the stored table.

        Only partitions that gain or lose a row are rewritten: individual files, or individual days of events.
        """
        self._upsert(table, rows)
        return self.read(table)

    def upsert_versions(self, feed: Feed, rows: DataFrame) -> DataFrame:
        """Upsert into a typed table and return only the upserted rows, read back from their new files."""
        table = typed_table(feed)
        load_id = self._upsert(table, rows)
        return self.scan(table).where(
            F.col("load_id").startswith(f"{_UNIQUE_PREFIX}{load_id}-")
        )

    def compact(self, feed: Feed) -> None:
        """Deduplicate a typed table to the latest version of each key and merge small files.

        Only months containing appended versions, or another version of an appended key, are rewritten.
        """
        table = typed_table(feed)
        self._finish_rewrite(table)
        if not (appended_partitions := self._appended_parts(table)):
            return
        months = self._months_sharing_keys(table, appended_partitions)
        latest_df = get_latest_persisted_versions(self.scan(table, months), feed)
        if not table.gathered_by_day:
            latest_df = _coalesce_by_month(
                table,
                latest_df,
                {month: (self.folder(table) / month).size() for month in months},
            )
        with self.work_folder() as job_dir:
            _write(
                table,
                _apply_table_layout(table, latest_df, FULL_LOAD_ID),
                job_dir / _STAGED_PARTS_DIR,
                "static",
            )
            self._journal(table).write({"job": job_dir.name, "folders": months})
            self._finish_rewrite(table)

    def work_folder(self) -> AbstractContextManager[SharedPath]:
        """Create a working directory for a job's intermediate tables, retained until the job succeeds."""
        return (self.root / _WORK_DIR).work_folder("job")

    def _is_catalogued(self) -> bool:
        return self.catalog.outlasts_session or any(map(self.catalog.has_layer, LAYERS))

    def _register(self) -> None:
        layers = [layer for layer in LAYERS if (self.root / layer).exists()]
        tables = self.stored_tables()
        for layer in layers:
            self.catalog.add_layer(layer)
        for table in tables:
            self.catalog.add_table(table)
        if VIEW_LAYER in layers and all(table in tables for table in ENTITY_TABLES):
            for mart in MARTS:
                self.catalog.add_view(mart)

    def _files(self, table: Table) -> DataFrame:
        folder = self.folder(table)
        return (
            folder.read_parquet(table.stored_schema)
            if folder.exists()
            else empty_frame(self.spark, table.stored_schema)
        )

    def _appended_parts(self, table: Table) -> list[str]:
        return [
            partition
            for partition in self.parts(table)
            if f"load_id={_UNIQUE_PREFIX}" not in partition
        ]

    def _months_sharing_keys(
        self, table: Table, partition_paths: Collection[str]
    ) -> list[str]:
        """Return the months of the given partitions, plus any other months that share a key with them."""
        months = _get_month_partitions(partition_paths)
        if other_months := _get_month_partitions(self.parts(table)) - months:
            matched_df = selective_semi_join(
                self.scan(table, other_months),
                self.scan(table, partition_paths).select(table.key),
            )
            months |= {
                row[0]
                for row in matched_df.selectExpr(_partition_path_sql(["month_id"]))
                .distinct()
                .collect()
            }
        return sorted(months)

    def _upsert(self, table: Table, rows: DataFrame) -> str:
        """Upsert `rows` and return the load ID they were written under."""
        self._finish_rewrite(table)
        if not (existing_partitions := self.parts(table)):
            self.replace(table, rows)
            return FULL_LOAD_ID
        load_id = uuid.uuid4().hex[:12]
        target_df = self.scan(table)
        partition_path = F.expr(_partition_path_sql(table.partitions)).alias("part")
        with self.work_folder() as job_dir:
            _write(
                table,
                _apply_table_layout(table, rows, load_id),
                job_dir / _STAGED_PARTS_DIR,
                "static",
            )
            load_df = (job_dir / _STAGED_PARTS_DIR).read_parquet(table.stored_schema)
            # Most incoming rows are inserts. Finding the few replaced keys first avoids shuffling the wide rows.
            replaced_df = stage(
                selective_semi_join(
                    target_df.select(table.key, partition_path),
                    load_df.select(table.key),
                ),
                job_dir / "replaced",
            )
            changed_partitions = (
                load_df.select(partition_path)
                .union(replaced_df.select("part"))
                .distinct()
                .collect()
            )
            if stale_partitions := [
                row.part
                for row in changed_partitions
                if row.part in existing_partitions
            ]:
                retained_df = _anti_join_keys(
                    target_df.where(_partition_filter(table, stale_partitions)),
                    replaced_df.select(table.key),
                )
                _build_writer(table, retained_df).mode("append").parquet(
                    str(job_dir / _STAGED_PARTS_DIR)
                )
            self._journal(table).write(
                {"job": job_dir.name, "folders": stale_partitions}
            )
            self._finish_rewrite(table)
        return load_id

    def _journal(self, table: Table) -> DurableState:
        """Return the journal of partitions with a pending rewrite. Reads use the staged rows until it is committed."""
        return DurableState(self.root / _WORK_DIR / str(table))

    def _set_aside(self, table: Table, rewrite: dict) -> DataFrame:
        job_dir = self.root / _WORK_DIR / rewrite["job"]
        if _is_legacy_rewrite(rewrite):
            reader = self.spark.read.schema(table.stored_schema).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(str(job_dir / "rows"))
        return (job_dir / _STAGED_PARTS_DIR).read_parquet(table.stored_schema)

    def _finish_rewrite(self, table: Table) -> None:
        if not (rewrite := self._journal(table).read()):
            return
        job_dir = self.root / _WORK_DIR / rewrite["job"]
        if _is_legacy_rewrite(rewrite):
            _write(
                table,
                self._set_aside(table, rewrite),
                job_dir / _STAGED_PARTS_DIR,
                "static",
            )
        self._overwrite(table, job_dir, rewrite["folders"])
        self.spark.catalog.refreshByPath(str(self.folder(table)))
        self.catalog.table_rewritten(table)
        self._journal(table).write({})

    def _overwrite(
        self, table: Table, job_dir: SharedPath, stale_partitions: Collection[str]
    ) -> None:
        """Replace stale partitions by moving a job's staged files into the table, without rewriting them."""
        self._empty(table, stale_partitions)
        # Each row is now either in the table or still staged, so no partition may be hidden or truncated again.
        self._journal(table).write({"job": job_dir.name, "folders": []})
        depth = len(table.partitions)

        def commit_file(file: SharedPath) -> None:
            target = self.folder(table) / "/".join(str(file).split("/")[-depth - 1 :])
            if not target.exists():
                file.move_to(target)

        run_concurrently(
            self.spark,
            [
                partial(commit_file, file)
                for file in (job_dir / _STAGED_PARTS_DIR).glob(
                    "*=*/" * depth + "*.parquet"
                )
            ],
        )

    def _empty(self, table: Table, partition_paths: Collection[str]) -> None:
        self._fill(
            table,
            dict.fromkeys(
                partition_paths, empty_frame(self.spark, table.stored_schema)
            ),
        )

    def _fill(self, table: Table, rows_by_partition: dict[str, DataFrame]) -> None:
        """Overwrite each of the given partition directories with its DataFrame."""
        levels = list(table.partitions)[-1:]
        folder = self.folder(table)
        writes = [
            partial(_write, table, rows, folder / partition, "static", levels)
            for partition, rows in rows_by_partition.items()
        ]
        run_concurrently(self.spark, writes)


def _validate_load_id(load_id: str) -> None:
    if not re.fullmatch(rf"(?!{_UNIQUE_PREFIX})[\w-]+", load_id, re.ASCII):
        raise ValueError(
            f"a load id has only letters, digits, dashes and underscores: {load_id!r}"
        )


def _is_legacy_rewrite(rewrite: dict) -> bool:
    """Return whether the rewrite was started by an earlier release, which staged rows without partition directories."""
    return "whole_months" in rewrite


def _get_month_partitions(partition_paths: Collection[str]) -> set[str]:
    return {path.partition("/")[0] for path in partition_paths}


def _partition_path_sql(levels: Collection[str]) -> str:
    """Build a SQL expression for a row's partition path from the partition columns in `levels`."""
    return " || '/' || ".join(
        f"'{column}=' || coalesce(string({column}), '{_NULL_PARTITION}')"
        for column in levels
    )


def _partition_filter(table: Table, partition_paths: Collection[str]) -> Column:
    """Build a predicate on partition columns only, so Spark prunes all other partitions."""
    quoted_paths = ", ".join(f"'{path}'" for path in ("", *partition_paths))
    return F.expr(
        " OR ".join(
            f"({_partition_path_sql(levels)}) IN ({quoted_paths})"
            for levels in (["month_id"], table.partitions)
        )
    )


def _anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join using a Bloom filter, so very few retained rows are shuffled regardless of the number of keys."""
    false_positives_df = bloom_semi_join(rows, keys_df).join(
        keys_df, keys_df.columns, "left_anti"
    )
    return bloom_anti_join(rows, keys_df).unionByName(false_positives_df)


def _coalesce_by_month(
    table: Table, rows: DataFrame, bytes_by_month: dict[str, int]
) -> DataFrame:
    """Coalesce to about one task per `TARGET_FILE_BYTES` without a shuffle, grouping small months together."""
    months = sorted(bytes_by_month, key=bytes_by_month.get)
    groups = {}
    for month, cumulative_bytes in zip(
        months, accumulate(map(bytes_by_month.get, months))
    ):
        groups.setdefault(cumulative_bytes // TARGET_FILE_BYTES, []).append(month)
    return union_all(
        rows.where(_partition_filter(table, group)).coalesce(
            math.ceil(sum(map(bytes_by_month.get, group)) / TARGET_FILE_BYTES)
        )
        for group in groups.values()
    )


def _with_partition_columns(
    table: Table, rows: DataFrame, load_id: Column
) -> DataFrame:
    return rows.withColumns({"month_id": table.month(), "load_id": load_id}).select(
        *table.stored_types
    )


def _apply_table_layout(table: Table, rows: DataFrame, load_id: str) -> DataFrame:
    """Add partition columns. In a keyed table, each task writes its own partition, covering a few days or raw loads.

    Corrections mostly affect recent rows, so an upsert then touches only a few partitions.
    """
    if not table.key:
        return _with_partition_columns(table, rows, F.lit(load_id))
    if table.gathered_by_day:
        rows = rows.withColumn("_day", table.day()).hint("rebalance", "_day")
    return _with_partition_columns(
        table,
        rows,
        F.concat_ws("-", F.lit(_UNIQUE_PREFIX + load_id), F.spark_partition_id()),
    )


def _write(
    table: Table,
    rows: DataFrame,
    folder: SharedPath,
    mode: str = "dynamic",
    levels: Sequence[str] = (),
) -> None:
    _build_writer(table, rows, levels).mode("overwrite").option(
        "partitionOverwriteMode", mode
    ).parquet(str(folder))


def _build_writer(
    table: Table, rows: DataFrame, levels: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer. Keyed tables are sorted by key and get a Bloom filter, so a lookup reads about one page."""
    levels = list(levels or table.partitions)
    columns = [
        column
        for column in table.stored_types
        if column in levels or column not in table.partitions
    ]
    writer = (
        rows.select(*columns)
        .sortWithinPartitions(*levels, table.key or table.month_of)
        .write.partitionBy(*levels)
    )
    if table.key:
        writer.option(f"parquet.bloom.filter.enabled#{table.key}", True)
        writer.option(f"parquet.bloom.filter.candidates.number#{table.key}", 8)
        writer.option("parquet.bloom.filter.adaptive.enabled", True)
    else:
        # Tasks read whole row groups, so keep them small to let a large message file be split across tasks.
        writer.option("parquet.block.size", SPLIT_BYTES // 2)
    # Zstandard compresses JSON strings and hexadecimal IDs to about half their size under Snappy.
    return writer.option("compression", "zstd")
