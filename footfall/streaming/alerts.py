"""Streaming alert state for each rule and series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.monitoring.alerts import (
    ALERT_KEYS,
    firing_time,
    last_check_time,
    evaluate_rules,
    merge_hourly_runs,
    match_samples_to_rules,
)
from footfall.monitoring.series import (
    SERIES_KEYS,
    TARGET_KEYS,
    explode_by_hour,
    filter_finite,
)
from footfall.operators.frames import empty_frame, union_all
from footfall.operators.lookups import semi_join
from footfall.operators.spans import merge_runs
from footfall.sources.inputs import SERIES_SCHEMA
from footfall.sources.storage import SharedPath, stage
from footfall.streaming.live_table import LiveTable
from footfall.streaming.running import start_stateless

_TARGET_SCHEMA = ", ".join(f"{name} string" for name in TARGET_KEYS)
_ALERT_HOUR_SCHEMA = (
    f"rule_name string, interval_seconds int, {_TARGET_SCHEMA}, hour bigint"
)
_SAMPLES_SCHEMA = (
    f"{_ALERT_HOUR_SCHEMA}, sample_ts timestamp, sample_value double, divisor double"
)
_RUNS_SCHEMA = f"{_ALERT_HOUR_SCHEMA}, runs array<struct<span_start: timestamp, span_end: timestamp, breach: boolean>>"
_RUN_FIELDS = ("hour", "span_start", "span_end", "breach")
_ROLLUP_SCHEMA = (
    f"rule_name string, interval_seconds int, {_TARGET_SCHEMA}, horizon bigint, fired bigint, "
    "recent array<struct<hour: bigint, span_start: timestamp, span_end: timestamp, breach: boolean>>"
)
_STATES_SCHEMA = (
    f"rule_name string, {SERIES_SCHEMA}, checked_at timestamp, alert_state string, pending_at timestamp, "
    "times_fired bigint"
)


class LiveAlertStates:
    """Track each series' alert state (normal, pending, firing or no data) and how many times it has fired.

    A late sample can start, end or merge old episodes, so samples that match a rule are retained, partitioned
    by hour. A batch re-evaluates only the affected hours of each series, and stores each hour as a few runs of
    consecutive checks with the same result. States are derived from one rollup row per alert, which holds the
    runs of its last two hours and the count of earlier episodes. Older runs are read only when an alert
    receives a sample from before those two hours.
    """

    def __init__(self, folder: SharedPath, rules: DataFrame):
        self.folder = folder
        self.rules = rules
        self._samples = folder / "samples"
        self._runs = LiveTable(folder / "runs", _RUNS_SCHEMA, [*ALERT_KEYS, "hour"])
        self._rolled = LiveTable(folder / "rolled", _ROLLUP_SCHEMA, ALERT_KEYS)
        self._clock = LiveTable(
            folder / "clock", "name string, micros bigint", ["name"]
        )
        self._states = LiveTable(
            folder / "states", _STATES_SCHEMA, ["rule_name", *SERIES_KEYS]
        )

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stateless(
            filter_finite(samples), self.folder, self._apply, interval
        )

    def read(self) -> DataFrame:
        return self._states.read()

    def _apply(self, samples: DataFrame, batch_id: int) -> None:
        hourly_samples = explode_by_hour(match_samples_to_rules(samples, self.rules))
        # Rebalance to avoid writing one file per task and hour when a backlog spans many hours.
        batch_samples = (
            hourly_samples.distinct()
            .hint("rebalance", "hour")
            .withColumn("batch", F.lit(batch_id))
        )
        writer = batch_samples.write.partitionBy("hour", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            str(self._samples)
        )
        with (self.folder / "work").work_folder("hours") as work_dir:
            affected_keys = stage(
                hourly_samples.select(*ALERT_KEYS, "hour").distinct(),
                work_dir / "touched",
            )
            updated_runs = self._runs.upsert(
                self._runs_by_hour(self._samples_of(affected_keys)), batch_id
            )
            self._rolled.upsert(
                self._rolled_up(self._open_runs(updated_runs, batch_id, work_dir)),
                batch_id,
            )

        batch_times = samples.select(
            F.lit("newest_sample").alias("name"),
            F.unix_micros("sample_ts").alias("micros"),
        )
        all_times = batch_times.unionByName(self._clock.read(before=batch_id))
        clock = self._clock.upsert(
            all_times.groupBy("name").agg(F.max("micros").alias("micros")), batch_id
        ).first()
        if clock:
            self._states.upsert(self._states_at(clock.micros), batch_id)

    def _samples_of(self, keys: DataFrame) -> DataFrame:
        """Read all stored samples for the given alerts and hours, without listing other hour partitions."""
        hour_paths = [
            str(self._samples / f"hour={row.hour}")
            for row in keys.select("hour").distinct().collect()
        ]
        if not hour_paths:
            return empty_frame(self.folder.spark, _SAMPLES_SCHEMA)
        reader = self.folder.spark.read.schema(_SAMPLES_SCHEMA).option(
            "basePath", str(self._samples)
        )
        return semi_join(reader.parquet(*hour_paths), keys)

    def _runs_by_hour(self, hourly_samples: DataFrame) -> DataFrame:
        checks = evaluate_rules(hourly_samples, self.rules).where(F.isnotnull("breach"))
        # Add a placeholder run per sampled hour so that a series with no evaluated value still gets a state.
        sampled_hours = (
            hourly_samples.where(F.isnotnull("sample_value"))
            .select(*ALERT_KEYS, "hour")
            .distinct()
        )
        runs = merge_hourly_runs(checks, [*ALERT_KEYS, "breach"]).unionByName(
            sampled_hours, True
        )
        # The list size is bounded by the number of checks per hour.
        run_list = F.collect_list(F.struct("span_start", "span_end", "breach"))
        return runs.groupBy(*ALERT_KEYS, "hour").agg(run_list.alias("runs"))

    def _open_runs(
        self, updates: DataFrame, batch_id: int, work_dir: SharedPath
    ) -> DataFrame:
        """Return each updated alert's runs that are not rolled up, with the count of earlier episodes in `fired`."""
        # Labels may be null. Joining on a struct makes the comparison null-safe, unlike plain join keys.
        key = F.struct(*ALERT_KEYS).alias("watch")
        hours = updates.groupBy(key).agg(F.collect_set("hour").alias("hours"))
        rollups = self._rolled.read(before=batch_id).select(
            key, "horizon", "fired", "recent"
        )
        is_late = F.coalesce(F.array_min("hours") < F.col("horizon"), F.lit(False))
        alerts = stage(
            hours.join(rollups, "watch", "left").withColumn("is_late", is_late),
            work_dir / "watches",
        )

        on_time = alerts.where("NOT is_late").fillna({"fired": 0})
        unchanged = on_time.select(
            "watch.*", "fired", "hours", F.inline("recent")
        ).where("NOT array_contains(hours, hour)")
        changed = (
            updates.select("*", key)
            .join(on_time, "watch")
            .select(*ALERT_KEYS, "fired", "hour", F.inline("runs"))
        )
        replayed = self._runs.lookup(
            alerts.where("is_late").select("watch.*")
        ).withColumn("fired", F.lit(0))
        return union_all(
            [
                unchanged.drop("hours"),
                changed,
                replayed.select(*ALERT_KEYS, "fired", "hour", F.inline("runs")),
            ]
        )

    def _rolled_up(self, runs: DataFrame) -> DataFrame:
        """Count the episodes before each alert's `horizon`. Retain the last run before it, which may still be open."""
        alert_window = Window.partitionBy(*ALERT_KEYS)
        runs = runs.withColumn("horizon", F.max("hour").over(alert_window) - 1)
        keys = [*ALERT_KEYS, "horizon", "fired", "breach"]
        older_runs = merge_runs(
            runs.where("hour < horizon"), keys, F.col("interval_seconds")
        )
        is_closed = F.col("span_end") < F.max("span_end").over(alert_window)
        has_fired = F.col("breach") & (firing_time("span_start") <= F.col("span_end"))
        older_runs = older_runs.join(
            self.rules.select("rule_name", "hold_seconds"), "rule_name"
        ).withColumns(
            {
                "hour": F.col("horizon") - 1,
                "is_closed": is_closed,
                "has_fired": has_fired,
            }
        )
        all_runs = (
            runs.where("hour >= horizon")
            .unionByName(older_runs, True)
            .fillna({"is_closed": False})
        )
        return all_runs.groupBy(*ALERT_KEYS, "horizon").agg(
            (
                F.max("fired") + F.count_if(F.col("is_closed") & F.col("has_fired"))
            ).alias("fired"),
            F.collect_list(F.when(~F.col("is_closed"), F.struct(*_RUN_FIELDS))).alias(
                "recent"
            ),
        )

    def _states_at(self, now_micros: int) -> DataFrame:
        recent_runs = self._rolled.read().select(
            *ALERT_KEYS, "fired", F.inline("recent")
        )
        runs = merge_runs(
            recent_runs, [*ALERT_KEYS, "fired", "breach"], F.col("interval_seconds")
        )
        runs_with_times = runs.join(
            self.rules.drop("interval_seconds"), "rule_name"
        ).withColumns(
            {
                "checked_at": last_check_time(F.timestamp_micros(F.lit(now_micros))),
                "firing_at": firing_time("span_start"),
            }
        )
        breach = F.col("breach")
        is_current = F.col("checked_at").between(F.col("span_start"), F.col("span_end"))
        has_fired = breach & (F.col("firing_at") <= F.least("span_end", "checked_at"))
        state = F.when(has_fired, "firing").when(breach, "pending").otherwise("normal")
        return runs_with_times.groupBy("rule_name", *SERIES_KEYS, "checked_at").agg(
            F.coalesce(F.max(F.when(is_current, state)), F.lit("no_data")).alias(
                "alert_state"
            ),
            F.max(F.when(is_current & breach, F.col("span_start"))).alias("pending_at"),
            (F.max("fired") + F.count_if(has_fired)).alias("times_fired"),
        )
