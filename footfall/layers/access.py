"""A common read interface for the layers, whether persisted or derived from raw messages on demand."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.counting import total
from footfall.functions.marks import concat_quality_flags
from footfall.layers.entities import EVENT, VISIT, Entity, event_date
from footfall.layers.feeds import BROWSER, Feed
from footfall.layers.marts import ENRICHED_COLUMNS, VISIT_CONTEXT, Mart
from footfall.layers.tables import EVENTS
from footfall.layers.typed import (
    RAW_ORDER,
    get_candidate_versions,
    filter_quarantined,
    type_messages,
    build_typed_rows,
)
from footfall.operators.frames import union_all
from footfall.operators.skew import (
    find_hot_keys,
    salted_join,
    sample_for_hot_keys,
    sample_files,
)
from footfall.sources.storage import stage

# Inclusive start and end dates. None leaves that end unbounded.
DateRange = tuple[date | None, date | None]
ALL_DAYS: DateRange = (None, None)

_COUNT_COLUMNS = ("typed", "marked", "quarantined")


class Layers(ABC):
    """Read interface for reports. Callers request the columns they need, so unneeded feeds are never scanned."""

    spark: SparkSession

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return all raw messages for a feed, including duplicates."""

    @abstractmethod
    def typed(self, feed: Feed) -> DataFrame:
        """Return the latest record for each key in a feed."""

    @abstractmethod
    def quarantine(self, feed: Feed) -> DataFrame:
        """Return a feed's messages that have at least one quality flag."""

    @abstractmethod
    def visits(self) -> DataFrame:
        """Return one row per visit."""

    @abstractmethod
    def events(self, *columns: str, days: DateRange = ALL_DAYS) -> DataFrame:
        """Return one row per event in the date range, with the given columns (all by default)."""

    @abstractmethod
    def hot_visits(self) -> list[str]:
        """Return the IDs of the few visits with enough events to need salting in joins."""

    def tallies(self, feed: Feed) -> DataFrame:
        """Return one row with a feed's `typed`, `marked` (typed and flagged) and `quarantined` row counts."""
        typed = (
            self.typed(feed)
            .select(F.lit(1), _has_parse_errors(), F.lit(0))
            .toDF(*_COUNT_COLUMNS)
        )
        return _sum_counts(typed.union(self.quarantine(feed).selectExpr("0", "0", "1")))

    def visit_ids(self) -> DataFrame:
        return self.visits().select("click_id")

    def visit_context(self, *columns: str) -> DataFrame:
        """Return the given visit columns keyed by click_id. Visits where they are all null may be omitted."""
        return self.visits().select("click_id", *columns)

    def shared(self, df: DataFrame) -> DataFrame:
        """Prepare a projection of a layer table for repeated reads, materialising it if needed."""
        return df

    def assembled(self, entity: Entity, load_time: datetime) -> DataFrame:
        """Build an entity's rows from the current typed tables."""
        return entity.assemble(*[self.typed(feed) for feed in entity.feeds], load_time)

    def enriched(self, *columns: str) -> DataFrame:
        """Return one row per event, joined to its visit context, with the given columns (all by default)."""
        columns = columns or ENRICHED_COLUMNS
        flag_columns = ["ods_parse_errors"] if "parse_errors" in columns else []
        visit_columns = [
            column for column in columns if column in VISIT_CONTEXT
        ] + flag_columns
        if not visit_columns:
            return self.events(*columns)
        event_columns = [
            column
            for column in EVENTS.columns
            if column in ("event_id", "click_id", *columns, *flag_columns)
        ]
        return enrich_events(
            self.events(*event_columns),
            self.visit_context(*visit_columns),
            self.hot_visits(),
        ).select(*columns)

    def mart(self, mart: Mart, days: DateRange = ALL_DAYS) -> DataFrame:
        events = self.events(
            *dict.fromkeys(["click_id", *mart.event_columns]), days=days
        )
        return mart.over(
            events,
            self.visit_context(*mart.visit_columns) if mart.visit_columns else None,
        )


class DerivedLayers(Layers):
    """Layers that are not persisted: every read is a lazy plan over the raw messages."""

    def __init__(
        self,
        spark: SparkSession,
        read_raw: Callable[[Feed], DataFrame],
        load_time: datetime,
    ):
        self.spark = spark
        self.load_time = load_time
        self._read_raw = read_raw

    def landed(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> "DerivedLayers":
        """Return layers derived from messages ingested in [since, before), with `before` as the load time if set."""

        def read_raw(feed: Feed) -> DataFrame:
            df = self.raw(feed)
            if since:
                df = df.where(F.col("ingest_ts") >= since)
            return df.where(F.col("ingest_ts") < before) if before else df

        return DerivedLayers(self.spark, read_raw, before or self.load_time)

    def raw(self, feed: Feed) -> DataFrame:
        return self._read_raw(feed)

    def versions(self, feed: Feed) -> DataFrame:
        return get_candidate_versions(self.raw(feed), feed)

    def typed(self, feed: Feed) -> DataFrame:
        return build_typed_rows(self.raw(feed), feed)

    def quarantine(self, feed: Feed) -> DataFrame:
        return filter_quarantined(type_messages(self.raw(feed), feed))

    def tallies(self, feed: Feed) -> DataFrame:
        return _sum_counts(self.key_tallies(feed))

    def key_tallies(self, feed: Feed) -> DataFrame:
        """Return each key's `raw` row count, contribution to `tallies` and latest `click_id`, parsing only once."""
        raw = self.raw(feed).withColumn("copies", F.lit(1))
        if feed.repetitive:
            # Deduplicate payloads first, since parsing costs several times as much as a shuffle.
            payloads = raw.groupBy(F.xxhash64("raw"), "raw").agg(
                F.max(F.struct(*RAW_ORDER[:-1])), F.count("*")
            )
            raw = payloads.toDF("hash", "raw", "last", "copies").select(
                "raw", "last.*", "copies"
            )
        visit_id = (
            F.col("click_id")
            if "click_id" in feed.columns
            else F.lit(None).cast("string")
        )
        parse_result = F.struct(
            _has_parse_errors().alias("marked"), visit_id.alias("visit")
        )
        key_stats = (
            type_messages(raw, feed)
            .groupBy(F.col(feed.key).alias("key"))
            .agg(
                F.max_by(parse_result, F.struct(*RAW_ORDER)).alias("newest"),
                F.sum("copies").alias("raw"),
                F.sum(F.col("copies") * _has_parse_errors()).alias("quarantined"),
            )
        )
        typed = F.isnotnull("key").cast("int")
        flagged = (typed * F.col("newest.marked")).alias("marked")
        return key_stats.select(
            F.col("newest.visit").alias("click_id"),
            "raw",
            typed.alias("typed"),
            flagged,
            "quarantined",
        )

    def visits(self) -> DataFrame:
        return self.assembled(VISIT, self.load_time)

    def visit_ids(self) -> DataFrame:
        return union_all(
            self.versions(feed).select("click_id") for feed in VISIT.feeds
        ).distinct()

    def visit_context(self, *columns: str) -> DataFrame:
        for feed in VISIT.feeds:
            if set(columns) <= set(feed.columns):
                return self.typed(feed).select("click_id", *columns)
        return super().visit_context(*columns)

    def events(self, *columns: str, days: DateRange = ALL_DAYS) -> DataFrame:
        columns = columns or EVENTS.columns
        if set(columns) <= {*BROWSER.columns, "event_date"}:
            events = self.typed(BROWSER).withColumn(
                "event_date", event_date(self.load_time)
            )
        else:
            events = self.assembled(EVENT, self.load_time)
        return filter_range(events, "event_date", *days).select(*columns)

    def hot_visits(self) -> list[str]:
        return find_hot_keys(
            type_messages(
                sample_for_hot_keys(sample_files(self.raw(BROWSER))), BROWSER
            ),
            "click_id",
        )

    def shared(self, df: DataFrame) -> DataFrame:
        return stage(df)


def enrich_events(
    events: DataFrame, visits: DataFrame, hot_visits: Sequence[str] = ()
) -> DataFrame:
    """Left join events to visits. If both have a quality flag column, concatenate the two into `parse_errors`."""
    visit_context = visits.drop("dds_update_ts").withColumnRenamed(
        "ods_parse_errors", "visit_marks"
    )
    joined = salted_join(
        events, visit_context, "click_id", "event_id", hot_visits, "left"
    )
    if "visit_marks" not in visit_context.columns:
        return joined
    return joined.withColumn(
        "parse_errors", concat_quality_flags("ods_parse_errors", "visit_marks")
    ).drop("visit_marks")


def filter_range(
    df: DataFrame, column: str, lower_bound: object, upper_bound: object
) -> DataFrame:
    """Filter to rows where `column` is within the inclusive bounds. None means unbounded."""
    if lower_bound is not None:
        df = df.where(F.col(column) >= lower_bound)
    return df if upper_bound is None else df.where(F.col(column) <= upper_bound)


def _has_parse_errors() -> Column:
    """Return 1 if the row has parse errors, otherwise 0."""
    return F.least(F.size("parse_errors"), F.lit(1))


def _sum_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.agg(*[total(name).alias(name) for name in _COUNT_COLUMNS])
