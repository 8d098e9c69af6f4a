"""Helpers for running streaming queries.

Given a trigger `interval` such as '1 minute', a job runs until it is stopped. Without one, it processes all
available data and terminates, which suits scheduled runs. In both modes it resumes from its checkpoint.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.layers.tables import Table
from footfall.layers.warehouse import Warehouse
from footfall.session import run_concurrently
from footfall.sources.storage import SharedPath, stage

BatchHandler = Callable[[DataFrame, int], None]

# Late data is never dropped, so state grows with the number of keys. RocksDB keeps it on disk instead of the heap,
# and changelog checkpointing uploads only the changes. Values already set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = Lock()


def start_stateless(
    df: DataFrame, folder: SharedPath, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its ID. The batch is cached first, so the source is read once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().count()
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return _start(df.writeStream.foreachBatch(process_batch), folder, interval)


def start_stateful(
    df: DataFrame, folder: SharedPath, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Call `handler` with the aggregation rows updated by each micro-batch and the batch ID.

    The rows are staged to storage first, so `handler` can reread them without rerunning the stateful
    operators. Its joins also get size statistics and adaptive query execution, which Spark disables inside
    stateful streams.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (folder / "work").work_folder("batch") as work_dir:
            handler(stage(batch_df, work_dir / "rows"), batch_id)

    with _start_lock, _state_defaults(df.sparkSession):
        return _start(
            df.writeStream.outputMode("update").foreachBatch(process_batch),
            folder,
            interval,
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def batch_load_id(folder: SharedPath, batch_id: int) -> str:
    """Build a load ID from the stream name and batch ID, so a replayed batch overwrites its earlier load."""
    return f"{_stream_name(folder)}-{batch_id}"


def append_batch(
    warehouse: Warehouse,
    outputs: Mapping[Table, DataFrame],
    folder: SharedPath,
    batch_id: int,
) -> None:
    """Append the outputs of a micro-batch to their tables exactly once.

    On replay, outputs that were already fully written are skipped. Rewriting them would create new files,
    which a downstream streaming reader would treat as new rows.
    """
    load_id = batch_load_id(folder, batch_id)

    def append(table: Table, df: DataFrame) -> None:
        stored_count = warehouse.rows_in_load(table, load_id)
        if not stored_count or stored_count != df.count():
            warehouse.append(table, df, load_id)

    run_concurrently(
        warehouse.spark, [partial(append, *output) for output in outputs.items()]
    )


def stream_folder(warehouse: Warehouse, name: str) -> SharedPath:
    """Return the warehouse directory for a stream's checkpoint and working tables."""
    return warehouse.root / "_streams" / name


def _start(
    writer: DataStreamWriter, folder: SharedPath, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(folder / "checkpoint"))
        .trigger(**trigger)
        .start()
    )


def _stream_name(folder: SharedPath) -> str:
    """Get or create a name unique to the checkpoint, since a new checkpoint restarts batch IDs at 0."""
    name_file = folder / "checkpoint" / "stream-name"
    if not name_file.read_text():
        name_file.write_text(f"stream-{uuid.uuid4().hex[:12]}")
    return name_file.read_text()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
