"""Helpers for running vectorised Python in Spark tasks with bounded memory, and for file I/O on executors."""

import ctypes
import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import cache
from pathlib import Path
from typing import TypeVar
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.errors import CheckFailed
from footfall.llm.words import chunk_by_size
from footfall.sources.storage import SharedPath, scratch_path

# Approximate amount of text processed at a time. Intermediate arrays are tens of times larger than the text.
SLICE_BYTES = 2**20

# A running task holds several off-heap copies of its Arrow batch, so stay well below Spark's 64 MB default.
BATCH_BYTES = 4 * SLICE_BYTES

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BUFFER_BYTES = 2**20
_PACKAGE_DIR = Path(__file__).parents[1]

Columns = Sequence[pa.Array | np.ndarray | Sequence]
Tool = TypeVar("Tool")

# Id of the step (`map_partitions` call) that this worker last ran a task for.
_last_step: str | None = None


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns in `schema` order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    step_id = uuid.uuid4().hex

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _begin_task(step_id)
        for columns in func(batches):
            if columns:
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to small slices of a DataFrame with a `text` column. Each call may return any number of rows."""
    return map_partitions(
        df,
        lambda batches: (
            func(part) for batch in batches for part in slice_batch(batch)
        ),
        schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: StructType | str
) -> DataFrame:
    """Replace the `text` column with the columns that `func` computes from it."""
    passthrough_schema = df.drop("text").schema
    added_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def process_slice(part: pa.RecordBatch) -> Columns:
        return [*part.select(passthrough_schema.names).columns, *func(part["text"])]

    return map_slices(
        df, process_slice, StructType([*passthrough_schema, *added_schema])
    )


def slice_batch(
    batch: pa.RecordBatch, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices holding `target_bytes` of text each, to within one row."""
    return (
        batch[rows]
        for rows in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, target_bytes
        )
    )


@cache
def kept_for_step(make: Callable[[str], Tool], definition: str) -> Tool:
    """Return `make(definition)`, cached across a worker's consecutive tasks for the same `map_partitions` call."""
    return make(definition)


def _begin_task(step_id: str) -> None:
    """Free the previous step's cached resources and memory when a reused worker starts a new step."""
    global _last_step
    if step_id == _last_step:
        return
    _last_step = step_id
    if kept_for_step.cache_info().currsize:
        kept_for_step.cache_clear()
        gc.collect()
    pa.default_memory_pool().release_unused()
    # glibc retains freed memory until malloc_trim is called. Other C libraries lack this function.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors when running from a folder. Archives are shipped by spark-submit.

    Also sets the session's Arrow batch size limit to `BATCH_BYTES`, unless a limit is already configured.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    folder = scratch_path(spark, _PACKAGE_DIR.name).qualified()
    path = folder / f"{folder.name}.zip"
    path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(path))


def create_output_folder(spark: SparkSession, location: str) -> SharedPath:
    """Create a folder for task output. Raise `CheckFailed` if it is not empty, rather than overwriting it."""
    folder = SharedPath(spark, location).qualified()
    if folder.glob("*"):
        raise CheckFailed(f"{folder} is not empty")
    folder.make_folder()
    return folder


def open_file(uri: str, read_ahead: bool = True) -> io.BufferedReader:
    """Open a file on the shared file system for random-access reads inside a task."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(
        filesystem.open_input_file(path), _BUFFER_BYTES if read_ahead else 1
    )


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write task output to a hidden temporary file and rename it on success.

    Failed attempts leave no visible output, and retries are idempotent: they write the same rows to the same name.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
