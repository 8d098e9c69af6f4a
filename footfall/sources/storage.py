"""Utilities for directories, small files and staged DataFrames on the cluster's shared file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import cycle

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SharedPath:
    """A local, HDFS or object store path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        return self.location.rsplit("/", 1)[-1]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self.spark, self.location.rsplit("/", 1)[0])

    def qualified(self) -> "SharedPath":
        """Return the absolute path, including its scheme."""
        fs, path = self._hadoop()
        return SharedPath(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def glob(self, pattern: str) -> list["SharedPath"]:
        fs, path = (self / pattern)._hadoop()
        return [
            SharedPath(self.spark, status.getPath().toString())
            for status in fs.globStatus(path) or ()
        ]

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def move_to(self, target: "SharedPath") -> None:
        """Move this file to `target` on the same file system."""
        target.parent.make_folder()
        fs, path = self._hadoop()
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"could not move {self} to {target}")

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location)

    def read_bytes(self) -> bytes:
        """Read a small file, returning empty bytes if it does not exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return b""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def new_child(self, prefix: str) -> "SharedPath":
        """Return a unique child path."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator["SharedPath"]:
        """Yield a new subdirectory that is deleted on success and kept for recovery on failure."""
        work_dir = self.new_child(prefix)
        work_dir.make_folder()
        yield work_dir
        fs, path = work_dir._hadoop()
        fs.delete(path, True)

    def _hadoop(self):
        path_class, hadoop_conf = _hadoop_handles(self.spark.sparkContext)
        path = path_class(self.location)
        return path.getFileSystem(hadoop_conf), path


@cache
def _hadoop_handles(context: SparkContext):
    """Return the Hadoop Path class and configuration, cached to avoid repeated JVM calls."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class DurableState:
    """A small crash-safe dictionary. Writes alternate between two files, so a torn write keeps the last value."""

    def __init__(self, folder: SharedPath):
        self._files = [folder / "even.json", folder / "odd.json"]

    def read(self) -> dict:
        return self._newest()[1]

    def version(self) -> int:
        """Return the state's version, which increments on every write that changes the value."""
        return self._newest()[0]

    def write(self, value: dict) -> None:
        version, current = self._newest()
        if value != current:
            self._files[(version + 1) % 2].write_text(
                json.dumps([version + 1, value]) + "\n"
            )

    def _newest(self) -> tuple[int, dict]:
        contents = (file.read_text() for file in self._files)
        return max(
            (tuple(json.loads(text)) for text in contents if text.endswith("\n")),
            default=(0, {}),
        )


_temporary_folder: ContextVar[SharedPath | None] = ContextVar(
    "temporary_folder", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """An unused path in the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    return _scratch_root(spark).new_child(prefix)


def _scratch_root(spark: SparkSession) -> SharedPath:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch()
    return SharedPath(spark, root)


@cache
def _local_scratch() -> str:
    return tempfile.mkdtemp(prefix="footfall-")


def stage(df: DataFrame, path: SharedPath | None = None) -> DataFrame:
    """Materialise a DataFrame by writing it to shared storage and reading it back.

    The result is computed once, has no lineage, survives executor loss, and has size statistics that Spark
    uses to decide whether to broadcast it.
    """
    path = path or _stage_path(df.sparkSession)
    df.write.parquet(str(path))
    return path.read_parquet(df.schema)


def make_alternating_stager(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a variant of `stage` that alternately overwrites two new directories.

    Intended for loops in which each iteration depends only on the previous one.
    """
    paths = cycle([_stage_path(spark), _stage_path(spark)])

    def stage_iteration(df: DataFrame) -> DataFrame:
        path = next(paths)
        df.write.mode("overwrite").parquet(str(path))
        return path.read_parquet(df.schema)

    return stage_iteration


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's staged data to a temporary directory that is deleted if the block succeeds."""
    with _scratch_root(spark).work_folder("stages") as staging_dir:
        token = _temporary_folder.set(staging_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by `compute` and delete any intermediate data it staged."""
    path = _stage_path(spark)
    with temporary_stages(spark):
        return stage(compute(), path)


def _stage_path(spark: SparkSession) -> SharedPath:
    return (_temporary_folder.get() or _scratch_root(spark)).new_child("stage")
