"""Input split size limits for tasks that sort or cache whole messages, regardless of table size."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Parsed messages grow to up to 50x their stored size, so Spark's default 128 MB splits would spill or exhaust the heap.
SPLIT_BYTES = 8 * 1024**2

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

_conf_lock = Lock()
_active_overrides: Counter[SparkSession] = Counter()
_original_limits: dict[SparkSession, str | None] = {}


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at `SPLIT_BYTES`, keeping any lower existing limit.

    Contexts may overlap, including across threads. The original setting is restored when the last one exits.
    """
    with _conf_lock:
        if not _active_overrides[spark]:
            limit_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                    spark.conf.get(_MAX_PARTITION_BYTES_CONF)
                )
            )
            _original_limits[spark] = spark.conf.get(_MAX_PARTITION_BYTES_CONF, None)
            spark.conf.set(_MAX_PARTITION_BYTES_CONF, min(limit_bytes, SPLIT_BYTES))
        _active_overrides[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_overrides[spark] -= 1
            if not _active_overrides[spark]:
                del _active_overrides[spark]
                if (original_limit := _original_limits.pop(spark)) is None:
                    spark.conf.unset(_MAX_PARTITION_BYTES_CONF)
                else:
                    spark.conf.set(_MAX_PARTITION_BYTES_CONF, original_limit)
