from contextlib import ExitStack

import pytest

from footfall.sources.splits import SPLIT_BYTES, small_splits

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(("own", "meanwhile"), [("1g", SPLIT_BYTES), ("1k", 1024)])
def test_applies_smaller_limit_and_restores_session_config_after_error(
    spark, configured, own, meanwhile
):
    with configured({MAX_PARTITION_BYTES_KEY: own}):
        with pytest.raises(OSError), small_splits(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(meanwhile)
            raise OSError("storage went away")
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_overlapping_contexts_keep_limit_until_last_exit(spark):
    with ExitStack() as stack:
        with small_splits(spark):
            stack.enter_context(small_splits(spark))
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(SPLIT_BYTES)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
