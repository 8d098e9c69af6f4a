"""Entry points for reading layers from a data directory."""

from datetime import datetime

from pyspark.sql import SparkSession

from footfall.example import LOAD_TIME
from footfall.layers.access import DerivedLayers, Layers
from footfall.layers.tables import RAW_TABLES
from footfall.layers.warehouse import Warehouse
from footfall.sources.inputs import read_input


def open_layers(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> Layers:
    """Return the stored layers if `data_dir` is a warehouse; otherwise derive them from its input tables."""
    warehouse = Warehouse(spark, data_dir)
    if any(warehouse.folder(table).exists() for table in RAW_TABLES):
        return warehouse
    return DerivedLayers(
        spark, lambda feed: read_input(spark, data_dir, feed.raw_name), load_time
    )


def derive_layers(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DerivedLayers:
    """Derive the layers from the raw messages in `data_dir`, ignoring any stored downstream tables."""
    return DerivedLayers(spark, open_layers(spark, data_dir).raw, load_time)
