"""Register the warehouse in the SQL catalog: one database per layer, with external tables and mart views."""

import re

from pyspark.sql import DataFrame

from footfall.layers.marts import Mart
from footfall.layers.tables import EVENTS, VISITS, Table
from footfall.sources.storage import SharedPath

VIEW_LAYER = "dm"


class Catalog:
    """Catalog entries for the warehouse under `root`. `prefix` lets several warehouses share a catalog.

    The files are the source of truth and the entries only reference them, so jobs also run without a metastore.
    """

    def __init__(self, root: SharedPath, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a database prefix has only letters, digits and underscores: {prefix!r}"
            )
        self.spark = root.spark
        self.root = root
        self.prefix = prefix

    @property
    def outlasts_session(self) -> bool:
        return self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"

    def name(self, layer: str, name: str) -> str:
        return f"{self.prefix}{layer}.{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.name(layer, name))

    def has(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, name))

    def has_layer(self, layer: str) -> bool:
        """Check whether the layer's database exists and belongs to this warehouse."""
        database = self.prefix + layer
        if not self.spark.catalog.databaseExists(database):
            return False
        return (
            self.spark.catalog.getDatabase(database).description == self._description()
        )

    def objects(self, layer: str) -> dict[str, str]:
        """Map each object name in a layer to its type: table or view."""
        if not self.has_layer(layer):
            return {}
        tables = self.spark.sql(f"SHOW TABLES IN {self.prefix}{layer}").collect()
        views = {
            row.viewName
            for row in self.spark.sql(f"SHOW VIEWS IN {self.prefix}{layer}").collect()
        }
        names = [row.tableName for row in tables if not row.isTemporary]
        return {name: "view" if name in views else "table" for name in names}

    def add_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} COMMENT {{description}} LOCATION {{folder}}",
            description=self._description(),
            folder=str(self.root / layer),
        )
        if not self.has_layer(layer):
            raise ValueError(
                f"database {self.prefix}{layer} belongs to something else; choose another prefix"
            )

    def add_table(self, table: Table) -> None:
        """Register a table with only its declared columns, partitioned if they include its partition column."""
        if self.has(table.layer, table.name):
            return
        is_partitioned = table.divided_by in table.columns
        layout = (
            f"PARTITIONED BY ({table.divided_by})"
            if is_partitioned
            else "OPTIONS (recursiveFileLookup true)"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table.layer, table.name)} ({table.schema}) USING parquet "
            f"{layout} LOCATION {{folder}}",
            folder=str(self.root / table.layer / table.name),
        )
        self._sync_partitions(table)

    def add_view(self, mart: Mart) -> None:
        if self.has(VIEW_LAYER, mart.name):
            return
        events, visits = (
            self.name(table.layer, table.name) for table in (EVENTS, VISITS)
        )
        query = mart.query.format(events=events, visits=visits)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name(VIEW_LAYER, mart.name)} AS {query}"
        )

    def table_rewritten(self, table: Table) -> None:
        """Sync a table's catalog entry with its files, if its layer is registered."""
        if not self.has_layer(table.layer):
            return
        name = self.name(table.layer, table.name)
        if self.has(table.layer, table.name):
            if dict(self.spark.table(name).dtypes) == table.types:
                self._sync_partitions(table)
                self.spark.catalog.refreshTable(name)
                return
            # A column type changed. Dropping an external table removes only its metadata, not its files.
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} has other columns and was not made by this warehouse"
                )
            self.spark.sql(f"DROP TABLE {name}")
        self.add_table(table)

    def load_appended(self, table: Table, load_id: str) -> None:
        """Record the load ID. Altering the table invalidates the session's cached file listing without relisting."""
        if self.has_layer(table.layer):
            self.add_table(table)
            name = self.name(table.layer, table.name)
            self.spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ('last_load' = '{load_id}')"
            )

    def _sync_partitions(self, table: Table) -> None:
        """Sync the table's catalog partitions with storage.

        Partitions are nested in month directories unknown to the catalog, so each needs an explicit location.
        """
        if table.divided_by not in table.columns:
            return
        name = self.name(table.layer, table.name)
        column = table.divided_by
        partition_dirs = (self.root / table.layer / table.name).glob(
            f"month_id=*/{column}=*"
        )
        locations = {path.name.partition("=")[2]: str(path) for path in partition_dirs}
        registered = {
            row.partition.partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale := registered - locations.keys():
            self.spark.sql(
                f"ALTER TABLE {name} DROP "
                + ", ".join(f"PARTITION ({column} = '{day}')" for day in stale)
            )
        if unregistered := locations.keys() - registered:
            partition_specs = " ".join(
                f"PARTITION ({column} = '{day}') LOCATION {locations[day]!r}"
                for day in unregistered
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")

    def _description(self) -> str:
        return f"Clickstream warehouse in {self.root}"
