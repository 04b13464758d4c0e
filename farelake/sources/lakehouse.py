"""The tables and views of one lakehouse: a root folder with one catalog database per layer."""

import json
import re
from collections.abc import Mapping, Sequence
from string import Template
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.storage import Folder
from farelake.sources.tables import (
    AppendTable,
    MonthPartitionedTable,
    Source,
    Table,
    find_orphaned_folders,
    write_new,
)

LAYERS = ("raw", "bronze", "silver", "gold", "reports")
DEFAULT_NAME = "cabs"

# The column that `Lakehouse.land` uses to route each row to a table.
OUTCOME_COL = "outcome"

_OWNER_METADATA = "FARELAKE"
_VIEWS_METADATA = "VIEWS"
_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")

Kind = TypeVar("Kind", bound=Table)


class Lakehouse:
    """Defines table names and locations: `<name>_silver.trips` is stored in `<location>/silver/trips`.

    Opening an existing lakehouse registers its tables and views in this session's catalog,
    so jobs need no persistent metastore. Any other location must be empty, so that overwriting a table
    can never affect files the library does not own.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = DEFAULT_NAME):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.folder = Folder(spark, location)
        is_new = not self.folder.entries()
        if not is_new and not self.folder.has_note(_OWNER_METADATA):
            raise ValueError(
                f"{self.folder.uri} holds other files; a new lakehouse needs an empty folder"
            )
        self._create_databases()
        if is_new:
            self.folder.write_note(
                _OWNER_METADATA,
                "The tables in this folder are written and replaced by farelake.",
            )
        else:
            for table in self._stored_tables():
                table.attach()
            self._list_views(json.loads(self.folder.read_note(_VIEWS_METADATA) or "{}"))

        self.bronze_lookup = self.table("bronze", "zone_lookup")
        self.silver_lookup = self.table("silver", "zone_lookup")
        self.gold_lookup = self.table("gold", "dim_zone")
        self.stage_trips = self.table("bronze", "stage_trips")
        self.bronze_trips = self.table("bronze", "trips", AppendTable)
        self.silver_trips = self.table("silver", "trips", AppendTable)
        self.gold_trips = self.table("gold", "trips", AppendTable)
        self.gold_hourly_revenue = self.table("gold", "hourly_revenue")
        self.gold_months = self.table("gold", "trips_by_month", MonthPartitionedTable)
        self.zone_outlines = self.table("gold", "zone_outlines")
        self.zone_points = self.table("gold", "zone_points")
        self.silver_view = f"{name}_silver.trips_view"
        self.gold_view = f"{name}_gold.trips_view"

    def table(self, layer: str, name: str, table_cls: type[Kind] = Table) -> Kind:
        """Return a handle to a table in `layer`. The table need not exist yet."""
        return table_cls(
            self.spark,
            f"{self.name}_{layer}.{name}",
            self.folder / f"{_validate_identifier(layer)}/{_validate_identifier(name)}",
        )

    def read(self, source: Source) -> DataFrame:
        """Resolve a source to a DataFrame. Tables are refreshed, as another process may have replaced their files."""
        if isinstance(source, DataFrame):
            return source
        if table_match := re.fullmatch(
            rf"{self.name}_({'|'.join(LAYERS)})\.({_IDENTIFIER_PATTERN.pattern})",
            source,
        ):
            self.table(*table_match.groups()).attach()
        self.spark.catalog.refreshTable(source)
        return self.spark.table(source)

    def checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes `table`. It must be kept as long as the table."""
        return (
            self.folder / "checkpoints" / table.name.removeprefix(f"{self.name}_")
        ).uri

    def land(
        self, name: str, df: DataFrame, columns_by_outcome: Mapping[str, Sequence[str]]
    ) -> dict[str, Table]:
        """Overwrite each raw table `<name>_<outcome>` with that outcome's rows and listed columns.

        The tables are partitions of a single write, so the input is read and parsed only once.
        """
        folder = self.folder / f"raw/{_validate_identifier(name)}"
        output_folder = write_new(df, folder, [OUTCOME_COL])
        tables = {
            outcome: self.table("raw", f"{name}_{outcome}")
            for outcome in columns_by_outcome
        }
        for outcome, table in tables.items():
            (partition_folder := output_folder / f"{OUTCOME_COL}={outcome}").create()
            table.adopt(
                df.selectExpr(*columns_by_outcome[outcome]).schema, partition_folder
            )
        for orphaned_folder in find_orphaned_folders(
            folder, [output_folder, *self.table("raw", name).folders()]
        ):
            orphaned_folder.release()
        return tables

    def define_views(self, queries: Mapping[str, str]) -> None:
        """Create the views in order and persist their definitions, replacing all previously saved ones.

        `${lake}` in a view's name or SQL is substituted with the lakehouse name.
        """
        self._list_views(queries)
        self.folder.write_note(_VIEWS_METADATA, json.dumps(queries))

    def leftovers(self) -> list[str]:
        """List orphaned data folders that no table references. They are safe to delete while no job is running.

        A job only deletes replaced folders that it wrote itself, so those from earlier runs become orphans.
        """
        tables = self._stored_tables()
        active_folders = [folder for table in tables for folder in table.folders()]
        return [
            folder.uri
            for table in tables
            for folder in find_orphaned_folders(table.folder, active_folders)
        ]

    def _create_databases(self) -> None:
        if self.spark.catalog.databaseExists(f"{self.name}_bronze"):
            catalog_location = dict(
                self.spark.sql(f"DESCRIBE DATABASE {self.name}_bronze").collect()
            )["Location"]
            if (self.folder / "bronze").uri not in (
                catalog_location,
                unquote(catalog_location),
            ):
                raise ValueError(
                    f"The catalog already uses the name {self.name!r} for the tables in {catalog_location}"
                )
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name}_{layer} LOCATION {(self.folder / layer).sql}"
            )

    def _stored_tables(self) -> list[Table]:
        names = (
            (layer, name)
            for layer in LAYERS
            for name in (self.folder / layer).entries()
        )
        return [
            self.table(layer, name)
            for layer, name in names
            if _IDENTIFIER_PATTERN.fullmatch(name)
        ]

    def _list_views(self, queries: Mapping[str, str]) -> None:
        for view, query in queries.items():
            self.spark.sql(
                Template(f"CREATE OR REPLACE VIEW {view} AS {query}").safe_substitute(
                    lake=self.name
                )
            )


def _validate_identifier(name: str) -> str:
    """Return `name` if it is safe as both a SQL identifier and a folder name; otherwise raise ValueError."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain lower-case name")
    return name
