"""Readers for an input folder, and the base DataFrames shared by most queries.

Each table is stored as `<name>.parquet`. Downloads are either kept as raw files in a `<name>` subfolder
or packed into a Parquet table with one row per file or line.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.functions.predicates import is_plausible
from farelake.operators.joins import estimate_bytes
from farelake.plans import airports, geometry, layers, uploads
from farelake.session import get_checkpoint_dir, unique_name
from farelake.sources.folders import (
    filter_data_lines,
    list_files,
    read_data_lines,
    read_files,
)
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.storage import Folder

SCHEMAS = {
    "trips_raw": schemas.TRIP_SCHEMA,
    "trip_uploads": schemas.UPLOAD_SCHEMA,
    "trip_files": schemas.FILE_SCHEMA,
    "trip_csv_lines": schemas.FILE_LINE_SCHEMA,
    "zone_lookup": schemas.ZONE_LOOKUP_SCHEMA,
    "zone_lookup_lines": schemas.LINE_SCHEMA,
    "zone_shapes": schemas.ZONE_SHAPE_SCHEMA,
    "zone_vertices": schemas.ZONE_VERTEX_SCHEMA,
    "zone_border_vertices": schemas.ZONE_VERTEX_SCHEMA,
    "zone_shape_files": schemas.FILE_SCHEMA,
}

_MIN_PACKED_BYTES_PER_TASK = 512 * 2**10
_MAX_PACKED_BYTES_PER_TASK = 64 * 2**20


class Inputs:
    """Lazy access to the input tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, table_name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self._path(table_name)
        )

    def name_of(self, table_name: str) -> str:
        """Register an input table as a temp view and return the view name.

        The schema is inferred rather than enforced, for loads that do their own schema validation.
        """
        return _register_temp_view(
            self.spark.read.parquet(self._path(table_name)), table_name
        )

    def files(self, name: str) -> DataFrame:
        """Read a download's file contents from its folder or packed table."""
        folder = Folder(self.spark, f"{self.folder}/{name}")
        return (
            read_files(self.spark, folder.uri)
            if folder.exists()
            else _repartition_packed_files(self.read(name), "file_name")
        )

    def parquet_files(self, name: str) -> DataFrame:
        """Return a download's Parquet file paths if its folder exists, else file contents from the packed table."""
        folder = Folder(self.spark, f"{self.folder}/{name}")
        return (
            list_files(self.spark, folder.uri) if folder.exists() else self.files(name)
        )

    def lines(self, name: str) -> DataFrame:
        """Read a CSV download's data lines from its folder or packed table."""
        folder = Folder(self.spark, f"{self.folder}/{name}")
        if folder.exists():
            return read_data_lines(self.spark, folder.uri)
        return _repartition_packed_files(
            filter_data_lines(self.read(name)), "line_no", "line_text"
        )

    @cached_property
    def lookup(self) -> DataFrame:
        """The zone lookup table."""
        return self.read("zone_lookup")

    @cached_property
    def shapes(self) -> DataFrame:
        """Zone shape attributes, without geometry."""
        return self.read("zone_shapes")

    @cached_property
    def outlines(self) -> DataFrame:
        """Zone shape vertices reprojected to Web Mercator."""
        return geometry.reproject(self.read("zone_vertices"))

    @cached_property
    def points(self) -> DataFrame:
        """Zone shapes with their Web Mercator centroids."""
        return geometry.zone_points(self.shapes, self.outlines)

    @cached_property
    def bronze(self) -> DataFrame:
        """Trips from the initial upload that have all required values."""
        return layers.to_bronze(self.read("trips_raw"))

    @cached_property
    def silver(self) -> DataFrame:
        """Bronze trips with derived metrics."""
        return layers.to_silver(self.bronze)

    @cached_property
    def plausible(self) -> DataFrame:
        """Silver trips that pass the plausibility checks."""
        return self.silver.filter(is_plausible())

    @cached_property
    def gold(self) -> DataFrame:
        """Silver trips enriched with date, hour and zone names."""
        return layers.to_gold(self.silver, self.lookup)

    @cached_property
    def airport_trips(self) -> DataFrame:
        """Plausible gold trips with an airport dropoff."""
        return airports.airport_trips(self.gold, self.shapes)

    @cached_property
    def pickup_counts(self) -> DataFrame:
        """Airport trip counts by airport and pickup ID."""
        return airports.pickup_counts(self.airport_trips)

    @cached_property
    def later_silver(self) -> DataFrame:
        """Complete trips from all incremental uploads as unmerged silver rows, including `upload_no`."""
        return layers.to_silver(
            layers.to_bronze(self.read("trip_uploads")), keep=["upload_no"]
        )

    @cached_property
    def history(self) -> DataFrame:
        """All raw trips from the initial and incremental uploads."""
        return uploads.history(self.read("trips_raw"), self.read("trip_uploads"))

    @cached_property
    def upload_names(self) -> dict[int, str]:
        """Temp view names of the incremental uploads, keyed by upload number in arrival order."""
        upload_dfs = uploads.split_uploads(
            self.spark.read.parquet(self._path("trip_uploads"))
        )
        return {
            upload_no: _register_temp_view(df, "upload")
            for upload_no, df in upload_dfs.items()
        }

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"


def new_location(spark: SparkSession) -> tuple[str, str]:
    """Return a unique path under the checkpoint directory and a matching catalog name."""
    name = unique_name("farelake")
    return f"{get_checkpoint_dir(spark)}/{name}", name


def new_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse for a single run."""
    return Lakehouse(spark, *new_location(spark))


def _repartition_packed_files(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small packed table across cores, because decoding is slow relative to its size."""
    size_bytes = estimate_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(size_bytes // _MIN_PACKED_BYTES_PER_TASK, num_cores)
    return (
        df.repartition(num_tasks, *key_cols)
        if num_tasks > 1 and size_bytes < num_tasks * _MAX_PACKED_BYTES_PER_TASK
        else df
    )


def _register_temp_view(df: DataFrame, prefix: str) -> str:
    view_name = unique_name(prefix)
    df.createTempView(view_name)
    return view_name
