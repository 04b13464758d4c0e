"""Full loads, incremental loads and alternative merge strategies for the lakehouse layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.calendar import month_start
from farelake.functions.money import rounded_money_sum
from farelake.operators.ranking import in_order
from farelake.plans import analysis, landing, layers, loads, upkeep
from farelake.queries.inputs import Inputs, new_lakehouse, new_location
from farelake.rules import AIRPORT_IDS, DEFAULT_TRIP_LIMITS
from farelake.schemas import TRIP_COLUMNS, TRIP_KEY
from farelake.session import materialize, unique_name
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.months import MONTH_COL
from farelake.sources.tables import LOAD_COL


def lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the zone lookup unchanged into all three layers and return each layer's rows."""
    lake = new_lakehouse(spark)
    loads.load_lookup(lake, Inputs(spark, folder).name_of("zone_lookup"))
    tables = {
        "bronze": lake.bronze_lookup,
        "silver": lake.silver_lookup,
        "gold": lake.gold_lookup,
    }
    bronze, silver, gold = (
        table.read().select(F.lit(layer).alias("layer"), "*")
        for layer, table in tables.items()
    )
    return bronze.union(silver).union(gold)


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Query the silver view over the bronze table, which adds time of day, duration, km, speed, price and slot."""
    lake = _lakehouse_with_bronze(Inputs(spark, folder))
    layers.publish_views(lake)
    return spark.sql("SELECT * FROM IDENTIFIER(:view)", {"view": lake.silver_view})


def gold_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Query the gold view over the silver view and zone lookup table, which adds date, hour and zone names."""
    inputs = Inputs(spark, folder)
    lake = _lakehouse_with_bronze(inputs)
    loads.load_lookup(lake, inputs.lookup)
    layers.publish_views(lake)
    return spark.sql("SELECT * FROM IDENTIFIER(:view)", {"view": lake.gold_view})


def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the initial upload through all layers and return the gold trips."""
    return lakehouse_after_first_load(Inputs(spark, folder)).gold_trips.rows()


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each incremental upload, inserting only trips with new timestamps, and return the gold trips."""
    return _lakehouse_after_all_uploads(Inputs(spark, folder)).gold_trips.rows()


def raw_to_gold_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Build all eight tables from scratch in one call and return their row counts and fare totals."""
    inputs = Inputs(spark, folder)
    sources = (
        inputs.name_of("zone_lookup"),
        inputs.name_of("trips_raw"),
        inputs.upload_names.values(),
    )
    return analysis.layer_control_totals(
        loads.raw_to_gold(spark, *sources, *new_location(spark))
    )


def trip_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis on the stored layers and return the row count of each report it writes."""
    inputs = Inputs(spark, folder)
    reports = analysis.run_analysis(
        lakehouse_after_first_load(inputs), inputs.shapes, inputs.outlines
    )
    return analysis.control_totals(reports).selectExpr(
        "table_name AS report", "row_count"
    )


def per_airport_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis separately for each airport and join the stored slot shares with the slot averages."""
    inputs = Inputs(spark, folder)
    lake = lakehouse_after_first_load(inputs)
    reports = analysis.run_airport_analyses(
        lake, inputs.shapes, inputs.outlines, AIRPORT_IDS, DEFAULT_TRIP_LIMITS
    )

    def union_airport_reports(report: str) -> DataFrame:
        report_dfs = (
            tables[report].read().selectExpr(f"{airport}L AS airport_id", "*")
            for airport, tables in reports.items()
        )
        return reduce(DataFrame.union, report_dfs)

    join_keys = ["airport_id", "slot_start", "slot_label"]
    joined_df = union_airport_reports("airport_slot_shares").join(
        union_airport_reports("airport_slot_averages"), join_keys
    )
    return in_order(joined_df, "airport_id", "share_rank")


def reopen_lakehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Reopen a lakehouse from its path alone, merge the uploads, and return monthly row counts and fare totals.

    Totals cover each trip table and view. Uploads are merged into bronze only, so the silver and gold
    tables lag behind the views.
    """
    inputs = Inputs(spark, folder)
    lake = Lakehouse(
        spark, lakehouse_after_first_load(inputs).folder.uri, unique_name("reopened")
    )
    for upload in inputs.upload_names.values():
        loads.merge_upload_into_bronze(lake, upload)
    catalog_objects = {
        "bronze_table": (lake.bronze_trips.name, MONTH_COL),
        "silver_table": (lake.silver_trips.name, MONTH_COL),
        "gold_table": (lake.gold_trips.name, MONTH_COL),
        "silver_view": (lake.silver_view, "pickup_datetime"),
        "gold_view": (lake.gold_view, "pickup_date"),
    }
    fare_dfs = (
        spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name}).select(
            F.lit(label).alias("object_name"),
            month_start(date_col).alias(MONTH_COL),
            "fare_amount",
        )
        for label, (name, date_col) in catalog_objects.items()
    )
    by_month = reduce(DataFrame.union, fare_dfs).groupBy("object_name", MONTH_COL)
    totals_df = by_month.agg(
        F.count("*").alias("row_count"),
        rounded_money_sum("fare_amount").alias("fare_total"),
    )
    return in_order(totals_df, "object_name", MONTH_COL)


def withdraw_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploads, roll back the earliest incremental upload, and return the gold trips.

    The rollback inserts rows that were previously skipped because their merge keys matched that upload.
    """
    inputs = Inputs(spark, folder)
    lake = _lakehouse_after_all_uploads(inputs)
    if inputs.upload_names:
        upkeep.roll_back_upload(
            lake, min(inputs.upload_names), inputs.name_of("trip_uploads")
        )
    return lake.gold_trips.rows()


def compact_trip_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploads, compact the trip tables, and replay the last upload.

    Return the row count, fare total and before/after file counts for each table and month.
    """
    inputs = Inputs(spark, folder)
    lake = _lakehouse_after_all_uploads(inputs)
    before_df = materialize(
        upkeep.monthly_control_totals(lake).selectExpr(
            "table_name", MONTH_COL, "files AS files_before"
        )
    )
    upkeep.compact_trips(lake)
    if inputs.upload_names:
        loads.incremental_load(lake, inputs.upload_names[max(inputs.upload_names)])
    joined_df = upkeep.monthly_control_totals(lake).join(
        before_df, ["table_name", MONTH_COL]
    )
    totals_df = joined_df.selectExpr(
        "table_name",
        MONTH_COL,
        "row_count",
        "fare_total",
        "files_before",
        "files AS files_after",
    )
    return in_order(totals_df, "table_name", MONTH_COL)


def merge_bronze_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each upload, merge it on the trip timestamps, and return the bronze trips."""
    inputs = Inputs(spark, folder)
    lake = _lakehouse_with_bronze(inputs)
    for upload in inputs.upload_names.values():
        loads.merge_upload_into_bronze(lake, upload)
    return lake.bronze_trips.read().select(*TRIP_COLUMNS)


def merge_on_wide_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows inserted into bronze when the merge key includes vendor and zones to keep simultaneous trips."""
    inputs = Inputs(spark, folder)
    lake = new_lakehouse(spark)
    loads.replace_bronze(lake, _read_first_upload(inputs))
    for upload in inputs.upload_names.values():
        loads.merge_upload_into_bronze(lake, upload, TRIP_KEY)
    return lake.bronze_trips.loads_after(0).select("upload_no", *TRIP_COLUMNS)


def silver_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows inserted by a single catch-up merge when silver lags bronze by several uploads."""
    inputs = Inputs(spark, folder)
    lake = _lakehouse_with_silver(inputs)
    for upload in inputs.upload_names.values():
        loads.merge_upload_into_bronze(lake, upload)
    return loads.reconcile_silver(lake)


def upsert_trip_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all uploads and return the latest version of each trip with its source upload number."""
    inputs = Inputs(spark, folder)
    lake = new_lakehouse(spark)
    table = loads.upsert_trips(lake, _read_first_upload(inputs))
    for upload in inputs.upload_names.values():
        loads.upsert_trips(lake, upload)
    return table.read().select("upload_no", *TRIP_COLUMNS)


def gold_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh gold after each upload, overwriting only the affected month partitions.

    Return the row count, revenue and last upload number for each month.
    """
    inputs = Inputs(spark, folder)
    lake = _lakehouse_with_silver(inputs)
    loads.load_lookup(lake, inputs.lookup)
    loads.refresh_gold_months(lake)
    upload_by_load = {0: None}
    for upload_no, upload in inputs.upload_names.items():
        loads.merge_upload_into_bronze(lake, upload)
        loads.merge_into_silver(lake)
        loads.refresh_gold_months(lake)
        upload_by_load.setdefault(lake.silver_trips.last_load(), upload_no)
    upload_map = F.map_from_arrays(
        F.lit([*upload_by_load]), F.lit([*upload_by_load.values()]).cast("array<int>")
    )
    return (
        lake.gold_months.read()
        .groupBy(MONTH_COL)
        .agg(
            F.count("*").alias("row_count"),
            rounded_money_sum("fare_amount").alias("total_revenue"),
            upload_map[F.max(LOAD_COL)].alias("last_upload_no"),
        )
    )


def hourly_revenue_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Update the hourly summary table incrementally and return a snapshot of it after each upload."""
    inputs = Inputs(spark, folder)
    lake = _lakehouse_with_silver(inputs)
    loads.update_hourly_summary(lake)
    snapshot_table = lake.table("gold", "hourly_revenue_states")

    def read_snapshot(upload_no: int | None) -> DataFrame:
        return lake.gold_hourly_revenue.read().select(
            F.lit(upload_no).cast("int").alias("upload_no"), "*"
        )

    snapshot_table.overwrite(read_snapshot(None))
    for upload_no, upload in inputs.upload_names.items():
        loads.merge_upload_into_bronze(lake, upload)
        loads.merge_into_silver(lake)
        loads.update_hourly_summary(lake)
        snapshot_table.overwrite(snapshot_table.read().union(read_snapshot(upload_no)))
    return snapshot_table.read().filter(F.col("upload_no").isNotNull())


def gold_lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and publish a new zone lookup release, then return the refreshed gold trips."""
    inputs = Inputs(spark, folder)
    lake = lakehouse_after_first_load(inputs)
    release = landing.land_lookup_csv(lake, inputs.lines("zone_lookup_lines"))
    loads.refresh_lookup(lake, release.landed.name)
    return lake.gold_trips.rows()


def files_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold trips from downloads only: the zone lookup CSV, the trip CSV exports, then the Parquet files."""
    inputs = Inputs(spark, folder)
    lake = new_lakehouse(spark)
    loads.load_lookup(
        lake,
        landing.land_lookup_csv(lake, inputs.lines("zone_lookup_lines")).landed.name,
    )
    loads.first_load(
        lake, landing.land_trip_csv(lake, inputs.lines("trip_csv_lines")).landed.name
    )
    loads.incremental_load(
        lake,
        landing.land_trip_files(lake, inputs.parquet_files("trip_files")).landed.name,
    )
    return lake.gold_trips.rows()


def lakehouse_after_first_load(inputs: Inputs) -> Lakehouse:
    """Create a lakehouse with the zone lookup and the initial upload loaded into all layers."""
    lake = new_lakehouse(inputs.spark)
    loads.load_lookup(lake, inputs.lookup)
    loads.first_load(lake, inputs.name_of("trips_raw"))
    return lake


def _lakehouse_after_all_uploads(inputs: Inputs) -> Lakehouse:
    lake = lakehouse_after_first_load(inputs)
    for upload in inputs.upload_names.values():
        loads.incremental_load(lake, upload)
    return lake


def _lakehouse_with_bronze(inputs: Inputs) -> Lakehouse:
    lake = new_lakehouse(inputs.spark)
    loads.replace_bronze(lake, inputs.name_of("trips_raw"))
    return lake


def _lakehouse_with_silver(inputs: Inputs) -> Lakehouse:
    lake = _lakehouse_with_bronze(inputs)
    loads.merge_into_silver(lake)
    return lake


def _read_first_upload(inputs: Inputs) -> DataFrame:
    return inputs.read("trips_raw").withColumn("upload_no", F.lit(None).cast("int"))
