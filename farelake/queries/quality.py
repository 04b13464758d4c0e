"""Data quality checks for trips, zone tables and merges."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import landing, loads, quality, uploads
from farelake.queries.inputs import Inputs, new_lakehouse


def trip_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest bronze trips as a deterministic preview."""
    return quality.preview_trips(Inputs(spark, folder).bronze)


def incomplete_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw trips that a load rejects as incomplete and return them with their missing fields."""
    return loads.quarantine_incomplete(
        new_lakehouse(spark), Inputs(spark, folder).name_of("trips_raw")
    ).read()


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing and distinct values per upload and column to help detect anomalous uploads."""
    return quality.profile_columns(Inputs(spark, folder).history)


def zone_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report zone IDs that are missing or duplicated in the zone lookup or shapes, with affected trip counts."""
    inputs = Inputs(spark, folder)
    return quality.audit_zone_ids(inputs.bronze, inputs.lookup, inputs.shapes)


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each trip's total amount against the sum of its eight charges."""
    return quality.reconcile_totals(Inputs(spark, folder).bronze)


def charge_mismatch_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise discrepancies between total amounts and itemised charges by meter vendor and month."""
    return quality.charge_mismatch_by_vendor(Inputs(spark, folder).bronze)


def distance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver trips longer than 150 km."""
    return quality.distance_outliers(Inputs(spark, folder).silver)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver trips over 1 km and 5 minutes that cost more than 50 dollars per km."""
    return quality.price_outliers(Inputs(spark, folder).silver)


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find fares that are unusually high for their route, which a global threshold would miss."""
    return quality.route_fare_outliers(Inputs(spark, folder).bronze)


def merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report merge outcomes per upload: rows dropped, inserted, already present, or skipped despite differences."""
    return uploads.merge_audit(Inputs(spark, folder).history)


def merge_lost_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corrections and distinct trips that are silently skipped when merging on timestamps alone."""
    return uploads.lost_trips(Inputs(spark, folder).history)


def repeated_merge_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate merge keys (pickup and dropoff timestamps) within or across uploads."""
    return uploads.duplicate_merge_keys(Inputs(spark, folder).history)


def month_build_up(spark: SparkSession, folder: str) -> DataFrame:
    """Report each upload's contribution to each pickup month, to help decide when a month can be closed."""
    return uploads.month_build_up(Inputs(spark, folder).history)


def refund_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report matched refunds, unmatched refunds and the trip count net of refunds for each month."""
    return quality.refund_audit(Inputs(spark, folder).bronze)


def lookup_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how a new zone lookup release would change gold, for review before publishing."""
    inputs = Inputs(spark, folder)
    release = landing.land_lookup_csv(
        new_lakehouse(spark), inputs.lines("zone_lookup_lines")
    )
    return quality.lookup_changes(inputs.bronze, inputs.lookup, release.landed.read())
