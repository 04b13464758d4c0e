"""Bronze, silver and gold layer definitions, as DataFrame transformations and as persistent views.

The transformations support both batch and streaming DataFrames. None of them shuffles the trip data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField

from farelake.functions import measures
from farelake.functions.predicates import is_complete
from farelake.operators.joins import broadcast_if_small
from farelake.schemas import (
    DROPOFF_COL,
    OPTIONAL_COLUMNS,
    PICKUP_COL,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
)
from farelake.sources.lakehouse import Lakehouse


def _passthrough_columns(*names: str) -> dict[str, str]:
    return dict(zip(names, names))


# Output columns in order, mapped to their SQL expressions. Speed and price use the rounded measures defined before them.
SILVER_COLUMNS = {
    **_passthrough_columns("vendorid"),
    "pickup_datetime": PICKUP_COL,
    "dropoff_datetime": DROPOFF_COL,
    "pickup_time": measures.format_time_of_day(PICKUP_COL),
    "dropoff_time": measures.format_time_of_day(DROPOFF_COL),
    "duration_min": measures.duration_min(PICKUP_COL, DROPOFF_COL),
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    **_passthrough_columns("passenger_count", "trip_distance"),
    "distance_km": measures.distance_km("trip_distance"),
    "average_speed_kph": measures.average_speed_kph("distance_km", "duration_min"),
    **_passthrough_columns("fare_amount"),
    "price_per_km": measures.price_per_km("total_amount", "tip_amount", "distance_km"),
    **_passthrough_columns(
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
    ),
    **_passthrough_columns("payment_type", "trip_type", "congestion_surcharge"),
    "pickup_time_bin": measures.slot_start(PICKUP_COL),
}
_STORED_SILVER_COLUMNS = SILVER_COLUMNS | {
    "average_speed_kph": measures.average_speed_kph(
        "distance_km", "duration_min", measures.round_in_bulk
    ),
    "price_per_km": measures.price_per_km(
        "total_amount", "tip_amount", "distance_km", measures.round_in_bulk
    ),
}
GOLD_COLUMNS = {
    **_passthrough_columns("vendorid"),
    "pickup_date": "date(pickup_datetime)",
    **_passthrough_columns("pickup_time", "dropoff_time", "duration_min"),
    "pickup_location": "pickup.zone",
    **_passthrough_columns("pickup_location_id", "dropoff_location_id"),
    "dropoff_location": "dropoff.zone",
    **_passthrough_columns(
        "passenger_count",
        "trip_distance",
        "distance_km",
        "average_speed_kph",
        "fare_amount",
    ),
    **_passthrough_columns(
        "price_per_km", "tip_amount", "total_amount", "pickup_time_bin"
    ),
    "hour_of_day": "hour(pickup_datetime)",
}
_ZONE_JOIN_CONDITIONS = {
    alias: f"{alias}_location_id = {alias}.locationid"
    for alias in ("pickup", "dropoff")
}


def conform_trips(raw: DataFrame) -> DataFrame:
    """Rename and cast the trip columns to match the trip schema. Extra columns are appended unchanged.

    Raises ValueError if a column required by silver is missing. A value that cannot be cast losslessly, such as
    1.5 passengers, fails the job when the rows are evaluated. NaN becomes null in integer columns.
    """
    source_types = {field.name.lower(): field.dataType for field in raw.schema}
    missing = [
        name
        for name in TRIP_COLUMNS
        if name not in source_types and name not in OPTIONAL_COLUMNS
    ]
    if missing:
        raise ValueError(f"The input lacks trip columns: {', '.join(missing)}")
    cast_exprs = [
        f"{_lossless_cast_sql(field, source_types.get(field.name))} AS {field.name}"
        for field in TRIP_SCHEMA
    ]
    extra_columns = [
        name.replace("`", "``")
        for name in raw.columns
        if name.lower() not in TRIP_COLUMNS
    ]
    return raw.selectExpr(*cast_exprs, *(f"`{name}`" for name in extra_columns))


def to_bronze(raw: DataFrame) -> DataFrame:
    """Filter to complete trips, keeping all columns. Does not deduplicate."""
    return raw.filter(is_complete(raw))


def to_silver(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add times of day, duration, distance in km, speed, price per km and time slot. `keep` lists passthrough columns."""
    return bronze.selectExpr(*TRIP_COLUMNS, *keep).selectExpr(
        *_select_list(SILVER_COLUMNS), *keep
    )


def to_stored_silver(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the same rows as `to_silver`, with a plan that is faster to write in full but slower to filter by speed or price."""
    return bronze.selectExpr(*TRIP_COLUMNS, *keep).selectExpr(
        *_select_list(_STORED_SILVER_COLUMNS), *keep
    )


def to_silver_column_names(raw_columns: Sequence[str]) -> list[str]:
    """Map raw column names to their silver names. Only applies to columns that silver copies."""
    names_by_expr = {expr: name for name, expr in SILVER_COLUMNS.items()}
    return [names_by_expr[column] for column in raw_columns]


def to_gold(
    silver: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Add the pickup date and hour, and the pickup and dropoff zone names.

    Trips with an unmatched zone id are kept with a null name. Duplicate ids in the lookup fan out
    the join and duplicate their trips; use `quality.audit_zone_ids` to find such ids.
    """
    zone_names = broadcast_if_small(lookup.select("locationid", "zone"))
    for alias, condition in _ZONE_JOIN_CONDITIONS.items():
        silver = silver.join(zone_names.alias(alias), F.expr(condition), "left")
    return silver.selectExpr(*_select_list(GOLD_COLUMNS), *keep)


def publish_views(lake: Lakehouse) -> None:
    """Create or replace the views whose source tables exist. They always reflect the current bronze trips and zone names.

    The silver view reads bronze, and the gold view reads the silver view and the zone lookup.
    """
    views = {}
    if lake.bronze_trips.exists():
        bronze = f"(SELECT {', '.join(TRIP_COLUMNS)} FROM ${{lake}}_bronze.trips)"
        views["${lake}_silver.trips_view"] = (
            f"SELECT {', '.join(_select_list(SILVER_COLUMNS))} FROM {bronze}"
        )
    if views and lake.bronze_lookup.exists():
        joins = [
            f"LEFT JOIN ${{lake}}_bronze.zone_lookup AS {alias} ON {cond}"
            for alias, cond in _ZONE_JOIN_CONDITIONS.items()
        ]
        from_clause = " ".join(["${lake}_silver.trips_view", *joins])
        views["${lake}_gold.trips_view"] = (
            f"SELECT {', '.join(_select_list(GOLD_COLUMNS))} FROM {from_clause}"
        )
    lake.define_views(views)


def _lossless_cast_sql(target_field: StructField, source_type: DataType | None) -> str:
    name = target_field.name
    target_type = target_field.dataType.simpleString()
    if source_type in (None, target_field.dataType):
        return name if source_type else f"CAST(NULL AS {target_type})"
    value = (
        f"nanvl({name}, NULL)"
        if target_type == "bigint" and source_type.simpleString() in ("float", "double")
        else name
    )
    cast_expr = f"try_cast({value} AS {target_type})"
    is_lossless = f"{cast_expr} IS NOT NULL"
    if isinstance(source_type, NumericType):
        is_lossless = f"try_cast({cast_expr} AS {source_type.simpleString()}) = {value}"
    error_expr = f"raise_error(concat('{name} cannot hold ', string({value})))"
    return f"if({value} IS NULL OR {is_lossless}, {cast_expr}, {error_expr})"


def _select_list(columns: Mapping[str, str]) -> list[str]:
    return [
        name if name == expr else f"{expr} AS {name}" for name, expr in columns.items()
    ]
