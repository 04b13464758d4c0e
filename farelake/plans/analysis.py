"""Analysis job that builds all report and map tables from the stored layers."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import rounded_money_sum
from farelake.operators.grids import fill_missing_groups
from farelake.operators.ranking import in_order
from farelake.plans import airports, geometry, maps, quality, revenue, time_of_day
from farelake.rules import AIRPORT_IDS, DEFAULT_TRIP_LIMITS, TripLimits
from farelake.session import Scratch, run_concurrently
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.tables import Table


def run_analysis(
    lake: Lakehouse,
    shapes: DataFrame,
    outlines: DataFrame,
    airport_ids: Sequence[int] = AIRPORT_IDS,
    limits: TripLimits = DEFAULT_TRIP_LIMITS,
) -> dict[str, Table]:
    """Overwrite the report tables and return them by name. The airport reports combine the given airports.

    Zone outlines and centroids are also written to gold. Joined to a map layer on `shape_id`, they provide
    everything needed to render it. Gold is scanned twice, for the airport trips and for the totals per hour
    and zone; all other gold-based reports are derived from those two results.
    """
    silver = lake.silver_trips.rows()
    gold = lake.gold_trips.rows()
    lookup = lake.gold_lookup.read()
    reports = _Reports(lake)
    totals = lake.table("gold", "hour_zone_totals")
    reports_from_layers = {
        "airport_trips": airports.airport_trips(gold, shapes, airport_ids, limits),
        "hourly_revenue": revenue.rank_hours_by_revenue(
            lake.gold_hourly_revenue.read()
        ),
        "top_zones_by_revenue_silver": revenue.top_zones_by_revenue(silver, lookup),
        "distance_outliers": quality.distance_outliers(silver, limits.max_km),
    }
    run_concurrently(
        lake.spark,
        partial(_write_zone_geometry, lake, shapes, outlines),
        partial(totals.overwrite, revenue.hour_zone_totals(gold)),
        partial(reports.store, reports_from_layers),
    )

    points = lake.zone_points.read()
    top_zones = revenue.top_zones_by_revenue(totals.read(), lookup)
    reports_from_totals = {
        "busiest_hours": revenue.busiest_hours(totals.read()),
        "price_per_mile_by_hour": revenue.price_per_mile_by_hour(totals.read()),
        "top_zones_by_revenue": top_zones,
        "top_pickup_ids_by_revenue": revenue.top_pickup_ids_by_revenue(totals.read()),
        "zone_overview_layer": maps.overview_layer(points, top_zones, airport_ids),
    }
    run_concurrently(
        lake.spark,
        partial(reports.store, reports_from_totals),
        partial(reports.describe_airport_trips, airport_ids),
    )
    return reports.tables


def run_airport_analyses(
    lake: Lakehouse,
    shapes: DataFrame,
    outlines: DataFrame,
    airport_ids: Sequence[int],
    limits: TripLimits = DEFAULT_TRIP_LIMITS,
) -> dict[int, dict[str, Table]]:
    """Overwrite the six reports per airport, `reports.<report>_<airport id>`, and return them by airport and name."""
    reports = {
        airport_id: _Reports(lake, f"_{airport_id}") for airport_id in airport_ids
    }
    if not reports:
        raise ValueError("Name at least one airport")
    _write_zone_geometry(lake, shapes, outlines)
    with Scratch(lake.spark) as scratch:
        trips = scratch.store(
            airports.airport_trips(lake.gold_trips.rows(), shapes, airport_ids, limits)
        )

        def write_airport_reports(airport_id: int) -> None:
            reports[airport_id].store(
                {"airport_trips": trips.filter(F.col("dropoff_id") == airport_id)}
            )
            reports[airport_id].describe_airport_trips([airport_id])

        run_concurrently(
            lake.spark,
            *(partial(write_airport_reports, airport_id) for airport_id in reports),
        )
    return {
        airport_id: airport_reports.tables
        for airport_id, airport_reports in reports.items()
    }


def write_daily_zone_revenue(lake: Lakehouse, silver: DataFrame) -> Table:
    """Overwrite the gold summary by day and pickup zone, which dashboards can roll up to any period."""
    table = lake.table("gold", "daily_zone_revenue")
    table.overwrite(revenue.daily_zone_revenue(silver))
    return table


def control_totals(tables: Mapping[str, Table]) -> DataFrame:
    """Return the `row_count` for each `table_name`, plus the `fare_total` for tables that contain fares."""

    def select_fares(name: str, df: DataFrame) -> DataFrame:
        fare_expr = next(
            (
                column
                for column in ("fare_amount", "total_revenue")
                if column in df.columns
            ),
            "NULL",
        )
        return df.select(
            F.lit(name).alias("table_name"),
            F.expr(f"nanvl(double({fare_expr}), NULL)").alias("fare"),
        )

    totals = (
        reduce(
            DataFrame.union,
            (
                select_fares(name, table.read())
                for name, table in tables.items()
                if table.exists()
            ),
        )
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            rounded_money_sum("fare").alias("fare_total"),
        )
    )
    return in_order(
        fill_missing_groups(totals, table_name=list(tables)).fillna({"row_count": 0}),
        "table_name",
    )


def layer_control_totals(lake: Lakehouse) -> DataFrame:
    """Return control totals for the eight tables written by the loads. Staging is empty until an upload populates it."""
    names = ("bronze_lookup", "silver_lookup", "gold_lookup", "stage_trips")
    names += ("bronze_trips", "silver_trips", "gold_trips", "gold_hourly_revenue")
    return control_totals({name: getattr(lake, name) for name in names})


class _Reports:
    """Writes and tracks the report tables of one analysis. The table names share a common suffix."""

    def __init__(self, lake: Lakehouse, suffix: str = ""):
        self._lake, self._suffix = lake, suffix
        self.tables: dict[str, Table] = {}

    def store(self, results: Mapping[str, DataFrame]) -> None:
        self.tables.update(
            {name: self._lake.table("reports", name + self._suffix) for name in results}
        )
        run_concurrently(
            self._lake.spark,
            *(partial(self.tables[name].overwrite, df) for name, df in results.items()),
        )

    def describe_airport_trips(self, airport_ids: Sequence[int]) -> None:
        """Write the five reports derived from the stored airport trips and zone geometry."""
        trips = self.tables["airport_trips"].read()
        points = self._lake.zone_points.read()
        with Scratch(self._lake.spark) as scratch:
            counts = scratch.store(airports.pickup_counts(trips))
            results = {
                "airport_pickup_layer": maps.airport_layer(
                    counts, points, sorted(set(airport_ids))
                ),
                "airport_trip_statistics": airports.trip_statistics(trips),
                "airport_slot_shares": time_of_day.slot_shares(trips),
                "airport_slot_averages": time_of_day.slot_averages(trips),
                "top_pickups_per_airport": airports.top_pickup_zones(counts, points),
            }
            self.store(results)


def _write_zone_geometry(
    lake: Lakehouse, shapes: DataFrame, outlines: DataFrame
) -> None:
    lake.zone_outlines.overwrite(outlines)
    lake.zone_points.overwrite(geometry.zone_points(shapes, lake.zone_outlines.read()))
