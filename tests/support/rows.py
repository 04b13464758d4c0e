"""Synthetic trip and zone data, and helpers for inspecting small DataFrames."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake import schemas

NAN = float("nan")


def make_trip(
    pickup: str | None = "2023-05-01 08:00:00",
    seconds: float | None = 1800,
    **overrides
) -> dict:
    """Build a complete, plausible raw trip whose charges sum to its total, then apply the overrides."""
    start = datetime.fromisoformat(pickup or "2023-05-01")
    return {
        "vendorid": 2,
        "lpep_pickup_datetime": start if pickup else None,
        "lpep_dropoff_datetime": (
            None if seconds is None else start + timedelta(seconds=seconds)
        ),
        "store_and_fwd_flag": "N",
        "ratecodeid": 1,
        "pulocationid": 74,
        "dolocationid": 132,
        "passenger_count": 1,
        "trip_distance": 10.0,
        "fare_amount": 40.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 8.0,
        "tolls_amount": 0.0,
        "ehail_fee": None,
        "improvement_surcharge": 1.0,
        "total_amount": 50.0,
        "payment_type": 1,
        "trip_type": 1,
        "congestion_surcharge": 0.0,
        **overrides,
    }


def make_arrow_table(
    rows: list[dict], schema: StructType = schemas.TRIP_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.TRIP_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_zone_lookup(spark: SparkSession, *zones: tuple[int, str | None]) -> DataFrame:
    zones = zones or ((74, "Harbour"), (132, "Airfield"))
    return make_dataframe(
        spark,
        [{"locationid": zone_id, "zone": name} for zone_id, name in zones],
        schemas.ZONE_LOOKUP_SCHEMA,
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_multiset(data: DataFrame | list[dict], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, or of scalars if a single column is given."""
    records = collect_records(data) if isinstance(data, DataFrame) else data
    if len(columns) == 1:
        return Counter(row[columns[0]] for row in records)
    return Counter(tuple(row[column] for column in columns or row) for row in records)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily set Spark configs. They are unset on exit, so use only keys the test session leaves at default."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.toArrow()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total
