"""Tests for every built-in query against its reference SQL on sample data, edge-case data and empty trip tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from farelake.queries import (
    airports,
    estimates,
    landing,
    loads,
    maps,
    models,
    quality,
    revenue,
    streams,
)
from farelake.queries.expected import expected_sql
from tests.support import odd_city
from tests.support.duck import assert_same_table, run_sql

QUERIES = {
    name: function
    for module in (
        landing,
        loads,
        revenue,
        airports,
        maps,
        quality,
        streams,
        estimates,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
SQL_QUERY_NAMES = [
    name
    for name in QUERIES
    if (files("farelake.queries") / "sql" / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def folders(data_folder, odd_folder, tmp_path_factory):
    return {
        "sample": data_folder / "sf0.001",
        "odd": odd_folder,
        "no_trips": odd_city.write_tables(
            tmp_path_factory.mktemp("no_trips"), empty=odd_city.TRIP_TABLES
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield result futures for the selected cases. Queries run concurrently as tiny inputs leave most cores idle."""

    def run_query(name, data):
        return QUERIES[name](spark, str(folders[data])).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "no_trips"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(results, folders, name, data):
    assert_same_table(
        results[name, data].result(), run_sql(expected_sql(name), folders[data])
    )


@pytest.mark.parametrize("data", ["no_trips"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_QUERY_NAMES]
)
def test_query_without_reference_sql_handles_empty_trip_tables(results, name, data):
    expected_row_counts = {
        "approx_airport_percentiles": 8,
        "approx_distinct_merge_keys": 1,
        "load_zone_shapefiles": 5,
        "shapefile_centroids": 2,
    }
    assert results[name, data].result().num_rows == expected_row_counts.get(name, 0)
