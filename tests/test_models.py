"""Tests for models against NumPy reference solutions and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from farelake.functions.calendar import month_start
from farelake.operators import pagerank
from farelake.operators.clustering import kmeans_clusters
from farelake.plans import demand, ride_models
from farelake.plans.layers import to_silver
from farelake.queries import models
from farelake.session import unique_name
from farelake.sources.lakehouse import Lakehouse
from tests.support.duck import expected_frame
from tests.support.rows import collect_multiset, make_dataframe, table, make_trip

VALID_TRIP_FILTER = (
    "5 <= duration_min <= 180 and fare_amount >= 5 and distance_km < 150"
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_folder, odd_folder):
    return data_folder / "sf0.01" if request.param == "sample" else odd_folder


def solve_pagerank(sources, targets, damping):
    nodes = sorted({*sources, *targets})
    adjacency = pd.crosstab(np.array(sources), np.array(targets)).reindex(
        index=nodes, columns=nodes, fill_value=0
    )
    transition_matrix = (
        adjacency.div(adjacency.sum(axis=1), axis=0).fillna(1 / len(nodes)).to_numpy()
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_zone_pagerank_matches_exact_solution(spark, folder):
    trips = expected_frame("bronze_trips", folder).dropna(
        subset=["pulocationid", "dolocationid"]
    )
    expected = solve_pagerank(trips.pulocationid, trips.dolocationid, 0.85)
    assert dict(models.zone_flow_rank(spark, str(folder)).collect()) == pytest.approx(
        expected, rel=1e-9
    )


def test_pagerank_distributes_dangling_node_score_uniformly(spark):
    sources, targets = "aaaabbcd", "bbbcacee"
    edges_df = table(spark, "source string, target string", list(zip(sources, targets)))
    weighted_edges_df = (
        edges_df.groupBy("source", "target")
        .count()
        .withColumnRenamed("count", "weight")
    )
    scores = dict(
        pagerank.pagerank(weighted_edges_df, damping=0.5, tolerance=1e-5).collect()
    )
    assert scores == pytest.approx(
        solve_pagerank(list(sources), list(targets), 0.5), abs=1e-5
    )


@pytest.mark.parametrize(
    "sources, targets",
    [("a", "a"), ("abc", "bca"), ("abcdefghijklmn", "bcdefghijklmnc")],
)
def test_pagerank_converges_on_cycles_regardless_of_initial_error(
    spark, sources, targets
):
    edges_df = table(
        spark,
        "source string, target string, weight long",
        [(*edge, 1) for edge in zip(sources, targets)],
    )
    scores = dict(pagerank.pagerank(edges_df, damping=0.6, tolerance=1e-6).collect())
    assert scores == pytest.approx(
        solve_pagerank(list(sources), list(targets), 0.6), abs=2e-6
    )


def test_pagerank_returns_no_rows_for_empty_graph(spark):
    assert (
        pagerank.pagerank(
            table(spark, "source long, target long, weight long", [])
        ).count()
        == 0
    )


def test_fare_model_matches_least_squares(spark, folder):
    train_trips, test_trips = (
        expected_frame(name, folder).query(VALID_TRIP_FILTER)
        for name in ("silver_trips", "measured_uploads")
    )

    def build_design_matrix(trips):
        return np.column_stack(
            [np.ones(len(trips)), trips.distance_km, trips.duration_min]
        )

    expected = {}
    for trip_type, train_group in train_trips.groupby("trip_type"):
        test_group = test_trips[test_trips.trip_type == trip_type]
        coefficients = np.linalg.lstsq(
            build_design_matrix(train_group), train_group.fare_amount
        )[0]
        rmse = np.sqrt(
            np.mean(
                (
                    build_design_matrix(test_group) @ coefficients
                    - test_group.fare_amount
                )
                ** 2
            )
        )
        expected[trip_type] = pytest.approx(
            [len(train_group), *coefficients, len(test_group), rmse], rel=1e-9
        )
    assert {
        trip_type: fit
        for trip_type, *fit in models.fare_model(spark, str(folder)).collect()
    } == expected


def test_fare_model_requires_non_collinear_features(spark):
    miles_and_minutes = {
        1: [(1, 10)],
        2: [(1, 10), (7, 13)] * 20,
        3: [(0.07, minutes) for minutes in range(10, 60)],
        4: [(1, 10), (2, 20), (3, 30), (4, 40)],
        5: [(1, 10), (2, 20), (3, 31)],
    }
    trips = [
        make_trip(
            seconds=60 * minutes,
            trip_distance=miles,
            trip_type=trip_type,
            fare_amount=3 + minutes / 2,
        )
        for trip_type, pairs in miles_and_minutes.items()
        for miles, minutes in pairs
    ]
    silver_df = to_silver(make_dataframe(spark, trips).repartition(7))
    fits = {
        row.trip_type: row[2:]
        for row in ride_models.fit_fare_model(
            silver_df, silver_df.where("trip_type = 1")
        ).collect()
    }
    assert fits.pop(5) == pytest.approx((3, 0, 0.5, 0, None), abs=1e-9)
    assert fits == {
        trip_type: (None, None, None, int(trip_type == 1), None)
        for trip_type in (1, 2, 3, 4)
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_duration_model_halves_mae_of_median_baseline(spark, data_folder, scale):
    predictions = models.airport_duration_model(
        spark, str(data_folder / scale)
    ).toPandas()
    uploads = expected_frame("measured_uploads", data_folder / scale)
    held_out = uploads.query(f"{VALID_TRIP_FILTER} and dolocationid in (1, 132, 138)")
    assert sorted(predictions.duration_min) == sorted(held_out.duration_min)
    mae = (
        (predictions.predicted_min - predictions.duration_min).abs().mean(skipna=False)
    )
    assert (
        mae
        < 0.5
        * (predictions.duration_min.median() - predictions.duration_min).abs().mean()
    )


@pytest.mark.parametrize(
    "training, minutes",
    [([], ride_models.DEFAULT_DURATION_MINUTES), ([make_trip(seconds=720)] * 2, 12)],
)
def test_saved_model_predicts_for_out_of_distribution_trips(
    spark, lake, training, minutes
):
    ride_models.train_duration_model(
        ride_models.DurationModel.stored_in(lake),
        to_silver(make_dataframe(spark, training)),
    )
    model = ride_models.DurationModel.stored_in(
        Lakehouse(spark, lake.folder.uri, unique_name("reopened"))
    )
    trips = [
        make_trip("2037-08-16 03:00:00"),
        make_trip(pulocationid=None, trip_distance=0.0),
        make_trip(pulocationid=9, trip_distance=-4.0),
    ]
    predictions_df = ride_models.predict_duration(
        model, to_silver(make_dataframe(spark, trips))
    )
    assert [row.predicted_min for row in predictions_df.collect()] == pytest.approx(
        [minutes] * 3
    )


def test_every_zone_is_assigned_to_nearest_centroid(spark, folder):
    trips = expected_frame("silver_trips", folder)
    counts = pd.crosstab(trips.pickup_location_id, trips.pickup_time_bin).loc[
        lambda df: df.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    zones = (
        models.zone_demand_clusters(spark, str(folder))
        .toPandas()
        .sort_values("pickup_location_id")
    )

    assert (
        dict(zip(zones.pickup_location_id, zones.trip_count))
        == counts.sum(axis=1).to_dict()
    )
    assert list(zones.cluster_no.unique()) == [0, 1, 2, 3]
    centroids = np.array(
        [
            profiles[zones.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(zones.cluster_no)
    np.testing.assert_allclose(zones.centre_distance, distances.min(axis=1), atol=1e-12)


def test_kmeans_creates_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points_df = table(
        spark,
        "id int, point array<double>",
        [(9, [0.0, 1.0]), (5, [1.0, 0.0]), (2, [0.0, 1.0])],
    )
    clusters_df = kmeans_clusters(points_df, "id", "point", 4)
    assert set(
        collect_multiset(clusters_df, "id", "cluster_no", "centre_distance")
    ) == {(2, 0, 0.0), (9, 0, 0.0), (5, 1, 0.0)}


@pytest.mark.parametrize("scale, error_ratio", [("sf0.001", 1.0), ("sf0.1", 0.6)])
def test_forecast_outperforms_zone_mean_baseline(
    spark, data_folder, scale, error_ratio
):
    trips = expected_frame("bronze_trips", data_folder / scale)
    train_counts = trips.query(
        "'2023-01-01' <= lpep_pickup_datetime < '2023-12-18'"
    ).pulocationid.value_counts()
    test_pickup_ids = trips.query(
        "'2023-12-18' <= lpep_pickup_datetime < '2024-01-01'"
    ).pulocationid
    forecast = models.zone_demand_forecast(spark, str(data_folder / scale)).toPandas()

    assert not forecast.duplicated(
        ["pickup_location_id", "pickup_date", "pickup_time_bin"]
    ).any()
    assert len(forecast) == len(train_counts) * 14 * 8
    assert forecast.actual_trips.sum() == test_pickup_ids.isin(train_counts.index).sum()
    assert (forecast.forecast_trips >= 0).all()
    zone_mean = forecast.pickup_location_id.map(train_counts / (351 * 8))
    squared_error = ((forecast.forecast_trips - forecast.actual_trips) ** 2).sum()
    assert (
        squared_error < error_ratio * ((zone_mean - forecast.actual_trips) ** 2).sum()
    )


def test_forecast_ignores_trips_outside_training_window(spark):
    def run_forecast(trips):
        silver_df = to_silver(make_dataframe(spark, trips)).withColumn(
            "pickup_month", month_start("pickup_datetime")
        )
        return demand.forecast_zone_demand(
            silver_df, date(2023, 5, 1), date(2023, 5, 14), horizon_days=7
        )

    monday_trips = [
        make_trip("2023-05-01 00:00:00"),
        make_trip("2023-05-08 02:00:00"),
        make_trip("2023-05-08 02:00:00", pulocationid=None),
    ]
    out_of_window_trips = [
        make_trip("2023-04-30 23:59:59"),
        make_trip("2023-05-15 00:00:00"),
        make_trip("2023-05-16 00:00:00", pulocationid=9),
    ]
    forecast_df = run_forecast(monday_trips + out_of_window_trips)
    assert collect_multiset(forecast_df.drop("actual_trips")) == collect_multiset(
        run_forecast(monday_trips).drop("actual_trips")
    )
    assert collect_multiset(forecast_df.where("actual_trips + forecast_trips > 0")) == {
        (74, date(2023, 5, 15), 0, 1, 1.0): 1
    }


def test_forecast_counts_all_distinct_trips_and_ignores_duplicates(spark):
    monday_trips = [make_trip("2023-05-01 08:00:00", seconds) for seconds in range(500)]
    silver_df = to_silver(
        make_dataframe(spark, monday_trips + [make_trip("2023-05-02 08:00:00")] * 1000)
    )
    forecast_df = demand.forecast_zone_demand(
        silver_df, date(2023, 5, 1), date(2023, 5, 7), horizon_days=7
    ).where("forecast_trips > 0")
    assert sorted(collect_multiset(forecast_df, "forecast_trips")) == pytest.approx(
        [1, 500], rel=0.1
    )
