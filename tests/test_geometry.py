"""Tests for reprojection and centroids against published and hand-computed reference values."""

import math

import pytest

from farelake.functions.projection import (
    CITY_PLANE_FEET,
    LONGITUDE_LATITUDE,
    MERCATOR_RADIUS,
    lambert_conic,
    system_from_wkt,
)
from farelake.operators import centroids
from farelake.plans import geometry, landing
from farelake.schemas import FILE_SCHEMA, ZONE_VERTEX_SCHEMA
from farelake.sources.shapefiles import RECORD_KEY
from tests.support.files import DEGREES_WKT, bundle, conic_wkt, file_rows, square
from tests.support.rows import collect_multiset, make_dataframe, table


def to_mercator(longitude, latitude):
    northing = math.log(math.tan(math.pi / 4 + math.radians(latitude) / 2))
    return MERCATOR_RADIUS * math.radians(longitude), MERCATOR_RADIUS * northing


def reproject_point(spark, point, crs):
    return tuple(
        geometry.reproject(table(spark, "x double, y double", [point]), crs).first()
    )


def compute_area_centroid(spark, polygons, seq_step=1):
    rows = [
        {
            "shape_id": 1,
            "polygon_no": polygon_no,
            "ring_no": ring_no,
            "seq": index * seq_step,
            "x": x,
            "y": y,
        }
        for polygon_no, rings in enumerate(polygons)
        for ring_no, ring in enumerate(rings)
        for index, (x, y) in enumerate(ring)
    ]
    return centroids.area_centroids(
        make_dataframe(spark, rows[::-1], ZONE_VERTEX_SCHEMA), ["shape_id"]
    ).first()[1:]


@pytest.mark.parametrize("hemisphere", [1, -1])
def test_lambert_conic_matches_published_example(spark, hemisphere):
    crs = lambert_conic(
        semi_major_axis=6378206.4,
        inverse_flattening=1 / (1 - math.sqrt(1 - 0.00676866)),
        parallels=(33 * hemisphere, 45 * hemisphere),
        origin_latitude=23 * hemisphere,
        origin_longitude=-96,
    )
    point = reproject_point(spark, (1894410.9, 1564649.5 * hemisphere), crs)
    assert point == pytest.approx(to_mercator(-75, 35 * hemisphere), abs=0.1)


def test_reprojects_city_plane_origin(spark):
    expected = pytest.approx(to_mercator(-74, 40 + 10 / 60), abs=1e-6)
    assert reproject_point(spark, (984250.0, 0.0), CITY_PLANE_FEET) == expected
    assert reproject_point(spark, (-74.0, 40 + 10 / 60), LONGITUDE_LATITUDE) == expected


def test_parses_crs_from_wkt():
    assert system_from_wkt(conic_wkt()) == pytest.approx(CITY_PLANE_FEET, rel=1e-12)
    assert system_from_wkt(
        conic_wkt().replace(",", ",\n  ").upper()
    ) == system_from_wkt(conic_wkt())
    assert system_from_wkt(DEGREES_WKT) == LONGITUDE_LATITUDE


def test_scale_factor_is_applied_relative_to_origin(spark):
    scaled_crs = system_from_wkt(
        conic_wkt().replace("PARAMETER", 'PARAMETER["Scale_Factor",2.0],PARAMETER', 1)
    )
    expected = reproject_point(spark, (984250.0 + 5000, 100000.0), CITY_PLANE_FEET)
    assert reproject_point(
        spark, (984250.0 + 10000, 200000.0), scaled_crs
    ) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "wkt",
    [
        "",
        conic_wkt().replace("Lambert_Conformal_Conic", "Transverse_Mercator"),
        conic_wkt().replace("Standard_Parallel_2", "Scale_Factor"),
        DEGREES_WKT.replace('"Degree",0.0174532925199433', '"Grad",0.015707963267949'),
    ],
)
def test_rejects_unsupported_crs(wkt):
    with pytest.raises(ValueError):
        system_from_wkt(wkt)


@pytest.mark.parametrize("hole_winds_back", [True, False])
def test_area_and_centroid_of_multipolygon_with_hole(spark, hole_winds_back):
    easting, northing = -8_200_000.0, 4_900_000.0
    polygon_with_hole = [
        square(easting, northing, 10),
        square(easting + 1, northing + 1, 2, hole=hole_winds_back),
    ]
    area, x, y = compute_area_centroid(
        spark, [polygon_with_hole, [square(easting + 20, northing, 2)]]
    )
    assert area == 100
    assert (x - easting, y - northing) == pytest.approx(
        ((500 - 8 + 84) / 100, (500 - 8 + 4) / 100), abs=1e-7
    )


@pytest.mark.parametrize(
    "vertices_per_task, seq_step", [(1000, 1), (1, 1), (2, 1), (3, 1), (4, 1), (10, 3)]
)
def test_centroid_is_independent_of_ring_partitioning(
    spark, monkeypatch, vertices_per_task, seq_step
):
    monkeypatch.setattr(centroids, "VERTICES_PER_TASK", vertices_per_task)
    open_ring_with_duplicate_vertex = [
        (0, 0),
        (0, 4),
        (0, 4),
        (2, 4),
        (2, 2),
        (6, 2),
        (6, 0),
    ]
    assert compute_area_centroid(
        spark, [[open_ring_with_duplicate_vertex]], seq_step
    ) == pytest.approx((16, 2.5, 1.5))


@pytest.mark.parametrize(
    "ring", [[(0, 0), (5, 5), (0, 0)], square(0, 0, 0.9), [(3, 3)]]
)
def test_degenerate_shape_has_null_centroid(spark, ring):
    assert compute_area_centroid(spark, [[ring]])[1:] == (None, None)


def test_each_bundle_is_reprojected_from_its_own_crs(spark, lake):
    ring_feet = square(1000000, 200000, 3000)
    ring_metres = [(x * 1200 / 3937, y * 1200 / 3937) for x, y in ring_feet]
    files = {
        **bundle("feet", [[ring_feet], []], conic_wkt()),
        **bundle("metres", [[ring_metres]], conic_wkt(unit=1.0)),
        **bundle("degrees", [[square(-74, 40, 0.5)]]),
        **bundle("unplaced", [[ring_feet]], prj=None),
        **bundle("foreign", [[ring_feet]], conic_wkt().replace("Lambert", "Other")),
    }
    landed = landing.land_shapefiles(
        lake, make_dataframe(spark, file_rows(files), FILE_SCHEMA), needs_system=True
    )
    outlines_df = geometry.reproject_bundles(
        landed.shapes.read(), landed.vertices.read()
    )
    points_df = geometry.zone_points(landed.shapes.read(), outlines_df, RECORD_KEY)
    centroids_by_record = {
        (row.bundle, row.record_no): (row.x, row.y) for row in points_df.collect()
    }
    midpoint = [
        sum(bounds) / 2
        for bounds in zip(to_mercator(-74, 40), to_mercator(-73.5, 40.5))
    ]

    assert set(collect_multiset(landed.rejected.read(), "bundle")) == {
        "unplaced",
        "foreign",
    }
    assert centroids_by_record == {
        ("feet", 1): pytest.approx(
            reproject_point(spark, (1001500.0, 201500.0), CITY_PLANE_FEET), abs=0.1
        ),
        ("feet", 2): (None, None),
        ("metres", 1): pytest.approx(centroids_by_record["feet", 1], abs=1e-6),
        ("degrees", 1): pytest.approx(midpoint, abs=1e-6),
    }
