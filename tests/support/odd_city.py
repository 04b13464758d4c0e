"""A complete set of small synthetic input tables with a high proportion of edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from farelake.queries.inputs import SCHEMAS
from farelake.schemas import TRIP_COLUMNS
from tests.support.files import bundle, file_rows, parquet_bytes, square
from tests.support.rows import NAN, make_arrow_table, make_trip

TRIP_TABLES = ("trips_raw", "trip_uploads", "trip_files", "trip_csv_lines")

# Upload numbers need not start at 1 or be consecutive.
UPLOAD_NUMBERS = (-3, 0, 7)

EDGE_CASE_TRIPS = [
    make_trip("2023-03-12 02:30:00"),  # Nonexistent local time (DST gap)
    make_trip("2023-11-05 01:45:00", 3600),  # Ambiguous local time (DST overlap)
    make_trip("2023-06-30 23:59:59.900", 269.2),
    make_trip("2023-07-01 00:00:00", -90),
    make_trip("2023-07-01 02:59:59", 270, fare_amount=5.0),
    make_trip("2023-07-01 03:00:00", 269),
    make_trip("2023-07-08 03:00:00", 29),
    make_trip("2023-07-08 12:00:00", 7200, trip_distance=93.21),
    make_trip("2023-07-08 13:00:00", trip_distance=200000.0),
    make_trip("2023-07-08 14:00:00", trip_distance=120.0, total_amount=20000.0),
    make_trip(
        "2023-07-08 15:00:00", trip_distance=NAN, tip_amount=NAN, total_amount=NAN
    ),
    make_trip(
        "2023-07-08 16:00:00", trip_distance=1.24, total_amount=2.01, tip_amount=0.0
    ),
    make_trip(
        "2023-07-08 17:00:00", tolls_amount=-0.0, ehail_fee=1.95, fare_amount=4000.0
    ),
    make_trip("1969-12-31 23:50:00"),
    make_trip("2037-08-19 07:00:00", 86000),
    make_trip(None),
    make_trip(seconds=None),
    dict.fromkeys(TRIP_COLUMNS),
]

ZONE_LOOKUP_ROWS = [
    (1, "Far Side", "Newark Airport"),
    (132, "Marsh", "JFK Airport"),
    (138, "Île", "LaGuardia Airport"),
    (138, "Île", "LaGuardia Airport"),
    (74, "Marsh", "Harbour_Park"),
    (75, "marsh", "Quay, Lower"),
    (75, None, 'The "Spindle"'),
    (41, None, None),
    (43, "Île", "N/A"),
    (200, "Marsh", "Nobody's"),
]

# (zone ID, name, polygons). Each polygon is a list of rings with coordinates in feet.
ZONE_SHAPES = [
    (1, "Newark Airport", [[square(940000, 190000, 6000)]]),
    (
        132,
        "JFK Airport",
        [[square(1030000, 170000, 6000), square(1031000, 171000, 1000, hole=True)]],
    ),
    (132, "jfk airport", [[square(1040000, 170000, 2000)]]),
    (
        74,
        "Harbour_Park",
        [[square(1000000, 230000, 3000)], [square(1004000, 230000, 500)]],
    ),
    (75, None, []),
    (75, "Quay", [[square(990000, 220000, 3000)]]),
    (75, "Quay", [[square(980000, 220000, 3000)]]),
    (41, "LaGuardia Airport ", [[square(970000, 200000, 1)]]),
    (201, "", [[square(960000, 200000, 800)]]),
]

# Boundary rings for a subset of shapes, keyed by index in ZONE_SHAPES. Adjacent shapes meet at shared borders.
BORDER_SHAPES = {
    0: [square(0, 0, 100), square(20, 20, 10, hole=True)],
    1: [square(100, 25, 50)],
    2: [square(100, 50, 50)],
    3: [square(20, 20, 10)],
    5: [[(150, 0), (150, 30), (150, 30), (240, 0), (150, 0)]],
    7: [[(180, 20), (210, 40), (210, 10), (180, 20)]],
    8: [square(-50, 100, 50)],
    99: [square(-100, 0, 100)],
}


def write_tables(folder: Path, empty: tuple[str, ...] = ()) -> Path:
    """Write all input tables to `folder` as Parquet. Tables listed in `empty` are written with no rows."""
    for name, rows in _build_tables().items():
        pq.write_table(
            make_arrow_table([] if name in empty else rows, SCHEMAS[name]),
            folder / f"{name}.parquet",
        )
    return folder


def _build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    initial_trips = EDGE_CASE_TRIPS + _generate_trip_batch(rng, 400, [])
    uploads = []
    for upload_no in UPLOAD_NUMBERS[:-1]:
        uploads += [
            {**row, "upload_no": upload_no}
            for row in _generate_trip_batch(rng, 150, initial_trips + uploads)
            + EDGE_CASE_TRIPS
        ]
    uploads += [
        {**row, "upload_no": UPLOAD_NUMBERS[-1]}
        for row in rng.sample(initial_trips + uploads, 40)
    ]
    rng.shuffle(uploads)

    trip_lines = [
        ",".join("" if row[name] is None else str(row[name]) for name in TRIP_COLUMNS)
        for row in initial_trips
    ]
    zone_lines = [
        "1,Far,Newark Airport,",
        '74,,"Harbour ""Park"" ",x',
        "74,,,",
        '"138",Île,LaGuardia Airport,',
        "999,,New,",
    ]
    malformed_lines = ["", "x7,a,b,c", ",a,b,c", "8,a"]
    return {
        "trips_raw": initial_trips,
        "trip_uploads": uploads,
        "trip_files": file_rows(
            {
                "good.parquet": parquet_bytes(make_arrow_table(initial_trips)),
                "bad.parquet": b"PAR1",
            }
        ),
        "trip_csv_lines": [
            {"file_name": "a.csv", **line}
            for line in _number_lines(trip_lines + malformed_lines)
        ],
        "zone_lookup": [
            dict(zip(("locationid", "borough", "zone"), zone))
            for zone in ZONE_LOOKUP_ROWS
        ],
        "zone_lookup_lines": _number_lines(zone_lines + malformed_lines),
        "zone_shapes": [
            {
                "shape_id": shape_id,
                "locationid": zone_id,
                "zone": name,
                "borough": "Marsh" if name else None,
            }
            for shape_id, (zone_id, name, _) in enumerate(ZONE_SHAPES)
        ],
        "zone_vertices": [
            {
                "shape_id": shape_id,
                "polygon_no": polygon_no,
                "ring_no": ring_no,
                "seq": seq,
                "x": x,
                "y": y,
            }
            for shape_id, (*_, polygons) in enumerate([*ZONE_SHAPES, ZONE_SHAPES[0]])
            for polygon_no, rings in enumerate(polygons)
            for ring_no, ring in enumerate(rings)
            for seq, (x, y) in enumerate(ring)
        ],
        "zone_border_vertices": [
            {
                "shape_id": shape_id,
                "polygon_no": 0,
                "ring_no": ring_no,
                "seq": seq,
                "x": x + 1e6,
                "y": y + 2e5,
            }
            for shape_id, rings in BORDER_SHAPES.items()
            for ring_no, ring in enumerate(rings)
            for seq, (x, y) in enumerate(ring)
        ],
        "zone_shape_files": file_rows(bundle("map", [[square(-74, 40.7, 0.01)], []])),
    }


def _number_lines(lines: list[str]) -> list[dict]:
    return [
        {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def _generate_trip_batch(
    rng: random.Random, size: int, existing_trips: list[dict]
) -> list[dict]:
    """Generate new trips mixed with duplicates, refunds, corrections and distinct trips with colliding timestamps."""
    rows = [_generate_random_trip(rng)]
    while len(rows) < size:
        base_trip = rng.choice(existing_trips + rows)
        refund = {**base_trip, "fare_amount": -(base_trip["fare_amount"] or 0.0)}
        variants = [
            base_trip,
            refund,
            {**base_trip, "tip_amount": 1.0, "trip_type": 1},
            {**base_trip, "vendorid": 6},
        ]
        rows.append(
            rng.choice(variants) if rng.random() < 0.3 else _generate_random_trip(rng)
        )
    return rows


def _generate_random_trip(rng: random.Random) -> dict:
    pickup = datetime(2023, 10, 20) + timedelta(seconds=rng.randrange(80 * 86400))
    pickup_and_duration = (
        ("2010-01-01", 600)
        if rng.random() < 0.2
        else (str(pickup), 30 * rng.randrange(-2, 120))
    )
    row = make_trip(
        *pickup_and_duration,
        vendorid=rng.choice([1, 2]),
        pulocationid=rng.choice([74, 74, 74, 75, 41, 43, 132, 999]),
        dolocationid=rng.choice([132, 132, 138, 74, 75, 0]),
        trip_distance=max(rng.randrange(-200, 2000), rng.choice([0, -200])) / 100,
        fare_amount=NAN if rng.random() < 0.02 else rng.randrange(6000) / 100,
        total_amount=rng.randrange(9000) / 100,
        trip_type=rng.choice([1, 2]),
    )
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}
