"""Builders for synthetic Parquet files and shapefile bundles."""

import io
import struct
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

Ring = list[tuple[float, float]]

DEGREES_WKT = (
    'GEOGCS["Test_Degrees",DATUM["Test",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


def conic_wkt(unit: float = 1200 / 3937) -> str:
    """Return the WKT for the city's Lambert conformal conic CRS. `unit` is the size of the linear unit in metres."""
    return (
        f'PROJCS["Test_Plane",{DEGREES_WKT},PROJECTION["Lambert_Conformal_Conic"],'
        f'PARAMETER["False_Easting",{300000 / unit}],PARAMETER["False_Northing",0.0],'
        f'PARAMETER["Central_Meridian",-74.0],PARAMETER["Standard_Parallel_1",{40 + 40 / 60}],'
        f'PARAMETER["Standard_Parallel_2",{41 + 2 / 60}],PARAMETER["Latitude_Of_Origin",{40 + 10 / 60}],'
        f'UNIT["Test_Unit",{unit}]]'
    )


def square(x: float, y: float, side: float, hole: bool = False) -> Ring:
    """Return a closed square ring: clockwise for an exterior ring, anticlockwise for a hole."""
    corners = [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]
    return corners[::-1] if hole else corners


def parquet_bytes(table: pa.Table, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def shp_bytes(shapes: list[list[Ring]]) -> bytes:
    """Encode polygons as a .shp file. A shape without rings is written as a null shape."""
    body = b""
    for record_no, rings in enumerate(shapes, start=1):
        content = struct.pack("<i", 0)
        if rings:
            *ring_offsets, num_points = accumulate(map(len, rings), initial=0)
            content = struct.pack(
                f"<i32xii{len(rings)}i", 5, len(rings), num_points, *ring_offsets
            )
            content += b"".join(
                struct.pack("<dd", *point) for ring in rings for point in ring
            )
        body += struct.pack(">ii", record_no, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def dbf_bytes(
    attributes: list[tuple], deleted: tuple[int, ...] = (), encoding: str = "utf-8"
) -> bytes:
    """Encode (id, zone, borough) records as a .dbf file. `deleted` lists 1-based record numbers to flag as deleted."""
    fields = [
        (b"OBJECTID", b"N", 9),
        (b"zone", b"C", 60),
        (b"LocationID", b"N", 9),
        (b"borough", b"C", 30),
    ]
    widths = [width for *_, width in fields]
    content = struct.pack(
        "<B3xIHH20x", 3, len(attributes), 33 + 32 * len(fields), 1 + sum(widths)
    )
    content += b"".join(struct.pack("<11sc4xB15x", *field) for field in fields) + b"\r"
    for record_no, (zone_id, zone, borough) in enumerate(attributes, start=1):
        values = [f"{record_no:>9}", zone, f"{zone_id:>9}", borough]
        content += b"*" if record_no in deleted else b" "
        content += b"".join(
            value.encode(encoding).ljust(width) for value, width in zip(values, widths)
        )
    return content + b"\x1a"


def bundle(
    name: str,
    shapes: list[list[Ring]],
    wkt: str = DEGREES_WKT,
    **overrides: bytes | None,
) -> dict[str, bytes]:
    """Build a shapefile bundle with zone IDs from 1. Keyword arguments override files by extension; None omits one."""
    attributes = [
        (zone_id, f"Zone {zone_id}", "Old Town")
        for zone_id in range(1, len(shapes) + 1)
    ]
    files = {
        "shp": shp_bytes(shapes),
        "dbf": dbf_bytes(attributes),
        "prj": wkt.encode(),
        "cpg": b"UTF-8",
        **overrides,
    }
    return {
        f"{name}.{extension}": content
        for extension, content in files.items()
        if content is not None
    }


def file_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"file_name": name, "file_bytes": content} for name, content in files.items()
    ]
