"""Read polygon shapefiles. A bundle is the set of files sharing a base name; each is decoded in one task.

Offsets follow the ESRI Shapefile Technical Description (1998) and the dBASE III file layout.
"""

import codecs
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from farelake.functions.projection import SYSTEM_TYPE, system_from_wkt
from farelake.schemas import struct_of
from farelake.session import pickle_module_by_value

pickle_module_by_value(__name__)

_RING_SCHEMA = struct_of(
    polygon_no=IntegerType(),
    ring_no=IntegerType(),
    x=ArrayType(DoubleType()),
    y=ArrayType(DoubleType()),
)
RECORD_SCHEMA = struct_of(
    bundle=StringType(),
    record_no=IntegerType(),
    locationid=LongType(),
    zone=StringType(),
    borough=StringType(),
    system=SYSTEM_TYPE,
    rings=ArrayType(_RING_SCHEMA),
    reason=StringType(),
)
RECORD_KEY = ("bundle", "record_no")

_EXTENSIONS = ("shp", "dbf", "prj", "cpg")
_SHP_FILE_CODE = 9994
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)  # Polygon, PolygonZ, PolygonM


def decode_shapefiles(files_df: DataFrame, needs_system: bool = False) -> DataFrame:
    """Decode `file_name` and `file_bytes` into one RECORD_SCHEMA row per shape, or one `reason` per rejected bundle.

    Records marked deleted are skipped without renumbering the rest. A bundle is rejected if its .shp or .dbf is
    missing, truncated or unreadable or, with `needs_system`, if it has no .prj with a usable coordinate system.
    """
    arrow_schema = to_arrow_schema(RECORD_SCHEMA)

    def decode_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.to_pylist():
                try:
                    records = list(_parse_records(bundle, needs_system))
                except (ValueError, LookupError, struct.error) as error:
                    records = [{"bundle": bundle["bundle"], "reason": str(error)}]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return _group_into_bundles(files_df).mapInArrow(decode_bundles, RECORD_SCHEMA)


def _group_into_bundles(files_df: DataFrame) -> DataFrame:
    """Pivot files into one row per bundle, with one binary column per extension."""
    extension_cols = [
        F.max(
            F.when(
                F.col("file_name").rlike(rf"(?i)\.{extension}$"), F.col("file_bytes")
            )
        ).alias(extension)
        for extension in _EXTENSIONS
    ]
    return files_df.groupBy(
        F.regexp_replace("file_name", r"\.[^./]*$", "").alias("bundle")
    ).agg(*extension_cols)


def _parse_records(bundle: dict, needs_system: bool) -> Iterator[dict]:
    for extension in ("shp", "dbf", "prj") if needs_system else ("shp", "dbf"):
        if bundle[extension] is None:
            raise ValueError(f"the .{extension} file is missing")
    try:
        crs = system_from_wkt(
            (bundle["prj"] or b"").decode("utf-8-sig", "replace")
        )._asdict()
    except ValueError:
        if needs_system:
            raise
        crs = None
    shapes = list(_parse_shapes(bundle["shp"]))
    attributes = list(
        _parse_attributes(bundle["dbf"], _resolve_encoding(bundle["cpg"]))
    )
    if len(shapes) != len(attributes):
        raise ValueError(
            f"{len(shapes)} shapes stand against {len(attributes)} attribute records"
        )
    for record_no, (rings, values) in enumerate(zip(shapes, attributes), start=1):
        if values is not None:
            yield {
                "bundle": bundle["bundle"],
                "record_no": record_no,
                **values,
                "system": crs,
                "rings": rings,
            }


def _parse_shapes(shp: bytes) -> Iterator[list[dict]]:
    """Yield the rings of each shape. Lengths in the file are measured in 16-bit words."""
    if len(shp) < 100 or len(shp) < (
        file_size := 2 * struct.unpack_from(">I", shp, 24)[0]
    ):
        raise ValueError("the .shp file is cut off")
    if struct.unpack_from(">I", shp)[0] != _SHP_FILE_CODE:
        raise ValueError("the .shp file is not a shapefile")
    end = 100
    while end < file_size:
        start = end + 8
        end = start + 2 * struct.unpack_from(">I", shp, start - 4)[0]
        if end > file_size:
            raise ValueError("the .shp file is cut off")
        yield list(_parse_rings(memoryview(shp)[start:end]))


def _parse_rings(shape: memoryview) -> Iterator[dict]:
    """Yield a shape's rings. A counterclockwise ring is a hole in the current polygon; any other starts a new one."""
    (shape_type,) = struct.unpack_from("<I", shape)
    if shape_type == _NULL_SHAPE:
        return
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"shape type {shape_type} is not a polygon")
    ring_count, point_count = struct.unpack_from("<II", shape, 36)
    ring_starts = np.frombuffer(shape, "<i4", ring_count, 44)
    points = np.frombuffer(shape, "<f8", 2 * point_count, 44 + 4 * ring_count).reshape(
        -1, 2
    )
    polygon_no, ring_no = -1, 0
    for start, end in zip(ring_starts, [*ring_starts[1:], point_count]):
        if not 0 <= start < end <= point_count:
            raise ValueError("the rings of a shape do not fit its points")
        x, y = (points[start:end] - points[start]).T
        is_hole = polygon_no >= 0 and np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) > 0
        polygon_no, ring_no = (
            (polygon_no, ring_no + 1) if is_hole else (polygon_no + 1, 0)
        )
        yield {
            "polygon_no": polygon_no,
            "ring_no": ring_no,
            "x": points[start:end, 0],
            "y": points[start:end, 1],
        }


def _parse_attributes(dbf: bytes, encoding: str) -> Iterator[dict | None]:
    """Yield the zone attributes of each record, or None for a deleted record."""
    record_count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    if len(dbf) < header_size + record_count * record_size:
        raise ValueError("the .dbf file is cut off")
    field_slices, start = {}, 1
    for offset in range(32, header_size - 32, 32):
        if dbf[offset] == ord("\r"):
            break
        name, width = struct.unpack_from("<11s5xB", dbf, offset)
        field_slices[name.split(b"\0")[0].decode("latin-1").lower()] = slice(
            start, start + width
        )
        start += width
    required = ("locationid", "zone", "borough")
    if start > record_size or not field_slices.keys() >= set(required):
        raise ValueError(
            f"the .dbf records do not hold the fields {', '.join(required)}"
        )
    for offset in range(
        header_size, header_size + record_count * record_size, record_size
    ):
        record = dbf[offset : offset + record_size]
        if record.startswith(b"*"):
            yield None
        else:
            values = {
                name: record[field_slices[name]].rstrip(b" \0").decode(encoding) or None
                for name in required
            }
            yield {**values, "locationid": _parse_dbf_int(values["locationid"])}


def _parse_dbf_int(text: str | None) -> int | None:
    """Parse a dBASE number as an integer. Missing values (blank or all asterisks) become None."""
    digits, _, decimals = (text or "").strip(" *").partition(".")
    if decimals.strip("0") or len(digits) > 18:
        raise ValueError(f"{text.strip()!r} is not a zone id")
    return int(digits) if digits else None


def _resolve_encoding(cpg: bytes | None) -> str:
    try:
        return codecs.lookup((cpg or b"").decode("ascii").strip()).name
    except (LookupError, ValueError):
        return "utf-8"
