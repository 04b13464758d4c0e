"""Input schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_SCHEMA = struct_of(
    vendorid=LongType(),
    lpep_pickup_datetime=TimestampNTZType(),
    lpep_dropoff_datetime=TimestampNTZType(),
    store_and_fwd_flag=StringType(),
    ratecodeid=LongType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    ehail_fee=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    payment_type=LongType(),
    trip_type=LongType(),
    congestion_surcharge=DoubleType(),
)
UPLOAD_SCHEMA = StructType([StructField("upload_no", IntegerType()), *TRIP_SCHEMA])
ZONE_LOOKUP_SCHEMA = struct_of(
    locationid=LongType(),
    borough=StringType(),
    zone=StringType(),
    service_zone=StringType(),
)
ZONE_SHAPE_SCHEMA = struct_of(
    shape_id=LongType(), locationid=LongType(), zone=StringType(), borough=StringType()
)
ZONE_VERTEX_SCHEMA = struct_of(
    shape_id=LongType(),
    polygon_no=IntegerType(),
    ring_no=IntegerType(),
    seq=IntegerType(),
    x=DoubleType(),
    y=DoubleType(),
)
FILE_SCHEMA = struct_of(file_name=StringType(), file_bytes=BinaryType())
LINE_SCHEMA = struct_of(line_no=LongType(), line_text=StringType())
FILE_LINE_SCHEMA = StructType([StructField("file_name", StringType()), *LINE_SCHEMA])

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
PICKUP_COL = "lpep_pickup_datetime"
DROPOFF_COL = "lpep_dropoff_datetime"

# Trips missing any of these values are incomplete and excluded from bronze.
REQUIRED_COLUMNS = (
    PICKUP_COL,
    DROPOFF_COL,
    "fare_amount",
    "payment_type",
    "trip_type",
    "passenger_count",
)

# Neither silver nor gold reads these columns, so input tables may omit them.
OPTIONAL_COLUMNS = ("store_and_fwd_flag", "ratecodeid", "ehail_fee")

# Trips have no primary key. Merges match on the timestamps by default, or optionally on the wider composite key.
MERGE_KEY = (PICKUP_COL, DROPOFF_COL)
TRIP_KEY = (*MERGE_KEY, "vendorid", "pulocationid", "dolocationid")

# Composite key of all trip columns. Timestamps come first so that sort comparisons can short-circuit.
FULL_ROW_KEY = tuple(dict.fromkeys((*MERGE_KEY, *TRIP_COLUMNS)))
