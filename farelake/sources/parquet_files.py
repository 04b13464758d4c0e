"""Read Parquet files with schema drift, accepting or rejecting each file as a whole.

Spark's reader applies one physical schema to a whole folder and cannot report which file failed. So tasks first
validate the files in a folder, and then Spark scans the valid ones, grouped by physical schema.
Files stored as bytes in a table, or containing types that Spark cannot scan, are converted in the tasks with PyArrow.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import MapType, StringType, StructType

from farelake.operators.joins import broadcast_if_small
from farelake.schemas import struct_of
from farelake.session import Scratch, pickle_module_by_value
from farelake.sources.folders import open_file

pickle_module_by_value(__name__)

# A `file_bytes` file with more rows is validated in one pass and decoded again for output, instead of being buffered.
MAX_BUFFERED_ROWS = 1_000_000

# A file read by `uri` with more rows is split by row group and validated by several tasks.
ROWS_PER_CHECK = 5_000_000

_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, ValueError)

# Arrow types that Spark's native reader decodes exactly as Arrow does, mapped to their Spark type names.
_NUMERIC_TYPES = {
    "int8": "byte",
    "int16": "short",
    "int32": "int",
    "int64": "long",
    "float": "float",
    "double": "double",
}
_NATIVE_SCAN_TYPES = _NUMERIC_TYPES | {
    "bool": "boolean",
    "string": "string",
    "large_string": "string",
}
_NATIVE_SCAN_TYPES |= {
    "timestamp[ms]": "timestamp_ntz",
    "timestamp[us]": "timestamp_ntz",
}
_PARTS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "uri": pa.string(),
        "row_groups": pa.list_(pa.int32()),
        "row_count": pa.int64(),
        "stored_columns": pa.string(),
        "reason": pa.string(),
    }
)

Batches = Iterator[pa.RecordBatch]


def decode_parquet_files(
    files_df: DataFrame, schema: StructType, scratch: Scratch
) -> DataFrame:
    """Decode files (`file_name` plus `uri` or `file_bytes`) into typed rows, or one `reason` row per rejected file.

    Columns are matched to `schema` by name, ignoring case and order. Other columns are kept as strings in
    the `extra_columns` map. A file is rejected if it is unreadable, lacks a column, or contains a value that
    cannot be cast losslessly to its declared type. The result is readable only for the lifetime of `scratch`.
    """
    metadata_schema = struct_of(
        extra_columns=MapType(StringType(), StringType()), reason=StringType()
    )
    output_schema = StructType(
        [*struct_of(file_name=StringType()), *schema, *metadata_schema]
    )
    declared = to_arrow_schema(schema)
    layout = to_arrow_schema(output_schema)

    def decode_file_bytes(batches: Batches) -> Batches:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                yield from _convert_file(name, content.as_buffer(), declared, layout)

    def decode_parts(batches: Batches) -> Batches:
        for part in _rows(batches):
            yield from _convert_part(part, declared, layout)

    if "file_bytes" in files_df.columns:
        return files_df.select("file_name", "file_bytes").mapInArrow(
            decode_file_bytes, output_schema
        )
    parts_df = _split_and_validate_files(files_df, declared, layout, scratch)
    rejected_df = (
        parts_df.dropna(subset="reason")
        .groupBy("file_name")
        .agg(F.min("reason").alias("reason"))
    )
    valid_df = scratch.store(parts_df.join(rejected_df, "file_name", "left_anti"))
    uris_by_schema = dict(
        valid_df.groupBy("stored_columns").agg(F.collect_set("uri")).collect()
    )
    decoded_dfs = [
        _scan_parts(valid_df, uris, ddl, schema)
        for ddl, uris in uris_by_schema.items()
        if ddl
    ]
    if None in uris_by_schema:
        decoded_dfs.append(
            _repartition_by_row_count(
                valid_df.where("stored_columns IS NULL")
            ).mapInArrow(decode_parts, output_schema)
        )
    return reduce(
        DataFrame.union, (df.to(output_schema) for df in (rejected_df, *decoded_dfs))
    )


def _split_and_validate_files(
    files_df: DataFrame, declared: pa.Schema, layout: pa.Schema, scratch: Scratch
) -> DataFrame:
    """Split each file into parts on row group boundaries, setting `reason` on parts that fail to convert."""

    def validate_part(part: dict) -> list[dict]:
        for _ in () if part["reason"] else _convert_part(part, declared, layout):
            pass
        return [part]

    parts_df = scratch.store(
        _map_capturing_errors(
            files_df.select("file_name", "uri"),
            lambda file: _split_file(file, declared),
        )
    )
    return scratch.store(
        _map_capturing_errors(_repartition_by_row_count(parts_df), validate_part)
    )


def _map_capturing_errors(
    rows: DataFrame, step: Callable[[dict], list[dict]]
) -> DataFrame:
    def apply_step(batches: Batches) -> Batches:
        for row in _rows(batches):
            try:
                parts = step(row)
            except MemoryError:
                raise
            except _CORRUPT_FILE_ERRORS as error:
                parts = [row | {"reason": str(error)}]
            yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)

    return rows.mapInArrow(apply_step, from_arrow_schema(_PARTS_SCHEMA))


def _split_file(file: dict, declared: pa.Schema) -> list[dict]:
    with open_file(file["uri"]) as source:
        parquet_file = _open_parquet_file(source)
        parts = [{"row_groups": [], "row_count": 0}]
        for row_group in range(parquet_file.num_row_groups):
            if parts[-1]["row_count"] >= ROWS_PER_CHECK:
                parts.append({"row_groups": [], "row_count": 0})
            parts[-1]["row_groups"].append(row_group)
            parts[-1]["row_count"] += parquet_file.metadata.row_group(
                row_group
            ).num_rows
        return [
            file | part | {"stored_columns": _columns_to_scan(parquet_file, declared)}
            for part in parts
        ]


def _columns_to_scan(parquet_file: pq.ParquetFile, declared: pa.Schema) -> str | None:
    """Return the file's schema as Spark DDL, or None if Spark might read or cast a column differently than PyArrow."""
    fields = [
        field for field in parquet_file.schema_arrow if not pa.types.is_null(field.type)
    ]
    declared_types = {field.name: str(field.type) for field in declared}
    for field in fields:
        type_names = {
            str(field.type),
            declared_types.get(field.name.lower(), str(field.type)),
        }
        is_same_type = len({*map(_NATIVE_SCAN_TYPES.get, type_names)}) == 1
        if str(field.type) not in _NATIVE_SCAN_TYPES or not (
            is_same_type or type_names <= _NUMERIC_TYPES.keys()
        ):
            return None
    has_int96_timestamps = any(
        column.physical_type == "INT96" for column in parquet_file.schema
    )
    if has_int96_timestamps or len({field.name.lower() for field in fields}) < len(
        fields
    ):
        return None
    return ", ".join(
        sorted(
            f"`{field.name.replace('`', '``')}` {_NATIVE_SCAN_TYPES[str(field.type)]}"
            for field in fields
        )
    )


def _scan_parts(
    parts_df: DataFrame, uris: Sequence[str], stored_columns: str, schema: StructType
) -> DataFrame:
    paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    df = (
        parts_df.sparkSession.read.schema(stored_columns)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )
    source_cols = {name.lower(): df[index] for index, name in enumerate(df.columns)}
    output_cols = [
        source_cols.pop(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    if source_cols:
        extra_values = F.array(
            *(column.cast("string") for column in source_cols.values())
        )
        output_cols.append(
            F.map_from_arrays(F.lit(list(source_cols)), extra_values).alias(
                "extra_columns"
            )
        )

    def to_file_key(uri_col: str) -> Column:
        return F.replace(uri_col, F.lit(":///"), F.lit(":/")).alias("file_key")

    file_names_df = broadcast_if_small(
        parts_df.select(to_file_key("uri"), "file_name").distinct()
    )
    return df.select(to_file_key("_metadata.file_path"), *output_cols).join(
        file_names_df, "file_key", "left"
    )


def _repartition_by_row_count(parts_df: DataFrame) -> DataFrame:
    """Repartition parts based on the number of rows they represent, which Spark cannot infer from their small size."""
    part_count, row_count = (
        parts_df.agg(F.count("*"), F.sum("row_count")).fillna(0).first()
    )
    task_count = max(
        parts_df.sparkSession.sparkContext.defaultParallelism,
        row_count // ROWS_PER_CHECK,
        part_count // 1000,
    )
    return parts_df.repartition(
        max(min(task_count, part_count), 1), "uri", "row_groups"
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _open_parquet_file(source: pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(source, coerce_int96_timestamp_unit="us")


def _convert_part(part: dict, declared: pa.Schema, layout: pa.Schema) -> Batches:
    with open_file(part["uri"]) as source:
        yield from _convert_batches(
            part["file_name"],
            _open_parquet_file(source),
            declared,
            layout,
            part["row_groups"],
        )


def _convert_file(
    name: str, content: pa.Buffer, declared: pa.Schema, layout: pa.Schema
) -> Batches:
    try:
        parquet_file = _open_parquet_file(pa.BufferReader(content))
        fits_in_memory = parquet_file.metadata.num_rows <= MAX_BUFFERED_ROWS
        buffered = [
            batch
            for batch in _convert_batches(name, parquet_file, declared, layout)
            if fits_in_memory
        ]
    except MemoryError:
        raise
    except _CORRUPT_FILE_ERRORS as error:
        return iter(
            [
                pa.RecordBatch.from_pylist(
                    [{"file_name": name, "reason": str(error)}], layout
                )
            ]
        )
    return (
        iter(buffered)
        if fits_in_memory
        else _convert_batches(name, parquet_file, declared, layout)
    )


def _convert_batches(
    name: str,
    parquet_file: pq.ParquetFile,
    declared: pa.Schema,
    layout: pa.Schema,
    row_groups: list[int] | None = None,
) -> Batches:
    source_names = [column.lower() for column in parquet_file.schema_arrow.names]
    missing_or_duplicate = [
        column for column in declared.names if source_names.count(column.lower()) != 1
    ]
    if missing_or_duplicate:
        raise ValueError(
            f"missing or repeated columns: {', '.join(missing_or_duplicate)}"
        )
    declared_indices = [source_names.index(column.lower()) for column in declared.names]
    extra_indices = [
        index for index in range(len(source_names)) if index not in declared_indices
    ]
    for batch in parquet_file.iter_batches(row_groups=row_groups, use_threads=False):
        values = [
            _cast_losslessly(batch.column(index), field)
            for index, field in zip(declared_indices, declared)
        ]
        extras = _to_string_map(
            batch.select(extra_indices), layout.field("extra_columns").type
        )
        yield pa.record_batch(
            [
                pa.repeat(name, len(batch)),
                *values,
                extras,
                pa.nulls(len(batch), pa.string()),
            ],
            layout,
        )


def _cast_losslessly(values: pa.Array, field: pa.Field) -> pa.Array:
    if values.null_count == len(values):
        return pa.nulls(len(values), field.type)
    # Arrow allows these casts, but a plain number has no time unit and a timezone-aware instant has no single local time.
    is_string = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    is_temporal_mismatch = not is_string and pa.types.is_temporal(
        values.type
    ) != pa.types.is_temporal(field.type)
    if is_temporal_mismatch or getattr(values.type, "tz", None):
        raise ValueError(
            f"column {field.name}: {values.type} cannot stand for {field.type}"
        )
    try:
        if pa.types.is_floating(field.type) and (
            is_string or pa.types.is_decimal(values.type)
        ):
            return _parse_doubles_losslessly(values.cast(pa.string()))
        return values.cast(field.type, safe=True)
    except (ValueError, ArithmeticError, pa.ArrowNotImplementedError) as error:
        raise ValueError(f"column {field.name}: {error}") from error


def _parse_doubles_losslessly(strings: pa.Array) -> pa.Array:
    """Parse strings as doubles, raising ValueError if a value does not round-trip to the same number."""
    for text in strings.unique().drop_null().to_pylist():
        if Decimal(repr(float(text))) != Decimal(text) and not Decimal(text).is_nan():
            raise ValueError(f"a double cannot hold {text}")
    return strings.cast(pa.float64())


def _to_string_map(batch: pa.RecordBatch, map_type: pa.DataType) -> pa.Array:
    row_count = batch.num_rows
    column_count = batch.num_columns
    if not column_count:
        return pa.nulls(row_count, map_type)
    row_major_indices = (
        np.arange(row_count * column_count).reshape(column_count, row_count).T.ravel()
    )
    keys = pa.array([name.lower() for name in batch.schema.names]).take(
        np.tile(np.arange(column_count), row_count)
    )
    values = pa.concat_arrays(
        [_cast_to_string(column) for column in batch.columns]
    ).take(row_major_indices)
    return pa.MapArray.from_arrays(
        np.arange(row_count + 1, dtype=np.int32) * column_count, keys, values, map_type
    )


def _cast_to_string(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            pa.string(),
        )
