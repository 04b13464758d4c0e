"""Read landing folders recursively into DataFrames of URIs, file contents or lines, as input for the decoders."""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import pickle_module_by_value
from farelake.sources.storage import Folder

pickle_module_by_value(__name__)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files of any size as `file_name` and a `uri` for `open_file`. Partitions are balanced by file size."""
    return _read_per_file(
        spark, folder, F.col("_metadata.file_path").alias("uri"), if_empty=F.col("uri")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading in a task. Raises RuntimeError if PyArrow cannot access its file system."""
    try:
        filesystem, path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@")
        )
    except (OSError, pa.ArrowException) as error:
        raise RuntimeError(f"PyArrow cannot reach the store of {uri}") from error
    return filesystem.open_input_file(path)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as a row of `file_name` and `file_bytes`. Suits formats limited to 2 GB, such as shapefiles."""
    return _read_per_file(
        spark, folder, F.col("content").alias("file_bytes"), if_empty=F.lit(b"")
    )


def read_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV lines as rows of `file_name` and `line_text`, skipping each file's first line and empty lines.

    Large files are split across tasks. Spark's CSV source is avoided because it also skips whitespace-only lines and,
    if the first line is empty, treats the next one as the header.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.expr("_metadata.file_block_start = 0 AS is_first_split"),
        "value",
    )
    data_df = lines_df.mapInArrow(
        _skip_header_lines, "uri string, value string"
    ).filter(F.col("value") != "")
    return data_df.select(
        relative_path(Folder(spark, folder), "uri").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers (line 1) and empty lines from a DataFrame with `line_no` and `line_text` columns."""
    return lines_df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def relative_path(folder: Folder, uri_col: str = "_metadata.file_path") -> Column:
    """Return a file's decoded path relative to `folder`. Spark percent-encodes URIs but leaves plus signs literal."""
    depth = len(re.findall("[^/]+", folder.uri))
    encoded_path = F.regexp_replace(uri_col, f"^(?:[^/]+/+){{0,{depth}}}", "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _read_per_file(
    spark: SparkSession, folder: str, value: Column, if_empty: Column
) -> DataFrame:
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    root = Folder(spark, folder)
    non_empty_df = files_df.select(relative_path(root).alias("file_name"), value)
    # Spark lists zero-byte files but returns no rows for them. Add them back so failed downloads are detected.
    listed_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    listed_df = listed_df.withColumn("file_name", relative_path(root, "uri"))
    empty_files_df = listed_df.join(
        non_empty_df.select("file_name"), "file_name", "left_anti"
    )
    return non_empty_df.union(empty_files_df.select("file_name", if_empty))


def _skip_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first row of each file's first split. Relies on a task reading its splits sequentially."""
    previous_key = pa.array([""])
    for batch in batches:
        split_keys = pa.concat_arrays(
            [
                previous_key,
                pc.if_else(batch["is_first_split"], batch["uri"], "").cast(pa.string()),
            ]
        )
        is_header = np.asarray(
            pc.not_equal(split_keys[1:], split_keys[:-1])
        ) & np.asarray(batch["is_first_split"])
        previous_key = split_keys[-1:]
        yield batch.drop_columns("is_first_split").filter(~is_header)
