"""Densify reports by adding rows for missing groups, such as empty time slots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def explode_values(
    df: DataFrame, column: str, values: Sequence, data_type: DataType
) -> DataFrame:
    """Repeat each row once per item in `values`, storing the item in `column`."""
    return df.withColumn(
        column, F.explode(F.lit(list(values)).cast(ArrayType(data_type)))
    )


def fill_missing_groups(summary: DataFrame, **dimensions: Sequence) -> DataFrame:
    """Return one row per combination of dimension values, with nulls for groups missing from `summary`."""
    grid = summary.sparkSession.range(1, numPartitions=1).drop("id")
    for column, values in dimensions.items():
        grid = explode_values(grid, column, values, summary.schema[column].dataType)
    return grid.join(summary, list(dimensions), "left")
