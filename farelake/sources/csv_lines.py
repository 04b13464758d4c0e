"""Strict parsing of CSV lines against a declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Valid value format for each type. A cast alone would also accept '+1', '1e3' and 'NaN'.
VALUE_PATTERNS = {
    "bigint": r"-?\d++",
    "double": r"-?\d++(?:\.\d++)?+",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
_TEXT_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def parse_lines(
    lines_df: DataFrame, schema: StructType, required: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse `line_text` into the typed columns of `schema`, adding a rejection `reason` for invalid lines.

    A valid line has exactly one field per column, each empty or valid for its type. A column in
    `required` must match the pattern given there instead. Fields may be quoted, with embedded quotes
    escaped by doubling. Empty fields become null, and whitespace is not trimmed.
    """
    field_patterns = [_field_pattern(field, required or {}) for field in schema]
    line = F.col("line_text")
    raw_fields = F.from_csv(
        line, ", ".join(f"{name} string" for name in schema.names), {"escape": '"'}
    )
    cast_exprs = [
        f"try_cast(texts.{field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    any_cast_failed = " OR ".join(
        f"{name} IS NULL AND texts.{name} IS NOT NULL" for name in schema.names
    )
    reason = (
        F.when(
            F.col("texts").isNotNull(),
            F.when(F.expr(any_cast_failed), "impossible date or number"),
        )
        .when(
            line.rlike(rf"^{','.join([_TEXT_FIELD_PATTERN] * len(schema))}\z"),
            "unreadable value",
        )
        .otherwise(f"not {len(schema)} fields")
    )
    return (
        lines_df.withColumn(
            "texts", F.when(line.rlike(rf"^{','.join(field_patterns)}\z"), raw_fields)
        )
        .selectExpr("*", *cast_exprs)
        .withColumn("reason", reason)
        .drop("texts")
    )


def _field_pattern(field: StructField, required: Mapping[str, str]) -> str:
    if field.name in required:
        return f'(?>{required[field.name]}|"{required[field.name]}")'
    if field.dataType == StringType():
        return _TEXT_FIELD_PATTERN
    value_pattern = VALUE_PATTERNS[field.dataType.simpleString()]
    return f'(?>{value_pattern}|"(?:{value_pattern})?"|)'
