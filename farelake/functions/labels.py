"""Build and parse labels that combine a zone id and name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "_"


def compose_label(zone_id_col: str, name_col: str) -> Column:
    """Build a label such as '74_Harbour Park', or just the id if the name is null."""
    return F.concat_ws(SEPARATOR, zone_id_col, name_col)


def split_label(label_col: str) -> tuple[Column, Column]:
    """Split a label into id and name at the first separator, so names may contain the separator."""
    parts = F.split(label_col, SEPARATOR, 2)
    return F.get(parts, 0).try_cast("bigint"), F.get(parts, 1)
