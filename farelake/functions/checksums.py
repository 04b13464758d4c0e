"""Checksums for comparing datasets without a join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum. Duplicate rows affect the result."""
    return F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))
