"""Month, weekday and time slot expressions. Timestamps are wall-clock times, regardless of session time zone."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions import measures
from farelake.rules import SLOT_EDGES


def month_start(date_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")


def iso_weekday(date_col: str) -> Column:
    """Return the ISO day of the week (1 = Monday, 7 = Sunday)."""
    return F.weekday(date_col) + 1


def slot_start_hour(timestamp_col: str) -> Column:
    """Return the start hour of the time slot containing the timestamp."""
    return F.expr(measures.slot_start(timestamp_col))


def slot_window_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its time slot on the same date."""
    return F.to_date(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=slot_start_hour(timestamp_col)
    )


def parse_hour(time_col: str) -> Column:
    """Extract the hour from an HH:mm:ss string, or return null if it is not a valid time."""
    return F.regexp_extract(
        time_col, r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z", 1
    ).try_cast("int")


def cut_bins(value: Column, edges: Sequence[float] = SLOT_EDGES) -> Column:
    """Label a value with its left-closed bin, such as '[0, 3)', or null if it is out of range.

    Duplicate edges are ignored.
    """
    bounds = sorted(set(edges))
    label = F.when(value < bounds[0], F.lit(None).cast("string"))
    for low, high in pairwise(bounds):
        label = label.when(value < high, f"[{low}, {high})")
    return label
