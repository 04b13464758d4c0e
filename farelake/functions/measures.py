"""Derived trip measures as Spark SQL expression strings.

Persistent views must be defined in SQL, so strings let the views and DataFrame jobs share these
definitions. Arguments are column names or SQL expressions; wrap a result in `F.expr` to get a Column.
All measures are independent of the session time zone and return null for null, NaN or division by zero.
"""

from collections.abc import Callable

from farelake.rules import METRES_PER_MILE, SLOT_HOURS

# Constant lookup array of the zero-padded strings '00' to '59'.
_TWO_DIGITS = "split('" + " ".join(f"{number:02}" for number in range(60)) + "', ' ')"


def round_half_up(value: str, places: int) -> str:
    """Round a double half away from zero using its shortest decimal representation, so 1.005 becomes 1.01.

    Equivalent to Spark's `round` but much cheaper, since `round` converts each value to a string and
    parses it as a BigDecimal. A double's decimal representation is at or above the rounding midpoint
    if and only if it is at least the double nearest that midpoint, which takes one division to compute.

    The generated SQL repeats `value` four times, so avoid nesting calls.
    """
    scale = f"{10**places}D"
    scaled_floor = f"rint(abs({value}) * {scale} - 0.5D)"
    scaled_rounded = (
        f"{scaled_floor} + double(abs({value}) >= ({scaled_floor} + 0.5D) / {scale})"
    )
    return f"nanvl(signum({value}) * ({scaled_rounded}) / {scale} + 0D, NULL)"


def round_built_in(value: str, places: int) -> str:
    """Round with Spark's built-in `round`. It is slow, but the SQL is short enough to inline in a filter."""
    return f"nanvl(round({value}, {places}), NULL)"


def round_in_bulk(value: str, places: int) -> str:
    """Round with `round_half_up`, falling back to the equivalent `round_built_in` for values too large for it."""
    return f"if(abs({value}) < 1E11, {round_half_up(value, places)}, {round_built_in(value, places)})"


def format_time_of_day(timestamp: str) -> str:
    """Format a timestamp as HH:mm:ss.

    `date_format` would shift times that fall in a DST gap. An array lookup is also several times
    faster than string formatting, which remains the fallback for bad timestamps before 1970.
    """
    epoch_seconds = f"unix_timestamp({timestamp})"
    parts = [
        f"{_TWO_DIGITS}[int({epoch_seconds} {unit_op})]"
        for unit_op in ("div 3600 % 24", "div 60 % 60", "% 60")
    ]
    fallback = f"left(substring_index(string({timestamp}), ' ', -1), 8)"
    return f"if({epoch_seconds} > 0, concat_ws(':', {', '.join(parts)}), {fallback})"


def duration_min(start: str, end: str) -> str:
    """Return the wall-clock duration rounded to whole minutes; negative if `end` precedes `start`.

    The epsilon factor rounds half minutes away from zero and is too small to affect other whole-second durations.
    """
    return f"(rint((unix_timestamp({end}) - unix_timestamp({start})) / 60D * (1 + 1E-13)) + 0D)"


def distance_km(miles: str) -> str:
    """Convert miles to kilometres, rounded to one decimal place."""
    return round_half_up(f"({miles}) * {METRES_PER_MILE}D / 1000D", 1)


def average_speed_kph(
    km: str, minutes: str, round_fn: Callable[[str, int], str] = round_built_in
) -> str:
    """Return the average speed in km/h, rounded to one decimal place."""
    return round_fn(f"try_divide({km}, {minutes}) * 60D", 1)


def price_per_km(
    total: str, tip: str, km: str, round_fn: Callable[[str, int], str] = round_built_in
) -> str:
    """Return the price per kilometre, excluding the tip and rounded to cents."""
    return round_fn(f"try_divide(({total}) - ({tip}), {km})", 2)


def slot_start(timestamp: str, slot_hours: int = SLOT_HOURS) -> str:
    """Return the start hour of the time slot containing the timestamp."""
    return f"int(hour({timestamp}) div {slot_hours} * {slot_hours})"
