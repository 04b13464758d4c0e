"""Business constants. Reports use the airports, thresholds and ranking sizes as defaults that callers can override."""

from typing import NamedTuple

# Zone IDs and zone names of the three airports.
AIRPORT_IDS = (1, 132, 138)
AIRPORT_NAMES = ("Newark Airport", "JFK Airport", "LaGuardia Airport")

# Known high-revenue pickup zones, which get a dedicated map marker.
LISTED_ZONE_IDS = (74, 75, 166, 82, 95, 43, 41, 65, 244, 97)

METRES_PER_MILE = 1609.34


class TripLimits(NamedTuple):
    """Trip plausibility thresholds: minimum duration, minimum fare and maximum distance (exclusive)."""

    min_minutes: float = 5
    min_fare: float = 5
    max_km: float = 150


DEFAULT_TRIP_LIMITS = TripLimits()

# Price outlier threshold. Does not apply to trips with a very short distance or duration.
MAX_PRICE_PER_KM = 50

# The day is divided into equal-length time slots, each identified by its start hour.
SLOT_HOURS = 3
SLOT_EDGES = tuple(range(0, 24 + 1, SLOT_HOURS))
SLOT_STARTS = SLOT_EDGES[:-1]

# Monday is 1 and Sunday is 7.
WEEKDAYS = tuple(range(1, 8))

# Sizes of the two top-k rankings, and the number of colour classes on a map.
TOP_K_ZONES = 10
TOP_K_PICKUPS = 20
NUM_MAP_CLASSES = 4
