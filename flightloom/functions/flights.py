"""Flight-operations business rules shared by staging, marts and models."""

from collections.abc import Mapping

from flightloom.functions.expressions import bucketize, case_when, literal, is_in

# Minimum delay at which a flight counts as late, per the US Department of Transportation's convention.
DELAY_THRESHOLD_MINUTES = 15

# Sentinel value that feeds use for an unknown delay.
UNKNOWN_DELAY = -9999

# The five official delay causes, mapped to their delay-minute columns.
CAUSE_COLUMNS = {
    "Carrier": "carrier_delay_min",
    "Weather": "weather_delay_min",
    "NAS": "nas_delay_min",
    "Security": "security_delay_min",
    "Late Aircraft": "late_aircraft_delay_min",
}

# The official cancellation codes, used unless the warehouse has a custom mapping.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}
UNKNOWN = "Unknown"

# Exclusive upper bounds of the arrival delay (minutes) and distance (miles) buckets.
DELAY_BOUNDS = {
    "early": 0,
    "on_time": DELAY_THRESHOLD_MINUTES,
    "minor_delay": 60,
    "major_delay": 180,
}
DELAY_BUCKETS = ("unknown", *DELAY_BOUNDS, "severe_delay")
DISTANCE_BOUNDS = {"short": 500, "medium": 1500}
DISTANCE_BUCKETS = (*DISTANCE_BOUNDS, "long")

# US states in each reporting region.
REGIONS = {
    "West": ("WA", "OR", "CA", "NV", "AZ", "HI"),
    "Mountain/Southwest": ("CO", "UT", "TX", "NM", "MT", "ID", "WY"),
    "Midwest": ("IL", "MN", "MI", "OH", "MO", "WI", "IN"),
    "Southeast": ("GA", "FL", "NC", "TN", "LA", "SC"),
    "Northeast": ("NY", "NJ", "MA", "PA", "MD", "DC", "VA"),
}

LOW_COST_CARRIER = "Low-Cost Carrier"
NETWORK_CARRIER = "Legacy/Network Carrier"

ROUTE_COLUMNS = ("origin_airport", "dest_airport")

# Predicates on cleaned flights. Diverted flights count as operated; flights with a null cancellation flag do not.
NOT_CANCELLED = "(NOT is_cancelled)"
DEPARTED = f"({NOT_CANCELLED} AND dep_delay_min IS NOT NULL)"
DEPARTED_LATE = f"(dep_delay_min >= {DELAY_THRESHOLD_MINUTES})"
ARRIVED_LATE = f"(arr_delay_min >= {DELAY_THRESHOLD_MINUTES})"


def delay_bucket(arrival_delay: str) -> str:
    """Map an arrival delay to its delay bucket."""
    return f"if({arrival_delay} IS NULL, 'unknown', {bucketize(arrival_delay, DELAY_BOUNDS, 'severe_delay')})"


def distance_bucket(miles: str) -> str:
    """Classify a distance as short, medium or long haul. A null distance counts as long."""
    return bucketize(miles, DISTANCE_BOUNDS, "long")


def cancellation_reason(
    code: str, reasons: Mapping[str, str] = CANCELLATION_REASONS
) -> str:
    """Map a cancellation code to its reason, or null if it is unmapped. Several codes may share a reason."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(reason)}" for key, reason in reasons.items()
    )
    return f"CASE {code} {branches} END" if reasons else "string(NULL)"


def coalesce_unknown(label: str) -> str:
    """Replace a null label with 'Unknown' for reporting."""
    return f"coalesce({label}, {literal(UNKNOWN)})"


def region(state: str) -> str:
    """Map a state code to its reporting region, defaulting to 'Other'."""
    return case_when(
        {name: is_in(state, states) for name, states in REGIONS.items()}, "'Other'"
    )


def carrier_type(is_low_cost: str) -> str:
    """Classify a carrier as low-cost or network. A null flag counts as network."""
    return f"if({is_low_cost}, {literal(LOW_COST_CARRIER)}, {literal(NETWORK_CARRIER)})"
