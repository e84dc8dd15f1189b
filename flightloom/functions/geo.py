"""Geospatial distance expressions."""

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the haversine distance in miles between two points in degrees, or null if any coordinate is null."""
    haversine = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    clamped = f"CASE WHEN {haversine} < 0 THEN 0D WHEN {haversine} > 1 THEN 1D ELSE {haversine} END"
    return f"(2 * {EARTH_RADIUS_MILES}D * asin(sqrt({clamped})))"
