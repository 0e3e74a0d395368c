"""DuckDB SQL equivalents of the column expressions.

Each package has a ``sql`` module with reference implementations of its queries in plain
single-node SQL, not tuned for scale. The tests compare the Spark results against them.
"""

ZONE = "'America/Los_Angeles'"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build SQL for great-circle distance, guarded because DuckDB trig raises on infinity."""
    h = f"""(sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)"""
    return f"""(CASE WHEN isfinite({lat1} + {lon1} + {lat2} + {lon2})
        THEN 6371.009e0 * 2 * atan2(sqrt({h}), sqrt(1 - {h}))
        WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL THEN 'NaN'::DOUBLE END)"""


def airport_km(lat: str, lon: str) -> str:
    """Build SQL for the distance from the airport."""
    return km("37.62131e0", "(-122.37896e0)", lat, lon)


def path_km(stops: str) -> str:
    """Build SQL for the total distance along a list of stops."""
    leg = km(
        f"{stops}[i].lat",
        f"{stops}[i].lon",
        f"{stops}[i + 1].lat",
        f"{stops}[i + 1].lon",
    )
    return f"coalesce(list_sum([{leg} FOR i IN range(1, len({stops}))]), 0e0)"


def touches_airport(stops: str) -> str:
    """Build a predicate that checks whether any stop is less than 1 km from the airport."""
    return f"(len([s FOR s IN {stops} IF {airport_km('s.lat', 's.lon')} < 1]) > 0)"


def plausible(lat: str, lon: str) -> str:
    """Build a predicate for positions in the billing region and within valid coordinate ranges."""
    return f"({lat} > 30 AND {lat} <= 90 AND {lon} >= -180 AND {lon} < -100)"


def epoch_millis(timestamp: str) -> str:
    """Build SQL that floors a timestamp to epoch milliseconds."""
    micros = f"epoch_us({timestamp})"
    return f"(({micros} - (({micros} % 1000) + 1000) % 1000) // 1000)"


def wall_clock(ms: str) -> str:
    """Build SQL that converts epoch milliseconds to a local timestamp."""
    return f"timezone({ZONE}, timezone('UTC', epoch_ms({ms})))"


def local_date(ms: str) -> str:
    """Build SQL that converts epoch milliseconds to a local date."""
    return f"CAST({wall_clock(ms)} AS DATE)"


def local_hour(ms: str) -> str:
    """Build SQL that extracts the local hour from epoch milliseconds."""
    return f"CAST(hour({wall_clock(ms)}) AS INT)"


def cell(degrees: str, per_degree: int = 100) -> str:
    """Build SQL for the grid cell index along one axis."""
    return f"CAST(floor({degrees} * {per_degree}) AS INT)"


def inside_fence(lat: str, lon: str) -> str:
    """Build a predicate for positions inside the geofence row aliased as ``f``."""
    return f"""(isfinite(f.radius_km) AND abs(f.lat) <= 90 AND abs(f.lon) <= 180
        AND {km("f.lat", "f.lon", lat, lon)} < f.radius_km)"""
