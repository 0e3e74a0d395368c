"""Business rule configuration, passed to every operator and job as a single parameter."""

import math
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Rules:
    """Thresholds, airport geofence, time zone and fares. Defaults are for a San Francisco fleet."""

    # A segment must be shorter than this and lie north of min_lat and west of max_lon.
    max_duration_ms: int = 3_600_000
    min_lat: float = 30.0
    max_lon: float = -100.0
    # Speeds above this threshold are treated as GPS errors.
    max_speed_kmh: float = 200.0
    # Geofence used to classify airport trips.
    airport_lat: float = 37.62131
    airport_lon: float = -122.37896
    airport_radius_km: float = 1.0
    # Time zone for timestamps in segment text files and for all reported dates and hours.
    time_zone: str = "America/Los_Angeles"
    # USD per trip and per kilometre.
    base_fare: float = 3.5
    fare_per_km: float = 1.71
    # Maximum delay between event time and arrival time before a row is considered late.
    allowed_delay_ms: int = 7_200_000

    def __post_init__(self) -> None:
        for field in fields(self):
            if field.type is float and math.isnan(getattr(self, field.name)):
                raise ValueError(f"{field.name} must be a number")
        for name in (
            "max_duration_ms",
            "max_speed_kmh",
            "airport_radius_km",
            "allowed_delay_ms",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if abs(self.airport_lat) > 90 or abs(self.airport_lon) > 180:
            raise ValueError("the airport must have a real latitude and longitude")


DEFAULT_RULES = Rules()
