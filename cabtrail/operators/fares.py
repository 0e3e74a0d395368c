"""Filter trips, compute their fares and ride dates, and aggregate daily revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.clock import local_date
from cabtrail.functions.geo import airport, at_airport, distance_km
from cabtrail.functions.paths import path_km, touches_airport, fill_path_nulls
from cabtrail.operators.trips import trip_attempts
from cabtrail.plans.frames import alias_columns
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import TRIP_ARCHIVE_SCHEMA, require_columns


def from_archive(archive: DataFrame) -> DataFrame:
    """Return all archived trips, with nulls replaced by 0, the epoch or an empty list of stops.

    These are the same defaults used for unparseable text.
    """
    require_columns(archive, TRIP_ARCHIVE_SCHEMA)
    return archive.select(
        "ride_id",
        *alias_columns(
            taxi_id="coalesce(taxi_id, 0)",
            trip_id="coalesce(trip_id, 0)",
            start_ms="coalesce(unix_millis(start_ts), 0)",
            end_ms="coalesce(unix_millis(end_ts), 0)",
            stops=fill_path_nulls(F.col("stops")),
        ),
    )


def keep_airport_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to trips with any stop inside the airport geofence, without duplicating rows."""
    return trips.filter(touches_airport(F.col("stops"), rules))


def airport_trips_with_stop_stats(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return airport trips with ``first_stop_no``, ``stops_inside`` and ``nearest_km`` added."""
    km_if_inside = F.transform(
        "stops",
        lambda stop: F.when(at_airport(stop, rules), distance_km(airport(rules), stop)),
    )
    stop_stats = alias_columns(
        first_stop_no="CAST(array_position(transform(inside, km -> km >= 0), true) AS int)",
        stops_inside="size(array_compact(inside))",
        nearest_km="array_min(inside)",
    )
    airport_trips = keep_airport_trips(trips, rules).withColumn("inside", km_if_inside)
    return airport_trips.select(*trips.columns, *stop_stats)


def with_path_distance(trips: DataFrame) -> DataFrame:
    """Add ``distance_km``, the length of the path through ``stops``."""
    return trips.withColumn("distance_km", path_km(F.col("stops")))


def calculate_fare(km: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Calculate the fare for a trip distance, with no time charge or rounding."""
    return km * rules.fare_per_km + rules.base_fare


def with_fare(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``fare``, calculated from ``distance_km``."""
    return trips.withColumn("fare", calculate_fare(F.col("distance_km"), rules))


def with_ride_date(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``ride_date``, the trip's local start date, even if the trip spans midnight."""
    return trips.withColumn("ride_date", local_date(F.col("start_ms"), rules.time_zone))


def price_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``ride_date`` and ``fare`` to trips that have ``start_ms`` and ``distance_km``."""
    return with_fare(with_ride_date(trips, rules), rules)


def daily_revenue(
    priced_trips: DataFrame, count_col: str = "airport_trips"
) -> DataFrame:
    """Count trips and sum fares per ``ride_date``. Any NaN fare makes that day's revenue NaN."""
    return priced_trips.groupBy("ride_date").agg(
        F.count("*").alias(count_col), F.sum("fare").alias("revenue")
    )


def priced_airport_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return trips with any stop at the airport, adding distance, ride date and fare."""
    return price_trips(with_path_distance(keep_airport_trips(trips, rules)), rules)


def airport_revenue_of_trips(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily airport revenue from batch or streaming trips, shuffling only partial sums."""
    return daily_revenue(priced_airport_trips(trips, rules))


def airport_revenue_of_segments(
    valid_segments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily airport revenue from segments without assigning trip IDs or collecting stops."""
    attempts = trip_attempts(
        valid_segments, "start_ms", "distance_km", "airport", rules=rules
    )
    return daily_revenue(price_trips(attempts.filter("finished AND airport"), rules))
