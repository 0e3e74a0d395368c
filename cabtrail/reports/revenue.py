"""Revenue of clean trips by period, taxi, hour, length and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.clock import iso_weekday, local_hour
from cabtrail.functions.geo import at_airport, cell, point
from cabtrail.operators.geofences import match_fences
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.medians import exact_medians
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules

_AIRPORT_FARE = "if(airport, fare, 0)"


def revenue_rollup(trips: DataFrame) -> DataFrame:
    """Aggregate trips, distinct taxis, revenue and airport share by day, by month and overall."""
    taxi_days = trips.groupBy("ride_date", "taxi_id").agg(
        *alias_columns(
            trips="count(*)",
            revenue="sum(fare)",
            airport_trips="count_if(airport)",
            airport_revenue=f"sum({_AIRPORT_FARE})",
        )
    )
    periods = """stack(3, 'day', string(ride_date),
                          'month', substring_index(string(ride_date), '-', 2),
                          'total', 'all') AS (grain, period_label)"""
    return (
        taxi_days.selectExpr("*", periods)
        .groupBy("grain", "period_label")
        .agg(
            *alias_columns(
                trips="sum(trips)",
                taxis="count(DISTINCT taxi_id)",
                revenue="sum(revenue)",
                airport_trips="sum(airport_trips)",
                airport_revenue="sum(airport_revenue)",
            )
        )
        .withColumn("airport_share", F.try_divide("airport_revenue", "revenue"))
    )


def airport_revenue_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily airport revenue with a 7-day mean, 7-day lag and month-to-date sum."""
    daily = checkpoint(
        trips.groupBy("ride_date").agg(*alias_columns(revenue=f"sum({_AIRPORT_FARE})"))
    )
    calendar = daily.selectExpr(
        "explode(sequence(min(ride_date), max(ride_date))) AS ride_date"
    )
    series = calendar.join(daily, "ride_date", "left").fillna({"revenue": 0.0})

    # Partition the window by month, and copy the preceding week into each partition as lookback.
    months = "explode(array_distinct(array(trunc(ride_date, 'MM'), trunc(ride_date + 7, 'MM'))))"
    with_lookback = series.selectExpr("*", f"{months} AS month")
    window = Window.partitionBy("month").orderBy("ride_date")
    trend = with_lookback.select(
        "*",
        *alias_columns(
            average_7d=F.avg("revenue").over(window.rowsBetween(-6, 0)),
            week_ago=F.lag("revenue", 7).over(window),
            month_to_date=F.expr("sum(if(ride_date >= month, revenue, 0))").over(
                window
            ),
        ),
    )
    return trend.filter("ride_date >= month").drop("month")


def top_airport_taxis(trips: DataFrame, places: int = 10) -> DataFrame:
    """Return the top taxis by airport revenue for each date, with their share of the daily total."""
    taxi_revenue = checkpoint(
        trips.filter("airport")
        .groupBy("ride_date", "taxi_id")
        .agg(*alias_columns(airport_trips="count(*)", revenue="sum(fare)"))
    )
    # Round so that floating-point summation order cannot break ties. Spark applies the limit on
    # both sides of the shuffle, so no single task receives all of a date's taxis.
    rank_window = Window.partitionBy("ride_date").orderBy(
        F.round("revenue", 6).desc(), "taxi_id"
    )
    top_taxis = taxi_revenue.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(f"place <= {places}")
    daily_totals = taxi_revenue.groupBy("ride_date").agg(
        *alias_columns(day_revenue="sum(revenue)")
    )
    return top_taxis.join(daily_totals, "ride_date").selectExpr(
        "ride_date",
        "place",
        "taxi_id",
        "airport_trips",
        "revenue",
        "try_divide(revenue, day_revenue) AS day_share",
    )


def airport_hourly_profile(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate airport trips by weekday, hour and direction (from, to, both or through)."""
    from_airport = at_airport(point("from"), rules)
    to_airport = at_airport(point("to"), rules)
    direction = (
        F.when(from_airport & to_airport, "both")
        .when(from_airport, "from")
        .when(to_airport, "to")
    )
    group_cols = alias_columns(
        iso_weekday=iso_weekday(F.col("ride_date")),
        local_hour=local_hour(F.col("start_ms"), rules.time_zone),
        direction=direction.otherwise("through"),
    )
    metrics = alias_columns(
        trips="count(*)",
        revenue="sum(fare)",
        mean_minutes="avg((end_ms - start_ms) / 60000)",
    )
    return trips.filter("airport").groupBy(*group_cols).agg(*metrics)


def trip_length_distribution(trips: DataFrame, last_bin: int = 50) -> DataFrame:
    """Aggregate trips and revenue into 1 km length bins, for airport and non-airport trips."""
    km_bin = F.expr(f"int(least(floor(distance_km), {last_bin})) AS km_bin")
    bins = trips.groupBy("airport", km_bin).agg(
        *alias_columns(trips="count(*)", revenue="sum(fare)")
    )
    window = Window.partitionBy("airport")
    total_trips = F.sum("trips").over(window)
    return bins.select(
        "*",
        *alias_columns(
            trip_share=F.col("trips") / total_trips,
            cumulative_share=F.sum("trips").over(window.orderBy("km_bin"))
            / total_trips,
        ),
    )


def geofence_daily_revenue(
    trips: DataFrame, fences: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily trip counts, pickups and revenue for trips with a stop inside each geofence."""
    stops = trips.select(
        "ride_id", "ride_date", "fare", F.posexplode("stops").alias("index", "stop")
    )
    fence_trips = (
        match_fences(stops, F.col("stop"), fences, rules)
        .groupBy("ride_id", "fence_id", "ride_date")
        .agg(*alias_columns(fare="first(fare)", pickup="min(index) = 0"))
    )
    daily = fence_trips.groupBy("fence_id", "ride_date").agg(
        *alias_columns(
            trips="count(*)", pickups="count_if(pickup)", revenue="sum(fare)"
        )
    )
    return daily.join(fences.select("fence_id", "fence_name"), "fence_id").select(
        "fence_id", "ride_date", "fence_name", "trips", "pickups", "revenue"
    )


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Return trip counts, revenue and exact median travel time per origin-destination cell pair."""
    route_cols = ["from_y", "from_x", "to_y", "to_x"]
    cells = [*cell(point("from"), "from"), *cell(point("to"), "to")]
    seconds = F.expr("(end_ms - start_ms) / 1000 AS seconds")
    trip_routes = checkpoint(trips.select(*cells, "airport", "fare", seconds))
    totals = trip_routes.groupBy(*route_cols).agg(
        *alias_columns(
            trips="count(*)", airport_trips="count_if(airport)", revenue="sum(fare)"
        )
    )
    medians = exact_medians(trip_routes, route_cols, "seconds").selectExpr(
        *route_cols, "median AS median_seconds"
    )
    return totals.join(medians, route_cols)
