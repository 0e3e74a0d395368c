"""Trip text format: one line per trip, written by the trip job and read by the revenue job::

    117<TAB>4,1634598243000,1634598304000,2,37.79888,-122.41817,37.79758,-122.418

The taxi id and a tab are followed by the trip id, start and end in epoch milliseconds, the
stop count, and each stop's latitude and longitude.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.fields import (
    parse_coordinates,
    read_int,
    read_long,
    strip_trailing_commas,
)
from cabtrail.functions.paths import stop
from cabtrail.plans.frames import prevent_filter_pushdown
from cabtrail.sources.lines import read_lines

HEADER = ["trip_id", "start_ms", "end_ms", "num_stops"]


def split_body(line: Column) -> Column:
    """Return the fields after the first tab, up to any second tab, or null if there is no tab.

    Trailing empty fields are ignored.
    """
    return F.split(strip_trailing_commas(F.get(F.split(line, "\t", 3), 1)), ",")


def _declared_stops() -> Column:
    return read_int(F.get("fields", HEADER.index("num_stops")))


def has_all_fields() -> Column:
    """Check whether ``fields`` contains the header and at least the declared number of stops."""
    num_stops = F.greatest(_declared_stops(), F.lit(0)).cast("bigint")
    return F.size("fields") >= num_stops * 2 + len(HEADER)


def parse_trips(
    lines: DataFrame, read_id: Callable[[Column], Column] = read_int
) -> DataFrame:
    """Replace ``line`` with typed trip columns and a ``stops`` array, skipping malformed lines.

    The declared stop count determines how many stops are parsed. Unparseable numbers default to 0.
    Taxi and trip ids are parsed with ``read_id``, as 32-bit integers by default.
    """
    split_lines = lines.withColumns(
        {
            "taxi_id": read_id(F.substring_index("line", "\t", 1)).cast("bigint"),
            "fields": split_body(F.col("line")),
        }
    )
    valid_lines = prevent_filter_pushdown(split_lines.drop("line")).filter(
        has_all_fields()
    )
    num_stops = _declared_stops()
    raw_coords = F.slice("fields", len(HEADER) + 1, F.greatest(num_stops, F.lit(0)) * 2)
    valid_lines = valid_lines.withColumn("numbers", parse_coordinates(raw_coords))
    offsets = F.when(
        num_stops > 0, F.sequence(F.lit(0), num_stops * 2 - 2, F.lit(2))
    ).otherwise(F.array())
    coords = F.col("numbers")
    trips = valid_lines.withColumns(
        {
            "trip_id": read_id(F.get("fields", 0)),
            "start_ms": read_long(F.get("fields", 1)),
            "end_ms": read_long(F.get("fields", 2)),
            "num_stops": num_stops,
            "stops": F.transform(offsets, lambda i: stop(coords[i], coords[i + 1])),
        }
    )
    return prevent_filter_pushdown(trips.drop("fields", "numbers"))


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trip text files, skipping malformed lines."""
    return parse_trips(read_lines(spark, path))


def write_trips(trips: DataFrame, path: str) -> None:
    """Write trips as text in their current order. Nulls are unsupported. Fails if ``path`` exists."""
    coordinates = F.transform("stops", lambda s: F.concat_ws(",", s.lat, s.lon))
    body = F.concat_ws(
        ",", "trip_id", "start_ms", "end_ms", F.size("stops"), coordinates
    )
    trips.select(F.concat_ws("\t", "taxi_id", body)).write.text(path)
