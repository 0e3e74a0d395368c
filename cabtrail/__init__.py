"""Taxi GPS analytics on Spark: from raw position segments to trips, fares and daily revenue."""

from cabtrail.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
