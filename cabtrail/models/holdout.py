"""Time-based holdout evaluation, which tests a model on the latest dates and trains on the rest."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.plans.scratch import stage_with_metrics
from cabtrail.sources.tables import write_table

log = logging.getLogger(__name__)


def split_by_date(
    df: DataFrame, holdout_fraction: float = 0.25
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and holdout sets.

    The holdout set covers the latest ``holdout_fraction`` of distinct dates, rounded up.
    """
    day = F.unix_date("ride_date")
    staged, metrics = stage_with_metrics(df, days=F.collect_set(day))
    days = sorted(metrics["days"])
    cutoff_day = days[-math.ceil(len(days) * holdout_fraction)] if days else 0
    return staged.filter(day < cutoff_day), staged.filter(day >= cutoff_day)


def median_absolute_error(prediction: Column | str, label_col: str) -> Column:
    """Return an aggregate for the approximate median absolute error (relative rank error 1e-4)."""
    prediction = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.percentile_approx(F.abs(prediction - F.col(label_col)), 0.5)


def report(metrics: DataFrame, path: str) -> None:
    """Write a one-row summary of holdout metrics to ``<path>/report`` and log it."""
    stored = write_table(metrics, f"{path}/report")
    log.info("held-out results of %s: %s", path, stored.first().asDict())
