"""Douglas-Peucker simplification of trip paths.

The algorithm recurses to arbitrary depth, so it cannot be written as column expressions. It needs
no shuffle: each task processes all paths in an Arrow batch together, one recursion level at a time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabtrail.functions.geo import FLAT_KM_PER_LAT, FLAT_KM_PER_LON
from cabtrail.plans.workers import shipped


def _point_to_segment_km(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return distances from points to line segments, with coordinates given as complex numbers."""
    direction, offset = end - start, points - start
    length_sq = (direction * direction.conj()).real
    fraction = np.clip(
        (offset * direction.conj()).real / np.where(length_sq > 0, length_sq, 1), 0, 1
    )
    return np.abs(offset - fraction * direction)


def _douglas_peucker(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit_km: float
) -> np.ndarray:
    """Return the indices of the points to keep from a batch of concatenated paths.

    ``starts`` and ``ends`` hold the inclusive index bounds of each path in ``points``.
    """
    keep_mask = np.zeros(len(points), dtype=bool)
    while len(starts):
        keep_mask[starts] = keep_mask[ends] = True
        has_interior = ends - starts > 1
        starts = starts[has_interior]
        ends = ends[has_interior]

        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        span_idx = np.repeat(np.arange(len(sizes)), sizes)
        interior_idx = np.arange(len(span_idx)) + (starts + 1 - offsets)[span_idx]
        # Round so that floating-point noise does not affect ties, which go to the earliest point.
        km = _point_to_segment_km(
            points[interior_idx], points[starts[span_idx]], points[ends[span_idx]]
        ).round(9)
        max_km = np.maximum.reduceat(km, offsets)
        split_idx = np.minimum.reduceat(
            np.where(km == max_km[span_idx], interior_idx, len(points)), offsets
        )

        needs_split = max_km > limit_km
        starts = np.concatenate([starts[needs_split], split_idx[needs_split]])
        ends = np.concatenate([split_idx[needs_split], ends[needs_split]])
    return np.flatnonzero(keep_mask)


@shipped
def _simplify(
    batches: Iterator[pa.RecordBatch], limit_km: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lat, lon = (batch[name].flatten().to_numpy() for name in ("lat", "lon"))
        sizes = batch["lat"].value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        projected_points = lon * FLAT_KM_PER_LON + 1j * (lat * FLAT_KM_PER_LAT)
        keep_idx = _douglas_peucker(
            projected_points, starts, starts + sizes - 1, limit_km
        )
        trip_idx = np.searchsorted(starts, keep_idx, side="right") - 1
        yield pa.record_batch(
            {
                "ride_id": batch["ride_id"].take(trip_idx),
                "stop_no": (keep_idx - starts[trip_idx] + 1).astype(np.int32),
                "lat": lat[keep_idx],
                "lon": lon[keep_idx],
            }
        )


def simplify_routes(trips: DataFrame, tolerance_km: float = 0.05) -> DataFrame:
    """Simplify each clean trip's path within the tolerance and return one row per retained stop."""
    return trips.select("ride_id", "stops.lat", "stops.lon").mapInArrow(
        partial(_simplify, limit_km=tolerance_km),
        "ride_id bigint, stop_no int, lat double, lon double",
    )
