"""Find the trips that could have shared a taxi.

Trips are joined on a grid over start time, origin and destination. Matches are counted within each
partition, so pairs are never materialized or shuffled. Many trips between the same two locations
form a *bundle*, which is joined as a single bounding box. If the whole box is within range of a
trip, the trip's partners in it are derived from running counts over time. Only boxes that are
partly in range need a row-by-row comparison.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.clock import MINUTE_MS
from cabtrail.functions.geo import point
from cabtrail.operators.nearby import (
    bounding_box,
    closer_than,
    ground_axes,
    to_cartesian,
    reaches_box,
    spans_box,
)
from cabtrail.plans.frames import alias_columns, prefix_columns
from cabtrail.plans.joins import (
    BLOCK,
    USE_COUNT,
    Axis,
    Candidates,
    join_counted,
    with_blocks,
)
from cabtrail.plans.ordered import OrderedGroups, last_before, sum_before
from cabtrail.plans.scratch import stage, stage_with_metrics
from cabtrail.rules import DEFAULT_RULES, Rules

_ENDPOINTS = ("from", "to")
_POSITION_COLUMNS = [
    f"{endpoint}_{axis}" for endpoint in _ENDPOINTS for axis in ("north", "east")
]
# Candidate bundle cell widths, as fractions of reach_km. The last covers a single location.
_BUNDLE_WIDTHS = (1 / 2, 1 / 4, 1 / 8, 1 / 16, 1e-9)


@dataclass(frozen=True)
class _PartnerSearch:
    """Computes partial results per ride: a ``trips`` count, a ``partner_id`` and its ``gap_ms``."""

    reach_km: float
    max_gap_ms: int
    part_rows: int

    def _on_grid(
        self, rides: DataFrame, others: DataFrame, cell_size_km: float = 0
    ) -> DataFrame:
        """Join rides to nearby rows, which may be the lower corners of ``cell_size_km`` cells."""
        cell_size_ms = self._slot_ms if cell_size_km else 0
        departure_axes, arrival_axes = (
            [
                axis._replace(below=axis.below + cell_size_km)
                for axis in ground_axes(endpoint, self.reach_km)
            ]
            for endpoint in _ENDPOINTS
        )
        departure_axes.append(
            Axis("start_ms", self.max_gap_ms + cell_size_ms, self.max_gap_ms)
        )
        axes = departure_axes + arrival_axes
        others_with_blocks = prefix_columns(
            with_blocks(others, axes, search=arrival_axes), "other"
        )
        candidates = Candidates(others_with_blocks, ["other_ride_id"], self.part_rows)
        return candidates.meet_all(with_blocks(rides, axes, search=departure_axes))

    @property
    def _slot_ms(self) -> int:
        return 2 * self.max_gap_ms

    def _compared(self, pairs: DataFrame) -> DataFrame:
        return (
            pairs.withColumn("gap_ms", F.expr("abs(start_ms - other_start_ms)"))
            .filter(f"gap_ms <= {self.max_gap_ms} AND taxi_id != other_taxi_id")
            .filter(closer_than("from", "other_from", self.reach_km))
            .filter(closer_than("to", "other_to", self.reach_km))
            .selectExpr(
                "ride_id", "1L AS trips", "other_ride_id AS partner_id", "gap_ms"
            )
        )

    def one_by_one(self, rides: DataFrame, others: DataFrame) -> DataFrame:
        return self._compared(self._on_grid(rides, others))

    def bundles(self, rides: DataFrame, min_rows: int) -> DataFrame | None:
        """Assign each ride in a dense cell to a ``bundle``: its finest cell with enough rides.

        The threshold is the square root of the dense cell's row count, and at least ``min_rows``.
        This balances the number of boxes against their size. Return None if no cell is dense.
        """

        def hash_cell(width: float) -> Column:
            indices = (
                F.floor(F.col(name) / (width * self.reach_km))
                for name in _POSITION_COLUMNS
            )
            return F.xxhash64(
                F.lit(width), F.floor(F.col("start_ms") / self._slot_ms), *indices
            )

        cells = F.array(*map(hash_cell, _BUNDLE_WIDTHS))
        ride_cells = rides.select(
            "ride_id", *alias_columns(cells=cells, crowd=cells[0])
        )
        dense_cells = (
            ride_cells.groupBy("crowd")
            .agg(F.count("*").alias(USE_COUNT))
            .filter(F.col(USE_COUNT) >= min_rows)
        )
        dense_cells, metrics = stage_with_metrics(dense_cells, crowds="count(*)")
        if not metrics["crowds"]:
            return None
        dense_cells = dense_cells.withColumn(
            "enough", F.greatest(F.sqrt(USE_COUNT), F.lit(min_rows))
        )
        candidate_bundles = stage(
            join_counted(ride_cells, dense_cells, ["crowd"], ["ride_id"]).select(
                "ride_id", "enough", F.posexplode("cells").alias("fineness", "bundle")
            )
        )
        bundle_sizes = candidate_bundles.groupBy("bundle", "enough").agg(
            F.count("*").alias(USE_COUNT)
        )
        eligible_bundles = bundle_sizes.filter(
            F.col(USE_COUNT) >= F.col("enough")
        ).drop("enough")
        bundles_by_ride = join_counted(
            candidate_bundles, eligible_bundles, ["bundle"], ["ride_id"]
        ).groupBy("ride_id")
        return bundles_by_ride.agg(*alias_columns(bundle="max_by(bundle, fineness)"))

    def by_bundle(self, rides: DataFrame, members: DataFrame) -> DataFrame:
        lower_bounds = [
            F.min(name).alias(name)
            for name in ("ride_id", "start_ms", *_POSITION_COLUMNS)
        ]
        boxes = members.groupBy("bundle").agg(
            *lower_bounds,
            *alias_columns(last_ms="max(start_ms)"),
            *bounding_box("from"),
            *bounding_box("to"),
        )
        overlaps_box, covers_box = (
            predicate("from", "other_from", self.reach_km)
            & predicate("to", "other_to", self.reach_km)
            for predicate in (reaches_box, spans_box)
        )
        gap_ms = F.expr("greatest(other_start_ms - start_ms, start_ms - other_last_ms)")
        box_matches = stage(
            self._on_grid(rides, stage(boxes), _BUNDLE_WIDTHS[0] * self.reach_km)
            .filter(overlaps_box & (gap_ms <= self.max_gap_ms))
            .select(
                *rides.columns,
                *alias_columns(bundle="other_bundle", is_whole=covers_box),
            )
        )
        others = prefix_columns(members.withColumnRenamed("bundle", BLOCK), "other")
        partial_overlaps = box_matches.filter("NOT is_whole").withColumnRenamed(
            "bundle", BLOCK
        )
        pairs = Candidates(others, ["other_ride_id"], self.part_rows).meet_all(
            partial_overlaps
        )
        return self._compared(pairs).union(
            self._swept(box_matches.filter("is_whole"), members)
        )

    def _swept(self, rides: DataFrame, members: DataFrame) -> DataFrame:
        """Compute partial results for bundles fully in range, using a sweep line over time.

        Each ride emits probe rows that are sorted together with the members. Probes with a nonzero
        ``sign`` count the members up to each end of the ride's time window, once for all taxis and
        once for its ``own`` taxi. The others find the nearest member in each direction (``way``).
        """
        upper_offset = self.max_gap_ms
        lower_offset = -self.max_gap_ms - 1
        probe_specs = [(1, False, upper_offset, 1), (1, False, lower_offset, -1)]
        probe_specs += [(1, True, upper_offset, -1), (1, True, lower_offset, 1)]
        probe_specs += [(1, False, 0, 0), (-1, False, 0, 0)]
        member_specs = [(1, False, 0, 0), (1, True, 0, 0), (-1, False, 0, 0)]

        def build_events(
            df: DataFrame, specs: list[tuple], is_probe: bool
        ) -> DataFrame:
            stack_args = ", ".join(str(value) for spec in specs for value in spec)
            stacked = df.selectExpr(
                "*", f"stack({len(specs)}, {stack_args}) AS (way, own, shift, sign)"
            )
            sweep_keys = alias_columns(
                within="if(own, taxi_id, NULL)",
                at_ms="way * start_ms + shift",
                is_probe=F.lit(is_probe),
                lowest_last="~ride_id",
            )
            return stacked.select(
                "bundle", "way", "sign", "ride_id", "taxi_id", *sweep_keys
            )

        ordered = OrderedGroups.of(
            build_events(members, member_specs, False).union(
                build_events(rides, probe_specs, True)
            ),
            ["bundle", "way", "within"],
            ["at_ms", "is_probe", "lowest_last"],
        )
        scanned = ordered.scan(
            seen=sum_before("int(NOT is_probe)"),
            last=last_before("if(is_probe, NULL, struct(at_ms, ride_id, taxi_id))"),
        )
        # If the last member belongs to the ride's own taxi, use the member before that taxi's run.
        scanned = ordered.derive(scanned).scan(
            before_run=last_before(
                "if(NOT is_probe AND last.taxi_id != taxi_id, last, NULL)"
            )
        )
        nearest = "if(last.taxi_id = taxi_id, before_run, last)"
        within_max_gap = f"sign = 0 AND at_ms - {nearest}.at_ms <= {self.max_gap_ms}"
        return scanned.filter("is_probe").selectExpr(
            "ride_id",
            "sign * seen AS trips",
            f"if({within_max_gap}, {nearest}.ride_id, NULL) AS partner_id",
            f"if({within_max_gap}, at_ms - {nearest}.at_ms, NULL) AS gap_ms",
        )


def shareable_trips(
    trips: DataFrame,
    reach_km: float = 0.5,
    max_gap_ms: int = 10 * MINUTE_MS,
    part_rows: int = 512,
    bundle_rows: int = 64,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find clean trips that are close to another taxi's trip in origin, destination and start time.

    Each row has the exact number of such ``partners`` and the one that started closest in time.
    ``bundle_rows`` is the minimum trip count for a bundle. It affects performance, not the result.
    """
    search = _PartnerSearch(reach_km, max_gap_ms, part_rows)
    endpoint_columns = [
        *to_cartesian(point("from"), "from", rules),
        *to_cartesian(point("to"), "to", rules),
    ]
    rides = stage(trips.select("ride_id", "taxi_id", "start_ms", *endpoint_columns))
    bundles = search.bundles(rides, bundle_rows)
    if bundles is None:
        partial_results = [search.one_by_one(rides, rides)]
    else:
        rides_with_bundle = stage(rides.join(bundles, "ride_id", "left"))
        partial_results = [
            search.one_by_one(rides, rides_with_bundle.filter("bundle IS NULL")),
            search.by_bundle(rides, rides_with_bundle.filter("bundle IS NOT NULL")),
        ]
    # Ranking by one number instead of a struct keeps this a hash aggregate and avoids a sort.
    rank_key = f"CAST(gap_ms AS decimal(12)) * {2**64} + partner_id"
    aggregations = alias_columns(
        partners="sum(trips)",
        best_ride_id=f"min_by(partner_id, {rank_key})",
        start_gap_ms="min(gap_ms)",
    )
    return (
        reduce(DataFrame.union, partial_results)
        .groupBy("ride_id")
        .agg(*aggregations)
        .filter("partners > 0")
    )
