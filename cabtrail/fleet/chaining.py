"""Chain consecutive trips into sequences that one taxi could serve with little empty driving."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.clock import MINUTE_MS
from cabtrail.functions.geo import point
from cabtrail.operators.nearby import (
    bounding_box,
    closer_than,
    ground_axes,
    to_cartesian,
    reaches_box,
)
from cabtrail.plans.chains import find_chain_heads
from cabtrail.plans.frames import alias_columns, prefix_columns
from cabtrail.plans.joins import (
    BLOCK,
    USE_COUNT,
    Axis,
    Candidates,
    join_counted,
    with_blocks,
)
from cabtrail.plans.ordered import SLICE, OrderedGroups, sum_before
from cabtrail.plans.scratch import stage, stage_with_metrics
from cabtrail.rules import DEFAULT_RULES, Rules

# Factor by which the searched portion of a dense block grows in each iteration.
_SEARCH_GROWTH_FACTOR = 4
_POSITION_COLUMNS = ["at_north", "at_east", "at_up"]
_EVENT_COLUMNS = ["at_ms", *_POSITION_COLUMNS]


class _TripMatcher:
    """Matches arrivals to departures. Both have a ``ride_id``, a timestamp and a 3D position."""

    def __init__(self, reach_km: float, max_wait_ms: int, part_rows: int):
        self._reach_km = reach_km
        self._max_wait_ms = max_wait_ms
        self._part_rows = part_rows
        self._axes = [Axis("at_ms", 0, max_wait_ms), *ground_axes("at", reach_km)]
        within_max_wait = F.expr(f"next_at_ms - at_ms BETWEEN 0 AND {max_wait_ms}")
        self._can_follow = within_max_wait & closer_than("at", "next_at", reach_km)

    def _seeking(self, arrivals: DataFrame) -> DataFrame:
        return with_blocks(arrivals, self._axes, search=self._axes)

    def _offered(self, df: DataFrame, *id_columns: str) -> Candidates:
        prefixed_ids = [f"next_{name}" for name in id_columns]
        return Candidates(prefix_columns(df, "next"), prefixed_ids, self._part_rows)

    def _by_rank(self, arrivals: DataFrame, departures: DataFrame) -> DataFrame:
        """Link the n-th arrival in a small cell and time slot to the next slot's n-th departure.

        Any such pair is a valid match, so dense cells are matched by sorting, without a search.
        """

        def rank_within_cell(events: DataFrame, slot_offset: int) -> DataFrame:
            slot = F.floor(F.col("at_ms") / (self._max_wait_ms / 2)) + slot_offset
            cell = F.xxhash64(
                slot,
                *(
                    F.floor(F.col(name) / (self._reach_km / 2))
                    for name in _POSITION_COLUMNS
                ),
            )
            cells = OrderedGroups.of(
                events.withColumn("_cell", cell), ["_cell"], ["ride_id"]
            )
            return cells.scan(_rank=sum_before("1")).drop(SLICE)

        ranked_departures = prefix_columns(rank_within_cell(departures, 0), "next")
        pairs = rank_within_cell(arrivals, 1).join(
            ranked_departures, ["_cell", "_rank"]
        )
        return stage(pairs.filter(self._can_follow).select("ride_id", "next_ride_id"))

    def _with_prospects(self, arrivals: DataFrame, departures: DataFrame) -> DataFrame:
        """Return the arrivals with at least one valid match among the available departures.

        Duplicate events are checked once. The ``n`` departures in a block are bucketed into about
        ``n ** 0.6`` bounding boxes, and each arrival scans only the boxes in range. This prunes
        nearly every box for an arrival with no match.
        """
        events = stage(departures.select(BLOCK, *_EVENT_COLUMNS).distinct())
        block_sizes = events.groupBy(BLOCK).agg(F.count("*").alias(USE_COUNT))
        bin_counts = block_sizes.withColumn("cuts", F.ceil(F.pow(USE_COUNT, 0.2)))
        with_bin_counts = join_counted(events, bin_counts, [BLOCK], _EVENT_COLUMNS)
        bin_indices = (
            F.floor(F.col(name) * F.col("cuts") / (low + high))
            for name, low, high in self._axes
        )
        bucketed = stage(
            with_bin_counts.select(
                BLOCK, *_EVENT_COLUMNS, F.xxhash64(BLOCK, *bin_indices).alias("box")
            )
        )
        time_bounds = alias_columns(first_ms="min(at_ms)", last_ms="max(at_ms)")
        boxes = stage(
            bucketed.groupBy(BLOCK, "box").agg(*time_bounds, *bounding_box("at"))
        )

        arrival_counts = arrivals.groupBy(*_EVENT_COLUMNS).agg(
            F.count("*").alias(USE_COUNT)
        )
        box_matches = (
            self._offered(boxes, "box")
            .meet_all(self._seeking(arrival_counts))
            .filter(
                f"at_ms BETWEEN next_first_ms - {self._max_wait_ms} AND next_last_ms"
            )
            .filter(reaches_box("at", "next_at", self._reach_km))
            .select(*arrival_counts.columns, F.col("next_box").alias(BLOCK))
        )
        candidates = self._offered(
            bucketed.select(F.col("box").alias(BLOCK), *_EVENT_COLUMNS), *_EVENT_COLUMNS
        )
        matchable = (
            candidates.meet_all(box_matches)
            .filter(self._can_follow)
            .select(*arrival_counts.columns)
        )
        return join_counted(arrivals, matchable.distinct(), _EVENT_COLUMNS, ["ride_id"])

    def maximal_links(self, arrivals: DataFrame, departures: DataFrame) -> DataFrame:
        """Return a maximal one-to-one matching from ``ride_id`` to ``next_ride_id``.

        Dense cells are matched by rank first. Then, in each iteration, every unmatched arrival
        proposes to one valid, available departure chosen by hash, and each departure accepts one
        proposal. In a dense block, an arrival searches only a sample. If many arrivals find no
        match in their sample, those with no possible match are dropped before the next iteration.
        """
        links, available = [], with_blocks(departures, self._axes)
        candidates = self._offered(available, "ride_id")

        def claim_departures(new_links: DataFrame) -> DataFrame:
            links.append(new_links)
            return available.join(
                new_links.selectExpr("next_ride_id AS ride_id"), "ride_id", "left_anti"
            )

        if candidates.most_parts > 1:
            available = stage(claim_departures(self._by_rank(arrivals, departures)))
            arrivals = stage(arrivals.join(links[0], "ride_id", "left_anti"))
            candidates = self._offered(available, "ride_id")
        for iteration in count():
            num_parts = min(_SEARCH_GROWTH_FACTOR**iteration, candidates.most_parts)
            first_part = F.xxhash64("ride_id", F.lit(iteration))
            pairs = candidates.meet_some(self._seeking(arrivals), num_parts, first_part)
            chosen_departure = (
                f"min_by(next_ride_id, xxhash64(ride_id, next_ride_id, {iteration}))"
            )
            proposals = pairs.filter(self._can_follow).groupBy(
                "ride_id", *_EVENT_COLUMNS
            )
            proposals = stage(
                proposals.agg(*alias_columns(next_ride_id=chosen_departure))
            )
            accepted, match_metrics = stage_with_metrics(
                proposals.groupBy("next_ride_id").agg(
                    *alias_columns(ride_id="min(ride_id)", bidders="count(*)")
                ),
                losers="sum(bidders - 1)",
            )
            available = claim_departures(accepted.select("ride_id", "next_ride_id"))
            rejected = proposals.drop("next_ride_id").join(
                accepted, "ride_id", "left_anti"
            )
            if num_parts < candidates.most_parts:
                available = stage(available)
                without_proposal, retry_metrics = stage_with_metrics(
                    arrivals.join(proposals, "ride_id", "left_anti"),
                    arrivals="count(*)",
                )
                if retry_metrics["arrivals"] > self._part_rows:
                    without_proposal = stage(
                        self._with_prospects(without_proposal, available)
                    )
                arrivals = rejected.unionByName(without_proposal)
            elif match_metrics["losers"]:
                search_blocks = self._seeking(rejected).select(BLOCK).distinct()
                arrivals, available = rejected, stage(
                    available.join(search_blocks, BLOCK, "left_semi")
                )
            else:
                return reduce(DataFrame.union, links)
            candidates = self._offered(available, "ride_id")


def chain_trips(
    trips: DataFrame,
    reach_km: float = 0.5,
    max_wait_ms: int = 10 * MINUTE_MS,
    part_rows: int = 128,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each clean trip with its successor, its chain's first trip and its chain position.

    A trip can follow another if it starts within ``max_wait_ms`` after the drop-off and within
    ``reach_km`` of it, regardless of which taxi drove it. The matching is deterministic.
    """
    rides = stage(
        trips.select(
            "ride_id", "start_ms", "end_ms", "from_lat", "from_lon", "to_lat", "to_lon"
        )
    )

    def select_events(time_column: str, endpoint: str) -> DataFrame:
        return rides.select(
            "ride_id",
            *alias_columns(at_ms=time_column),
            *to_cartesian(point(endpoint), "at", rules),
        )

    matcher = _TripMatcher(reach_km, max_wait_ms, part_rows)
    links = matcher.maximal_links(
        select_events("end_ms", "to"), select_events("start_ms", "from")
    )
    predecessors = links.selectExpr("next_ride_id AS node", "ride_id AS previous")
    nodes = rides.selectExpr("ride_id AS node").join(predecessors, "node", "left")
    chain_positions = find_chain_heads(nodes).selectExpr(
        "node AS ride_id", "head AS chain_id", "int(depth + 1) AS chain_place"
    )
    trip_times = rides.select("ride_id", "start_ms", "end_ms")
    return trip_times.join(links, "ride_id", "left").join(chain_positions, "ride_id")
