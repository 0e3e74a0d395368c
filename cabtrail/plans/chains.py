"""Find the heads of linked chains by pointer jumping, in O(log n) iterations for length n."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.plans.scratch import stage_with_metrics

_HOPS_PER_PASS = 3


def find_chain_heads(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``head`` of its chain and its ``depth`` (0 for a head).

    ``nodes`` has the columns ``node`` and ``previous``, which is null for a head. Chains must not
    contain branches or cycles. Each iteration follows the pointers computed by the previous one,
    multiplying the distance covered. Unresolved nodes all point to distinct nodes, so no join has
    a hot key.
    """
    state = nodes.selectExpr(
        "node",
        "coalesce(previous, node) AS head",
        "CAST(previous IS NOT NULL AS bigint) AS depth",
        "previous IS NULL AS arrived",
    )
    while True:
        state, metrics = stage_with_metrics(state, open=F.count_if(~F.col("arrived")))
        if not metrics["open"]:
            return state.drop("arrived")
        ancestors = state.toDF("at", "its_head", "its_depth", "it_arrived")
        unresolved = state.filter("NOT arrived")
        for _ in range(_HOPS_PER_PASS):
            unresolved = unresolved.join(
                ancestors, F.expr("if(arrived, node, head) = at")
            ).selectExpr(
                "node",
                "if(arrived, head, its_head) AS head",
                "if(arrived, depth, depth + its_depth) AS depth",
                "arrived OR it_arrived AS arrived",
            )
        state = state.filter("arrived").union(unresolved)
