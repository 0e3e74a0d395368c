"""Named row validation checks, used both to filter a table and to report rejection reasons."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Checks = Mapping[str, Column]
"""Maps each rejection reason to the condition that a valid row meets, in order of precedence."""


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a plain AND, so Spark can push each predicate down to the scan."""
    return reduce(operator.and_, conditions)


def first_failed_check(checks: Checks) -> Column:
    """Return the name of the first check that is false or null, or null for a valid row."""
    return F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        )
    )
