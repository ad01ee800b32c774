"""Top-N selection by integer score without a global sort.

The cutoff score is found by binary search, with one exact count per iteration. Ties at the cutoff
are broken by a second binary search on the id. Each iteration collects only three numbers to the
driver, regardless of the table size or the number of ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, when


def find_nth_smallest(df: DataFrame, value: Column, n: int) -> tuple[int, int]:
    """Return the ``n``-th smallest integer (1-based) and the count of strictly smaller values.

    Requires at least ``n`` values. Each iteration snaps the new bound to an existing value, so gaps
    between values add no iterations. The iteration count is at most the bit length of the range.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    num_smaller = 0
    while low < high:
        in_lower_half = value <= (low + high) // 2
        lower_count, lower_max, upper_min = df.agg(
            count_if(in_lower_half),
            F.max(when(in_lower_half, value)),
            F.min(when(~in_lower_half, value)),
        ).first()
        if lower_count >= n:
            high = lower_max
        else:
            low, num_smaller = upper_min, lower_count
    return low, num_smaller


def build_top_n_filter(
    df: DataFrame, score: Column, tie_breaker: Column, n: int
) -> Column:
    """Build a predicate for the top ``n`` rows by descending score, then ascending tie breaker.

    Neither column may be null, and ``df`` must have at least ``n`` rows. Rows that tie with the last
    selected row on both columns also match. ``df`` is scanned once per iteration, so it should be
    cached or materialized.
    """
    if n == 0:
        return lit(False)
    negated_cutoff, num_above_cutoff = find_nth_smallest(df, -score, n)
    at_cutoff = score == -negated_cutoff
    max_tie_breaker, _ = find_nth_smallest(
        df.filter(at_cutoff), tie_breaker, n - num_above_cutoff
    )
    return (score > -negated_cutoff) | (at_cutoff & (tie_breaker <= max_tie_breaker))
