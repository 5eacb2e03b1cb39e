"""Money and bin expressions.

Money stays DECIMAL so sums are exact and do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplytics.functions.dates import col_of

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def money_sum(c: str | Column) -> Column:
    """Sum of money, 0 when every value is null."""
    return F.coalesce(F.sum(col_of(c)), zero_money()).cast(MONEY_SUM)


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col_of(c), scale)


# The spending bins of the segment reports: right-closed edges and their labels.
DEFAULT_SPEND_EDGES = (0, 100, 500, 1000, math.inf)
DEFAULT_SPEND_LABELS = ("Low", "Medium", "High", "Very High")


def bucketize(c: str | Column, edges=DEFAULT_SPEND_EDGES, labels=DEFAULT_SPEND_LABELS) -> Column:
    """Label a value by right-closed bins ``(edges[i], edges[i+1]]``; null outside all bins."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    x = col_of(c)
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = F.lit(True) if low == -math.inf else x > F.lit(low)
        if high != math.inf:
            cond = cond & (x <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
