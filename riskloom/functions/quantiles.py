"""Exact and approximate quantiles per group, for groups of any size.

Exact values come from two passes with map-side aggregation:

1. a mergeable sketch gives each group's size and, for every quantile, two values that
   bracket it closely;
2. values inside a bracket are counted per distinct value, and those between two brackets only
   as one number with the outermost values kept.  Running totals of these few counts then tell
   which value stands at a rank.  Every row is read once, however many quantiles are asked for.

Tied values are one row after the first aggregation, so they never meet in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch's rank error is at most (number of values) / accuracy.
DEFAULT_ACCURACY = 10000
BRACKET_ACCURACY = 100_000
# Steps of the grid of percentages from which approximate quantiles are picked.
GRID = 256


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Mapping[str, float], *,
                    lower: bool = False, accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` (NULL values ignored).

    Interpolated at position ``q * (k - 1)`` of the ``k`` sorted values, or with
    ``lower=True`` the value at rank ``ceil(q * k) - 1``, below which at most a share ``q``
    of the values lies.  Groups without values are absent from the result.
    """
    from ..operators.statements import small_side

    long = long.select(*keys, "value").where(F.col("value").isNotNull())
    margin = 4.0 / accuracy
    edges = [edge for q in probs.values() for edge in (max(0.0, q - margin), min(1.0, q + margin))]
    sketch = long.groupBy(*keys).agg(F.count("value").alias("k"),
                                     F.percentile_approx("value", edges, accuracy).alias("b"))

    value, edge = F.col("value"), F.col("b")
    brackets = [(edge[2 * i], edge[2 * i + 1]) for i in range(len(probs))]
    inside = reduce(or_, [value.between(low, high) for low, high in brackets])
    # The sketch comes first: a join gives the columns of its second table new names inside, and an
    # unpivoted table under new names is not found in the cache.
    counts = small_side(sketch).join(long, list(keys)).groupBy(
        *keys, "k", F.when(inside, value).alias("inside"),
        sum((value > high).cast("int") for _, high in brackets).alias("gap")).agg(
        F.count("value").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
    upto = Window.partitionBy(*keys).orderBy("least").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("last", F.sum("n").over(upto) - 1).withColumn(
        "first", F.col("last") - F.col("n") + 1)

    def position(q: float):
        return F.greatest(F.lit(0.0), F.ceil(F.lit(q) * F.col("k")) - 1.0) if lower \
            else F.lit(q) * (F.col("k") - 1)

    def standing_at(rank):
        # Outside the brackets only the value next to one can be asked for.
        return F.max(F.when(rank.between(F.col("first"), F.col("last")) & F.col("inside").isNotNull(), F.col("inside"))
                      .when(rank == F.col("last"), F.col("most")).when(rank == F.col("first"), F.col("least")))

    def at(q: float):
        pos = position(q)
        low, high = standing_at(F.floor(pos)), standing_at(F.ceil(pos))
        return low + (high - low) * (F.max(pos) - F.floor(F.max(pos)))

    return ranked.groupBy(*keys).agg(*[at(float(q)).alias(name) for name, q in probs.items()])


def approx_quantiles(long: DataFrame, keys: Sequence[str], probs: Mapping[str, float], *,
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Actual values whose 0-based rank is close to ``q * (k - 1)``, in one pass.

    The sketch is asked for an even grid of percentages, and the entry nearest to the middle
    of the wanted rank is taken.  A group of fewer values than the grid has steps gets the
    value at the nearest rank; in others the rank is off by less than 1 % of ``k``.
    """
    long = long.select(*keys, "value").where(F.col("value").isNotNull())
    grid = [i / GRID for i in range(GRID + 1)]
    sketch = long.groupBy(*keys).agg(F.count("value").alias("k"),
                                     F.percentile_approx("value", grid, accuracy).alias("b"))

    def nearest(q: float):
        rank = F.round(F.lit(q) * (F.col("k") - 1))
        return F.col("b")[F.round((rank + 0.5) / F.col("k") * GRID).cast("int")]

    return sketch.select(*keys, *[nearest(float(q)).alias(name) for name, q in probs.items()])
