"""Exact ranks of values within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.sinks import write_table


def value_ranks(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each distinct ``value`` of a group: ``n`` (how often it occurs), ``below`` (how many
    values of the group are smaller) and ``total``.  NULL values are ignored.

    Values are counted first, so ties are one row.  The counts are dealt into slices by value;
    running totals are taken within each slice, and only one number a slice is added up in
    sequence, so no task holds a whole group.
    """
    counts = long.where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count("*").alias("n"))
    sliced = write_table(counts.repartitionByRange(*keys, "value").withColumn(
        "slice", F.spark_partition_id()), fresh_path(long.sparkSession, "value_counts"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "slice").agg(F.sum("n").alias("held")).select(
        *keys, "slice", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        F.sum("held").over(group).alias("total"))
    smaller = Window.partitionBy(*keys, "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumn("within", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    return within.join(slices, [*keys, "slice"]).select(
        *keys, "value", "n", (F.col("before") + F.col("within")).alias("below"), "total")


def medians(ranks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The median of each group of :func:`value_ranks`, halfway between the two middle values of an
    even number, with ``total``."""
    def at(rank: str):
        return F.max(F.expr(f"CASE WHEN below <= {rank} AND {rank} < below + n THEN value END"))

    low, high = at("(total - 1) DIV 2"), at("total DIV 2")
    return ranks.groupBy(*keys, "total").agg((low + (high - low) / 2).alias("median"))
