"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id reachable from each linked id, as ``(id, label)``.

    ``links`` has the columns ``a`` and ``b`` and is read in every round, so it should
    be a stored table.  A round hands each id the smallest label among its neighbours
    and then follows that label one step further, which halves long chains.  It ends
    when a round changes nothing.  Labels are stored between rounds and never leave
    the executors.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = scratch.keep("labels-0", both.groupBy(F.col("a").alias("id")).agg(
        F.least("id", F.min("b")).alias("label")))
    turn = 0
    while True:
        turn += 1
        offers = both.join(labels, both.a == labels.id).select(F.col("b").alias("id"), "label")
        lower = scratch.keep(f"offers-{turn}", offers.union(labels).groupBy("id").agg(
            F.min("label").alias("label")))
        further = lower.select(F.col("id").alias("label"), F.col("label").alias("next"))
        before = labels.withColumnRenamed("label", "was")
        following = scratch.keep(f"labels-{turn}", lower.join(further, "label", "left").join(
            before, "id").select("id", F.coalesce("next", "label").alias("label"), "was"))
        changed = not following.where("label <> was").isEmpty()
        scratch.drop(f"labels-{turn - 1}", f"offers-{turn}")
        labels = following.select("id", "label")
        if not changed:
            return labels
