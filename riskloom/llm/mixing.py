"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in hashed order, repeated a few times.  A document
leaves at its virtual finish time: the source's words up to and including it, divided by the
source's weight.  All queues merge by finish time, and the mix ends where its words reach the
budget.  A source that runs out of repeats stops early and the others share what it leaves,
so the sources end near their targets.

Running sums are kept in two levels, over slices of the hash range and within them, so a
source that holds most documents is spread like any other.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

WEIGHTS = (5.0, 2.0, 1.0)
REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   repeats: int = REPEATS) -> DataFrame:
    """Weight and target of each source, from ``(source, source_size)``.

    Sources take the weights in turn, in code point order with NULL last.  The targets share
    the sum of all sizes by weight.  None exceeds ``repeats`` times its source's size, and
    what a full source leaves goes to the others by weight.  The table of sources is small
    and is ranked in one task.
    """
    turns = ", ".join(f"{float(w)!r}D" for w in weights)
    weighted = sizes.selectExpr("*", f"{repeats}D * source_size AS most", f"""element_at(array({turns}),
        int((row_number() OVER (ORDER BY source IS NULL, source) - 1) % {len(weights)}) + 1) AS weight""")
    filling = weighted.selectExpr("*", "sum(source_size) OVER () AS budget", """coalesce(sum(most) OVER (
        ORDER BY most / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS full""",
        """sum(weight) OVER (ORDER BY most / weight, source
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS open""")
    level = filling.selectExpr("*", "max((budget - full) / open) OVER () AS level")
    return level.selectExpr("source", "source_size", "weight", "budget", "level",
                            "least(most, level * weight) AS target")


def with_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source", weights: tuple[float, ...] = WEIGHTS,
             repeats: int = REPEATS) -> DataFrame:
    """Add a struct ``mix`` of ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` counts the words between white space (0 for a NULL text) and ``copies`` says how
    often the mix holds the document, from 0 to ``repeats``.  The order within a source comes
    from a hash of id and text, so reruns agree; rows equal in both leave together.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    slices = isqrt(docs.count()) + 1
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    place = F.struct(F.pmod(key, F.lit(slices)).alias("slice"), key.alias("key"))
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint")
    queue = scratch.keep("queue", docs.select(
        F.col(source_column).alias("source"), size.alias("size"), place.alias("p")).select(
        "source", "size", "p.*"))
    sums = scratch.keep("sums", queue.groupBy("source", "slice").agg(F.sum("size").alias("held")))
    sources = scratch.keep("sources", source_targets(
        sums.groupBy("source").agg(F.sum("held").alias("source_size")), weights, repeats))
    before = scratch.keep("before", sums.selectExpr("source AS s", "slice AS sl", """sum(held) OVER (
        PARTITION BY source ORDER BY slice) - held AS before""").join(
        sources, F.col("s").eqNullSafe(F.col("source"))).drop("source"))
    waiting = queue.selectExpr("*", """sum(size) OVER (PARTITION BY source, slice ORDER BY key
        RANGE UNBOUNDED PRECEDING) AS within""").join(
        before, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("sl")))
    timed = scratch.keep("timed", waiting.select(
        "source", "slice", "key", "size", "budget", F.posexplode(F.expr(
            f"transform(sequence(0, {repeats - 1}), turn -> "
            "(turn * source_size + before + within) / weight)")).alias("turn", "finish"),
        "level").selectExpr("* EXCEPT (level)", f"""int(least({2 * slices},
            coalesce(try_divide(finish, level), 0) * {slices})) AS slot"""))
    # Merge the queues by finish time: first over coarse slots, then within the one slot in
    # which the budget runs out.
    crossed = timed.groupBy("slot").agg(F.sum("size").alias("words"), F.max("budget").alias(
        "budget")).selectExpr("slot", "budget - sum(words) OVER (ORDER BY slot) + words AS room",
                              "sum(words) OVER (ORDER BY slot) > budget AS over").where(
        "over").orderBy("slot").first()
    taken = F.lit(True)
    if crossed:
        last = timed.where(F.col("slot") == crossed["slot"]).selectExpr(
            "finish", "sum(size) OVER (ORDER BY finish) AS words").where(
            F.col("words") <= crossed["room"]).agg(F.max("finish")).first()[0]
        taken = (F.col("slot") < crossed["slot"]) | (
            (F.col("slot") == crossed["slot"]) & (F.col("finish") <= F.lit(last or -1.0)))
    # A source gives a prefix of its queue in every turn: its last place says which.
    reach = timed.where(taken).groupBy("source", "turn").agg(F.max(F.struct("slice", "key")).alias(
        "last")).groupBy("source").agg(F.collect_list("last").alias("last"))
    limits = scratch.keep("limits", sources.join(
        reach.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")),
        "left").select(F.struct("source", "source_size", "target", "last").alias("__limit")))
    copies = F.size(F.filter(F.coalesce(F.col("__limit.last"), F.array()), lambda last: last >= place))
    return docs.join(limits, F.col(source_column).eqNullSafe(F.col("__limit.source"))).withColumn(
        "mix", F.struct(size.alias("size"), "__limit.source_size", "__limit.target",
                        copies.alias("copies"))).drop("__limit")
