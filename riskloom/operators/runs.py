"""Assessment-run monitoring from the run event log.

A redelivered event (same ``event_id``) counts once.  Every per-run figure is an
aggregate that is insensitive to arrival order, so the same expressions serve
the batch reports and the streaming status table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def _first_time(kinds: tuple[str, ...]):
    return F.min(F.when(F.col("kind").isin(*kinds), F.col("event_time")))


def run_state_aggs():
    """Order-insensitive per-run aggregates (also valid under redelivery, except the call count)."""
    return [
        F.min("batch_id").alias("batch_id"),
        F.min("dataset_id").alias("dataset_id"),
        _first_time(("run_started",)).alias("started_at"),
        _first_time(("run_completed", "run_failed")).alias("ended_at"),
        F.max((F.col("kind") == "run_failed").cast("int")).alias("has_failed"),
        F.max((F.col("kind") == "run_completed").cast("int")).alias("has_completed"),
    ]


def outcome(has_failed, has_completed):
    return (F.when(has_failed == 1, F.lit("failed"))
             .when(has_completed == 1, F.lit("success"))
             .otherwise(F.lit("unfinished")))


def finish_durations(state: DataFrame) -> DataFrame:
    # Wall-clock difference of the two timestamps, independent of the session time zone.
    duration = F.expr("timestampdiff(MICROSECOND, started_at, ended_at)") / F.lit(1e6)
    return state.select("run_id", "batch_id", "dataset_id", "started_at", "ended_at",
                        duration.cast("double").alias("duration_s"),
                        outcome(F.col("has_failed"), F.col("has_completed")).alias("outcome"),
                        F.col("llm_calls").cast("long").alias("llm_calls"))


def run_durations(events: DataFrame) -> DataFrame:
    state = distinct_events(events).groupBy("run_id").agg(
        *run_state_aggs(), F.count_if(F.col("kind") == "llm_call").alias("llm_calls"))
    return finish_durations(state)


def run_summary(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    runs = ev.groupBy("batch_id", "run_id").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.max((F.col("kind") == "run_failed").cast("int")).alias("has_failed"),
        F.max((F.col("kind") == "run_completed").cast("int")).alias("has_completed"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    runs = runs.withColumn("outcome", outcome(F.col("has_failed"), F.col("has_completed")))
    run_struct = F.struct(F.col("run_id"), F.col("dataset_id"), F.col("outcome"))
    return runs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("outcome") == "success").alias("succeeded"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "unfinished").alias("unfinished"),
        F.min("first_time").alias("started_at"), F.max("last_time").alias("ended_at"),
        F.sort_array(F.collect_list(run_struct)).alias("runs"))


def failed_runs(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    first_failure = F.min_by(F.struct("event_time", "message"), F.struct("event_time", "event_id"))
    failures = ev.where(F.col("kind") == "run_failed").groupBy("run_id").agg(
        first_failure.alias("__f"), F.min("batch_id").alias("batch_id"),
        F.min("dataset_id").alias("dataset_id"))
    validation = ev.where(F.col("kind") == "validation_failed").select("run_id").distinct() \
                   .withColumn("validation_failed", F.lit(True))
    return (failures.join(validation, "run_id", "left")
                    .select("run_id", "batch_id", "dataset_id",
                            F.col("__f.event_time").alias("failed_at"),
                            F.col("__f.message").alias("error"),
                            F.coalesce("validation_failed", F.lit(False)).alias("validation_failed")))
