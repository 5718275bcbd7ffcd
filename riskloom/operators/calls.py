"""Model-call log reports: audit records, daily usage, latency quantiles, and what calls could see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import approx_quantiles
from ..functions.sqltext import run_sql
from ..session import fresh_path
from ..sources.sinks import write_table
from ..sources.tables import AMOUNTS
from .narrative import distinct_calls
from .statements import build_panel


def call_audit(calls: DataFrame) -> DataFrame:
    usage = F.col("token_usage")
    return distinct_calls(calls).select(
        "call_id", "called_at", "dataset_id", "cik", "stage", "model",
        F.substring("prompt", 1, 500).alias("prompt_preview"),
        F.substring("response", 1, 1000).alias("response_preview"),
        usage["prompt_tokens"].alias("prompt_tokens"),
        usage["completion_tokens"].alias("completion_tokens"),
        usage["total_tokens"].alias("total_tokens"),
        usage["total_time"].alias("total_time"),
        "latency")


def _token_sum(field: str):
    return F.coalesce(F.sum(F.col("token_usage")[field].cast("long")), F.lit(0)).alias(field)


def model_usage_daily(calls: DataFrame) -> DataFrame:
    day = F.to_date(F.col("called_at")).alias("day")
    return distinct_calls(calls).groupBy(day, "model", "stage").agg(
        F.count(F.lit(1)).alias("calls"), _token_sum("prompt_tokens"),
        _token_sum("completion_tokens"), _token_sum("total_tokens"),
        F.avg("latency").alias("mean_latency"), F.max("latency").alias("max_latency"))


def approx_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Call count and rank-bounded latency quantiles per model and stage."""
    distinct = distinct_calls(calls)
    counts = distinct.groupBy("model", "stage").agg(F.count(F.lit(1)).alias("calls"))
    long = distinct.select("model", "stage", F.col("latency").alias("value"))
    qs = approx_quantiles(long, ["model", "stage"], {"p50": 0.5, "p90": 0.9, "p99": 0.99},
                          accuracy=accuracy)
    return counts.join(qs, ["model", "stage"], "left").select(
        "model", "stage", "calls", "p50", "p90", "p99")


def hour_start(ts):
    """Start of the hour of a wall-clock timestamp, kept without a time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def hourly_call_metrics(calls: DataFrame) -> DataFrame:
    """Calls, tokens and latency per hour window and model (input already de-duplicated)."""
    window_start = hour_start(F.col("called_at")).alias("window_start")
    return calls.groupBy(window_start, "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum(F.col("token_usage.total_tokens").cast("long")), F.lit(0))
         .alias("total_tokens"),
        F.avg("latency").alias("mean_latency"), F.max("latency").alias("max_latency"))


def call_figures(calls: DataFrame, rows: DataFrame) -> DataFrame:
    """The figures that each call could see: of its company's statements loaded before the call,
    the latest in company order, with ``rows_seen`` and whether it is ``outdated`` by now.

    ``calls`` has one row a call.  Calls and statements are put on one time line for each company
    and cut into slices of it.  The best statement and the number of rows so far are carried from
    slice to slice, so no call meets all statements and no task holds a whole company.
    """
    spark = calls.sparkSession
    row = ("ddate", "loaded_at", *AMOUNTS, "name")
    statements = build_panel(rows).join(calls.select("dataset_id", "cik").distinct(), ["dataset_id", "cik"], "left_semi")
    loaded = run_sql(f"""SELECT dataset_id, cik, loaded_at AS time, max(struct({', '.join(row)})) AS row, count(1) AS n
FROM {{s}} GROUP BY dataset_id, cik, loaded_at""", s=statements)
    # At the same moment a call comes first: it saw only what was loaded before.
    line = run_sql("""
SELECT dataset_id, cik, called_at AS time, 0 AS kind, call_id, stage, NULL AS row, 0L AS n FROM {calls}
UNION ALL SELECT dataset_id, cik, time, 1, NULL, NULL, row, n FROM {loaded}""", calls=calls, loaded=loaded)
    sliced = write_table(line.repartitionByRange("dataset_id", "cik", "time", "kind").withColumn(
        "slice", F.spark_partition_id()), fresh_path(spark, "call_figures"))
    same = " AND ".join(f"row.{c} <=> latest.{c}" for c in ("ddate", *AMOUNTS))
    return run_sql(f"""
WITH held AS (SELECT dataset_id, cik, slice, max(row) AS row, sum(n) AS n FROM {{s}} GROUP BY dataset_id, cik, slice),
carried AS (
  SELECT dataset_id, cik, slice, max(row) OVER before AS row_before, coalesce(sum(n) OVER before, 0) AS n_before,
    max(row) OVER (PARTITION BY dataset_id, cik) AS latest
  FROM held
  WINDOW before AS (PARTITION BY dataset_id, cik ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), seen AS (
  SELECT *, max(row) OVER sofar AS row_here, sum(n) OVER sofar AS n_here FROM {{s}}
  WINDOW sofar AS (PARTITION BY dataset_id, cik, slice ORDER BY time, kind
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), found AS (
  SELECT call_id, dataset_id, cik, stage, time AS called_at, greatest(row_before, row_here) AS row,
    n_before + n_here AS rows_seen, latest
  FROM seen JOIN carried USING (dataset_id, cik, slice) WHERE kind = 0
)
SELECT call_id, dataset_id, cik, stage, called_at, row.ddate, row.loaded_at, {', '.join(f'row.{a}' for a in AMOUNTS)},
  rows_seen, CASE WHEN rows_seen > 0 THEN NOT ({same}) END AS outdated
FROM found""", s=sliced)
