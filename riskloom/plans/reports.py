"""Tables for readers: one statement for each company and period, and one report for each company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sqltext import run_sql
from ..operators import narrative
from ..operators.insights import DEFAULT_THRESHOLD, report_scorecard
from ..operators.statements import build_panel
from ..session import fresh_path
from ..sources import tables
from ..sources.sinks import write_json_records, write_table
from ..sources.tables import AMOUNTS
from .batch import assessable_rows
from .pipeline import RiskPipeline


def master_statements(rows: DataFrame) -> DataFrame:
    """One statement for each company and period across all datasets.

    Every amount is chosen on its own: the value loaded last, a missing time being the oldest, and
    of several the largest.  ``disputed`` names the amounts on which datasets differ.  Each dataset
    is first reduced to its own choice, which leaves one row for each.
    """
    fields = (*AMOUNTS, "name")
    def chosen(c: str, value: str, time: str) -> str:
        return f"max(CASE WHEN {value} IS NOT NULL THEN struct({time} AS at, {value} AS v) END) AS {c}"

    own = run_sql(f"""
SELECT cik, ddate, dataset_id, {', '.join(chosen(c, c, 'loaded_at') for c in fields)}
FROM {{p}} GROUP BY cik, ddate, dataset_id""", p=build_panel(rows))
    disputed = ", ".join(f"CASE WHEN min({a}.v) < max({a}.v) THEN '{a}' END" for a in AMOUNTS)
    return run_sql(f"""
SELECT cik, ddate, {', '.join(f'max({c}).v AS {c}' for c in fields)}, count(1) AS datasets,
  array_compact(array({disputed})) AS disputed
FROM {{o}} GROUP BY cik, ddate""", o=own)


def consolidate_statements(spark: SparkSession, base: str) -> DataFrame:
    """Merge all panels and valid uploads into one master table, an upload counting as loaded when
    it was submitted."""
    submitted = tables.datasets(spark, base).where("kind = 'csv'").select("dataset_id", "submitted_at")
    rows = assessable_rows(spark, base)[0].join(submitted, "dataset_id", "left").withColumn(
        "loaded_at", F.coalesce("loaded_at", "submitted_at")).drop("submitted_at")
    return write_table(master_statements(rows), fresh_path(spark, "master_statements"))


def report_documents(pipeline: RiskPipeline, calls: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Each company's scorecard, its revenue and income over time, and its latest model narrative,
    with the usual defaults where it has none."""
    trends = run_sql("""
SELECT dataset_id, cik, transform(line, x -> struct(x.ddate AS ddate, x.revenue AS value)) AS revenue_trend,
  transform(line, x -> struct(x.ddate AS ddate, x.net_income AS value)) AS net_income_trend
FROM (SELECT dataset_id, cik, array_sort(collect_list(struct(seq, ddate, revenue, net_income))) AS line
      FROM {f} GROUP BY dataset_id, cik)""", f=pipeline.features)
    latest = narrative.latest_calls(calls, "narrative").select("dataset_id", "cik", "call_id")
    sections = narrative.narrative_sections(narrative.parse_responses(
        calls.join(latest.select("call_id"), "call_id", "left_semi"), stages=("narrative",)))
    told = latest.join(sections, "call_id")
    defaults = {"executive_summary": F.lit(narrative.NO_SUMMARY), "risk_outlook": F.lit(narrative.NO_OUTLOOK),
                "key_drivers": F.array(F.lit(narrative.NO_DRIVERS)), "red_flags": F.array(F.lit(narrative.NO_FLAGS)),
                "recommendations": F.array(F.lit(narrative.NO_RECOMMENDATIONS))}
    verdicts = pipeline.verdicts
    card = report_scorecard(verdicts, threshold).join(verdicts.select("dataset_id", "cik", "company"), ["dataset_id", "cik"])
    return card.join(trends, ["dataset_id", "cik"]).join(told, ["dataset_id", "cik"], "left").select(
        "dataset_id", "cik", "company", "risk_score", "confidence_score", "decision", "m_score", "m_score_label",
        "threshold_label", "revenue_trend", "net_income_trend",
        *[F.when(F.col("call_id").isNull(), default).otherwise(F.col(name)).alias(name)
          for name, default in defaults.items()])


def company_reports(spark: SparkSession, base: str) -> DataFrame:
    """Publish a JSON document for every company; returns the documents read back."""
    pipeline = RiskPipeline(tables.statement_rows(spark, base))
    try:
        return write_json_records(report_documents(pipeline, tables.model_calls(spark, base)),
                                  fresh_path(spark, "company_reports"))
    finally:
        pipeline.unpersist()
