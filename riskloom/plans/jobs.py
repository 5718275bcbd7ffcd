"""Jobs over a data folder.

Every job takes ``(spark, base)`` where ``base`` is a folder holding the tables
as ``<name>.parquet``, and returns its result DataFrame.  Jobs that persist a
table write it below the session's storage folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import m_score_band_sql
from ..operators import calls as call_ops
from ..operators import claims as claim_ops
from ..operators import forest as forest_ops
from ..operators import insights as insight_ops
from ..operators import narrative as narrative_ops
from ..operators import quality
from ..operators import runs as run_ops
from ..operators.statements import ANOMALY_FEATURES, COMPANY, feature_table, sanitize_amounts
from ..session import fresh_path
from ..sources import tables
from ..sources.sinks import write_json_records, write_table
from ..sources.uploads import ingest
from .pipeline import RiskPipeline

FEATURE_COLUMNS = ("dataset_id", "cik", "seq", "ddate", "prev_revenue", "revenue_growth",
                   "profit_margin", "debt_to_equity", "cash_flow_ratio", "liability_ratio",
                   "revenue_volatility", "revenue_trend")
LATEST_COLUMNS = ("dataset_id", "cik", "ddate", *tables.AMOUNTS, "name", "loaded_at", "n")
MANIPULATION_COLUMNS = ("dataset_id", "cik", "seq", "ddate", "curr_gm", "prev_gm", "dsri", "gmi",
                        "sgi", "tata", "m_score")


def pipeline(spark: SparkSession, base: str, **options) -> RiskPipeline:
    return RiskPipeline(tables.statement_rows(spark, base), **options)


# ---------------------------------------------------------------- statements and features

def sanitize_statements(spark: SparkSession, base: str) -> DataFrame:
    """Statement rows with NaN and infinite amounts turned into NULL."""
    return sanitize_amounts(tables.statement_rows(spark, base))


def statement_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-row ratios, growth, volatility and trend; written as a table for the scoring jobs."""
    features = feature_table(tables.statement_rows(spark, base)).select(*FEATURE_COLUMNS)
    return write_table(features, fresh_path(spark, "statement_features"))


def revenue_pct_change(spark: SparkSession, base: str, ffill: bool = True) -> DataFrame:
    """Period-on-period change of (by default forward-filled) revenue."""
    features = feature_table(tables.statement_rows(spark, base), ffill=ffill)
    return features.select(*COMPANY, "seq", "ddate", "filled_revenue", "pct")


def manipulation_indices(spark: SparkSession, base: str) -> DataFrame:
    return pipeline(spark, base).manipulation.select(*MANIPULATION_COLUMNS)


def approx_impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Manipulation indices filled with approximate (rank-bounded) dataset medians."""
    return pipeline(spark, base, approx_medians=True).manipulation.select(*MANIPULATION_COLUMNS)


def latest_period(spark: SparkSession, base: str) -> DataFrame:
    features = feature_table(tables.statement_rows(spark, base))
    return features.where(F.col("is_latest")).select(*LATEST_COLUMNS)


def stability_score(spark: SparkSession, base: str) -> DataFrame:
    features = feature_table(tables.statement_rows(spark, base))
    return features.where(F.col("is_latest")).select(*COMPANY, "stability_score")


def asset_coverage(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.asset_coverage(feature_table(tables.statement_rows(spark, base)))


def trend_series(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.trend_series(feature_table(tables.statement_rows(spark, base)))


def benchmark_flags(spark: SparkSession, base: str) -> DataFrame:
    features = feature_table(tables.statement_rows(spark, base))
    return insight_ops.benchmark_flags(features.where(F.col("is_latest")))


# ---------------------------------------------------------------- rules

def rule_risk_score(spark: SparkSession, base: str) -> DataFrame:
    return pipeline(spark, base).rule_scores


def risk_drivers_long(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.risk_drivers_long(pipeline(spark, base).rule_scores)


def m_score_bands(spark: SparkSession, base: str) -> DataFrame:
    latest = pipeline(spark, base).latest
    band = m_score_band_sql("m_score")
    return latest.selectExpr("dataset_id", "cik", "m_score", "round(m_score, 2) AS m_score_2dp",
                             f"{band} AS m_score_band", f"initcap({band}) AS m_score_risk")


def risk_history(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.risk_history(pipeline(spark, base).filled)


def riskiest_companies(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.riskiest_companies(pipeline(spark, base).rule_scores)


def portfolio_risk_mix(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.portfolio_risk_mix(pipeline(spark, base).rule_scores)


# ---------------------------------------------------------------- anomaly model

def anomaly_features(spark: SparkSession, base: str) -> DataFrame:
    rows = pipeline(spark, base).anomaly_rows
    return rows.select(*COMPANY, "seq", *ANOMALY_FEATURES)


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    rows = pipeline(spark, base).anomaly_rows
    return rows.select(*COMPANY, "seq", *forest_ops.Z_COLUMNS)


def fit_isolation_forest(spark: SparkSession, base: str) -> DataFrame:
    """The fitted trees of every dataset with the dataset's score offset."""
    p = pipeline(spark, base)
    return p.forest.join(p.offsets, "dataset_id", "left")


def score_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return pipeline(spark, base).anomaly_scores.select(*COMPANY, "seq", "anomaly_score",
                                                       "anomaly_flag")


def explain_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Every flagged statement's features with their part in its anomaly score."""
    return pipeline(spark, base).explanations


def anomaly_signal(spark: SparkSession, base: str) -> DataFrame:
    signals = pipeline(spark, base).signals
    return signals.select(*COMPANY, F.when(F.col("anomaly_flag") == -1, 1).otherwise(0)
                          .alias("is_anomaly"), "anomaly_score")


def model_agreement(spark: SparkSession, base: str) -> DataFrame:
    return pipeline(spark, base).verdicts.select(*COMPANY, "rule_band", "anomaly_band",
                                                 "agreement")


def confidence_score(spark: SparkSession, base: str) -> DataFrame:
    return pipeline(spark, base).verdicts.select(*COMPANY, "n", "anomaly_strength",
                                                 "confidence_score")


def risk_decision(spark: SparkSession, base: str) -> DataFrame:
    return pipeline(spark, base).verdicts.select(*COMPANY, "decision")


def assess_companies(spark: SparkSession, base: str) -> DataFrame:
    """Full verdict for every company of every dataset; written as the assessment table."""
    p = pipeline(spark, base)
    try:
        return write_table(p.assessment, fresh_path(spark, "assessments"))
    finally:
        p.unpersist()


# ---------------------------------------------------------------- insights and reports

def company_insights(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.company_insights(pipeline(spark, base).verdicts)


def insight_interpretation(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.insight_interpretation(pipeline(spark, base).verdicts)


def report_scorecard(spark: SparkSession, base: str, threshold: int = 70) -> DataFrame:
    return insight_ops.report_scorecard(pipeline(spark, base).verdicts, threshold)


def recommended_actions(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.recommended_actions(pipeline(spark, base).assessment)


def decision_summary(spark: SparkSession, base: str) -> DataFrame:
    return insight_ops.decision_summary(pipeline(spark, base).assessment)


# ---------------------------------------------------------------- validation and profiling

def null_fractions(spark: SparkSession, base: str) -> DataFrame:
    panels = quality.panel_null_fractions(tables.statement_rows(spark, base))
    uploads = quality.upload_null_fractions(tables.upload_lines(spark, base))
    return panels.unionByName(uploads)


def duplicate_rate(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_rate(tables.statement_rows(spark, base))


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    return quality.table_shape(tables.datasets(spark, base), tables.statement_rows(spark, base),
                               tables.upload_lines(spark, base))


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.numeric_summary(tables.statement_rows(spark, base))


def approx_numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.numeric_summary(tables.statement_rows(spark, base), approx=True)


def categorical_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.categorical_summary(tables.statement_rows(spark, base))


def date_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.date_summary(tables.statement_rows(spark, base))


def iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    return quality.iqr_outliers(tables.statement_rows(spark, base))


def approx_iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    return quality.iqr_outliers(tables.statement_rows(spark, base), approx=True)


def approx_company_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_company_counts(tables.statement_rows(spark, base))


def ingest_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Typed statement rows from every upload, written partitioned by dataset."""
    typed = ingest(tables.upload_lines(spark, base))
    # Few files per upload, written by parallel tasks; adaptive execution splits a
    # very large upload over several tasks instead of one.
    typed = typed.hint("rebalance", "dataset_id")
    out = write_table(typed, fresh_path(spark, "uploads"), partition_by="dataset_id")
    return out.select("dataset_id", "line_no", *tables.STATEMENT_COLUMNS)


def validate_uploads(spark: SparkSession, base: str) -> DataFrame:
    return quality.validate_uploads(tables.upload_lines(spark, base))


def type_conformance(spark: SparkSession, base: str) -> DataFrame:
    return quality.type_conformance(tables.upload_lines(spark, base))


def export_validation_json(spark: SparkSession, base: str) -> DataFrame:
    """Validation records with null shares as JSON documents, read back."""
    lines = tables.upload_lines(spark, base)
    shares = quality.upload_null_fractions(lines).groupBy("dataset_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "null_fraction")))
         .alias("null_percentage"))
    records = quality.validate_uploads(lines).join(shares, "dataset_id", "left")
    return write_json_records(records, fresh_path(spark, "validation_json"))


# ---------------------------------------------------------------- model responses

def normalize_responses(spark: SparkSession, base: str) -> DataFrame:
    return narrative_ops.normalize_responses(tables.model_calls(spark, base))


def extract_json_payloads(spark: SparkSession, base: str) -> DataFrame:
    return narrative_ops.extract_json_payloads(tables.model_calls(spark, base))


def parse_responses(spark: SparkSession, base: str) -> DataFrame:
    return narrative_ops.parse_responses(tables.model_calls(spark, base))


def strict_parse_responses(spark: SparkSession, base: str) -> DataFrame:
    return narrative_ops.strict_parse_responses(tables.model_calls(spark, base))


def narrative_sections(spark: SparkSession, base: str) -> DataFrame:
    parsed = narrative_ops.parse_responses(tables.model_calls(spark, base))
    return narrative_ops.narrative_sections(parsed)


def merge_narratives(spark: SparkSession, base: str) -> DataFrame:
    companies = feature_table(tables.statement_rows(spark, base)).where(F.col("is_latest"))
    return narrative_ops.merge_narratives(companies, tables.model_calls(spark, base))


def response_parse_rates(spark: SparkSession, base: str) -> DataFrame:
    return narrative_ops.response_parse_rates(tables.model_calls(spark, base))


def call_audit(spark: SparkSession, base: str) -> DataFrame:
    return call_ops.call_audit(tables.model_calls(spark, base))


def call_figures(spark: SparkSession, base: str) -> DataFrame:
    """For each model call its company's latest statement among those loaded before the call."""
    calls = narrative_ops.distinct_calls(tables.model_calls(spark, base))
    return call_ops.call_figures(calls.select("call_id", "dataset_id", "cik", "stage", "called_at"),
                                 tables.statement_rows(spark, base))


def narrative_check(spark: SparkSession, base: str) -> DataFrame:
    """Compare the risk drivers that model narratives name with what the figures showed at the time."""
    return claim_ops.narrative_check(tables.model_calls(spark, base), tables.statement_rows(spark, base),
                                     pipeline(spark, base).moments)


def model_usage_daily(spark: SparkSession, base: str) -> DataFrame:
    return call_ops.model_usage_daily(tables.model_calls(spark, base))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return call_ops.approx_latency_quantiles(tables.model_calls(spark, base))


def export_summaries_text(spark: SparkSession, base: str) -> DataFrame:
    """Each company's latest summary text in plain-text files, one folder per dataset; returns
    the texts read back.

    A line holds one company: its number, a tab, and the text.  Line breaks inside a text are
    written as ``%0A`` and ``%0D``, and ``%`` as ``%25``.
    """
    summaries = narrative_ops.latest_summaries(tables.model_calls(spark, base))
    path = fresh_path(spark, "summaries_text")
    line = ("concat(coalesce(string(cik), ''), '\t', replace(replace(replace("
            "summary, '%', '%25'), '\n', '%0A'), '\r', '%0D'))")
    summaries.select("dataset_id", F.expr(line).alias("value")).hint("rebalance", "dataset_id").write.partitionBy(
        "dataset_id").text(path)
    back = spark.read.schema("value string, dataset_id string").text(path)
    text = "substring(value, instr(value, '\t') + 1)"
    return back.select(
        "dataset_id", F.expr("CAST(nullif(substring_index(value, '\t', 1), '') AS bigint)").alias("cik"),
        F.expr(f"replace(replace(replace({text}, '%0A', '\n'), '%0D', '\r'), '%25', '%')").alias("summary"))


def build_prompts(spark: SparkSession, base: str) -> DataFrame:
    p = pipeline(spark, base)
    insights = insight_ops.company_insights(p.verdicts).join(
        p.verdicts.select(*COMPANY, "company"), list(COMPANY), "left")
    features = p.latest.select(*FEATURE_COLUMNS)
    return narrative_ops.build_prompts(insights, features, tables.model_calls(spark, base))


# ---------------------------------------------------------------- run monitoring

def run_durations(spark: SparkSession, base: str) -> DataFrame:
    return run_ops.run_durations(tables.run_events(spark, base))


def failed_runs(spark: SparkSession, base: str) -> DataFrame:
    return run_ops.failed_runs(tables.run_events(spark, base))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch run totals, written as JSON and read back."""
    summary = run_ops.run_summary(tables.run_events(spark, base))
    return write_json_records(summary, fresh_path(spark, "run_summary"))

