"""Report-ready insight tables built from the per-company verdict.

All of them are projections of rows that are already keyed by company, so they
add no shuffle; portfolio summaries are one aggregation by dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.rules import (RULES_WITHOUT_ANOMALY, label_points_sql, risk_level_sql,
                               rule_hits_sql, score_sql)
from ..functions.sqltext import dbl, lit, run_sql

RISK_LABELS = {"High": "High Risk \U0001F534", "Medium": "Medium Risk \U0001F7E1",
               "Low": "Low Risk \U0001F7E2"}
M_SCORE_LABELS = {"high": "High Manipulation Risk \U0001F534",
                  "medium": "Moderate Manipulation Risk \U0001F7E1",
                  "low": "Low Manipulation Risk \U0001F7E2"}
ANOMALY_TEXT = {1: "Unusual financial pattern detected", 0: "No significant anomalies detected"}

# Interpretation lines, each with its test, in report order.
LOSS_LINE = "Company is operating at a loss"
LEVERAGE_LINE = "Company is highly leveraged"
DECLINE_LINE = "Revenue is declining"
MANIPULATION_LINE = "Potential earnings manipulation risk detected"
QUALITY_LINE = "Some indicators of earnings quality concerns"
STABLE_LINE = "Company shows stable financial performance"

# One-line recommendation by risk score (70 and above, 40 and above, below 40).
REVIEW_TEXT = "Review financial stability before investment"
MONITOR_TEXT = "Monitor key financial metrics closely"
STABLE_TEXT = "Company appears financially stable"

# Documented action lists per risk level, in order.
RECOMMENDED_ACTIONS = {
    "Low": ["Maintain current strategy", "Monitor trends periodically"],
    "Medium": ["Improve margins", "Reduce leverage", "Monitor financial signals closely"],
    "High": ["Investigate financial distress", "Reduce debt exposure", "Improve liquidity",
             "Consider restructuring"],
}

# Healthy ranges from the industry benchmark table.
HEALTHY_MARGIN = 0.10
HEALTHY_GROWTH = 0.05
HEALTHY_LEVERAGE = 1.0
HEALTHY_CASH_FLOW = 0.10

DEFAULT_THRESHOLD = 70


def risk_label_sql(score: str) -> str:
    return (f"CASE WHEN {score} >= 70 THEN {lit(RISK_LABELS['High'])} "
            f"WHEN {score} >= 40 THEN {lit(RISK_LABELS['Medium'])} "
            f"ELSE {lit(RISK_LABELS['Low'])} END")


def m_score_label_sql(m: str) -> str:
    return (f"CASE WHEN {m} > 2.5D THEN {lit(M_SCORE_LABELS['high'])} "
            f"WHEN {m} > 1.5D THEN {lit(M_SCORE_LABELS['medium'])} "
            f"ELSE {lit(M_SCORE_LABELS['low'])} END")


def company_insights(verdicts: DataFrame) -> DataFrame:
    """``verdicts``: latest row joined with the assessment (see ``verdict_table``)."""
    return verdicts.selectExpr(
        "dataset_id", "cik", "revenue", "net_income", "profit_margin", "debt_to_equity",
        "risk_score", f"{risk_label_sql('risk_score')} AS risk_label", "confidence_score",
        "round(m_score_raw, 2) AS m_score_value",
        f"{m_score_label_sql('m_score_raw')} AS m_score_label",
        "drivers AS key_drivers",
        f"CASE WHEN is_anomaly = 1 THEN {lit(ANOMALY_TEXT[1])} ELSE {lit(ANOMALY_TEXT[0])} END"
        " AS anomaly")


def interpretation_sql() -> str:
    lines = (f"array_compact(array("
             f"CASE WHEN profit_margin < 0 THEN {lit(LOSS_LINE)} END, "
             f"CASE WHEN debt_to_equity > 2 THEN {lit(LEVERAGE_LINE)} END, "
             f"CASE WHEN revenue_growth < 0 THEN {lit(DECLINE_LINE)} END, "
             f"CASE WHEN m_score_raw > 2.5D THEN {lit(MANIPULATION_LINE)} "
             f"WHEN m_score_raw > 1.5D THEN {lit(QUALITY_LINE)} END))")
    return f"CASE WHEN size({lines}) > 0 THEN {lines} ELSE array({lit(STABLE_LINE)}) END"


def recommendation_sql(score: str) -> str:
    return (f"array(CASE WHEN {score} >= 70 THEN {lit(REVIEW_TEXT)} "
            f"WHEN {score} >= 40 THEN {lit(MONITOR_TEXT)} ELSE {lit(STABLE_TEXT)} END)")


def insight_interpretation(verdicts: DataFrame) -> DataFrame:
    return verdicts.selectExpr("dataset_id", "cik", f"{interpretation_sql()} AS interpretation",
                               f"{recommendation_sql('risk_score')} AS recommendations")


def threshold_label_sql(score: str, threshold: str | int) -> str:
    return f"CASE WHEN {score} < {threshold} THEN 'WITHIN THRESHOLD' ELSE 'ABOVE THRESHOLD' END"


def report_scorecard(verdicts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    below = f"risk_score < {int(threshold)}"
    return verdicts.selectExpr(
        "dataset_id", "cik", "risk_score", "confidence_score", "decision",
        "round(m_score_raw, 2) AS m_score", f"{m_score_label_sql('m_score_raw')} AS m_score_label",
        f"CASE WHEN {below} THEN 'below' ELSE 'above' END AS threshold_status",
        f"{threshold_label_sql('risk_score', int(threshold))} AS threshold_label")


def trend_series(features: DataFrame) -> DataFrame:
    return run_sql("""
SELECT dataset_id, cik, seq, metric, ddate, value
FROM {f} LATERAL VIEW explode(array(named_struct('metric', 'revenue', 'value', revenue),
                                    named_struct('metric', 'net_income', 'value', net_income))) t AS m
  LATERAL VIEW inline(array(m)) u AS metric, value""", f=features)


def recommended_actions(assessment: DataFrame) -> DataFrame:
    lookup = "map(" + ", ".join(
        f"{lit(level)}, array({', '.join(lit(a) for a in acts)})"
        for level, acts in RECOMMENDED_ACTIONS.items()) + ")"
    return run_sql(f"""
SELECT dataset_id, cik, pos + 1 AS position, risk_level, action
FROM {{a}} LATERAL VIEW posexplode(element_at({lookup}, risk_level)) t AS pos, action""",
                   a=assessment)


def riskiest_companies(rule_scores: DataFrame, top: int = 10) -> DataFrame:
    """Top companies per dataset by rule score (ties by cik); a per-group top-k
    that Spark limits before the shuffle."""
    return run_sql(f"""
SELECT dataset_id, rank, cik, company, risk_score, risk_level, drivers
FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY risk_score DESC, cik ASC)
                AS rank FROM {{r}})
WHERE rank <= {int(top)}""", r=rule_scores)


def portfolio_risk_mix(rule_scores: DataFrame) -> DataFrame:
    return run_sql("""
SELECT dataset_id, risk_level, companies,
       companies / sum(companies) OVER (PARTITION BY dataset_id) AS share, mean_score
FROM (SELECT dataset_id, risk_level, count(1) AS companies, avg(risk_score) AS mean_score
      FROM {r} GROUP BY dataset_id, risk_level)""", r=rule_scores)


def decision_summary(assessment: DataFrame) -> DataFrame:
    return run_sql("""
SELECT dataset_id, count(1) AS companies,
  count_if(risk_level = 'High') AS high, count_if(risk_level = 'Medium') AS medium,
  count_if(risk_level = 'Low') AS low,
  count_if(decision = 'Confirmed Risk') AS confirmed, count_if(decision = 'Financial Risk') AS financial,
  count_if(decision = 'Hidden Risk') AS hidden, count_if(decision = 'Stable') AS stable,
  count_if(is_anomaly = 1) AS anomalous,
  avg(confidence_score) AS mean_confidence, avg(risk_score) AS mean_risk_score
FROM {a} GROUP BY dataset_id""", a=assessment)


def benchmark_flags(latest: DataFrame) -> DataFrame:
    flags = {
        "healthy_margin": f"profit_margin > {dbl(HEALTHY_MARGIN)}",
        "healthy_growth": f"revenue_growth > {dbl(HEALTHY_GROWTH)}",
        "healthy_leverage": f"debt_to_equity < {dbl(HEALTHY_LEVERAGE)}",
        "healthy_cash_flow": f"cash_flow_ratio > {dbl(HEALTHY_CASH_FLOW)}",
    }
    count = " + ".join(f"CAST(coalesce({c}, false) AS INT)" for c in flags.values())
    return latest.selectExpr("dataset_id", "cik", *[f"{c} AS {n}" for n, c in flags.items()],
                             f"CAST({count} AS INT) AS healthy_count")


def asset_coverage(features: DataFrame) -> DataFrame:
    return features.selectExpr("dataset_id", "cik", "seq", "ddate",
                               "try_divide(assets, debt) AS asset_coverage")


def risk_drivers_long(rule_scores: DataFrame) -> DataFrame:
    return run_sql(f"""
SELECT dataset_id, cik, pos + 1 AS position, driver,
       CAST(element_at({label_points_sql()}, driver) AS INT) AS points
FROM {{r}} LATERAL VIEW posexplode(drivers) t AS pos, driver""", r=rule_scores)


def risk_history(filled: DataFrame) -> DataFrame:
    """Rule score (without the anomaly rule) of every panel row as if it were the latest."""
    hits = rule_hits_sql(RULES_WITHOUT_ANOMALY)
    return run_sql(f"""
SELECT dataset_id, cik, seq, ddate, risk_score, {risk_level_sql('risk_score')} AS risk_level
FROM (SELECT dataset_id, cik, seq, ddate, {score_sql('_hits')} AS risk_score
      FROM (SELECT *, {hits} AS _hits FROM {{f}}))""", f=filled)
