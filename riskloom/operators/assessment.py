"""Rule scores, anomaly signals and the reconciled per-company verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.rules import (RULES_WITH_ANOMALY, RULES_WITHOUT_ANOMALY, drivers_sql,
                               m_score_band_sql, risk_level_sql, rule_hits_sql, score_sql)
from ..functions.sqltext import run_sql
from .statements import ANOMALY_FEATURES

ASSESSMENT_COLUMNS = ("dataset_id", "cik", "company", "risk_score", "risk_level", "drivers",
                      "is_anomaly", "anomaly_score", "m_score", "m_score_risk", "m_score_band",
                      "rule_band", "anomaly_band", "agreement", "stability_score",
                      "anomaly_strength", "confidence_score", "decision")


def anomaly_inputs(filled_rows: DataFrame) -> DataFrame:
    """Median-filled anomaly features and their standardised copies.

    ``filled_rows`` must carry the per-dataset columns ``med_*``, ``fmean_*`` and
    ``fsd_*`` (see ``statements.filled_moments``).  z = (x - mean) / sd, or
    x - mean for a constant feature; NULL for a feature absent from the dataset.
    """
    keep = [f"`{c}`" for c in filled_rows.columns
            if not c.startswith(("med_", "fmean_", "fsd_")) and c not in ANOMALY_FEATURES]
    feats = [f"coalesce({f}, med_{f}) AS {f}" for f in ANOMALY_FEATURES]
    zs = [f"CASE WHEN fsd_{f} = 0 THEN coalesce({f}, med_{f}) - fmean_{f} "
          f"ELSE (coalesce({f}, med_{f}) - fmean_{f}) / fsd_{f} END AS z_{f}"
          for f in ANOMALY_FEATURES]
    return run_sql(f"SELECT {', '.join(keep + feats + zs)} FROM {{r}}", r=filled_rows)


def score_rules(rows: DataFrame, *, with_anomaly: bool = False) -> DataFrame:
    """Add ``risk_score``, ``risk_level`` and ``drivers`` to rows that carry the rule inputs."""
    hits = rule_hits_sql(RULES_WITH_ANOMALY if with_anomaly else RULES_WITHOUT_ANOMALY)
    text = f"""
SELECT * EXCEPT (_hits), {risk_level_sql('risk_score')} AS risk_level
FROM (
  SELECT *, {score_sql('_hits')} AS risk_score, {drivers_sql('_hits')} AS drivers
  FROM (SELECT *, {hits} AS _hits FROM {{r}})
)"""
    return run_sql(text, r=rows)


def rule_risk_table(latest: DataFrame) -> DataFrame:
    """Rule score without the anomaly rule for each company's latest row."""
    return score_rules(latest, with_anomaly=False).selectExpr(
        "dataset_id", "cik", "name AS company", "risk_score", "risk_level", "drivers")


def confidence_sql(n: str, agreement: str, stability: str, strength: str) -> str:
    """100 * (0.3*min(1, n/5) + 0.3*(1 or 0.5) + 0.2*stability + 0.2*(1 - min(strength, 1))), 2 dp."""
    return (f"round((0.3D * least(1.0D, CAST({n} AS DOUBLE) / 5.0D)"
            f" + 0.3D * CASE WHEN {agreement} THEN 1.0D ELSE 0.5D END"
            f" + 0.2D * {stability} + 0.2D * (1.0D - least({strength}, 1.0D))) * 100.0D, 2)")


DECISION_SQL = ("CASE WHEN rule_band = 'high' AND anomaly_band = 'high' THEN 'Confirmed Risk' "
                "WHEN rule_band = 'high' THEN 'Financial Risk' "
                "WHEN anomaly_band = 'high' THEN 'Hidden Risk' ELSE 'Stable' END")


def verdict_table(latest: DataFrame, signals: DataFrame) -> DataFrame:
    """Each company's latest row with its full verdict.

    ``latest``: the latest row with features, filled ``m_score``, ``n`` and
    ``stability_score``.  ``signals``: ``(dataset_id, cik, anomaly_score,
    anomaly_flag)`` of that row.  The unrounded M-score is kept as
    ``m_score_raw``; ``m_score`` is rounded to two decimals.
    """
    rows = latest.join(signals, ["dataset_id", "cik"], "left")
    scored = score_rules(rows, with_anomaly=True)
    text = f"""
SELECT *, {confidence_sql('n', 'agreement', 'stability_score', 'anomaly_strength')}
         AS confidence_score,
       {DECISION_SQL} AS decision
FROM (
  SELECT *, lower(risk_level) = anomaly_band AS agreement
  FROM (
    SELECT * EXCEPT (m_score), m_score AS m_score_raw,
      CASE WHEN anomaly_flag = -1 THEN 1 ELSE 0 END AS is_anomaly,
      lower(risk_level) AS rule_band,
      CASE WHEN anomaly_flag = -1 THEN 'high' ELSE 'low' END AS anomaly_band,
      greatest(0.0D, -anomaly_score) AS anomaly_strength,
      name AS company,
      round(m_score, 2) AS m_score,
      initcap({m_score_band_sql('m_score')}) AS m_score_risk,
      {m_score_band_sql('m_score')} AS m_score_band
    FROM {{r}}
  )
)"""
    return run_sql(text, r=scored)


def assess(latest: DataFrame, signals: DataFrame) -> DataFrame:
    """The assessment record per company."""
    return verdict_table(latest, signals).select(*ASSESSMENT_COLUMNS)

