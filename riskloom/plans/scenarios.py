"""What would happen to risk scores, and what happened after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.rules import NO_RISK_LABEL
from ..functions.sqltext import EPS_SQL, dbl, finite, lit, ratio, run_sql
from ..operators.assessment import score_rules
from ..operators.statements import INDICES, m_score_sql
from ..session import fresh_path
from ..sources import tables
from ..sources.sinks import write_table
from .comparisons import statement_versions
from .pipeline import RiskPipeline

REVENUE_DROPS = (0.05, 0.15, 0.3)


def stressed_scores(pipeline: RiskPipeline, drops: tuple[float, ...] = REVENUE_DROPS) -> DataFrame:
    """Each company's rule score if its latest revenue fell by each share at unchanged costs.

    The loss of revenue is taken off net income and cash flow too.  The latest row is changed in
    place: what its features need of the two rows before comes from the stored feature table, and
    missing indices take the dataset's medians from before any change, so a company's stress
    touches no other.  A company without revenue in its latest row stays as it is.
    """
    recent = run_sql(f"""
SELECT dataset_id, cik, max(IF(seq = n - 1, filled_revenue, NULL)) AS filled_before,
  max(IF(seq = n - 1, {ratio('receivables', 'revenue')}, NULL)) AS rr_before,
  max(IF(seq = n - 2, pct, NULL)) AS pct_2, max(IF(seq = n - 1, pct, NULL)) AS pct_1
FROM {{f}} WHERE seq >= n - 2 GROUP BY dataset_id, cik""", f=pipeline.features)
    kept = ("dataset_id", "cik", "assets", "liabilities", "debt_to_equity", "filled_revenue", "cogs", "receivables",
            "prev_revenue", "prev_gm")
    latest = pipeline.features.where("is_latest").join(recent, ["dataset_id", "cik"]).join(
        pipeline.moments.select("dataset_id", *[f"med_{i}" for i in INDICES]), "dataset_id", "left")
    loss = "coalesce(revenue_drop * abs(revenue), 0.0D)"
    changed = run_sql(f"""
SELECT {', '.join(kept)}, filled_before, rr_before, pct_2, pct_1, {', '.join(f'med_{i}' for i in INDICES)}, revenue_drop,
  revenue - {loss} AS revenue, net_income - {loss} AS net_income, cash_flow - {loss} AS cash_flow
FROM {{l}} LATERAL VIEW explode(array({', '.join(map(dbl, drops))})) d AS revenue_drop""", l=latest)
    indices = {"dsri": ratio(ratio("receivables", "revenue"), "rr_before"),
               "gmi": ratio("prev_gm", ratio("revenue - cogs", "revenue")), "sgi": ratio("revenue", "prev_revenue"),
               "tata": ratio("net_income - cash_flow", "assets")}
    features = run_sql(f"""
SELECT *, try_divide(revenue - prev_revenue, abs(prev_revenue) + {EPS_SQL}) AS revenue_growth,
  {ratio('net_income', 'revenue')} AS profit_margin,
  {', '.join(f'coalesce({finite(sql)}, med_{i}) AS {i}' for i, sql in indices.items())},
  filter(array(pct_2, pct_1, try_divide(coalesce(revenue, filled_revenue), filled_before) - 1.0D),
         x -> x IS NOT NULL) AS changes
FROM {{c}}""", c=changed)
    scored = score_rules(run_sql(f"""
SELECT *, {m_score_sql()} AS m_score,
  CASE WHEN size(changes) >= 2 THEN sqrt(aggregate(changes, 0.0D, (a, x) -> a + (x - mean) * (x - mean))
                                         / (size(changes) - 1)) END AS revenue_volatility
FROM (SELECT *, try_divide(aggregate(changes, 0.0D, (a, x) -> a + x), size(changes)) AS mean FROM {{f}})""", f=features))
    return run_sql(f"""
SELECT dataset_id, cik, revenue_drop, b.risk_score AS base_score, b.risk_level AS base_level,
  s.risk_score AS stressed_score, s.risk_level AS stressed_level,
  array_except(array_remove(s.drivers, {lit(NO_RISK_LABEL)}), b.drivers) AS new_drivers
FROM {{s}} s JOIN {{b}} b USING (dataset_id, cik)""", s=scored, b=pipeline.rule_scores)


def stress_test(spark: SparkSession, base: str, drops: tuple[float, ...] = REVENUE_DROPS) -> DataFrame:
    """Stress the portfolio with falling revenue."""
    return stressed_scores(RiskPipeline(tables.statement_rows(spark, base)), drops)


def driver_outcomes(rows: DataFrame) -> DataFrame:
    """How often companies that showed a risk driver made a loss or became insolvent next period.

    Each period counts once, with its current statement.  ``all`` stands for all statements that
    have a next one; a company has no more of them than days, so its periods are compared in one
    window.
    """
    statements = statement_versions(rows).select("dataset_id", "cik", "ddate", "last.*")
    scored = score_rules(RiskPipeline(statements).filled)
    return run_sql("""
SELECT driver, count(1) AS statements, count_if(profitable) AS profitable,
  count_if(profitable AND next.net_income < 0) AS turned_to_loss,
  try_divide(count_if(profitable AND next.net_income < 0), count_if(profitable)) AS loss_rate,
  count_if(solvent) AS solvent, count_if(solvent AND next.liabilities > next.assets) AS turned_insolvent,
  try_divide(count_if(solvent AND next.liabilities > next.assets), count_if(solvent)) AS insolvency_rate
FROM (SELECT *, net_income >= 0 AND next.net_income IS NOT NULL AS profitable,
        liabilities <= assets AND next.liabilities IS NOT NULL AND next.assets IS NOT NULL AS solvent
      FROM (SELECT drivers, net_income, liabilities, assets, lead(struct(net_income, liabilities, assets)) OVER (
              PARTITION BY dataset_id, cik ORDER BY seq) AS next FROM {s})
      WHERE next IS NOT NULL)
  LATERAL VIEW explode(array_append(drivers, 'all')) d AS driver
GROUP BY driver""", s=scored)


def driver_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Test whether risk drivers foretell trouble."""
    return write_table(driver_outcomes(tables.statement_rows(spark, base)), fresh_path(spark, "driver_backtest"))
