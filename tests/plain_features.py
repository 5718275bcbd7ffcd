"""The feature table with its windows run over every single row, to compare the library with."""

from riskloom.functions.sqltext import EPS_SQL, finite, ratio, run_sql
from riskloom.operators.statements import _ORDER, _PARTITION, _windows
from riskloom.sources.tables import AMOUNTS


def windowed_feature_table(rows, *, lookback: int = 3, ffill: bool = True):
    base_cols = [c for c in rows.columns]
    clean = ", ".join(f"{finite(c)} AS {c}" if c in AMOUNTS else c for c in base_cols)
    windows = (f"{_windows()},\n  recent AS ({_PARTITION} {_ORDER} ROWS BETWEEN {lookback - 1} PRECEDING "
               "AND CURRENT ROW)")
    filled = "last(revenue, true) OVER upto" if ffill else "revenue"
    text = f"""
WITH panel AS (
  SELECT {clean} FROM {{rows}} WHERE cik IS NOT NULL AND ddate IS NOT NULL
),
step1 AS (
  SELECT *,
    row_number() OVER w AS seq,
    count(1) OVER whole AS n,
    (lead(1) OVER w) IS NULL AS is_latest,
    lag(revenue) OVER w AS prev_revenue,
    {filled} AS filled_revenue,
    {ratio('revenue - cogs', 'revenue')} AS curr_gm,
    lag({ratio('revenue - cogs', 'revenue')}) OVER w AS prev_gm,
    {ratio('receivables', 'revenue')} AS rr,
    lag({ratio('receivables', 'revenue')}) OVER w AS prev_rr
  FROM panel
  {windows}
),
step2 AS (
  SELECT *,
    try_divide(filled_revenue, lag(filled_revenue) OVER w) - 1.0D AS pct,
    (lag(filled_revenue) OVER w = 0 AND filled_revenue != 0) AS zero_jump
  FROM step1
  {windows}
),
step3 AS (
  SELECT *,
    stddev_samp(pct) OVER recent AS revenue_volatility,
    avg(pct) OVER recent AS revenue_trend,
    greatest(0.0D, 1.0D - CASE WHEN max(CAST(zero_jump AS INT)) OVER whole = 1 THEN 0.0D
                              ELSE coalesce(stddev_samp(pct) OVER whole, 0.0D) END)
      AS stability_score
  FROM step2
  {windows}
)
SELECT {', '.join(base_cols)}, seq, n, is_latest, prev_revenue, filled_revenue, curr_gm, prev_gm,
  pct, revenue_volatility, revenue_trend, stability_score,
  try_divide(revenue - prev_revenue, abs(prev_revenue) + {EPS_SQL}) AS revenue_growth,
  {ratio('net_income', 'revenue')} AS profit_margin,
  {ratio('debt', 'equity')} AS debt_to_equity,
  {ratio('cash_flow', 'revenue')} AS cash_flow_ratio,
  {ratio('liabilities', 'assets')} AS liability_ratio,
  {finite(ratio('rr', 'prev_rr'))} AS dsri,
  {finite(ratio('prev_gm', 'curr_gm'))} AS gmi,
  {finite(ratio('revenue', 'prev_revenue'))} AS sgi,
  {finite(ratio('net_income - cash_flow', 'assets'))} AS tata
FROM step3"""
    return run_sql(text, rows=rows)
