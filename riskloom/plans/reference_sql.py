"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Tests run these over the same parquet tables, registered as views under their
table names, and compare with the Spark jobs.  Division by zero is written out
as NULL explicitly.
"""

from __future__ import annotations

_AMOUNTS = ("revenue", "net_income", "assets", "liabilities", "debt", "equity", "cash_flow",
            "receivables", "cogs")


def _div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END)"


_CLEAN_AMOUNTS = ", ".join(f"CASE WHEN isfinite({a}) THEN {a} END AS {a}" for a in _AMOUNTS)
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ("ddate", "loaded_at", *_AMOUNTS, "name"))

SANITIZED_STATEMENTS = f"""
SELECT dataset_id, cik, ddate, {_CLEAN_AMOUNTS}, name, loaded_at FROM statement_rows
"""

# Panel rows in company order, with every per-row feature and raw index.
_FEATURES_CTE = f"""
clean AS (
  SELECT dataset_id, cik, ddate, {_CLEAN_AMOUNTS}, name, loaded_at
  FROM statement_rows WHERE cik IS NOT NULL AND ddate IS NOT NULL
),
step1 AS (
  SELECT *,
    row_number() OVER w AS seq,
    count(*) OVER (PARTITION BY dataset_id, cik) AS n,
    lag(revenue) OVER w AS prev_revenue,
    last_value(revenue IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS filled_revenue,
    {_div('revenue - cogs', 'revenue + 1e-6')} AS curr_gm,
    {_div('receivables', 'revenue + 1e-6')} AS rr
  FROM clean WINDOW w AS (PARTITION BY dataset_id, cik ORDER BY {_ORDER})
),
step2 AS (
  SELECT *,
    lag(curr_gm) OVER w AS prev_gm,
    lag(rr) OVER w AS prev_rr,
    {_div('filled_revenue', 'lag(filled_revenue) OVER w')} - 1 AS pct,
    (lag(filled_revenue) OVER w = 0 AND filled_revenue <> 0) AS zero_jump
  FROM step1 WINDOW w AS (PARTITION BY dataset_id, cik ORDER BY seq)
),
features AS (
  SELECT *,
    {_div('revenue - prev_revenue', 'abs(prev_revenue) + 1e-6')} AS revenue_growth,
    {_div('net_income', 'revenue + 1e-6')} AS profit_margin,
    {_div('debt', 'equity + 1e-6')} AS debt_to_equity,
    {_div('cash_flow', 'revenue + 1e-6')} AS cash_flow_ratio,
    {_div('liabilities', 'assets + 1e-6')} AS liability_ratio,
    stddev_samp(pct) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS revenue_volatility,
    avg(pct) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS revenue_trend,
    greatest(0.0, 1.0 - CASE WHEN bool_or(coalesce(zero_jump, false)) OVER c THEN 0.0
                             ELSE coalesce(stddev_samp(pct) OVER c, 0.0) END) AS stability_score,
    {_div('rr', 'prev_rr + 1e-6')} AS dsri_raw,
    {_div('prev_gm', 'curr_gm + 1e-6')} AS gmi_raw,
    {_div('revenue', 'prev_revenue + 1e-6')} AS sgi_raw,
    {_div('net_income - cash_flow', 'assets + 1e-6')} AS tata_raw
  FROM step2
  WINDOW w AS (PARTITION BY dataset_id, cik ORDER BY seq),
         c AS (PARTITION BY dataset_id, cik)
),
medians AS (
  SELECT dataset_id, median(dsri_raw) AS m_dsri, median(gmi_raw) AS m_gmi,
         median(sgi_raw) AS m_sgi, median(tata_raw) AS m_tata
  FROM features GROUP BY dataset_id
),
manip AS (
  SELECT f.*,
    coalesce(dsri_raw, m_dsri) AS dsri, coalesce(gmi_raw, m_gmi) AS gmi,
    coalesce(sgi_raw, m_sgi) AS sgi, coalesce(tata_raw, m_tata) AS tata,
    0.9 * coalesce(dsri_raw, m_dsri) + 0.5 * coalesce(gmi_raw, m_gmi)
      + 0.7 * coalesce(sgi_raw, m_sgi) + 1.2 * coalesce(tata_raw, m_tata) AS m_score,
    seq = n AS is_latest
  FROM features f JOIN medians USING (dataset_id)
)"""

STATEMENT_FEATURES = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik, seq, ddate, prev_revenue, revenue_growth, profit_margin, debt_to_equity,
       cash_flow_ratio, liability_ratio, revenue_volatility, revenue_trend
FROM features
"""

REVENUE_PCT_CHANGE = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik, seq, ddate, filled_revenue, pct FROM features
"""

MANIPULATION_INDICES = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik, seq, ddate, curr_gm, prev_gm, dsri, gmi, sgi, tata, m_score FROM manip
"""

LATEST_PERIOD = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik, ddate, {", ".join(_AMOUNTS)}, name, loaded_at, n
FROM features WHERE seq = n
"""

STABILITY_SCORE = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik, stability_score FROM features WHERE seq = n
"""

ASSET_COVERAGE = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik, seq, ddate, {_div('assets', 'debt')} AS asset_coverage FROM features
"""

TREND_SERIES = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik, seq, 'revenue' AS metric, ddate, revenue AS value FROM features
UNION ALL
SELECT dataset_id, cik, seq, 'net_income' AS metric, ddate, net_income AS value FROM features
"""

BENCHMARK_FLAGS = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik,
  profit_margin > 0.10 AS healthy_margin, revenue_growth > 0.05 AS healthy_growth,
  debt_to_equity < 1 AS healthy_leverage, cash_flow_ratio > 0.10 AS healthy_cash_flow,
  CAST(coalesce(profit_margin > 0.10, false) AS INT) + CAST(coalesce(revenue_growth > 0.05, false) AS INT)
  + CAST(coalesce(debt_to_equity < 1, false) AS INT)
  + CAST(coalesce(cash_flow_ratio > 0.10, false) AS INT) AS healthy_count
FROM features WHERE seq = n
"""

# Each rule as (points, label) CASE expressions, in driver order (without the anomaly rule).
_RULES = [
    ("profit_margin < 0", 30, "Negative profitability"),
    ("profit_margin < 0.05", 15, "Low profit margin (<5%)"),
    None,
    ("revenue_growth < -0.10", 30, "Sharp revenue decline (>10%)"),
    ("revenue_growth < 0", 20, "Declining revenue"),
    None,
    ("debt_to_equity > 3", 30, "Very high leverage (D/E > 3)"),
    ("debt_to_equity > 2", 20, "High leverage (D/E > 2)"),
    None,
    ("cash_flow < 0", 25, "Negative operating cash flow"),
    None,
    ("liabilities > assets", 25, "Liabilities exceed assets"),
    None,
    ("revenue_volatility > 0.3", 10, "High revenue volatility"),
    None,
    ("m_score > 2.5", 25, "High earnings manipulation risk (M-score)"),
    ("m_score > 1.5", 15, "Moderate earnings manipulation risk"),
    None,
]


def _rule_groups():
    groups, cur = [], []
    for item in _RULES:
        if item is None:
            groups.append(cur)
            cur = []
        else:
            cur.append(item)
    return groups


def _rule_points() -> str:
    parts = []
    for g in _rule_groups():
        whens = " ".join(f"WHEN {c} THEN {p}" for c, p, _ in g)
        parts.append(f"(CASE {whens} ELSE 0 END)")
    return " + ".join(parts)


def _rule_labels() -> str:
    parts = []
    for g in _rule_groups():
        whens = " ".join(f"WHEN {c} THEN '{lbl}'" for c, _, lbl in g)
        parts.append(f"(CASE {whens} END)")
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


_SCORED_CTE = f"""
scored AS (
  SELECT *, CAST(least(100, {_rule_points()}) AS INT) AS risk_score, {_rule_labels()} AS fired
  FROM manip
)"""

_LEVEL = ("CASE WHEN risk_score >= 70 THEN 'High' WHEN risk_score >= 40 THEN 'Medium' "
          "ELSE 'Low' END")

RULE_RISK_SCORE = f"""
WITH {_FEATURES_CTE}, {_SCORED_CTE}
SELECT dataset_id, cik, name AS company, risk_score, {_LEVEL} AS risk_level,
  CASE WHEN len(fired) > 0 THEN fired ELSE ['No major risk factors identified'] END AS drivers
FROM scored WHERE is_latest
"""

RISK_HISTORY = f"""
WITH {_FEATURES_CTE}, {_SCORED_CTE}
SELECT dataset_id, cik, seq, ddate, risk_score, {_LEVEL} AS risk_level FROM scored
"""

_POINTS_CASE = "CASE d.driver " + " ".join(
    f"WHEN '{lbl}' THEN {p}" for item in _RULES if item for _, p, lbl in [item]) + " ELSE 0 END"

RISK_DRIVERS_LONG = f"""
WITH {_FEATURES_CTE}, {_SCORED_CTE},
drivers AS (
  SELECT dataset_id, cik,
    CASE WHEN len(fired) > 0 THEN fired ELSE ['No major risk factors identified'] END AS drivers
  FROM scored WHERE is_latest
)
SELECT dataset_id, cik, CAST(d.position AS INT) AS position, d.driver,
       CAST({_POINTS_CASE} AS INT) AS points
FROM drivers, LATERAL (SELECT unnest(drivers) AS driver, generate_subscripts(drivers, 1) AS position) d
"""

M_SCORE_BANDS = f"""
WITH {_FEATURES_CTE}
SELECT dataset_id, cik, m_score, round(m_score, 2) AS m_score_2dp,
  CASE WHEN m_score > 2.5 THEN 'high' WHEN m_score > 1.5 THEN 'medium' ELSE 'low' END AS m_score_band,
  CASE WHEN m_score > 2.5 THEN 'High' WHEN m_score > 1.5 THEN 'Medium' ELSE 'Low' END AS m_score_risk
FROM manip WHERE is_latest
"""

RISKIEST_COMPANIES = f"""
WITH {_FEATURES_CTE}, {_SCORED_CTE},
rules AS (
  SELECT dataset_id, cik, name AS company, risk_score, {_LEVEL} AS risk_level,
    CASE WHEN len(fired) > 0 THEN fired ELSE ['No major risk factors identified'] END AS drivers
  FROM scored WHERE is_latest
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY risk_score DESC, cik ASC) AS rank
  FROM rules
)
SELECT dataset_id, CAST(rank AS INT) AS rank, cik, company, risk_score, risk_level, drivers
FROM ranked WHERE rank <= 10
"""

PORTFOLIO_RISK_MIX = f"""
WITH {_FEATURES_CTE}, {_SCORED_CTE},
rules AS (SELECT dataset_id, risk_score, {_LEVEL} AS risk_level FROM scored WHERE is_latest),
per_level AS (
  SELECT dataset_id, risk_level, count(*) AS companies, avg(risk_score) AS mean_score
  FROM rules GROUP BY dataset_id, risk_level
)
SELECT dataset_id, risk_level, companies,
       companies / sum(companies) OVER (PARTITION BY dataset_id) AS share, mean_score
FROM per_level
"""

DUPLICATE_RATE = """
WITH per_row AS (
  SELECT dataset_id, count(*) AS copies FROM statement_rows
  GROUP BY dataset_id, cik, ddate, revenue, net_income, assets, liabilities, debt, equity,
           cash_flow, receivables, cogs, name, loaded_at
)
SELECT dataset_id, sum(copies) AS rows, sum(copies - 1) AS duplicate_rows,
       sum(copies - 1) / sum(copies) AS duplicate_rate,
       sum(copies - 1) / sum(copies) > 0.1 AS high_duplicates
FROM per_row GROUP BY dataset_id
"""

_NUMERIC_LONG = ("long AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT dataset_id, '{c}' AS column_name, "
    + ("CAST(cik AS DOUBLE)" if c == "cik" else f"CASE WHEN isfinite({c}) THEN {c} END")
    + " AS value FROM statement_rows"
    for c in ("cik", *_AMOUNTS)) + "\n)")

NUMERIC_SUMMARY = f"""
WITH {_NUMERIC_LONG}
SELECT dataset_id, column_name, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY dataset_id, column_name
"""

IQR_OUTLIERS = f"""
WITH {_NUMERIC_LONG},
fences AS (
  SELECT dataset_id, column_name, quantile_cont(value, 0.25) AS p25,
         quantile_cont(value, 0.75) AS p75
  FROM long GROUP BY dataset_id, column_name
)
SELECT f.dataset_id, f.column_name, f.p25, f.p75,
  count(*) FILTER (WHERE l.value < f.p25 - 1.5 * (f.p75 - f.p25)
                      OR l.value > f.p75 + 1.5 * (f.p75 - f.p25)) AS outliers
FROM fences f JOIN long l USING (dataset_id, column_name)
GROUP BY f.dataset_id, f.column_name, f.p25, f.p75
"""

CATEGORICAL_SUMMARY = """
WITH per_value AS (
  SELECT dataset_id, name AS value, count(*) AS cnt FROM statement_rows GROUP BY dataset_id, name
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY cnt DESC, value ASC) AS r
  FROM per_value WHERE value IS NOT NULL
),
datasets AS (SELECT DISTINCT dataset_id FROM statement_rows)
SELECT d.dataset_id, 'name' AS column_name,
  coalesce((SELECT sum(cnt) FROM per_value p WHERE p.dataset_id = d.dataset_id
            AND p.value IS NOT NULL), 0) AS count,
  (SELECT count(*) FROM per_value p WHERE p.dataset_id = d.dataset_id AND p.value IS NOT NULL)
    AS "unique",
  r.value AS top, r.cnt AS freq
FROM datasets d LEFT JOIN ranked r ON r.dataset_id = d.dataset_id AND r.r = 1
"""

DATE_SUMMARY = """
WITH s AS (
  SELECT dataset_id, CAST(epoch(CAST(ddate AS TIMESTAMP)) AS DOUBLE) AS sec FROM statement_rows
)
SELECT dataset_id, count(sec) AS count, avg(sec) AS mean_s, min(sec) AS min_s,
       quantile_cont(sec, 0.25) AS p25_s, quantile_cont(sec, 0.5) AS p50_s,
       quantile_cont(sec, 0.75) AS p75_s, max(sec) AS max_s
FROM s GROUP BY dataset_id
"""

CALL_AUDIT = """
SELECT DISTINCT ON (call_id) call_id, called_at, dataset_id, cik, stage, model,
  substring(prompt, 1, 500) AS prompt_preview, substring(response, 1, 1000) AS response_preview,
  token_usage.prompt_tokens AS prompt_tokens, token_usage.completion_tokens AS completion_tokens,
  token_usage.total_tokens AS total_tokens, token_usage.total_time AS total_time, latency
FROM model_calls
"""

MODEL_USAGE_DAILY = """
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM model_calls)
SELECT CAST(called_at AS DATE) AS day, model, stage, count(*) AS calls,
  coalesce(sum(token_usage.prompt_tokens), 0) AS prompt_tokens,
  coalesce(sum(token_usage.completion_tokens), 0) AS completion_tokens,
  coalesce(sum(token_usage.total_tokens), 0) AS total_tokens,
  avg(latency) AS mean_latency, max(latency) AS max_latency
FROM calls GROUP BY 1, 2, 3
"""

RUN_DURATIONS = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events),
runs AS (
  SELECT run_id, min(batch_id) AS batch_id, min(dataset_id) AS dataset_id,
    min(event_time) FILTER (WHERE kind = 'run_started') AS started_at,
    min(event_time) FILTER (WHERE kind IN ('run_completed', 'run_failed')) AS ended_at,
    bool_or(kind = 'run_failed') AS failed, bool_or(kind = 'run_completed') AS completed,
    count(*) FILTER (WHERE kind = 'llm_call') AS llm_calls
  FROM ev GROUP BY run_id
)
SELECT run_id, batch_id, dataset_id, started_at, ended_at,
  CAST(epoch_us(ended_at) - epoch_us(started_at) AS DOUBLE) / 1e6 AS duration_s,
  CASE WHEN failed THEN 'failed' WHEN completed THEN 'success' ELSE 'unfinished' END AS outcome,
  llm_calls
FROM runs
"""

FAILED_RUNS = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events),
firsts AS (
  SELECT run_id, batch_id, dataset_id, event_time AS failed_at, message AS error,
    row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) AS r
  FROM ev WHERE kind = 'run_failed'
)
SELECT f.run_id, f.batch_id, f.dataset_id, f.failed_at, f.error,
  EXISTS (SELECT 1 FROM ev WHERE ev.run_id = f.run_id AND ev.kind = 'validation_failed')
    AS validation_failed
FROM firsts f WHERE r = 1
"""

LATEST_SUMMARIES = """
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM model_calls WHERE stage = 'summary'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, cik ORDER BY called_at DESC, call_id DESC)
    AS r
  FROM calls
)
SELECT dataset_id, cik, coalesce(response, '') AS summary FROM ranked WHERE r = 1
"""
