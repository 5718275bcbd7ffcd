"""Statement panel, per-row financial features and earnings-manipulation indices.

A company is ``(dataset_id, cik)``.  Its rows are ordered by ``ddate``,
``loaded_at``, the nine amounts in table order and ``name`` (ascending, NULLs
first), so ties on the period end are settled the same way under any
partitioning and a later-loaded restatement comes last.

``feature_table`` computes everything that depends on a company's own history:
identical rows are grouped first, then one exchange by company and one sort
serve every window.  Statistics that span a whole dataset (medians,
means, spreads) come from a single ``GROUP BY dataset_id`` aggregate with a
map-side partial phase, joined back through ``attach_dataset_stats``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import approx_quantiles, exact_quantiles
from ..functions.sqltext import EPS_SQL, finite, ratio, run_sql
from ..sources.tables import AMOUNTS
from .long_history import ROWS_PER_SLICE, long_companies, sliced_history

COMPANY = ("dataset_id", "cik")
ROW_ORDER = ("ddate", "loaded_at", *AMOUNTS, "name")
INDICES = ("dsri", "gmi", "sgi", "tata")
ANOMALY_FEATURES = ("dsri", "gmi", "sgi", "tata", "debt_to_equity", "profit_margin")
# Beneish-style proxy weights of the four indices, in index order.
M_SCORE_WEIGHTS = {"dsri": 0.9, "gmi": 0.5, "sgi": 0.7, "tata": 1.2}
# Broadcast a statistics table only up to this estimated size (16 bytes per cell).
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_CELL_BYTES = 16

_PARTITION = "PARTITION BY dataset_id, cik"
_ORDER = "ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in ROW_ORDER)


def _windows() -> str:
    return (f"WINDOW w AS ({_PARTITION} {_ORDER}),\n"
            f"  upto AS ({_PARTITION} {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),\n"
            f"  whole AS ({_PARTITION} {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING "
            f"AND UNBOUNDED FOLLOWING)")


def sanitize_amounts(rows: DataFrame, amounts: tuple[str, ...] = AMOUNTS) -> DataFrame:
    """NaN and infinite amounts become NULL; every other column is copied unchanged."""
    cols = [f"{finite(f'`{c}`')} AS `{c}`" if c in amounts else f"`{c}`" for c in rows.columns]
    return run_sql(f"SELECT {', '.join(cols)} FROM {{rows}}", rows=rows)


def build_panel(rows: DataFrame) -> DataFrame:
    """Sanitised statement rows that can be placed in a company history."""
    return sanitize_amounts(rows).where("cik IS NOT NULL AND ddate IS NOT NULL")


# Copies of one row expanded per task.
COPIES_PER_CHUNK = 100_000


# The longest trailing window when the length comes from a column.
MAX_LOOKBACK = 100


def feature_table(rows: DataFrame, *, lookback: int | str = 3, ffill: bool = True,
                  copies_per_chunk: int = COPIES_PER_CHUNK,
                  rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Every panel row with its features, raw manipulation indices and company aggregates.

    Added columns: ``seq`` (1-based position in the company history), ``n``
    (company row count), ``is_latest``, ``prev_revenue``, ``revenue_growth``,
    ``profit_margin``, ``debt_to_equity``, ``cash_flow_ratio``,
    ``liability_ratio``, ``filled_revenue``, ``pct`` (change of the filled
    revenue), ``revenue_volatility`` and ``revenue_trend`` over the last
    ``lookback`` rows, ``stability_score`` over the whole history, ``curr_gm``,
    ``prev_gm`` and the unfilled indices ``dsri``, ``gmi``, ``sgi``, ``tata``.

    ``lookback`` may name a column of ``rows`` that has the same value, from 1 to
    ``MAX_LOOKBACK``, on all rows of a company.

    The history windows run over distinct rows with copy counts, so a company
    made of a huge group of repeated rows does not land in one task.
    Exact copies of a row are adjacent in company order, so every per-row value
    of the j-th copy follows from its distinct row: its previous row is the
    previous distinct row for j = 1 and the row itself afterwards; its change of
    filled revenue is the distinct row's change for j = 1 and ``f / f - 1``
    afterwards; its trailing frame is the tail of the expanded sequence before
    the distinct row followed by the copies so far.  Where a company has many
    rows, copies are grouped map-side before the shuffle, and large copy groups are
    expanded in chunks spread over tasks; otherwise one shuffle by company serves
    the grouping and all windows.  A company with more than ``rows_per_slice`` rows is handled in
    slices (see ``long_history``).
    """
    L = lookback if isinstance(lookback, str) else int(lookback)
    base_cols = list(rows.columns)

    def last(arr: str, k: int) -> str:
        return f"slice({arr}, greatest(size({arr}) - {k} + 1, 1), {k})"

    clean = ", ".join(f"{finite(c)} AS {c}" if c in AMOUNTS else c for c in base_cols)
    # Only a company of many rows can have a large copy group or need slices; most tables have none.
    crowded = long_companies(rows, min(copies_per_chunk, rows_per_slice))
    distinct = run_sql(f"""
SELECT {', '.join(base_cols)}, count(1) AS copies
FROM (SELECT {clean} FROM {{rows}} WHERE cik IS NOT NULL AND ddate IS NOT NULL)
GROUP BY {', '.join(base_cols)}""", rows=rows.repartition(*COMPANY) if crowded is None else rows)
    filled = "last(revenue, true) OVER upto" if ffill else "revenue"
    tail_len = MAX_LOOKBACK - 1 if isinstance(L, str) else max(L - 1, 0)
    tail = (last(f"concat(array(p), array_repeat(z, CAST(least(copies, {L}) - 1 AS INT)))",
                 tail_len) if tail_len else "CAST(array() AS ARRAY<DOUBLE>)")
    before = (last(f"flatten(collect_list(own_tail) OVER (PARTITION BY dataset_id, cik {_ORDER} "
                   f"ROWS BETWEEN {tail_len} PRECEDING AND 1 PRECEDING))", tail_len)
              if tail_len else "CAST(array() AS ARRAY<DOUBLE>)")
    long = None if crowded is None else long_companies(rows, rows_per_slice)
    usual = distinct if long is None else distinct.join(long, list(COMPANY), "left_anti")
    per_distinct = run_sql(f"""
WITH step1 AS (
  SELECT *,
    coalesce(sum(copies) OVER (PARTITION BY dataset_id, cik {_ORDER}
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_n,
    sum(copies) OVER whole AS n,
    (lead(1) OVER w) IS NULL AS is_last,
    lag(revenue) OVER w AS prev_revenue_d,
    {filled} AS filled_revenue,
    {ratio('revenue - cogs', 'revenue')} AS curr_gm,
    lag({ratio('revenue - cogs', 'revenue')}) OVER w AS prev_gm_d,
    {ratio('receivables', 'revenue')} AS rr,
    lag({ratio('receivables', 'revenue')}) OVER w AS prev_rr_d
  FROM {{d}}
  {_windows()}
),
step2 AS (
  SELECT *,
    try_divide(filled_revenue, lag(filled_revenue) OVER w) - 1.0D AS p,
    try_divide(filled_revenue, filled_revenue) - 1.0D AS z,
    (lag(filled_revenue) OVER w = 0 AND filled_revenue != 0) AS zero_jump
  FROM step1
  {_windows()}
),
step3 AS (
  SELECT *, {tail} AS own_tail FROM step2
)
SELECT *,
  {before} AS tail_before,
  count(p) OVER whole AS n_p, avg(p) OVER whole AS mean_p, var_pop(p) OVER whole AS var_p,
  sum(CASE WHEN z IS NOT NULL THEN copies - 1 ELSE 0 END) OVER whole AS n_z,
  max(CAST(zero_jump AS INT)) OVER whole AS any_jump
FROM step3
{_windows()}""", d=usual)
    if long is not None:
        per_distinct = per_distinct.unionByName(sliced_history(
            distinct.join(long, list(COMPANY), "left_semi"), ROW_ORDER, ffill=ffill, own_tail=tail,
            tail_len=tail_len, last=last, rows_per_slice=rows_per_slice))
    expanded = per_distinct.where(f"copies <= {int(copies_per_chunk)}").selectExpr(
        "*", "explode(sequence(1, CAST(copies AS INT))) AS j")
    if crowded is not None:
        chunked = (per_distinct.where(f"copies > {int(copies_per_chunk)}")
                   .selectExpr("*", f"explode(sequence(0, CAST((copies - 1) DIV {int(copies_per_chunk)} "
                                    f"AS INT))) AS chunk")
                   .repartition("dataset_id", "cik", "before_n", "chunk")
                   .selectExpr("* EXCEPT (chunk)",
                               f"explode(sequence(chunk * {int(copies_per_chunk)} + 1, CAST(least("
                               f"(chunk + 1) * {int(copies_per_chunk)}, copies) AS INT))) AS j"))
        expanded = expanded.unionByName(chunked)
    frame = "filter(" + last(f"concat(tail_before, array(p), array_repeat(z, CAST(least(j - 1, "
                             f"{L}) AS INT)))", L) + ", x -> x IS NOT NULL)"
    total = "CAST(n_p + n_z AS DOUBLE)"
    m2 = f"(n_p * var_p + mean_p * mean_p * n_p * try_divide(n_z, {total}))"
    spread = (f"CASE WHEN any_jump = 1 THEN 0.0D WHEN n_p + n_z < 2 OR n_p = 0 THEN 0.0D "
              f"ELSE sqrt(try_divide({m2}, {total} - 1.0D)) END")
    out = run_sql(f"""
SELECT *,
  CASE WHEN size(vals) >= 2 THEN sqrt(aggregate(vals, 0.0D, (a, x) -> a + (x - mean_v) * (x - mean_v))
                                      / (size(vals) - 1)) END AS revenue_volatility,
  CASE WHEN size(vals) >= 1 THEN mean_v END AS revenue_trend
FROM (
  SELECT *, try_divide(aggregate(vals, 0.0D, (a, x) -> a + x), size(vals)) AS mean_v
  FROM (
    SELECT *, {frame} AS vals,
      CAST(before_n + j AS INT) AS seq,
      is_last AND j = copies AS is_latest,
      CASE WHEN j = 1 THEN prev_revenue_d ELSE revenue END AS prev_revenue,
      CASE WHEN j = 1 THEN prev_gm_d ELSE curr_gm END AS prev_gm,
      CASE WHEN j = 1 THEN prev_rr_d ELSE rr END AS prev_rr,
      CASE WHEN j = 1 THEN p ELSE z END AS pct,
      greatest(0.0D, 1.0D - {spread}) AS stability_score
    FROM {{e}}
  )
)""", e=expanded)
    return run_sql(f"""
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
FROM {{o}}""", o=out)


def m_score_sql(prefix: str = "") -> str:
    """0.9*dsri + 0.5*gmi + 0.7*sgi + 1.2*tata, NULL when any index is NULL."""
    return " + ".join(f"{w!r}D * {prefix}{k}" for k, w in M_SCORE_WEIGHTS.items())


def dataset_stats(features: DataFrame, *, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per dataset, for each anomaly feature before filling: median, count, mean,
    population variance, min and max, plus the dataset row count.

    Medians are exact (interpolated) unless ``approx``.
    """
    aggs = ["count(1) AS rows"]
    for f in ANOMALY_FEATURES:
        aggs += [f"count({f}) AS k_{f}", f"avg({f}) AS mean_{f}", f"var_pop({f}) AS var_{f}",
                 f"min({f}) AS min_{f}", f"max({f}) AS max_{f}"]
    stats = run_sql(f"SELECT dataset_id, {', '.join(aggs)} FROM {{f}} GROUP BY dataset_id", f=features)
    long = features.select("dataset_id", *ANOMALY_FEATURES).unpivot(
        ["dataset_id"], list(ANOMALY_FEATURES), "feature", "value")
    keys, middle = ["dataset_id", "feature"], {"med": 0.5}
    med = approx_quantiles(long, keys, middle, accuracy=accuracy) if approx \
        else exact_quantiles(long, keys, middle)
    wide = med.groupBy("dataset_id").pivot("feature", list(ANOMALY_FEATURES)).agg(F.first("med"))
    wide = wide.select("dataset_id", *[F.col(f).alias(f"med_{f}") for f in ANOMALY_FEATURES])
    return stats.join(wide, "dataset_id", "left")


def filled_moments(stats: DataFrame) -> DataFrame:
    """Median, mean and population standard deviation of each median-filled feature.

    Combines the non-NULL moments with ``rows - k`` copies of the median
    (Chan's parallel variance update), so no second pass is needed.
    """
    cols = ["dataset_id", "rows"]
    for f in ANOMALY_FEATURES:
        k, n = f"CAST(k_{f} AS DOUBLE)", "CAST(rows AS DOUBLE)"
        mean = f"(({k} * mean_{f} + ({n} - {k}) * med_{f}) / {n})"
        m2 = (f"({k} * var_{f} + (med_{f} - mean_{f}) * (med_{f} - mean_{f}) * {k} * ({n} - {k})"
              f" / {n})")
        const = f"least(min_{f}, med_{f}) = greatest(max_{f}, med_{f})"
        cols += [f"med_{f}",
                 f"CASE WHEN k_{f} > 0 THEN {mean} END AS fmean_{f}",
                 f"CASE WHEN k_{f} = 0 THEN NULL WHEN {const} THEN 0.0D "
                 f"ELSE sqrt({m2} / {n}) END AS fsd_{f}"]
    return run_sql(f"SELECT {', '.join(cols)} FROM {{s}}", s=stats)


def small_side(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Cache a statistics table and mark it for broadcast when its measured row count
    times its width stays under ``max_bytes``; beyond that the join shuffles."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    estimate = df.count() * max(1, len(df.columns)) * _CELL_BYTES
    return F.broadcast(df) if estimate <= max_bytes else df


def attach_dataset_stats(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Join per-dataset statistics to rows (broadcast after a size check)."""
    return features.join(small_side(stats), "dataset_id", "left")


def fill_indices(df: DataFrame) -> DataFrame:
    """Replace NULL indices by the dataset medians (columns ``med_*`` must be present)
    and add the M-score of the filled indices."""
    cols = [f"coalesce({c}, med_{c}) AS {c}" if c in INDICES else f"`{c}`" for c in df.columns]
    filled = run_sql(f"SELECT {', '.join(cols)} FROM {{d}}", d=df)
    return filled.selectExpr("*", f"{m_score_sql()} AS m_score")
