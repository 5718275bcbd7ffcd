"""Company histories too long for one task.

The features of a statement depend on those before it, so a history is normally handled in one
piece.  A very long one is cut into slices by its own order, and what a slice must know of all
earlier ones is carried over as a small state: the last row, the last reported revenue, the number
of rows, and the latest changes of revenue.  Running totals over these states cost one row a slice;
the windows then run within slices, spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import ratio, run_sql
from ..session import fresh_path
from ..sources.sinks import write_table

ROWS_PER_SLICE = 500_000
_KEYS = "dataset_id, cik"


def long_companies(rows: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame | None:
    """The companies with more rows than a slice has, or None."""
    counts = rows.groupBy("dataset_id", "cik").count().where(F.col("count") > rows_per_slice)
    found = counts.where("cik IS NOT NULL").select("dataset_id", "cik")
    return None if found.isEmpty() else found


def sliced_history(distinct: DataFrame, order: tuple[str, ...], *, ffill: bool, own_tail: str, tail_len: int,
                   last: Callable[[str, int], str], rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Distinct rows with copy counts, with everything that follows from their company's history.

    Gives the same columns as the windows over whole companies in ``statements.feature_table``,
    which passes ``own_tail`` (SQL for the latest changes of revenue after a row's copies) and
    ``last`` (SQL for the end of an array).
    """
    spark = distinct.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, fresh_path(spark, f"long_history/{name}"))

    slices = distinct.count() // rows_per_slice + 1
    sliced = stored(distinct.repartitionByRange(slices, "dataset_id", "cik", *order).withColumn(
        "slice", F.spark_partition_id()), "sliced")
    place = f"struct({', '.join(order)})"
    rows = f"PARTITION BY {_KEYS}, slice ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in order)}"
    earlier = f"PARTITION BY {_KEYS} ORDER BY slice ROWS BETWEEN {{}} PRECEDING AND 1 PRECEDING"
    start = stored(run_sql(f"""
SELECT {_KEYS}, slice, sum(held) OVER (PARTITION BY {_KEYS}) AS n,
  coalesce(sum(held) OVER before, 0) AS held_before, last(final) OVER before AS previous,
  last(reported, true) OVER before AS reported_before,
  slice = max(slice) OVER (PARTITION BY {_KEYS}) AS ends
FROM (SELECT {_KEYS}, slice, sum(copies) AS held,
        max_by(struct(revenue, {ratio('revenue - cogs', 'revenue')} AS gm, {ratio('receivables', 'revenue')} AS rr),
               {place}) AS final,
        max_by(revenue, {place}) FILTER (WHERE revenue IS NOT NULL) AS reported
      FROM {{s}} GROUP BY {_KEYS}, slice)
WINDOW before AS ({earlier.format('UNBOUNDED')})""", s=sliced), "start")
    filled = (f"coalesce(last(revenue, true) OVER ({rows} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
              "reported_before)" if ffill else "revenue")
    filled_before = "reported_before" if ffill else "previous.revenue"
    changes = stored(run_sql(f"""
WITH step1 AS (
  SELECT s.*, n, {filled_before} AS filled_before,
    held_before + coalesce(sum(copies) OVER ({rows} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_n,
    ends AND (lead(1) OVER w) IS NULL AS is_last, (lag(1) OVER w) IS NULL AS is_first,
    {filled} AS filled_revenue, previous,
    {ratio('revenue - cogs', 'revenue')} AS curr_gm, {ratio('receivables', 'revenue')} AS rr
  FROM {{s}} s JOIN {{start}} USING ({_KEYS}, slice)
  WINDOW w AS ({rows})
), step2 AS (
  SELECT * EXCEPT (previous, filled_before, is_first),
    IF(is_first, previous.revenue, lag(revenue) OVER w) AS prev_revenue_d,
    IF(is_first, previous.gm, lag(curr_gm) OVER w) AS prev_gm_d,
    IF(is_first, previous.rr, lag(rr) OVER w) AS prev_rr_d,
    IF(is_first, filled_before, lag(filled_revenue) OVER w) AS filled_prev
  FROM step1
  WINDOW w AS ({rows})
), step3 AS (
  SELECT * EXCEPT (filled_prev), try_divide(filled_revenue, filled_prev) - 1.0D AS p,
    try_divide(filled_revenue, filled_revenue) - 1.0D AS z,
    (filled_prev = 0 AND filled_revenue != 0) AS zero_jump
  FROM step2
)
SELECT *, {own_tail} AS own_tail FROM step3""", s=sliced, start=start), "changes")
    totals = run_sql(f"""
SELECT {_KEYS}, count(p) AS n_p, avg(p) AS mean_p, var_pop(p) AS var_p,
  sum(CASE WHEN z IS NOT NULL THEN copies - 1 ELSE 0 END) AS n_z, max(CAST(zero_jump AS INT)) AS any_jump
FROM {{c}} GROUP BY {_KEYS}""", c=changes)
    nothing = "CAST(array() AS array<double>)"
    if not tail_len:
        return changes.drop("slice").withColumn("tail_before", F.expr(nothing)).join(totals, ["dataset_id", "cik"])
    ended = run_sql(f"""
SELECT {_KEYS}, slice, {last('flatten(transform(array_sort(collect_list(struct(back, own_tail))), x -> x.own_tail))',
                             tail_len)} AS tail
FROM (SELECT {_KEYS}, slice, own_tail, -row_number() OVER (PARTITION BY {_KEYS}, slice ORDER BY {', '.join(
          f'{c} DESC NULLS LAST' for c in order)}) AS back FROM {{c}})
WHERE back >= -{tail_len} GROUP BY {_KEYS}, slice""", c=changes)
    tails = stored(run_sql(f"""
SELECT {_KEYS}, slice, {last(f'flatten(collect_list(tail) OVER ({earlier.format(tail_len)}))', tail_len)} AS tail
FROM {{e}}""", e=ended), "tails")
    return run_sql(f"""
SELECT c.* EXCEPT (slice), n_p, mean_p, var_p, n_z, any_jump, {last(
    f'concat(tail, flatten(collect_list(own_tail) OVER ({rows} ROWS BETWEEN {tail_len} PRECEDING AND 1 PRECEDING)))',
    tail_len)} AS tail_before
FROM {{c}} c JOIN {{tails}} USING ({_KEYS}, slice) JOIN {{totals}} USING ({_KEYS})""",
                   c=changes, tails=tails, totals=totals)
