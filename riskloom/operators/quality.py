"""Data validation and profiling: missing shares, duplicates, shapes, column summaries,
quartile-fence outliers and the upload quality gate.

Every profile is one aggregation pass with a map-side partial phase; per-column
results come from a wide aggregate unpivoted afterwards, or from a long
(unpivoted) view when a per-column statistic must be joined back to the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import finite, py_list_literal, unix_day_seconds
from ..functions.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles
from ..sources.tables import AMOUNTS, NUMERIC_COLUMNS, STATEMENT_COLUMNS, spread
from ..sources.uploads import (REQUIRED_COLUMNS, header_columns, long_fields, parse_by_name,
                               parse_cik, parse_date, split_uploads, is_non_finite_word,
                               parse_amount)
from .statements import small_side

PANEL_COLUMN_NAMES = (*STATEMENT_COLUMNS, "loaded_at")
DUPLICATE_LIMIT = 0.1


def _missing(c: str):
    col = F.col(c)
    if c in AMOUNTS:
        return finite(col).isNull()
    return col.isNull()


def panel_null_fractions(rows: DataFrame) -> DataFrame:
    """Share of missing values per dataset and statement column (NaN/inf count as missing)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.sum(_missing(c).cast("long")).alias(c) for c in STATEMENT_COLUMNS]
    wide = rows.groupBy("dataset_id").agg(*aggs)
    long = wide.unpivot(["dataset_id", "__rows"], list(STATEMENT_COLUMNS), "column_name", "missing")
    return long.select("dataset_id", "column_name",
                       (F.col("missing") / F.col("__rows")).alias("null_fraction"))


def upload_null_fractions(lines: DataFrame) -> DataFrame:
    """Share of missing values per upload and header column over its data rows."""
    headers, data = split_uploads(lines)
    columns = header_columns(headers)
    values = long_fields(data, columns)
    parsed = parse_by_name(F.col("column_name"), F.col("value"))
    missing = values.groupBy("dataset_id", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.coalesce(parsed, F.lit("")) == "").cast("long")).alias("missing"))
    return (columns.join(missing, ["dataset_id", "column_name"], "left")
                   .select("dataset_id", "column_name",
                           F.try_divide(F.col("missing"), F.col("rows")).cast("double")
                            .alias("null_fraction")))


def duplicate_rate(rows: DataFrame, limit: float = DUPLICATE_LIMIT) -> DataFrame:
    """Rows minus distinct rows per dataset, with the high-duplicate warning flag.

    The first aggregation groups identical rows (its map-side phase collapses
    copies before the shuffle, so a heavily repeated row is no hot key).
    """
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    out = groups.groupBy("dataset_id").agg(
        F.sum("__copies").alias("rows"),
        F.sum(F.col("__copies") - 1).alias("duplicate_rows"))
    rate = F.col("duplicate_rows") / F.col("rows")
    return out.select("dataset_id", "rows", "duplicate_rows", rate.alias("duplicate_rate"),
                      (rate > limit).alias("high_duplicates"))


def _numeric_long(rows: DataFrame) -> DataFrame:
    wide = spread(rows).select("dataset_id", *[finite(F.col(c).cast("double")).alias(c)
                                       for c in NUMERIC_COLUMNS])
    return wide.unpivot(["dataset_id"], list(NUMERIC_COLUMNS), "column_name", "value")


def _quantiles(long: DataFrame, keys, probs, approx: bool, accuracy: int) -> DataFrame:
    if approx:
        return approx_quantiles(long, keys, probs, accuracy=accuracy)
    return exact_quantiles(long, keys, probs)


def numeric_summary(rows: DataFrame, *, approx: bool = False,
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per dataset and numeric column."""
    long = _numeric_long(rows)
    v = F.col("value")
    keys = ["dataset_id", "column_name"]
    moments = long.groupBy(*keys).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    qs = _quantiles(long, keys, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, approx, accuracy)
    return moments.join(qs, keys, "left").select(*keys, "count", "mean", "std", "min", "p25",
                                                  "p50", "p75", "max")


def iqr_outliers(rows: DataFrame, *, k: float = 1.5, approx: bool = False,
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quartile fences per dataset and numeric column and the count of values outside them."""
    long = _numeric_long(rows)
    keys = ["dataset_id", "column_name"]
    v = F.col("value")
    fences = _quantiles(long, keys, {"p25": 0.25, "p75": 0.75}, approx, accuracy)
    groups = long.select(*keys).distinct()
    fences = groups.join(fences, keys, "left")
    iqr = F.col("p75") - F.col("p25")
    outside = (v < F.col("p25") - F.lit(k) * iqr) | (v > F.col("p75") + F.lit(k) * iqr)
    counts = (long.join(small_side(fences), keys, "inner")
                  .groupBy(*keys, "p25", "p75")
                  .agg(F.count_if(F.coalesce(outside, F.lit(False))).alias("outliers")))
    return counts.select(*keys, "p25", "p75", "outliers")


def categorical_summary(rows: DataFrame, column: str = "name") -> DataFrame:
    """count, unique, top (most frequent, ties to the smallest value) and freq of a text column."""
    per_value = rows.groupBy("dataset_id", F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"))
    present = F.col("value").isNotNull()
    best = F.min(F.when(present, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v"))))
    agg = per_value.groupBy("dataset_id").agg(
        F.coalesce(F.sum(F.when(present, F.col("cnt"))), F.lit(0)).alias("count"),
        F.count("value").alias("unique"), best.alias("__top"))
    return agg.select("dataset_id", F.lit(column).alias("column_name"),
                      F.col("count").cast("long").alias("count"),
                      F.col("unique").cast("long").alias("unique"),
                      F.col("__top.v").alias("top"), (-F.col("__top.neg")).alias("freq"))


def date_summary(rows: DataFrame, *, approx: bool = False) -> DataFrame:
    """count, mean, min, quartiles and max of the period-end dates, in epoch seconds."""
    long = rows.select("dataset_id", unix_day_seconds("ddate").alias("value"))
    v = F.col("value")
    moments = long.groupBy("dataset_id").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean_s"), F.min(v).alias("min_s"),
        F.max(v).alias("max_s"))
    qs = _quantiles(long, ["dataset_id"], {"p25_s": 0.25, "p50_s": 0.5, "p75_s": 0.75}, approx,
                    DEFAULT_ACCURACY)
    return moments.join(qs, "dataset_id", "left").select(
        "dataset_id", "count", "mean_s", "min_s", "p25_s", "p50_s", "p75_s", "max_s")


def approx_company_counts(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog estimates of distinct companies and periods."""
    period = F.when(F.col("cik").isNotNull() & F.col("ddate").isNotNull(),
                    F.struct("cik", "ddate"))
    return rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("cik", rsd).alias("companies"),
        F.approx_count_distinct(period, rsd).alias("periods"))


def panel_table_shape(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("row_count"))


def upload_table_shape(lines: DataFrame) -> DataFrame:
    headers, data = split_uploads(lines)
    counts = data.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("row_count"))
    return headers.join(counts, "dataset_id", "left").select(
        "dataset_id", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.col("header").alias("column_names"))


def table_shape(datasets: DataFrame, rows: DataFrame, lines: DataFrame) -> DataFrame:
    panels = panel_table_shape(rows)
    uploads = upload_table_shape(lines)
    panel_names = F.array(*[F.lit(c) for c in PANEL_COLUMN_NAMES])
    out = (datasets.select("dataset_id", "kind")
                   .join(panels.withColumnRenamed("row_count", "p_rows"), "dataset_id", "left")
                   .join(uploads.withColumnRenamed("row_count", "u_rows"), "dataset_id", "left"))
    is_panel = F.col("kind") == "panel"
    names = F.when(is_panel, panel_names).otherwise(
        F.coalesce(F.col("column_names"), F.array().cast("array<string>")))
    rows_ = F.when(is_panel, F.coalesce("p_rows", F.lit(0))).otherwise(F.coalesce("u_rows", F.lit(0)))
    return out.select("dataset_id", "kind", rows_.cast("long").alias("row_count"),
                      F.size(names).alias("column_count"), names.alias("column_names"))


def type_conformance(lines: DataFrame) -> DataFrame:
    """Per upload and statement column in its header: non-empty fields and fields that do not parse."""
    headers, data = split_uploads(lines)
    columns = header_columns(headers).where(F.col("column_name").isin(*STATEMENT_COLUMNS))
    values = long_fields(data, columns)
    v = F.col("value")
    name = F.col("column_name")
    non_empty = F.coalesce(F.trim(v) != "", F.lit(False))
    parsed_null = (F.when(name == "cik", parse_cik(v).isNull())
                    .when(name == "ddate", parse_date(v).isNull())
                    .when(name == "name", F.lit(False))
                    .otherwise(parse_amount(v).isNull() & ~is_non_finite_word(v)))
    counts = values.groupBy("dataset_id", "column_name").agg(
        F.count_if(non_empty).alias("non_empty"),
        F.count_if(non_empty & parsed_null).alias("bad_values"))
    return (columns.join(counts, ["dataset_id", "column_name"], "left")
                   .select("dataset_id", "column_name",
                           F.coalesce("non_empty", F.lit(0)).cast("long").alias("non_empty"),
                           F.coalesce("bad_values", F.lit(0)).cast("long").alias("bad_values")))


def validate_uploads(lines: DataFrame, limit: float = DUPLICATE_LIMIT) -> DataFrame:
    """The quality gate per upload: status, row and column counts, errors and warnings."""
    headers, data = split_uploads(lines)
    bound = data.join(headers, "dataset_id", "inner")
    # Parsed value of every header field, unknown fields as text: the duplicate key.
    key = F.transform(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("f")),
                      lambda z: parse_by_name(z["h"], z["f"]))
    # Header fields beyond the line's fields count as NULL.
    padded = F.concat(key, F.array_repeat(F.lit(None).cast("string"),
                                          F.greatest(F.lit(0), F.size("header") - F.size("fields"))))
    pos = F.array_position(F.col("header"), F.lit("ddate")).cast("int")
    raw_date = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
    bad_date = F.coalesce(raw_date != "", F.lit(False)) & parse_date(raw_date).isNull()
    keyed = bound.select("dataset_id", F.slice(padded, 1, F.size("header")).alias("key"),
                         bad_date.alias("bad_date"))
    per_key = keyed.groupBy("dataset_id", "key").agg(F.count(F.lit(1)).alias("copies"),
                                                     F.max(F.col("bad_date").cast("int")).alias("bd"))
    stats = per_key.groupBy("dataset_id").agg(
        F.sum("copies").alias("row_count"), F.sum(F.col("copies") - 1).alias("dups"),
        F.max("bd").alias("any_bad_date"))
    out = headers.join(stats, "dataset_id", "left")
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
                       lambda c: ~F.array_contains(F.col("header"), c))
    missing_error = F.when(F.size(missing) > 0,
                           F.concat(F.lit("Missing columns: "), py_list_literal(missing)))
    date_error = F.when(~F.array_contains(F.col("header"), F.lit("ddate"))
                        | (F.coalesce(F.col("any_bad_date"), F.lit(0)) == 1),
                        F.lit("Invalid date format"))
    errors = F.array_compact(F.array(missing_error, date_error))
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    rate = F.try_divide(F.coalesce(F.col("dups"), F.lit(0)).cast("double"), rows.cast("double"))
    warnings = F.when(F.coalesce(rate > limit, F.lit(False)), F.array(F.lit("High duplicate rows"))) \
                .otherwise(F.array().cast("array<string>"))
    return out.select("dataset_id",
                      F.when(F.size(errors) > 0, F.lit("failed")).otherwise(F.lit("success"))
                       .alias("status"),
                      rows.alias("row_count"), F.size("header").alias("column_count"),
                      errors.alias("errors"), warnings.alias("warnings"))
