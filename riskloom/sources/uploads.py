"""Analyst CSV uploads held as text lines: header binding and typed parsing.

An upload is the set of ``upload_lines`` rows of one ``dataset_id``; line 0 is
its header.  Parsing runs entirely in JVM expressions:

* a leading byte-order mark and a trailing carriage return are dropped from
  every line, and lines that are then empty are skipped;
* fields split on commas outside double quotes; a quoted field loses its quotes
  and doubled quotes become one;
* header names bind fields by exact name in any order; unknown names are
  ignored; absent columns, missing trailing fields and empty fields are NULL;
* ``cik``: decimal digits (leading zeros allowed); ``ddate``: ``d/M/yyyy`` with
  1-2 digit day and month, else ``yyyy-MM-dd``, impossible dates NULL;
  amounts: decimal or exponent numbers with surrounding white space ignored,
  NaN and infinities NULL; ``name``: the field text unchanged.

The header table (one row per upload) is joined to the data lines by
``dataset_id``; it is small and Spark broadcasts it when its measured size
allows, otherwise the join is a skew-aware shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import finite
from ..functions.sqltext import lit
from .tables import AMOUNTS, STATEMENT_COLUMNS, spread

# One CSV field after a separating comma: a quoted field (with any trailing text) or plain text.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'
_QUOTED = r'^"((?:[^"]++|"")*+)"(.*)$'
_DIGITS = r"^[0-9]+$"
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NON_FINITE = r"(?i)^[+-]?(nan|inf|infinity)$"
_OUTER_SPACE = r"^\s+|\s+$"

# Columns whose absence fails validation, in the order they are reported.
REQUIRED_COLUMNS = ("cik", "ddate", "revenue", "net_income", "debt", "equity", "assets",
                    "cash_flow")

TYPED_SCHEMA = ("dataset_id string, line_no bigint, cik bigint, ddate date, "
                + ", ".join(f"{a} double" for a in AMOUNTS) + ", name string")


def clean_line(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, "^\\ufeff", ""), "\r$", "")


def unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _QUOTED, 1)
    rest = F.regexp_extract(field, _QUOTED, 2)
    return F.when(field.rlike(_QUOTED), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)) \
            .otherwise(field)


def split_fields(line: Column) -> Column:
    """CSV fields of one line, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, unquote)


def split_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data): ``headers`` has ``dataset_id, header`` (array of names as
    written); ``data`` has ``dataset_id, line_no, fields`` for each non-empty data line."""
    cleaned = spread(lines).select("dataset_id", "line_no",
                                   clean_line(F.col("text")).alias("line"))
    headers = (cleaned.where(F.col("line_no") == 0)
                      .select("dataset_id", split_fields(F.col("line")).alias("header")))
    data = (cleaned.where((F.col("line_no") > 0) & (F.col("line") != ""))
                   .select("dataset_id", "line_no", split_fields(F.col("line")).alias("fields")))
    return headers, data




def parse_cik(v: Column) -> Column:
    return F.when(v.rlike(_DIGITS), v.try_cast("bigint"))


def parse_date(v: Column) -> Column:
    return F.coalesce(F.when(v.rlike(_DAY_FIRST), F.try_to_date(v, "d/M/yyyy")),
                      F.when(v.rlike(_ISO_DATE), F.try_to_date(v, "yyyy-MM-dd")))


def parse_amount(v: Column) -> Column:
    t = F.regexp_replace(v, _OUTER_SPACE, "")
    return finite(F.when(t.rlike(_NUMBER), t.try_cast("double")))


def is_non_finite_word(v: Column) -> Column:
    return F.regexp_replace(v, _OUTER_SPACE, "").rlike(_NON_FINITE)


def parse_value(name: str, v: Column) -> Column:
    if name == "cik":
        return parse_cik(v)
    if name == "ddate":
        return parse_date(v)
    if name == "name":
        return v
    return parse_amount(v)


def header_positions(headers: DataFrame) -> DataFrame:
    """Per upload, the 1-based position of each statement column in its header (0 if absent)."""
    return headers.selectExpr("dataset_id", "header", *[
        f"CAST(array_position(header, {lit(c)}) AS INT) AS pos_{c}" for c in STATEMENT_COLUMNS])


def typed_rows(bound: DataFrame) -> DataFrame:
    """One typed statement row per data line; ``bound`` carries ``fields`` and the
    ``pos_*`` columns of ``header_positions``.

    Staged projections evaluate each field's extraction, trimming, pattern test
    and cast once (the optimizer keeps stages apart rather than repeat costly
    expressions).
    """
    raw = bound.selectExpr("dataset_id", "line_no", *[
        f"nullif(CASE WHEN pos_{c} > 0 THEN try_element_at(fields, pos_{c}) END, '') AS v_{c}"
        for c in STATEMENT_COLUMNS])
    trimmed = raw.selectExpr("dataset_id", "line_no", *[
        f"regexp_replace(v_{c}, {lit(_OUTER_SPACE)}, '') AS v_{c}" if c in AMOUNTS else f"v_{c}"
        for c in STATEMENT_COLUMNS])
    cast = []
    for c in STATEMENT_COLUMNS:
        v = f"v_{c}"
        if c == "cik":
            cast.append(f"CASE WHEN {v} RLIKE {lit(_DIGITS)} THEN try_cast({v} AS BIGINT) END AS cik")
        elif c == "ddate":
            cast.append(f"coalesce(CASE WHEN {v} RLIKE {lit(_DAY_FIRST)} THEN "
                        f"try_to_date({v}, 'd/M/yyyy') END, CASE WHEN {v} RLIKE {lit(_ISO_DATE)} "
                        f"THEN try_to_date({v}, 'yyyy-MM-dd') END) AS ddate")
        elif c == "name":
            cast.append(f"{v} AS name")
        else:
            cast.append(f"CASE WHEN {v} RLIKE {lit(_NUMBER)} THEN try_cast({v} AS DOUBLE) END AS x_{c}")
    typed = trimmed.selectExpr("dataset_id", "line_no", *cast)
    return typed.selectExpr("dataset_id", "line_no", "cik", "ddate", *[
        f"CASE WHEN NOT isnan(x_{a}) AND abs(x_{a}) != double('inf') THEN x_{a} END AS {a}"
        for a in AMOUNTS], "name")


def ingest(lines: DataFrame) -> DataFrame:
    headers, data = split_uploads(lines)
    return typed_rows(data.join(header_positions(headers), "dataset_id", "inner"))


def header_columns(headers: DataFrame) -> DataFrame:
    """One row per (upload, distinct header name) with its first 1-based position."""
    exploded = headers.select("dataset_id", F.posexplode("header").alias("pos", "column_name"))
    return (exploded.groupBy("dataset_id", "column_name")
                    .agg((F.min("pos") + 1).alias("position")))


def long_fields(data: DataFrame, columns: DataFrame) -> DataFrame:
    """(dataset_id, line_no, column_name, value): each data line's field for each header name."""
    joined = data.join(columns, "dataset_id", "inner")
    value = F.try_element_at(F.col("fields"), F.col("position").cast("int"))
    return joined.select("dataset_id", "line_no", "column_name", value.alias("value"))


def parse_by_name(column_name: Column, value: Column) -> Column:
    """Typed value of a statement column rendered as text (unknown names: the raw text)."""
    v = F.when(value != "", value)
    expr = F.when(column_name == "cik", parse_cik(v).cast("string")) \
            .when(column_name == "ddate", parse_date(v).cast("string")) \
            .when(column_name == "name", v)
    for a in AMOUNTS:
        expr = expr.when(column_name == a, parse_amount(v).cast("string"))
    return expr.otherwise(v)
