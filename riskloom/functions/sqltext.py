"""Building blocks for SQL text.

Operators are written as Spark SQL over DataFrame parameters
(``spark.sql(text, rows=df)``): one statement is parsed and analysed in the JVM
in a single call, where composing the same plan from Python column objects
would cost thousands of round trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

EPS_SQL = "1e-6D"
INF_SQL = "double('inf')"


def lit(s: str | None) -> str:
    """A SQL string literal."""
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def dbl(x: float) -> str:
    return f"{float(x)!r}D"


def finite(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) AND abs({c}) != {INF_SQL} THEN {c} END"


def ratio(num: str, den: str) -> str:
    """num / (den + 1e-6), NULL for a NULL operand or a zero divisor."""
    return f"try_divide({num}, {den} + {EPS_SQL})"


def run_sql(text: str, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with each ``{name}`` bound to the DataFrame passed as ``name``."""
    spark = next(iter(frames.values())).sparkSession
    return spark.sql(text, **frames)
