"""Access to the tables of a data folder: one parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AMOUNTS = ("revenue", "net_income", "assets", "liabilities", "debt", "equity",
           "cash_flow", "receivables", "cogs")
STATEMENT_COLUMNS = ("cik", "ddate", *AMOUNTS, "name")
NUMERIC_COLUMNS = ("cik", *AMOUNTS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def statement_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "statement_rows")


def upload_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "upload_lines")


def datasets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "datasets")


def target_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "target_requests")


def model_calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_calls")


def run_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_events")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over all cores when it has fewer partitions than the
    cluster's parallelism (a small input read from one or two files), so that
    CPU-heavy per-row work that follows uses every core.  Large inputs already
    have many partitions and pass through unchanged, without a shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
