"""Assessments that people ask for: single companies, or whole datasets by a free-text request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sqltext import run_sql
from ..operators.insights import threshold_label_sql
from ..session import fresh_path
from ..sources import tables
from ..sources.sinks import write_table
from .batch import assessable_rows
from .pipeline import RiskPipeline

DEFAULT_LOOKBACK, DEFAULT_THRESHOLD = 3, 70
LARGEST_SETTING = 100
RESULTS = ("company", "risk_score", "risk_level", "drivers", "is_anomaly", "confidence_score", "decision")


def request_settings(datasets: DataFrame) -> DataFrame:
    """What each dataset's free-text request asks for, as ``(dataset_id, cik, lookback, threshold)``.

    Numbers are unbroken runs of digits, and the case of words doesn't matter.  The lookback is the
    first number from 1 to 100 after "lookback" or "window", the threshold likewise after
    "threshold", "alert" or "cut-off".  The company is the first number of up to 10 digits after
    "CIK", else the first of 7 to 10 digits anywhere; without one, all companies are meant.
    """

    def after(words: str) -> str:
        rest = f"regexp_extract(coalesce(request, ''), '(?is)(?:{words})(.*)$', 1)"
        return f"regexp_extract_all({rest}, '[0-9]+', 0)"

    def setting(words: str, default: int) -> str:
        numbers = f"transform({after(words)}, x -> try_cast(x AS decimal(38, 0)))"
        return f"CAST(coalesce(get(filter({numbers}, x -> x BETWEEN 1 AND {LARGEST_SETTING}), 0), {default}) AS int)"

    anywhere = "regexp_extract_all(coalesce(request, ''), '[0-9]+', 0)"
    return run_sql(f"""
SELECT dataset_id,
  CAST(coalesce(get(filter({after('cik')}, x -> length(x) <= 10), 0),
                get(filter({anywhere}, x -> length(x) BETWEEN 7 AND 10), 0)) AS bigint) AS cik,
  {setting('lookback|window', DEFAULT_LOOKBACK)} AS lookback,
  {setting('threshold|alert|cut-off', DEFAULT_THRESHOLD)} AS threshold
FROM {{d}}""", d=datasets)


def not_found_sql(cik: str) -> str:
    return f"concat('No rows found for CIK ', coalesce(string({cik}), 'NULL'))"


def assess_requests(spark: SparkSession, base: str) -> DataFrame:
    """Run every dataset's request with its own settings; one row for each assessed company.

    Datasets are assessed apart from each other but in one job, the length of the trailing window
    being a column.  A dataset that fails its validation, or lacks the company that it was asked
    for, gives one row with the error and stops nothing else.
    """
    datasets = tables.datasets(spark, base)
    settings = write_table(request_settings(datasets), fresh_path(spark, "request_settings"))
    rows, outcomes = assessable_rows(spark, base)
    known = write_table(outcomes.select("dataset_id", "status", "error"), fresh_path(spark, "request_outcomes"))
    runs = settings.join(known, "dataset_id").withColumnRenamed("error", "failure")
    p = RiskPipeline(rows.join(settings.select("dataset_id", "lookback"), "dataset_id"), lookback="lookback")

    named = runs.where("cik IS NOT NULL").select("dataset_id", "cik")
    whole = runs.where("cik IS NULL").select("dataset_id")
    # Stored, since they are read twice: for the records, and to tell which datasets have none.
    verdicts = write_table(p.verdicts.join(whole, "dataset_id", "left_semi").select(
        "dataset_id", "cik", *RESULTS).unionByName(p.verdicts_for(named).select("dataset_id", "cik", *RESULTS)),
        fresh_path(spark, "request_verdicts"))
    found = runs.where("status = 'success'").withColumnRenamed("cik", "wanted").join(verdicts, "dataset_id")
    missing = runs.join(found.select("dataset_id").distinct(), "dataset_id", "left_anti").where(
        "status = 'failed' OR cik IS NOT NULL")
    nothing = [F.lit(None).cast(verdicts.schema[c].dataType).alias(c) for c in RESULTS]
    records = found.select(
        "dataset_id", "cik", "lookback", "threshold", F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("error"), *RESULTS,
        F.expr(threshold_label_sql("risk_score", "threshold")).alias("threshold_label")).unionByName(missing.select(
            "dataset_id", "cik", "lookback", "threshold", F.lit("error").alias("status"),
            F.expr(f"CASE WHEN status = 'failed' THEN failure ELSE {not_found_sql('cik')} END").alias("error"),
            *nothing, F.lit(None).cast("string").alias("threshold_label")))
    try:
        return write_table(records, fresh_path(spark, "request_assessments"))
    finally:
        p.unpersist()


def assess_targets(spark: SparkSession, base: str) -> DataFrame:
    """Assess each requested company against its whole dataset; written as one record a request.

    Unknown companies are reported as errors and never stop the job.
    """
    requests = tables.target_requests(spark, base)
    p = RiskPipeline(tables.statement_rows(spark, base).join(
        requests.select("dataset_id").distinct(), "dataset_id", "left_semi"))
    wanted = requests.select("dataset_id", "cik").where(F.col("cik").isNotNull()).distinct()
    results = ("company", "risk_score", "risk_level", "drivers", "is_anomaly", "anomaly_score", "m_score",
               "confidence_score", "decision")
    out = requests.join(p.verdicts_for(wanted).select("dataset_id", "cik", *results), ["dataset_id", "cik"], "left")
    found = F.col("risk_level").isNotNull()
    records = out.select(
        "request_id", "dataset_id", "cik", F.when(found, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(~found, F.expr(not_found_sql("cik"))).alias("error"), *results)
    try:
        return write_table(records, fresh_path(spark, "target_assessments"))
    finally:
        p.unpersist()
