"""Batch assessment of every dataset: validate each, assess the valid ones, record failures.

One Spark job serves the whole batch.  Panels and the uploads that pass
validation are combined into one statement table keyed by ``dataset_id``; every
window, median and forest of the assessment is per dataset, so datasets never
mix and one failed dataset never stops the others.

Storage layout below ``store`` (one folder per batch; a new batch starts empty):

* ``assessments`` - the assessment rows of every successful dataset, partitioned by ``run_id``
* ``outcomes``    - one row per dataset: status, error, companies
* ``failures``    - the failed datasets with their error
* ``summary``     - JSON: total, succeeded, failed, start and end of the batch

Every folder is written with ``overwrite``, so rerunning a stopped batch with the
same ``batch_id`` repeats it completely and loses no dataset.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import validate_uploads
from ..session import fresh_path, work_path
from ..sources import tables
from ..sources.sinks import write_json_records, write_table
from ..sources.uploads import REQUIRED_COLUMNS, ingest
from .pipeline import RiskPipeline

# The decisions of an assessment, by the name of their column in the report.
DECISIONS = {"confirmed": "Confirmed Risk", "financial": "Financial Risk", "hidden": "Hidden Risk", "stable": "Stable"}

_EMPTY_UPLOAD_ERROR = "Missing columns: [" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"


def dataset_outcomes(datasets: DataFrame, validation: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per dataset: status, first error and the number of assessable companies."""
    companies = (rows.where(F.col("cik").isNotNull() & F.col("ddate").isNotNull())
                     .groupBy("dataset_id").agg(F.countDistinct("cik").alias("companies")))
    joined = (datasets.select("dataset_id", "kind")
                      .join(validation.select("dataset_id", "status", "errors"), "dataset_id", "left")
                      .join(companies, "dataset_id", "left"))
    is_panel = F.col("kind") == "panel"
    status = F.when(is_panel, F.lit("success")).otherwise(F.coalesce("status", F.lit("failed")))
    error = F.when(is_panel | (status == "success"), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("errors")[0], F.lit(_EMPTY_UPLOAD_ERROR)))
    return joined.select("dataset_id", "kind", status.alias("status"), error.alias("error"),
                         F.when(status == "success", F.coalesce("companies", F.lit(0)))
                          .cast("long").alias("companies"))


def assessable_rows(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The statement rows of all panels and of the uploads that pass validation, and the outcome of
    every dataset (see :func:`dataset_outcomes`).

    The uploads are read several times afterwards, so their lines are checked and parsed once and stored.
    """
    lines = tables.upload_lines(spark, base)
    validation = write_table(validate_uploads(lines), fresh_path(spark, "upload_validation"))
    passed = validation.where(F.col("status") == "success").select("dataset_id")
    uploaded = write_table(ingest(lines).join(passed, "dataset_id", "left_semi").drop("line_no"),
                           fresh_path(spark, "valid_uploads"))
    rows = tables.statement_rows(spark, base).unionByName(
        uploaded.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
    return rows, dataset_outcomes(tables.datasets(spark, base), validation, rows)


def assess_datasets(spark: SparkSession, base: str, batch_id: str | None = None,
                    store: str | None = None) -> DataFrame:
    """Run a batch over all datasets and return the per-dataset outcomes as stored."""
    batch_id = batch_id or uuid.uuid4().hex
    store = store or work_path(spark, "batches", batch_id)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    rows, outcomes = assessable_rows(spark, base)
    outcomes = write_table(outcomes, f"{store}/outcomes")
    pipeline = RiskPipeline(rows)
    try:
        assessed = pipeline.assessment.withColumn(
            "run_id", F.concat(F.lit(batch_id + ":"), F.col("dataset_id")))
        # The whole folder is replaced, so a dataset that fails on a rerun keeps no old rows.  The
        # rows of a run are gathered in few files, and those of a large one split over tasks.
        (assessed.hint("rebalance", "run_id").write.mode("overwrite")
                 .option("partitionOverwriteMode", "static").partitionBy("run_id").parquet(f"{store}/assessments"))
    finally:
        pipeline.unpersist()
    write_table(outcomes.where(F.col("status") == "failed")
                        .select(F.lit(batch_id).alias("batch_id"), "dataset_id", "kind", "error"),
                f"{store}/failures")
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed")).select(
        F.lit(batch_id).alias("batch_id"), "total", "succeeded", "failed",
        F.lit(started).cast("timestamp_ntz").alias("started_at"),
        F.lit(ended).cast("timestamp_ntz").alias("ended_at"))
    write_json_records(summary, f"{store}/summary")
    return outcomes


def subtotals(assessed: DataFrame, datasets: DataFrame) -> DataFrame:
    """Companies and decisions by owner, kind of dataset and risk level, with every subtotal.

    A column that is summed over is NULL.  Companies are first counted within each dataset, so the
    subtotals are made from few rows.
    """
    counted = assessed.groupBy("dataset_id", "risk_level").agg(
        F.count("*").alias("companies"), F.sum("risk_score").alias("score"),
        *[F.count_if(F.col("decision") == label).alias(name) for name, label in DECISIONS.items()])
    parts = counted.join(datasets.select("dataset_id", "owner", "kind"), "dataset_id")
    return parts.cube("owner", "kind", "risk_level").agg(
        F.countDistinct("dataset_id").alias("datasets"), F.sum("companies").alias("companies"),
        *[F.sum(name).alias(name) for name in DECISIONS],
        (F.sum("score") / F.sum("companies")).alias("mean_risk_score"))


def decision_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """The batch report's counts of all assessed companies, panels and valid uploads alike."""
    rows, _ = assessable_rows(spark, base)
    pipeline = RiskPipeline(rows)
    try:
        return write_table(subtotals(pipeline.assessment, tables.datasets(spark, base)),
                           fresh_path(spark, "decision_subtotals"))
    finally:
        pipeline.unpersist()
