"""Companies against their peers, statements against their restatements, medians against estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quantiles import approx_quantiles, exact_quantiles
from ..functions.ranks import medians, value_ranks
from ..functions.sqltext import run_sql
from ..operators.statements import COMPANY, INDICES, build_panel, feature_table, small_side
from ..sources import tables
from ..sources.tables import AMOUNTS
from .pipeline import RiskPipeline

PEER_METRICS = ("profit_margin", "revenue_growth", "debt_to_equity", "cash_flow_ratio")


def peer_positions(latest: DataFrame, metrics: tuple[str, ...] = PEER_METRICS) -> DataFrame:
    """Where each company's latest metrics stand among all companies of its dataset.

    ``latest`` has one row for each company.  ``percentile`` is the share of peers with a smaller
    value, so equal values get equal percentiles; it says nothing about good or bad.  Companies
    without a value are no peers and have a NULL percentile.
    """
    long = latest.select(*COMPANY, *metrics).unpivot(list(COMPANY), list(metrics), "metric", "value")
    keys = ["dataset_id", "metric"]
    ranks = value_ranks(long, keys)
    middle = medians(ranks, keys).withColumnRenamed("total", "peers")
    return long.join(middle, keys, "left").join(
        ranks.select(*keys, "value", "below"), [*keys, "value"], "left").select(
        *COMPANY, "metric", "value", F.coalesce("peers", F.lit(0)).cast("bigint").alias("peers"),
        F.col("median").alias("peer_median"), (F.col("below") / F.col("peers")).alias("percentile"))


def peer_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """Compare every company's margin, growth, leverage and cash-flow ratio with its peers."""
    return peer_positions(feature_table(tables.statement_rows(spark, base)).where("is_latest"))


def statement_versions(rows: DataFrame) -> DataFrame:
    """Of each company's periods the statement first reported (``first``) and the current one
    (``last``), in company order; ``restated`` tells whether an amount differs."""
    row = ", ".join(("loaded_at", *AMOUNTS, "name"))
    def amounts(version: str) -> str:
        return f"struct({', '.join(f'{version}.{a}' for a in AMOUNTS)})"

    return run_sql(f"""
SELECT *, NOT ({amounts('first')} <=> {amounts('last')}) AS restated
FROM (SELECT dataset_id, cik, ddate, min(struct({row})) AS first, max(struct({row})) AS last
      FROM {{p}} GROUP BY dataset_id, cik, ddate)""", p=build_panel(rows))


def restatement_impact(spark: SparkSession, base: str) -> DataFrame:
    """How restated figures changed the risk score of each company that restated a period.

    The panel as first reported and the panel as now known are assessed in one job.  A mark before
    the dataset's name keeps them apart, so each has its own histories and medians.
    """
    versions = statement_versions(tables.statement_rows(spark, base))
    views = versions.select("cik", "ddate", "restated", F.explode(F.array(*[
        F.struct(F.concat(F.lit(mark), "dataset_id").alias("dataset_id"), F.col(version).alias("row"))
        for mark, version in (("o", "first"), ("c", "last"))])).alias("v"))
    # A company has one row for each period here.  Its history can be gathered before anything else, and
    # neither load times nor names are needed to order it.
    p = RiskPipeline(views.select("v.dataset_id", "cik", "ddate", *[f"v.row.{a}" for a in AMOUNTS], "restated")
                     .repartition(*COMPANY).withColumns({"name": F.lit(None).cast("string"),
                                                         "loaded_at": F.lit(None).cast("timestamp_ntz")}))

    def unmarked(table: DataFrame) -> DataFrame:
        return table.withColumns({
            "view": F.substring("dataset_id", 1, 1), "dataset_id": F.expr("substring(dataset_id, 2)")})

    scores = unmarked(p.rule_scores)

    def scored(view: str, prefix: str) -> DataFrame:
        return scores.where(F.col("view") == view).select(*COMPANY, *[
            F.col(c).alias(f"{prefix}_{name}") for c, name in (
                ("risk_score", "score"), ("risk_level", "level"), ("drivers", "drivers"))])

    restated = unmarked(p.features.where("restated")).where("view = 'c'").groupBy(*COMPANY).agg(F.count("*").alias("restated_periods"))
    return restated.join(scored("o", "original"), list(COMPANY)).join(
        scored("c", "current"), list(COMPANY)).withColumn(
        "score_change", F.col("current_score") - F.col("original_score"))


def compared_medians(features: DataFrame, columns: tuple[str, ...] = INDICES) -> DataFrame:
    """Exact and approximate medians of the columns for each dataset, and how far they are apart.

    ``rank_error`` is the distance, as a share of all values, from the middle to the nearest rank
    that the approximate median holds; a repeated value holds all its ranks.
    """
    keys, middle = ["dataset_id", "index_name"], {"median": 0.5}
    long = features.select("dataset_id", *columns).unpivot(["dataset_id"], list(columns), "index_name", "value")
    exact = exact_quantiles(long, keys, middle).withColumnRenamed("median", "exact_median")
    approx = small_side(approx_quantiles(long, keys, middle).withColumnRenamed("median", "approx_median"))
    counts = long.join(approx, keys, "left").groupBy(*keys, "approx_median").agg(
        F.count("*").alias("rows"), F.count("value").alias("non_null"),
        F.count_if(F.col("value") < F.col("approx_median")).alias("below"),
        F.count_if(F.col("value") == F.col("approx_median")).alias("equal"))
    # The middle lies between ranks if the number of values is even.
    distance = "greatest(below - (non_null - 1) / 2, (non_null - 1) / 2 - (below + equal - 1), 0)"
    return counts.join(exact, keys, "left").select(
        *keys, "rows", "non_null", (F.col("rows") - F.col("non_null")).alias("missing"), "exact_median",
        "approx_median", F.expr(f"CASE WHEN non_null > 0 THEN CAST({distance} AS double) / non_null END").alias(
            "rank_error"), (F.col("approx_median") - F.col("exact_median")).alias("difference"))


def approx_median_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Exact against approximate medians of the manipulation indices, to choose which one fills
    missing values at a dataset's size."""
    return compared_medians(RiskPipeline(tables.statement_rows(spark, base)).features)
