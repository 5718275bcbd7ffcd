"""Anomaly models that are kept, and applied to statements that arrive later."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forest as forest_ops
from ..operators.assessment import anomaly_inputs
from ..operators.statements import ANOMALY_FEATURES, dataset_stats, feature_table, small_side
from ..session import fresh_path
from ..sources import tables
from ..sources.sinks import write_table
from .pipeline import RiskPipeline

CUTOFF = dt.datetime(2024, 1, 1)


@dataclass
class AnomalyModel:
    """The fitted forests of all datasets with what later rows need to be scored alike: medians,
    means and spreads of the features, and the score offsets."""

    trees: DataFrame
    moments: DataFrame
    offsets: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        return cls(*[spark.read.parquet(f"{path}/{part}") for part in ("trees", "moments", "offsets")])

    def save(self, path: str) -> AnomalyModel:
        """Store the model below ``path``, a new folder for each version, and return it as stored."""
        for part in ("trees", "moments", "offsets"):
            write_table(getattr(self, part), f"{path}/{part}")
        return self.load(self.trees.sparkSession, path)

    def score(self, features: DataFrame) -> DataFrame:
        """Anomaly score and flag of rows of a feature table, without fitting anything.

        Missing features take the median of these rows in their dataset, else that of the rows
        that the model was fitted on.  Rows of datasets without a forest score 0.
        """
        counted = dataset_stats(features)
        own = small_side(counted.select("dataset_id", "rows", *[
            F.col(f"med_{f}").alias(f"own_{f}") for f in ANOMALY_FEATURES]))
        rows = features.join(own, "dataset_id").join(
            small_side(self.moments.drop("rows")), "dataset_id", "left").withColumns(
            {f"med_{f}": F.coalesce(f"own_{f}", f"med_{f}") for f in ANOMALY_FEATURES})
        inputs = anomaly_inputs(rows.drop(*[f"own_{f}" for f in ANOMALY_FEATURES]))
        raw = forest_ops.raw_scores(inputs, self.trees, own.select("dataset_id", "rows"))
        return forest_ops.with_scores(raw, self.offsets)


def fitted_model(pipeline: RiskPipeline) -> AnomalyModel:
    return AnomalyModel(pipeline.forests, pipeline.moments, pipeline.offsets)


def flagged_shares(rows: DataFrame, cutoff: dt.datetime, model_path: str) -> DataFrame:
    """For each dataset the share of rows that the forest of the last batch flags, in that batch
    and among the rows loaded since ``cutoff``."""
    last = F.coalesce(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    old = RiskPipeline(rows.where(last))
    model = fitted_model(old).save(model_path)
    spark = rows.sparkSession
    features = write_table(feature_table(rows), fresh_path(spark, "drift_features"))

    def flagged(scores: DataFrame, name: str) -> DataFrame:
        return scores.groupBy("dataset_id").agg(F.count_if(F.col("anomaly_flag") == -1).alias(name))

    counts = features.groupBy("dataset_id").agg(
        F.count_if(last).alias("last_rows"), F.count_if(~last).alias("new_rows"))
    found = counts.join(flagged(old.anomaly_scores, "last_flagged"), "dataset_id", "left").join(
        flagged(model.score(features.where(~last)), "new_flagged"), "dataset_id", "left")
    known = found.withColumn("new_flagged", F.expr("IF(last_rows > 0, coalesce(new_flagged, 0), NULL)"))
    return known.selectExpr(
        "*", "try_divide(last_flagged, last_rows) AS last_share", "try_divide(new_flagged, new_rows) AS new_share"
    ).selectExpr("*", "new_share - last_share AS drift")


def forest_drift(spark: SparkSession, base: str, cutoff: dt.datetime = CUTOFF,
                 model_path: str | None = None) -> DataFrame:
    """Watch whether the last batch's anomaly forests still fit the statements that arrive now."""
    return flagged_shares(tables.statement_rows(spark, base), cutoff,
                          model_path or fresh_path(spark, "anomaly_models"))
