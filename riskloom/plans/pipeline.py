"""The assessment pipeline over a statement table, with shared intermediate results.

``RiskPipeline`` builds each intermediate once.  Stages that feed several
branches (the feature table, the fitted forests and the raw scores) are written
as parquet tables below the session's checkpoint folder and read back: each is
computed once, its lineage is cut, and a lost executor only costs re-reading.
The per-dataset statistics are small; they are cached and broadcast after a
row-count check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles
from ..operators import forest as forest_ops
from ..operators.assessment import (ASSESSMENT_COLUMNS, anomaly_inputs, rule_risk_table,
                                     verdict_table)
from ..operators.explanations import feature_contributions
from ..operators.statements import (ANOMALY_FEATURES, COMPANY, dataset_stats, feature_table, fill_indices,
                                    filled_moments, small_side)
from ..session import delete_path, fresh_path


class RiskPipeline:
    """Lazy, memoised stages of the assessment of every company in ``rows``.

    ``rows`` has the statement_rows schema (``dataset_id`` keys the datasets).
    """

    def __init__(self, rows: DataFrame, *, lookback: int | str = 3, ffill: bool = True,
                 approx_medians: bool = False, seed: int = forest_ops.SEED,
                 n_trees: int = forest_ops.N_TREES, max_samples: int = forest_ops.MAX_SAMPLES,
                 contamination: float = forest_ops.CONTAMINATION):
        self.rows = rows
        self.lookback = lookback
        self.ffill = ffill
        self.approx_medians = approx_medians
        self.seed = seed
        self.n_trees = n_trees
        self.max_samples = max_samples
        self.contamination = contamination
        self._written: list[str] = []

    def _materialize(self, df: DataFrame, stage: str) -> DataFrame:
        path = fresh_path(df.sparkSession, f"pipeline/{stage}")
        # Ratios and scores hardly repeat, so a dictionary of their values is built in vain.
        plain = {f"parquet.enable.dictionary#{f.name}": "false" for f in df.schema
                 if f.dataType.typeName() == "double"}
        df.write.mode("overwrite").options(**plain).parquet(path)
        self._written.append(path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def features(self) -> DataFrame:
        """Feature table, persisted: it feeds the statistics, the forest and the rules."""
        df = feature_table(self.rows, lookback=self.lookback, ffill=self.ffill)
        return self._materialize(df, "features")

    @cached_property
    def stats(self) -> DataFrame:
        return dataset_stats(self.features, approx=self.approx_medians)

    @cached_property
    def moments(self) -> DataFrame:
        """Per-dataset fill statistics: cached, counted and broadcast when small."""
        return small_side(filled_moments(self.stats))

    @cached_property
    def filled(self) -> DataFrame:
        """Features with filled indices, M-score and per-dataset fill statistics."""
        return fill_indices(self.features.join(self.moments, "dataset_id", "left"))

    @cached_property
    def manipulation(self) -> DataFrame:
        return self.filled.select(*COMPANY, "seq", "ddate", "curr_gm", "prev_gm", "dsri", "gmi",
                                  "sgi", "tata", "m_score")

    @cached_property
    def latest(self) -> DataFrame:
        """Each company's latest row with features and filled indices."""
        return self.filled.where(F.col("is_latest"))

    @cached_property
    def rule_scores(self) -> DataFrame:
        return rule_risk_table(self.latest)

    @cached_property
    def anomaly_rows(self) -> DataFrame:
        """Filled and standardised anomaly features, with the dataset row count; written
        once, read by the forest fit and by the scoring."""
        rows = anomaly_inputs(self.filled).select(
            *COMPANY, "seq", "is_latest", "rows", *ANOMALY_FEATURES, *forest_ops.Z_COLUMNS)
        return self._materialize(rows, "anomaly_rows")

    @cached_property
    def forests(self) -> DataFrame:
        """The fitted trees, packed in one row per dataset."""
        trees = forest_ops.fit_forest(self.anomaly_rows, n_trees=self.n_trees,
                                      max_samples=self.max_samples, seed=self.seed)
        return self._materialize(trees, "forest")

    @cached_property
    def forest(self) -> DataFrame:
        """The fitted trees, a row for each."""
        return forest_ops.tree_rows(self.forests)

    @cached_property
    def raw(self) -> DataFrame:
        return self._materialize(
            forest_ops.raw_scores(self.anomaly_rows, self.forests, self.moments), "raw_scores")

    @cached_property
    def anomaly_scores(self) -> DataFrame:
        return forest_ops.anomaly_scores(self.raw, self.contamination)

    @cached_property
    def offsets(self) -> DataFrame:
        return forest_ops.score_offsets(self.raw, self.contamination)

    @cached_property
    def explanations(self) -> DataFrame:
        """What each feature adds to the anomaly score of the flagged rows."""
        flagged = self.anomaly_scores.where("anomaly_flag = -1").select(*COMPANY, "seq")
        rows = self._materialize(self.anomaly_rows.join(flagged, [*COMPANY, "seq"], "left_semi"), "flagged_rows")
        return feature_contributions(rows, self.forests, self.moments, self.offsets)

    @cached_property
    def signals(self) -> DataFrame:
        """Anomaly score and flag of each company's latest row."""
        return (self.anomaly_scores.where(F.col("is_latest"))
                    .select(*COMPANY, "anomaly_score", "anomaly_flag"))

    @cached_property
    def verdicts(self) -> DataFrame:
        """Latest rows with the full verdict (wide)."""
        return verdict_table(self.latest, self.signals)

    def verdicts_for(self, companies: DataFrame) -> DataFrame:
        """Verdicts of the given companies (``dataset_id, cik``), each judged by its own past.

        The anomaly features that a company's rows lack are filled with medians over its own rows,
        then with those of the dataset, before the dataset's forest scores them.  All else comes
        from the whole dataset.
        """
        rows = self.filled.join(companies, list(COMPANY), "left_semi")
        long = rows.select(*COMPANY, *ANOMALY_FEATURES).unpivot(
            list(COMPANY), list(ANOMALY_FEATURES), "feature", "value")
        own = exact_quantiles(long, [*COMPANY, "feature"], {"med": 0.5}).groupBy(*COMPANY).pivot(
            "feature", list(ANOMALY_FEATURES)).agg(F.first("med"))
        own = own.select(*COMPANY, *[F.col(f).alias(f"own_{f}") for f in ANOMALY_FEATURES])
        rows = rows.join(own, list(COMPANY), "left").withColumns(
            {f"med_{f}": F.coalesce(f"own_{f}", f"med_{f}") for f in ANOMALY_FEATURES})
        inputs = anomaly_inputs(rows.drop(*[f"own_{f}" for f in ANOMALY_FEATURES]))
        scored = forest_ops.with_scores(
            forest_ops.raw_scores(inputs, self.forests, self.moments), self.offsets)
        signals = scored.where("is_latest").select(*COMPANY, "anomaly_score", "anomaly_flag")
        return verdict_table(self.latest.join(companies, list(COMPANY), "left_semi"), signals)

    @cached_property
    def assessment(self) -> DataFrame:
        return self.verdicts.select(*ASSESSMENT_COLUMNS)

    def unpersist(self) -> None:
        """Drop cached statistics and delete the tables this pipeline wrote."""
        if "moments" in self.__dict__:
            self.__dict__["moments"].unpersist()
        for path in self._written:
            delete_path(self.rows.sparkSession, path)
        self._written.clear()
