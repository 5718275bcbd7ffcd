"""Why the isolation forest finds a statement unusual: Shapley values of its features.

A feature's contribution is the change of the anomaly score when the feature takes the statement's
value instead of the dataset's median, averaged over all orders in which the features can do so.
The forest scores every subset of the six features, 64 rows for each flagged statement; as at most
2 % of a dataset is flagged, that costs about as much as scoring the dataset once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import lit, run_sql
from .assessment import anomaly_inputs
from .forest import Z_COLUMNS, Trees, beside_trees, tree_scores
from .statements import ANOMALY_FEATURES, small_side

MIDDLE_COLUMNS = tuple(f"middle_{z}" for z in Z_COLUMNS)
# Statements whose subsets are scored at once.
_CHUNK = 256
_SCHEMA = "dataset_id string, cik long, seq int, empty double, full double, shares array<double>"


def shapley_values(values: np.ndarray, middles: np.ndarray, score) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of the middles, score of the values, and each feature's part in the difference.

    ``values`` and ``middles`` have a row for each case and a column for each feature; ``score``
    maps such rows to numbers.
    """
    cases, features = values.shape
    subsets = np.arange(1 << features)
    inside = (subsets[:, None] >> np.arange(features) & 1).astype(bool)
    mixed = np.where(inside[None], values[:, None], middles[:, None])
    scores = score(mixed.reshape(-1, features)).reshape(cases, len(subsets))
    sizes = inside.sum(axis=1)
    weights = np.array([1 / (features * math.comb(features - 1, n)) for n in range(features)])
    shares = np.empty((cases, features))
    for feature in range(features):
        without = subsets[~inside[:, feature]]
        shares[:, feature] = (scores[:, without | 1 << feature] - scores[:, without]) @ weights[sizes[without]]
    return scores[:, 0], scores[:, -1], shares


def _explain(rows: pd.DataFrame, trees: Trees | None) -> pd.DataFrame:
    out = rows[["dataset_id", "cik", "seq"]]
    values, middles = (rows[list(c)].to_numpy(dtype=float) for c in (Z_COLUMNS, MIDDLE_COLUMNS))
    parts = [shapley_values(values[i:i + _CHUNK], middles[i:i + _CHUNK], lambda x: tree_scores(x, trees))
             for i in range(0, 0 if trees is None else len(rows), _CHUNK)]
    if not parts:
        return out.head(0).assign(empty=0.0, full=0.0, shares=None)
    empty, full, shares = (np.concatenate(x) for x in zip(*parts, strict=True))
    return out.assign(empty=empty, full=full, shares=list(shares))


def feature_contributions(flagged: DataFrame, trees: DataFrame, moments: DataFrame, offsets: DataFrame) -> DataFrame:
    """One row per statement of ``flagged`` and feature, with the feature's ``contribution``.

    ``flagged`` has the filled and standardised anomaly features and ``rows``; ``moments`` and
    ``offsets`` are those that the forest was fitted with.  Features that a dataset lacks altogether
    are left out.
    """
    unknown = moments.withColumns({f: F.lit(None).cast("double") for f in ANOMALY_FEATURES})
    # A statement without any feature is filled and standardised like all others: the medians remain.
    middle = anomaly_inputs(unknown).select("dataset_id", *[F.col(f).alias(f"med_{f}") for f in ANOMALY_FEATURES], *[
        F.col(z).alias(m) for z, m in zip(Z_COLUMNS, MIDDLE_COLUMNS, strict=True)])
    rows = flagged.join(small_side(middle), "dataset_id")
    found = beside_trees(rows, trees, moments, _explain, _SCHEMA, columns=(*Z_COLUMNS, *MIDDLE_COLUMNS))
    cases = ", ".join(f"struct({lit(f)} AS feature, {f} AS value, med_{f} AS median, shares[{i}] AS contribution)"
                      for i, f in enumerate(ANOMALY_FEATURES))
    return run_sql(f"""
SELECT dataset_id, cik, seq, case.feature, case.value, case.median, case.contribution, baseline, anomaly_score
FROM (
  SELECT dataset_id, cik, seq, empty - offset AS baseline, full - offset AS anomaly_score,
    explode(array({cases})) AS case
  FROM {{rows}} JOIN {{found}} USING (dataset_id, cik, seq) JOIN {{offsets}} USING (dataset_id)
) WHERE case.median IS NOT NULL""", rows=rows, found=found, offsets=offsets)
