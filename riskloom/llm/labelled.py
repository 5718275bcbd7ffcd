"""Bounded training samples of labelled documents, and models fitted on them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

PER_CLASS = 3000
CLASS_BYTES = 32 << 20

Model = TypeVar("Model")


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of all ids that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id",
                    text_column: str = "text", per_class: int = PER_CLASS,
                    class_bytes: int = CLASS_BYTES) -> DataFrame:
    """About ``per_class`` texts of label 0 and as many of label 1, or all if there are fewer, as
    ``(id, label, text)``.

    Rows are picked by a hash of their id, evenly over the whole table.  Where texts are long, fewer
    are drawn: a label's texts stop once they hold ``class_bytes`` bytes.  Held-out ids and rows
    without an id, a label or a text are left out.  Repeated rows count as often as they occur,
    within both limits.
    """
    known = labels.where(~held_out(id_column) & F.col(label).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label).alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000.0
    wanted = [f"(label = {value} AND draw < {per_class / size!r})" for value, size in sizes.items()]
    picked = known.withColumn("draw", draw).where(" OR ".join(wanted) or "false")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(picked), "id").where("text IS NOT NULL")
    before = Window.partitionBy("label").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum(F.octet_length("text")).over(before), F.lit(0))
    return rows.withColumn("held", held).where(F.col("held") < class_bytes).select(
        "id", "label", F.col("text").cast("binary").alias("text"))


def fitted(sample: DataFrame, fit: Callable[[list[bytes], np.ndarray], Model]) -> Model:
    """The model that ``fit`` makes of the sample's texts and labels, in order of id.

    It runs in one task, which the sample's limits keep small; only the model comes to the driver.
    """
    ship_package(sample.sparkSession)

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts) or [pd.DataFrame({"id": [], "label": [], "text": []})])
        rows = rows.sort_values("id", kind="stable")
        model = fit([bytes(t) for t in rows["text"]], rows["label"].to_numpy(np.int64))
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    found = sample.repartition(1).mapInPandas(learn, "model binary").first()
    return pickle.loads(found["model"]) if found else fit([], np.zeros(0, np.int64))
