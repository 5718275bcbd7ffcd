"""Tables that one run writes for itself in the session's shared folder.

A written table cuts the lineage: when an executor is lost, later stages read the
files again and nothing upstream is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import delete_path, fresh_path


class Scratch:
    """A folder for one run's intermediate tables, each under its own name."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self.path = fresh_path(spark, purpose)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write the table and return it as read from storage."""
        df.write.parquet(f"{self.path}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        for name in names:
            delete_path(self._spark, f"{self.path}/{name}")
