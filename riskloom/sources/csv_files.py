"""Statement CSV files read directly: header row, quoted text, day-first dates.

Headers differ between files in order and number, and a CSV scan binds columns by position.  The
scan therefore reads every column as text, header rows included, and a file is never split, so the
first row that a task meets of a file names the columns of all that follow.  One pass over the
folder is enough, and nothing about single files passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import STATEMENT_COLUMNS
from .uploads import parse_value

# Columns that a file may have; a file with more stops the read.
MAX_COLUMNS = 60

_NAMED = ("dataset_id", *STATEMENT_COLUMNS)
_BOUND = "file_name string, " + ", ".join(f"{c} string" for c in _NAMED) + ", extra map<string, string>"


def read_financials(spark: SparkSession, path: str, dataset_id: str | None = None,
                    max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Typed statement rows from the CSV files at ``path`` (a file, a folder with all below, or a glob).

    Every field belongs to the column that its own file's header names, with the typing rules of
    analyst uploads.  Absent columns, empty fields and fields that a short row lacks are NULL; text
    is kept as it is, line breaks in quotes included.  Columns of other names are kept as text in
    ``extra``, which is NULL if there are none.  Of two columns with one name the first counts.

    ``dataset_id`` is the argument, else the file's own column, else the file's name, so a folder
    of files becomes a set of datasets.  Comma-only lines are kept as all-NULL rows.
    """
    ship_package(spark)
    columns = [f"_c{i}" for i in range(max_columns + 1)]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in columns))
                .option("multiLine", True).option("escape", '"').option("recursiveFileLookup", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    bound = raw.select("_metadata.file_path", *columns).mapInArrow(_bind, _BOUND)
    source = F.lit(dataset_id) if dataset_id else F.coalesce(F.nullif("dataset_id", F.lit("")), "file_name")
    return bound.select(source.alias("dataset_id"), *[
        parse_value(c, F.nullif(c, F.lit(""))).alias(c) for c in STATEMENT_COLUMNS], "extra")


def _bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by column name.  The rows of a file arrive together and in order, its header first."""
    path, header = None, []
    for batch in batches:
        low = 0
        for high in pc.run_end_encode(batch.column(0)).run_ends.to_pylist():
            rows = batch.slice(low, high - low)
            low = high
            if rows.column(0)[0].as_py() != path:
                path, header = rows.column(0)[0].as_py(), _header(rows)
                rows = rows.slice(1)
            if rows.num_rows:
                yield _named(rows, unquote(path.rsplit("/", 1)[-1]).removesuffix(".csv"), header)


def _header(rows: pa.RecordBatch) -> list[str]:
    names = [column[0].as_py() for column in rows.columns[1:]]
    if names[-1] is not None:
        raise ValueError(f"{rows.column(0)[0].as_py()} has more than {len(names) - 1} columns")
    names[0] = names[0] and names[0].removeprefix("﻿")
    return names


def _named(rows: pa.RecordBatch, file_name: str, header: list[str | None]) -> pa.RecordBatch:
    n, missing = rows.num_rows, pa.nulls(rows.num_rows, pa.string())
    known = [rows.column(header.index(name) + 1) if name in header else missing for name in _NAMED]
    other = {name: rows.column(i + 1) for i, name in reversed(list(enumerate(header)))
             if name and name not in _NAMED}
    extra = pa.nulls(n, pa.map_(pa.string(), pa.string()))
    if other:
        by_row = np.arange(n * len(other)).reshape(len(other), n).T.ravel()
        values = pa.concat_arrays(list(other.values())).take(pa.array(by_row))
        extra = pa.MapArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(other),
                                        pa.array(list(other) * n), values)
    return pa.RecordBatch.from_arrays([pa.repeat(file_name, n), *known, extra],
                                      names=["file_name", *_NAMED, "extra"])
