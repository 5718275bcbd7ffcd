"""Missing shares and row counts of panels, on a few rows with results worked out by hand."""

from riskloom.operators.quality import panel_null_fractions, table_shape
from tests.conftest import statement_frame


def test_missing_shares_count_non_finite_amounts_and_repeated_rows(spark):
    full = {"cik": 1, "ddate": "2024-12-31", "revenue": 5.0, "debt": 0.0, "name": "A"}
    rows = statement_frame(spark, [full, full, full | {"revenue": float("nan"), "cik": None},
                                   full | {"revenue": float("-inf"), "name": None}])
    shares = {r.column_name: r.null_fraction for r in panel_null_fractions(rows).collect()}
    assert len(shares) == 12
    assert {c: shares[c] for c in ("cik", "ddate", "revenue", "debt", "name", "cogs")} == {
        "cik": 0.25, "ddate": 0.0, "revenue": 0.5, "debt": 0.0, "name": 0.25, "cogs": 1.0}


def test_shape_of_panels_with_and_without_rows(spark):
    rows = statement_frame(spark, [{"cik": 1}, {"cik": 1}, {"cik": None}])
    datasets = spark.createDataFrame([("ds_test", "panel"), ("ds_empty", "panel")],
                                     "dataset_id string, kind string")
    lines = spark.createDataFrame([], "dataset_id string, line_no bigint, text string")
    shape = {r.dataset_id: r for r in table_shape(datasets, rows, lines).collect()}
    assert (shape["ds_test"].row_count, shape["ds_empty"].row_count) == (3, 0)
    assert all(r.column_count == len(r.column_names) for r in shape.values())
