"""CSV upload parsing, validation and conformance on made-up upload lines."""

import datetime as dt

from riskloom.operators.quality import type_conformance, upload_null_fractions, validate_uploads
from riskloom.sources.uploads import ingest

LINES = [  # made up for the test
    "﻿name,cik,ddate,revenue,net_income,debt,equity,assets,cash_flow,fy\r",
    '"Acme, Inc.",00042,1/2/2023," 1.5e3 ",N/A,NaN,(500),"1,234",7,2023\r',
    '"Say ""hi""",42,2023-12-31,inf,-5,,,,,\r',
    "Bad Date Co,43,31/02/2023,100,1,1,1,1,1\r",
    ",,,,,,,,,\r",
    "",
]


def _lines(spark):
    return spark.createDataFrame([("up", i, t) for i, t in enumerate(LINES)],
                                 "dataset_id string, line_no bigint, text string")


def test_ingest(spark):
    rows = {r.line_no: r for r in ingest(_lines(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].name == "Acme, Inc." and rows[1].cik == 42
    assert rows[1].ddate == dt.date(2023, 2, 1) and rows[1].revenue == 1500.0
    assert rows[1].net_income is None and rows[1].debt is None and rows[1].equity is None
    assert rows[1].assets is None and rows[1].cash_flow == 7.0
    assert rows[2].name == 'Say "hi"' and rows[2].revenue is None and rows[2].net_income == -5.0
    assert rows[3].ddate is None
    assert rows[4].cik is None and rows[4].name is None


def test_validate_and_conformance(spark):
    v = validate_uploads(_lines(spark)).collect()[0]
    assert v.status == "failed" and v.errors == ["Invalid date format"]
    assert v.row_count == 4 and v.column_count == 10
    bad = {r.column_name: r.bad_values for r in type_conformance(_lines(spark)).collect()}
    assert bad["net_income"] == 1 and bad["equity"] == 1 and bad["assets"] == 1
    assert bad["debt"] == 0 and bad["revenue"] == 0 and bad["ddate"] == 1 and bad["name"] == 0
    nulls = {r.column_name: r.null_fraction for r in upload_null_fractions(_lines(spark)).collect()}
    assert nulls["fy"] == 0.75 and nulls["cik"] == 0.25
