"""Free-text requests: their settings, and runs with windows of different length."""

import pytest

from riskloom.operators.statements import feature_table
from riskloom.plans import requests
from riskloom.plans.requests import assess_requests, request_settings
from riskloom.sources import tables
from riskloom.sources.sinks import write_table
from tests.conftest import statement_frame


@pytest.mark.parametrize("request_text, expected", [
    (None, (None, 3, 70)),
    ("", (None, 3, 70)),
    ("CIK: 0000320193, lookback of 5 periods, threshold 60", (320193, 5, 60)),
    ("Trailing WINDOW 500 or rather 12; ALERT at 0, no, 80.", (None, 12, 80)),
    ("window 12x7 cut-off=100%", (None, 12, 100)),
    ("cik 12345678901 then 42", (42, 3, 70)),
    ("report 123456 and 7654321 and 87654321", (7654321, 3, 70)),
    ("12345678 was flagged, see cik", (12345678, 3, 70)),
    ("threshold\n55 lookback -4", (None, 4, 55)),
    ("lookback 999999999999999999999999999999999999999999 101", (None, 3, 70)),
])
def test_settings_in_a_request(spark, request_text, expected):
    row = request_settings(spark.createDataFrame([("d", request_text)], "dataset_id string, request string")).first()
    assert (row["cik"], row["lookback"], row["threshold"]) == expected


def history(dataset, cik, revenues, **more):
    return [dict(dataset_id=dataset, cik=cik, ddate=f"{2010 + i}-12-31", revenue=r, net_income=r * 0.2, assets=900.0,
                 liabilities=10.0, debt=1.0, equity=100.0, cash_flow=r * 0.2, receivables=10.0, cogs=5.0,
                 name=f"{dataset} {cik}", **more) for i, r in enumerate(revenues)]


def test_window_length_from_a_column_equals_a_fixed_one(spark):
    revenues = [10.0, 20.0, 20.0, 5.0, 40.0, 41.0, 42.0, 43.0]
    rows = statement_frame(spark, 2 * history("a", 1, revenues) + history("b", 1, revenues))
    lengths = spark.createDataFrame([("a", 5), ("b", 2)], "dataset_id string, lookback int")
    keys = ["dataset_id", "cik", "seq", "revenue_volatility", "revenue_trend"]
    got = feature_table(rows.join(lengths, "dataset_id"), lookback="lookback").select(*keys)
    for dataset, length in (("a", 5), ("b", 2)):
        own = rows.where(f"dataset_id = '{dataset}'")
        assert sorted(got.where(f"dataset_id = '{dataset}'").collect()) == sorted(
            feature_table(own, lookback=length).select(*keys).collect())


def test_runs_with_their_own_settings(spark, tmp_path):
    """The same history is volatile within five periods, but not within three."""
    swing = [10.0, 20.0, 40.0, 41.0, 42.0, 43.0]
    rows = [row for name in ("short", "long", "named", "lost") for row in history(name, 7, swing)]
    rows += history("named", 8, swing)
    statement_frame(spark, rows).write.parquet(tables.table_path(str(tmp_path), "statement_rows"))
    spark.createDataFrame([("broken", 0, "cik,name"), ("broken", 1, "1,A")],
                          "dataset_id string, line_no bigint, text string").write.parquet(
        tables.table_path(str(tmp_path), "upload_lines"))
    asked = [("short", "panel", "alert 5"), ("long", "panel", "lookback 5, alert 5"), ("named", "panel", "CIK 8"),
             ("lost", "panel", "CIK 9"), ("broken", "csv", "CIK 1"), ("bare", "panel", None)]
    spark.createDataFrame(asked, "dataset_id string, kind string, request string").write.parquet(
        tables.table_path(str(tmp_path), "datasets"))
    found = {r["dataset_id"]: r for r in assess_requests(spark, str(tmp_path)).collect()}
    volatile = "High revenue volatility"
    assert set(found) == {"short", "long", "named", "lost", "broken"}
    assert volatile not in found["short"]["drivers"] and volatile in found["long"]["drivers"]
    assert found["long"]["risk_score"] == found["short"]["risk_score"] + 10
    assert [found[d]["threshold_label"] for d in ("long", "named")] == ["ABOVE THRESHOLD", "WITHIN THRESHOLD"]
    assert (found["named"]["cik"], found["named"]["company"]) == (8, "named 8")
    assert (found["lost"]["status"], found["lost"]["error"]) == ("error", "No rows found for CIK 9")
    assert found["broken"]["error"].startswith("Missing columns: ['ddate', 'revenue'")
    assert found["broken"]["risk_score"] is None and found["broken"]["cik"] == 1


def test_statements_are_not_scored_again_for_the_records(spark, tmp_path, monkeypatch, capsys):
    def explained(df, path):
        df.explain()
        scored.append("FlatMapCoGroups" in capsys.readouterr().out)
        return write_table(df, path)

    scored = []
    monkeypatch.setattr(requests, "write_table", explained)
    statement_frame(spark, history("named", 8, [10.0, 20.0, 40.0])).write.parquet(
        tables.table_path(str(tmp_path), "statement_rows"))
    spark.createDataFrame([], "dataset_id string, line_no bigint, text string").write.parquet(
        tables.table_path(str(tmp_path), "upload_lines"))
    spark.createDataFrame([("named", "panel", "CIK 8")], "dataset_id string, kind string, request string").write.parquet(
        tables.table_path(str(tmp_path), "datasets"))
    assert [r["cik"] for r in assess_requests(spark, str(tmp_path)).collect()] == [8]
    assert scored.count(True) == 1 and not scored[-1]
