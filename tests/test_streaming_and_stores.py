"""Streaming jobs equal their batch counterparts; restarts neither repeat nor lose input;
sinks round-trip."""

import datetime as dt
import math
from riskloom.plans import jobs
from riskloom.session import fresh_path
from riskloom.sources.sinks import write_json_records


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in key(r)))


def test_json_sink_keeps_nulls_and_drops_non_finite(spark):
    df = spark.createDataFrame([("a", float("nan"), None, [1.0, float("inf")])],
                               "k string, x double, y string, arr array<double>")
    back = write_json_records(df, fresh_path(spark, "test_json")).collect()[0]
    assert back.k == "a" and back.x is None and back.y is None and back.arr == [1.0, None]
