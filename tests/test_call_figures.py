"""What each model call could see, against a plain loop over all statements loaded before it."""

import datetime as dt
import random

from riskloom.operators.calls import call_figures
from riskloom.sources.tables import AMOUNTS
from tests.conftest import statement_frame

CALLS = "call_id bigint, dataset_id string, cik bigint, stage string, called_at timestamp_ntz"


def _order(row):
    return tuple((v is not None, v) for v in (row.ddate, row.loaded_at, *[row[a] for a in AMOUNTS], row.name))


def test_figures_equal_a_plain_loop(spark):
    rng = random.Random(9)
    start = dt.datetime(2024, 1, 1)
    rows = [dict(dataset_id=rng.choice("ab"), cik=rng.choice((1, 1, 1, 2, None)), revenue=rng.choice((None, 1.0, 2.0)),
                 ddate=rng.choice(("2020-12-31", "2021-12-31", "2022-12-31", None)), name=rng.choice((None, "x", "y")),
                 loaded_at=start + dt.timedelta(hours=rng.randrange(60))) for _ in range(400)]
    calls = [(i, rng.choice("abc"), rng.choice((1, 2, 3)), "summary", start + dt.timedelta(hours=rng.randrange(-2, 70)))
             for i in range(120)]
    table = statement_frame(spark, rows + rows[:20])
    got = call_figures(spark.createDataFrame(calls, CALLS).repartition(3), table)
    assert got.columns == ["call_id", "dataset_id", "cik", "stage", "called_at", "ddate", "loaded_at", *AMOUNTS,
                           "rows_seen", "outdated"]
    found = {r["call_id"]: r for r in got.collect()}
    assert len(found) == len(calls) == got.count()
    panel = [r for r in table.collect() if r.cik is not None and r.ddate is not None]
    for call, dataset, cik, stage, called_at in calls:
        own = [r for r in panel if (r.dataset_id, r.cik) == (dataset, cik)]
        seen = [r for r in own if r.loaded_at < called_at]
        r = found[call]
        assert (r.stage, r.called_at, r.rows_seen) == (stage, called_at, len(seen))
        if not seen:
            assert r.ddate is r.loaded_at is r.revenue is r.outdated is None
            continue
        best, latest = max(seen, key=_order), max(own, key=_order)
        assert (r.ddate, r.loaded_at, r.revenue) == (best.ddate, best.loaded_at, best.revenue)
        assert r.outdated == ((best.ddate, best.revenue) != (latest.ddate, latest.revenue))
