"""Narratives and alerts judged by what was known at the time, against scoring each cut-off apart."""

import datetime as dt
import json
import random

import pytest

from riskloom.functions.rules import NO_RISK_LABEL
from riskloom.operators.assessment import score_rules
from riskloom.operators.claims import narrative_check
from riskloom.operators.statements import feature_table, fill_indices
from riskloom.plans.pipeline import RiskPipeline
from tests.conftest import statement_frame

START = dt.datetime(2024, 1, 1)
AMOUNTS = ("net_income", "assets", "liabilities", "debt", "equity", "cash_flow", "receivables", "cogs")


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up statements that arrive out of order, with gaps, copies and restatements."""
    rng = random.Random(12)
    made = [dict(dataset_id=rng.choice("ab"), cik=rng.choice((1, 1, 1, 2, None)), name=rng.choice((None, "x")),
                 ddate=rng.choice((None, *(f"{y}-12-31" for y in range(2012, 2024)))),
                 revenue=rng.choice((None, None, 0.0, *(rng.uniform(50, 150) for _ in range(5)))),
                 **{a: rng.choice((None, rng.uniform(-20, 100), rng.uniform(0, 100))) for a in AMOUNTS},
                 loaded_at=START + dt.timedelta(hours=rng.randrange(12))) for _ in range(90)]
    return statement_frame(spark, made + made[:15] * 3).repartition(3).cache()


def test_narratives_are_held_against_the_figures_of_their_time(spark, rows):
    said = {"key_risks": ["We see NEGATIVE PROFITABILITY here", 5, None], "key_drivers": ["Declining revenue"]}
    calls = [(i, dataset, cik, stage, START + dt.timedelta(hours=hour), "m", json.dumps(said))
             for i, (dataset, cik, stage, hour) in enumerate(
                 (d, c, s, h) for d in "ac" for c in (1, 2) for s in ("insights", "narrative") for h in (0, 4, 9))]
    calls += [calls[0], (90, "a", 1, "insights", START, "m", "no object"),
              (91, "a", 1, "insights", START, "m", '{"key_risks": "Negative profitability"}')]
    table = spark.createDataFrame(calls, "call_id bigint, dataset_id string, cik bigint, stage string, "
                                         "called_at timestamp_ntz, model string, response string")
    moments = RiskPipeline(rows).moments
    found = {r.call_id: r for r in narrative_check(table, rows, moments).collect()}
    assert set(found) == {*range(24), 91} and found[91].named == []
    for hour in (0, 4, 9):
        known = feature_table(rows.where(rows.loaded_at < START + dt.timedelta(hours=hour))).where("is_latest")
        scored = {(r.dataset_id, r.cik): r.drivers for r in score_rules(
            fill_indices(known.join(moments, "dataset_id"))).collect()}
        for call in calls[:24]:
            if call[4] == START + dt.timedelta(hours=hour):
                r = found[call[0]]
                shown = [d for d in scored.get(call[1:3], []) if d != NO_RISK_LABEL]
                named = ["Negative profitability"] if call[3] == "insights" else ["Declining revenue"]
                assert (r.named, r.shown) == (named, shown)
                assert r.unsupported == [x for x in named if x not in shown]
                assert r.omitted == [x for x in shown if x not in named]
