"""Whether model narratives name the risk drivers that the figures showed at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import NO_RISK_LABEL, RULES_WITHOUT_ANOMALY
from ..functions.sqltext import lit, run_sql
from ..functions.text import json_string_list
from .as_of import features_as_of
from .assessment import score_rules
from .narrative import distinct_calls, parse_responses
from .statements import fill_indices

# Where each kind of response lists its risk drivers.
DRIVER_FIELDS = {"insights": "key_risks", "narrative": "key_drivers"}


def narrative_check(calls: DataFrame, rows: DataFrame, moments: DataFrame) -> DataFrame:
    """For each parsed response the risk drivers it names and those that the company showed.

    ``shown`` comes from the statements loaded before the call; missing indices take the dataset
    medians in ``moments``.  ``unsupported`` drivers are named but not shown, ``omitted`` ones shown but not
    named.  A response without its list names nothing, a company without statements shows nothing.
    """
    told = distinct_calls(calls).select("call_id", "model", F.col("called_at").alias("time"))
    parsed = parse_responses(calls, tuple(DRIVER_FIELDS)).where("payload IS NOT NULL").join(told, "call_id")
    payload = F.try_parse_json("payload")
    texts = F.coalesce(*[F.when(F.col("stage") == stage, json_string_list(payload, field))
                         for stage, field in DRIVER_FIELDS.items()], F.array().cast("array<string>"))
    known = features_as_of(rows, parsed.select("call_id", "dataset_id", "cik", "time"))
    scored = score_rules(fill_indices(known.join(moments, "dataset_id", "left"))).select("call_id", "drivers")
    labels = ", ".join(lit(t.label) for rule in RULES_WITHOUT_ANOMALY for t in rule.tiers)
    return run_sql(f"""
SELECT *, array_except(named, shown) AS unsupported, array_except(shown, named) AS omitted
FROM (
  SELECT call_id, dataset_id, cik, model,
    filter(array({labels}), label -> exists(texts, t -> contains(lower(t), lower(label)))) AS named,
    coalesce(array_remove(drivers, {lit(NO_RISK_LABEL)}), CAST(array() AS ARRAY<STRING>)) AS shown
  FROM {{told}} LEFT JOIN {{scored}} USING (call_id)
)""", told=parsed.select("call_id", "dataset_id", "cik", "model", texts.alias("texts")), scored=scored)
