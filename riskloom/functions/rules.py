"""Risk rules held as data and compiled to column expressions.

A rule reads one input column and has ordered tiers; the first tier whose
strict comparison holds adds its points and its driver label.  A NULL input adds
nothing.  Every rule compiles to a SQL ``CASE`` giving ``struct(points, label)``,
so the whole score is one projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from .sqltext import dbl, lit


@dataclass(frozen=True)
class Tier:
    op: str            # "<" or ">"
    bound: float
    points: int
    label: str


@dataclass(frozen=True)
class Rule:
    name: str
    tiers: tuple[Tier, ...]
    column: str | None = None          # input column, compared with the tier bound



# The scoring rules, in driver-label order, with their points and exact labels.
PROFITABILITY = Rule("profitability", (
    Tier("<", 0.0, 30, "Negative profitability"),
    Tier("<", 0.05, 15, "Low profit margin (<5%)"),
), "profit_margin")
GROWTH = Rule("growth", (
    Tier("<", -0.10, 30, "Sharp revenue decline (>10%)"),
    Tier("<", 0.0, 20, "Declining revenue"),
), "revenue_growth")
LEVERAGE = Rule("leverage", (
    Tier(">", 3.0, 30, "Very high leverage (D/E > 3)"),
    Tier(">", 2.0, 20, "High leverage (D/E > 2)"),
), "debt_to_equity")
CASH_FLOW = Rule("cash_flow", (
    Tier("<", 0.0, 25, "Negative operating cash flow"),
), "cash_flow")
SOLVENCY = Rule("solvency", (
    Tier(">", 0.0, 25, "Liabilities exceed assets"),
))
VOLATILITY = Rule("volatility", (
    Tier(">", 0.3, 10, "High revenue volatility"),
), "revenue_volatility")
ANOMALY = Rule("anomaly", (
    Tier("<", 0.0, 20, "Statistical anomaly detected"),
))
MANIPULATION = Rule("manipulation", (
    Tier(">", 2.5, 25, "High earnings manipulation risk (M-score)"),
    Tier(">", 1.5, 15, "Moderate earnings manipulation risk"),
), "m_score")

NO_RISK_LABEL = "No major risk factors identified"
SCORE_CAP = 100

# Rule sets: without and with the anomaly rule (which sits between volatility and manipulation).
RULES_WITHOUT_ANOMALY = (PROFITABILITY, GROWTH, LEVERAGE, CASH_FLOW, SOLVENCY, VOLATILITY,
                         MANIPULATION)
RULES_WITH_ANOMALY = (PROFITABILITY, GROWTH, LEVERAGE, CASH_FLOW, SOLVENCY, VOLATILITY,
                      ANOMALY, MANIPULATION)

RULE_INPUTS = ("profit_margin", "revenue_growth", "debt_to_equity", "cash_flow", "liabilities",
               "assets", "revenue_volatility", "m_score")


def _condition_sql(rule: Rule, tier: Tier) -> str:
    if rule.name == "solvency":
        return "liabilities > assets"
    if rule.name == "anomaly":
        return "anomaly_flag = -1"
    return f"{rule.column} {tier.op} {dbl(tier.bound)}"


def rule_hit_sql(rule: Rule) -> str:
    """named_struct(points, label) of the first matching tier, else NULL."""
    whens = " ".join(
        f"WHEN {_condition_sql(rule, t)} THEN named_struct('points', {t.points}, "
        f"'label', {lit(t.label)})" for t in rule.tiers)
    return f"CASE {whens} END"


def rule_hits_sql(rules: Sequence[Rule]) -> str:
    """Array of the fired rules' (points, label), in rule order."""
    return "array_compact(array(" + ", ".join(rule_hit_sql(r) for r in rules) + "))"


def score_sql(hits: str) -> str:
    return f"CAST(least(aggregate({hits}, 0, (acc, h) -> acc + h.points), {SCORE_CAP}) AS INT)"


def drivers_sql(hits: str) -> str:
    return (f"CASE WHEN size({hits}) > 0 THEN transform({hits}, h -> h.label) "
            f"ELSE array({lit(NO_RISK_LABEL)}) END")


def risk_level_sql(score: str) -> str:
    """'High' from 70, 'Medium' from 40, else 'Low'."""
    return f"CASE WHEN {score} >= 70 THEN 'High' WHEN {score} >= 40 THEN 'Medium' ELSE 'Low' END"


def label_points_sql() -> str:
    """Map from every driver label to the points its tier adds (0 for the no-risk label)."""
    pairs = [f"{lit(t.label)}, {t.points}" for r in RULES_WITH_ANOMALY for t in r.tiers]
    pairs.append(f"{lit(NO_RISK_LABEL)}, 0")
    return "map(" + ", ".join(pairs) + ")"


def m_score_band_sql(m: str) -> str:
    """'high' above 2.5, 'medium' above 1.5, else 'low' (a NULL score is 'low')."""
    return f"CASE WHEN {m} > 2.5D THEN 'high' WHEN {m} > 1.5D THEN 'medium' ELSE 'low' END"
