"""Ordered classification rules for the feed's free-text labels.

Each rule list is data: ``(label, keyword groups)``. A rule fires when, for
any one of its groups, every keyword of that group is a substring of the
input; the first rule that fires wins. The builder turns a list into one
``CASE WHEN`` expression, so classification stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from inspectra.functions.text import (
    ColumnOrSql,
    clean_text,
    clean_text_sql,
    is_missing,
    is_missing_sql,
    lit,
    strip,
    strip_sql,
    title_case,
    title_case_sql,
)

Rule = tuple[str, Sequence[Sequence[str]]]

# Facility categories, matched as substrings of the cleaned (upper-case) facility text.
FACILITY_RULES: list[Rule] = [
    ("Restaurant", [["RESTAURANT"]]),
    ("Grocery Store", [["GROCERY"], ["SUPERMARKET"]]),
    ("School / Daycare", [["SCHOOL"], ["DAYCARE"], ["CHILD"], ["HEAD START"]]),
    ("Bakery", [["BAKERY"]]),
    ("Mobile Food Vendor", [["MOBILE"], ["FOOD TRUCK"], ["CART"]]),
    ("Bar / Tavern", [["LIQUOR"], ["TAVERN"], ["BAR"], ["LOUNGE"], ["PUB"], ["BREW"]]),
    ("Wholesale / Distribution", [["WHOLESALE"], ["DISTRIBUTOR"], ["COMMISSARY"]]),
    ("Healthcare Facility", [["HOSPITAL"], ["NURSING"], ["HEALTH"], ["LONG TERM"]]),
    ("Pop-up / Special Event", [["SPECIAL EVENT"], ["POPUP"]]),
]
FACILITY_DEFAULT = "Other / General Food Service"

# Inspection types, matched on the cleaned (upper-case) inspection type text.
INSPECTION_TYPE_RULES: list[Rule] = [
    ("Canvass Re-Inspection", [["CANVASS", "RE-INSPECTION"]]),
    ("Routine Canvass", [["CANVASS"]]),
    ("Complaint Re-Inspection", [["COMPLAINT", "RE-INSPECTION"]]),
    ("Complaint", [["COMPLAINT"]]),
    ("License Initial / Renewal", [["LICENSE"]]),
    ("Suspected Food Poisoning", [["FOOD POISONING"], ["SUSPECT"]]),
]
INSPECTION_TYPE_DEFAULT = "Other Administrative"

# Risk levels, matched on the stripped, upper-cased risk text ("Risk 1 (High)" -> High).
RISK_RULES: list[Rule] = [
    ("High", [["1"], ["HIGH"]]),
    ("Medium", [["2"], ["MEDIUM"]]),
    ("Low", [["3"], ["LOW"]]),
]
RISK_DEFAULT = "Unassigned"

# Inspection outcomes, matched on the stripped, title-cased result text; other
# values pass through title-cased.
RESULT_RULES: list[Rule] = [
    ("Pass w/ Conditions", [["Pass W/ Conditions"]]),
    ("Pass", [["Pass"]]),
    ("Fail", [["Fail"]]),
    ("Out of Business", [["Out Of Business"]]),
    ("Business Not Located", [["Business Not Located"]]),
    ("No Entry", [["No Entry"]]),
]
RESULT_MISSING = "Unknown"

# Severity tiers of violation codes: inclusive code bands, tier label, weight.
SEVERITY_BANDS: list[tuple[int, int, str, int]] = [
    (1, 14, "Priority (Critical)", 3),
    (15, 29, "Priority Foundation (Serious)", 2),
]
SEVERITY_DEFAULT = ("Core (Minor)", 1)
TIER_PRIORITY = "Priority (Critical)"
TIER_SERIOUS = "Priority Foundation (Serious)"
TIER_CORE = "Core (Minor)"


def first_match_sql(x: str, rules: Sequence[Rule], otherwise_sql: str) -> str:
    """``CASE WHEN`` text: the label of the first rule whose keyword group is
    fully contained in ``x``."""
    branches = []
    for label, groups in rules:
        cond = " OR ".join(
            "(" + " AND ".join(f"contains({x}, {lit(kw)})" for kw in group) + ")" for group in groups
        )
        branches.append(f"WHEN {cond} THEN {lit(label)}")
    return f"CASE {' '.join(branches)} ELSE {otherwise_sql} END"


def first_match(value: ColumnOrSql, rules: Sequence[Rule], otherwise: Column | str) -> Column:
    """Label of the first rule whose keyword group is fully contained in ``value``.
    With SQL text for ``value``, ``otherwise`` is SQL text too."""
    if isinstance(value, str):
        return F.expr(first_match_sql(value, rules, otherwise if isinstance(otherwise, str) else lit(otherwise)))
    out = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    for label, groups in reversed(list(rules)):
        cond = None
        for group in groups:
            g = None
            for kw in group:
                term = value.contains(kw)
                g = term if g is None else (g & term)
            cond = g if cond is None else (cond | g)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def classify_facility(c: ColumnOrSql, rules: Sequence[Rule] = FACILITY_RULES, cleaned: bool = False) -> Column:
    """Standardized facility category of a facility text (any case or spacing).
    ``cleaned`` says the text is already ``clean_text`` output."""
    if isinstance(c, str):
        return F.expr(first_match_sql(c if cleaned else clean_text_sql(c), rules, lit(FACILITY_DEFAULT)))
    return first_match(c if cleaned else clean_text(c), rules, FACILITY_DEFAULT)


def classify_inspection_type(c: ColumnOrSql, rules: Sequence[Rule] = INSPECTION_TYPE_RULES,
                             cleaned: bool = False) -> Column:
    """One of seven standard inspection types."""
    if isinstance(c, str):
        return F.expr(first_match_sql(c if cleaned else clean_text_sql(c), rules, lit(INSPECTION_TYPE_DEFAULT)))
    return first_match(c if cleaned else clean_text(c), rules, INSPECTION_TYPE_DEFAULT)


def risk_text_sql(x: str) -> str:
    return "upper(" + strip_sql(f"coalesce({x}, '')") + ")"


def risk_text(c: ColumnOrSql) -> Column:
    """The text the risk rules match: stripped and upper-cased ('' when missing)."""
    if isinstance(c, str):
        return F.expr(risk_text_sql(c))
    return F.upper(strip(F.coalesce(c, F.lit(""))))


def classify_risk(c: ColumnOrSql, rules: Sequence[Rule] = RISK_RULES, normalized: bool = False) -> Column:
    """High, Medium, Low or Unassigned."""
    if isinstance(c, str):
        return F.expr(first_match_sql(c if normalized else risk_text_sql(c), rules, lit(RISK_DEFAULT)))
    return first_match(c if normalized else risk_text(c), rules, RISK_DEFAULT)


def result_text_sql(x: str) -> str:
    return title_case_sql(strip_sql(x))


def result_text(c: ColumnOrSql) -> Column:
    """The text the result rules match: stripped and title-cased."""
    if isinstance(c, str):
        return F.expr(result_text_sql(c))
    return title_case(strip(c))


def classify_result_sql(x: str, titled_sql: str | None = None, rules: Sequence[Rule] = RESULT_RULES) -> str:
    t = titled_sql or result_text_sql(x)
    return f"CASE WHEN {is_missing_sql(x)} THEN {lit(RESULT_MISSING)} ELSE {first_match_sql(t, rules, t)} END"


def classify_result(c: ColumnOrSql, rules: Sequence[Rule] = RESULT_RULES, titled: ColumnOrSql | None = None) -> Column:
    """Standard outcome label; Unknown when missing, else the title-cased text
    when no rule matches (inner whitespace is kept). ``titled`` may carry an
    already computed ``result_text(c)``."""
    if isinstance(c, str) and (titled is None or isinstance(titled, str)):
        return F.expr(classify_result_sql(c, titled, rules))
    t = result_text(c) if titled is None else titled
    return F.when(is_missing(c), F.lit(RESULT_MISSING)).otherwise(first_match(t, rules, t))


def severity_tier_sql(code: str) -> str:
    whens = " ".join(f"WHEN {code} BETWEEN {lo} AND {hi} THEN {lit(t)}" for lo, hi, t, _ in SEVERITY_BANDS)
    return f"CASE {whens} ELSE {lit(SEVERITY_DEFAULT[0])} END"


def severity_weight_sql(code: str) -> str:
    whens = " ".join(f"WHEN {code} BETWEEN {lo} AND {hi} THEN {w}" for lo, hi, _, w in SEVERITY_BANDS)
    return f"CASE {whens} ELSE {SEVERITY_DEFAULT[1]} END"


def weight_of_tier_sql(tier: str) -> str:
    whens = " ".join(f"WHEN {tier} = {lit(t)} THEN {w}" for _, _, t, w in SEVERITY_BANDS)
    return f"CASE {whens} ELSE {SEVERITY_DEFAULT[1]} END"


def severity_tier(code: Column) -> Column:
    out = F.lit(SEVERITY_DEFAULT[0])
    for lo, hi, tier, _ in reversed(SEVERITY_BANDS):
        out = F.when(code.between(lo, hi), F.lit(tier)).otherwise(out)
    return out


def severity_weight(code: Column) -> Column:
    out = F.lit(SEVERITY_DEFAULT[1])
    for lo, hi, _, weight in reversed(SEVERITY_BANDS):
        out = F.when(code.between(lo, hi), F.lit(weight)).otherwise(out)
    return out


def weight_of_tier(tier: Column) -> Column:
    """Weight 3, 2 or 1 from a tier label."""
    out = F.lit(SEVERITY_DEFAULT[1])
    for _, _, label, weight in reversed(SEVERITY_BANDS):
        out = F.when(tier == label, F.lit(weight)).otherwise(out)
    return out
