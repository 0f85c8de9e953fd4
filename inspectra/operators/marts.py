"""Marts over the star: latest visits, overdue list, zip risk and hotspots,
violation Pareto, monthly seasonality and inspection-type comparison.

Rates are computed exactly and rounded half up (see ``functions.numeric``).
Aggregations group by their natural key with partial aggregation, so a hot
key is combined map-side. Windows that span a whole result (Pareto shares,
the seasonal moving mean) run only after aggregation, over a table whose size
is bounded by distinct counts or the calendar, never over fact rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.numeric import (
    hundredths_half_up,
    mean_decimal6_half_up,
    pct_half_up,
    ratio_half_up,
)

# Re-inspection mandate in days by risk level; other levels use the default.
MANDATE_DAYS = {"High": 365, "Medium": 730, "Low": 1095}
MANDATE_DEFAULT = 365
OVERDUE_STATUS = {"High": "CRITICAL OVERDUE", "Medium": "MODERATE OVERDUE", "Low": "LOW OVERDUE"}
UP_TO_DATE = "Up to Date"
# In literal mode the mandate looks for these texts inside the stored risk level.
LITERAL_RISK_TEXT = {"High": "Risk 1", "Medium": "Risk 2", "Low": "Risk 3"}
CLOSED_RESULTS = ["Out of Business", "Business Not Located"]
INVALID_ZIP = "00000"
HOTSPOT_MIN_INSPECTIONS = 10
# Hotspot score: 0.6 x failure rate + min(15 x priority violations per inspection, 40), capped at 100.
HOTSPOT_RATE_WEIGHT_THOUSANDTHS = 6  # 0.6 per hundredth of a percent, in thousandths
HOTSPOT_PRIORITY_WEIGHT_THOUSANDTHS = 150  # 15 per hundredth, in thousandths
HOTSPOT_PRIORITY_CAP = 40
HOTSPOT_SCORE_CAP = 100
HOTSPOT_TIERS = [(40, "HIGH HOTSPOT"), (25, "MODERATE HOTSPOT")]
HOTSPOT_TIER_DEFAULT = "LOW HOTSPOT"


def _resolved_facts(star) -> DataFrame:
    """Facts whose date key resolves, with their date."""
    d = star.dim_date.select("date_key", F.col("full_date").alias("inspection_date"))
    return star.fact_inspections.join(d, "date_key")


def latest_visit(star) -> DataFrame:
    """Per establishment with a dated fact: latest date and the result of the
    latest visit; address, zip and coordinates are independent maxima over the
    geography rows of its facts."""
    g = star.dim_geography.select("geography_key", "street_address", "zip_code", "latitude", "longitude")
    facts = _resolved_facts(star).join(g, "geography_key", "left")
    agg = facts.groupBy("establishment_key").agg(
        F.max("inspection_date").alias("most_recent_inspection_date"),
        F.max_by("results", F.struct("inspection_date", "inspection_id")).alias("most_recent_result"),
        F.max("street_address").alias("street_address"),
        F.max("zip_code").alias("zip_code"),
        F.max("latitude").alias("latitude"),
        F.max("longitude").alias("longitude"),
    )
    e = star.dim_establishment.select("establishment_key", "license_number", "dba_name", "aka_name", "risk_level")
    return e.join(agg, "establishment_key").select(
        "establishment_key", "license_number", "dba_name", "aka_name", "risk_level",
        "most_recent_inspection_date", "most_recent_result", "street_address", "zip_code",
        "latitude", "longitude",
    )


def _risk_test(risk, level: str, literal: bool):
    return risk.contains(LITERAL_RISK_TEXT[level]) if literal else (risk == level)


def overdue_inspections(star, as_of: _dt.date | str, literal_risk_match: bool = False) -> DataFrame:
    """Open establishments with days since their latest visit, the mandate of
    their risk level and an overdue status. ``literal_risk_match`` tests the
    risk level for 'Risk 1/2/3' text instead of High/Medium/Low."""
    lv = latest_visit(star).where(~F.col("most_recent_result").isin(CLOSED_RESULTS) | F.col("most_recent_result").isNull())
    days = F.datediff(F.lit(str(as_of)).cast("date"), F.col("most_recent_inspection_date")).cast("int")
    risk = F.col("risk_level")
    mandate = F.lit(MANDATE_DEFAULT)
    status = F.lit(UP_TO_DATE)
    for level in reversed(list(MANDATE_DAYS)):
        test = _risk_test(risk, level, literal_risk_match)
        mandate = F.when(test, F.lit(MANDATE_DAYS[level])).otherwise(mandate)
    for level in reversed(list(OVERDUE_STATUS)):
        test = _risk_test(risk, level, literal_risk_match)
        status = F.when(test & (days > MANDATE_DAYS[level]), F.lit(OVERDUE_STATUS[level])).otherwise(status)
    return lv.select(
        "license_number", "dba_name", "aka_name", "risk_level", "most_recent_inspection_date",
        "most_recent_result", "street_address", "zip_code", "latitude", "longitude",
        days.alias("days_since_last_inspection"),
        mandate.cast("int").alias("inspection_mandate_days"),
        status.alias("overdue_status"),
    )


def _zip_facts(star, with_establishment: bool = True) -> DataFrame:
    g = star.dim_geography.select("geography_key", "zip_code", "latitude", "longitude")
    f = star.fact_inspections.join(g, "geography_key")
    if with_establishment:
        f = f.join(star.dim_establishment.select("establishment_key", "license_number"), "establishment_key")
    return f.where(F.col("zip_code").isNotNull() & (F.col("zip_code") != INVALID_ZIP))


def zip_risk_summary(star, distinct_licenses=None) -> DataFrame:
    """Per valid zip: distinct licenses, inspections, failure rate and priority
    violations in total and per inspection."""
    if distinct_licenses is None:
        distinct_licenses = F.count_distinct("license_number")
    agg = _zip_facts(star).groupBy("zip_code").agg(
        distinct_licenses.alias("active_establishments"),
        F.count(F.lit(1)).alias("total_inspections"),
        F.sum("is_failure").alias("_fail"),
        F.sum("priority_violations_count").alias("total_priority_violations"),
    )
    return agg.select(
        "zip_code",
        F.col("active_establishments").cast("bigint").alias("active_establishments"),
        "total_inspections",
        pct_half_up("_fail", "total_inspections").alias("failure_rate_pct"),
        "total_priority_violations",
        ratio_half_up("total_priority_violations", "total_inspections").alias(
            "priority_violations_per_inspection"
        ),
        F.col("_fail").alias("total_failed_inspections"),
    )


def hotspot_scores(star, min_inspections: int = HOTSPOT_MIN_INSPECTIONS) -> DataFrame:
    """Per valid five-character zip with enough inspections: failure rate,
    priority violations per inspection, centroid and a capped composite score."""
    f = _zip_facts(star).where(F.length("zip_code") == 5)
    agg = f.groupBy("zip_code").agg(
        F.count_distinct("license_number").alias("total_active_establishments"),
        F.count(F.lit(1)).alias("total_inspections"),
        F.sum("is_failure").alias("total_failed_inspections"),
        F.sum("priority_violations_count").alias("total_priority_violations"),
        F.sum((F.col("latitude") * 1000000).cast("bigint")).alias("_lat_u"),
        F.count("latitude").alias("_lat_n"),
        F.sum((F.col("longitude") * 1000000).cast("bigint")).alias("_lon_u"),
        F.count("longitude").alias("_lon_n"),
    ).where(F.col("total_inspections") >= min_inspections)
    r = hundredths_half_up("total_failed_inspections", "total_inspections", scale=100)
    p = hundredths_half_up("total_priority_violations", "total_inspections")
    raw_thousandths = F.col("_r") * HOTSPOT_RATE_WEIGHT_THOUSANDTHS + F.col("_p") * HOTSPOT_PRIORITY_WEIGHT_THOUSANDTHS
    capped = F.least(
        F.lit(HOTSPOT_SCORE_CAP * 1000),
        F.col("_r") * HOTSPOT_RATE_WEIGHT_THOUSANDTHS
        + F.least(F.col("_p") * HOTSPOT_PRIORITY_WEIGHT_THOUSANDTHS, F.lit(HOTSPOT_PRIORITY_CAP * 1000)),
    )
    tier = F.lit(HOTSPOT_TIER_DEFAULT)
    for threshold, label in reversed(HOTSPOT_TIERS):
        tier = F.when(raw_thousandths >= threshold * 1000, F.lit(label)).otherwise(tier)
    return agg.withColumn("_r", r).withColumn("_p", p).select(
        "zip_code",
        F.col("total_active_establishments").cast("bigint").alias("total_active_establishments"),
        "total_inspections",
        "total_failed_inspections",
        (F.col("_r").cast("double") / 100.0).alias("failure_rate_pct"),
        "total_priority_violations",
        (F.col("_p").cast("double") / 100.0).alias("priority_violations_per_inspection"),
        mean_decimal6_half_up("_lat_u", "_lat_n").alias("centroid_latitude"),
        mean_decimal6_half_up("_lon_u", "_lon_n").alias("centroid_longitude"),
        (F.floor((capped + 50) / 100).cast("double") / 10.0).alias("composite_hotspot_score"),
        tier.alias("hotspot_tier"),
    )


def violation_pareto(violations: DataFrame) -> DataFrame:
    """Citations per (code, description, tier), with the share of all citations
    and the cumulative share of every group cited at least as often.

    The cumulative share is a running sum over distinct citation counts, a
    table far smaller than the groups, so its single-partition window is cheap;
    the result is joined back to the groups by count.
    """
    groups = violations.groupBy("violation_code", "violation_description", "severity_tier").agg(
        F.count(F.lit(1)).alias("citation_frequency")
    )
    by_freq = groups.groupBy("citation_frequency").agg(F.sum("citation_frequency").alias("_mass"))
    whole = Window.partitionBy()
    running = Window.orderBy(F.col("citation_frequency").desc()).rangeBetween(Window.unboundedPreceding, 0)
    cum = by_freq.select(
        "citation_frequency",
        F.sum("_mass").over(running).alias("_cum"),
        F.sum("_mass").over(whole).alias("_all"),
    )
    return groups.join(cum, "citation_frequency").select(
        "violation_code", "violation_description", "severity_tier", "citation_frequency",
        pct_half_up("citation_frequency", "_all").alias("pct_of_all_citations"),
        pct_half_up("_cum", "_all").alias("cumulative_share_pct"),
    )


def monthly_seasonality(star) -> DataFrame:
    """Per (year, month): inspections, failures, rate, and the plain mean of the
    rate over this and up to two preceding rows (rows, not calendar months)."""
    d = star.dim_date.select("date_key", "year", "month", "month_name")
    m = star.fact_inspections.join(d, "date_key").groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.sum("is_failure").alias("failed_inspections"),
    )
    return with_moving_average(m)


def with_moving_average(m: DataFrame) -> DataFrame:
    """Add the monthly rate and its three-row moving mean to monthly counts.

    The table has one row per calendar month, so a global window is bounded."""
    rate_h = hundredths_half_up("failed_inspections", "total_inspections", scale=100)
    w = Window.orderBy("year", "month").rowsBetween(-2, 0)
    return (
        m.withColumn("_h", rate_h)
        .withColumn("_hs", F.sum("_h").over(w))
        .withColumn("_hn", F.count("_h").over(w))
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "month_name",
            F.col("total_inspections").cast("bigint").alias("total_inspections"),
            F.col("failed_inspections").cast("bigint").alias("failed_inspections"),
            (F.col("_h").cast("double") / 100.0).alias("monthly_fail_rate"),
            ratio_half_up("_hs", "_hn * 100").alias("moving_avg_fail_rate_3mo"),
        )
    )


def inspection_type_comparison(facts: DataFrame) -> DataFrame:
    """Per inspection type: volume, failures, rate and mean priority violations."""
    agg = facts.groupBy("inspection_type").agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.sum("is_failure").alias("total_failures"),
        F.sum("priority_violations_count").alias("_p"),
    )
    return agg.select(
        "inspection_type", "total_inspections",
        F.col("total_failures").cast("bigint").alias("total_failures"),
        pct_half_up("total_failures", "total_inspections").alias("failure_rate_pct"),
        ratio_half_up("_p", "total_inspections").alias("avg_priority_violations"),
    )


# Sketch size for estimated distinct counts: 2^14 buckets, about 0.8% relative
# error; the sketch keeps exact coupon lists while the count is small.
HLL_LG_CONFIG_K = 14


def approx_distinct(col: str):
    """Estimated distinct count with a mergeable HLL sketch: fixed-size partial
    aggregates, so a hot group never holds its distinct values in memory."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col).cast("string"), HLL_LG_CONFIG_K))
