"""Reports: aggregates, rankings and previews answered from the star, the
risk mart and the staging tables.

Every ranking sorts by a complete key (ties broken by the group key or id),
so a top-k is deterministic; Spark plans ``orderBy().limit()`` as a top-k
(TakeOrderedAndProject) without a full sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions.numeric import pct_half_up, ratio_half_up
from inspectra.operators import marts


def overall_summary(facts: DataFrame, distinct_establishments=None) -> DataFrame:
    """One row: inspections, distinct establishments, pass and failure rates,
    violation totals. Pass means exactly ``Pass``."""
    if distinct_establishments is None:
        distinct_establishments = F.count_distinct("establishment_key")
    agg = facts.agg(
        F.count(F.lit(1)).alias("total_inspections"),
        distinct_establishments.alias("unique_establishments"),
        F.count_if(F.col("results") == "Pass").alias("_pass"),
        F.sum("is_failure").alias("_fail"),
        F.sum("priority_violations_count").alias("total_priority_violations"),
        F.sum("total_violations_count").alias("total_violations_cited"),
    )
    return agg.select(
        "total_inspections",
        F.col("unique_establishments").cast("bigint").alias("unique_establishments"),
        pct_half_up("_pass", "total_inspections").alias("overall_pass_rate_pct"),
        pct_half_up("_fail", "total_inspections").alias("overall_fail_rate_pct"),
        F.col("total_priority_violations").cast("bigint").alias("total_priority_violations"),
        F.col("total_violations_cited").cast("bigint").alias("total_violations_cited"),
    )


def resource_allocation_zips(star, min_inspections: int = 20, k: int = 15) -> DataFrame:
    """Zips with enough inspections ranked by failure rate, then priority violations."""
    z = marts.zip_risk_summary(star).where(F.col("total_inspections") >= min_inspections)
    return z.orderBy(
        F.col("failure_rate_pct").desc(), F.col("total_priority_violations").desc(), F.col("zip_code")
    ).limit(k).select(
        "zip_code", "active_establishments", "total_inspections", "failure_rate_pct",
        "total_priority_violations", "priority_violations_per_inspection",
        F.col("total_failed_inspections").cast("bigint").alias("total_failed_inspections"),
    )


def high_risk_zips(star, min_inspections: int = 10, k: int = 10) -> DataFrame:
    """Five-column zip ranking that joins geography only."""
    f = marts._zip_facts(star, with_establishment=False)
    agg = f.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.sum("is_failure").cast("bigint").alias("failed_inspections"),
        F.sum("priority_violations_count").cast("bigint").alias("priority_violations"),
    ).where(F.col("total_inspections") >= min_inspections)
    out = agg.select(
        "zip_code", "total_inspections", "failed_inspections",
        pct_half_up("failed_inspections", "total_inspections").alias("failure_rate_pct"),
        "priority_violations",
    )
    return out.orderBy(F.col("failure_rate_pct").desc(), F.col("priority_violations").desc(), "zip_code").limit(k)


def _offender_groups(star, with_dates: bool) -> DataFrame:
    e = star.dim_establishment.select("establishment_key", "license_number", "dba_name", "risk_level")
    f = star.fact_inspections.join(e, "establishment_key")
    if with_dates:
        d = star.dim_date.select("date_key", "full_date")
        f = f.join(d, "date_key")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum("is_failure").cast("bigint").alias("fails"),
        F.sum("priority_violations_count").cast("bigint").alias("prio"),
    ]
    if with_dates:
        aggs.append(F.max("full_date").alias("most_recent_inspection_date"))
    return f.groupBy("license_number", "dba_name", "risk_level").agg(*aggs).where(F.col("fails") >= 2)


def chronic_offenders(star, as_of: _dt.date | str, k: int = 25) -> DataFrame:
    """Establishments with two or more failures, most failures first, with the
    recency of their latest visit."""
    g = _offender_groups(star, with_dates=True)
    out = g.select(
        "license_number", "dba_name", "risk_level",
        F.col("n").alias("total_inspections"),
        F.col("fails").alias("total_failures"),
        pct_half_up("fails", "n").alias("failure_probability_pct"),
        F.col("prio").alias("total_priority_violations"),
        "most_recent_inspection_date",
        F.datediff(F.lit(str(as_of)).cast("date"), F.col("most_recent_inspection_date")).cast("int").alias(
            "days_since_last_inspection"
        ),
    )
    return out.orderBy(
        F.col("total_failures").desc(), F.col("failure_probability_pct").desc(),
        "license_number", "dba_name", "risk_level",
    ).limit(k)


def repeat_offenders(star, k: int = 10) -> DataFrame:
    """Establishments with two or more failures, without dates."""
    g = _offender_groups(star, with_dates=False)
    out = g.select(
        "license_number", "dba_name", "risk_level",
        F.col("n").alias("inspections_count"),
        F.col("fails").alias("failures_count"),
        pct_half_up("fails", "n").alias("failure_rate_pct"),
        F.col("prio").alias("priority_violations"),
    )
    return out.orderBy(
        F.col("failures_count").desc(), F.col("failure_rate_pct").desc(), "license_number", "dba_name", "risk_level"
    ).limit(k)


def violation_pareto_top(violations: DataFrame, k: int = 15) -> DataFrame:
    """Most cited Pareto groups; shares are over all citations."""
    return marts.violation_pareto(violations).orderBy(
        F.col("citation_frequency").desc(), "violation_code", "violation_description", "severity_tier"
    ).limit(k)


def top_violations(violations: DataFrame, k: int = 10, width: int = 45) -> DataFrame:
    """Most cited groups with descriptions shortened for display after ranking."""
    top = violation_pareto_top(violations, k)
    return top.withColumn("violation_description", F.substring("violation_description", 1, width))


def month_of_year(star) -> DataFrame:
    """Per calendar month with years pooled."""
    d = star.dim_date.select("date_key", "month", "month_name")
    agg = star.fact_inspections.join(d, "date_key").groupBy("month", "month_name").agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.sum("is_failure").cast("bigint").alias("failed_inspections"),
        F.sum("priority_violations_count").cast("bigint").alias("total_priority_violations"),
    )
    return agg.select(
        F.col("month").cast("int").alias("month"), "month_name", "total_inspections", "failed_inspections",
        pct_half_up("failed_inspections", "total_inspections").alias("failure_rate_pct"),
        "total_priority_violations",
    ).orderBy("month")


def recent_months(star, k: int = 12) -> DataFrame:
    """Newest months of the monthly trend; moving means use the full history."""
    return marts.monthly_seasonality(star).orderBy(F.col("year").desc(), F.col("month").desc()).limit(k)


def facility_baseline(star) -> DataFrame:
    """Per facility category: volume, pass, conditional and fail percentages,
    and mean violations per inspection."""
    ft = star.dim_facility_type.select("facility_type_key", "standardized_category")
    agg = star.fact_inspections.join(ft, "facility_type_key").groupBy("standardized_category").agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.count_if(F.col("results") == "Pass").alias("_p"),
        F.count_if(F.col("results") == "Pass w/ Conditions").alias("_c"),
        F.count_if(F.col("results") == "Fail").alias("_f"),
        F.sum("total_violations_count").alias("_v"),
    )
    n = F.col("total_inspections")
    return agg.select(
        "standardized_category", "total_inspections",
        pct_half_up("_p", "total_inspections").alias("pct_pass"),
        pct_half_up("_c", "total_inspections").alias("pct_conditional"),
        pct_half_up("_f", "total_inspections").alias("pct_fail"),
        ratio_half_up("_v", "total_inspections").alias("avg_violations_per_inspection"),
    ).orderBy(F.col("total_inspections").desc(), "standardized_category")


def mart_totals(mart: DataFrame) -> DataFrame:
    """Row count of the risk mart and how many rows carry the chronic flag."""
    return mart.agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.count_if(F.col("is_chronic_offender") == 1).alias("chronic_records"),
    )


def top_chronic_incidents(mart: DataFrame, k: int = 5) -> DataFrame:
    """Flagged inspections with the most prior failures and highest recent rate."""
    return mart.where(F.col("is_chronic_offender") == 1).orderBy(
        F.col("cumulative_prior_failures").desc(),
        F.col("rolling_3_prior_failure_rate").desc_nulls_last(),
        "inspection_id",
    ).limit(k).select("license_number", "dba_name", "risk_level", "cumulative_prior_failures",
                      "rolling_3_prior_failure_rate")


def overdue_breakdown(overdue: DataFrame) -> DataFrame:
    """Establishments per overdue status."""
    return overdue.groupBy("overdue_status").agg(F.count(F.lit(1)).alias("total_establishments")).orderBy(
        F.col("total_establishments").desc(), "overdue_status"
    )


def most_overdue(overdue: DataFrame, k: int = 10) -> DataFrame:
    """Longest time since a visit, whatever the status."""
    return overdue.orderBy(F.col("days_since_last_inspection").desc(), "license_number", "dba_name").limit(k).select(
        "license_number", "dba_name", "risk_level", "days_since_last_inspection", "inspection_mandate_days",
        "overdue_status",
    )


def top_hotspots(hotspots: DataFrame, k: int = 5) -> DataFrame:
    """Highest composite hotspot scores."""
    return hotspots.orderBy(F.col("composite_hotspot_score").desc(), "zip_code").limit(k).select(
        "zip_code", "total_active_establishments", "failure_rate_pct", "priority_violations_per_inspection",
        "composite_hotspot_score", "hotspot_tier",
    )


def latest_staged_inspections(staged: DataFrame, k: int = 10) -> DataFrame:
    """Newest staged inspections (null dates last)."""
    return staged.orderBy(F.col("inspection_date").desc_nulls_last(), F.col("inspection_id").desc()).limit(k).select(
        "inspection_id", "dba_name", "facility_type", "risk_level", "address", "inspection_date", "results"
    )


def staged_violation_preview(staged_violations: DataFrame, k: int = 10) -> DataFrame:
    """The first staged violations by id."""
    return staged_violations.orderBy("violation_id").limit(k)


def most_cited_facilities(staged: DataFrame, staged_violations: DataFrame, k: int = 10) -> DataFrame:
    """Staged violations per (name, facility type), pooling a chain's branches.

    Violations are first counted per inspection (partial aggregation), so the
    join carries one row per inspection rather than one per citation."""
    per_insp = staged_violations.where(F.col("inspection_id").isNotNull()).groupBy("inspection_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    j = per_insp.join(staged.select("inspection_id", "dba_name", "facility_type"), "inspection_id")
    agg = j.groupBy("dba_name", "facility_type").agg(F.sum("_n").cast("bigint").alias("total_violations_cited"))
    return agg.orderBy(
        F.col("total_violations_cited").desc(), F.col("dba_name").asc_nulls_first(),
        F.col("facility_type").asc_nulls_first(),
    ).limit(k)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_preview(star, k: int = 5) -> DataFrame:
    """Newest inspections joined to all four dimensions."""
    d = star.dim_date.select("date_key", "full_date")
    e = star.dim_establishment.select("establishment_key", F.col("dba_name").alias("establishment_name"))
    ft = star.dim_facility_type.select("facility_type_key", F.col("raw_name").alias("facility_type"))
    g = star.dim_geography.select("geography_key", "street_address", "zip_code")
    j = star.fact_inspections.join(d, "date_key").join(e, "establishment_key").join(ft, "facility_type_key").join(
        g, "geography_key"
    )
    return j.orderBy(F.col("full_date").desc(), F.col("inspection_id").desc()).limit(k).select(
        "inspection_id", F.col("full_date").alias("inspection_date"), "establishment_name", "facility_type",
        "street_address", "zip_code", "inspection_type", "results", "priority_violations_count",
        "total_violations_count",
    )
