"""Hand-worked history features and mart arithmetic on small star tables."""

import datetime as dt

from pyspark.sql import functions as F

from inspectra.operators import features, marts, reports
from inspectra.operators.star import Star

D = dt.date
FACT_SCHEMA = ("inspection_id long, date_key int, establishment_key long, geography_key long, "
               "facility_type_key long, inspection_type string, results string, is_failure int, "
               "priority_violations_count int, serious_violations_count int, core_violations_count int, "
               "total_violations_count int, days_since_last_inspection int, prior_failures_cumulative int")


def dk(d):
    return d.year * 10000 + d.month * 100 + d.day


def make_star(spark, facts, geos=None, ests=None, violations=None):
    """facts: (id, date, est, geo, result, priority) tuples."""
    dates = sorted({f[1] for f in facts})
    dim_date = spark.createDataFrame(
        [(dk(d), d, d.year, (d.month - 1) // 3 + 1, d.month, d.strftime("%B"), d.isoweekday(), d.strftime("%A"),
          int(d.isoweekday() >= 6)) for d in dates],
        "date_key int, full_date date, year int, quarter int, month int, month_name string, day_of_week int, "
        "day_name string, is_weekend int")
    f = spark.createDataFrame(
        [(i, dk(d), e, g, 1, "Routine Canvass", r, int(r == "Fail"), p, 0, 0, p, None, 0) for i, d, e, g, r, p in facts],
        FACT_SCHEMA)
    ests = ests or [(e, 1000 + e, f"BIZ {e}", f"BIZ {e}", "High", None, None) for e in sorted({x[2] for x in facts})]
    dim_e = spark.createDataFrame(ests, "establishment_key long, license_number int, dba_name string, aka_name string, "
                                        "risk_level string, first_inspection_date date, last_inspection_date date")
    geos = geos or [(g, f"{g} MAIN ST", "CHICAGO", "IL", "60601", None, None) for g in sorted({x[3] for x in facts})]
    dim_g = spark.createDataFrame(geos, "geography_key long, street_address string, city string, state string, "
                                        "zip_code string, latitude decimal(9,6), longitude decimal(9,6)")
    dim_f = spark.createDataFrame([(1, "RESTAURANT", "Restaurant")],
                                  "facility_type_key long, raw_name string, standardized_category string")
    v = violations if violations is not None else spark.createDataFrame(
        [], "violation_code int, violation_description string, severity_tier string")
    return Star(dim_date, dim_f, dim_g, dim_e, f, v)


HISTORY = [
    (1, D(2024, 1, 1), 7, 1, "Fail", 0),
    (2, D(2024, 1, 11), 7, 1, "Fail", 0),
    (3, D(2024, 1, 11), 7, 1, "Pass", 0),
    (4, D(2024, 3, 1), 7, 1, "No Entry", 0),
    (5, D(2024, 3, 2), 7, 1, "Fail", 0),
]


def test_history_fixture(spark):
    star = make_star(spark, HISTORY)
    rows = features.risk_mart(star).orderBy("inspection_id").collect()
    got = [(r.days_since_prior_inspection, r.is_consecutive_failure, r.cumulative_prior_failures,
            r.rolling_3_prior_failure_rate, r.inspection_visit_number, r.is_chronic_offender) for r in rows]
    assert got == [(0, 0, 0, None, 1, 0), (10, 1, 1, 1.0, 2, 1), (0, 0, 2, 1.0, 3, 1),
                   (50, 0, 2, 0.67, 4, 1), (1, 0, 2, 0.33, 5, 1)]
    assert [r.prev_result for r in rows] == [None, "Fail", "Fail", "Pass", "No Entry"]
    basic = features.risk_mart_basic(star).orderBy("inspection_id").collect()
    assert [r.rolling_3_prior_failure_rate for r in basic] == [None, 1.0, 1.0, 0.67, 0.33]


def test_history_plan_has_no_cartesian_product_or_python(spark):
    df = features.risk_mart_basic(make_star(spark, HISTORY))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_overdue_thresholds(spark):
    as_of = D(2026, 1, 2)
    cases = [("High", 365, "Up to Date"), ("High", 366, "CRITICAL OVERDUE"), ("Medium", 731, "MODERATE OVERDUE"),
             ("Low", 1096, "LOW OVERDUE"), ("Unassigned", 2000, "Up to Date")]
    facts, ests = [], []
    for i, (risk, days, _) in enumerate(cases, start=1):
        facts.append((i, as_of - dt.timedelta(days=days), i, 1, "Pass", 0))
        ests.append((i, i, f"B{i}", f"B{i}", risk, None, None))
    facts.append((99, D(2025, 12, 1), 99, 1, "Out of Business", 0))
    ests.append((99, 99, "GONE", "GONE", "High", None, None))
    star = make_star(spark, facts, ests=ests)
    got = {r.dba_name: (r.days_since_last_inspection, r.overdue_status)
           for r in marts.overdue_inspections(star, as_of).collect()}
    assert "GONE" not in got
    assert [got[f"B{i}"] for i in range(1, 6)] == [(d, s) for _, d, s in cases]
    literal = marts.overdue_inspections(star, as_of, literal_risk_match=True).collect()
    assert {(r.inspection_mandate_days, r.overdue_status) for r in literal} == {(365, "Up to Date")}


def hotspot_for(spark, n, fails, priority):
    facts = [(i, D(2024, 1, 1), i, 1, "Fail" if i <= fails else "Pass", 0) for i in range(1, n + 1)]
    facts = [(i, d, e, g, r, (priority if i == 1 else 0)) for i, d, e, g, r, _ in facts]
    return marts.hotspot_scores(make_star(spark, facts)).collect()


def test_hotspot_examples(spark):
    # (rate, priority per inspection) -> score, tier
    r = hotspot_for(spark, 100, 50, 300)[0]
    assert (r.failure_rate_pct, r.priority_violations_per_inspection, r.composite_hotspot_score, r.hotspot_tier) == (
        50.0, 3.0, 70.0, "HIGH HOTSPOT")
    r = hotspot_for(spark, 100, 25, 68)[0]
    assert (r.composite_hotspot_score, r.hotspot_tier) == (25.2, "MODERATE HOTSPOT")
    r = hotspot_for(spark, 125, 52, 125)[0]
    assert (r.failure_rate_pct, r.priority_violations_per_inspection) == (41.6, 1.0)
    assert (r.composite_hotspot_score, r.hotspot_tier) == (40.0, "MODERATE HOTSPOT")
    r = hotspot_for(spark, 10, 1, 2)[0]
    assert (r.composite_hotspot_score, r.hotspot_tier) == (9.0, "LOW HOTSPOT")
    assert hotspot_for(spark, 9, 1, 2) == []


def test_pareto_example(spark):
    rows = [(c, f"D{c}", "Core (Minor)") for c, n in [(1, 5), (2, 3), (3, 3), (4, 1)] for _ in range(n)]
    v = spark.createDataFrame(rows, "violation_code int, violation_description string, severity_tier string")
    got = {r.violation_code: (r.pct_of_all_citations, r.cumulative_share_pct)
           for r in marts.violation_pareto(v).collect()}
    assert got == {1: (41.67, 41.67), 2: (25.0, 91.67), 3: (25.0, 91.67), 4: (8.33, 100.0)}


def test_moving_average_example(spark):
    m = spark.createDataFrame([(2024, 1, "January", 100, 10), (2024, 2, "February", 100, 20),
                               (2024, 5, "May", 100, 60), (2024, 6, "June", 100, 40)],
                              "year int, month int, month_name string, total_inspections long, failed_inspections long")
    got = [r.moving_avg_fail_rate_3mo for r in marts.with_moving_average(m).orderBy("year", "month").collect()]
    assert got == [10.0, 15.0, 30.0, 40.0]


def test_exact_half_up(spark):
    # 1/8 = 0.125 -> 0.13 ; 1005/1000 pct-free ratio 1.005 -> 1.01
    from inspectra.functions.numeric import pct_half_up, ratio_half_up
    df = spark.createDataFrame([(1, 8), (1005, 1000), (2, 3), (0, 5), (1, 0)], "n long, d long")
    got = df.select(ratio_half_up(F.col("n"), F.col("d")), pct_half_up(F.col("n"), F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(0.13, 12.5), (1.01, 100.5), (0.67, 66.67), (0.0, 0.0), (None, None)]


def test_summary_counts_only_exact_pass(spark):
    facts = [(1, D(2024, 1, 1), 1, 1, "Pass", 2), (2, D(2024, 1, 2), 1, 1, "Pass w/ Conditions", 1),
             (3, D(2024, 1, 3), 2, 1, "Fail", 0)]
    r = reports.overall_summary(make_star(spark, facts).fact_inspections).collect()[0]
    assert tuple(r) == (3, 2, 33.33, 33.33, 3, 3)


def test_segmented_history_equals_window(spark):
    """Brute check on random histories: many same-day visits, one hot establishment,
    short segments; the segmented computation equals the plain window."""
    import random

    from helpers import rows_of, same_multiset

    rnd = random.Random(7)
    results = ["Pass", "Fail", "No Entry", "Pass w/ Conditions"]
    facts = []
    for i in range(1, 1500):
        est = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)
        day = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        facts.append((rnd.randint(1, 10**9), day, est, 1, rnd.choice(results), 0))
    star = make_star(spark, facts)
    d = star.dim_date.select("date_key", F.col("full_date").alias("inspection_date"))
    hist = star.fact_inspections.join(d, "date_key")
    plain = features.add_history_features(hist)
    seg = features.add_history_features_segmented(hist).select(*plain.columns)
    assert same_multiset(rows_of(plain), rows_of(seg))
