"""Marts and reports against plain-Python aggregations of the same star tables."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from inspectra.operators import marts, reports, star
from inspectra.sources import tables

AS_OF = dt.date(2026, 1, 2)


def round2(n, d, scale=1):
    if not d:
        return None
    return float((Decimal(scale) * Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    s = star.direct_star(tables.inspection_records(spark, str(data_root / "odd")))
    t = {name: [r.asDict() for r in df.collect()] for name, df in s.tables().items()}
    return s, t


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_zip_marts(loaded):
    s, t = loaded
    geo, est = by_key(t["dim_geography"], "geography_key"), by_key(t["dim_establishment"], "establishment_key")
    acc = defaultdict(lambda: {"n": 0, "f": 0, "p": 0, "lic": set(), "lat": [], "lon": []})
    acc_geo = defaultdict(lambda: {"n": 0, "f": 0, "p": 0})
    for f in t["fact_inspections"]:
        g = geo.get(f["geography_key"])
        if g is None or g["zip_code"] is None or g["zip_code"] == "00000":
            continue
        z = acc_geo[g["zip_code"]]
        z["n"] += 1; z["f"] += f["is_failure"]; z["p"] += f["priority_violations_count"]
        e = est.get(f["establishment_key"])
        if e is None:
            continue
        a = acc[g["zip_code"]]
        a["n"] += 1; a["f"] += f["is_failure"]; a["p"] += f["priority_violations_count"]
        a["lic"].add(e["license_number"])
        if g["latitude"] is not None:
            a["lat"].append(g["latitude"])
        if g["longitude"] is not None:
            a["lon"].append(g["longitude"])
    want = {z: (len(a["lic"]), a["n"], round2(a["f"], a["n"], 100), a["p"], round2(a["p"], a["n"])) for z, a in acc.items()}
    got = {r.zip_code: (r.active_establishments, r.total_inspections, r.failure_rate_pct,
                        r.total_priority_violations, r.priority_violations_per_inspection)
           for r in marts.zip_risk_summary(s).collect()}
    assert got == want

    hot = {}
    for z, a in acc.items():
        if len(z) != 5 or a["n"] < 10:
            continue
        rate, per = Decimal(str(round2(a["f"], a["n"], 100))), Decimal(str(round2(a["p"], a["n"])))
        raw_score = Decimal("0.6") * rate + Decimal(15) * per
        score = min(Decimal(100), Decimal("0.6") * rate + min(Decimal(15) * per, Decimal(40)))
        tier = "HIGH HOTSPOT" if raw_score >= 40 else "MODERATE HOTSPOT" if raw_score >= 25 else "LOW HOTSPOT"
        def mean(v):
            return None if not v else (sum(v) / len(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        hot[z] = (float(score.quantize(Decimal("0.1"), ROUND_HALF_UP)), tier, mean(a["lat"]), mean(a["lon"]))
    got_h = {r.zip_code: (r.composite_hotspot_score, r.hotspot_tier, r.centroid_latitude, r.centroid_longitude)
             for r in marts.hotspot_scores(s).collect()}
    assert got_h == hot

    rows = [(z, a["n"], a["f"], round2(a["f"], a["n"], 100), a["p"]) for z, a in acc_geo.items() if a["n"] >= 10]
    rows.sort(key=lambda x: (-x[3], -x[4], x[0]))
    assert [tuple(r) for r in reports.high_risk_zips(s).collect()] == rows[:10]


def test_latest_visit_and_overdue(loaded):
    s, t = loaded
    dates, geo = by_key(t["dim_date"], "date_key"), by_key(t["dim_geography"], "geography_key")
    per = defaultdict(list)
    for f in t["fact_inspections"]:
        if f["date_key"] in dates:
            per[f["establishment_key"]].append(f)
    want = {}
    for e in t["dim_establishment"]:
        fs = per.get(e["establishment_key"])
        if not fs:
            continue
        last = max(fs, key=lambda f: (dates[f["date_key"]]["full_date"], f["inspection_id"]))
        gs = [geo[f["geography_key"]] for f in fs if f["geography_key"] in geo]

        def mx(k):
            vals = [g[k] for g in gs if g[k] is not None]
            return max(vals) if vals else None
        want[e["establishment_key"]] = (max(dates[f["date_key"]]["full_date"] for f in fs), last["results"],
                                        mx("street_address"), mx("zip_code"), mx("latitude"), mx("longitude"))
    got = {r.establishment_key: (r.most_recent_inspection_date, r.most_recent_result, r.street_address,
                                 r.zip_code, r.latitude, r.longitude) for r in marts.latest_visit(s).collect()}
    assert got == want

    mandate = {"High": 365, "Medium": 730, "Low": 1095}
    status = {"High": "CRITICAL OVERDUE", "Medium": "MODERATE OVERDUE", "Low": "LOW OVERDUE"}
    est = by_key(t["dim_establishment"], "establishment_key")
    want_o = {}
    for k, (d, res, *_rest) in want.items():
        if res in ("Out of Business", "Business Not Located"):
            continue
        risk, days = est[k]["risk_level"], (AS_OF - d).days
        m = mandate.get(risk, 365)
        want_o[(est[k]["license_number"], est[k]["dba_name"])] = (
            days, m, status[risk] if risk in status and days > m else "Up to Date")
    got_o = {(r.license_number, r.dba_name): (r.days_since_last_inspection, r.inspection_mandate_days,
                                               r.overdue_status) for r in marts.overdue_inspections(s, AS_OF).collect()}
    assert got_o == want_o


def test_summaries_seasonality_pareto(loaded):
    s, t = loaded
    facts, dates = t["fact_inspections"], by_key(t["dim_date"], "date_key")
    n = len(facts)
    want = (n, len({f["establishment_key"] for f in facts}), round2(sum(f["results"] == "Pass" for f in facts), n, 100),
            round2(sum(f["is_failure"] for f in facts), n, 100), sum(f["priority_violations_count"] for f in facts),
            sum(f["total_violations_count"] for f in facts))
    assert tuple(reports.overall_summary(s.fact_inspections).collect()[0]) == want

    months = defaultdict(lambda: [0, 0])
    for f in facts:
        d = dates[f["date_key"]]
        months[(d["year"], d["month"])][0] += 1
        months[(d["year"], d["month"])][1] += f["is_failure"]
    keys = sorted(months)
    rates = [Decimal(str(round2(months[k][1], months[k][0], 100))) for k in keys]
    want_m = {}
    for i, k in enumerate(keys):
        window = rates[max(0, i - 2): i + 1]
        avg = (sum(window) / len(window)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want_m[k] = (months[k][0], months[k][1], float(rates[i]), float(avg))
    got_m = {(r.year, r.month): (r.total_inspections, r.failed_inspections, r.monthly_fail_rate,
                                 r.moving_avg_fail_rate_3mo) for r in marts.monthly_seasonality(s).collect()}
    assert got_m == want_m

    groups = defaultdict(int)
    for v in t["fact_violations"]:
        groups[(v["violation_code"], v["violation_description"], v["severity_tier"])] += 1
    total = sum(groups.values())
    want_p = {k: (c, round2(c, total, 100), round2(sum(x for x in groups.values() if x >= c), total, 100))
              for k, c in groups.items()}
    got_p = {(r.violation_code, r.violation_description, r.severity_tier):
             (r.citation_frequency, r.pct_of_all_citations, r.cumulative_share_pct)
             for r in marts.violation_pareto(s.fact_violations).collect()}
    assert got_p == want_p


def test_offender_rankings(loaded):
    s, t = loaded
    est, dates = by_key(t["dim_establishment"], "establishment_key"), by_key(t["dim_date"], "date_key")
    g = defaultdict(lambda: [0, 0, 0, None])
    for f in t["fact_inspections"]:
        e = est.get(f["establishment_key"])
        if e is None or f["date_key"] not in dates:
            continue
        a = g[(e["license_number"], e["dba_name"], e["risk_level"])]
        a[0] += 1; a[1] += f["is_failure"]; a[2] += f["priority_violations_count"]
        d = dates[f["date_key"]]["full_date"]
        a[3] = d if a[3] is None or d > a[3] else a[3]
    rows = [(*k, n, fl, round2(fl, n, 100), p, d, (AS_OF - d).days) for k, (n, fl, p, d) in g.items() if fl >= 2]
    rows.sort(key=lambda x: (-x[4], -x[5], x[0], x[1], x[2]))
    assert [tuple(r) for r in reports.chronic_offenders(s, AS_OF).collect()] == rows[:25]


def test_breakdowns_and_rankings(loaded):
    s, t = loaded
    facts = t["fact_inspections"]
    ft, dates = by_key(t["dim_facility_type"], "facility_type_key"), by_key(t["dim_date"], "date_key")
    est, geo = by_key(t["dim_establishment"], "establishment_key"), by_key(t["dim_geography"], "geography_key")

    cat = defaultdict(lambda: [0, 0, 0, 0, 0])
    for f in facts:
        if f["facility_type_key"] not in ft:
            continue
        a = cat[ft[f["facility_type_key"]]["standardized_category"]]
        a[0] += 1; a[1] += f["results"] == "Pass"; a[2] += f["results"] == "Pass w/ Conditions"
        a[3] += f["results"] == "Fail"; a[4] += f["total_violations_count"]
    want = sorted(((c, n, round2(p, n, 100), round2(w, n, 100), round2(fl, n, 100), round2(v, n)) for c, (n, p, w, fl, v) in cat.items()),
                  key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in reports.facility_baseline(s).collect()] == want

    typ = defaultdict(lambda: [0, 0, 0])
    for f in facts:
        a = typ[f["inspection_type"]]
        a[0] += 1; a[1] += f["is_failure"]; a[2] += f["priority_violations_count"]
    got = {r.inspection_type: tuple(r)[1:] for r in marts.inspection_type_comparison(s.fact_inspections).collect()}
    assert got == {k: (n, fl, round2(fl, n, 100), round2(p, n)) for k, (n, fl, p) in typ.items()}

    moy = defaultdict(lambda: [None, 0, 0, 0])
    for f in facts:
        d = dates[f["date_key"]]
        a = moy[d["month"]]
        a[0] = d["month_name"]; a[1] += 1; a[2] += f["is_failure"]; a[3] += f["priority_violations_count"]
    want = [(m, nm, n, fl, round2(fl, n, 100), p) for m, (nm, n, fl, p) in sorted(moy.items())]
    assert [tuple(r) for r in reports.month_of_year(s).collect()] == want

    z = defaultdict(lambda: [set(), 0, 0, 0])
    for f in facts:
        g, e = geo.get(f["geography_key"]), est.get(f["establishment_key"])
        if g is None or e is None or g["zip_code"] in (None, "00000"):
            continue
        a = z[g["zip_code"]]
        a[0].add(e["license_number"]); a[1] += 1; a[2] += f["is_failure"]; a[3] += f["priority_violations_count"]
    rows = [(k, len(l), n, round2(fl, n, 100), p, round2(p, n), fl) for k, (l, n, fl, p) in z.items() if n >= 20]
    rows.sort(key=lambda x: (-x[3], -x[4], x[0]))
    assert [tuple(r) for r in reports.resource_allocation_zips(s).collect()] == rows[:15]

    g2 = defaultdict(lambda: [0, 0, 0])
    for f in facts:
        e = est.get(f["establishment_key"])
        if e is None:
            continue
        a = g2[(e["license_number"], e["dba_name"], e["risk_level"])]
        a[0] += 1; a[1] += f["is_failure"]; a[2] += f["priority_violations_count"]
    rows = [(*k, n, fl, round2(fl, n, 100), p) for k, (n, fl, p) in g2.items() if fl >= 2]
    rows.sort(key=lambda x: (-x[4], -x[5], x[0], x[1], x[2]))
    assert [tuple(r) for r in reports.repeat_offenders(s).collect()] == rows[:10]

    groups = defaultdict(int)
    for v in t["fact_violations"]:
        groups[(v["violation_code"], v["violation_description"], v["severity_tier"])] += 1
    total = sum(groups.values())
    ranked = sorted(groups.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1], kv[0][2]))[:10]
    want = [(c, d[:45], tr, n, round2(n, total, 100), round2(sum(x for x in groups.values() if x >= n), total, 100))
            for (c, d, tr), n in ranked]
    assert [tuple(r) for r in reports.top_violations(s.fact_violations).collect()] == want

    od = marts.overdue_inspections(s, AS_OF)
    counts = defaultdict(int)
    for r in od.collect():
        counts[r.overdue_status] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [tuple(r) for r in reports.overdue_breakdown(od).collect()] == want
