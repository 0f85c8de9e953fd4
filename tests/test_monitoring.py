"""Feed quality, audit, backlog, outbreak signals and code associations against plain loops and hand-made rows."""

import calendar
import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from inspectra import catalog
from inspectra.operators import associations, backlog, feed_quality, outbreaks
from inspectra.plans import audit
from inspectra.plans.warehouse import Warehouse
from inspectra.sources.tables import RAW_FIELDS
from test_history_and_marts import make_star

D = dt.date


def test_feed_quality_tells_missing_from_unusable(spark):
    good = dict(inspection_id=" 12 ", inspection_date="2024-02-29T00:00:00.000", license_="7", zip="IL 60614", latitude="41.9", longitude="-87.7",
                facility_type="restaurant", risk="Risk 1 (High)", inspection_type="Canvass", results="pass", violations="3. HANDS - Comments: dirty")
    bad = dict(inspection_id="X1", inspection_date="2023-02-29", license_="123.0", zip="6061", latitude="bad", longitude="-87.7",
               facility_type="Gas Station", risk="All", inspection_type="Visit", results="Unknown", violations="SEE REPORT")
    rows = [(1, good), (1, good), (1, bad), (3, {}), (3, dict.fromkeys(good, "")), (3, dict.fromkeys(good, " ")), (3, good | {"latitude": None})]
    fields = ", ".join(f"{f} string" for f in RAW_FIELDS)
    feed = spark.createDataFrame([(batch, *[row.get(f) for f in RAW_FIELDS]) for batch, row in rows], f"batch_id long, {fields}")
    got = {(r.batch_id, r.field): tuple(r)[2:] for r in feed_quality.feed_quality(feed).collect()}
    names = {*good} - {"latitude", "longitude"} | {"coordinates"}
    assert {f for _, f in got} == names and len(got) == 20
    for field in names:
        assert got[1, field] == (3, 0, 1, 66.67, None)
        assert got[3, field] == ((4, 3, 1, 0.0, 66.67) if field == "coordinates" else (4, 2, 1, 25.0, 66.67))


def test_associations_of_a_worked_example(spark):
    texts = ["3. A - Comments: x | 10. B - Comments: y", "3. A - Comments: x | 10. B - Comments: y | 10. C - Comments: z", "3. A - Comments: x", "38. D - Comments: x", None]
    (row,) = associations.code_associations(spark.createDataFrame([(t,) for t in texts], "violations string")).collect()
    assert tuple(row)[:5] == (3, 10, 3, 2, 2)
    assert tuple(row)[5:] == pytest.approx((2 / 3, 1.0, 4 / 3))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_associations_equal_counting_violation_rows(spark, data_root, scale):
    folder = str(data_root / scale)
    codes = defaultdict(set)
    for r in catalog.extract_violations_direct(spark, folder).select("inspection_id", "violation_code").collect():
        codes[r.inspection_id].add(r.violation_code)
    cited, both = Counter(), Counter()
    for of_one in codes.values():
        known = sorted(of_one - {None})
        cited.update(known)
        both.update(combinations(known, 2))
    got = {(r.code_a, r.code_b): tuple(r)[2:] for r in catalog.violation_associations(spark, folder).collect()}
    assert got.keys() == both.keys()
    for (a, b), n in both.items():
        assert got[a, b] == pytest.approx((cited[a], cited[b], n, n / cited[a], n / cited[b], n * len(codes) / cited[a] / cited[b]))


def test_backlog_equals_looking_at_every_month_end(spark):
    pick = random.Random(6)
    results = ["Pass", "Fail", "Out of Business", "Business Not Located"]
    facts = [(i, D(2010, 1, 1) + dt.timedelta(days=pick.randint(0, 3000)), 1 if pick.random() < 0.4 else pick.randint(2, 60), 1, pick.choices(results, [6, 3, 1, 1])[0], 0)
             for i in pick.sample(range(10**6), 250)]
    facts.append((10**7, D(2021, 1, 31), 99, 1, "Pass", 0))
    levels = {e: ["High", "Medium", "Low", "Unassigned"][e % 4] for e in {f[2] for f in facts}} | {99: "High"}
    ests = [(e, e, f"BIZ {e}", "", level, None, None) for e, level in levels.items()]
    got = backlog.backlog_history(make_star(spark, facts, ests=ests), D(2012, 1, 31), D(2022, 3, 31)).orderBy("as_of").collect()
    assert len(got) == 123
    for row in got:
        assert row.as_of.day == calendar.monthrange(row.as_of.year, row.as_of.month)[1]
        latest = {}
        for number, day, e, _, result, _ in sorted(facts, key=lambda f: (f[1], f[0])):
            if day <= row.as_of:
                latest[e] = (day, result)
        active = {e: day for e, (day, result) in latest.items() if result in ("Pass", "Fail")}
        late = Counter(levels[e] for e, day in active.items() if (row.as_of - day).days > {"High": 365, "Medium": 730, "Low": 1095}.get(levels[e], 10**6))
        assert tuple(row)[1:5] == (len(active), late["High"], late["Medium"], late["Low"])
        assert row.overdue_pct == pytest.approx(100 * late.total() / len(active), abs=0.0051)


def test_outbreak_signals_equal_comparing_all_reports(spark):
    pick = random.Random(7)
    rows = []
    for i in range(400):
        place = (Decimal(pick.randint(41_880_000, 41_910_000)) / 10**6, Decimal(pick.randint(-87_660_000, -87_620_000)) / 10**6)
        day = D(2000, 1, 1) if i % 40 == 0 else D(2024, 1, 1) + dt.timedelta(days=pick.randint(0, 120))
        kind = pick.choice(["Complaint", "Suspected Food Poisoning", "Routine Canvass"])
        # One vendor reports again and again from the same spot.
        who = (0, "FEST") if i % 3 == 0 else (pick.randint(0, 30), pick.choice("AB"))
        rows.append((i, kind, *who, *((None, None) if i % 25 == 1 else (Decimal("41.89"), Decimal("-87.64")) if i % 3 == 0 else place), day))
    clean = spark.createDataFrame(rows, "inspection_id long, inspection_type string, license_number int, dba_name string, latitude decimal(9,6), longitude decimal(9,6), inspection_date date")
    reports = [r for r in rows if r[1] != "Routine Canvass"]
    placed = [r for r in reports if r[4] is not None and r[6] != D(2000, 1, 1)]

    def km(a, b):
        p, q = ([math.radians(float(x)) for x in r[4:6]] for r in (a, b))
        cosine = math.sin(p[0]) * math.sin(q[0]) + math.cos(p[0]) * math.cos(q[0]) * math.cos(p[1] - q[1])
        return 6371 * math.acos(min(1.0, cosine))

    expected = {}
    for a in reports:
        near = [b for b in placed if b[2:4] != a[2:4] and 0 <= (a[6] - b[6]).days <= 30 and km(a, b) <= 1] if a in placed else None
        expected[a[0]] = (None,) * 3 if near is None else (len(near), len({b[2:4] for b in near}), sum(b[1] != "Complaint" for b in near))
    got = {r.inspection_id: tuple(r)[5:] for r in outbreaks.outbreak_signals(clean).collect()}
    assert got == expected
    assert sum(bool(c[0]) for c in expected.values()) > 100


def test_audit_finds_each_broken_rule(spark, scratch_dir):
    star = make_star(spark, [(1, D(2024, 1, 1), 7, 1, "Pass", 1), (2, D(2024, 1, 2), 8, 1, "Pass", 0), (3, D(2024, 1, 2), 8, 1, "Pass", 2)])
    violation = "violation_id long, inspection_id long, severity_tier string"
    tier = "Priority (Critical)"
    double = star.dim_geography.withColumns({"zip_code": F.lit(None).cast("string")})
    tables = {
        "dim_date": star.dim_date.where("date_key = 20240101"),
        "dim_facility_type": star.dim_facility_type,
        "dim_geography": double.unionByName(double.withColumn("geography_key", F.lit(2).cast("long"))),
        "dim_establishment": star.dim_establishment.unionByName(star.dim_establishment.where("establishment_key = 7")),
        "fact_inspections": star.fact_inspections.withColumn("facility_type_key", F.when(F.col("inspection_id") > 1, F.col("facility_type_key"))),
        "fact_violations": spark.createDataFrame([(1, 1, tier), (2, 3, tier), (3, 9, tier)], violation),
        "staged_inspections": spark.createDataFrame([(5,), (None,)], "inspection_id long"),
        "staged_violations": spark.createDataFrame([(1, 5, tier), (1, 6, tier), (None, None, tier)], violation),
    }
    wh = Warehouse(spark, scratch_dir)
    report = {(r.table_name, r.rule): (r.rows_checked, r.rows_failing) for r in audit.audit(tables, wh).collect()}
    assert len(report) == 18
    assert {k: v for k, v in report.items() if v[1]} == {
        ("dim_geography", "natural_key"): (2, 2),
        ("dim_establishment", "primary_key"): (3, 2),
        ("dim_establishment", "natural_key"): (3, 2),
        ("fact_inspections", "date_key"): (3, 2),
        ("fact_inspections", "facility_type_key"): (3, 1),
        ("fact_inspections", "violation_counts"): (3, 1),
        ("fact_violations", "inspection_id"): (3, 1),
        ("staged_inspections", "primary_key"): (2, 1),
        ("staged_violations", "primary_key"): (3, 3),
        ("staged_violations", "inspection_id"): (3, 2),
    }
    broken = wh.read("audit_failures").where("rule = 'date_key'")
    assert {r.key for r in broken.collect()} == {"2", "3"}
