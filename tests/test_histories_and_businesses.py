"""Follow-ups, versions, businesses and corrections against plain loops over the same rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, same_multiset
from inspectra import catalog
from inspectra.operators import businesses, cleansing, establishment_versions
from inspectra.plans import corrective_load
from inspectra.plans.warehouse import Warehouse
from inspectra.sources import tables
from inspectra.sources.tables import RAW_FIELDS
from test_history_and_marts import make_star

D = dt.date
CLEAN = "inspection_id long, license_number int, dba_name string, address string, aka_name string, risk_level string, inspection_date date, is_failure int"


@pytest.fixture(scope="module")
def busy_star(spark):
    """Visits over two years; one establishment has half of them."""
    pick = random.Random(4)
    results = ["Pass", "Fail", "No Entry", "Pass w/ Conditions"]
    facts = [(i, D(2023, 1, 1) + dt.timedelta(days=pick.randint(0, 700)), 1 if pick.random() < 0.5 else pick.randint(2, 30), 1, pick.choices(results, [1, 6, 3, 1])[0], 0)
             for i in pick.sample(range(10**6), 900)]
    cited = [(i, pick.randint(1, 4)) for i, *_ in facts for _ in range(pick.randint(0, 3))]
    violations = spark.createDataFrame([(i, c, "T") for i, c in cited], "inspection_id long, violation_code int, severity_tier string")
    return make_star(spark, facts, violations=violations), facts, cited


def visits_of(facts):
    by_establishment = defaultdict(list)
    for number, day, establishment, _, result, _ in sorted(facts, key=lambda f: (f[1], f[0])):
        by_establishment[establishment].append((number, day, result))
    return by_establishment.values()


def test_versions_are_runs_of_equal_values(spark):
    pick = random.Random(9)
    rows = [(i, pick.randint(1, 4), "A", "X", "aka", pick.choice(["High", "Low"]), D(2023, 1, 1) + dt.timedelta(days=pick.randint(0, 300)), 0) for i in range(400)]
    versions = establishment_versions.inspection_versions(spark.createDataFrame(rows, CLEAN))
    expected, last = [], {}
    for row in sorted(rows, key=lambda r: (r[6], r[0])):
        runs = last.setdefault(row[1], [])
        if not runs or runs[-1][3] != row[5]:
            if runs:
                runs[-1][5] = row[6]
            runs.append([row[1], "A", len(runs) + 1, row[5], row[6], None, 0])
            expected.append(runs[-1])
        runs[-1][6] += 1
    got = establishment_versions.establishment_history(versions.checkpoint()).drop("aka_name")
    assert same_multiset(rows_of(got), [tuple(r) for r in expected])


def test_history_dimension_covers_every_inspection(spark, data_root):
    folder = str(data_root / "odd")
    found = catalog.dim_establishment_history(spark, folder)
    assert found.agg(F.sum("inspections")).first()[0] == catalog.clean_inspection_records(spark, folder).count()


def test_businesses_join_over_chains_of_any_length(spark):
    def row(i, license_number, name, address):
        return (i, license_number, name, address, "", "", D(2024, 1, i % 28 + 1), i % 2)

    chain = [row(100 + i, 1000 + i // 2, f"N{(i + 1) // 2}", f"A{(i + 1) // 2}") for i in range(60)]
    rows = [
        row(1, 7, "X", "P"), row(2, 8, "X", "P"), row(3, 8, "Y", "Q"), *chain,
        row(4, 0, "UNKNOWN", "P"), row(5, 0, "UNKNOWN", "P"), row(6, 0, "Z", "UNKNOWN ADDRESS"), row(7, 0, "Z", "R"), row(8, 0, "Z", "R"),
    ]
    clean = spark.createDataFrame(rows, CLEAN)
    places = businesses.business_places(clean)
    got = {r.business_id: (r.licenses, r.establishments, r.total_inspections) for r in businesses.businesses(places).collect()}
    assert got == {1: (2, 3, 3), 100: (30, 60, 60), 4: (0, 1, 1), 5: (0, 1, 1), 6: (0, 1, 1), 7: (0, 1, 2)}
    of = {r.inspection_id: r.business_id for r in businesses.business_of_inspections(clean, places).collect()}
    assert len(of) == len(rows) and of[3] == 1 and of[159] == 100 and of[5] == 5 and of[8] == 7


# ---------------------------------------------------------------- corrections

def stored(wh):
    table = wh.read(corrective_load.TABLE).select(*corrective_load.RESULT_COLUMNS)
    return rows_of(table), rows_of(corrective_load.corrected_violations(wh)), rows_of(wh.read(corrective_load.ESTABLISHMENTS))


def test_corrections_arrive_in_any_order(spark, data_root, scratch_dir):
    feed = tables.inspection_records(spark, str(data_root / "odd"))
    whole = Warehouse(spark, scratch_dir + "/whole")
    corrective_load.merge_corrections(feed, whole)
    expected = stored(whole)
    single = Warehouse(spark, scratch_dir + "/single")
    batches = [r[0] for r in feed.select("batch_id").distinct().orderBy(F.desc("batch_id")).collect()]
    for group in (batches[::2], batches[1::2], batches[:3]):
        corrective_load.merge_corrections(feed.where(F.col("batch_id").isin(group)), single)
    assert all(same_multiset(a, b) for a, b in zip(stored(single), expected, strict=True))


def test_the_newest_record_is_current(spark, data_root, scratch_dir):
    feed = tables.inspection_records(spark, str(data_root / "sf0.001"))
    by_id = defaultdict(list)
    for r in cleansing.loadable(feed).collect():
        raw = [(r[f] is not None, r[f] or "") for f in RAW_FIELDS]
        by_id[r._id].append((r.batch_id, r.fetched_at, raw))
    merged = corrective_load.merge_corrections(feed, Warehouse(spark, scratch_dir))
    found = {r.inspection_id: (r.current_batch_id, r.versions, r.known.newest.violations) for r in merged.collect()}
    at = RAW_FIELDS.index("violations")
    expected = {}
    for number, records in by_id.items():
        newest = max(records)
        expected[number] = (newest[0], len({tuple(raw) for *_, raw in records}), newest[2][at][1] if newest[2][at][0] else None)
    assert found == expected
    originals = {r.inspection_id: r.results for r in cleansing.single_batch_feed(feed).collect()}
    assert {r.inspection_id: r.original_results for r in merged.collect()} == originals
