"""Loads in landing order, refreshes from the service, published views, and streams of whole batches."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, same_multiset
from inspectra import catalog
from inspectra.operators import cleansing, star
from inspectra.plans import service_refresh
from inspectra.plans.warehouse import Warehouse
from inspectra.sources import tables
from inspectra.sources.tables import RAW_FIELDS
from inspectra.streaming import landed_batches, offender_alerts

FEED = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", batch_id long, fetched_at timestamp"


def record(number, batch=1, **fields):
    """A feed row made up for the test."""
    values = dict.fromkeys(RAW_FIELDS) | {"inspection_id": str(number), "dba_name": "Cafe", "inspection_date": "2024-05-01", "results": "Pass"} | fields
    return (*values.values(), batch, None)


def test_live_scan_goes_through_the_same_call(spark, scratch_dir):
    rows = [(0, *record(5)[:16]), (1, *record(5, results="Fail")[:16]), (2, *record("x")[:16])]
    records = spark.createDataFrame(rows, "record_position long, " + ", ".join(f"{c} string" for c in RAW_FIELDS))
    log = service_refresh.refresh(service_refresh.live_scan(records, 9), Warehouse(spark, scratch_dir)).collect()
    assert [(r.scan_id, r.scan_ok, r.records_fetched, r.records_rejected, r.new_inspections) for r in log] == [(9, True, 3, 1, 1)]


def test_views_are_published_over_stored_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    counts = {r.view_name: r.row_count for r in catalog.publish_named_views(spark, folder).collect()}
    queries = {
        "vw_establishment_risk_mart": catalog.risk_mart, "vw_latest_visits": catalog.latest_visit,
        "vw_overdue_inspections": catalog.overdue_inspections, "vw_geospatial_hotspot_scores": catalog.hotspot_scores,
        "vw_zip_code_risk_summary": catalog.zip_risk_summary, "vw_top_violations_pareto": catalog.violation_pareto,
        "vw_monthly_seasonality": catalog.monthly_seasonality, "vw_inspection_type_comparison": catalog.inspection_type_comparison,
    }
    assert counts.keys() == queries.keys()
    for name, query in queries.items():
        view, expected = spark.table(name), query(spark, folder)
        assert view.columns == expected.columns and same_multiset(rows_of(view), rows_of(expected)), name
        assert not any("inspection_records" in file for file in view.inputFiles())


# ---------------------------------------------------------------- contract of keys

def test_long_addresses_are_cut_before_grouping(spark):
    long = "1 " + "A" * 300
    clean = cleansing.single_batch_feed(spark.createDataFrame([record(1, address=long), record(2, address=long + "B")], FEED))
    rows = star.dim_geography(clean).collect()
    assert [len(r.street_address) for r in rows] == [255]
    assert {r.geography_key for r in star.fact_inspections(clean).collect()} == {rows[0].geography_key}


def test_staged_facts_point_only_at_facilities_that_exist(spark, data_root):
    si, sv = (read(spark, str(data_root / "sf0.001")) for read in (tables.staged_inspections, tables.staged_violations))
    nameless = si.withColumn("facility_type", F.lit(" "))
    assert star.staged_fact_inspections(nameless, sv).where("facility_type_key IS NOT NULL").count() == 0
    assert star.staged_fact_inspections(si, sv).where("facility_type_key IS NULL").count() == 0


# ---------------------------------------------------------------- streams

class Stopped(Exception):
    pass


def stream(spark, wh, step, per_trigger, stop_at=None):
    """Run over what has landed; optionally fail after the step of one micro-batch, so that it is replayed."""

    def apply(rows, epoch):
        step(rows, epoch)
        if epoch == stop_at:
            raise Stopped

    query = landed_batches.for_each_landed(spark, wh.path("landing"), apply, wh.path("progress"), per_trigger)
    if stop_at is None:
        query.awaitTermination()
    else:
        with pytest.raises(Exception):
            query.awaitTermination()


def expected_alerts(feed):
    """Alerts of a loop over the batches."""
    seen, failures, found = set(), defaultdict(list), {}
    rows = defaultdict(list)
    for r in cleansing.batch_feed(feed).collect():
        rows[r.batch_id].append(r)
    for batch in sorted(rows):
        for r in rows[batch]:
            if r.inspection_id not in seen and r.is_failure:
                failures[r.license_number, r.dba_name].append(r.inspection_date)
        seen |= {r.inspection_id for r in rows[batch]}
        for name, dates in failures.items():
            if len(dates) >= 2:
                found.setdefault(name, (*name, batch, len(dates), max(dates)))
    return list(found.values())


@pytest.mark.parametrize(("per_trigger", "stop_at"), [(1, 3), (4, 0), (None, None)])
def test_alerts_survive_a_stop_after_any_micro_batch(spark, data_root, scratch_dir, per_trigger, stop_at):
    feed = tables.inspection_records(spark, str(data_root / "odd")).repartition(3)
    wh = Warehouse(spark, scratch_dir)
    landed_batches.land_feed(feed, wh.path("landing"))
    step = offender_alerts.alert_step(wh)
    if stop_at is not None:
        stream(spark, wh, step, per_trigger, stop_at)
    stream(spark, wh, step, per_trigger)
    assert same_multiset(rows_of(offender_alerts.raised_alerts(wh)), expected_alerts(feed))
