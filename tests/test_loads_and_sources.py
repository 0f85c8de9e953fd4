"""Load jobs, paged-source replay, JSON archive, JDBC round trip, streaming restart."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, same_multiset
from inspectra.operators import cleansing, star
from inspectra.plans.staging_load import load_staging
from inspectra.plans.warehouse import Warehouse
from inspectra.sources import api_pages, json_archive, tables
from inspectra.streaming import feed_stream

SCALES = ["odd", "sf0.01"]


def counts(wh, names):
    return {n: wh.read(n).count() for n in names}


@pytest.mark.parametrize("scale", SCALES)
def test_staging_load(spark, data_root, scratch_dir, scale):
    feed = tables.inspection_records(spark, str(data_root / scale))
    wh = Warehouse(spark, scratch_dir)
    load_staging(feed, wh)
    n_i, n_v = wh.read("raw_inspections").count(), wh.read("raw_violations").count()
    assert n_i == cleansing.single_batch_feed(feed).count()
    load_staging(feed, wh)
    assert (wh.read("raw_inspections").count(), wh.read("raw_violations").count()) == (n_i, n_v)
    v = wh.read("raw_violations")
    assert v.join(wh.read("raw_inspections"), "inspection_id", "left_anti").count() == 0
    assert v.groupBy("inspection_id").agg(F.countDistinct("batch_id").alias("b")).where("b > 1").count() == 0


def python_pages(pages):
    out = []
    by_scan = {}
    for p in pages:
        by_scan.setdefault(p.scan_id, []).append(p)
    for scan, ps in by_scan.items():
        total, taken, ok = 0, [], True
        for p in sorted(ps, key=lambda x: x.page_no):
            if p.http_status != 200:
                ok = False
                break
            recs = json.loads(p.body)
            taken.extend((p.request_offset + i, r) for i, r in enumerate(recs))
            total += len(recs)
            if len(recs) < p.request_limit or (p.record_limit is not None and total >= p.record_limit):
                break
        for pos, r in taken:
            vals = [None if r.get(f) is None else str(r[f]) for f in tables.RAW_FIELDS]
            out.append((scan, pos, *vals, ok))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_api_page_replay_matches_python(spark, data_root, scale):
    pages = tables.api_pages(spark, str(data_root / scale))
    got = rows_of(api_pages.extract_api_pages(pages))
    assert same_multiset(got, python_pages(pages.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_json_archive_round_trip(spark, data_root, scratch_dir, scale):
    feed = tables.inspection_records(spark, str(data_root / scale))
    for _ in range(2):  # archiving again replaces
        json_archive.write_json_arrays(feed.repartition(3), scratch_dir + "/json")
    back = json_archive.read_json_arrays(spark, scratch_dir + "/json")
    want = feed.select("batch_id", *tables.RAW_FIELDS)
    assert same_multiset(rows_of(back), rows_of(want))
    import glob
    files = glob.glob(scratch_dir + "/json/batch_id=*/*.txt")
    assert files
    total = 0
    for f in files:
        with open(f, encoding="utf-8") as fh:
            arr = json.load(fh)
        assert isinstance(arr, list) and arr
        total += len(arr)
    assert total == feed.count()


@pytest.mark.parametrize("scale", SCALES)
def test_staged_star_job(spark, data_root, scratch_dir, scale):
    from inspectra.plans.staged_star import build_staged_star

    d = str(data_root / scale)
    si, sv = tables.staged_inspections(spark, d), tables.staged_violations(spark, d)
    wh = Warehouse(spark, scratch_dir)
    first = build_staged_star(si, sv, wh)
    n = {k: v.count() for k, v in first.tables().items()}
    again = build_staged_star(si, sv, wh)
    assert {k: v.count() for k, v in again.tables().items()} == n
    assert n["fact_inspections"] == si.count()
    assert again.fact_violations.join(si, "inspection_id", "left_anti").count() == 0
    closed = star.staged_star(si, sv)
    assert same_multiset(rows_of(again.fact_inspections), rows_of(closed.fact_inspections.select(
        *again.fact_inspections.columns)))


def test_monthly_stream_restart_equals_batch(spark, data_root, scratch_dir):
    from inspectra.operators import marts

    feed = tables.inspection_records(spark, str(data_root / "odd"))
    landing, wh = scratch_dir + "/landing", Warehouse(spark, scratch_dir + "/wh")
    ids = [r[0] for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]
    ckpt = scratch_dir + "/ckpt"
    for part in (ids[: len(ids) // 2], ids[len(ids) // 2:]):
        for b in part:
            feed.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(landing)
        q = feed_stream.start_monthly_counts(feed_stream.read_feed_stream(spark, landing, 2), wh, ckpt)
        q.awaitTermination()
    got = feed_stream.monthly_counts(wh)
    want = marts.monthly_seasonality(star.direct_star(feed))
    assert same_multiset(rows_of(got), rows_of(want.select(*got.columns)))


def test_paged_service_reads_every_page_in_parallel(spark, scratch_dir):
    """A file-backed stand-in for the service (records made up for the test)."""
    from inspectra.sources import paged_service

    records = [{"inspection_id": 1000 - i, "dba_name": f"Cafe {i}", "results": "Pass",
                "inspection_date": f"2024-01-{1 + i % 28:02d}T00:00:00.000"} for i in range(23)]
    records[5]["aka_name"] = None
    path = scratch_dir + "/service.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(records, fh)

    def fetch(url, limit, offset):
        with open(url, encoding="utf-8") as fh:
            return json.load(fh)[offset: offset + limit]

    def count(url):
        with open(url, encoding="utf-8") as fh:
            return len(json.load(fh))

    df = paged_service.read_service(spark, path, total=None, page_size=5, fetch=fetch, count=count)
    assert df.rdd.getNumPartitions() == 5
    rows = sorted(df.collect(), key=lambda r: r.record_position)
    assert [r.record_position for r in rows] == list(range(23))
    assert rows[0].inspection_id == "1000" and rows[5].aka_name is None and rows[0].violations is None
    limited = paged_service.read_service(spark, path, total=12, page_size=5, fetch=fetch, count=count)
    assert limited.count() == 12
    capped = paged_service.read_service(spark, path, page_size=5, fetch=fetch, count=count, max_partitions=2)
    assert capped.rdd.getNumPartitions() == 2
    assert sorted(r.record_position for r in capped.collect()) == list(range(23))

    def failing(url, limit, offset):
        raise OSError("HTTP 503")

    with pytest.raises(Exception):
        paged_service.read_service(spark, path, total=10, page_size=5, fetch=failing, count=count).collect()

    def capping(url, limit, offset):
        return fetch(url, min(limit, 3), offset)

    for total in (None, 10):
        with pytest.raises(Exception, match="3 of 5 records"):
            paged_service.read_service(spark, path, total=total, page_size=5, fetch=capping, count=count).collect()
    assert paged_service.read_service(spark, path, total=40, page_size=5, fetch=fetch, count=count).count() == 23


def test_replayed_micro_batch_counts_once(spark, data_root, scratch_dir):
    """Calling the per-micro-batch step twice for the same epoch (a replay after
    a failure) leaves the same month totals."""
    from inspectra.operators import marts

    feed = tables.inspection_records(spark, str(data_root / "odd"))
    wh = Warehouse(spark, scratch_dir)
    firsts = feed_stream.first_rows_per_id(feed)  # the same aggregation, run as a batch
    step = feed_stream._append_month_deltas(wh)
    step(firsts, 0)
    step(firsts, 0)
    got = feed_stream.monthly_counts(wh)
    want = marts.monthly_seasonality(star.direct_star(feed))
    assert same_multiset(rows_of(got), rows_of(want.select(*got.columns)))


def made_up_page(records: str) -> tuple:
    """One full page of a scan, made up for the test."""
    return (7, 0, 0, 1, None, 200, records)


PAGE = "scan_id long, page_no int, request_offset long, request_limit int, record_limit int, http_status int, body string"


def test_page_numbers_keep_their_text(spark):
    body = r'''[{"inspection_id": 12, "latitude":41.80, "longitude" : -8.760E1, "zip": "060", "dba_name": "a \"latitude\": 1.50, b", "city": null}]'''
    row = api_pages.extract_api_pages(spark.createDataFrame([made_up_page(body)], PAGE)).first()
    assert (row.inspection_id, row.latitude, row.longitude, row.zip) == ("12", "41.80", "-8.760E1", "060")
    assert row.dba_name == 'a "latitude": 1.50, b'
    assert row.city is None


def test_violation_ids_that_do_not_fit_stop_the_load(spark):
    from pyspark.sql import functions as F

    from inspectra.plans.staging_load import violation_id

    def number(inspection: int, entry: int) -> int:
        rows = spark.createDataFrame([(inspection, entry)], "i long, e int")
        return rows.select(violation_id(F.col("i"), F.col("e"))).first()[0]

    assert number(12, 3) == 12_000_003
    for inspection, entry in ((10**13, 1), (12, 1_000_000)):
        with pytest.raises(Exception, match="no violation id"):
            number(inspection, entry)


def test_only_an_absent_table_reads_as_empty(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from inspectra.plans.warehouse import Warehouse

    store = Warehouse(spark, scratch_dir)
    schema = spark.range(1).schema
    assert store.read("absent", schema).count() == 0
    with pytest.raises(AnalysisException):
        store.read("absent")


def test_first_load_joins_nothing_against_absent_tables(spark, scratch_dir):
    """Violation rows of a first load are written where they are parsed, without a shuffle."""
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "inspection_id bigint, comment string")
    absent = Warehouse(spark, f"{scratch_dir}/new").read("violations", rows.schema)
    assert absent.columns == rows.columns and absent.collect() == []
    new = rows.join(absent.select("inspection_id").distinct(), "inspection_id", "left_anti")
    assert sorted(map(tuple, new.collect())) == [(1, "a"), (2, "b")]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
