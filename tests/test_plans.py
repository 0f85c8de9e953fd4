"""Physical-plan properties of the queries."""

import inspect
import re

import pytest

from inspectra import catalog

WRITING = {"load_star_direct", "load_staging", "table_counts", "build_risk_mart", "run_direct_end_to_end",
           "archive_raw_json", "relational_table_round_trip", "predict_inspection_failure",
           "build_star_from_staging", "publish_named_views", "dim_establishment_history", "resolve_businesses",
           "merge_corrected_inspections", "late_batch_replay", "refresh_from_service", "load_star_stream",
           "stream_monthly_seasonality", "stream_repeat_offender_alerts"}
NAMES = [n for n, f in inspect.getmembers(catalog, inspect.isfunction)
         if f.__module__ == catalog.__name__ and not n.startswith("_") and n not in WRITING]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_properties(spark, data_root, name):
    plan = plan_of(getattr(catalog, name)(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    # A window with no partition key may only run over an aggregated table.
    for m in re.finditer(r"Window \[.*?\], \[\], \[", plan):
        below = plan[m.end():]
        assert re.search(r"HashAggregate|SortAggregate|ObjectHashAggregate", below)


def test_risk_mart_history_is_partitioned(spark, data_root):
    plan = plan_of(catalog.risk_mart(spark, str(data_root / "sf0.001")))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(w.strip() for w in windows)


def test_star_branches_share_one_raw_shuffle(spark, data_root):
    """Facts and dimensions all start from the per-batch choice of rows; the
    raw feed is scanned and shuffled once and the other branches reuse it."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(catalog.hotspot_scores(spark, str(data_root / "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert plan.count("ReusedExchange") >= 2


def test_hot_id_is_combined_before_the_shuffle(spark):
    """One inspection id repeated 60,000 times (copies of one landed page) next
    to ordinary ids: the choice of one row per id aggregates partially before
    the exchange, and the result keeps exactly one row per id."""
    from pyspark.sql import functions as F

    from inspectra.operators import cleansing
    from inspectra.sources.tables import RAW_FIELDS

    base = spark.range(0, 60000).select(
        F.when(F.col("id") < 60000 - 500, F.lit("777")).otherwise(F.col("id").cast("string")).alias("inspection_id"),
        *[F.lit(None).cast("string").alias(c) for c in RAW_FIELDS[1:]],
        F.lit(1).cast("bigint").alias("batch_id"),
        F.expr("timestamp'2025-01-02 03:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 7)").alias("fetched_at"),
    ).repartition(8)
    chosen = cleansing.first_record_per_id(cleansing.loadable(base))
    plan = plan_of(chosen)
    assert re.search(r"Exchange hashpartitioning\(_id", plan)
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(_id")
    rows = chosen.collect()
    assert len(rows) == 501
    hot = [r for r in rows if r._id == 777][0]
    assert hot.fetched_at.second == 0


@pytest.mark.parametrize("name", ["monthly_seasonality", "latest_visit", "overdue_inspections"])
def test_queries_without_violations_do_not_parse_them(spark, data_root, name):
    assert "Comments:" not in plan_of(getattr(catalog, name)(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize("name", ["dim_date", "dim_facility_type", "dim_establishment", "monthly_seasonality", "risk_mart_basic"])
def test_queries_without_violations_do_not_read_them(spark, data_root, name):
    scans = re.findall(r"ReadSchema: struct<(.*?)>|FileScan parquet \[(.*?)\]", plan_of(getattr(catalog, name)(spark, str(data_root / "sf0.001"))))
    assert scans and not any("violations" in part for scan in scans for part in scan)
