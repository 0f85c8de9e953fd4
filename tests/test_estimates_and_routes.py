"""Estimated distinct counts and the reconciliation of the two ingest routes."""

import pytest
from pyspark.sql import functions as F
from inspectra import catalog
from inspectra.operators import marts
from inspectra.sources import tables


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_estimates_are_close_and_exact_when_small(spark, data_root, scale):
    d = str(data_root / scale)
    exact = {r.zip_code: r.active_establishments for r in catalog.zip_risk_summary(spark, d).collect()}
    approx = {r.zip_code: r.active_establishments for r in catalog.approx_zip_risk_summary(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for z, n in exact.items():
        assert approx[z] == n if n < 100 else abs(approx[z] - n) <= 0.05 * n
    e = catalog.overall_summary(spark, d).collect()[0]
    a = catalog.approx_overall_summary(spark, d).collect()[0]
    assert e.unique_establishments == a.unique_establishments or abs(
        e.unique_establishments - a.unique_establishments) <= 0.05 * e.unique_establishments
    assert (e.total_inspections, e.overall_pass_rate_pct, e.total_violations_cited) == (
        a.total_inspections, a.overall_pass_rate_pct, a.total_violations_cited)


def test_sketch_estimate_on_large_group(spark):
    df = spark.range(0, 300000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000003).alias("v"))
    got = {r.g: r.n for r in df.groupBy("g").agg(marts.approx_distinct("v").alias("n")).collect()}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n
