"""Held-out quality and determinism of the failure-risk model."""

import datetime as dt

from pyspark.sql import functions as F

from inspectra import catalog
from inspectra.operators import failure_model

CUT = dt.date(2025, 1, 1)


def test_model_beats_base_rate_and_is_deterministic(spark, data_root, scratch_dir):
    mart = catalog.risk_mart(spark, str(data_root / "sf0.1")).checkpoint()
    scores, _ = failure_model.train_and_score(mart, CUT, model_path=scratch_dir + "/model")
    scores = scores.checkpoint()
    report = failure_model.log_loss_report(mart, scores, CUT).collect()[0]
    assert report.scored_rows == mart.where(F.col("inspection_date") >= F.lit(str(CUT)).cast("date")).count()
    assert report.model_log_loss < report.base_rate_log_loss
    assert scores.where((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    again, _ = failure_model.train_and_score(mart, CUT)
    a = {r.inspection_id: r.failure_probability for r in scores.collect()}
    b = {r.inspection_id: r.failure_probability for r in again.collect()}
    assert a == b


def test_features_do_not_use_the_visit_outcome(spark, data_root):
    mart = catalog.risk_mart(spark, str(data_root / "sf0.01"))
    feats = failure_model.model_features(mart)
    used = set(failure_model.CATEGORICAL) | set(failure_model.NUMERIC)
    assert not used & {"is_failure", "results", "is_consecutive_failure", "is_chronic_offender",
                       "priority_violations_count", "total_violations_count"}
    flipped = mart.withColumn("is_failure", 1 - F.col("is_failure")).withColumn("results", F.lit("x"))
    cols = list(used)
    assert sorted(map(tuple, feats.select(*cols).collect())) == sorted(
        map(tuple, failure_model.model_features(flipped).select(*cols).collect()))
