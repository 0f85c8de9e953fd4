"""Failure-risk model over the risk mart.

A logistic regression learns, from what was known before each visit, whether
the visit fails. Features: risk level, facility category, zip code and
inspection type (one-hot, unseen levels get their own slot), and the history
columns: whether there was a previous visit and whether it failed, days since
it, prior failures, the rolling rate of the last three visits, the visit
number, and a prior-only chronic flag (two or more earlier failures). The
visit's own result, its violation counts and any later visit are never used;
the mart's consecutive-failure and chronic flags include the visit's own
outcome, so they are left out.

Training uses visits before a cut-off date; scoring uses the visits on or after
it. Training and scoring are Spark ML stages, distributed like any other job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["risk_level", "facility_category", "zip_code", "inspection_type"]
PROB_CLIP = (0.001, 0.999)


def model_features(mart: DataFrame) -> DataFrame:
    """Leakage-free feature columns (plus id, date and label)."""
    has_prev = F.col("prev_inspection_date").isNotNull()
    return mart.select(
        "inspection_id", "inspection_date", F.col("is_failure").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        has_prev.cast("double").alias("f_has_prev"),
        F.coalesce(F.col("prev_was_failure"), F.lit(0)).cast("double").alias("f_prev_fail"),
        F.log1p(F.col("days_since_prior_inspection").cast("double")).alias("f_log_gap"),
        F.col("cumulative_prior_failures").cast("double").alias("f_prior_fails"),
        F.coalesce(F.col("rolling_3_prior_failure_rate"), F.lit(0.0)).alias("f_rolling"),
        F.log1p(F.col("inspection_visit_number").cast("double")).alias("f_log_visit"),
        (F.col("cumulative_prior_failures") >= 2).cast("double").alias("f_prior_chronic"),
    )


NUMERIC = ["f_has_prev", "f_prev_fail", "f_log_gap", "f_prior_fails", "f_rolling", "f_log_visit", "f_prior_chronic"]


def failure_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train_and_score(mart: DataFrame, cutoff: _dt.date | str, model_path: str | None = None
                    ) -> tuple[DataFrame, PipelineModel]:
    """Fit on visits before ``cutoff``; return (inspection_id, failure_probability)
    for visits on or after it, and the fitted model (saved to ``model_path``)."""
    feats = model_features(mart)
    cut = F.lit(str(cutoff)).cast("date")
    train = feats.where(F.col("inspection_date") < cut)
    model = failure_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(feats.where(F.col("inspection_date") >= cut))
    out = scored.select("inspection_id", vector_to_array("probability")[1].alias("failure_probability"))
    return out, model


def log_loss_report(mart: DataFrame, scores: DataFrame, cutoff: _dt.date | str) -> DataFrame:
    """Mean log-loss of the scores on the scored visits, next to that of
    predicting the training failure rate for every visit."""
    cut = F.lit(str(cutoff)).cast("date")
    base = mart.where(F.col("inspection_date") < cut).agg(F.avg("is_failure").alias("p")).select(
        F.least(F.greatest("p", F.lit(PROB_CLIP[0])), F.lit(PROB_CLIP[1])).alias("base_rate")
    )
    y = F.col("is_failure").cast("double")

    def ll(p):
        p = F.least(F.greatest(p, F.lit(PROB_CLIP[0])), F.lit(PROB_CLIP[1]))
        return -(y * F.log(p) + (1 - y) * F.log(1 - p))

    scored = scores.join(mart.select("inspection_id", "is_failure"), "inspection_id").join(base)
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg(ll(F.col("failure_probability"))).alias("model_log_loss"),
        F.avg(ll(F.col("base_rate"))).alias("base_rate_log_loss"),
    )
