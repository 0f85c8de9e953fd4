"""Per-establishment history features over the inspection fact.

``add_history_features`` states the features as one window, ``partition by
establishment order by (date, id)``: one exchange, one sort, ROWS frames
evaluated in a streaming pass. Its partition is a whole establishment, so an
establishment holding a large share of all visits (the catch-all unlicensed
vendor, for instance) lands in one task. The marts therefore use
``add_history_features_segmented``, which gives the same columns from windows
over segments of an establishment plus a table of what each segment carries over.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.numeric import hundredths_half_up
from inspectra.operators import history

CHRONIC_MIN_PRIOR = 2
ROLLING_VISITS = 3


def history_window(key: str = "establishment_key"):
    return Window.partitionBy(key).orderBy("inspection_date", "inspection_id")


def add_history_features(hist: DataFrame, key: str = "establishment_key",
                         rolling: int = ROLLING_VISITS, chronic_min_prior: int = CHRONIC_MIN_PRIOR) -> DataFrame:
    """Add previous-visit, gap, failure-run, rolling-rate, visit-number and
    chronic-offender columns. Needs inspection_date, inspection_id, is_failure
    and results."""
    w = history_window(key)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    recent = w.rowsBetween(-rolling, -1)
    out = (
        hist.withColumn("prev_inspection_date", F.lag("inspection_date").over(w))
        .withColumn("prev_was_failure", F.lag("is_failure").over(w).cast("int"))
        .withColumn("prev_result", F.lag("results").over(w))
        .withColumn(
            "days_since_prior_inspection",
            F.coalesce(F.datediff("inspection_date", "prev_inspection_date"), F.lit(0)).cast("int"),
        )
        .withColumn(
            "is_consecutive_failure",
            F.when((F.col("is_failure") == 1) & (F.col("prev_was_failure") == 1), 1).otherwise(0).cast("int"),
        )
        .withColumn("cumulative_prior_failures", F.count(F.when(F.col("is_failure") == 1, 1)).over(prior).cast("int"))
        .withColumn("_rf", F.sum("is_failure").over(recent))
        .withColumn("_rn", F.count("is_failure").over(recent))
        .withColumn("rolling_3_prior_failure_rate", hundredths_half_up("_rf", "_rn").cast("double") / 100.0)
        .withColumn("inspection_visit_number", F.row_number().over(w).cast("int"))
        .withColumn(
            "is_chronic_offender",
            F.when(
                (F.col("is_consecutive_failure") == 1) | (F.col("cumulative_prior_failures") >= chronic_min_prior), 1
            ).otherwise(0).cast("int"),
        )
        .drop("_rf", "_rn")
    )
    return out


def add_history_features_segmented(hist: DataFrame, keys: Sequence[str] = history.ESTABLISHMENT,
                                   chronic_min_prior: int = CHRONIC_MIN_PRIOR,
                                   segments: Callable[[DataFrame], DataFrame] = history.in_months) -> DataFrame:
    """The same columns as ``add_history_features`` (three-visit rolling rate),
    computed without one window partition per establishment.

    Positions, failures before and the previous three visits come from a window
    over the visit's segment (see ``operators.history``). What lies in earlier
    segments is carried over: their visits and failures counted, and the last
    three visits before the segment.
    """
    seg = history.within_segment(keys)
    visit = F.struct(
        F.col("inspection_date").alias("d"), F.col("is_failure").alias("f"), F.col("results").alias("r"),
    )
    failed = F.when(F.col("is_failure") == 1, 1)
    rows = (
        segments(hist)
        .withColumn("_rn", F.row_number().over(seg))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys, history.SEGMENT)))
        .withColumn("_fb", F.count(failed).over(history.earlier(seg)))
        .withColumn("_l1", F.lag(visit, 1).over(seg))
        .withColumn("_l2", F.lag(visit, 2).over(seg))
        .withColumn("_l3", F.lag(visit, 3).over(seg))
    )
    last_three = F.when(F.col("_rn") > F.col("_n") - 3, F.struct("_rn", visit.alias("v")))
    joined = history.carry(
        rows,
        per_segment={
            "_sn": F.count(F.lit(1)), "_sf": F.count(failed),
            "_tail": F.transform(F.array_sort(F.collect_list(last_three)), lambda x: x["v"]),
        },
        along={
            "_off_n": lambda w: F.coalesce(F.sum("_sn").over(history.earlier(w)), F.lit(0)),
            "_off_f": lambda w: F.coalesce(F.sum("_sf").over(history.earlier(w)), F.lit(0)),
            "_prev_tail": lambda w: F.flatten(F.collect_list("_tail").over(history.earlier(w, 3))),
        },
        keys=keys,
    )
    # The previous visits in order: those of earlier segments, then those of this one.
    in_seg = F.filter(F.array("_l3", "_l2", "_l1"), lambda x: x.isNotNull())
    previous = F.concat(F.col("_prev_tail"), in_seg)
    out = (
        joined.withColumn("_recent", F.slice(previous, F.greatest(F.size(previous) - 2, F.lit(1)), 3))
        .withColumn("_prev", F.try_element_at("_recent", F.lit(-1)))
        .withColumn("prev_inspection_date", F.col("_prev.d"))
        .withColumn("prev_was_failure", F.col("_prev.f").cast("int"))
        .withColumn("prev_result", F.col("_prev.r"))
        .withColumn(
            "days_since_prior_inspection",
            F.coalesce(F.datediff("inspection_date", "prev_inspection_date"), F.lit(0)).cast("int"),
        )
        .withColumn(
            "is_consecutive_failure",
            F.when((F.col("is_failure") == 1) & (F.col("prev_was_failure") == 1), 1).otherwise(0).cast("int"),
        )
        .withColumn("cumulative_prior_failures", (F.col("_off_f") + F.col("_fb")).cast("int"))
        .withColumn("_rf", F.aggregate("_recent", F.lit(0).cast("bigint"), lambda acc, x: acc + x["f"]))
        .withColumn(
            "rolling_3_prior_failure_rate",
            hundredths_half_up(F.col("_rf"), F.size("_recent")).cast("double") / 100.0,
        )
        .withColumn("inspection_visit_number", (F.col("_off_n") + F.col("_rn")).cast("int"))
        .withColumn(
            "is_chronic_offender",
            F.when(
                (F.col("is_consecutive_failure") == 1) | (F.col("cumulative_prior_failures") >= chronic_min_prior), 1
            ).otherwise(0).cast("int"),
        )
    )
    return out.drop(history.SEGMENT, "_rn", "_n", "_fb", "_l1", "_l2", "_l3", "_off_n", "_off_f", "_prev_tail", "_recent", "_prev", "_rf")


HISTORY_COLUMNS = [
    "prev_inspection_date", "prev_was_failure", "prev_result", "days_since_prior_inspection",
    "is_consecutive_failure", "cumulative_prior_failures", "rolling_3_prior_failure_rate",
    "inspection_visit_number", "is_chronic_offender",
]


def inspection_history(clean: DataFrame) -> DataFrame:
    """History features of cleaned records, whose establishment is a license number and a name."""
    names = ("license_number", "dba_name")
    visits = clean.select("inspection_id", *names, "inspection_date", "is_failure", "results")
    found = add_history_features_segmented(visits, keys=names)
    return found.select("inspection_id", *names, "inspection_date", "is_failure", *HISTORY_COLUMNS)


RISK_MART_COLUMNS = [
    "inspection_id", "establishment_key", "license_number", "dba_name", "aka_name", "risk_level",
    "facility_category", "zip_code", "street_address", "latitude", "longitude", "inspection_date",
    "inspection_year", "inspection_type", "results", "is_failure", "priority_violations_count",
    "serious_violations_count", "core_violations_count", "total_violations_count",
    *HISTORY_COLUMNS,
]


def risk_mart(star) -> DataFrame:
    """One history row per inspection whose establishment and date resolve.

    Establishment and date join inner, facility and geography left. No side is
    forced to broadcast: every dimension grows with the data, so adaptive
    execution picks a broadcast only when a side's measured size is under the
    threshold and a shuffled join otherwise.
    """
    f = star.fact_inspections
    d = star.dim_date.select("date_key", F.col("full_date").alias("inspection_date"), F.col("year").alias("inspection_year"))
    e = star.dim_establishment.select("establishment_key", "license_number", "dba_name", "aka_name", "risk_level")
    ft = star.dim_facility_type.select("facility_type_key", F.col("standardized_category").alias("facility_category"))
    g = star.dim_geography.select("geography_key", "zip_code", "street_address", "latitude", "longitude")
    hist = (
        f.join(e, "establishment_key")
        .join(d, "date_key")
        .join(ft, "facility_type_key", "left")
        .join(g, "geography_key", "left")
    )
    return add_history_features_segmented(hist).select(*RISK_MART_COLUMNS)


RISK_MART_BASIC_COLUMNS = [
    "inspection_id", "establishment_key", "inspection_date", "is_failure",
    "days_since_prior_inspection", "is_consecutive_failure", "cumulative_prior_failures",
    "rolling_3_prior_failure_rate",
]


def risk_mart_basic(star) -> DataFrame:
    """The earlier eight-column view: joins only the date dimension; a null
    establishment key forms its own history."""
    d = star.dim_date.select("date_key", F.col("full_date").alias("inspection_date"))
    hist = star.fact_inspections.join(d, "date_key")
    return add_history_features_segmented(hist).select(*RISK_MART_BASIC_COLUMNS)
