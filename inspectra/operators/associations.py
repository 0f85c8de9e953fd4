"""Which violation codes are cited together, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.operators.violations import code_sql, with_direct_matches
from inspectra.plans.warehouse import stored


def cited_codes(clean: DataFrame) -> DataFrame:
    """Per cleaned record with violations: its different codes in order, read from its own text without a shuffle."""
    matched = with_direct_matches(clean).where("size(_matches) > 0")
    return matched.select(F.expr(f"array_sort(array_compact(array_distinct(transform(_matches, m -> {code_sql('m')}))))").alias("codes"))


def code_associations(clean: DataFrame) -> DataFrame:
    """One row per two codes that some inspection cites together, ``code_a`` the smaller.

    A shares b's inspections in ``share_of_a`` of its own; ``lift`` is 1 when the codes come together as often as
    independent ones would. Pairs are spelt out one code at a time and counted before they are shuffled, so the
    shuffle is bounded by the number of different pairs.
    """
    inspections = stored(cited_codes(clean))
    total = inspections.count()
    cited = inspections.select(F.explode("codes").alias("code")).groupBy("code").count()
    first = inspections.select("codes", F.posexplode("codes").alias("at", "code_a"))
    pairs = first.select("code_a", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("code_b"))
    return (
        pairs.groupBy("code_a", "code_b")
        .agg(F.count("*").alias("inspections_both"))
        .join(cited.select(F.col("code").alias("code_a"), F.col("count").alias("inspections_a")), "code_a")
        .join(cited.select(F.col("code").alias("code_b"), F.col("count").alias("inspections_b")), "code_b")
        .select(
            "code_a", "code_b", "inspections_a", "inspections_b", "inspections_both",
            (F.col("inspections_both") / F.col("inspections_a")).alias("share_of_a"),
            (F.col("inspections_both") / F.col("inspections_b")).alias("share_of_b"),
            (F.col("inspections_both").cast("double") * total / (F.col("inspections_a").cast("double") * F.col("inspections_b"))).alias("lift"),
        )
    )
