"""Integrity audit of stored tables, which enforce no keys themselves.

Every rule gives the keys of the rows that break it, with the number of such
rows. They are stored in ``audit_failures``; the report counts them per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.rules import TIER_CORE, TIER_PRIORITY, TIER_SERIOUS
from inspectra.plans.warehouse import Warehouse

PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_facility_type": "facility_type_key",
    "dim_geography": "geography_key",
    "dim_establishment": "establishment_key",
    "fact_inspections": "inspection_id",
    "fact_violations": "violation_id",
    "staged_inspections": "inspection_id",
    "staged_violations": "violation_id",
}
NATURAL_KEYS = {
    "dim_facility_type": ("raw_name",),
    "dim_geography": ("street_address", "zip_code"),
    "dim_establishment": ("license_number", "dba_name"),
}
#: Table, its reference, and the table that must have it.
REFERENCES = [
    ("fact_inspections", "date_key", "dim_date"),
    ("fact_inspections", "establishment_key", "dim_establishment"),
    ("fact_inspections", "geography_key", "dim_geography"),
    ("fact_inspections", "facility_type_key", "dim_facility_type"),
    ("fact_violations", "inspection_id", "fact_inspections"),
    ("staged_violations", "inspection_id", "staged_inspections"),
]
TIERS = {"priority": TIER_PRIORITY, "serious": TIER_SERIOUS, "core": TIER_CORE}


def key_text(columns: Sequence[str]) -> Column:
    """The key as text: the value itself, or the JSON of several."""
    return F.col(columns[0]).cast("string") if len(columns) == 1 else F.to_json(F.struct(*columns))


def repeated(table: DataFrame, columns: Sequence[str], nulls_fail: bool) -> DataFrame:
    """Keys held by several rows, nulls being equal; with ``nulls_fail`` also a null that occurs once."""
    fails = F.col("rows") > 1
    if nulls_fail:
        fails = fails | F.col(columns[0]).isNull()
    return table.groupBy(*columns).agg(F.count("*").alias("rows")).where(fails).select(key_text(columns).alias("key"), "rows")


def unresolved(table: DataFrame, key: str, reference: str, target: DataFrame) -> DataFrame:
    """Rows whose reference is null or leads nowhere."""
    known = target.select(reference).distinct()
    return table.join(known, reference, "left_anti").select(key_text([key]).alias("key"), F.lit(1).cast("long").alias("rows"))


def miscounted(facts: DataFrame, violations: DataFrame) -> DataFrame:
    """Inspections whose violation counts differ from the violations stored for them."""
    stored = violations.groupBy("inspection_id").agg(
        F.count("*").alias("_total"), *[F.count_if(F.col("severity_tier") == tier).alias(f"_{name}") for name, tier in TIERS.items()]
    )
    same = [F.col(f"{name}_violations_count").eqNullSafe(F.coalesce(f"_{name}", F.lit(0))) for name in ("total", *TIERS)]
    wrong = ~reduce(Column.__and__, same)
    return facts.join(stored, "inspection_id", "left").where(wrong).select(key_text(["inspection_id"]).alias("key"), F.lit(1).cast("long").alias("rows"))


def audit(tables: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Check every rule on ``tables``, store the failing keys in ``wh`` and report the rows checked and failing per rule."""
    failing = {(name, "primary_key"): repeated(tables[name], [key], nulls_fail=True) for name, key in PRIMARY_KEYS.items()}
    failing |= {(name, "natural_key"): repeated(tables[name], key, nulls_fail=False) for name, key in NATURAL_KEYS.items()}
    failing |= {(name, ref): unresolved(tables[name], PRIMARY_KEYS[name], ref, tables[target]) for name, ref, target in REFERENCES}
    failing["fact_inspections", "violation_counts"] = miscounted(tables["fact_inspections"], tables["fact_violations"])

    labelled = [rows.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "key", "rows") for (name, rule), rows in failing.items()]
    wh.overwrite("audit_failures", reduce(DataFrame.unionByName, labelled))

    sizes = reduce(DataFrame.unionByName, [t.agg(F.count("*").alias("rows_checked")).withColumn("table_name", F.lit(name)) for name, t in tables.items()])
    rules = wh.spark.createDataFrame(list(failing), "table_name string, rule string")
    counted = wh.read("audit_failures", labelled[0].schema).groupBy("table_name", "rule").agg(F.sum("rows").alias("rows_failing"))
    return (
        rules.join(F.broadcast(sizes), "table_name")
        .join(counted, ["table_name", "rule"], "left")
        .select("table_name", "rule", "rows_checked", F.coalesce("rows_failing", F.lit(0)).alias("rows_failing"))
    )
