"""Corrective load: the newest landed record of an inspection replaces the stored one.

The insert-only load keeps the first record of an inspection, so a corrected
result never arrives. Here ``corrected_inspections`` holds one row per
inspection, from its newest valid record: the cleaned columns, the tier counts
and the violations themselves, which are therefore replaced together with it.

The row also remembers what decides between records: the newest record, the
fields that order the first one, and a digest of each distinct record. All three
merge by maximum, minimum and union, so loading batches again or in another
order gives the same table.

The table is partitioned by ranges of inspection ids. New ids and corrections
mostly concern recent inspections, so a load reads and rewrites few of them. Each
is replaced whole; a load that stopped half way converges when run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.rules import classify_result
from inspectra.operators import cleansing, star, violations
from inspectra.plans.warehouse import Warehouse
from inspectra.sources.tables import RAW_FIELDS

TABLE = "corrected_inspections"
ESTABLISHMENTS = "corrected_establishments"
#: Inspection ids in one partition.
RANGE = 1_000_000
#: Files that a partition is written to.
FILES = 8
LANDED = ("batch_id", "fetched_at")
#: Enough to find the first record's result: what follows it in the order cannot change it.
UP_TO_RESULTS = RAW_FIELDS[: RAW_FIELDS.index("results") + 1]

COUNTS = ("priority_violations_count", "serious_violations_count", "core_violations_count", "total_violations_count")
RESULT_COLUMNS = [
    "inspection_id", "current_batch_id", "license_number", "dba_name", "risk_level", "inspection_date",
    "inspection_type", "results", "is_failure", *COUNTS, "original_results", "versions",
]


def record_digest() -> Column:
    """A digest of the sixteen raw fields; null and empty text differ."""
    return F.sha2(F.to_json(F.struct(*RAW_FIELDS)), 256)


def known_records(valid: DataFrame) -> DataFrame:
    """Per inspection id, what decides between its valid records."""
    return valid.groupBy("_id").agg(
        F.max(F.struct(*LANDED, *RAW_FIELDS)).alias("newest"),
        F.min(F.struct(*LANDED, *UP_TO_RESULTS)).alias("first"),
        F.collect_set(record_digest()).alias("records"),
    )


def corrected(known: DataFrame) -> DataFrame:
    """The stored row of each inspection."""
    chosen = known.select("_id", "newest.*", F.struct("newest", "first", "records").alias("known"))
    clean = violations.with_direct_matches(cleansing.clean_records(chosen, keep=["known"]))
    counts = [count.alias(name) for count, name in zip(violations.match_tier_counts(), COUNTS, strict=True)]
    return clean.select(
        *cleansing.CLEAN_COLUMNS, F.col("batch_id").alias("current_batch_id"), *counts,
        F.col("_matches").alias("entries"), F.col("_primary").alias("entries_have_comments"),
        classify_result(F.col("known.first.results")).alias("original_results"),
        F.size("known.records").cast("long").alias("versions"),
        "known", F.expr(f"inspection_id div {RANGE}").alias("id_range"),
    )


def merge_corrections(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Merge landed batches into the stored inspections and return them."""
    wh.replace_partitions("quarantine", cleansing.quarantine_rejects(raw), ["batch_id"])
    incoming = known_records(cleansing.loadable(raw))
    stored = wh.read(TABLE, corrected(incoming).schema)
    touched = incoming.select(F.expr(f"_id div {RANGE}").alias("id_range")).distinct()
    before = stored.join(touched, "id_range", "left_semi").select(F.col("inspection_id").alias("_id"), "known.*")
    merged = incoming.unionByName(before).groupBy("_id").agg(
        F.max("newest").alias("newest"), F.min("first").alias("first"),
        F.array_distinct(F.flatten(F.collect_list("records"))).alias("records"),
    )
    # A few files for each range, not one from every task.
    rows = corrected(merged).repartition("id_range", F.expr(f"pmod(inspection_id, {FILES})"))
    wh.replace_partitions(TABLE, rows, ["id_range"])
    now = wh.read(TABLE)
    # Alias, risk level and dates follow the corrected records, also where one left its establishment.
    wh.overwrite(ESTABLISHMENTS, star.dim_establishment(now))
    return now


def corrected_violations(wh: Warehouse) -> DataFrame:
    """The stored violations, one row each."""
    rows = wh.read(TABLE).select("inspection_id", F.col("entries").alias("_matches"), F.col("entries_have_comments").alias("_primary"))
    return violations.explode_matches(rows, ["inspection_id"])
