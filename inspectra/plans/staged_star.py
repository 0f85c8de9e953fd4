"""Staged ingest, step two: build the star from the staging tables and store it.

Each table is appended insert-only: dimension rows by natural key, inspection
facts by id, violation facts by staging violation id. Violations of
inspections that are not staged (an interrupted staging load) are not loaded.
Running the job again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from inspectra.operators import star
from inspectra.plans.warehouse import Warehouse

STAGED_KEYS = {
    "dim_date": ["date_key"],
    "dim_facility_type": ["raw_name"],
    "dim_geography": ["street_address", "zip_code"],
    "dim_establishment": ["license_number", "dba_name"],
    "fact_inspections": ["inspection_id"],
    "fact_violations": ["staging_violation_id"],
}


def _new_rows(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    cond = [incoming[k].eqNullSafe(stored[k]) for k in keys]
    return incoming.join(stored.select(*keys), cond, "left_anti")


def build_staged_star(staged_inspections: DataFrame, staged_violations: DataFrame, wh: Warehouse) -> star.Star:
    built = star.staged_star(staged_inspections, staged_violations)
    for name, df in built.tables().items():
        stored = wh.read(name, df.schema)
        wh.append(name, _new_rows(df, stored, STAGED_KEYS[name]))
    return star.Star(*(wh.read(n) for n in built.tables()))
