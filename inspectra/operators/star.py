"""Star schema: four dimensions and two facts.

Dimensions are keyed by natural keys and carry a 64-bit surrogate key that is
a hash of the natural key, so a key never needs a lookup table, survives
reloads and is the same on every executor. Facts carry the same hashes, so
resolving a dimension key is a column expression, not a join.

``direct_star`` computes the tables that loading the feed batch by batch,
insert-only, leaves behind, in one declarative pass: a dimension row keeps the
attributes of the first batch that held its key, an inspection keeps its first
batch's row, and violations are added for an inspection from the first batch
whose row carries any. It is the closed form of ``plans.direct_load``.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.numeric import calendar_sql, date_key, key64
from inspectra.functions.rules import classify_facility, classify_inspection_type, classify_risk
from inspectra.functions.text import clean_text, strip, title_case
from inspectra.operators import cleansing
from inspectra.operators.violations import (
    ENTRY_FIELDS,
    explode_matches,
    match_tier_counts,
    with_direct_matches,
)

MAX_FACILITY_NAME = 150
MAX_ADDRESS = 255
CITY, STATE = "CHICAGO", "IL"


@dataclass
class Star:
    dim_date: DataFrame
    dim_facility_type: DataFrame
    dim_geography: DataFrame
    dim_establishment: DataFrame
    fact_inspections: DataFrame
    fact_violations: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


# ---------------------------------------------------------------- natural keys

def facility_name(c: Column | str) -> Column:
    """Dimension name of a cleaned facility text: its first 150 characters."""
    if isinstance(c, str):
        return F.expr(f"substring({c}, 1, {MAX_FACILITY_NAME})")
    return F.substring(c, 1, MAX_FACILITY_NAME)


def facility_key(name: Column | str) -> Column:
    """Key of a facility name; a column name gives the key of its first 150 characters' text as is."""
    return key64(name)


def geography_key(address: Column | str, zip_code: Column | str) -> Column:
    if isinstance(address, str) and isinstance(zip_code, str):
        return key64(address, f"coalesce({zip_code}, '')")
    return key64(address, F.coalesce(zip_code, F.lit("")))


def establishment_key(license_number: Column | str, dba_name: Column | str) -> Column:
    return key64(license_number, dba_name)


# ---------------------------------------------------------------- dimensions

def dim_date(dates: DataFrame, col: str = "inspection_date") -> DataFrame:
    """One row per distinct non-null date with calendar attributes."""
    d = dates.select(F.col(col).alias("d")).where(F.col("d").isNotNull()).distinct()
    return d.selectExpr(*calendar_sql("d"))


def dim_date_first_batch(per_batch: DataFrame) -> DataFrame:
    """``dim_date`` with the earliest batch holding each date."""
    d = per_batch.groupBy(F.col("inspection_date").alias("d")).agg(F.min("batch_id").alias("batch_id"))
    return d.where(F.col("d").isNotNull()).selectExpr(*calendar_sql("d"), "batch_id")


def _facility_columns() -> list[Column]:
    return [facility_key("raw_name").alias("facility_type_key"), F.col("raw_name"),
            classify_facility("raw_name").alias("standardized_category")]


def dim_facility_type(clean: DataFrame) -> DataFrame:
    """Distinct facility names (cut to 150) with their category."""
    names = clean.select(facility_name("facility_type").alias("raw_name")).distinct()
    return names.select(*_facility_columns())


def dim_facility_type_first_batch(per_batch: DataFrame) -> DataFrame:
    """``dim_facility_type`` with the earliest batch holding each name."""
    names = per_batch.groupBy(facility_name("facility_type").alias("raw_name")).agg(F.min("batch_id").alias("batch_id"))
    return names.select(*_facility_columns(), "batch_id")


def street_address() -> Column:
    """Dimension address of a cleaned record: its first 255 characters."""
    return F.substring("address", 1, MAX_ADDRESS)


def _newest(cols: list[str]) -> Column:
    """The given columns of the row with the greatest (date, id)."""
    return F.max_by(F.struct(*cols), F.struct("inspection_date", "inspection_id"))


def dim_geography(clean: DataFrame) -> DataFrame:
    """One row per (address, zip); coordinates of the newest row, even when null."""
    g = clean.groupBy(street_address().alias("address"), "zip_code").agg(_newest(["latitude", "longitude"]).alias("_n"))
    return g.select(
        geography_key("address", "zip_code").alias("geography_key"),
        F.col("address").alias("street_address"),
        F.lit(CITY).alias("city"),
        F.lit(STATE).alias("state"),
        "zip_code",
        F.col("_n.latitude").alias("latitude"),
        F.col("_n.longitude").alias("longitude"),
    )


def dim_establishment(clean: DataFrame) -> DataFrame:
    """One row per (license, name): alias and risk of the newest row; first and last dates."""
    g = clean.groupBy("license_number", "dba_name").agg(
        _newest(["aka_name", "risk_level"]).alias("_n"),
        F.min("inspection_date").alias("first_inspection_date"),
        F.max("inspection_date").alias("last_inspection_date"),
    )
    return g.select(
        establishment_key("license_number", "dba_name").alias("establishment_key"),
        "license_number",
        "dba_name",
        F.col("_n.aka_name").alias("aka_name"),
        F.col("_n.risk_level").alias("risk_level"),
        "first_inspection_date",
        "last_inspection_date",
    )


def dim_geography_first_batch(per_batch: DataFrame) -> DataFrame:
    """``dim_geography`` of the earliest batch holding each (address, zip), in
    one aggregation: the newest row of the earliest batch is the greatest
    (-batch, date, id)."""
    g = per_batch.groupBy(street_address().alias("address"), "zip_code").agg(
        F.max_by(F.struct("latitude", "longitude"),
                 F.struct((-F.col("batch_id")).alias("b"), "inspection_date", "inspection_id")).alias("_n"),
        F.min("batch_id").alias("batch_id"),
    )
    return g.select(
        geography_key("address", "zip_code").alias("geography_key"),
        F.col("address").alias("street_address"), F.lit(CITY).alias("city"), F.lit(STATE).alias("state"),
        "zip_code", F.col("_n.latitude").alias("latitude"), F.col("_n.longitude").alias("longitude"), "batch_id",
    )


def dim_establishment_first_batch(per_batch: DataFrame) -> DataFrame:
    """``dim_establishment`` of the earliest batch holding each (license, name),
    in one aggregation: alias and risk of the greatest (-batch, date, id); the
    first and last dates of the earliest batch from min and max of (batch, date)
    and (-batch, date)."""
    g = per_batch.groupBy("license_number", "dba_name").agg(
        F.max_by(F.struct("aka_name", "risk_level"),
                 F.struct((-F.col("batch_id")).alias("b"), "inspection_date", "inspection_id")).alias("_n"),
        F.min(F.struct("batch_id", "inspection_date")).alias("_first"),
        F.max(F.struct((-F.col("batch_id")).alias("b"), "inspection_date")).alias("_last"),
    )
    return g.select(
        establishment_key("license_number", "dba_name").alias("establishment_key"),
        "license_number", "dba_name",
        F.col("_n.aka_name").alias("aka_name"), F.col("_n.risk_level").alias("risk_level"),
        F.col("_first.inspection_date").alias("first_inspection_date"),
        F.col("_last.inspection_date").alias("last_inspection_date"),
        F.col("_first.batch_id").alias("batch_id"),
    )


# ---------------------------------------------------------------- facts

FACT_COLUMNS = [
    "inspection_id", "date_key", "establishment_key", "geography_key", "facility_type_key",
    "inspection_type", "results", "is_failure", "priority_violations_count",
    "serious_violations_count", "core_violations_count", "total_violations_count",
    "days_since_last_inspection", "prior_failures_cumulative",
]


def fact_inspections(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One fact per cleaned record: hashed dimension keys, labels, tier counts."""
    extra = extra or []
    clean = with_direct_matches(clean)
    counts = match_tier_counts()
    renamed = ["priority_violations_count", "serious_violations_count", "core_violations_count", "total_violations_count"]
    return clean.select(
        "inspection_id",
        "date_key",
        establishment_key("license_number", "dba_name").alias("establishment_key"),
        geography_key(f"substring(address, 1, {MAX_ADDRESS})", "zip_code").alias("geography_key"),
        key64(f"substring(facility_type, 1, {MAX_FACILITY_NAME})").alias("facility_type_key"),
        "inspection_type",
        "results",
        "is_failure",
        *[c.alias(n) for c, n in zip(counts, renamed)],
        F.lit(None).cast("int").alias("days_since_last_inspection"),
        F.lit(0).alias("prior_failures_cumulative"),
        *extra,
    )


VIOLATION_COLUMNS = ["violation_id", "inspection_id", "entry_position", *ENTRY_FIELDS, "batch_id"]


def with_violation_id(v: DataFrame) -> DataFrame:
    return v.withColumn("violation_id", key64("inspection_id", "entry_position"))


# ---------------------------------------------------------------- whole star

def first_batch(df: DataFrame, key: list[str]) -> DataFrame:
    """Per natural key, the row of the earliest batch that held it."""
    return cleansing.first_per_key(df, key, ["batch_id"]).select(*df.columns)


def direct_star(raw: DataFrame) -> Star:
    """Final star after loading every batch of the raw feed in batch order,
    insert-only (see module docstring). ``batch_id`` is the batch that added a row."""
    per_batch = cleansing.batch_feed(raw)
    facts = first_batch_facts(per_batch)
    geo = dim_geography_first_batch(per_batch)
    est = dim_establishment_first_batch(per_batch)
    violations = violations_first_nonempty_batch(per_batch)
    return Star(
        dim_date=dim_date_first_batch(per_batch),
        dim_facility_type=dim_facility_type_first_batch(per_batch),
        dim_geography=geo,
        dim_establishment=est,
        fact_inspections=facts,
        fact_violations=violations,
    )


def first_batch_facts(per_batch: DataFrame) -> DataFrame:
    """Facts of each inspection's first batch. Fact columns (with tier counts)
    are computed before choosing the batch, so the shuffle that chooses it
    carries compact fact rows rather than the violation text. Each column is
    chosen on its own (an id has one row per batch), so a query that uses no
    tier counts never parses violations."""
    facts = fact_inspections(per_batch, extra=["batch_id"])
    columns = [c for c in facts.columns if c not in ("inspection_id", "batch_id")]
    chosen = facts.groupBy("inspection_id").agg(*[F.min_by(c, "batch_id").alias(c) for c in columns], F.min("batch_id").alias("batch_id"))
    return chosen.select(*facts.columns)


def violations_first_nonempty_batch(per_batch: DataFrame) -> DataFrame:
    """Violations stored by insert-only loads: for each inspection, the Direct
    entries of the first batch whose row has any, tagged with that batch."""
    with_matches = with_direct_matches(per_batch).select("inspection_id", "batch_id", "_primary", "_matches").where(
        F.size("_matches") > 0
    )
    chosen = cleansing.first_per_key(with_matches, ["inspection_id"], ["batch_id"])
    return with_violation_id(explode_matches(chosen, ["inspection_id", "batch_id"])).select(*VIOLATION_COLUMNS)


# ---------------------------------------------------------------- staged route

STAGED_MISSING_DATE = "2000-01-01"


def _staged_keys(si: DataFrame) -> DataFrame:
    """Natural keys of staged inspections under the staged cleansing rules."""
    dba = clean_text("dba_name")
    address = clean_text("address")
    zip5 = F.substring(F.col("zip_code"), 1, 5)
    fac = clean_text("facility_type")
    return si.select(
        "*",
        F.coalesce(F.col("license_number"), F.lit(0)).alias("_license"),
        F.when(dba == "", F.lit("UNKNOWN")).otherwise(dba).alias("_dba"),
        F.when(address == "", F.lit("UNKNOWN ADDRESS")).otherwise(address).alias("_address"),
        F.when(zip5 != "", zip5).alias("_zip"),
        facility_name(F.when(fac == "", F.lit("UNKNOWN")).otherwise(fac)).alias("_facility"),
    )


def staged_dim_date(si: DataFrame) -> DataFrame:
    return dim_date(si)


def staged_dim_facility_type(si: DataFrame) -> DataFrame:
    """Distinct staged facility names: null becomes UNKNOWN, then cleaned and cut;
    an empty name stays empty."""
    names = si.select(
        facility_name(clean_text(F.coalesce(F.col("facility_type"), F.lit("UNKNOWN")))).alias("raw_name")
    ).distinct()
    return names.select(
        facility_key("raw_name").alias("facility_type_key"),
        "raw_name",
        classify_facility("raw_name").alias("standardized_category"),
    )


def staged_dim_geography(si: DataFrame) -> DataFrame:
    """One row per (address, unchecked five-character zip); coordinates of the
    pair's least inspection id, kept only as an in-box pair."""
    k = _staged_keys(si).select(
        F.col("_address").alias("street_address"), F.col("_zip").alias("zip_code"),
        "inspection_id", "latitude", "longitude",
    )
    first = cleansing.first_per_key(k, ["street_address", "zip_code"], ["inspection_id"])
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = lat.between(*cleansing.LAT_RANGE) & lon.between(*cleansing.LON_RANGE)
    return first.select(
        geography_key("street_address", "zip_code").alias("geography_key"),
        "street_address",
        F.lit(CITY).alias("city"),
        F.lit(STATE).alias("state"),
        "zip_code",
        F.when(ok, lat).cast("decimal(9,6)").alias("latitude"),
        F.when(ok, lon).cast("decimal(9,6)").alias("longitude"),
    )


def staged_dim_establishment(si: DataFrame) -> DataFrame:
    """One row per (license or 0, cleaned name); everything else, including both
    dates, from the pair's least inspection id."""
    k = _staged_keys(si).select(
        F.col("_license").alias("license_number"), F.col("_dba").alias("dba_name"),
        "inspection_id", "aka_name", "risk_level", "inspection_date",
    )
    first = cleansing.first_per_key(k, ["license_number", "dba_name"], ["inspection_id"])
    aka = clean_text("aka_name")
    d = F.coalesce(F.col("inspection_date"), F.lit(STAGED_MISSING_DATE).cast("date"))
    return first.select(
        establishment_key("license_number", "dba_name").alias("establishment_key"),
        "license_number",
        "dba_name",
        F.when(aka == "", F.col("dba_name")).otherwise(aka).alias("aka_name"),
        classify_risk("risk_level").alias("risk_level"),
        d.alias("first_inspection_date"),
        d.alias("last_inspection_date"),
    )


def staged_fact_violations(si: DataFrame, sv: DataFrame) -> DataFrame:
    """Staged violations of staged inspections; orphans are dropped."""
    tier = F.coalesce(F.col("severity_tier"), F.lit("Core (Minor)"))
    return sv.join(si.select("inspection_id"), "inspection_id", "left_semi").select(
        F.col("violation_id").alias("staging_violation_id"),
        "inspection_id",
        F.coalesce(F.col("violation_code"), F.lit(0)).cast("int").alias("violation_code"),
        F.coalesce(F.substring(F.col("violation_description"), 1, 255), F.lit("")).alias("violation_description"),
        tier.alias("severity_tier"),
        F.when(tier.contains("Critical"), 3).when(tier.contains("Serious"), 2).otherwise(1).cast("int").alias("severity_weight"),
        F.coalesce(F.col("inspector_comment"), F.lit("")).alias("inspector_comment"),
    )


def staged_fact_inspections(si: DataFrame, sv: DataFrame) -> DataFrame:
    """One fact per staged inspection, under the staged rules."""
    tier = F.col("severity_tier")
    counts = sv.where(F.col("inspection_id").isNotNull()).groupBy("inspection_id").agg(
        F.count_if(F.coalesce(tier.contains("Priority (Critical)"), F.lit(False))).alias("p"),
        F.count_if(
            ~F.coalesce(tier.contains("Priority (Critical)"), F.lit(False))
            & F.coalesce(tier.contains("Priority Foundation"), F.lit(False))
        ).alias("s"),
        F.count(F.lit(1)).alias("t"),
    )
    results = F.when(F.col("results").isNull(), F.lit("Unknown")).otherwise(title_case(strip(F.col("results"))))
    base = _staged_keys(si).select(
        "inspection_id",
        F.coalesce(date_key(F.col("inspection_date")), F.lit(20000101)).alias("date_key"),
        establishment_key("_license", "_dba").alias("establishment_key"),
        geography_key("_address", "_zip").alias("geography_key"),
        facility_key("_facility").alias("facility_type_key"),
        classify_inspection_type(F.col("inspection_type")).alias("inspection_type"),
        results.alias("results"),
    )
    p, s, t = (F.coalesce(F.col(c), F.lit(0)).cast("int") for c in ("p", "s", "t"))
    # An empty name counts as UNKNOWN here but stays empty in the dimension, which may thus lack UNKNOWN.
    known = staged_dim_facility_type(si).select("facility_type_key", F.col("facility_type_key").alias("known_facility"))
    return base.join(counts, "inspection_id", "left").join(known, "facility_type_key", "left").select(
        "inspection_id", "date_key", "establishment_key", "geography_key", F.col("known_facility").alias("facility_type_key"),
        "inspection_type", "results",
        F.when(F.col("results") == "Fail", 1).otherwise(0).cast("int").alias("is_failure"),
        p.alias("priority_violations_count"),
        s.alias("serious_violations_count"),
        (t - p - s).alias("core_violations_count"),
        t.alias("total_violations_count"),
        F.lit(None).cast("int").alias("days_since_last_inspection"),
        F.lit(0).alias("prior_failures_cumulative"),
    )


def staged_star(si: DataFrame, sv: DataFrame) -> Star:
    """The star built from the staging tables under the staged rules."""
    return Star(
        dim_date=staged_dim_date(si),
        dim_facility_type=staged_dim_facility_type(si),
        dim_geography=staged_dim_geography(si),
        dim_establishment=staged_dim_establishment(si),
        fact_inspections=staged_fact_inspections(si, sv),
        fact_violations=staged_fact_violations(si, sv),
    )
