"""Cleansing of the landed feed: validity checks, per-id choice, typed columns.

A feed row is loadable when its inspection id is an integer and its date is
either missing or starts with a real ``yyyy-MM-dd`` date. Everything else goes
to a reject list with a reason. Among loadable rows, one row per inspection id
is chosen by an explicit order, so the result never depends on file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.rules import (
    FACILITY_DEFAULT,
    FACILITY_RULES,
    INSPECTION_TYPE_DEFAULT,
    INSPECTION_TYPE_RULES,
    RISK_DEFAULT,
    RISK_RULES,
    classify_result_sql,
    first_match_sql,
    result_text_sql,
    risk_text_sql,
)
from inspectra.functions.text import (
    ColumnOrSql,
    clean_text_sql,
    is_missing,
    is_missing_sql,
    lit,
    parse_int_sql,
    parse_int_text,
    strip,
    strip_sql,
)
from inspectra.sources.tables import RAW_FIELDS

# Chicago bounding box used to accept a coordinate pair (inclusive).
LAT_RANGE = (41.60, 42.10)
LON_RANGE = (-87.95, -87.50)
# Date used when a record carries no inspection date.
MISSING_DATE = "2000-01-01"


def parsed_id(c: ColumnOrSql) -> Column:
    """The inspection id as a bigint, or null when it is not an integer."""
    return parse_int_text(c, "bigint")


def date_prefix_ok_sql(x: str) -> str:
    head = f"substring({x}, 1, 10)"
    d = f"try_to_date({head}, 'yyyy-MM-dd')"
    return f"({head} RLIKE r'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' AND {d} IS NOT NULL AND year({d}) >= 1)"


def date_prefix_ok(c: ColumnOrSql) -> Column:
    """True when the first ten characters are a real ``yyyy-MM-dd`` date."""
    if isinstance(c, str):
        return F.expr(date_prefix_ok_sql(c))
    head = F.substring(c, 1, 10)
    d = F.try_to_date(head, "yyyy-MM-dd")
    return head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & d.isNotNull() & (F.year(d) >= 1)


def inspection_date_sql(x: str) -> str:
    return (f"CASE WHEN {is_missing_sql(x)} THEN DATE'{MISSING_DATE}' "
            f"ELSE try_to_date(substring({x}, 1, 10), 'yyyy-MM-dd') END")


def inspection_date(c: ColumnOrSql) -> Column:
    """The date as written (no time-zone shift); missing gives 2000-01-01."""
    if isinstance(c, str):
        return F.expr(inspection_date_sql(c))
    return F.when(is_missing(c), F.lit(MISSING_DATE).cast("date")).otherwise(
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    )


REJECT_SQL = (
    f"CASE WHEN _id IS NULL THEN 'bad_id' "
    f"WHEN NOT {is_missing_sql('inspection_date')} AND NOT coalesce({date_prefix_ok_sql('inspection_date')}, false) "
    f"THEN 'bad_date' END"
)


def with_checks(raw: DataFrame) -> DataFrame:
    """Add ``_id`` (parsed id) and ``_reject`` (null, bad_id or bad_date)."""
    return raw.withColumns({"_id": F.expr(parse_int_sql("inspection_id", "bigint"))}).withColumns(
        {"_reject": F.expr(REJECT_SQL)}
    )


def quarantine_rejects(raw: DataFrame) -> DataFrame:
    """Every feed row that cannot be loaded, unchanged, with its reason."""
    extra = [c for c in ("batch_id", "fetched_at") if c in raw.columns]
    return (
        with_checks(raw)
        .where(F.col("_reject").isNotNull())
        .select(*RAW_FIELDS, *extra, F.col("_reject").alias("reason"))
    )


def loadable(raw: DataFrame) -> DataFrame:
    """Rows that pass both checks, with ``_id`` holding the parsed id."""
    return with_checks(raw).where(F.col("_reject").isNull()).drop("_reject")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending, nulls first).

    Implemented as ``min(struct(order..., row))`` grouped by the key: the
    aggregation is partial on the map side, so a key repeated millions of times
    is reduced before the shuffle instead of landing whole in one task.
    ``order`` should end with enough columns to make the choice total; its
    items are column names, SQL text, or Columns.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    # A column that the order already holds is read back from there, not carried twice.
    held = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str) and o in rest}
    result = [f"_first.`{held.get(c, c)}` AS `{c}`" for c in rest]
    rest = [c for c in rest if c not in held]
    if all(isinstance(o, str) for o in order):
        fields = [f"{o} AS _o{i}" for i, o in enumerate(order)] + [f"`{c}` AS `{c}`" for c in rest]
        packed = F.expr(f"min(named_struct({', '.join(_named(f) for f in fields)})) AS _first")
    else:
        order_cols = [F.expr(o) if isinstance(o, str) else o for o in order]
        packed = F.min(F.struct(
            *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
            *[F.col(c).alias(c) for c in rest],
        )).alias("_first")
    return df.groupBy(*keys).agg(packed).selectExpr(*keys, *result)


def _named(field: str) -> str:
    """'expr AS name' to named_struct's "'name', expr"."""
    expr, name = field.rsplit(" AS ", 1)
    return f"'{name.strip('`')}', {expr}"


def up_to_results(raw: DataFrame) -> DataFrame:
    """The feed without violation texts and coordinates, for results that use neither.

    They come last in the order that chooses between records, so without them
    the choice can only differ between records that are equal in all else. The
    texts are most of the feed and need not be shuffled then.
    """
    return raw.withColumns({c: F.lit(None).cast("string") for c in RAW_FIELDS[RAW_FIELDS.index("results") + 1 :]})


def first_record_per_id(valid: DataFrame, per_batch: bool = False) -> DataFrame:
    """One row per inspection id (per batch when ``per_batch``).

    Order: batch_id, fetched_at, then the sixteen raw fields, nulls first. Over
    the whole feed this keeps the row of the id's earliest batch, which is the
    row an insert-only load stores.
    """
    raw = list(RAW_FIELDS)
    if per_batch:
        return first_per_key(valid, ["batch_id", "_id"], ["fetched_at", *raw])
    return first_per_key(valid, ["_id"], ["batch_id", "fetched_at", *raw])


NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def number_sql(x: str) -> str:
    """The double that a plain decimal text stands for. A cast alone also takes ``41.8d`` and ``0x1p3``."""
    return f"CASE WHEN {strip_sql(x)} RLIKE '{NUMBER}' THEN try_cast({strip_sql(x)} AS DOUBLE) END"


def number(c: Column) -> Column:
    return F.when(strip(c).rlike(NUMBER), strip(c).try_cast("double"))


def checked_coordinates_sql(lat: str, lon: str) -> tuple[str, str]:
    la, lo = number_sql(lat), number_sql(lon)
    ok = f"({la} BETWEEN {LAT_RANGE[0]} AND {LAT_RANGE[1]} AND {lo} BETWEEN {LON_RANGE[0]} AND {LON_RANGE[1]})"
    return (f"CASE WHEN {ok} THEN CAST({la} AS DECIMAL(9,6)) END",
            f"CASE WHEN {ok} THEN CAST({lo} AS DECIMAL(9,6)) END")


def checked_coordinates(lat: ColumnOrSql, lon: ColumnOrSql) -> tuple[Column, Column]:
    """Both coordinates as decimal(9,6) when the pair lies in the city box, else both null."""
    if isinstance(lat, str) and isinstance(lon, str):
        a, b = checked_coordinates_sql(lat, lon)
        return F.expr(a), F.expr(b)
    la, lo = number(lat), number(lon)
    ok = la.between(*LAT_RANGE) & lo.between(*LON_RANGE)
    return (
        F.when(ok, la.cast("decimal(9,6)")),
        F.when(ok, lo.cast("decimal(9,6)")),
    )


ZIP_PATTERN = r"(?U)\b\d{5}\b"


def clean_zip(c: ColumnOrSql) -> Column:
    """The first run of exactly five digits standing as a word, else null."""
    if isinstance(c, str):
        return F.expr(f"regexp_substr({c}, r'{ZIP_PATTERN}')")
    return F.regexp_substr(c, F.lit(ZIP_PATTERN))


def clean_records(chosen: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, standardised columns of chosen feed rows.

    Keeps ``violations`` (raw text), ``batch_id`` and the columns of ``keep`` for later steps. Texts are
    normalised in one projection and classified in the next, so each
    normalisation runs once per row however many rules read it. Expressions
    are SQL text, parsed once per projection.
    """
    lat, lon = checked_coordinates_sql("latitude", "longitude")
    extra = [c for c in ("batch_id", "fetched_at") if c in chosen.columns] + list(keep)
    normalised = chosen.selectExpr(
        "_id AS inspection_id",
        f"{clean_text_sql('dba_name')} AS _dba",
        f"{clean_text_sql('aka_name')} AS _aka",
        f"coalesce({parse_int_sql('license_', 'int')}, 0) AS license_number",
        f"{clean_text_sql('facility_type')} AS _facility",
        f"{risk_text_sql('risk')} AS _risk",
        f"{clean_text_sql('address')} AS _address",
        f"regexp_substr(zip, r'{ZIP_PATTERN}') AS zip_code",
        f"{lat} AS latitude",
        f"{lon} AS longitude",
        f"{inspection_date_sql('inspection_date')} AS inspection_date",
        f"{clean_text_sql('inspection_type')} AS _type",
        "results AS _results",
        f"{result_text_sql('results')} AS _titled",
        "violations",
        *extra,
    )
    results = classify_result_sql("_results", "_titled")
    return normalised.selectExpr(
        "inspection_id",
        "CASE WHEN _dba = '' THEN 'UNKNOWN' ELSE _dba END AS dba_name",
        "CASE WHEN _aka = '' THEN (CASE WHEN _dba = '' THEN 'UNKNOWN' ELSE _dba END) ELSE _aka END AS aka_name",
        "license_number",
        "CASE WHEN _facility = '' THEN 'UNKNOWN' ELSE _facility END AS facility_type",
        f"{first_match_sql("CASE WHEN _facility = '' THEN 'UNKNOWN' ELSE _facility END", FACILITY_RULES, lit(FACILITY_DEFAULT))} AS facility_category",
        f"{first_match_sql('_risk', RISK_RULES, lit(RISK_DEFAULT))} AS risk_level",
        "CASE WHEN _address = '' THEN 'UNKNOWN ADDRESS' ELSE _address END AS address",
        "zip_code", "latitude", "longitude", "inspection_date",
        "CAST(year(inspection_date) * 10000 + month(inspection_date) * 100 + day(inspection_date) AS INT) AS date_key",
        f"{first_match_sql('_type', INSPECTION_TYPE_RULES, lit(INSPECTION_TYPE_DEFAULT))} AS inspection_type",
        f"{results} AS results",
        f"CAST(CASE WHEN {results} = 'Fail' THEN 1 ELSE 0 END AS INT) AS is_failure",
        "violations", *extra,
    )


CLEAN_COLUMNS = [
    "inspection_id", "dba_name", "aka_name", "license_number", "facility_type",
    "facility_category", "risk_level", "address", "zip_code", "latitude", "longitude",
    "inspection_date", "date_key", "inspection_type", "results", "is_failure",
]


def single_batch_feed(raw: DataFrame) -> DataFrame:
    """The whole feed treated as one batch: loadable rows, one per id, cleaned."""
    return clean_records(first_record_per_id(loadable(raw)))


def batch_feed(raw: DataFrame) -> DataFrame:
    """Each batch on its own: loadable rows, one per (batch, id), cleaned."""
    return clean_records(first_record_per_id(loadable(raw), per_batch=True))


def latest_window(raw: DataFrame, n: int = 10_000, offset: int = 0) -> DataFrame:
    """The ingest window: the newest ``n`` valid records after skipping
    ``offset``, by date then id, both descending, as the paged service orders
    them. Per id the row of the latest batch (then latest fetch, then the raw
    fields, nulls first) represents the record. Planned as a top-k."""
    valid = loadable(raw)
    newest = first_per_key(
        valid, ["_id"],
        ["-batch_id", "-unix_micros(fetched_at)", *RAW_FIELDS],
    )
    others = [c for c in RAW_FIELDS if c not in ("inspection_id", "inspection_date")]
    typed = newest.select(
        F.col("_id").alias("inspection_id"),
        inspection_date(F.col("inspection_date")).alias("inspection_date"),
        *others,
    )
    return typed.orderBy(F.col("inspection_date").desc(), F.col("inspection_id").desc()).offset(offset).limit(n)
