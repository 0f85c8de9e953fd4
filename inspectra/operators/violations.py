"""Violation text to rows.

An inspection's violations arrive packed in one string of entries such as
``10. SINKS - Comments: NO SOAP | 55. FLOORS - Comments: WET``.

Direct route: a pattern search. The primary pattern finds every
``code. description - Comments: comment`` entry (the description holds no
hyphen; the comment runs until ``| digits.`` or the end). Only when it finds
nothing anywhere in the text, a fallback takes ``code.`` and the text up to the
next pipe, with an empty comment. Descriptions are title-cased.

Staged route: a lossless split on `` | `` that keeps every entry and its case.

Two forms, both JVM-side (no Python):

* Jobs use the entry texts: ``with_direct_matches`` keeps the matched entry
  strings per inspection; tier counts read only each entry's code, and
  ``explode_matches`` / ``explode_staged`` explode the entries first and parse
  them in a plain projection, which Spark compiles to generated code.
* ``direct_entries`` / ``with_direct_entries`` / ``staged_entries`` build the
  parsed entry structs inside array lambdas, one array per inspection; they
  suit column-level use and serve as a cross-check of the first form.

Neither form needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.rules import (
    SEVERITY_BANDS,
    TIER_CORE,
    TIER_PRIORITY,
    TIER_SERIOUS,
    severity_tier,
    severity_tier_sql,
    severity_weight,
    severity_weight_sql,
    weight_of_tier,
    weight_of_tier_sql,
)
from inspectra.functions.text import (
    WS,
    ascii_digits,
    ascii_digits_sql,
    is_missing,
    is_missing_sql,
    raw,
    strip,
    strip_sql,
    title_case,
    title_case_sql,
)

# Primary entry pattern: code, '.', a run of non-hyphens (the description), '-',
# 'Comments:', then the comment: everything up to a '|' that is followed by
# "digits." (the next entry) or to the end of the text. The runs are possessive,
# so the search is one linear pass with no per-character lookahead; the parts
# differ from a lazy reading only by surrounding whitespace, which is stripped.
PRIMARY_ENTRY = (
    rf"(?sU)\d+\.{WS}*(?>[^-]+)-{WS}*Comments:(?:[^|]+|\|(?!{WS}*\d+\.))*+"
)
# The same entry anchored on one match, split into its three parts.
PRIMARY_PARTS = rf"(?sU)^(\d+)\.{WS}*([^-]+?){WS}*-{WS}*Comments:{WS}*(.*)\z"
# Fallback entry pattern: code, '.', then everything up to the next pipe.
FALLBACK_ENTRY = rf"(?sU)\d+\.{WS}*[^|]+"
FALLBACK_PARTS = r"(?sU)^(\d+)\.(.*)\z"
# Separator of the staged split, and the comment marker it splits once on.
STAGED_SEPARATOR = r" \| "
COMMENT_MARKER = " - Comments:"

MAX_DESCRIPTION = 255

ENTRY_ARRAY_TYPE = (
    "array<struct<violation_code:int,violation_description:string,"
    "severity_tier:string,severity_weight:int,inspector_comment:string>>"
)


ENTRY_FIELDS = [
    "violation_code", "violation_description", "severity_tier", "severity_weight",
    "inspector_comment",
]


def _code(text: Column) -> Column:
    return ascii_digits(text).try_cast("int")


def _entry(code: Column, description: Column, comment: Column, tier: Column, weight: Column) -> Column:
    return F.struct(
        code.alias("violation_code"),
        description.alias("violation_description"),
        tier.alias("severity_tier"),
        weight.alias("severity_weight"),
        comment.alias("inspector_comment"),
    )


def _primary_entries(matches: Column) -> Column:
    return F.transform(
        matches,
        lambda m: _direct_entry(
            F.regexp_extract(m, PRIMARY_PARTS, 1),
            F.regexp_extract(m, PRIMARY_PARTS, 2),
            F.regexp_extract(m, PRIMARY_PARTS, 3),
        ),
    )


def _fallback_entries(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(FALLBACK_ENTRY), F.lit(0)),
        lambda m: _direct_entry(
            F.regexp_extract(m, FALLBACK_PARTS, 1),
            F.regexp_extract(m, FALLBACK_PARTS, 2),
            F.lit(""),
        ),
    )


def direct_entries(text: Column) -> Column:
    """Array of entry structs by the primary pattern, or the fallback pattern
    when the primary one finds nothing. Null or empty text gives no entries.

    As one expression the primary search appears twice; pipelines use
    ``with_direct_entries``, which runs it once per row."""
    matches = F.regexp_extract_all(text, F.lit(PRIMARY_ENTRY), F.lit(0))
    return F.when(is_missing(text), F.array().cast(ENTRY_ARRAY_TYPE)).when(
        F.size(matches) > 0, _primary_entries(matches)
    ).otherwise(_fallback_entries(text))


def _entries_sql(matches: str, parts: str, with_comment: bool) -> str:
    """SQL text: transform match texts into entry structs. A first transform
    extracts the raw parts (one regex per part), a second one types them."""
    comment = f"regexp_extract(m, {raw(parts)}, 3)" if with_comment else "''"
    split = (f"transform({matches}, m -> named_struct('c', regexp_extract(m, {raw(parts)}, 1), "
             f"'d', regexp_extract(m, {raw(parts)}, 2), 'k', {comment}))")
    code = f"try_cast({ascii_digits_sql('e.c')} AS INT)"
    typed = (f"named_struct('violation_code', {code}, "
             f"'violation_description', substring({title_case_sql(strip_sql('e.d'))}, 1, {MAX_DESCRIPTION}), "
             f"'severity_tier', {severity_tier_sql(code)}, 'severity_weight', {severity_weight_sql(code)}, "
             f"'inspector_comment', {strip_sql('e.k')})")
    return f"transform({split}, e -> {typed})"


def with_direct_entries(df: DataFrame, text: str = "violations", out: str = "_entries") -> DataFrame:
    """Add the Direct entry array as column ``out``, scanning the text with the
    primary pattern once (the match list is its own column, and Spark does not
    inline a non-trivial column into several places)."""
    staged = df.withColumns({"_matches": F.expr(f"regexp_extract_all({text}, {raw(PRIMARY_ENTRY)}, 0)")})
    fallback = f"regexp_extract_all({text}, {raw(FALLBACK_ENTRY)}, 0)"
    entries = (
        f"CASE WHEN {is_missing_sql(text)} THEN CAST(array() AS {ENTRY_ARRAY_TYPE}) "
        f"WHEN size(_matches) > 0 THEN {_entries_sql('_matches', PRIMARY_PARTS, True)} "
        f"ELSE {_entries_sql(fallback, FALLBACK_PARTS, False)} END"
    )
    return staged.withColumns({out: F.expr(entries)}).drop("_matches")


def staged_entries_sql(text: str) -> str:
    """SQL text of ``staged_entries``."""
    pieces = f"filter(transform(split({text}, {raw(STAGED_SEPARATOR)}), p -> {strip_sql('p')}), p -> p != '')"
    coded = (f"transform({pieces}, p -> named_struct('p', p, 'c', regexp_extract(p, {raw(r'(?sU)^(\d+)\.')}, 1)))")
    rest = "CASE WHEN x.c != '' THEN substr(x.p, length(x.c) + 2) ELSE x.p END"
    split_rest = (f"transform({coded}, x -> named_struct('c', x.c, 'r', {rest}, "
                  f"'i', instr({rest}, {repr(COMMENT_MARKER)})))")
    code = "CASE WHEN y.c != '' THEN try_cast(" + ascii_digits_sql("y.c") + " AS INT) ELSE 0 END"
    desc = "CASE WHEN y.i > 0 THEN substring(y.r, 1, y.i - 1) ELSE y.r END"
    comment = f"CASE WHEN y.i > 0 THEN substr(y.r, y.i + {len(COMMENT_MARKER)}) ELSE '' END"
    tier = severity_tier_sql(code)
    typed = (f"named_struct('violation_code', {code}, "
             f"'violation_description', substring({strip_sql(f'({desc})')}, 1, {MAX_DESCRIPTION}), "
             f"'severity_tier', {tier}, 'severity_weight', {weight_of_tier_sql(tier)}, "
             f"'inspector_comment', {strip_sql(f'({comment})')})")
    return (f"CASE WHEN {is_missing_sql(text)} THEN CAST(array() AS {ENTRY_ARRAY_TYPE}) "
            f"ELSE transform({split_rest}, y -> {typed}) END")


def _direct_entry(code_text: Column, desc: Column, comment: Column) -> Column:
    code = _code(code_text)
    description = F.substring(title_case(strip(desc)), 1, MAX_DESCRIPTION)
    return _entry(code, description, strip(comment), severity_tier(code), severity_weight(code))


def staged_entries(text: Column | str) -> Column:
    """Array of entry structs by the lossless split: every non-blank piece is an
    entry; the code is the all-digit text before the first '.', else 0 with the
    whole piece kept; description and comment are split once at the marker."""
    if isinstance(text, str):
        return F.expr(staged_entries_sql(text))
    pieces = F.filter(F.transform(F.split(text, STAGED_SEPARATOR), lambda p: strip(p)), lambda p: p != "")

    def parse(p: Column) -> Column:
        code_text = F.regexp_extract(p, r"(?sU)^(\d+)\.", 1)
        has_code = code_text != ""
        rest = F.when(has_code, F.substr(p, F.length(code_text) + 2)).otherwise(p)
        pos = F.instr(rest, COMMENT_MARKER)
        desc = F.when(pos > 0, F.substring(rest, 1, pos - 1)).otherwise(rest)
        comment = F.when(pos > 0, F.substr(rest, pos + len(COMMENT_MARKER))).otherwise(F.lit(""))
        code = F.when(has_code, _code(code_text)).otherwise(F.lit(0))
        tier = severity_tier(code)
        return _entry(code, F.substring(strip(desc), 1, MAX_DESCRIPTION), strip(comment), tier, weight_of_tier(tier))

    return F.when(is_missing(text), F.array().cast(ENTRY_ARRAY_TYPE)).otherwise(F.transform(pieces, parse))


def explode_entries(df: DataFrame, entries: str, keep: list[str]) -> DataFrame:
    """One row per entry with a 1-based ``entry_position``."""
    return df.select(*keep, F.posexplode(entries).alias("_pos", "_e")).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("entry_position"),
        *[F.col(f"_e.{f}").alias(f) for f in ENTRY_FIELDS],
    )


def extract_violations_direct(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Direct violation rows of cleaned records (which carry ``violations``)."""
    keep = keep or ["inspection_id"]
    return explode_matches(with_direct_matches(clean), keep)


def split_violations_staged(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Staged violation rows of chosen records (which carry ``violations``)."""
    return explode_staged(clean, keep or ["inspection_id"])


def tier_counts(entries: Column) -> list[Column]:
    """Priority, serious, core and total counts of an entry array."""

    def count_tier(t: str) -> Column:
        return F.size(F.filter(entries, lambda e: e["severity_tier"] == t)).cast("int")

    return [
        count_tier(TIER_PRIORITY).alias("priority_count"),
        count_tier(TIER_SERIOUS).alias("serious_count"),
        count_tier(TIER_CORE).alias("core_count"),
        F.size(entries).cast("int").alias("total_count"),
    ]


def violation_tier_counts(clean: DataFrame) -> DataFrame:
    """Per inspection, Direct violation counts by tier (zeros when none)."""
    return with_direct_matches(clean).select("inspection_id", *match_tier_counts())


# ---------------------------------------------------------------- match strings
#
# The jobs keep the Direct matches as plain strings: the tier counts need only
# each entry's code, and violation rows are exploded first and parsed in an
# ordinary projection (generated code) rather than inside array lambdas.

SEVERITY_BANDS_SQL = [(lo, hi) for lo, hi, _, _ in SEVERITY_BANDS]


def with_direct_matches(df: DataFrame, text: str = "violations") -> DataFrame:
    """Add ``_matches`` (the entry texts: primary-pattern matches, or fallback
    matches when there are none) and ``_primary`` (which pattern they came from).
    Rows that carry them already are returned as they are."""
    if {"_matches", "_primary"} <= set(df.columns):
        return df
    staged = df.withColumns({"_m1": F.expr(f"regexp_extract_all({text}, {raw(PRIMARY_ENTRY)}, 0)")})
    return staged.withColumns({
        "_primary": F.expr("size(_m1) > 0"),
        "_matches": F.expr(
            f"CASE WHEN {is_missing_sql(text)} THEN CAST(array() AS array<string>) "
            f"WHEN size(_m1) > 0 THEN _m1 ELSE regexp_extract_all({text}, {raw(FALLBACK_ENTRY)}, 0) END"
        ),
    }).drop("_m1")


def code_sql(m: str) -> str:
    """The integer code at the start of an entry text: what stands before its first point."""
    return f"try_cast({ascii_digits_sql(f"substring_index({m}, '.', 1)")} AS INT)"


def match_tier_counts() -> list[Column]:
    """Priority, serious, core and total counts from ``_matches``; codes outside
    the priority bands, or too large for an int, count as core."""
    codes = F.expr(f"transform(_matches, m -> {code_sql('m')})")
    lo1, hi1 = SEVERITY_BANDS_SQL[0]
    lo2, hi2 = SEVERITY_BANDS_SQL[1]
    p = F.size(F.filter(codes, lambda c: c.between(lo1, hi1))).cast("int")
    s = F.size(F.filter(codes, lambda c: c.between(lo2, hi2))).cast("int")
    n = F.size("_matches").cast("int")
    return [p.alias("priority_count"), s.alias("serious_count"), (n - p - s).alias("core_count"),
            n.alias("total_count")]


def explode_matches(df: DataFrame, keep: list[str]) -> DataFrame:
    """One violation row per entry text in ``_matches``, parsed in a plain
    projection: code, title-cased description cut to 255, tier, weight, comment.

    The patterns fix where an entry's parts lie, so they are cut out by position:
    the description between the first point and the first hyphen (which it can't
    hold), the comment after the first marker behind that hyphen. A fallback
    entry is all description behind its point."""
    rows = df.select(*keep, "_primary", F.posexplode("_matches").alias("_pos", "_m"))
    code = code_sql("_m")
    head = "CASE WHEN _primary THEN substring_index(_m, '-', 1) ELSE _m END"
    rows = rows.selectExpr(*keep, "CAST(_pos + 1 AS INT) AS entry_position", f"{code} AS violation_code", "_primary",
                           f"{head} AS _h", "CASE WHEN _primary THEN substr(_m, instr(_m, '-') + 1) ELSE '' END AS _t")
    comment = f"CASE WHEN _primary THEN substr(_t, instr(_t, 'Comments:') + {len('Comments:')}) ELSE '' END"
    parsed = rows.selectExpr(*keep, "entry_position", "violation_code",
                             "substr(_h, instr(_h, '.') + 1) AS _d", f"{comment} AS _k")
    return parsed.selectExpr(
        *keep, "entry_position", "violation_code",
        f"substring({title_case_sql(strip_sql('_d'))}, 1, {MAX_DESCRIPTION}) AS violation_description",
        f"{severity_tier_sql('violation_code')} AS severity_tier",
        f"{severity_weight_sql('violation_code')} AS severity_weight",
        f"{strip_sql('_k')} AS inspector_comment",
    )


def staged_pieces_sql(text: str) -> str:
    """The non-blank pieces of the staged split, unstripped (a piece is blank
    when it holds whitespace only; one that starts with a visible ASCII character is not)."""
    return (f"CASE WHEN {is_missing_sql(text)} THEN CAST(array() AS array<string>) "
            f"ELSE filter(split({text}, {raw(STAGED_SEPARATOR)}), "
            f"p -> ascii(p) BETWEEN 33 AND 126 OR p RLIKE {raw(f'(?U)[^{WS[1:-1]}]')}) END")


def staged_entry_count(text: str = "violations") -> Column:
    return F.expr(f"size({staged_pieces_sql(text)})")


def explode_staged(df: DataFrame, keep: list[str], text: str = "violations") -> DataFrame:
    """One staged violation row per non-blank piece, parsed in a plain projection."""
    rows = df.select(*keep, F.posexplode(F.expr(staged_pieces_sql(text))).alias("_pos", "_raw"))
    rows = rows.selectExpr(*keep, "CAST(_pos + 1 AS INT) AS entry_position", f"{strip_sql('_raw')} AS _p")
    # The code is what stands before the first point, if that is all digits.
    rows = rows.selectExpr(*keep, "entry_position", "_p",
                           "CASE WHEN contains(_p, '.') THEN substring_index(_p, '.', 1) ELSE '' END AS _c")
    rows = rows.selectExpr(*keep, "entry_position", "_p",
                           f"CASE WHEN _c RLIKE {raw(r'(?U)^\d+\z')} THEN _c ELSE '' END AS _c")
    rows = rows.selectExpr(*keep, "entry_position", "_c",
                           "CASE WHEN _c != '' THEN substr(_p, length(_c) + 2) ELSE _p END AS _r")
    rows = rows.selectExpr(*keep, "entry_position", "_c", "_r", f"instr(_r, {repr(COMMENT_MARKER)}) AS _i")
    code = f"CASE WHEN _c != '' THEN try_cast({ascii_digits_sql('_c')} AS INT) ELSE 0 END"
    rows = rows.selectExpr(*keep, "entry_position", f"{code} AS violation_code",
                           "CASE WHEN _i > 0 THEN substring(_r, 1, _i - 1) ELSE _r END AS _d",
                           f"CASE WHEN _i > 0 THEN substr(_r, _i + {len(COMMENT_MARKER)}) ELSE '' END AS _k")
    tier = severity_tier_sql("violation_code")
    return rows.selectExpr(
        *keep, "entry_position", "violation_code",
        f"substring({strip_sql('_d')}, 1, {MAX_DESCRIPTION}) AS violation_description",
        f"{tier} AS severity_tier", f"{weight_of_tier_sql(tier)} AS severity_weight",
        f"{strip_sql('_k')} AS inspector_comment",
    )
