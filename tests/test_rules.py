"""Hand-worked cases for cleansing, classification and violation parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from inspectra.functions import rules
from inspectra.functions.text import clean_text, title_case
from inspectra.operators import cleansing, staging, violations


def one_col(spark, values, expr, as_sql=True):
    """Apply ``expr`` to a one-column frame, by column name (the SQL-text path
    the jobs use) or, with ``as_sql=False``, as a Column."""
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s" if as_sql else F.col("s"))).collect()]


def test_clean_text(spark):
    assert one_col(spark, [" joe's \t diner ", None, "a  b", "\x1cX\x1f"], clean_text) == [
        "JOE'S DINER", "", "A B", "X"]


def test_title_case_matches_python(spark):
    samples = ["PASS W/ CONDITIONS", "non-food area", "o'neil's 1st cafe", "ÉCOLE du PAIN", "x2y", "", "  a  b "]
    assert one_col(spark, samples, title_case) == [s.title() for s in samples]
    assert one_col(spark, samples, title_case, as_sql=False) == [s.title() for s in samples]


def test_column_and_sql_paths_agree(spark):
    samples = [" a\tb ", None, "", "12.7", " 42 ", "\u00a0x\u2003", "Risk 2 (Medium)", "٤٢"]
    for fn in (clean_text, cleansing.parsed_id, rules.classify_risk, rules.classify_result, rules.classify_facility,
               rules.classify_inspection_type, cleansing.clean_zip, cleansing.inspection_date):
        assert one_col(spark, samples, fn) == one_col(spark, samples, fn, as_sql=False), fn.__name__


def test_valid_ids(spark):
    got = one_col(spark, ["42", "0", " 7 ", "12.7", "X1", "", None, "+5"], cleansing.parsed_id)
    assert got == [42, 0, 7, None, None, None, None, 5]


def test_dates(spark):
    vals = ["2024-01-07T23:30:00-06:00", None, "", "soon", "03/04/2019", "2023-02-30", "2019-05-06"]
    ok = one_col(spark, vals, lambda c: cleansing.is_missing(c) | cleansing.date_prefix_ok(c), as_sql=False)
    assert ok == [True, True, True, False, False, False, True]
    d = one_col(spark, vals[:3], cleansing.inspection_date)
    assert d == [dt.date(2024, 1, 7), dt.date(2000, 1, 1), dt.date(2000, 1, 1)]


def test_zip(spark):
    vals = ["60614-1234", "IL 60614", "606141234", "6061", None, "", "00000"]
    assert one_col(spark, vals, cleansing.clean_zip) == ["60614", "60614", None, None, None, None, "00000"]


def test_coordinates(spark):
    df = spark.createDataFrame(
        [("41.60", "-87.50"), ("42.11", "-87.6"), ("41.9", None), ("abc", "-87.6"), ("41.91920133397286", "-87.7")],
        "a string, b string")
    la, lo = cleansing.checked_coordinates("a", "b")
    got = [(r[0], r[1]) for r in df.select(la, lo).collect()]
    assert [g[0] is None for g in got] == [False, True, True, True, False]
    assert str(got[4][0]) == "41.919201"


@pytest.mark.parametrize("text", ["41.8d", "41.8f", "0x1p3"])
def test_number_suffixes_are_no_coordinates(spark, text):
    df = spark.createDataFrame([(text, "-87.6")], "a string, b string")
    for pair in (cleansing.checked_coordinates("a", "b"), cleansing.checked_coordinates(F.col("a"), F.col("b")),
                 staging.staged_coordinates(F.col("a"), F.col("b"))):
        assert tuple(df.select(*pair).first()) == (None, None)


@pytest.mark.parametrize("fn,cases", [
    (rules.classify_facility, {"grocery/restaurant": "Restaurant", "Mobile Bakery": "Bakery",
                               "Barber Shop": "Bar / Tavern", "Pop-Up": "Other / General Food Service",
                               None: "Other / General Food Service", "Daycare (2 - 6 Years)": "School / Daycare"}),
    (rules.classify_inspection_type, {"canvass re-inspection": "Canvass Re-Inspection",
                                      "License Re-Inspection": "License Initial / Renewal",
                                      "Routine": "Other Administrative", None: "Other Administrative",
                                      "Short Form Complaint": "Complaint"}),
    (rules.classify_risk, {"Risk 1 (High)": "High", "low": "Low", "Risk 21": "High", "All": "Unassigned",
                           None: "Unassigned"}),
    (rules.classify_result, {"PASS W/ CONDITIONS": "Pass w/ Conditions", "failed": "Fail", "not ready": "Not Ready",
                             None: "Unknown", " ": "", "  Pass w/  Conditions": "Pass",
                             "out of business": "Out of Business"}),
])
def test_classifiers(spark, fn, cases):
    keys = list(cases)
    assert one_col(spark, keys, fn) == [cases[k] for k in keys]


VIOLATION_CASES = [
    ("10. SINKS - Comments: NO SOAP | 55. FLOORS - Comments: WET",
     [(10, "Sinks", "NO SOAP"), (55, "Floors", "WET")], [(10, "SINKS", "NO SOAP"), (55, "FLOORS", "WET")]),
    ("3. POLICY | 21. COOLING", [(3, "Policy", ""), (21, "Cooling", "")], [(3, "POLICY", ""), (21, "COOLING", "")]),
    ("49. NON-FOOD AREA - Comments: DUST | 55. FLOORS - Comments: WET",
     [(55, "Floors", "WET")], [(49, "NON-FOOD AREA", "DUST"), (55, "FLOORS", "WET")]),
    ("49. NON-FOOD AREA - Comments: DUST", [(49, "Non-Food Area - Comments: Dust", "")],
     [(49, "NON-FOOD AREA", "DUST")]),
    ("3. POLICY | 55. FLOORS - Comments: WET", [(3, "Policy | 55. Floors", "WET")],
     [(3, "POLICY", ""), (55, "FLOORS", "WET")]),
    ("10. SINKS - Comments: NO SOAP | 55. FLOORS", [(10, "Sinks", "NO SOAP")],
     [(10, "SINKS", "NO SOAP"), (55, "FLOORS", "")]),
    ("SEE REPORT", [], [(0, "SEE REPORT", "")]),
    (None, [], []),
    ("", [], []),
    ("12. HANDS - Comments: line one\nline two |  | 13. X - Comments: y | ",
     [(12, "Hands", "line one\nline two |"), (13, "X", "y |")],
     [(12, "HANDS", "line one\nline two"), (13, "X", "y")]),
]


def test_severity_bands(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 14, 15, 29, 30]], "c int")
    got = df.select(F.expr(rules.severity_weight_sql("c"))).collect()
    assert [r[0] for r in got] == [1, 3, 3, 2, 2, 1]


def test_title_case_random_strings(spark):
    """Random strings over letters with special case mappings, digits, marks and
    punctuation agree with str.title() (Greek final sigma excluded: the JVM
    lower-cases a word-final sigma to its final form)."""
    import random

    rnd = random.Random(3)
    alphabet = "abcXYZ  '-/()1é ÉßﬁǆİıŉÀ·\t\n0.,_"
    samples = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(3000)]
    assert one_col(spark, samples, title_case) == [s.title() for s in samples]


def test_match_path_equals_entry_arrays(spark, data_root):
    """Violation rows parsed after exploding the entry texts equal the rows of
    the entry-struct arrays, and the counts from codes equal the tier counts."""
    from helpers import rows_of, same_multiset

    raw = spark.read.parquet(str(data_root / "odd" / "inspection_records.parquet")).withColumn(
        "inspection_id", F.monotonically_increasing_id())
    a = violations.extract_violations_direct(raw)
    b = violations.explode_entries(violations.with_direct_entries(raw), "_entries", ["inspection_id"])
    assert same_multiset(rows_of(a), rows_of(b.select(*a.columns)))
    from_codes = violations.violation_tier_counts(raw)
    from_arrays = violations.with_direct_entries(raw).select("inspection_id", *violations.tier_counts(F.col("_entries")))
    assert same_multiset(rows_of(from_codes), rows_of(from_arrays))


def test_staged_explode_equals_entry_arrays(spark, data_root):
    from helpers import rows_of, same_multiset

    raw = spark.read.parquet(str(data_root / "odd" / "inspection_records.parquet")).withColumn(
        "inspection_id", F.monotonically_increasing_id())
    a = violations.split_violations_staged(raw)
    b = violations.explode_entries(raw.withColumn("_entries", violations.staged_entries("violations")), "_entries",
                                   ["inspection_id"])
    assert same_multiset(rows_of(a), rows_of(b.select(*a.columns)))
    n1 = raw.select("inspection_id", violations.staged_entry_count().alias("n"))
    n2 = raw.select("inspection_id", F.size(violations.staged_entries("violations")).alias("n"))
    assert same_multiset(rows_of(n1), rows_of(n2))
    cases = spark.createDataFrame([(t,) for t, _, _ in VIOLATION_CASES], "violations string").withColumn(
        "inspection_id", F.monotonically_increasing_id())
    c = violations.split_violations_staged(cases)
    d = violations.explode_entries(cases.withColumn("_entries", violations.staged_entries("violations")),
                                   "_entries", ["inspection_id"])
    assert same_multiset(rows_of(c), rows_of(d.select(*c.columns)))
