"""Text normalisation expressions with Python string semantics.

The cleaning rules are stated in terms of Python string methods, so
"whitespace" means what ``str.isspace`` accepts (Unicode White_Space plus the
four ASCII information separators U+001C..U+001F) and title case means
``str.title``: a letter is upper-cased when the character before it is not a
cased letter, and lower-cased otherwise. All expressions run in the JVM (Java
regex with ``(?U)`` so that ``\\s`` and ``\\d`` are Unicode-aware).

Each function takes either a Column or SQL text (a column name or any SQL
expression). With SQL text the whole expression is built as one SQL string
and parsed once, which keeps building a large plan cheap.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character as Python's str.isspace() defines it.
WS = r"[\s\x{1C}-\x{1F}]"
# One cased letter (Unicode Lowercase, Uppercase or Titlecase), as used by str.title().
CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
NOT_CASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
END = r"\z"
# A letter right after a character that is neither letter nor space, or anything beyond ASCII.
WORD_AFTER_SIGN = r"[^A-Za-z ][A-Za-z]|[^\x00-\x7F]"

ColumnOrSql = Column | str


def raw(text: str) -> str:
    """A SQL raw string literal (no escape processing)."""
    if "'" in text:
        raise ValueError(f"quote in SQL literal: {text!r}")
    return f"r'{text}'"


def lit(text: str) -> str:
    """A SQL string literal of plain text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# ------------------------------------------------------------------ SQL text

def strip_sql(x: str) -> str:
    t = f"trim({x})"
    edge = f"concat(substring({t}, 1, 1), substring({t}, -1, 1))"
    return (f"CASE WHEN {edge} RLIKE {raw('(?U)' + WS)} "
            f"THEN regexp_replace({x}, {raw(f'(?U)^{WS}+|{WS}+{END}')}, '') ELSE {t} END")


def is_missing_sql(x: str) -> str:
    return f"({x} IS NULL OR {x} = '')"


def clean_text_sql(x: str) -> str:
    collapsed = f"regexp_replace(coalesce({x}, ''), {raw(f'(?U){WS}+')}, ' ')"
    return f"upper(trim({collapsed}))"


def title_case_sql(x: str) -> str:
    # In ASCII text whose words all follow a space, initcap alone gives the title case.
    spaced = f"regexp_replace({x}, {raw(f'({NOT_CASED})')}, '$1 ')"
    return (f"CASE WHEN {x} RLIKE {raw(WORD_AFTER_SIGN)} "
            f"THEN regexp_replace(initcap({spaced}), {raw(f'({NOT_CASED}) ')}, '$1') ELSE initcap({x}) END")


@lru_cache(maxsize=1)
def _decimal_digit_maps() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value,
    derived from the Unicode database so that parsing accepts them as
    Python's ``int()`` does."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits_sql(x: str) -> str:
    src, dst = _decimal_digit_maps()
    return f"translate({x}, {lit(src)}, {lit(dst)})"


def parse_int_sql(x: str, type_: str = "bigint") -> str:
    return f"try_cast({ascii_digits_sql(strip_sql(x))} AS {type_})"


# ------------------------------------------------------------------ Columns

def strip(c: ColumnOrSql) -> Column:
    """``str.strip()``: drop leading and trailing whitespace; null stays null.
    ``trim`` drops plain spaces; the regex, which tries every character of the text,
    runs only when other whitespace is left at an edge."""
    if isinstance(c, str):
        return F.expr(strip_sql(c))
    t = F.trim(c)
    edge = F.concat(F.substring(t, 1, 1), F.substring(t, -1, 1))
    return F.when(edge.rlike(rf"(?U){WS}"), F.regexp_replace(c, rf"(?U)^{WS}+|{WS}+\z", "")).otherwise(t)


def is_missing(c: ColumnOrSql) -> Column:
    """Null or empty, before any stripping (Python's ``not value``)."""
    if isinstance(c, str):
        return F.expr(is_missing_sql(c))
    return c.isNull() | (c == "")


def clean_text(c: ColumnOrSql) -> Column:
    """Strip, collapse every whitespace run to one space, upper-case; missing gives ''."""
    if isinstance(c, str):
        return F.expr(clean_text_sql(c))
    collapsed = F.regexp_replace(F.coalesce(c, F.lit("")), rf"(?U){WS}+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | \z", ""))


def title_case(c: ColumnOrSql) -> Column:
    """``str.title()``: a cased letter is title-cased when the character before
    it is not cased (or it starts the text) and lower-cased otherwise.

    ``initcap`` lower-cases a text and title-cases letters that follow a space,
    so a space is put after every uncased character, ``initcap`` applied, and
    the added spaces removed again. Only Greek final sigma differs from
    ``str.title()`` (the JVM lower-cases a word-final sigma to its final form).
    """
    if isinstance(c, str):
        return F.expr(title_case_sql(c))
    spaced = F.regexp_replace(c, f"({NOT_CASED})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"({NOT_CASED}) ", "$1")


def ascii_digits(c: ColumnOrSql) -> Column:
    """Rewrite Unicode decimal digits as ASCII digits so casts can read them."""
    if isinstance(c, str):
        return F.expr(ascii_digits_sql(c))
    src, dst = _decimal_digit_maps()
    return F.translate(c, src, dst)


def parse_int_text(c: ColumnOrSql, type_: str = "bigint") -> Column:
    """Python ``int(text)``: surrounding whitespace and Unicode digits are
    accepted, a decimal point is not. Null when the text is not an integer
    (or does not fit the target type)."""
    if isinstance(c, str):
        return F.expr(parse_int_sql(c, type_))
    return ascii_digits(strip(c)).try_cast(type_)
