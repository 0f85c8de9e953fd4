"""Exact rounding, surrogate keys and calendar attributes.

Rates are ratios of non-negative integers. Rounding a double such as 1.005
can go either way, so ratios are rounded half up in integer arithmetic:
``n / d`` to ``p`` places is ``(2 n 10^p + d) div (2 d)`` units of ``10^-p``,
converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(38,0))"


def hundredths_sql(n: str, d: str, scale: int = 1, places: int = 2) -> str:
    """SQL text: ``round(scale * n / d, places)`` half up, as an integer count of units."""
    unit = 10 ** places
    return (f"CASE WHEN {_dec(d)} > 0 THEN CAST(floor(({_dec(n)} * {2 * scale * unit} + {_dec(d)}) "
            f"/ ({_dec(d)} * 2)) AS BIGINT) END")


def ratio_sql(n: str, d: str, places: int = 2, scale: int = 1) -> str:
    return f"CAST({hundredths_sql(n, d, scale, places)} AS DOUBLE) / {float(10 ** places)}"


def ratio_half_up(n: Column | str, d: Column | str, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * n / d, places)`` half up, exactly; null when ``d`` is 0 or null.
    ``n`` and ``d`` are Columns or SQL text."""
    if isinstance(n, str) and isinstance(d, str):
        return F.expr(ratio_sql(n, d, places, scale))
    n = _lit(n).cast("decimal(38,0)")
    d = _lit(d).cast("decimal(38,0)")
    unit = 10 ** places
    num = n * F.lit(2 * scale * unit).cast("decimal(38,0)") + d
    units = F.floor(num / (d * F.lit(2).cast("decimal(38,0)")))
    return F.when(d > 0, (units.cast("double") / F.lit(float(unit))))


def pct_half_up(n: Column | str, d: Column | str, places: int = 2) -> Column:
    """``round(100 * n / d, places)`` half up, exactly."""
    return ratio_half_up(n, d, places, scale=100)


def hundredths_half_up(n: Column | str, d: Column | str, scale: int = 1) -> Column:
    """``round(scale * n / d, 2)`` as an integer number of hundredths (exact)."""
    if isinstance(n, str) and isinstance(d, str):
        return F.expr(hundredths_sql(n, d, scale))
    n = _lit(n).cast("decimal(38,0)")
    d = _lit(d).cast("decimal(38,0)")
    return F.when(d > 0, F.floor((n * F.lit(200 * scale) + d) / (d * F.lit(2))).cast("bigint"))


def mean_decimal6_sql(unscaled_sum: str, count: str) -> str:
    s, n = _dec(unscaled_sum), _dec(count)
    mag = f"floor((abs({s}) * 2 + {n}) / ({n} * 2))"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(CASE WHEN {s} < 0 THEN -{mag} ELSE {mag} END AS DECIMAL(38,0)) "
            f"/ 1000000 AS DECIMAL(9,6)) END")


def mean_decimal6_half_up(unscaled_sum: Column | str, count: Column | str) -> Column:
    """Mean of decimal(9,6) values given the sum of their unscaled micro-units,
    rounded half away from zero to 6 places, as decimal(9,6)."""
    if isinstance(unscaled_sum, str) and isinstance(count, str):
        return F.expr(mean_decimal6_sql(unscaled_sum, count))
    s = unscaled_sum.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    mag = F.floor((F.abs(s) * F.lit(2) + n) / (n * F.lit(2)))
    micro = F.when(s < 0, -mag).otherwise(mag)
    return F.when(n > 0, (micro.cast("decimal(38,0)") / F.lit(1000000)).cast("decimal(9,6)"))


def key64_sql(*parts: str) -> str:
    """SQL text of ``key64`` over SQL expressions."""
    pieces = []
    for p in parts:
        v = f"CAST({p} AS STRING)"
        pieces.append(f"CASE WHEN {v} IS NULL THEN 'N' ELSE concat(CAST(length({v}) AS STRING), ':', {v}) END")
    return f"CAST(conv(substring(md5(concat_ws('|', {', '.join(pieces)})), 1, 15), 16, 10) AS BIGINT)"


def key64(*parts: Column | str) -> Column:
    """A 64-bit surrogate key that depends only on the given natural key.

    Each part is rendered as text, length-prefixed and concatenated (so no two
    distinct keys share an encoding; null and empty differ), hashed with MD5,
    and the first 15 hex digits are read as a non-negative bigint. Parts may be
    Columns or SQL text (column names).
    """
    if all(isinstance(p, str) for p in parts):
        return F.expr(key64_sql(*parts))
    pieces = []
    for p in parts:
        s = (F.expr(p) if isinstance(p, str) else p).cast("string")
        pieces.append(
            F.when(s.isNull(), F.lit("N")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s))
        )
    encoded = F.concat_ws("|", *pieces)
    return F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("bigint")


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` as an int."""
    if isinstance(d, str):
        return F.expr(f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INT)")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_sql(d: str) -> list[str]:
    """Date dimension attributes of a date column: key, parts, English names, ISO weekday."""
    return [
        f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INT) AS date_key",
        f"{d} AS full_date",
        f"CAST(year({d}) AS INT) AS year",
        f"CAST(quarter({d}) AS INT) AS quarter",
        f"CAST(month({d}) AS INT) AS month",
        f"date_format({d}, 'MMMM') AS month_name",
        f"CAST(weekday({d}) + 1 AS INT) AS day_of_week",
        f"date_format({d}, 'EEEE') AS day_name",
        f"CAST(CASE WHEN weekday({d}) >= 5 THEN 1 ELSE 0 END AS INT) AS is_weekend",
    ]
