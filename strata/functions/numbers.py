"""Exact money arithmetic as Column expressions.

Averages and ratios in the reports are defined on exact values, rounded once.
Spark's ``/`` on integers yields a double, so these helpers divide in
``decimal(38,0)`` integer arithmetic instead and round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnLike, _col

_WIDE = "decimal(38,0)"


def _wide(c: ColumnLike) -> Column:
    return _col(c).cast(_WIDE)


def floor_div(a: ColumnLike, b: ColumnLike) -> Column:
    """Integer division rounding toward negative infinity, exact for wide values (b > 0)."""
    aw, bw = _wide(a), _wide(b)
    return ((aw - F.pmod(aw, bw)) / bw).cast(_WIDE)


def round_half_away_div(num: ColumnLike, den: ColumnLike, scale: int = 0) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero, exactly.

    Both operands are whole numbers. NULL when either is NULL or ``den`` is 0.
    The result is ``bigint`` for ``scale == 0`` and ``decimal(38, scale)`` otherwise.
    """
    n = _wide(num) * F.lit(10**scale).cast(_WIDE)
    d = _wide(den)
    magnitude = floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    guarded = F.when(d != 0, signed)
    if scale == 0:
        return guarded.cast("bigint")
    return (guarded / F.lit(10**scale).cast(_WIDE)).cast(f"decimal(38,{scale})")


def round_half_away_div_int(num: ColumnLike, den: ColumnLike) -> Column:
    """``round_half_away_div`` for 32-bit integer operands, in double arithmetic.

    With |num|, |den| < 2^31 every intermediate stays below 2^52, where double
    division followed by ``floor`` is exact, so this row-level variant avoids
    decimal arithmetic. NULL when either is NULL or ``den`` is 0.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    magnitude = F.floor((F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed).cast("bigint")


def repaired_sales(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Line amount: quantity x |price| when the raw amount is missing, not positive or
    inconsistent; otherwise the raw amount. A NULL price keeps a positive amount."""
    s = _col(sales).cast("bigint")
    expected = _col(quantity).cast("bigint") * F.abs(_col(price).cast("bigint"))
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repaired_price(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Unit price: raw amount / quantity (rounded half away from zero) when the raw
    price is missing or not positive; otherwise the raw price. Reads raw values only."""
    p = _col(price).cast("bigint")
    derived = round_half_away_div_int(_col(sales).cast("int"), _col(quantity).cast("int"))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def percent_text(part: ColumnLike, whole: ColumnLike) -> Column:
    """``100 * part / whole`` rounded half away from zero to two decimals, as 'x.yy%'."""
    pct = round_half_away_div(_wide(part) * 100, whole, scale=2)
    return F.concat(pct.cast("decimal(38,2)").cast("string"), F.lit("%"))
