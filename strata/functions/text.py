"""Text cleansing rules as Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnLike) -> Column:
    """An empty string becomes NULL; everything else, padding included, passes."""
    return F.nullif(_col(c), F.lit(""))


def trim_spaces(c: ColumnLike) -> Column:
    """Remove leading and trailing U+0020 spaces only (CR and LF stay)."""
    return F.trim(_col(c))


def normalized_code(c: ColumnLike) -> Column:
    """The form coded values are compared in: spaces trimmed, upper case."""
    return F.upper(F.trim(_col(c)))


def decode(c: ColumnLike, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Map a coded value to its label after trimming and upper-casing.

    ``mapping`` keys are upper-case codes. Anything not listed, NULL included,
    becomes ``default``.
    """
    code = normalized_code(c)
    out = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


# Customer and product code tables of the source systems.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes that are spelt out; every other value passes through trimmed.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def strip_prefix_ci(c: ColumnLike, prefix: str) -> Column:
    """Drop ``prefix`` from the start of the value when present, in any letter case."""
    col = _col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(col, 1, n)) == F.lit(prefix.upper()),
        F.substr(col, F.lit(n + 1)),
    ).otherwise(col)


def remove_all(c: ColumnLike, text: str) -> Column:
    """Remove every literal occurrence of ``text``."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def standardize_country(c: ColumnLike) -> Column:
    """Spell out country codes; blank or NULL becomes 'n/a'; other names pass trimmed."""
    t = F.trim(_col(c))
    code = F.upper(t)
    out = None
    for key, label in COUNTRY_CODES.items():
        cond = code == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(t.isNull() | (t == F.lit("")), F.lit("n/a")).otherwise(t)


def strip_line_breaks(c: ColumnLike) -> Column:
    """Remove every CR and LF character; NULL stays NULL."""
    return F.translate(_col(c), "\r\n", "")


def product_category_id(raw_key: ColumnLike) -> Column:
    """Category id of a raw product key: its first five characters, '-' as '_'."""
    return F.replace(F.substring(_col(raw_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(raw_key: ColumnLike) -> Column:
    """Product number of a raw product key: everything from the 7th character on."""
    return F.substr(_col(raw_key), F.lit(7))


def has_outer_spaces(c: ColumnLike) -> Column:
    """True when the value differs from itself with outer spaces trimmed (NULL never)."""
    col = _col(c)
    return col.isNotNull() & (col != F.trim(col))
