"""Lenient text-to-type conversions: anything unreadable becomes NULL, nothing raises.

Each conversion first checks the text's shape with a regular expression and
only then casts with a ``try_`` function, so ANSI mode never fails a job and
no format is guessed beyond the ones named.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts the extracts use, as (shape, Spark datetime pattern) pairs.
DATE_LAYOUTS: dict[str, tuple[str, str]] = {
    "yyyy-MM-dd": (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    "dd/MM/yyyy": (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    "yyyyMMdd": (r"^\d{8}$", "yyyyMMdd"),
    "dd.MM.yyyy": (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: str | Column, layouts: list[str]) -> Column:
    """Trimmed text read as a date by the first layout whose shape it has; else NULL."""
    t = F.trim(_c(col))
    out = None
    for name in layouts:
        shape, pattern = DATE_LAYOUTS[name]
        branch = F.when(t.rlike(shape), F.try_to_date(t, pattern))
        out = branch if out is None else out.when(t.rlike(shape), F.try_to_date(t, pattern))
    return out


def parse_bigint(col: str | Column, signed: bool = True) -> Column:
    """Trimmed text of an optional '-' and ASCII digits as a bigint; else NULL."""
    t = F.trim(_c(col))
    shape = r"^-?[0-9]+$" if signed else r"^[0-9]+$"
    return F.when(t.rlike(shape), t.try_cast("bigint"))


def parse_int_digits(col: str | Column) -> Column:
    """Untrimmed text of ASCII digits only as an int; else NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def parse_decimal(col: str | Column, precision: int, scale: int, signed: bool = True) -> Column:
    """Trimmed text of digits with '.' or ',' as decimal separator and at most ``scale`` decimals."""
    t = F.trim(_c(col))
    sign = "-?" if signed else ""
    shape = rf"^{sign}[0-9]+([.,][0-9]{{1,{scale}}})?$"
    return F.when(t.rlike(shape),
                  F.regexp_replace(t, ",", ".").try_cast(f"decimal({precision},{scale})"))


# A plain or scientific decimal number once a decimal comma has become a point.
_NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_double(col: str | Column) -> Column:
    """Trimmed text read as a double: a decimal comma counts as a point, exponents allowed."""
    t = F.regexp_replace(F.trim(_c(col)), ",", ".")
    return F.when(t.rlike(_NUMBER_SHAPE), t.try_cast("double"))


def parse_flag(col: str | Column, true_words: tuple[str, ...] = ("Y", "YES"),
               false_words: tuple[str, ...] = ("N", "NO")) -> Column:
    """Trimmed text as a boolean, case-insensitively; anything else is NULL."""
    u = F.upper(F.trim(_c(col)))
    return (F.when(u.isin(*true_words), F.lit(True))
            .when(u.isin(*false_words), F.lit(False)))
