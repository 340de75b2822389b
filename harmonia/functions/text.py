"""Text predicates used by the quality checks.

All are JVM-side expressions (``rlike``, ``contains``), so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the checks define it: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000 (the characters Python's str.isspace
# accepts). Written with code points because regex engines disagree on what \s means.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A special character: anything that is not an ASCII letter, an ASCII digit or white space.
SPECIAL_CHAR_CLASS = f"[^a-zA-Z0-9{WHITESPACE_CLASS}]"

# A value that is empty or holds only white space.
BLANK_PATTERN = f"^[{WHITESPACE_CLASS}]*$"


def has_special_char(col: str | Column) -> Column:
    """True when the value holds a special character; NULL and empty text give false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(SPECIAL_CHAR_CLASS), F.lit(False))


def contains_question_mark(col: str | Column) -> Column:
    """True when the text contains '?' (U+003F); NULL gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.contains("?"), F.lit(False))


def null_if_contains(col: str | Column, needle: str = "?") -> Column:
    """The value, or NULL when it contains ``needle``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.contains(needle), F.lit(None).cast("string")).otherwise(c)


def is_blank(col: str | Column) -> Column:
    """True for non-NULL text that is empty or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(BLANK_PATTERN), F.lit(False))


def null_if_matches(col: str | Column, pattern: str) -> Column:
    """The value, or NULL when the regular expression ``pattern`` finds a match in it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(pattern), F.lit(None).cast("string")).otherwise(c)
