"""Column expressions shared by the operators; all are built-in Spark functions."""

from harmonia.functions.parse import (
    parse_bigint, parse_date, parse_decimal, parse_double, parse_flag, parse_int_digits,
)
from harmonia.functions.text import (
    SPECIAL_CHAR_CLASS, WHITESPACE_CLASS, contains_question_mark, has_special_char, is_blank,
    null_if_contains, null_if_matches,
)
from harmonia.functions.files import file_tag, snapshot_tag

__all__ = [
    "SPECIAL_CHAR_CLASS", "WHITESPACE_CLASS", "contains_question_mark", "has_special_char",
    "is_blank", "null_if_contains", "null_if_matches", "parse_bigint", "parse_date",
    "parse_decimal", "parse_double", "parse_flag", "parse_int_digits", "file_tag", "snapshot_tag",
]
