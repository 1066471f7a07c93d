"""Column expressions for play-log text lines.

A play line is ``listener <ws> song <ws> count [more fields]``. Lines are
split on runs of ASCII white space only (space, tab, LF, VT, FF, CR), so a
leading tab never makes an empty field and non-ASCII characters such as
U+00A0 stay inside a field. The count must be a plain decimal number
(``7``, ``7.0``, ``-3``, ``1e2``); anything else (``x``, ``n/a``, ``1,5``)
makes the line bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex pieces. Java's \s would also be ASCII-only, but spelling the set
# out keeps the rule identical to the documented one. \z is the very end; $
# would also match before a last line terminator such as U+0085.
TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
BLANK_PATTERN = r"^[ \t\n\x0B\f\r]*\z"
# Optional sign, digits with an optional fraction (or a bare fraction), and
# an optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = "^" + DECIMAL + r"\z"
# A whole good line in one pass: two fields, a decimal third field, anything
# after white space. Possessive quantifiers keep long junk lines linear.
_WS = r"[ \t\n\x0B\f\r]"
_FIELD = r"[^ \t\n\x0B\f\r]"
GOOD_LINE_PATTERN = (r"(?s)^" + _WS + "*+" + _FIELD + "++" + _WS + "++" + _FIELD + "++" + _WS + "++"
                     + DECIMAL + "(?:" + _WS + r".*)?\z")


def tokens(line: Column) -> Column:
    """The line's fields: maximal runs of non-white-space characters."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def is_blank(line: Column) -> Column:
    """True for an empty line or one of ASCII white space only."""
    return line.rlike(BLANK_PATTERN)


def is_decimal(text: Column) -> Column:
    """True when the text is a plain decimal number."""
    return text.rlike(DECIMAL_PATTERN)


def is_good_line(line: Column) -> Column:
    """A good play line: at least three fields and a decimal third one (one regex pass)."""
    return F.coalesce(line.rlike(GOOD_LINE_PATTERN), F.lit(False))


def is_good_fields(fields: Column) -> Column:
    """A good play line has at least three fields and a decimal third one."""
    return (F.size(fields) >= 3) & F.coalesce(is_decimal(F.get(fields, 2)), F.lit(False))


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) or NULL when the line is shorter."""
    return F.get(fields, position)


def plays_value(fields: Column) -> Column:
    """The third field as a double (NULL unless it is a decimal number)."""
    third = F.get(fields, 2)
    return F.when(is_decimal(third), third.try_cast("double"))


def split_of(file_name: Column) -> Column:
    """The split a play file belongs to: the text before its first '/'."""
    return F.substring_index(file_name, "/", 1)


def file_date(file_name: Column) -> Column:
    """The listening day of a play file: its ``YYYY-MM-DD`` path segment."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
