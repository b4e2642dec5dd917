"""Typed readings of raw spreadsheet cells.

Every sheet cell arrives as text exactly as typed. These helpers turn a cell
into a number, a count or a normalized occupation code with built-in Spark
expressions only, so they stay inside whole-stage code generation. Each one has
a DuckDB SQL twin (``sql_*``) with the same meaning, used by the reference SQL
that tests compare the Spark jobs against.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it (tabs, spaces, no-break spaces and the other
# separators). Written with \x{..} escapes, which Java and RE2 both accept.
WHITESPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# An optional sign, digits, and an optional point followed by digits.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Digits, optionally ending in ".0".
COUNT_PATTERN = r"\A[0-9]+(\.0)?\z"
# Nothing but visible ASCII characters, so no white space to remove.
VISIBLE_PATTERN = r"\A[!-~]*\z"

_EDGES = f"^{WHITESPACE}+|{WHITESPACE}+$"
# The same white space as literal characters, for the non-regex trim/translate.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space, including tabs and no-break spaces
    (a character-set trim, no regular expression)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def numeric_value(c: Column | str) -> Column:
    """Read a cell as a double; anything but a plain decimal number is null.

    ``' 3.45 '`` reads as 3.45; ``'3,45'``, ``'NaN'``, ``'inf'``, ``'NA'``, ``''``
    and ``'*'`` read as null. ``try_cast`` alone would accept NaN and infinities.
    """
    cell, t = _col(c), trim_space(c)  # most cells need no trimming, which takes longer than the rest
    return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double")).when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def count_value(c: Column | str) -> Column:
    """Read a cell as a whole count: trimmed digits, optionally ending in ``.0``."""
    cell, t = _col(c), trim_space(c)
    count = lambda text: F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(cell.rlike(COUNT_PATTERN), count(cell)).when(t.rlike(COUNT_PATTERN), count(t))


def is_rejected_number(c: Column | str) -> Column:
    """True for a non-null cell that does not read as a number (empty text included)."""
    c = _col(c)
    return c.isNotNull() & numeric_value(c).isNull()


def normalized_code(c: Column | str) -> Column:
    """Occupation code with all white space removed and upper-cased."""
    return F.upper(F.when(_col(c).rlike(VISIBLE_PATTERN), _col(c)).otherwise(F.translate(_col(c), WHITESPACE_CHARS, "")))


def is_suppressed(c: Column | str) -> Column:
    """True only for a recommend_suppress cell that is exactly ``'Y'``."""
    return _col(c).eqNullSafe("Y")


# --- DuckDB SQL twins -------------------------------------------------------


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '{_EDGES}', '', 'g')"


def sql_number(expr: str) -> str:
    t = sql_trim(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') "
        f"THEN CAST({t} AS DOUBLE) END)"
    )


def sql_count(expr: str) -> str:
    t = sql_trim(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '{COUNT_PATTERN}') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS BIGINT) END)"
    )


def sql_code(expr: str) -> str:
    return f"upper(regexp_replace({expr}, '{WHITESPACE}', '', 'g'))"
