"""String expressions with the exact semantics the text formats need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of a token: space, TAB, LF, CR and FF (not vertical tab and not
# other Unicode spaces).
TOKEN_PATTERN = "[^ \t\n\r\f]+"

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = rf"^{DECIMAL}\z"

# A plain decimal integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def control_trim(col: Column) -> Column:
    """Strip every character at or below U+0020 from both ends.

    This is the classic JVM String.trim rule; Spark's trim strips spaces only.
    """
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def parse_decimal(col: Column) -> Column:
    """A decimal text read as a finite double, else null.

    Only plain decimal and exponent forms are read; 'NaN', 'Infinity', hex
    floats and type suffixes are rejected, as are values that overflow.
    """
    value = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_integer(col: Column, type_name: str = "bigint") -> Column:
    """A decimal integer text read as `type_name`, null when unreadable or out of range."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(type_name))


def tokens(col: Column) -> Column:
    """The tokens of a text as an array, in order."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


# Enough fraction digits for the smallest double; the shortest digits that read
# back to the same double are printed, without exponent or grouping.
_PLAIN = "0." + "#" * 340


def format_double(col: Column) -> Column:
    """Render a double in plain decimal so that reading it back gives the same double."""
    return F.call_function("format_number", col, F.lit(_PLAIN))


def format_rounded(col: Column, decimals: int = 8) -> Column:
    """Render a double with at most `decimals` decimals and no exponent or grouping."""
    return F.call_function("format_number", col, F.lit("0." + "#" * decimals))
