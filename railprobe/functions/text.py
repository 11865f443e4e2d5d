"""Column expressions for messy text cells.

Exports of inspection records pad cells with white space, write blanks
for missing values and leave numbers as text. These helpers normalise such
cells inside Catalyst expressions, so they stay in whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# A plain decimal: optional sign, digits, optional point and digits,
# optional exponent. Anything else (n/a, 1d, 0x10, empty) is not a number.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


WHITE_SPACE = " \t\n\r\v\f"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space; null stays null.

    `btrim` with an explicit character set is a native string operation, so
    it runs in generated code without a regular expression."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: str | Column) -> Column:
    """Stripped text, with an empty result turned into null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank_text(c: str | Column) -> Column:
    """True for a non-null cell that is empty or only white space."""
    c = _col(c)
    return c.isNotNull() & (strip_ws(c) == "")


def null_nan(c: str | Column) -> Column:
    """NaN becomes null; other values are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, dtype: DataType) -> Column:
    """A cell is missing when null, NaN, empty or only white space."""
    c = _col(c)
    if isinstance(dtype, StringType):
        return c.isNull() | (strip_ws(c) == "")
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_plain_decimal(c: str | Column) -> Column:
    """True when the stripped text is a plain decimal number."""
    return strip_ws(c).rlike(PLAIN_DECIMAL)


def parse_decimal(c: str | Column) -> Column:
    """The number in a plain-decimal cell as a double, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_date(c: str | Column) -> Column:
    """The date in text such as 2011-04-05, 4/5/2011 or 04/05/11 (month first, years 20yy), else null."""
    s = F.regexp_replace(strip_ws(c), r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2")
    s = F.regexp_replace(s, r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "20$3-$1-$2")
    return F.when(s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), s.try_cast("date"))


def format_number(c: str | Column) -> Column:
    """Shortest text that reads back to the same double; whole numbers
    are written without a fraction (17.0 becomes 17)."""
    c = _col(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))
