"""Text cleaning expressions.

The published files pad names with spaces and no-break spaces, write blanks as
"" or " ", and mix punctuation into tax ids. These helpers turn such text into
typed values without ever failing a row: anything unparseable becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# white space removed by trimming: ASCII white space, no-break spaces and the byte-order mark
EDGE_SPACE = " \t\n\x0b\f\r\u00a0\u2007\u202f\ufeff"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Strip leading and trailing white space, no-break space included."""
    return F.btrim(col_of(c), F.lit(EDGE_SPACE))


def trimmed_columns(df: DataFrame, names: Sequence[str]) -> tuple[DataFrame, dict[str, Column]]:
    """The rows with a trimmed copy of each named text, and those copies by name.

    Trimming costs more than most casts. Expressions that use a text several times read its copy, so each text is trimmed once.
    """
    return df.select("*", *[trim_text(c).alias(f"_trimmed_{c}") for c in names]), {c: F.col(f"_trimmed_{c}") for c in names}


def filled(trimmed: Column) -> Column:
    """A trimmed text, null when nothing is left of it."""
    return F.when(trimmed != "", trimmed)


def whole_number(trimmed: Column, type_name: str = "int") -> Column:
    """A trimmed text of digits with an optional sign as a number, null otherwise (including overflow)."""
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(type_name))


def leading_date(trimmed: Column) -> Column:
    """The ISO YYYY-MM-DD at the start of a trimmed text as a date; null when absent or not a real date."""
    return F.when(trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(trimmed, 1, 10).try_cast("date"))


def clean_text(c) -> Column:
    """Trimmed text, null when nothing is left."""
    return filled(trim_text(c))


def is_blank(c) -> Column:
    """True for null or text that is empty after trimming."""
    return clean_text(c).isNull()


def digits_only(c) -> Column:
    """Only the digits of a text, null when it has none. Texts of digits alone, the most, aren't rewritten."""
    text = col_of(c)
    d = F.when(text.rlike(r"[^0-9]"), F.regexp_replace(text, r"[^0-9]", "")).otherwise(text)
    return F.when(d != "", d)


def to_integer(c, type_name: str = "int") -> Column:
    """An optionally signed integer text as a number, null otherwise (including overflow)."""
    return whole_number(trim_text(c), type_name)


def to_decimal(c, precision: int = 14, scale: int = 2) -> Column:
    """A decimal text with a dot separator as a decimal; null when blank or unparseable."""
    return trim_text(c).try_cast(f"decimal({precision},{scale})")


def iso_date(c) -> Column:
    """The leading ISO YYYY-MM-DD of a text as a date; null when absent or not a real date."""
    return leading_date(trim_text(c))


def month_start(year: Column, month: Column) -> Column:
    """First day of a year and month, null when either is out of range."""
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (timestamps)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def local_timestamp(value) -> Column:
    """A wall-clock (time-zone-free) timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)).cast("timestamp_ntz")
