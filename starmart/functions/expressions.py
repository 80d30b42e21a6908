"""Reusable column expressions.

Values from landing files are kept byte for byte; these helpers decide what a
value *means* (blank, a date, a number) without rewriting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

MICROS_PER_DAY = 86_400_000_000

# Possessive quantifiers keep nothing to fall back to, so a field of any length
# is matched in one forward pass. \z is the very end; $ would also match before a
# final line terminator.
_FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_QUOTED_FIELD = r'^"(?:[^"]++|"")*+"\z'
_UNQUOTED_FIELD = r'^[^"]*+\z'
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_MONEY = r"^-?[0-9]+([.][0-9]{1,2})?\z"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: str) -> Column:
    """The start of a day written yyyy-mm-dd in UTC, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(F.lit(day).cast("date")).cast("bigint") * F.lit(MICROS_PER_DAY))


def blank_after_space_trim(c: Column | str) -> Column:
    """True when the value is NULL or empty once leading and trailing U+0020 are removed.

    Spark's ``trim`` removes only the space character, so a tab still counts
    as content.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_after_whitespace_trim(c: Column | str) -> Column:
    """True for a non-NULL string made only of spaces, tabs, CR and LF (or empty)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike("^[ \t\r\n]*+\\z")


def null_safe_join_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """AND of ``left.a <=> right.b`` for every pair: NULL matches NULL."""
    cond = None
    for a, b in pairs:
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond


def csv_fields(line: Column) -> Column:
    """Split a CSV line at the commas that lie outside double quotes.

    Fields are returned raw (quotes still on). Quote state toggles at every
    double quote, so a doubled quote inside a quoted field keeps the state.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), F.lit(1))


def csv_field_well_formed(field: Column) -> Column:
    """A raw field is either fully quoted (inner quotes doubled) or has no quote."""
    return field.rlike(_QUOTED_FIELD) | field.rlike(_UNQUOTED_FIELD)


def csv_field_value(field: Column) -> Column:
    """Text of a well-formed raw field; an empty value is NULL."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def strict_integer(text: Column, to: DataType | str) -> Column:
    """An optional sign and ASCII digits only, fitting the type; else NULL."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast(to))


def strict_date(text: Column) -> Column:
    """A real calendar date written yyyy-mm-dd; else NULL."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def strict_decimal(text: Column, to: str = "decimal(12,2)") -> Column:
    """An optional '-', digits and at most two decimals, fitting the type; else NULL."""
    return F.when(text.rlike(_MONEY), text.try_cast(to))
