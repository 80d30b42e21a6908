"""Column expressions shared by the operators. All of them are built-in Spark
functions, so they stay inside whole-stage code generation."""

from starmart.functions.expressions import (
    blank_after_space_trim,
    blank_after_whitespace_trim,
    csv_fields,
    csv_field_value,
    csv_field_well_formed,
    null_safe_join_condition,
    strict_date,
    strict_decimal,
    strict_integer,
    utc_date,
    utc_midnight,
)

__all__ = [
    "blank_after_space_trim",
    "blank_after_whitespace_trim",
    "csv_fields",
    "csv_field_value",
    "csv_field_well_formed",
    "null_safe_join_condition",
    "strict_date",
    "strict_decimal",
    "strict_integer",
    "utc_date",
    "utc_midnight",
]
