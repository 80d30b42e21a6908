"""Typed rows from raw landing CSV lines, with malformed lines flagged.

Lines are parsed with built-in string functions, so parsing runs inside the
JVM and scales with the number of lines. A field is split at commas outside
double quotes; quoted fields may hold commas and doubled quotes. Values are
kept exactly as written (no trimming); an empty field is NULL. A line is
malformed when it has the wrong number of fields, broken quoting, or a
non-empty value that fails its declared type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    csv_field_value,
    csv_field_well_formed,
    csv_fields,
    strict_date,
    strict_decimal,
    strict_integer,
)

BOM = "\ufeff"

ORDER_HEADER = "order_id,customer_id,customer_city,product_id,quantity,order_date"
PRODUCT_HEADER = "product_id,product_name,category,unit_price"


@dataclass(frozen=True)
class Field:
    name: str
    parse: Callable[[Column], Column] | None = None

    def typed(self, value: Column) -> Column:
        return value if self.parse is None else self.parse(value)


ORDER_FIELDS = [
    Field("order_id", lambda v: strict_integer(v, "bigint")),
    Field("customer_id"),
    Field("customer_city"),
    Field("product_id"),
    Field("quantity", lambda v: strict_integer(v, "int")),
    Field("order_date", strict_date),
]
PRODUCT_FIELDS = [
    Field("product_id"),
    Field("product_name"),
    Field("category"),
    Field("unit_price", strict_decimal),
]


def data_lines(lines: DataFrame, header: str) -> DataFrame:
    """Lines with ``_text`` (one trailing CR removed), without blank and header lines."""
    text = F.when(F.col("line").endswith("\r"), F.col("line").substr(F.lit(1), F.length("line") - 1)).otherwise(
        F.col("line")
    )
    no_bom = F.when(F.col("_text").startswith(BOM), F.col("_text").substr(F.lit(2), F.length("_text"))).otherwise(
        F.col("_text")
    )
    return lines.withColumn("_text", text).where((F.col("_text") != "") & (no_bom != F.lit(header)))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (raw fields of ``_text``) and ``_n`` (their count)."""
    return lines.withColumn("_fields", csv_fields(F.col("_text"))).withColumn("_n", F.size("_fields"))


def parse_lines(lines: DataFrame, header: str, fields: Sequence[Field], key: str = "line_id") -> DataFrame:
    """One row per data line: ``key``, the typed fields (all NULL if malformed), ``malformed``,
    and the line's file name, number and text for the quarantine."""
    split = split_fields(data_lines(lines, header))
    well = F.forall("_fields", csv_field_well_formed)
    values = [csv_field_value(F.get("_fields", i)) for i in range(len(fields))]
    typed = [f.typed(v) for f, v in zip(fields, values)]
    type_ok = F.lit(True)
    for v, t in zip(values, typed):
        type_ok = type_ok & (v.isNull() | t.isNotNull())
    malformed = (F.col("_n") != len(fields)) | ~well | ~type_ok
    staged = split.withColumn("malformed", malformed)
    out = [F.when(~F.col("malformed"), t).alias(f.name) for f, t in zip(fields, typed)]
    return staged.select(key, *out, "malformed", "file_name", "line_no", "line")


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of malformed lines: file name, line number, text and reason."""
    return parsed.where(F.col("malformed")).select(
        "line_id", "file_name", "line_no", "line", F.lit("malformed_record").alias("reject_reason")
    )


def date_texts(lines: DataFrame, header: str, position: int, width: int, key: str = "line_id") -> DataFrame:
    """The text of one field of every data line with exactly ``width`` fields, parsed
    as a yyyy-mm-dd calendar date; NULL text counts as valid."""
    split = split_fields(data_lines(lines, header)).where(F.col("_n") == width)
    text = csv_field_value(F.get("_fields", position))
    parsed = split.select(key, "file_name", "line_no", "line", text.alias("date_text"))
    return parsed.withColumn("order_date", strict_date(F.col("date_text"))).withColumn(
        "valid", F.col("date_text").isNull() | F.col("order_date").isNotNull()
    )
