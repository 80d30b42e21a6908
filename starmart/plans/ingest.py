"""Raw CSV landing lines to typed rows, with malformed lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_work_dir
from starmart.sources import csv_lines, parquet_io, tables


def _quarantine(spark: SparkSession, rows: DataFrame, name: str) -> str:
    path = new_work_dir(spark, name)
    parquet_io.append_new_rows(spark, rows, path, partition_col=None)
    return path


def csv_orders_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order rows from raw CSV lines; malformed lines go to the quarantine."""
    parsed = csv_lines.parse_lines(tables.order_csv_lines(spark, base_dir), csv_lines.ORDER_HEADER,
                                   csv_lines.ORDER_FIELDS)
    _quarantine(spark, csv_lines.malformed_records(parsed), "order-lines-quarantine")
    return parsed.select("line_id", *[f.name for f in csv_lines.ORDER_FIELDS], "malformed")


def csv_products_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed product rows from raw CSV lines; malformed lines go to the quarantine."""
    parsed = csv_lines.parse_lines(tables.product_csv_lines(spark, base_dir), csv_lines.PRODUCT_HEADER,
                                   csv_lines.PRODUCT_FIELDS)
    _quarantine(spark, csv_lines.malformed_records(parsed), "product-lines-quarantine")
    return parsed.select("line_id", *[f.name for f in csv_lines.PRODUCT_FIELDS], "malformed")


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-date text of six-field CSV lines as dates; invalid values are quarantined."""
    dates = csv_lines.date_texts(tables.order_csv_lines(spark, base_dir), csv_lines.ORDER_HEADER, 5, 6)
    bad = dates.where(~F.col("valid")).select(
        "line_id", "file_name", "line_no", "line", F.lit("invalid_order_date").alias("reject_reason")
    )
    _quarantine(spark, bad, "order-date-quarantine")
    return dates.select("line_id", "date_text", "order_date", "valid")
