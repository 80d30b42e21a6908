"""The landing tables of a retail warehouse load.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Readers select
columns by name, so extra columns in a landing extract are ignored and the
scan reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_city",
    "product_id",
    "quantity",
    "order_date",
    "ingested_at",
    "source_file",
]
CATALOG_COLUMNS = ["product_id", "product_name", "category", "unit_price", "updated_at"]
SNAPSHOT_COLUMNS = ["snapshot_date", "customer_id", "city", "segment", "email", "extracted_at"]
VERSION_COLUMNS = [
    "customer_key",
    "customer_id",
    "city",
    "segment",
    "effective_date",
    "expiry_date",
    "is_current",
]
LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]
MARK_COLUMNS = ["run_id", "source", "mark", "status", "started_at", "finished_at"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered order records, one row per delivery (re-deliveries included)."""
    return read_table(spark, base_dir, "order_feed").select(*ORDER_COLUMNS)


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product master extract; a product id may appear more than once."""
    return read_table(spark, base_dir, "product_catalog").select(*CATALOG_COLUMNS)


def customer_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly, change-oriented customer master extracts."""
    return read_table(spark, base_dir, "customer_snapshots").select(*SNAPSHOT_COLUMNS)


def customer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy versioned (type 2) customer dimension."""
    return read_table(spark, base_dir, "customer_versions").select(*VERSION_COLUMNS)


def order_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_csv_lines").select(*LINE_COLUMNS)


def product_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_csv_lines").select(*LINE_COLUMNS)


def load_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control log of earlier incremental loads."""
    return read_table(spark, base_dir, "load_marks").select(*MARK_COLUMNS)
