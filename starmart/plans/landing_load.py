"""Loads that start from landed CSV lines: the product master, versioned products and the whole warehouse run."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators import history, quality, star
from starmart.plans import pipeline
from starmart.session import materialize, new_work_dir
from starmart.sources import control_log, csv_lines, parquet_io, tables

log = logging.getLogger("starmart.landing")

SOURCE = "order_csv_lines"
PRODUCT_LOAD_DATE = "2022-12-01"
LATER_FILES = "landing/legacy/2025"


def landed_products(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """The latest well-formed line of each product id; malformed lines go to the quarantine."""
    parsed = csv_lines.parse_lines(lines, csv_lines.PRODUCT_HEADER, csv_lines.PRODUCT_FIELDS)
    parquet_io.append_new_rows(lines.sparkSession, csv_lines.malformed_records(parsed), quarantine_path, partition_col=None)
    good = parsed.where(~F.col("malformed") & F.col("product_id").isNotNull())
    return star.latest_per_key(good, ["product_id"], [F.col("line_id").desc()]).select(
        *[f.name for f in csv_lines.PRODUCT_FIELDS])


def refresh_products(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Store the product dimension at ``root`` with the landed names, categories and prices; keys stay."""
    path = f"{root}/dim_product"
    stored = (
        spark.read.parquet(path) if parquet_io.table_exists(spark, path)
        else star.dim_product(tables.product_catalog(spark, base_dir))
    )
    landed = landed_products(tables.product_csv_lines(spark, base_dir), f"{root}/product_quarantine")
    return parquet_io.replace_from(star.refresh_products(stored, landed), path)


def product_master_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension after a landed product file, so that later loads use current prices."""
    return refresh_products(spark, base_dir, new_work_dir(spark, "products"))


def scd2_product_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version products by price; changes dated before a product's current version are refused and reported."""
    root = new_work_dir(spark, "product-versions")
    catalog = tables.product_catalog(spark, base_dir)
    latest = star.latest_per_key(catalog, ["product_id"], [F.col("updated_at").desc()])
    target = latest.select(
        "product_id", "product_name", "category", "unit_price", utc_date("updated_at").alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"), F.lit(True).alias("is_current"),
    )
    landed = landed_products(tables.product_csv_lines(spark, base_dir), f"{root}/quarantine")
    merged, refused = history.merge_delivery(target, landed, "product_id", ["unit_price"], PRODUCT_LOAD_DATE)
    refused.write.parquet(f"{root}/refused_changes")
    if count := spark.read.parquet(f"{root}/refused_changes").count():
        log.warning("product merge: %d change(s) dated before the current version refused, see %s", count, root)
    return merged


def load_lines(
    spark: SparkSession, lines: DataFrame, products: DataFrame, root: str, threshold: float = 0.05, abort: bool = False
) -> DataFrame:
    """Load the landed order lines above the stored mark into the warehouse at ``root`` and return its fact.

    Malformed and rejected lines are quarantined with their reason. Stored orders
    keep every value; new ones take their price from ``products`` and the customer
    version valid on their date, after the history has gained the batch. With ``abort``
    a batch whose rejected share is above ``threshold`` raises ``QualityGateError`` and
    leaves fact and mark as they were. Each step is safe to repeat and the mark is
    recorded last, so an interrupted run is started again.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run_id = f"landing-{started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    mark = control_log.read_mark(control_log.read_log(spark, f"{root}/control_log"), SOURCE)
    parsed = csv_lines.parse_lines(lines, csv_lines.ORDER_HEADER, csv_lines.ORDER_FIELDS)
    if mark is not None:
        parsed = parsed.where(F.col("order_id").isNull() | (F.col("order_id") > mark))
    judged = quality.tag_reject_reason(parsed, products)
    tagged = materialize(judged.withColumn(
        "reject_reason", F.when(F.col("malformed"), "malformed_record").otherwise(F.col("reject_reason"))))
    rejected = quality.rejected_rows(tagged).select("line_id", "file_name", "line_no", "line", "reject_reason")
    parquet_io.append_new_rows(spark, rejected, f"{root}/quarantine", partition_col=None)
    if tagged.where(F.col("order_id").isNotNull()).isEmpty():
        return pipeline.stored_fact(spark, root, with_parts=True)
    pipeline.measure_batch(spark, tagged, root, run_id, threshold, abort)

    orders = materialize(
        star.latest_per_key(quality.clean_rows(tagged), ["order_id"], [F.col("line_id").desc()])
        .select(*[f.name for f in csv_lines.ORDER_FIELDS]))
    versions = pipeline.version_customers(spark, root, orders, run_id, SOURCE)
    dates = pipeline.store_dates(spark, root, orders)
    priced = orders.join(products.select("product_id", "product_key", "unit_price"), "product_id").join(
        dates.select("date_key", F.col("date").alias("order_date"), "year", "month"), "order_date")
    fact = history.as_of_join(
        priced, versions, "customer_id", "order_date", ["customer_key"], how="left"
    ).select(
        "order_id", "product_key", "customer_key", "date_key", "quantity",
        (F.col("quantity") * F.col("unit_price")).alias("revenue"), "year", "month",
    )
    parquet_io.upsert_partitions(spark, fact, f"{root}/fact", "order_id", pipeline.PARTITIONS)
    if (top := orders.agg(F.max("order_id")).first()[0]) is not None:
        control_log.append_run(spark, f"{root}/control_log", run_id, top, "completed", started, SOURCE)
    return pipeline.stored_fact(spark, root, with_parts=True)


def load_landed_orders(
    spark: SparkSession, base_dir: str, root: str, threshold: float = 0.05, abort: bool = False
) -> DataFrame:
    """Refresh the products from their landed lines, then :func:`load_lines` with all landed order lines."""
    products = refresh_products(spark, base_dir, root)
    return load_lines(spark, tables.order_csv_lines(spark, base_dir), products, root, threshold, abort)


def csv_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed CSV files into an empty warehouse in one run and return the stored fact."""
    return load_landed_orders(spark, base_dir, new_work_dir(spark, "warehouse"))


def csv_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the files landed up to 2024, then refresh the products and load the later ones as the next delivery."""
    root, lines = new_work_dir(spark, "warehouse"), tables.order_csv_lines(spark, base_dir)
    earlier = F.col("file_name") < LATER_FILES
    stored = parquet_io.replace_table(star.dim_product(tables.product_catalog(spark, base_dir)), f"{root}/dim_product")
    load_lines(spark, lines.where(earlier), stored, root)
    return load_lines(spark, lines.where(~earlier), refresh_products(spark, base_dir, root), root)
