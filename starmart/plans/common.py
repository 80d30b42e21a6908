"""Steps shared by the jobs: the tagged feed, the de-duplicated clean orders and
the star schema built from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import utc_midnight
from starmart.operators import quality, star
from starmart.session import materialize
from starmart.sources import tables

ORDER_VERSION_COLUMNS = [c for c in tables.ORDER_COLUMNS if c != "source_file"]


def tagged_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered row with its first failing rule (NULL when clean)."""
    return quality.tag_reject_reason(tables.order_feed(spark, base_dir), tables.product_catalog(spark, base_dir))


def latest_clean(tagged: DataFrame) -> DataFrame:
    """One row per order id: its latest clean delivery (source file dropped)."""
    clean = quality.clean_rows(tagged).where(F.col("order_id").isNotNull())
    latest = star.latest_per_key(clean, ["order_id"], [F.col("ingested_at").desc()])
    return latest.select(*ORDER_VERSION_COLUMNS)


def deduplicated_orders(spark: SparkSession, base_dir: str, arrived_before: str | None = None,
                        arrived_from: str | None = None) -> DataFrame:
    """Latest clean delivery per order, optionally of the UTC arrival days [from, before)."""
    tagged = tagged_feed(spark, base_dir)
    if arrived_from is not None:
        tagged = tagged.where(F.col("ingested_at") >= utc_midnight(arrived_from))
    if arrived_before is not None:
        tagged = tagged.where(F.col("ingested_at") < utc_midnight(arrived_before))
    return latest_clean(tagged)


def priced_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The de-duplicated clean orders with their product's latest name, category and price, and their revenue.

    Same rows and revenue as the sales fact, without the keys that reports do not need.
    """
    products = star.latest_products(tables.product_catalog(spark, base_dir))
    orders = deduplicated_orders(spark, base_dir).join(products, "product_id")
    return orders.withColumn("revenue", F.col("quantity") * F.col("unit_price"))


def shared_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The de-duplicated clean orders, checkpointed for jobs that read them more than once."""
    return materialize(deduplicated_orders(spark, base_dir))


@dataclass
class StarSchema:
    orders: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    fact: DataFrame


def build_star(spark: SparkSession, orders: DataFrame, catalog: DataFrame, hot_source: DataFrame | None = None,
               carry: Sequence[str] = ()) -> StarSchema:
    """Dimensions and fact over the given de-duplicated clean orders.

    ``hot_source`` is a cheap DataFrame with a ``customer_id`` column (usually
    the raw feed) used to find customers that hold a large share of the rows.
    ``carry`` names order columns kept in the fact.
    """
    products = star.dim_product(catalog)
    customers = star.dim_customer(orders)
    dates = star.dim_date(orders)
    hot = star.hot_keys(hot_source) if hot_source is not None else {"customer_id": [], "product_id": []}
    fact = star.fact_sales(orders, products, customers, dates, hot["customer_id"], carry, hot["product_id"])
    return StarSchema(orders, products, customers, dates, fact)


def warehouse(spark: SparkSession, base_dir: str, carry: Sequence[str] = ()) -> StarSchema:
    """The star schema over the whole feed.

    The de-duplicated orders feed three consumers (two dimensions and the
    fact), so they are checkpointed once instead of re-running the
    validation and de-duplication shuffle for each.
    """
    feed = tables.order_feed(spark, base_dir)
    orders = shared_orders(spark, base_dir)
    return build_star(spark, orders, tables.product_catalog(spark, base_dir), hot_source=feed, carry=carry)


# Reference SQL (DuckDB) for the shared steps, used by the tests as an
# independent statement of what the jobs compute. Tables are views named as
# the landing tables.
TAGGED_SQL = """tagged AS (
  SELECT o.order_id, o.customer_id, o.customer_city, o.product_id, o.quantity,
         o.order_date, o.ingested_at, o.source_file,
         CASE WHEN o.order_id IS NULL THEN 'missing_order_id'
              WHEN o.customer_id IS NULL OR trim(o.customer_id, ' ') = '' THEN 'missing_customer_id'
              WHEN o.quantity IS NULL OR o.quantity <= 0 THEN 'invalid_quantity'
              WHEN k.product_id IS NULL THEN 'unknown_product'
              WHEN o.order_date IS NULL THEN 'invalid_order_date'
         END AS reject_reason
  FROM order_feed o
  LEFT JOIN (SELECT DISTINCT product_id FROM product_catalog WHERE product_id IS NOT NULL) k
         ON o.product_id = k.product_id
)"""

DEDUP_SQL = """dedup AS (
  SELECT order_id, customer_id, customer_city, product_id, quantity, order_date, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM tagged WHERE reject_reason IS NULL AND order_id IS NOT NULL)
  WHERE rn = 1
)"""

DIMENSIONS_SQL = """dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key,
         product_id, product_name, category, unit_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM product_catalog)
  WHERE rn = 1
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id, city NULLS FIRST) AS customer_key, customer_id, city
  FROM (SELECT DISTINCT customer_id, customer_city AS city FROM dedup)
),
dim_date AS (
  SELECT row_number() OVER (ORDER BY d) AS date_key, d AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
  FROM (SELECT DISTINCT order_date AS d FROM dedup)
),
fact AS (
  SELECT o.order_id, p.product_key, c.customer_key, dd.date_key, o.quantity,
         o.quantity * p.unit_price AS revenue, o.customer_id, o.order_date
  FROM dedup o
  JOIN dim_product p ON o.product_id = p.product_id
  JOIN dim_customer c ON o.customer_id = c.customer_id AND o.customer_city IS NOT DISTINCT FROM c.city
  JOIN dim_date dd ON o.order_date = dd.date
),
fact_dated AS (
  SELECT f.*, dd.year, dd.month FROM fact f JOIN dim_date dd USING (date_key)
)"""

STAR_SQL = "WITH " + ",\n".join([TAGGED_SQL, DEDUP_SQL, DIMENSIONS_SQL]) + "\n"
