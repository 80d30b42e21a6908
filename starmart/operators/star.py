"""Star schema: dimensions with surrogate keys, the sales fact and its reports.

Each dimension is built from de-duplicated inputs and keyed by rank of its
natural key, so a first load gives keys 1..N and a re-run gives the same keys.
The fact has exactly one row per order: the customer dimension is joined on
the full (customer, city) pair, NULL city matching the NULL-city member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import frequent_values, frequent_values_by_column, salted_join
from starmart.operators.keys import dense_keys, extend_keys


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, ) -> DataFrame:
    """First row per key in ``order`` (a top-1 window, limited map-side by Spark)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_products(catalog: DataFrame) -> DataFrame:
    """Name, category and price of each product id from its latest catalog record."""
    latest = latest_per_key(catalog.where(F.col("product_id").isNotNull()), ["product_id"], [F.col("updated_at").desc()])
    return latest.select("product_id", "product_name", "category", "unit_price")


def dim_product(catalog: DataFrame) -> DataFrame:
    """One row per product id from its latest catalog record, keyed by product id."""
    keyed = dense_keys(latest_products(catalog), ["product_id"], "product_key")
    return keyed.select("product_key", "product_id", "product_name", "category", "unit_price")


def refresh_products(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The product dimension after a delivery (one row per product id).

    A delivered product replaces the stored name, category and price together,
    NULLs included; the others stay. Stored keys never change, and new products
    are keyed above the stored maximum by product id.
    """
    attributes = ["product_name", "category", "unit_price"]
    old = stored.select("product_id", F.struct(*attributes).alias("_old"))
    new = incoming.select("product_id", F.struct(*attributes).alias("_new"))
    keys = extend_keys(stored, incoming, ["product_id"], "product_key")
    joined = keys.join(old, "product_id", "left").join(new, "product_id", "left")
    return joined.withColumn("_kept", F.coalesce("_new", "_old")).select("product_key", "product_id", "_kept.*")


def dim_customer(orders: DataFrame, city_col: str = "customer_city") -> DataFrame:
    """One row per distinct (customer id, city) pair, keyed by (id, city), NULL city first."""
    pairs = orders.select("customer_id", F.col(city_col).alias("city")).distinct()
    keyed = dense_keys(pairs, ["customer_id", "city"], "customer_key")
    return keyed.select("customer_key", "customer_id", "city")


def dim_date(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row per distinct order date, keyed by rank, with calendar parts.

    Dates are bounded by the calendar, so one ordered window suffices.
    """
    dates = orders.select(F.col(date_col).alias("date")).where(F.col("date").isNotNull()).distinct()
    keyed = dense_keys(dates, ["date"], "date_key", bounded=True)
    return keyed.select(
        "date_key",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def attach_customer_keys(
    orders: DataFrame,
    customers: DataFrame,
    hot_customers: Sequence[str] = (),
    city_col: str = "customer_city",
) -> DataFrame:
    """Add ``customer_key`` from the (customer_id, city) pair, NULL city matching NULL."""
    dim = customers.select(
        F.col("customer_key"), F.col("customer_id").alias("_d_customer"), F.col("city").alias("_d_city")
    )
    joined = salted_join(
        orders,
        dim,
        keys=[("customer_id", "_d_customer"), (city_col, "_d_city")],
        hot_col=("customer_id", "_d_customer"),
        hot_values=hot_customers,
        spread_by=["order_id"],
        how="inner",
        null_safe=[city_col],
    )
    return joined.drop("_d_customer", "_d_city")


def fact_sales(
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    hot_customers: Sequence[str] = (),
    carry: Sequence[str] = (),
    hot_products: Sequence[str] = (),
) -> DataFrame:
    """One row per order with product, customer and date keys, quantity and revenue.

    Revenue is quantity × unit price as an exact decimal (NULL price, NULL
    revenue). The date dimension is bounded by the calendar and is broadcast.
    ``carry`` names order columns kept next to the fact columns, so reports
    that also need them avoid joining the fact back to the orders.
    """
    p = products.select(F.col("product_id").alias("_p_id"), "product_key", "unit_price")
    d = dates.select(F.col("date").alias("_d_date"), "date_key")
    with_product = salted_join(
        orders, p, keys=[("product_id", "_p_id")], hot_col=("product_id", "_p_id"), hot_values=hot_products,
        spread_by=["order_id"], how="inner",
    )
    with_customer = attach_customer_keys(with_product, customers, hot_customers)
    with_date = with_customer.join(F.broadcast(d), with_customer["order_date"] == d["_d_date"], "inner")
    return with_date.select(
        "order_id",
        "product_key",
        "customer_key",
        "date_key",
        "quantity",
        (F.col("quantity") * F.col("unit_price")).alias("revenue"),
        *carry,
    )


def fact_with_date_parts(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """The fact plus year and month of its date key, ready for partitioning."""
    d = dates.select("date_key", "year", "month")
    return fact.join(F.broadcast(d), "date_key").select(*fact.columns, "year", "month")


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category, largest first (NULL totals last), ties by category."""
    return category_totals(fact.join(products.select("product_key", "category"), "product_key"))


def category_totals(sales: DataFrame) -> DataFrame:
    """Summed ``revenue`` of rows that carry their category, largest first."""
    return (
        sales.groupBy("category")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def hot_customer_ids(orders: DataFrame, min_share: float | None = None) -> dict[str, int]:
    """Customer ids that hold at least ``min_share`` of the order rows, with their number of sub-keys."""
    return frequent_values(orders, "customer_id", min_share)


def hot_keys(orders: DataFrame, min_share: float | None = None) -> dict[str, dict[str, int]]:
    """Customer and product ids that hold at least ``min_share`` of the rows, with their number of sub-keys."""
    return frequent_values_by_column(orders, ["customer_id", "product_id"], min_share)
