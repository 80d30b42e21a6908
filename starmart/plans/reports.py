"""The star schema and the analytical reports over it."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators import quality, star
from starmart.operators.keys import dense_keys
from starmart.plans.common import STAR_SQL, StarSchema, deduplicated_orders, priced_orders, tagged_feed, warehouse
from starmart.session import materialize, new_work_dir
from starmart.sources import parquet_io, tables

MONEY = "decimal(38,2)"


def _month() -> list[Column]:
    return [F.year("order_date").alias("year"), F.month("order_date").alias("month")]


def batch_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest clean delivery of every order id: the warehouse's input orders."""
    return deduplicated_orders(spark, base_dir)


BATCH_DEDUP_SQL = STAR_SQL + "SELECT * FROM dedup"


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """A dense, repeatable key for every distinct non-NULL customer id of the feed."""
    ids = tables.order_feed(spark, base_dir).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return dense_keys(ids, ["customer_id"], "surrogate_key").select("customer_id", "surrogate_key")


SURROGATE_KEYS_SQL = """SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS surrogate_key
FROM (SELECT DISTINCT customer_id FROM order_feed WHERE customer_id IS NOT NULL)"""


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_product(tables.product_catalog(spark, base_dir))


DIM_PRODUCT_SQL = STAR_SQL + "SELECT * FROM dim_product"


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_customer(deduplicated_orders(spark, base_dir))


DIM_CUSTOMER_SQL = STAR_SQL + "SELECT * FROM dim_customer"


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_date(deduplicated_orders(spark, base_dir))


DIM_DATE_SQL = STAR_SQL + "SELECT * FROM dim_date"


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir).fact


FACT_SALES_SQL = STAR_SQL + "SELECT order_id, product_key, customer_key, date_key, quantity, revenue FROM fact"


def fact_with_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    w = warehouse(spark, base_dir)
    return star.fact_with_date_parts(w.fact, w.dim_date)


FACT_WITH_DATE_PARTS_SQL = (
    STAR_SQL + "SELECT order_id, product_key, customer_key, date_key, quantity, revenue, year, month FROM fact_dated"
)


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue per product category, largest first: the headline report."""
    return star.category_totals(priced_orders(spark, base_dir)).select(
        "category", F.col("total_revenue").cast(MONEY).alias("total_revenue")
    )


REVENUE_BY_CATEGORY_SQL = STAR_SQL + """SELECT p.category, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS total_revenue
FROM fact f JOIN dim_product p USING (product_key)
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST, p.category NULLS FIRST"""


def revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return priced_orders(spark, base_dir).groupBy(*_month()).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


REVENUE_BY_MONTH_SQL = STAR_SQL + """SELECT year, month, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM fact_dated GROUP BY year, month"""


def revenue_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return priced_orders(spark, base_dir).groupBy("category", *_month()).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


REVENUE_BY_CATEGORY_MONTH_SQL = STAR_SQL + """SELECT p.category, f.year, f.month, count(*) AS orders,
       CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM fact_dated f JOIN dim_product p USING (product_key)
GROUP BY p.category, f.year, f.month"""


def top_products_by_revenue(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue (ties by product id); all-NULL revenue left out."""
    per_product = (
        priced_orders(spark, base_dir)
        .groupBy("product_id", "product_name", "category")
        .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"), F.count(F.lit(1)).alias("orders"))
        .where(F.col("total_revenue").isNotNull())
    )
    order = [F.col("total_revenue").desc(), F.col("product_id").asc()]
    best = per_product.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("revenue_rank"),
        "product_id",
        "product_name",
        "category",
        "total_revenue",
        "orders",
    )


TOP_PRODUCTS_BY_REVENUE_SQL = STAR_SQL + """SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS revenue_rank,
       product_id, product_name, category, total_revenue, orders
FROM (SELECT p.product_id, p.product_name, p.category,
             CAST(sum(f.revenue) AS DECIMAL(38,2)) AS total_revenue, count(*) AS orders
      FROM fact f JOIN dim_product p USING (product_key)
      GROUP BY p.product_id, p.product_name, p.category
      HAVING sum(f.revenue) IS NOT NULL)
ORDER BY revenue_rank LIMIT 10"""


def daily_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return priced_orders(spark, base_dir).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


DAILY_SALES_SUMMARY_SQL = STAR_SQL + """SELECT order_date, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM fact GROUP BY order_date"""


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return priced_orders(spark, base_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = STAR_SQL + """SELECT customer_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM fact GROUP BY customer_id"""


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source orders and revenue per month against the fact: both must agree."""
    w = warehouse(spark, base_dir)
    prices = w.dim_product.select(F.col("product_id"), "unit_price")
    source = (
        w.orders.join(prices, "product_id", "left")
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("source_orders"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("source_revenue"),
        )
    )
    facts = (
        star.fact_with_date_parts(w.fact, w.dim_date)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("revenue").cast(MONEY).alias("fact_revenue"))
    )
    joined = source.join(facts, ["year", "month"], "full_outer")
    return joined.select(
        "year",
        "month",
        F.coalesce("source_orders", F.lit(0)).alias("source_orders"),
        "source_revenue",
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        "fact_revenue",
        (
            F.coalesce("source_orders", F.lit(0)).eqNullSafe(F.coalesce("fact_rows", F.lit(0)))
            & F.col("source_revenue").eqNullSafe(F.col("fact_revenue"))
        ).alias("matched"),
    )


REVENUE_RECONCILIATION_SQL = STAR_SQL + """, src AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
         count(*) AS source_orders, CAST(sum(o.quantity * p.unit_price) AS DECIMAL(38,2)) AS source_revenue
  FROM dedup o LEFT JOIN dim_product p USING (product_id) GROUP BY 1, 2
), fct AS (
  SELECT year, month, count(*) AS fact_rows, CAST(sum(revenue) AS DECIMAL(38,2)) AS fact_revenue
  FROM fact_dated GROUP BY 1, 2
)
SELECT coalesce(s.year, f.year) AS year, coalesce(s.month, f.month) AS month,
       coalesce(s.source_orders, 0) AS source_orders, s.source_revenue,
       coalesce(f.fact_rows, 0) AS fact_rows, f.fact_revenue,
       coalesce(s.source_orders, 0) = coalesce(f.fact_rows, 0)
         AND s.source_revenue IS NOT DISTINCT FROM f.fact_revenue AS matched
FROM src s FULL OUTER JOIN fct f ON s.year = f.year AND s.month = f.month"""


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month, with exact order counts."""
    orders = deduplicated_orders(spark, base_dir)
    return orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_order_revenue_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order revenue per category (rank error 1/accuracy)."""
    priced = priced_orders(spark, base_dir).where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        priced.groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "category",
            "orders",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def approx_top_products(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of the de-duplicated clean orders.

    Counts are combined map-side per product, so the shuffle carries one row
    per product and partition; the result is exact, which is within any
    tolerance an estimate would be held to.
    """
    counts = materialize(deduplicated_orders(spark, base_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "product_id", F.col("n").cast("double").alias("estimated_orders")
    )


def category_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of categories that the same customers buy, with their lift (above 1: more often than chance).

    Customers with the same set of categories are counted first, so pairs are
    formed once per distinct set and never per customer.
    """
    orders = priced_orders(spark, base_dir).where(F.col("category").isNotNull())
    bought = orders.groupBy("customer_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    sets = materialize(bought.groupBy("categories").agg(F.count(F.lit(1)).alias("n")))
    customers = sets.agg(F.sum("n")).first()[0]
    buyers = sets.select(F.explode("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    pairs = F.expr("""flatten(transform(categories, (a, i) ->
        transform(slice(categories, i + 2, size(categories)), b -> struct(a AS category_a, b AS category_b))))""")
    both = (
        sets.select(F.explode(pairs).alias("pair"), "n").groupBy("pair.category_a", "pair.category_b")
        .agg(F.sum("n").alias("customers_both"))
    )
    expected = F.col("_a").cast("double") * F.col("_b")
    return (
        both.join(buyers.select(F.col("category").alias("category_a"), F.col("n").alias("_a")), "category_a")
        .join(buyers.select(F.col("category").alias("category_b"), F.col("n").alias("_b")), "category_b")
        .select("category_a", "category_b", "customers_both",
                (F.col("customers_both").cast("double") * F.lit(customers) / expected).alias("lift"))
    )


CATEGORY_AFFINITY_SQL = STAR_SQL + """, bought AS (
  SELECT DISTINCT o.customer_id, p.category FROM dedup o JOIN dim_product p USING (product_id) WHERE p.category IS NOT NULL),
buyers AS (SELECT category, count(*) AS n FROM bought GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS customers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.category < b.category
JOIN buyers x ON x.category = a.category JOIN buyers y ON y.category = b.category
GROUP BY 1, 2"""


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in each later month."""
    months = deduplicated_orders(spark, base_dir).select("customer_id", F.trunc("order_date", "month").alias("month"))
    active = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    counts = (
        active.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    # Every customer of a cohort orders in its first month. One row a month and cohort: bounded by the calendar.
    everyone = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", since.alias("months_since"), "customers", everyone.alias("cohort_customers")).withColumn(
        "retention", F.col("customers") / F.col("cohort_customers"))


CUSTOMER_COHORT_RETENTION_SQL = STAR_SQL + """, first_month AS (
  SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month FROM dedup GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first_month GROUP BY 1)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.cohort_month, date_trunc('month', o.order_date)) AS INTEGER) AS months_since,
       count(DISTINCT o.customer_id) AS customers, any_value(s.cohort_customers) AS cohort_customers,
       count(DISTINCT o.customer_id) / any_value(s.cohort_customers) AS retention
FROM dedup o JOIN first_month f USING (customer_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2"""


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's orders and revenue as known when the month closed, and as known now.

    A delivery is an order's state from its arrival until the next clean one, so
    one window over the order's deliveries says which state held at the close.
    """
    clean = quality.clean_rows(tagged_feed(spark, base_dir))
    following = F.lead("ingested_at").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    close = F.timestamp_seconds(F.unix_date(F.add_months(F.trunc("order_date", "month"), 1)).cast("bigint") * 86400)
    states = clean.withColumns({"_next": following, "_close": close}).select(
        "product_id", "quantity", *_month(), F.col("_next").isNull().alias("now"),
        ((F.col("ingested_at") < F.col("_close")) & (F.col("_next").isNull() | (F.col("_next") >= F.col("_close"))))
        .alias("at_close"),
    ).where("now OR at_close")
    products = star.latest_products(tables.product_catalog(spark, base_dir)).select("product_id", "unit_price")
    priced = states.join(products, "product_id").withColumn("revenue", F.col("quantity") * F.col("unit_price"))
    sums = [
        column
        for state in ("at_close", "now")
        for column in (
            F.count_if(state).alias(f"orders_{state}"),
            F.sum(F.when(F.col(state), F.col("revenue"))).cast(MONEY).alias(f"revenue_{state}"),
        )
    ]
    return priced.groupBy("year", "month").agg(*sums)


REVENUE_RESTATEMENT_SQL = STAR_SQL + """, months AS (
  SELECT DISTINCT date_trunc('month', order_date) AS m FROM tagged WHERE reject_reason IS NULL),
closed AS (
  SELECT m, order_date, quantity, product_id FROM (
    SELECT m, t.*, row_number() OVER (PARTITION BY m, order_id ORDER BY ingested_at DESC) AS rn
    FROM months JOIN tagged t ON t.reject_reason IS NULL
     AND timezone('UTC', t.ingested_at) < m + INTERVAL 1 MONTH)
  WHERE rn = 1 AND date_trunc('month', order_date) = m),
states AS (
  SELECT order_date, quantity, product_id, 'close' AS state FROM closed
  UNION ALL SELECT order_date, quantity, product_id, 'now' FROM dedup)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) FILTER (WHERE state = 'close') AS orders_at_close,
       CAST(sum(quantity * unit_price) FILTER (WHERE state = 'close') AS DECIMAL(38,2)) AS revenue_at_close,
       count(*) FILTER (WHERE state = 'now') AS orders_now,
       CAST(sum(quantity * unit_price) FILTER (WHERE state = 'now') AS DECIMAL(38,2)) AS revenue_now
FROM states JOIN dim_product USING (product_id) GROUP BY 1, 2"""


def star_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the star schema, read it back and count what breaks it, one row per check (0 everywhere if sound)."""
    w = warehouse(spark, base_dir)
    root = new_work_dir(spark, "star")
    parts = {"fact": w.fact, "dim_product": w.dim_product, "dim_customer": w.dim_customer, "dim_date": w.dim_date}
    stored = {name: parquet_io.replace_table(df, f"{root}/{name}") for name, df in parts.items()}
    return star_violations(StarSchema(orders=w.orders, **stored))


def star_violations(w: StarSchema) -> DataFrame:
    """Orphan keys, repeated members and orders, and differences between the fact's and the clean order ids."""
    fact = w.fact

    def absent(ids: DataFrame, present: DataFrame) -> DataFrame:
        return ids.join(present.select("order_id"), "order_id", "left_anti").agg(F.count(F.lit(1)).alias("violations"))

    def orphans(dim: DataFrame, key: str) -> DataFrame:
        return fact.join(dim.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("violations"))

    def repeated(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.groupBy(*cols).count().where(F.col("count") > 1).agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))

    checks = [
        ("fact_product_key_orphans", orphans(w.dim_product, "product_key")),
        ("fact_customer_key_orphans", orphans(w.dim_customer, "customer_key")),
        ("fact_date_key_orphans", orphans(w.dim_date, "date_key")),
        ("fact_repeated_order_ids", repeated(fact, ["order_id"])),
        ("fact_missing_orders", absent(w.orders, fact)),
        ("fact_unknown_orders", absent(fact, w.orders)),
        ("dim_product_repeated_ids", repeated(w.dim_product, ["product_id"])),
        ("dim_customer_repeated_pairs", repeated(
            w.dim_customer.select("customer_id", F.coalesce("city", F.lit("\u0000")).alias("city")),
            ["customer_id", "city"])),
        ("dim_date_repeated_dates", repeated(w.dim_date, ["date"])),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


STAR_INTEGRITY_CHECK_SQL = STAR_SQL + """SELECT 'fact_product_key_orphans' AS check_name,
       CAST(count(*) FILTER (WHERE product_key NOT IN (SELECT product_key FROM dim_product)) AS BIGINT) AS violations FROM fact
UNION ALL SELECT 'fact_customer_key_orphans',
       count(*) FILTER (WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)) FROM fact
UNION ALL SELECT 'fact_date_key_orphans', count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact
UNION ALL SELECT 'fact_repeated_order_ids', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_missing_orders', count(*) FROM dedup WHERE order_id NOT IN (SELECT order_id FROM fact)
UNION ALL SELECT 'fact_unknown_orders', count(*) FROM fact WHERE order_id NOT IN (SELECT order_id FROM dedup)
UNION ALL SELECT 'dim_product_repeated_ids', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_product GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_customer_repeated_pairs', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_customer GROUP BY customer_id, city HAVING count(*) > 1)
UNION ALL SELECT 'dim_date_repeated_dates', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date GROUP BY date HAVING count(*) > 1)"""


def revenue_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and distinct customers by category, month and city, with every subtotal.

    Orders are first added up per customer and finest group, then brought together by
    customer. Each task repeats its rows for the eight breakdowns and counts every customer
    once in each group, so only sums by group are exchanged after that.
    """
    sales = priced_orders(spark, base_dir).select(
        "customer_id", "category", F.trunc("order_date", "month").alias("order_month"), F.col("customer_city").alias("city"), "revenue")
    parts = {"category": "by_category", "order_month": "by_month", "city": "by_city"}
    small = sales.groupBy("customer_id", *parts).agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    breakdowns = F.array(*[
        F.struct(*[F.lit(c in kept).alias(name) for c, name in parts.items()],
                 *[(F.col(c) if c in kept else F.lit(None).cast(sales.schema[c].dataType)).alias(c) for c in parts])
        for size in range(len(parts) + 1) for kept in combinations(parts, size)])
    group = [*parts.values(), *parts]
    repeated = small.repartition("customer_id").select("customer_id", "n", "r", F.explode(breakdowns).alias("_b")).select(
        "customer_id", "n", "r", "_b.*")
    by_customer = repeated.groupBy("customer_id", *group).agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    return by_customer.groupBy(*group).agg(
        F.sum("n").alias("orders"), F.sum("r").cast("decimal(38,2)").alias("revenue"), F.count("customer_id").alias("customers"))


REVENUE_SUBTOTALS_SQL = STAR_SQL + """
SELECT grouping(category) = 0 AS by_category, grouping(m) = 0 AS by_month, grouping(city) = 0 AS by_city, category,
       CAST(m AS DATE) AS order_month, city, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM (SELECT p.category, date_trunc('month', o.order_date) AS m, o.customer_city AS city, o.customer_id,
             o.quantity * p.unit_price AS revenue
      FROM dedup o JOIN dim_product p ON p.product_id = o.product_id)
GROUP BY CUBE (category, m, city)"""

#: Distinct customers of a period, from a sketch of 2^14 registers: its standard error is 0.8%.
SKETCH_BITS = 14
PERIODS = {"customers_7d": 7, "customers_30d": 30, "customers_365d": 365}


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """One row per order date: its number of orders and a mergeable sketch of its customers."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def customers_of_period(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """About how many customers ordered from ``first_day`` to ``last_day``, from stored sketches alone."""
    days = sketches.where(F.col("order_date").between(first_day, last_day))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"))


def active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers active in the week, 30 days and year up to each order date, from stored daily sketches.

    The table of sketches has a row a day, so one window over it is bounded by the calendar.
    """
    path = new_work_dir(spark, "customer-sketches")
    sketches = parquet_io.replace_table(daily_customer_sketches(deduplicated_orders(spark, base_dir)), path)
    by_day = Window.orderBy(F.unix_date("order_date"))
    return sketches.select("order_date", "orders", *[
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(by_day.rangeBetween(1 - days, 0))).cast("double").alias(name)
        for name, days in PERIODS.items()])
