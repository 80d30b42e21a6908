"""Tables kept current day by day: where each order is stored, revenue per category, and the known history.

A daily load changes few orders, some of them years old. :func:`load_day` derives
what changes first and stores that. The sales table is then upserted by recorded
locations, and the signed changes are added to the stored category totals.

The jobs below apply months of days. They derive the changes of all days in one
pass, which is what the daily loads would leave, and take only the last day through
:func:`load_day` itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators import history, quality, replay, star
from starmart.plans.common import TAGGED_SQL, tagged_feed
from starmart.session import materialize, new_work_dir
from starmart.sources import parquet_io, tables

DAY = replay.DAY
PARTITIONS = ["year", "month"]
#: What is stored of an order, besides its id.
SALE = ["customer_id", "customer_city", "product_id", "category", "quantity", "order_date", "revenue", "ingested_at", *PARTITIONS]


def with_product(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean deliveries with their product's category and price."""
    return clean.join(products.select("product_id", "category", "unit_price"), "product_id")


def sale_columns() -> list[Column]:
    """The columns of ``SALE``, from those of :func:`with_product`."""
    derived = {"revenue": F.col("quantity") * F.col("unit_price"), "year": F.year("order_date"), "month": F.month("order_date")}
    return [derived.get(c, F.col(c)).alias(c) for c in SALE]


def priced_sales(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean deliveries with their product's category and their revenue, by year and month of the order."""
    return with_product(clean, products).select("order_id", *sale_columns())


def partition_changes(changes: DataFrame) -> DataFrame:
    """Orders added to, replaced in, moved into and moved out of each month, per day."""
    now, was = ([F.col(f"{side}.{c}").alias(c) for c in PARTITIONS] for side in ("after", "before"))
    moved = F.col("before").isNotNull() & ~F.struct(*now).eqNullSafe(F.struct(*was))
    arrives = F.when(F.col("before").isNull(), "added").when(moved, "moved_in").otherwise("replaced")
    events = F.array(F.struct(*now, arrives.alias("event")), F.when(moved, F.struct(*was, F.lit("moved_out").alias("event"))))
    return (
        changes.select(DAY, F.explode(events).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy(DAY, "e.year", "e.month")
        .agg(*[F.count_if(F.col("e.event") == kind).alias(kind) for kind in ("added", "replaced", "moved_in", "moved_out")])
    )


def category_changes(changes: DataFrame) -> DataFrame:
    """Signed changes of each category per day: orders, orders with a revenue, and revenue."""

    def part(side: str, sign: int) -> list:
        revenue = F.col(f"{side}.revenue")
        return [F.col(f"{side}.category").alias("category"), F.lit(sign).alias("orders"),
                F.when(revenue.isNotNull(), sign).otherwise(0).alias("priced"),
                (F.coalesce(revenue, F.lit(0)) * sign).cast("decimal(38,2)").alias("revenue")]

    both = F.array(F.struct(*part("after", 1)), F.when(F.col("before").isNotNull(), F.struct(*part("before", -1))))
    return (
        changes.select(DAY, F.explode(both).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy(DAY, "e.category")
        .agg(*[F.sum(f"e.{c}").cast(t).alias(c) for c, t in (("orders", "bigint"), ("priced", "bigint"), ("revenue", "decimal(38,2)"))])
    )


def running_totals(signed: DataFrame) -> DataFrame:
    """Totals of each category after every day that changes it, from its signed changes.

    A category has one row a day at most, so its window is bounded by the calendar.
    """
    so_far = Window.partitionBy("category").orderBy(DAY)
    summed = signed.select(DAY, "category", *[F.sum(c).over(so_far).alias(c) for c in ("orders", "priced", "revenue")])
    total = F.when(F.col("priced") > 0, F.col("revenue").cast("decimal(38,2)"))
    totals = summed.select(DAY, "category", "orders", "priced", total.alias("total_revenue"))
    old_orders = F.coalesce(F.lag("orders").over(so_far), F.lit(0))
    old_total = F.lag("total_revenue").over(so_far)
    change = (F.coalesce("total_revenue", F.lit(0)) - F.coalesce(old_total, F.lit(0))).cast("decimal(38,2)")
    differs = (F.col("orders") != old_orders) | ~F.col("total_revenue").eqNullSafe(old_total)
    return totals.withColumns({"revenue_change": change, "_differs": differs}).where("_differs").drop("_differs")


def load_day(spark: SparkSession, deliveries: DataFrame, products: DataFrame, root: str, day: str) -> DataFrame:
    """Apply one arrival day's clean deliveries to the sales table at ``root`` and return what changed.

    The day's changes are stored before anything else. Repeating the day, also after a
    run that stopped part way, applies the stored changes again and ends in the same
    state. Days are loaded in order.
    """
    fact, places, changes = f"{root}/sales", f"{root}/locations", f"{root}/changes/{DAY}={day}"
    if not parquet_io.table_exists(spark, changes):
        today = materialize(star.latest_per_key(
            priced_sales(deliveries, products), ["order_id"], [F.col("ingested_at").desc()]))
        after = today.select("order_id", F.struct(*SALE).alias("after"))
        if parquet_io.table_exists(spark, fact):
            stored = parquet_io.stored_rows(spark, today, fact, places, "order_id", PARTITIONS)
            before = stored.select("order_id", F.struct(*SALE).alias("before"))
        else:
            before = after.limit(0).withColumnRenamed("after", "before")
        after.join(before, "order_id", "left").write.parquet(changes)
    changed = spark.read.parquet(changes).withColumn(DAY, F.lit(day).cast("date"))
    parquet_io.upsert_located(spark, changed.select("order_id", "after.*"), fact, places, "order_id", PARTITIONS)
    _add_totals(spark, changed, f"{root}/category_totals", day)
    return changed


def _write_totals(totals: DataFrame, path: str) -> None:
    """Replace the months of ``totals``, a row per category and day that changed it."""
    by_month = totals.withColumn("month", F.trunc(DAY, "month"))
    by_month.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month").parquet(path)


def _add_totals(spark: SparkSession, changed: DataFrame, path: str, day: str) -> None:
    """Add a day's signed changes to the latest totals and store the new ones."""
    signed, today = category_changes(changed), F.lit(day).cast("date")
    if not parquet_io.table_exists(spark, path):
        return _write_totals(running_totals(signed), path)
    earlier = spark.read.parquet(path).where(F.col(DAY) < today).drop("month")
    latest = star.latest_per_key(earlier, ["category"], [F.col(DAY).desc()]).select(
        DAY, "category", "orders", "priced", F.coalesce("total_revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    new = running_totals(signed.unionByName(latest)).where(F.col(DAY) == today)
    month = earlier.where(F.trunc(DAY, "month") == F.trunc(today, "month"))
    _write_totals(materialize(month.unionByName(new)), path)


def _load_all_days(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Bring ``root`` to the state after every arrival day and return the changes of all days.

    The changes are stored as a table, of which each later step reads only the columns it
    needs. They say themselves what is stored before the last day, so no order's rows are
    brought together again to find it.
    """
    products = materialize(star.latest_products(tables.product_catalog(spark, base_dir)))
    clean = quality.clean_rows(tagged_feed(spark, base_dir))
    derived = replay.order_changes(with_product(clean, products), sale_columns())
    derived.write.parquet(f"{root}/all_changes")
    changes = spark.read.schema(derived.schema).parquet(f"{root}/all_changes")  # a feed without clean rows leaves no file
    last = changes.agg(F.max(DAY)).first()[0]
    if last is None:
        return changes
    early = changes.where(F.col(DAY) < F.lit(last))
    latest = early.where(F.col("until").isNull() | (F.col("until") == F.lit(last))).select("order_id", "after.*")
    parquet_io.write_partitioned(latest, f"{root}/sales", PARTITIONS, sort_by=["order_id"])
    if parquet_io.table_exists(spark, f"{root}/sales"):
        parquet_io.write_locations(spark, f"{root}/sales", f"{root}/locations", "order_id", PARTITIONS)
        _write_totals(running_totals(category_changes(early)), f"{root}/category_totals")
    load_day(spark, clean.where(utc_date("ingested_at") == F.lit(last)), products, root, str(last))
    return changes


def order_location_upkeep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which month partitions each arrival day changes, and by how many orders.

    Leaves the sales table, partitioned by year and month, and the partition of every order.
    """
    return partition_changes(_load_all_days(spark, base_dir, new_work_dir(spark, "sales")))


def category_revenue_upkeep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue of each category after every arrival day that changes them, read back from the stored totals."""
    root = new_work_dir(spark, "sales")
    changes = _load_all_days(spark, base_dir, root)
    if not parquet_io.table_exists(spark, f"{root}/category_totals"):
        return running_totals(category_changes(changes)).drop("priced")
    return spark.read.parquet(f"{root}/category_totals").select(DAY, "category", "orders", "total_revenue", "revenue_change")


def withdraw_batches(spark: SparkSession, clean: DataFrame, flagged: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Take the flagged arrival days back out of the sales table at ``root`` and return every order changed.

    ``clean`` holds all clean deliveries. An order stored from a flagged day gets its
    latest delivery of another day, or goes if there is none. A second run finds
    nothing to change. Arrival days are bounded by the calendar.
    """
    days = F.broadcast(flagged.select(DAY).distinct())
    stored = spark.read.parquet(f"{root}/sales").withColumn(DAY, utc_date("ingested_at")).join(days, DAY)
    stored = stored.select("order_id", DAY, F.struct(*SALE).alias("old"))
    kept = clean.withColumn(DAY, utc_date("ingested_at")).join(days, DAY, "left_anti").join(
        stored.select("order_id"), "order_id", "left_semi")
    latest = star.latest_per_key(priced_sales(kept, products), ["order_id"], [F.col("ingested_at").desc()])
    changed = materialize(stored.join(latest.select("order_id", F.struct(*SALE).alias("new")), "order_id", "left"))
    restored, removed = (changed.where(c) for c in (F.col("new").isNotNull(), F.col("new").isNull()))
    parquet_io.upsert_located(spark, restored.select("order_id", "new.*"), f"{root}/sales", f"{root}/locations", "order_id",
                              PARTITIONS, gone=removed)
    return changed.select(
        "order_id", DAY, F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"),
        F.col("old.order_date").alias("old_order_date"), F.col("new.order_date").alias("new_order_date"),
        F.col("old.revenue").alias("old_revenue"), F.col("new.revenue").alias("new_revenue"),
    )


def flagged_batch_withdrawal(spark: SparkSession, base_dir: str, threshold: float = 0.05) -> DataFrame:
    """Withdraw the arrival days whose rejected share is above ``threshold`` from the stored sales table."""
    root, tagged = new_work_dir(spark, "sales"), tagged_feed(spark, base_dir)
    products = materialize(star.latest_products(tables.product_catalog(spark, base_dir)))
    clean = quality.clean_rows(tagged).where(F.col("order_id").isNotNull())
    orders = star.latest_per_key(priced_sales(clean, products), ["order_id"], [F.col("ingested_at").desc()])
    parquet_io.write_partitioned(orders, f"{root}/sales", PARTITIONS, sort_by=["order_id"])
    parquet_io.write_locations(spark, f"{root}/sales", f"{root}/locations", "order_id", PARTITIONS)
    flagged = materialize(quality.quality_gate(quality.rejection_rate(tagged), threshold)).where("alert")
    return withdraw_batches(spark, clean, flagged, products, root)


def known_history(clean: DataFrame) -> DataFrame:
    """The customer city history over two time axes: each version with the arrival days on which it was known.

    An order's delivery counts from its arrival day until a later one replaces it.
    Of the deliveries that count over the same days for a customer and order date, only
    that of the highest order id can matter, so the others are dropped before any
    customer's rows meet. What is left is bounded by the calendar.
    """
    changes = replay.order_changes(clean, ["customer_id", "customer_city", "order_date"])
    spans = changes.select("order_id", "after.*", F.col(DAY).alias("since"), "until")
    top = spans.groupBy("customer_id", "order_date", "since", "until").agg(
        F.max("order_id").alias("order_id"), F.max_by("customer_city", "order_id").alias("city"))
    ordered = top.repartition("customer_id").sortWithinPartitions("customer_id", "since")
    types = "customer_id string, city string, effective_date date, expiry_date date, known_from date, known_to date"
    return ordered.mapInPandas(_known_versions, types)


def _known_versions(batches):
    """Replay each customer's spans, sorted by customer and first day, one customer at a time."""
    customer, spans = None, []
    for batch in batches:
        out = []
        for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
            if row.customer_id != customer:
                out += [(customer, *v) for v in _replay_spans(spans)]
                customer, spans = row.customer_id, []
            spans.append((row.since, row.until, row.order_date, int(row.order_id), row.city))
        yield pd.DataFrame(out, columns=_KNOWN)
    yield pd.DataFrame([(customer, *v) for v in _replay_spans(spans)], columns=_KNOWN)


_KNOWN = ["customer_id", "city", "effective_date", "expiry_date", "known_from", "known_to"]


def _replay_spans(spans: list[tuple]) -> list[tuple]:
    """(city, effective, expiry, known from, known to) of every version known over time."""
    begins, ends = {}, {}
    for span in spans:
        begins.setdefault(span[0], []).append(span)
        ends.setdefault(span[1], []).append(span)
    observed: dict = {}  # order date -> {order id: city} of the deliveries that count
    known, out = {}, []
    for day in sorted(begins.keys() | ends.keys() - {None}):
        for _, _, date, order, _ in ends.get(day, []):
            del observed[date][order]
        for _, _, date, order, city in begins.get(day, []):
            observed.setdefault(date, {})[order] = city
        starts = []
        for date in sorted(d for d, orders in observed.items() if orders):
            city = observed[date][max(observed[date])]
            if not starts or starts[-1][0] != city:
                starts.append((city, date))
        now = {(city, date, following) for (city, date), following in zip(starts, [*(d for _, d in starts[1:]), None])}
        out += [(*version, since, day) for version, since in known.items() if version not in now]
        known = {version: known.get(version, day) for version in now}
    return out + [(*version, since, None) for version, since in known.items()]


def customer_history_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the customer city history with the days on which it was known, stored and read back."""
    known = known_history(quality.clean_rows(tagged_feed(spark, base_dir)))
    return parquet_io.replace_table(known, new_work_dir(spark, "known-history"))


def history_known_on(known: DataFrame, day: str) -> DataFrame:
    """The customer city history as it was known on ``day``."""
    return known.where(history.valid_on(F.col("known_from"), F.col("known_to"), F.lit(day).cast("date"))).drop("known_from", "known_to")


# Reference SQL (DuckDB) for the jobs above.
_STATES_SQL = "WITH " + TAGGED_SQL + """,
daily AS (SELECT * FROM (
            SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date,
                   row_number() OVER (PARTITION BY order_id, CAST(timezone('UTC', ingested_at) AS DATE) ORDER BY ingested_at DESC) AS rn
            FROM tagged WHERE reject_reason IS NULL) WHERE rn = 1),
products AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS pn FROM product_catalog)
             WHERE pn = 1 AND product_id IS NOT NULL),
sold AS (SELECT d.*, p.category, d.quantity * p.unit_price AS revenue, date_trunc('month', order_date) AS m
         FROM daily d JOIN products p USING (product_id)),
states AS (SELECT *, lag(order_id) OVER w AS known, lag(m) OVER w AS old_m, lag(category) OVER w AS old_category,
                  lag(revenue) OVER w AS old_revenue
           FROM sold WINDOW w AS (PARTITION BY order_id ORDER BY arrival_date))"""

ORDER_LOCATION_UPKEEP_SQL = _STATES_SQL + """
SELECT arrival_date, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       count(*) FILTER (WHERE event = 'added') AS added, count(*) FILTER (WHERE event = 'replaced') AS replaced,
       count(*) FILTER (WHERE event = 'moved_in') AS moved_in, count(*) FILTER (WHERE event = 'moved_out') AS moved_out
FROM (SELECT arrival_date, m, CASE WHEN known IS NULL THEN 'added' WHEN m = old_m THEN 'replaced' ELSE 'moved_in' END AS event FROM states
      UNION ALL SELECT arrival_date, old_m, 'moved_out' FROM states WHERE m <> old_m)
GROUP BY arrival_date, m"""

CATEGORY_REVENUE_UPKEEP_SQL = _STATES_SQL + """,
signed AS (SELECT arrival_date, category, 1 AS n, revenue FROM states
           UNION ALL SELECT arrival_date, old_category, -1, -old_revenue FROM states WHERE known IS NOT NULL),
per_day AS (SELECT arrival_date, category, sum(n) AS n, sum(CASE WHEN revenue IS NULL THEN 0 ELSE n END) AS priced,
                   coalesce(sum(revenue), 0) AS revenue FROM signed GROUP BY 1, 2),
totals AS (SELECT arrival_date, category, CAST(sum(n) OVER w AS BIGINT) AS orders,
                  CASE WHEN sum(priced) OVER w > 0 THEN CAST(sum(revenue) OVER w AS DECIMAL(38,2)) END AS total_revenue
           FROM per_day WINDOW w AS (PARTITION BY category ORDER BY arrival_date)),
compared AS (SELECT *, coalesce(lag(orders) OVER w, 0) AS old_orders, lag(total_revenue) OVER w AS old_total
             FROM totals WINDOW w AS (PARTITION BY category ORDER BY arrival_date))
SELECT arrival_date, category, orders, total_revenue,
       CAST(coalesce(total_revenue, 0) - coalesce(old_total, 0) AS DECIMAL(38,2)) AS revenue_change
FROM compared WHERE orders <> old_orders OR total_revenue IS DISTINCT FROM old_total"""

FLAGGED_BATCH_WITHDRAWAL_SQL = _STATES_SQL + """,
flagged AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date FROM tagged GROUP BY 1
            HAVING count(reject_reason) / count(*) > 0.05),
stored AS (SELECT * FROM sold QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_date DESC) = 1),
repaired AS (SELECT * FROM sold WHERE arrival_date NOT IN (SELECT arrival_date FROM flagged)
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_date DESC) = 1)
SELECT s.order_id, s.arrival_date, CASE WHEN r.order_id IS NULL THEN 'removed' ELSE 'restored' END AS change,
       s.order_date AS old_order_date, r.order_date AS new_order_date, s.revenue AS old_revenue, r.revenue AS new_revenue
FROM stored s LEFT JOIN repaired r USING (order_id) WHERE s.arrival_date IN (SELECT arrival_date FROM flagged)"""
