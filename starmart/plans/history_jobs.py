"""Customer and product history: snapshot merges, derived histories and
point-in-time reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators import history, star
from starmart.plans.common import STAR_SQL, deduplicated_orders, priced_orders, shared_orders, warehouse
from starmart.session import materialize, new_work_dir
from starmart.sources import parquet_io, tables

log = logging.getLogger("starmart.history")

FIRST_SNAPSHOT = "2023-01-01"
MONEY = "decimal(38,2)"


def snapshot_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monthly snapshot reduced to one row per customer: the latest extracted."""
    return history.latest_snapshot_rows(tables.customer_snapshots(spark, base_dir))


SNAPSHOT_DEDUP_CTE = """snap AS (
  SELECT snapshot_date, customer_id, city, segment, email, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, customer_id
                                 ORDER BY extracted_at DESC, city DESC NULLS LAST,
                                          segment DESC NULLS LAST, email DESC NULLS LAST) AS rn
    FROM customer_snapshots WHERE customer_id IS NOT NULL)
  WHERE rn = 1)"""
SNAPSHOT_DEDUP_SQL = f"WITH {SNAPSHOT_DEDUP_CTE}\nSELECT * FROM snap"


def _snapshot_of(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    snap = snapshot_dedup(spark, base_dir)
    return snap.where(F.col("snapshot_date") == F.lit(day).cast("date"))


def scd2_initialize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first snapshot as a versioned dimension, every row current from the load date."""
    first = _snapshot_of(spark, base_dir, FIRST_SNAPSHOT).select("customer_id", "city", "segment")
    return history.initialize(first, FIRST_SNAPSHOT)


SCD2_INITIALIZE_SQL = f"""WITH {SNAPSHOT_DEDUP_CTE}
SELECT customer_id, city, segment, DATE '{FIRST_SNAPSHOT}' AS effective_date,
       CAST(NULL AS DATE) AS expiry_date, TRUE AS is_current
FROM snap WHERE snapshot_date = DATE '{FIRST_SNAPSHOT}'"""


def scd2_current_and_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.split_parts(tables.customer_versions(spark, base_dir))


SCD2_CURRENT_AND_HISTORY_SQL = """SELECT *, CASE WHEN is_current THEN 'current' WHEN NOT is_current THEN 'history'
                 ELSE 'invalid' END AS part
FROM customer_versions"""


def scd2_change_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, changed, unchanged, absent or conflicting customers against the first snapshot."""
    return history.change_status(
        tables.customer_versions(spark, base_dir), _snapshot_of(spark, base_dir, FIRST_SNAPSHOT)
    )


SCD2_CHANGE_DETECTION_SQL = f"""WITH {SNAPSHOT_DEDUP_CTE},
cur AS (SELECT customer_id, count(*) AS n, min(city) AS old_city FROM customer_versions
        WHERE is_current GROUP BY customer_id),
inc AS (SELECT customer_id, city AS new_city FROM snap WHERE snapshot_date = DATE '{FIRST_SNAPSHOT}')
SELECT coalesce(c.customer_id, i.customer_id) AS customer_id,
       CASE WHEN c.n >= 2 THEN 'conflict' WHEN c.n IS NULL THEN 'new'
            WHEN i.customer_id IS NULL THEN 'absent'
            WHEN c.old_city IS NOT DISTINCT FROM i.new_city THEN 'unchanged' ELSE 'changed' END AS status,
       CASE WHEN c.n = 1 THEN c.old_city END AS old_city, i.new_city
FROM cur c FULL OUTER JOIN inc i ON c.customer_id = i.customer_id"""


def _merge(target: DataFrame, snapshots: DataFrame) -> DataFrame:
    return history.merge_snapshots(
        target, snapshots.select("snapshot_date", "customer_id", "city", "segment")
    ).select(*history.VERSION_COLUMNS)


def scd2_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the first monthly snapshot into the legacy versioned customer dimension."""
    return _merge(tables.customer_versions(spark, base_dir), _snapshot_of(spark, base_dir, FIRST_SNAPSHOT))


SCD2_MERGE_SQL = f"""WITH {SNAPSHOT_DEDUP_CTE},
bad AS (SELECT customer_id FROM customer_versions GROUP BY customer_id
        HAVING count(*) FILTER (WHERE is_current IS NULL) > 0 OR count(*) FILTER (WHERE is_current) >= 2),
inc AS (SELECT * FROM snap WHERE snapshot_date = DATE '{FIRST_SNAPSHOT}'
        AND customer_id NOT IN (SELECT customer_id FROM bad)),
cur AS (SELECT * FROM customer_versions WHERE is_current AND customer_id NOT IN (SELECT customer_id FROM bad)),
starts AS (SELECT i.* FROM inc i LEFT JOIN cur c ON c.customer_id = i.customer_id
           WHERE c.customer_id IS NULL OR c.city IS DISTINCT FROM i.city),
fresh AS (SELECT (SELECT max(customer_key) FROM customer_versions) + row_number() OVER (ORDER BY customer_id) AS customer_key,
                 customer_id, city, segment, DATE '{FIRST_SNAPSHOT}' AS effective_date,
                 CAST(NULL AS DATE) AS expiry_date, TRUE AS is_current FROM starts)
SELECT customer_key, customer_id, city, segment, effective_date,
       CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM starts)
                 AND customer_id NOT IN (SELECT customer_id FROM bad) THEN DATE '{FIRST_SNAPSHOT}' ELSE expiry_date END
         AS expiry_date,
       CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM starts)
                 AND customer_id NOT IN (SELECT customer_id FROM bad) THEN FALSE ELSE is_current END AS is_current
FROM customer_versions
UNION ALL SELECT * FROM fresh"""


def merged_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every monthly snapshot applied in date order to the legacy versioned table."""
    target = tables.customer_versions(spark, base_dir)
    return _merge(target, snapshot_dedup(spark, base_dir))


def shared_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged master history, checkpointed for jobs that read it more than once."""
    return materialize(merged_customer_history(spark, base_dir))


def scd2_snapshot_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every monthly snapshot, in date order, to the legacy versioned dimension.

    Corrupt target customers are reported and passed through unchanged. The
    changes of every date are stored, so ``history.state_after`` gives the
    dimension as it stood after any of them.
    """
    target = tables.customer_versions(spark, base_dir)
    bad = history.corrupt_keys(target).agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("first")).first()
    if bad["n"]:
        log.warning("snapshot merge: %d corrupt target customer(s) passed through, first %s", bad["n"], bad["first"])
    merged = shared_master(spark, base_dir)
    path = new_work_dir(spark, "customer-versions")
    parquet_io.write_changes(history.merge_changes(target, merged), path)
    log.info("snapshot merge: changes of every date stored at %s", path)
    return merged


def customer_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """City changes per customer in the merged master history, moves back included."""
    return history.change_runs(merged_customer_history(spark, base_dir), "customer_id", "city",
                               ["effective_date", "customer_key"])


def scd2_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """City history derived from the orders: one version per change, with fresh keys."""
    return customer_history_from_orders(deduplicated_orders(spark, base_dir))


def customer_history_from_orders(orders: DataFrame) -> DataFrame:
    """One observation per customer and order date (the city of its highest order id),
    then a version wherever the city changes. The first aggregation combines
    map-side, so a customer with many orders is reduced before any shuffle."""
    obs = orders.groupBy("customer_id", F.col("order_date").alias("date")).agg(
        F.max_by("customer_city", "order_id").alias("city")
    )
    return history.history_from_observations(obs, "customer_id", "city", "date")


SCD2_CUSTOMER_HISTORY_CTE = """obs AS (
  SELECT customer_id, order_date AS d, arg_max_null(customer_city, order_id) AS city FROM dedup GROUP BY 1, 2),
marked AS (
  SELECT *, lag(d) OVER w IS NOT NULL AND lag(city) OVER w IS NOT DISTINCT FROM city AS same
  FROM obs WINDOW w AS (PARTITION BY customer_id ORDER BY d)),
hist AS (
  SELECT row_number() OVER (ORDER BY customer_id, d) AS customer_key, customer_id, city, d AS effective_date,
         lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS expiry_date,
         lead(d) OVER (PARTITION BY customer_id ORDER BY d) IS NULL AS is_current
  FROM marked WHERE NOT same)"""
SCD2_CUSTOMER_HISTORY_SQL = STAR_SQL + ", " + SCD2_CUSTOMER_HISTORY_CTE + "\nSELECT * FROM hist"


def point_in_time_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean order with the customer version valid on its order date."""
    orders = shared_orders(spark, base_dir)
    hist = customer_history_from_orders(orders)
    joined = history.as_of_join(
        orders.select("order_id", "order_date", "customer_id"),
        hist, "customer_id", "order_date", ["customer_key", "city"],
    )
    return joined.select("order_id", "order_date", "customer_id", "customer_key", "city")


POINT_IN_TIME_JOIN_SQL = STAR_SQL + ", " + SCD2_CUSTOMER_HISTORY_CTE + """
SELECT o.order_id, o.order_date, o.customer_id, h.customer_key, h.city
FROM dedup o JOIN hist h ON h.customer_id = o.customer_id AND h.effective_date <= o.order_date
 AND (h.expiry_date IS NULL OR o.order_date < h.expiry_date)"""


def fact_sales_versioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact keyed to the customer version valid on each order date."""
    w = warehouse(spark, base_dir, carry=["customer_id", "order_date"])
    hist = customer_history_from_orders(w.orders)
    fact = history.as_of_join(
        w.fact.drop("customer_key"), hist.withColumnRenamed("customer_key", "_version_key"), "customer_id", "order_date",
        ["_version_key"], asked=w.orders)
    return fact.select("order_id", "product_key", F.col("_version_key").alias("customer_key"), "date_key",
                       "quantity", "revenue")


FACT_SALES_VERSIONED_SQL = STAR_SQL + ", " + SCD2_CUSTOMER_HISTORY_CTE + """
SELECT f.order_id, f.product_key, h.customer_key, f.date_key, f.quantity, f.revenue
FROM fact f JOIN dedup o USING (order_id)
JOIN hist h ON h.customer_id = o.customer_id AND h.effective_date <= o.order_date
 AND (h.expiry_date IS NULL OR o.order_date < h.expiry_date)"""


def scd2_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.integrity_violations(tables.customer_versions(spark, base_dir))


SCD2_INTEGRITY_CHECK_SQL = """WITH v AS (SELECT * FROM customer_versions),
simple AS (
  SELECT customer_id, 'multiple_current' AS violation, count(*) FILTER (WHERE is_current) AS row_count FROM v GROUP BY 1
  HAVING count(*) FILTER (WHERE is_current) >= 2
  UNION ALL SELECT customer_id, 'null_current_flag', count(*) FROM v WHERE is_current IS NULL GROUP BY 1
  UNION ALL SELECT customer_id, 'current_with_expiry', count(*) FROM v WHERE is_current AND expiry_date IS NOT NULL GROUP BY 1
  UNION ALL SELECT customer_id, 'expired_without_expiry', count(*) FROM v WHERE NOT is_current AND expiry_date IS NULL GROUP BY 1
  UNION ALL SELECT customer_id, 'inverted_range', count(*) FROM v WHERE expiry_date < effective_date GROUP BY 1),
r AS (SELECT * FROM v WHERE expiry_date IS NULL OR expiry_date > effective_date),
ov AS (SELECT a.customer_id, 'overlapping_ranges' AS violation, count(DISTINCT a.customer_key) AS row_count
       FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.customer_key <> b.customer_key
        AND a.effective_date < coalesce(b.expiry_date, DATE '9999-12-31')
        AND b.effective_date < coalesce(a.expiry_date, DATE '9999-12-31')
       GROUP BY 1)
SELECT * FROM simple UNION ALL SELECT * FROM ov"""


AS_OF_DAY = "2022-06-30"


def dimension_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer attributes as the versioned dimension held them on a given day."""
    valid = history.valid_versions_on(tables.customer_versions(spark, base_dir), AS_OF_DAY)
    return valid.select("customer_key", "customer_id", "city", "segment")


DIMENSION_AS_OF_SQL = f"""SELECT customer_key, customer_id, city, segment FROM customer_versions
WHERE effective_date <= DATE '{AS_OF_DAY}' AND (expiry_date IS NULL OR DATE '{AS_OF_DAY}' < expiry_date)"""


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 price history per product from repeated catalog records."""
    return history.price_history(tables.product_catalog(spark, base_dir))


PRODUCT_PRICE_HISTORY_SQL = """WITH rows AS (SELECT DISTINCT product_id, updated_at, unit_price, product_name, category
                                           FROM product_catalog),
m AS (SELECT *, lag(updated_at) OVER w IS NULL OR lag(unit_price) OVER w IS DISTINCT FROM unit_price AS start
      FROM rows WINDOW w AS (PARTITION BY product_id ORDER BY updated_at))
SELECT product_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
       unit_price, product_name, category,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) IS NULL AS is_current
FROM m WHERE start"""


def _orders_with_master(spark: SparkSession, base_dir: str, master: DataFrame | None = None) -> DataFrame:
    """Clean orders joined to the merged master version valid on each order date;
    unmatched orders keep NULL version columns."""
    facts = deduplicated_orders(spark, base_dir).select("order_id", "customer_id", "order_date", "customer_city")
    if master is None:
        master = shared_master(spark, base_dir)
    return history.as_of_join(facts, master, "customer_id", "order_date", ["customer_key", "city", "segment"], how="left")


def _daily_revenue_with_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per customer and order date, with the merged master version valid on it."""
    daily = priced_orders(spark, base_dir).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    master = shared_master(spark, base_dir)
    return history.carry_versions(daily, master, "customer_id", "order_date", ["customer_key", "city", "segment"])


def city_mismatch_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders whose stated city differs from the master's city on the order date."""
    m = _orders_with_master(spark, base_dir)
    return m.where(F.col("customer_key").isNotNull() & ~F.col("customer_city").eqNullSafe(F.col("city"))).select(
        "order_id", "customer_id", "order_date", F.col("customer_city").alias("order_city"),
        F.col("city").alias("master_city"),
    )


def unmatched_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders that no master version covers on their order date, and why."""
    master = shared_master(spark, base_dir)
    m = _orders_with_master(spark, base_dir, master).where(F.col("customer_key").isNull())
    known = master.select(F.col("customer_id").alias("_known")).distinct()
    j = m.join(known, m["customer_id"] == known["_known"], "left")
    return j.select(
        "order_id", "customer_id", "order_date",
        F.when(F.col("_known").isNull(), "unknown_customer").otherwise("no_version_on_date").alias("reason"),
    )


def revenue_by_city_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per city as the master recorded it on each order's date (NULL: no match)."""
    m = _daily_revenue_with_master(spark, base_dir)
    return m.groupBy("version.city").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))


def revenue_by_segment_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per customer segment valid at each order's date (NULL: no match)."""
    m = _daily_revenue_with_master(spark, base_dir)
    return m.groupBy("version.segment").agg(
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


# The merged master history in SQL: the closed form of applying every
# snapshot date in order (see ``merge_snapshots``).
MASTER_CTE = SNAPSHOT_DEDUP_CTE + """,
bad AS (SELECT customer_id FROM customer_versions GROUP BY customer_id
        HAVING count(*) FILTER (WHERE is_current IS NULL) > 0 OR count(*) FILTER (WHERE is_current) >= 2),
seq AS (
  SELECT customer_id, city, CAST(NULL AS VARCHAR) AS segment, CAST(NULL AS DATE) AS d, 0 AS stage
  FROM customer_versions WHERE is_current AND customer_id NOT IN (SELECT customer_id FROM bad)
  UNION ALL
  SELECT customer_id, city, segment, snapshot_date, 1 FROM snap WHERE customer_id NOT IN (SELECT customer_id FROM bad)),
marked AS (
  SELECT *, lag(stage) OVER w AS prev_stage, lag(city) OVER w AS prev_city
  FROM seq WINDOW w AS (PARTITION BY customer_id ORDER BY stage, d)),
starts AS (SELECT * FROM marked WHERE stage = 1 AND (prev_stage IS NULL OR prev_city IS DISTINCT FROM city)),
fresh AS (
  SELECT (SELECT max(customer_key) FROM customer_versions) + row_number() OVER (ORDER BY d, customer_id) AS customer_key,
         customer_id, city, segment, d AS effective_date,
         lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS expiry_date,
         lead(d) OVER (PARTITION BY customer_id ORDER BY d) IS NULL AS is_current
  FROM starts),
first_new AS (SELECT customer_id, min(effective_date) AS f FROM fresh GROUP BY customer_id),
master AS (
  SELECT v.customer_key, v.customer_id, v.city, v.segment, v.effective_date,
         CASE WHEN v.is_current AND fn.f IS NOT NULL THEN fn.f ELSE v.expiry_date END AS expiry_date,
         CASE WHEN v.is_current AND fn.f IS NOT NULL THEN FALSE ELSE v.is_current END AS is_current
  FROM customer_versions v LEFT JOIN first_new fn ON fn.customer_id = v.customer_id
  UNION ALL SELECT * FROM fresh)"""

SCD2_SNAPSHOT_MERGE_JOB_SQL = f"WITH {MASTER_CTE}\nSELECT * FROM master"

CUSTOMER_MOVES_SQL = f"""WITH {MASTER_CTE},
runs AS (SELECT *, lag(customer_key) OVER w IS NULL OR lag(city) OVER w IS DISTINCT FROM city AS run_start
         FROM master WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, customer_key))
SELECT customer_id, count(*) AS versions,
       count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS distinct_cities,
       count(*) FILTER (WHERE run_start) > count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END)
         AS returned
FROM runs GROUP BY customer_id HAVING count(*) >= 2"""

_MATCHED_SQL = """matched AS (
  SELECT * FROM (
    SELECT o.*, m.customer_key, m.city, m.segment,
           row_number() OVER (PARTITION BY o.order_id ORDER BY m.effective_date DESC, m.customer_key DESC) AS rn
    FROM {facts} o LEFT JOIN master m
      ON m.customer_id = o.customer_id AND m.effective_date <= o.order_date
     AND (m.expiry_date IS NULL OR o.order_date < m.expiry_date) AND (m.expiry_date IS NULL OR m.expiry_date > m.effective_date))
  WHERE rn = 1)"""

CITY_MISMATCH_ORDERS_SQL = STAR_SQL + ", " + MASTER_CTE + ", " + _MATCHED_SQL.format(facts="dedup") + """
SELECT order_id, customer_id, order_date, customer_city AS order_city, city AS master_city FROM matched
WHERE customer_key IS NOT NULL AND customer_city IS DISTINCT FROM city"""

UNMATCHED_FACTS_SQL = STAR_SQL + ", " + MASTER_CTE + ", " + _MATCHED_SQL.format(facts="dedup") + """
SELECT order_id, customer_id, order_date,
       CASE WHEN customer_id IN (SELECT customer_id FROM master) THEN 'no_version_on_date' ELSE 'unknown_customer' END AS reason
FROM matched WHERE customer_key IS NULL"""

REVENUE_BY_CITY_POINT_IN_TIME_SQL = STAR_SQL + ", " + MASTER_CTE + ", " + _MATCHED_SQL.format(facts="fact") + """
SELECT city, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM matched GROUP BY city"""

REVENUE_BY_SEGMENT_POINT_IN_TIME_SQL = STAR_SQL + ", " + MASTER_CTE + ", " + _MATCHED_SQL.format(facts="fact") + """
SELECT segment, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM matched GROUP BY segment"""


def scd2_late_observation_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild customer histories contradicted by late order observations and re-key their orders.

    The master history is the merged snapshot history. Observations come from
    delivered orders that pass the catalog-free rules (order id, customer id,
    quantity and order date present): one per customer and order date, the
    city of the highest order id, then the latest arrival. One is late if it is
    dated before the version that was current on its UTC arrival day. Returns one row
    per order of an affected customer (its latest such delivery) with the
    version key before and after the rebuild.
    """
    from starmart.operators import quality

    feed = tables.order_feed(spark, base_dir)
    rules = [r for r in quality.order_rules() if r.reason != "unknown_product"]
    usable = quality.clean_rows(quality.tag_first_failure(feed, rules))
    orders = materialize(star.latest_per_key(usable, ["order_id"], [F.col("ingested_at").desc()]).select(
        "order_id", "customer_id", "customer_city", "order_date", "ingested_at"))
    seen = F.struct(F.col("customer_city").alias("city"), utc_date("ingested_at").alias("arrived"))
    obs = orders.groupBy("customer_id", F.col("order_date").alias("date")).agg(
        F.max_by(seen, F.struct("order_id", "ingested_at")).alias("seen")
    ).select("customer_id", "date", "seen.*")
    master = materialize(merged_customer_history(spark, base_dir))
    rebuilt, affected = history.rebuild_for_late_observations(master, materialize(obs))
    rebuilt, affected = materialize(rebuilt), materialize(affected)
    facts = materialize(orders.join(affected, "customer_id", "left_semi").select("order_id", "customer_id", "order_date"))
    before = history.as_of_join(facts, master, "customer_id", "order_date", ["customer_key"], how="left").select(
        *facts.columns, F.col("customer_key").alias("old_customer_key"))
    after = history.as_of_join(before, rebuilt, "customer_id", "order_date", ["customer_key", "city"], how="left", asked=facts)
    return after.select(
        "order_id", "customer_id", "order_date", "old_customer_key",
        F.col("customer_key").alias("new_customer_key"), F.col("city").alias("master_city"),
    )


def scd2_city_segment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every monthly snapshot applied in date order with both city and segment tracked:
    a change to either starts a new version, so segment moves are kept as history too."""
    target = tables.customer_versions(spark, base_dir)
    snaps = snapshot_dedup(spark, base_dir).select("snapshot_date", "customer_id", "city", "segment")
    return history.merge_snapshots(target, snaps, tracked=("city", "segment"), carried=()).select(
        *history.VERSION_COLUMNS)


SCD2_CITY_SEGMENT_HISTORY_SQL = (
    "WITH "
    + MASTER_CTE.replace(
        "SELECT customer_id, city, CAST(NULL AS VARCHAR) AS segment, CAST(NULL AS DATE) AS d, 0 AS stage",
        "SELECT customer_id, city, segment, CAST(NULL AS DATE) AS d, 0 AS stage",
    )
    .replace(
        "SELECT *, lag(stage) OVER w AS prev_stage, lag(city) OVER w AS prev_city",
        "SELECT *, lag(stage) OVER w AS prev_stage, lag(city) OVER w AS prev_city, lag(segment) OVER w AS prev_segment",
    )
    .replace(
        "(prev_stage IS NULL OR prev_city IS DISTINCT FROM city)",
        "(prev_stage IS NULL OR prev_city IS DISTINCT FROM city OR prev_segment IS DISTINCT FROM segment)",
    )
    + "\nSELECT * FROM master"
)
