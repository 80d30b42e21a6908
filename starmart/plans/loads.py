"""Storage and loading jobs: Parquet round trips, partitioned facts, upserts,
incremental runs, restarts, replays of the daily schedule and compaction.

Every job writes into a fresh folder under the session's checkpoint root
and returns what it stored, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators import history, quality, replay, star
from starmart.operators.keys import extend_keys
from starmart.plans import pipeline
from starmart.plans.common import (
    DEDUP_SQL,
    DIMENSIONS_SQL,
    STAR_SQL,
    TAGGED_SQL,
    deduplicated_orders,
    tagged_feed,
    warehouse,
)
from starmart.session import materialize, new_work_dir
from starmart.sources import control_log, parquet_io, tables
from starmart.sources.clustering import share_of_files_read

log = logging.getLogger("starmart.loads")

PARTITIONS = ["year", "month"]
SPLIT_DAY = "2025-01-01"
BATCH_END = "2025-02-01"


def parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole order feed to a Parquet folder, replacing it, and read it back."""
    return parquet_io.replace_table(tables.order_feed(spark, base_dir), new_work_dir(spark, "order-feed"))


def _dated_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    w = warehouse(spark, base_dir)
    return star.fact_with_date_parts(w.fact, w.dim_date)


def write_partitioned_fact(spark: SparkSession, base_dir: str, files_per_partition: int = 1) -> str:
    path = new_work_dir(spark, "fact")
    parquet_io.write_partitioned(_dated_fact(spark, base_dir), path, PARTITIONS, files_per_partition)
    return path


def partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated sales fact written by year and month, read back with its partition columns."""
    return spark.read.parquet(write_partitioned_fact(spark, base_dir))


def partition_pruned_scan(spark: SparkSession, base_dir: str, year: int = 2026, month: int = 1) -> DataFrame:
    """Facts of one month, counted from that month's partition only."""
    path = write_partitioned_fact(spark, base_dir)
    return parquet_io.pruned_count(spark, path, {"year": year, "month": month})


def partition_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions of the written fact with their row and file counts."""
    path = write_partitioned_fact(spark, base_dir)
    return parquet_io.partition_inventory(spark, path, PARTITIONS)


def compact_partitions(spark: SparkSession, base_dir: str, small_files: int = 8) -> DataFrame:
    """Write the fact with several small files per partition, then compact the
    partitions the inventory shows with more than one file."""
    path = write_partitioned_fact(spark, base_dir, files_per_partition=small_files)
    chosen = parquet_io.compact(spark, path, PARTITIONS)
    log.info("compacted %d partition(s)", len(chosen))
    return spark.read.parquet(path)


def customer_date_layout(
    spark: SparkSession, base_dir: str, small_files: int = 8, target_bytes: int = parquet_io.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the fact so that looking up one customer or one day reads few files.

    Returns for each month its files and the share of them that a filter on one
    customer, or on one date, has to read.
    """
    path = write_partitioned_fact(spark, base_dir, files_per_partition=small_files)
    columns = ["customer_key", "date_key"]
    parquet_io.compact(spark, path, PARTITIONS, target_bytes, cluster_by=columns)
    return share_of_files_read(spark.read.parquet(path), PARTITIONS, columns)


def full_rebuild_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the whole partitioned fact from all orders, ignoring load marks."""
    path = new_work_dir(spark, "rebuild")
    fact = parquet_io.write_partitioned(_dated_fact(spark, base_dir), path, PARTITIONS)
    parts = parquet_io.partition_inventory(spark, path, PARTITIONS).count()
    january = parquet_io.pruned_count(spark, path, {"year": 2026, "month": 1}).first()["row_count"]
    log.info("rebuilt %d partition(s); January 2026 holds %d fact(s)", parts, january)
    return fact


def upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert January 2025's clean orders into the orders stored before 2025."""
    path = new_work_dir(spark, "orders")
    stored = deduplicated_orders(spark, base_dir, arrived_before=SPLIT_DAY)
    batch = deduplicated_orders(spark, base_dir, arrived_from=SPLIT_DAY, arrived_before=BATCH_END)
    return upsert_into(spark, path, stored, batch)


def upsert_into(spark: SparkSession, path: str, stored_rows: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Create the stored table when missing, upsert the batch and write the result back.

    An unpartitioned table is rewritten as a whole; large tables should be
    partitioned and upserted with :func:`parquet_io.upsert_partitions`,
    which rewrites only the partitions a batch touches.
    """
    from starmart.operators import incremental

    if stored_rows is not None and not parquet_io.table_exists(spark, path):
        stored_rows.write.parquet(path)
    stored = spark.read.parquet(path) if parquet_io.table_exists(spark, path) else None
    return parquet_io.replace_from(incremental.upsert(stored, batch, "order_id"), path)


def fact_partition_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert January 2025's orders into a year/month partitioned order table."""
    path = new_work_dir(spark, "orders-by-month")

    def dated(df):
        return df.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})

    parquet_io.write_partitioned(dated(deduplicated_orders(spark, base_dir, arrived_before=SPLIT_DAY)), path,
                                 PARTITIONS)
    batch = dated(deduplicated_orders(spark, base_dir, arrived_from=SPLIT_DAY, arrived_before=BATCH_END))
    parquet_io.upsert_partitions(spark, batch, path, "order_id", PARTITIONS)
    return spark.read.parquet(path).select(*batch.columns)


def dim_key_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extend the customer dimension stored before 2025 with every later pair."""
    path = new_work_dir(spark, "dim-customer")
    star.dim_customer(deduplicated_orders(spark, base_dir, arrived_before=SPLIT_DAY)).write.parquet(path)
    stored = spark.read.parquet(path)
    candidates = deduplicated_orders(spark, base_dir).select("customer_id", F.col("customer_city").alias("city"))
    return extend_keys(stored, candidates, ["customer_id", "city"], "customer_key")


def _run(spark: SparkSession, base_dir: str, root: str, **kw) -> pipeline.RunReport:
    report = pipeline.run_incremental(
        spark, tables.order_feed(spark, base_dir), tables.product_catalog(spark, base_dir), root,
        seed_log=tables.load_marks(spark, base_dir), **kw,
    )
    log.info("run %s: mark %s -> %s, %d delta rows, steps %s", report.run_id, report.previous_mark,
             report.new_mark, report.delta_rows, report.done)
    return report


def incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One incremental run above the last completed mark into an empty warehouse."""
    root = new_work_dir(spark, "warehouse")
    report = _run(spark, base_dir, root)
    if not report.stopped_early:
        for row in pipeline.category_report(spark, root).collect():
            log.info("revenue %s: %s", row["category"], row["total_revenue"])
    return pipeline.stored_fact(spark, root)


def restart_after_failed_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run interrupted after its fact upsert, then restarted, then run again:
    the warehouse ends as after one uninterrupted run."""
    root = new_work_dir(spark, "warehouse")
    _run(spark, base_dir, root, stop_after="fact")
    _run(spark, base_dir, root)
    _run(spark, base_dir, root)
    return pipeline.stored_fact(spark, root)


def daily_load_with_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled daily job up to the latest arrival day, compacting afterwards."""
    feed = tables.order_feed(spark, base_dir)
    run_day = feed.agg(F.max(utc_date("ingested_at"))).first()[0]
    arrived = feed.where(utc_date("ingested_at") <= F.lit(run_day))
    root = new_work_dir(spark, "warehouse")
    report = pipeline.run_incremental(spark, arrived, tables.product_catalog(spark, base_dir), root,
                                      seed_log=tables.load_marks(spark, base_dir), compact=True)
    log.info("daily run for %s: steps %s", run_day, report.done)
    return pipeline.stored_fact(spark, root, with_parts=True)


NATURAL_FACT = ["order_id", "customer_id", "customer_city", "product_id", "quantity", "order_date", "revenue"]


def _with_revenue(orders: DataFrame, products: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Orders in natural-key form with their revenue (NULL without a price), by year and month, and the ``carry`` columns."""
    return orders.join(products.select("product_id", "unit_price"), "product_id", "left").withColumns({
        "revenue": F.col("quantity") * F.col("unit_price"),
        "year": F.year("order_date"), "month": F.month("order_date"),
    }).select(*NATURAL_FACT, *PARTITIONS, *carry)


def replay_into(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Store what daily incremental loads over the whole feed leave at ``root``: the dimensions
    (keys given on first appearance), the fact by year and month, then one completed run a day."""
    tagged = tagged_feed(spark, base_dir)
    marks = materialize(replay.daily_marks(tagged))
    delta = replay.daily_deltas(tagged, marks).where(F.col("reject_reason").isNull())
    # What each day's run upserts: the latest clean delivery of an order in that day's delta.
    upserted = materialize(star.latest_per_key(delta, ["order_id", replay.DAY], [F.col("ingested_at").desc()]))
    products = parquet_io.replace_table(star.dim_product(tables.product_catalog(spark, base_dir)), f"{root}/dim_product")
    replay.first_appearance_keys(
        upserted.select("customer_id", F.col("customer_city").alias("city"), replay.DAY), ["customer_id", "city"],
        "customer_key",
    ).write.parquet(f"{root}/dim_customer")
    final = star.latest_per_key(upserted, ["order_id"], [F.col(replay.DAY).desc()])
    fact = parquet_io.write_partitioned(_with_revenue(final, products), f"{root}/fact", PARTITIONS, sort_by=["order_id"])
    runs = marks.select(
        F.concat(F.lit("replay-"), F.col(replay.DAY).cast("string")).alias("run_id"),
        F.lit("order_feed").alias("source"),
        F.col("mark_after").alias("mark"),
        F.lit("completed").alias("status"),
        F.col(replay.DAY).cast("timestamp").alias("started_at"),
        F.col(replay.DAY).cast("timestamp").alias("finished_at"),
    )
    control_log.append_runs(runs, f"{root}/control_log")
    return fact


def replay_arrival_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact that the incremental load, applied once per arrival day over the whole feed, has stored."""
    return replay_into(spark, base_dir, new_work_dir(spark, "replay")).select(*NATURAL_FACT)


def backfill_skipped(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Bring the fact at ``root`` to the latest clean deliveries and return what had to change.

    Only the months of changed orders are rewritten, no order is removed, and
    the load mark stays. A second run finds nothing to change.
    """
    compared = ["customer_id", "customer_city", "product_id", "quantity", "order_date"]
    true = deduplicated_orders(spark, base_dir)
    stored = spark.read.parquet(f"{root}/fact").select(
        F.col("order_id").alias("_id"), F.struct(*compared).alias("_stored"), F.col("revenue").alias("old_revenue"))
    differing = true.join(stored, true["order_id"] == stored["_id"], "left").where(
        ~F.struct(*compared).eqNullSafe(F.col("_stored")))
    # Only the few orders that differ are priced.
    changed = materialize(_with_revenue(
        differing, spark.read.parquet(f"{root}/dim_product"), carry=("_id", "_stored", "old_revenue")))
    parquet_io.upsert_partitions(spark, changed.select(*NATURAL_FACT, *PARTITIONS), f"{root}/fact", "order_id", PARTITIONS)
    return changed.select(
        "order_id", F.when(F.col("_id").isNull(), "added").otherwise("corrected").alias("change"),
        F.col("_stored.order_date").alias("old_order_date"), F.col("order_date").alias("new_order_date"),
        "old_revenue", F.col("revenue").alias("new_revenue"),
    )


def skipped_delivery_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the fact of months of daily loads with the clean deliveries that their marks skipped."""
    root = new_work_dir(spark, "replay")
    replay_into(spark, base_dir, root)
    return backfill_skipped(spark, base_dir, root)


def customer_keys_over_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension grown day by day: keys appended in order of first appearance."""
    clean = quality.clean_rows(tagged_feed(spark, base_dir))
    pairs = clean.select("customer_id", F.col("customer_city").alias("city"), utc_date("ingested_at").alias(replay.DAY))
    keyed = replay.first_appearance_keys(pairs, ["customer_id", "city"], "customer_key")
    return keyed.select("customer_key", "customer_id", "city", F.col("first_" + replay.DAY).alias("first_arrival_date"))


def scd2_history_over_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer city history maintained one arrival day at a time.

    Late observations are quarantined. The changes of every day are stored, so
    ``history.state_after`` gives the history as it stood after any of them.
    """
    root = new_work_dir(spark, "history")
    dated, late = replay.stepwise_history(quality.clean_rows(tagged_feed(spark, base_dir)))
    late.write.parquet(f"{root}/late_observations")
    dated = parquet_io.replace_table(dated, f"{root}/customer_history")
    versions = dated.drop("created_on", "closed_on")
    changes = history.applied_changes(dated, F.col("created_on"), F.col("closed_on"))
    parquet_io.write_changes(changes.drop("created_on", "closed_on"), f"{root}/changes")
    return versions


# Reference SQL (DuckDB) for the loading jobs.
_MARK_SQL = "(SELECT max(mark) FROM load_marks WHERE source = 'order_feed' AND status = 'completed')"
_FACT_COLS = "order_id, product_key, customer_key, date_key, quantity, revenue"

INCREMENTAL_LOAD_SQL = (
    "WITH delta_feed AS (SELECT * FROM order_feed WHERE order_id > " + _MARK_SQL + "), "
    + ",\n".join([TAGGED_SQL.replace("FROM order_feed o", "FROM delta_feed o"), DEDUP_SQL, DIMENSIONS_SQL])
    + f"\nSELECT {_FACT_COLS} FROM fact"
)
DAILY_LOAD_WITH_COMPACTION_SQL = INCREMENTAL_LOAD_SQL.replace(
    f"SELECT {_FACT_COLS} FROM fact", f"SELECT {_FACT_COLS}, year, month FROM fact_dated")
FULL_REBUILD_PARTITIONED_SQL = STAR_SQL + f"SELECT {_FACT_COLS}, year, month FROM fact_dated"
PARTITION_PRUNED_SCAN_SQL = STAR_SQL + """SELECT 2026 AS year, 1 AS month, count(*) AS row_count
FROM fact_dated WHERE year = 2026 AND month = 1"""
PARQUET_ROUNDTRIP_SQL = """SELECT order_id, customer_id, customer_city, product_id, quantity, order_date, ingested_at,
       source_file FROM order_feed"""

_ARRIVED_DEDUP = DEDUP_SQL.replace("FROM tagged WHERE", "FROM tagged WHERE ingested_at < TIMESTAMPTZ '{end}' AND")
UPSERT_SQL = "WITH " + TAGGED_SQL + ",\n" + _ARRIVED_DEDUP.format(end=BATCH_END + " 00:00:00+00") + "\nSELECT * FROM dedup"
FACT_PARTITION_UPSERT_SQL = UPSERT_SQL.replace(
    "SELECT * FROM dedup",
    "SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month FROM dedup")

DIM_KEY_EXTENSION_SQL = "WITH " + TAGGED_SQL + ",\n" + DEDUP_SQL + ",\n" + _ARRIVED_DEDUP.replace(
    "dedup AS", "early AS").format(end=SPLIT_DAY + " 00:00:00+00") + """,
stored AS (SELECT row_number() OVER (ORDER BY customer_id, city NULLS FIRST) AS customer_key, customer_id, city
           FROM (SELECT DISTINCT customer_id, customer_city AS city FROM early)),
fresh AS (SELECT DISTINCT customer_id, customer_city AS city FROM dedup d
          WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.customer_id = d.customer_id
                            AND s.city IS NOT DISTINCT FROM d.customer_city))
SELECT * FROM stored
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM stored)
       + row_number() OVER (ORDER BY customer_id, city NULLS FIRST), customer_id, city FROM fresh"""

_UTC_DAY = "CAST(timezone('UTC', ingested_at) AS DATE)"

CUSTOMER_KEYS_OVER_BATCHES_SQL = "WITH " + TAGGED_SQL + f"""
SELECT row_number() OVER (ORDER BY first_arrival_date, customer_id, city NULLS FIRST) AS customer_key,
       customer_id, city, first_arrival_date
FROM (SELECT customer_id, customer_city AS city, min({_UTC_DAY}) AS first_arrival_date
      FROM tagged WHERE reject_reason IS NULL GROUP BY 1, 2)"""

REPLAY_ARRIVAL_BATCHES_SQL = "WITH " + TAGGED_SQL + f""",
days AS (SELECT {_UTC_DAY} AS day, max(order_id) FILTER (WHERE reject_reason IS NULL) AS top
         FROM tagged WHERE order_id IS NOT NULL GROUP BY 1),
marks AS (SELECT day, max(top) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
          FROM days),
loaded AS (SELECT t.* FROM tagged t JOIN marks m ON m.day = {_UTC_DAY.replace("ingested_at", "t.ingested_at")}
           WHERE t.order_id IS NOT NULL AND t.reject_reason IS NULL
             AND (m.mark_before IS NULL OR t.order_id > m.mark_before)),
final AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                         FROM loaded) WHERE rn = 1),
prices AS (SELECT product_id, unit_price FROM (
             SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM product_catalog)
           WHERE rn = 1)
SELECT f.order_id, f.customer_id, f.customer_city, f.product_id, f.quantity, f.order_date,
       f.quantity * p.unit_price AS revenue
FROM final f LEFT JOIN prices p ON p.product_id = f.product_id"""

SKIPPED_DELIVERY_BACKFILL_SQL = "WITH stored AS (" + REPLAY_ARRIVAL_BATCHES_SQL + "),\n" + STAR_SQL.removeprefix("WITH ") + """
SELECT o.order_id, CASE WHEN s.order_id IS NULL THEN 'added' ELSE 'corrected' END AS change,
       s.order_date AS old_order_date, o.order_date AS new_order_date, s.revenue AS old_revenue,
       o.quantity * p.unit_price AS new_revenue
FROM dedup o LEFT JOIN stored s ON s.order_id = o.order_id LEFT JOIN dim_product p ON p.product_id = o.product_id
WHERE s.order_id IS NULL OR (o.customer_id, o.customer_city, o.product_id, o.quantity, o.order_date)
      IS DISTINCT FROM (s.customer_id, s.customer_city, s.product_id, s.quantity, s.order_date)"""
