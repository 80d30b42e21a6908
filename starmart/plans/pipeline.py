"""The incremental warehouse load and the full rebuild, as restartable jobs.

Layout of a warehouse folder::

    <root>/dim_product, dim_customer, dim_date   dimensions; members keep their keys
    <root>/customer_history                      customer cities as type 2 versions
    <root>/late_observations                     city observations older than a current version
    <root>/rejection_rate, reject_reasons        quality metrics, one batch a run
    <root>/fact                                  sales fact, partitioned by year, month
    <root>/quarantine                            rejected deliveries with their reason
    <root>/control_log                           one appended row per run

Steps run in a fixed order and each is safe to repeat: dimensions only gain
new members (stored keys never change), the fact upsert replaces rows by
order id, the quarantine only appends rows it does not hold, and the run's
mark is appended last, after everything else is stored. A run that stops
part way therefore converges to the state of one clean run when restarted.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import history, incremental, quality, star
from starmart.operators.keys import dense_keys, max_key, new_members
from starmart.plans.common import latest_clean
from starmart.session import materialize
from starmart.sources import control_log, parquet_io

log = logging.getLogger("starmart.pipeline")

PARTITIONS = ["year", "month"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "unit_price"]
STEPS = ("quarantine", "dimensions", "fact", "mark", "compact")


@dataclass
class RunReport:
    run_id: str
    previous_mark: int | None
    new_mark: int | None = None
    delta_rows: int = 0
    clean_rows: int = 0
    rejected_rows: int = 0
    stopped_early: bool = False
    done: list[str] = field(default_factory=list)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if parquet_io.table_exists(spark, path) else None


def _extend_dimension(spark, path, candidates, natural, key_col, order=None, extra=None, bounded=False):
    """Append new members of a dimension; returns the stored dimension read back.

    ``bounded`` marks a dimension whose size is bounded by a fixed domain
    (the calendar), which is keyed with a single ordered window."""
    stored = _read(spark, path)
    start = 0
    if stored is None:
        stored = spark.createDataFrame([], candidates.select(F.lit(0).cast("bigint").alias(key_col), *natural).schema)
    else:
        start = max_key(stored, key_col)
    fresh = dense_keys(new_members(candidates, stored, natural), order or list(natural), key_col,
                       start=start, bounded=bounded)
    if extra is not None:
        fresh = extra(fresh)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def store_dimensions(spark: SparkSession, root: str, orders: DataFrame, catalog: DataFrame):
    """Append new products, (customer, city) pairs and dates; return the three dimensions.

    Products keep their stored keys and are stored with the catalog's latest name,
    category and price, so a change counts from this run on, in reports too.
    """
    latest = star.latest_products(catalog)
    products = _extend_dimension(
        spark, f"{root}/dim_product", latest.select("product_id"), ["product_id"], "product_key",
        extra=lambda fresh: fresh.join(latest, "product_id").select(
            "product_key", "product_id", "product_name", "category", "unit_price"),
    )
    stored = products.select("product_key", "product_id", *[F.col(c).alias(f"_{c}") for c in PRODUCT_ATTRIBUTES])
    known = F.col("_listed").isNotNull()
    compared = stored.join(latest.withColumn("_listed", F.lit(True)), "product_id", "left")
    same = F.struct(*PRODUCT_ATTRIBUTES).eqNullSafe(F.struct(*[F.col(f"_{c}").alias(c) for c in PRODUCT_ATTRIBUTES]))
    if not compared.where(known & ~same).isEmpty():
        refreshed = compared.select("product_key", "product_id", *[
            F.when(known, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in PRODUCT_ATTRIBUTES])
        products = parquet_io.replace_from(refreshed, f"{root}/dim_product")
    customers = _extend_dimension(
        spark, f"{root}/dim_customer", orders.select("customer_id", F.col("customer_city").alias("city")),
        ["customer_id", "city"], "customer_key",
    )
    return products, customers, store_dates(spark, root, orders)


def store_dates(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    """Append new order dates, keyed after the stored ones, and return all."""
    return _extend_dimension(
        spark, f"{root}/dim_date", orders.select(F.col("order_date").alias("date")), ["date"], "date_key",
        extra=lambda fresh: fresh.select("date_key", "date", F.year("date").alias("year"),
                                         F.month("date").alias("month"), F.dayofmonth("date").alias("day")),
        bounded=True,
    )


def measure_batch(spark: SparkSession, tagged: DataFrame, root: str, run_id: str, threshold: float, abort: bool) -> None:
    """Store the batch's rejected share and reasons, and alert (or stop the run) above the threshold."""
    batch = F.lit(run_id)
    # One row, and one a reason: small enough to be read back from the files just written.
    quality.rejection_rate(tagged, "run_id", batch).coalesce(1).write.parquet(f"{root}/rejection_rate/run={run_id}")
    quality.reason_breakdown(tagged, "run_id", batch).coalesce(1).write.parquet(f"{root}/reject_reasons/run={run_id}")
    rate = spark.read.parquet(f"{root}/rejection_rate/run={run_id}")
    quality.raise_alerts(quality.quality_gate(rate, threshold, "run_id"), abort, "run_id")


def version_customers(spark: SparkSession, root: str, orders: DataFrame, run_id: str, source: str) -> DataFrame:
    """Extend the stored customer history by a batch of orders and return it.

    The control log records the batch's largest order id, so a repeated run finds
    its own orders already applied.
    """
    path, log_path, kind = f"{root}/customer_history", f"{root}/control_log", f"{source}/customer_history"
    stored = parquet_io.published(spark, path)
    applied = control_log.read_mark(control_log.read_log(spark, log_path), kind)
    top = orders.agg(F.max("order_id")).first()[0]
    if stored is not None and (top is None or (applied is not None and applied >= top)):
        return stored
    started = dt.datetime.now(dt.timezone.utc)
    observed = orders.groupBy("customer_id", F.col("order_date").alias("date")).agg(
        F.max_by("customer_city", "order_id").alias("city"))
    if stored is None:
        extended = history.history_from_observations(observed)
    else:
        extended, late = history.extend_history(stored, materialize(observed))
        parquet_io.append_new_rows(spark, late, f"{root}/late_observations", partition_col=None)
    versions = parquet_io.publish(extended, path)
    control_log.append_run(spark, log_path, run_id, top, "completed", started, kind)
    return versions


def run_incremental(
    spark: SparkSession,
    feed: DataFrame,
    catalog: DataFrame,
    root: str,
    seed_log: DataFrame | None = None,
    stop_after: str | None = None,
    compact: bool = False,
    source: str = "order_feed",
    threshold: float = 0.05,
    abort: bool = False,
) -> RunReport:
    """One incremental run over ``feed`` into the warehouse at ``root``.

    The batch's rejected share and reasons are stored. A share above ``threshold``
    raises an alert, and with ``abort`` ``QualityGateError``, which leaves the
    dimensions, the fact and the mark as they were.

    The mark is the largest completed mark of the warehouse's own control
    log and ``seed_log`` (runs logged elsewhere before). ``stop_after`` ends
    the run after the named step, as an interrupted run would.
    """
    started = dt.datetime.now(dt.timezone.utc)
    log_path = f"{root}/control_log"
    logs = control_log.read_log(spark, log_path)
    if seed_log is not None:
        logs = logs.unionByName(seed_log.select(*logs.columns))
    mark = control_log.read_mark(logs, source)
    report = RunReport(run_id=f"run-{started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}", previous_mark=mark)

    delta = incremental.delta_above(feed, mark)
    tagged = quality.tag_reject_reason(delta, catalog).persist()
    try:
        counts = quality.batch_counts(tagged).first()
        report.delta_rows, report.clean_rows, report.rejected_rows = (
            counts["delta_rows"], counts["clean_rows"], counts["rejected_rows"])
        # Rows without an order id lie above no mark, so they are kept even when nothing else is new.
        rejected_nulls = quality.rejected_rows(quality.tag_reject_reason(feed.where(F.col("order_id").isNull()), catalog))
        parquet_io.append_new_rows(spark, quality.rejected_rows(tagged).unionByName(rejected_nulls), f"{root}/quarantine")
        report.done.append("quarantine")
        if counts["is_empty"]:
            report.stopped_early = True
            report.new_mark = mark
            return report
        measure_batch(spark, tagged, root, report.run_id, threshold, abort)
        if stop_after == "quarantine":
            return report

        orders = materialize(latest_clean(tagged))
        products, customers, dates = store_dimensions(spark, root, orders, catalog)
        version_customers(spark, root, orders, report.run_id, source)
        report.done.append("dimensions")
        if stop_after == "dimensions":
            return report

        hot = star.hot_keys(tagged)
        fact = star.fact_sales(orders, products, customers, dates, hot["customer_id"], hot_products=hot["product_id"])
        dated = star.fact_with_date_parts(fact, dates)
        parquet_io.upsert_partitions(spark, dated, f"{root}/fact", "order_id", PARTITIONS)
        report.done.append("fact")
        if stop_after == "fact":
            return report

        report.new_mark = incremental.next_mark(tagged, mark).first()["new_mark"]
        control_log.append_run(spark, log_path, report.run_id, report.new_mark, "completed", started, source)
        report.done.append("mark")
        if stop_after == "mark":
            return report

        if compact:
            parquet_io.compact(spark, f"{root}/fact", PARTITIONS, sort_by=["order_id"])
            report.done.append("compact")
        return report
    finally:
        tagged.unpersist()


def stored_fact(spark: SparkSession, root: str, with_parts: bool = False) -> DataFrame:
    cols = ["order_id", "product_key", "customer_key", "date_key", "quantity", "revenue"]
    fact = _read(spark, f"{root}/fact")
    if fact is None:
        schema = "order_id bigint, product_key bigint, customer_key bigint, date_key bigint, quantity int, " \
                 "revenue decimal(23,2), year int, month int"
        fact = spark.createDataFrame([], schema)
    return fact.select(*cols, *(PARTITIONS if with_parts else []))


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by category over the stored fact and product dimension."""
    return star.revenue_by_category(stored_fact(spark, root), spark.read.parquet(f"{root}/dim_product"))
