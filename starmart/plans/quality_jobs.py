"""Validation, quarantine and data-quality reports over the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import incremental, quality
from starmart.plans.common import TAGGED_SQL, tagged_feed
from starmart.session import new_work_dir
from starmart.sources import control_log, parquet_io, tables

WITH_TAGGED = "WITH " + TAGGED_SQL + "\n"
ORDER_COLS_SQL = "order_id, customer_id, customer_city, product_id, quantity, order_date, ingested_at, source_file"


def tag_reject_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered row with the first rule it fails (NULL when clean)."""
    return tagged_feed(spark, base_dir)


TAG_REJECT_REASON_SQL = WITH_TAGGED + "SELECT * FROM tagged"


def rule_order_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.failing_rule(tables.order_feed(spark, base_dir), None, "missing_order_id")


RULE_ORDER_ID_SQL = f"SELECT {ORDER_COLS_SQL} FROM order_feed WHERE order_id IS NULL"


def rule_required(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.failing_rule(tables.order_feed(spark, base_dir), None, "missing_customer_id")


RULE_REQUIRED_SQL = (
    f"SELECT {ORDER_COLS_SQL} FROM order_feed WHERE customer_id IS NULL OR trim(customer_id, ' ') = ''"
)


def rule_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.failing_rule(tables.order_feed(spark, base_dir), None, "invalid_quantity")


RULE_RANGE_SQL = f"SELECT {ORDER_COLS_SQL} FROM order_feed WHERE quantity IS NULL OR quantity <= 0"


def rule_referential(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.failing_rule(
        tables.order_feed(spark, base_dir), tables.product_catalog(spark, base_dir), "unknown_product"
    )


RULE_REFERENTIAL_SQL = f"""SELECT {ORDER_COLS_SQL} FROM order_feed o
WHERE o.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)"""


def rule_order_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.failing_rule(tables.order_feed(spark, base_dir), None, "invalid_order_date")


RULE_ORDER_DATE_SQL = f"SELECT {ORDER_COLS_SQL} FROM order_feed WHERE order_date IS NULL"


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.clean_rows(tagged_feed(spark, base_dir))


CLEAN_ROWS_SQL = WITH_TAGGED + f"SELECT {ORDER_COLS_SQL} FROM tagged WHERE reject_reason IS NULL"


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rejected_rows(tagged_feed(spark, base_dir))


REJECTED_ROWS_SQL = WITH_TAGGED + "SELECT * FROM tagged WHERE reject_reason IS NOT NULL"


UTC_ARRIVAL_DATE_SQL = "CAST(timezone('UTC', ingested_at) AS DATE)"


def rejection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC arrival date: total, clean and rejected rows and the rejected share."""
    return quality.rejection_rate(tagged_feed(spark, base_dir))


REJECTION_RATE_SQL = WITH_TAGGED + f"""SELECT {UTC_ARRIVAL_DATE_SQL} AS arrival_date, count(*) AS total_rows,
       count(*) FILTER (WHERE reject_reason IS NULL) AS clean_rows,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS DOUBLE) / count(*) AS rejected_share
FROM tagged GROUP BY 1"""


def reject_reason_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reason_breakdown(tagged_feed(spark, base_dir))


REJECT_REASON_BREAKDOWN_SQL = WITH_TAGGED + f"""SELECT {UTC_ARRIVAL_DATE_SQL} AS arrival_date, reject_reason, count(*) AS row_count
FROM tagged WHERE reject_reason IS NOT NULL GROUP BY 1, 2"""


def quality_gate(spark: SparkSession, base_dir: str, threshold: float = 0.05, abort: bool = False) -> DataFrame:
    """Flag arrival batches whose rejected share is strictly above ``threshold``.

    Flagged batches are reported through the log; loading continues unless
    ``abort`` is set, in which case the job raises once the gate has run.
    """
    gate = quality.quality_gate(quality.rejection_rate(tagged_feed(spark, base_dir)), threshold)
    return quality.raise_alerts(gate, abort)


QUALITY_GATE_SQL = WITH_TAGGED + f"""SELECT arrival_date, rejected_share, rejected_share > 0.05 AS alert FROM (
  SELECT {UTC_ARRIVAL_DATE_SQL} AS arrival_date,
         CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS DOUBLE) / count(*) AS rejected_share
  FROM tagged GROUP BY 1)"""


def rejection_rate_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rejection_rate_by_file(tagged_feed(spark, base_dir))


REJECTION_RATE_BY_FILE_SQL = WITH_TAGGED + """SELECT source_file, count(*) AS total_rows,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS DOUBLE) / count(*) AS rejected_share
FROM tagged GROUP BY 1"""


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_profile(tables.order_feed(spark, base_dir))


def _profile_sql() -> str:
    parts = []
    for c in tables.ORDER_COLUMNS:
        text = c not in ("order_id", "quantity", "order_date", "ingested_at")
        blank = f"count(*) FILTER (WHERE regexp_matches({c}, '^[ \\t\\r\\n]*$'))" if text else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"CAST({blank} AS BIGINT) AS blank_count, count(DISTINCT {c}) AS distinct_count FROM order_feed"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(tables.order_feed(spark, base_dir))


DUPLICATE_DELIVERIES_SQL = """SELECT order_id, count(*) AS deliveries,
       count(DISTINCT (customer_id, customer_city, product_id, quantity, order_date)) AS distinct_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""


def natural_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids listed more than once in the catalog, with their distinct versions."""
    catalog = tables.product_catalog(spark, base_dir)
    return (
        catalog.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct(*catalog.columns)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


NATURAL_KEY_CHECK_SQL = """SELECT product_id, count(*) AS row_count,
       count(DISTINCT (product_id, product_name, category, unit_price, updated_at)) AS distinct_rows
FROM product_catalog GROUP BY product_id HAVING count(*) > 1"""


def quarantine_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the rejected rows in a fresh quarantine table, twice as a re-run would,
    and read the table back: each distinct rejected delivery appears once."""
    path = new_work_dir(spark, "quarantine")
    rejected = quality.rejected_rows(tagged_feed(spark, base_dir))
    parquet_io.append_new_rows(spark, rejected, path)
    parquet_io.append_new_rows(spark, rejected, path)
    return parquet_io.read_quarantine(spark, path)


QUARANTINE_TABLE_SQL = WITH_TAGGED + "SELECT DISTINCT * FROM tagged WHERE reject_reason IS NOT NULL"


def quarantine_reprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.resolved_rejections(tagged_feed(spark, base_dir))


QUARANTINE_REPROCESS_SQL = WITH_TAGGED + """, first_reject AS (
  SELECT order_id, ingested_at AS first_rejected_at, reject_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn
    FROM tagged WHERE reject_reason IS NOT NULL AND order_id IS NOT NULL) WHERE rn = 1)
SELECT f.order_id, f.first_rejected_at, f.reject_reason, min(t.ingested_at) AS resolved_at
FROM first_reject f JOIN tagged t
  ON t.order_id = f.order_id AND t.reject_reason IS NULL AND t.ingested_at > f.first_rejected_at
GROUP BY 1, 2, 3"""


def quarantine_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reject reason, how long quarantined orders wait for a clean delivery, and how many still do."""
    return quality.wait_percentiles(quality.quarantine_waits(tagged_feed(spark, base_dir)))


QUARANTINE_AGING_SQL = WITH_TAGGED + """, first_reject AS (
  SELECT order_id, min(ingested_at) AS at, arg_min(reject_reason, ingested_at) AS reject_reason
  FROM tagged WHERE reject_reason IS NOT NULL AND order_id IS NOT NULL GROUP BY 1),
waits AS (
  SELECT f.reject_reason, f.order_id, epoch_us(min(t.ingested_at)) - epoch_us(any_value(f.at)) AS wait
  FROM first_reject f LEFT JOIN tagged t ON t.order_id = f.order_id AND t.reject_reason IS NULL AND t.ingested_at > f.at
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY reject_reason ORDER BY wait NULLS LAST) AS rn,
                  count(wait) OVER (PARTITION BY reject_reason) AS n FROM waits)
SELECT reject_reason, count(wait) AS resolved_orders, count(*) - count(wait) AS open_orders,
       min(wait) FILTER (WHERE rn * 100 >= n * 50) / 3.6e9::DOUBLE AS p50_hours,
       min(wait) FILTER (WHERE rn * 100 >= n * 90) / 3.6e9::DOUBLE AS p90_hours,
       min(wait) FILTER (WHERE rn * 100 >= n * 99) / 3.6e9::DOUBLE AS p99_hours
FROM ranked GROUP BY 1"""


MARK_SQL = """(SELECT max(mark) FROM load_marks WHERE source = 'order_feed' AND status = 'completed')"""


def incremental_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows strictly above the last completed mark: the delta of the next run."""
    mark = control_log.read_mark(tables.load_marks(spark, base_dir))
    return incremental.delta_above(tables.order_feed(spark, base_dir), mark)


INCREMENTAL_FILTER_SQL = f"""SELECT {ORDER_COLS_SQL} FROM order_feed
WHERE order_id IS NOT NULL AND (order_id > {MARK_SQL} OR {MARK_SQL} IS NULL)"""


def _tagged_delta(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int | None]:
    mark = control_log.read_mark(tables.load_marks(spark, base_dir))
    delta = incremental.delta_above(tables.order_feed(spark, base_dir), mark)
    return quality.tag_reject_reason(delta, tables.product_catalog(spark, base_dir)), mark


def high_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next mark: the largest clean delta order id, never below the previous mark."""
    tagged, mark = _tagged_delta(spark, base_dir)
    return incremental.next_mark(tagged, mark)


HIGH_WATERMARK_SQL = WITH_TAGGED + f""", delta AS (
  SELECT * FROM tagged WHERE order_id IS NOT NULL AND (order_id > {MARK_SQL} OR {MARK_SQL} IS NULL))
SELECT {MARK_SQL} AS previous_mark,
       count(*) FILTER (WHERE reject_reason IS NULL) AS clean_rows,
       CASE WHEN {MARK_SQL} IS NULL THEN max(order_id) FILTER (WHERE reject_reason IS NULL)
            ELSE greatest({MARK_SQL}, coalesce(max(order_id) FILTER (WHERE reject_reason IS NULL), {MARK_SQL})) END AS new_mark
FROM delta"""


def batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the next delta: new, clean, rejected and distinct orders to store."""
    tagged, _ = _tagged_delta(spark, base_dir)
    return quality.batch_counts(tagged)


BATCH_COUNTS_SQL = WITH_TAGGED + f""", delta AS (
  SELECT * FROM tagged WHERE order_id IS NOT NULL AND (order_id > {MARK_SQL} OR {MARK_SQL} IS NULL))
SELECT count(*) AS delta_rows, count(*) FILTER (WHERE reject_reason IS NULL) AS clean_rows,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows,
       count(DISTINCT order_id) FILTER (WHERE reject_reason IS NULL) AS fact_rows,
       count(*) = 0 AS is_empty
FROM delta"""


def watermark_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load state per source from the control log, ignoring failed and repeated rows."""
    return control_log.load_state(tables.load_marks(spark, base_dir))


WATERMARK_STATE_SQL = """SELECT source, max(mark) FILTER (WHERE status = 'completed') AS mark,
       count(DISTINCT run_id) FILTER (WHERE status = 'completed') AS completed_runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'failed') AS failed_runs,
       max(finished_at) FILTER (WHERE status = 'completed') AS last_completed_at
FROM load_marks GROUP BY source"""


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return incremental.late_deliveries(tables.order_feed(spark, base_dir), tables.load_marks(spark, base_dir))


LATE_ARRIVALS_SQL = """WITH runs AS (
  SELECT DISTINCT run_id, mark, finished_at FROM load_marks
  WHERE source = 'order_feed' AND status = 'completed' AND mark IS NOT NULL AND finished_at IS NOT NULL)
SELECT order_id, ingested_at, order_date, passed_by FROM (
  SELECT o.order_id, o.ingested_at, o.order_date, r.run_id AS passed_by,
         row_number() OVER (PARTITION BY o.order_id, o.ingested_at ORDER BY r.finished_at, r.run_id) AS rn
  FROM order_feed o JOIN runs r ON r.finished_at < o.ingested_at AND r.mark >= o.order_id)
WHERE rn = 1"""


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per landing file and reason, with the distinct orders involved:
    what an upstream owner needs to fix a bad file."""
    rejected = quality.rejected_rows(tagged_feed(spark, base_dir))
    return rejected.groupBy("source_file", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


QUARANTINE_SUMMARY_SQL = WITH_TAGGED + """SELECT source_file, reject_reason, count(*) AS rejected_rows,
       count(DISTINCT order_id) AS orders, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM tagged WHERE reject_reason IS NOT NULL GROUP BY 1, 2"""


def late_fact_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean corrections that incremental loads skip: clean deliveries arriving after
    a completed run had passed their order id, whose values differ from every
    earlier clean delivery of the order (exact re-deliveries are left out).

    These are the edits a mark-based load never applies; the list tells an
    operator which stored facts are stale and which run passed them by.
    """
    version = ["customer_id", "customer_city", "product_id", "quantity", "order_date"]
    clean = quality.clean_rows(tagged_feed(spark, base_dir)).where(F.col("order_id").isNotNull())
    late = incremental.late_deliveries(clean, tables.load_marks(spark, base_dir)).select(
        "order_id", "ingested_at", "passed_by")
    skipped = clean.join(late, ["order_id", "ingested_at"]).select(
        "order_id", "ingested_at", "passed_by", *version).distinct()
    earlier = clean.select(*[F.col(c).alias(f"_e_{c}") for c in ["order_id", "ingested_at", *version]])
    cond = (skipped["order_id"] == earlier["_e_order_id"]) & (earlier["_e_ingested_at"] < skipped["ingested_at"])
    for c in version:
        cond = cond & skipped[c].eqNullSafe(earlier[f"_e_{c}"])
    return skipped.join(earlier, cond, "left_anti")


LATE_FACT_CORRECTIONS_SQL = WITH_TAGGED + """, clean AS (SELECT * FROM tagged WHERE reject_reason IS NULL AND order_id IS NOT NULL),
runs AS (SELECT DISTINCT run_id, mark, finished_at FROM load_marks
         WHERE source = 'order_feed' AND status = 'completed' AND mark IS NOT NULL AND finished_at IS NOT NULL),
late AS (SELECT order_id, ingested_at, passed_by FROM (
           SELECT c.order_id, c.ingested_at, r.run_id AS passed_by,
                  row_number() OVER (PARTITION BY c.order_id, c.ingested_at ORDER BY r.finished_at, r.run_id) AS rn
           FROM clean c JOIN runs r ON r.finished_at < c.ingested_at AND r.mark >= c.order_id)
         WHERE rn = 1)
SELECT DISTINCT c.order_id, c.ingested_at, l.passed_by, c.customer_id, c.customer_city, c.product_id, c.quantity,
       c.order_date
FROM clean c JOIN late l ON l.order_id = c.order_id AND l.ingested_at = c.ingested_at
WHERE NOT EXISTS (SELECT 1 FROM clean e WHERE e.order_id = c.order_id AND e.ingested_at < c.ingested_at
                  AND e.customer_id IS NOT DISTINCT FROM c.customer_id
                  AND e.customer_city IS NOT DISTINCT FROM c.customer_city
                  AND e.product_id IS NOT DISTINCT FROM c.product_id
                  AND e.quantity IS NOT DISTINCT FROM c.quantity
                  AND e.order_date IS NOT DISTINCT FROM c.order_date)"""


def delivery_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each landing source delivered without a pause of over 30 minutes, and how long it was silent before."""
    feed = tables.order_feed(spark, base_dir)
    source = F.substring_index("source_file", "/", 2)
    return quality.bursts(feed.select(source.alias("source"), "source_file", "ingested_at"), minutes=30)


DELIVERY_BURSTS_SQL = """WITH gaps AS (
  SELECT regexp_extract(source_file, '^[^/]*(/[^/]*)?') AS source, source_file, ingested_at,
         lag(ingested_at) OVER (PARTITION BY regexp_extract(source_file, '^[^/]*(/[^/]*)?') ORDER BY ingested_at) AS before
  FROM order_feed),
numbered AS (SELECT *, sum(CASE WHEN before IS NULL OR ingested_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                       OVER (PARTITION BY source ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS burst FROM gaps),
bursts AS (SELECT source, burst, min(ingested_at) AS started_at, max(ingested_at) AS ended_at, count(*) AS deliveries,
                  count(DISTINCT source_file) AS files FROM numbered GROUP BY 1, 2)
SELECT source, started_at, ended_at, deliveries, files,
       (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY source ORDER BY burst))) / 3.6e9 AS silent_hours
FROM bursts"""
