"""Validation, quality metrics, quarantine and load marks against reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans import quality_jobs as q
from tests.oracle import assert_same

CASES = [
    (q.tag_reject_reason, q.TAG_REJECT_REASON_SQL),
    (q.rule_order_id, q.RULE_ORDER_ID_SQL),
    (q.rule_required, q.RULE_REQUIRED_SQL),
    (q.rule_range, q.RULE_RANGE_SQL),
    (q.rule_referential, q.RULE_REFERENTIAL_SQL),
    (q.rule_order_date, q.RULE_ORDER_DATE_SQL),
    (q.clean_rows, q.CLEAN_ROWS_SQL),
    (q.rejected_rows, q.REJECTED_ROWS_SQL),
    (q.rejection_rate, q.REJECTION_RATE_SQL),
    (q.reject_reason_breakdown, q.REJECT_REASON_BREAKDOWN_SQL),
    (q.quality_gate, q.QUALITY_GATE_SQL),
    (q.rejection_rate_by_file, q.REJECTION_RATE_BY_FILE_SQL),
    (q.column_null_profile, q.COLUMN_NULL_PROFILE_SQL),
    (q.duplicate_deliveries, q.DUPLICATE_DELIVERIES_SQL),
    (q.natural_key_check, q.NATURAL_KEY_CHECK_SQL),
    (q.quarantine_table, q.QUARANTINE_TABLE_SQL),
    (q.quarantine_reprocess, q.QUARANTINE_REPROCESS_SQL),
    (q.quarantine_aging, q.QUARANTINE_AGING_SQL),
    (q.incremental_filter, q.INCREMENTAL_FILTER_SQL),
    (q.high_watermark, q.HIGH_WATERMARK_SQL),
    (q.batch_counts, q.BATCH_COUNTS_SQL),
    (q.watermark_state, q.WATERMARK_STATE_SQL),
    (q.late_arrivals, q.LATE_ARRIVALS_SQL),
    (q.quarantine_summary, q.QUARANTINE_SUMMARY_SQL),
    (q.late_fact_corrections, q.LATE_FACT_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), base, sql)


ORDER_SCHEMA = (
    "order_id bigint, customer_id string, customer_city string, product_id string, quantity int, "
    "order_date date, ingested_at timestamp, source_file string"
)


def _orders(spark, rows):
    at = dt.datetime(2024, 1, 1, 12, 0)
    full = [(*r, at, "f.csv") for r in rows]
    return spark.createDataFrame(full, ORDER_SCHEMA)


def _catalog(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "product_id string")


def test_first_failing_rule_wins_and_values_are_kept(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (1, "C1", "Austin", "P1", 2, d),
        (None, "", "Austin", "P9", 0, None),
        (3, "   ", "Austin", "P1", 2, d),
        (4, "\t", "Austin", "P1", 2, d),
        (5, " C1 ", "Austin", "P1", 0, d),
        (6, "C1", "Austin", None, 1, d),
        (7, "C1", "Austin", "p1", 1, d),
        (8, "C1", "Austin", "P1 ", 1, d),
        (9, "C1", "Austin", "P1", 1, None),
        (10, "C1", "Austin", "P1", 2000, d),
        (11, None, None, None, None, None),
    ]
    tagged = quality.tag_reject_reason(_orders(spark, rows), _catalog(spark, ["P1", "P1", None]))
    got = {r.order_id: (r.reject_reason, r.customer_id) for r in tagged.collect()}
    assert got[1] == (None, "C1")
    assert got[None] == ("missing_order_id", "")
    assert got[3][0] == "missing_customer_id"
    assert got[4] == (None, "\t")
    assert got[5] == ("invalid_quantity", " C1 ")
    assert got[6][0] == got[7][0] == got[8][0] == "unknown_product"
    assert got[9][0] == "invalid_order_date"
    assert got[10][0] is None
    assert got[11][0] == "missing_customer_id"


def test_clean_and_rejected_partition_the_input(spark, odd):
    tagged = q.tag_reject_reason(spark, odd)
    total = tagged.count()
    assert q.clean_rows(spark, odd).count() + q.rejected_rows(spark, odd).count() == total
    assert total == spark.read.parquet(f"{odd}/order_feed.parquet").count()


def test_empty_catalog_rejects_every_product(spark):
    rows = [(1, "C1", "A", "P1", 1, dt.date(2024, 1, 1))]
    tagged = quality.tag_reject_reason(_orders(spark, rows), spark.createDataFrame([], "product_id string"))
    assert [r.reject_reason for r in tagged.collect()] == ["unknown_product"]


def test_gate_alerts_only_strictly_above_threshold(spark):
    metrics = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 0.05), (dt.date(2024, 1, 2), 0.0501), (dt.date(2024, 1, 3), None)],
        "arrival_date date, rejected_share double",
    )
    gate = quality.quality_gate(metrics, 0.05)
    alerts = {r.arrival_date.day: r.alert for r in gate.collect()}
    assert alerts == {1: False, 2: True, 3: None}
    with pytest.raises(quality.QualityGateError):
        quality.raise_alerts(gate, abort=True)
    assert quality.raise_alerts(gate, abort=False) is gate


def test_batch_counts_of_an_empty_delta(spark):
    empty = _orders(spark, []).withColumn("reject_reason", F.lit(None).cast("string"))
    row = quality.batch_counts(empty).first()
    assert (row.delta_rows, row.clean_rows, row.rejected_rows, row.fact_rows, row.is_empty) == (0, 0, 0, 0, True)


def test_null_product_can_be_allowed(spark):
    rows = [(1, "C1", "A", None, 1, dt.date(2024, 1, 1)), (2, "C1", "A", "P9", 1, dt.date(2024, 1, 1))]
    tagged = quality.tag_reject_reason(_orders(spark, rows), _catalog(spark, ["P1"]), allow_null_product=True)
    assert {r.order_id: r.reject_reason for r in tagged.collect()} == {1: None, 2: "unknown_product"}


def test_late_corrections_are_late_and_new(spark, odd):
    got = q.late_fact_corrections(spark, odd)
    late = q.late_arrivals(spark, odd).select("order_id", "ingested_at", "passed_by")
    assert got.join(late, ["order_id", "ingested_at", "passed_by"], "left_anti").count() == 0
    version = ["customer_id", "customer_city", "product_id", "quantity", "order_date"]
    clean = q.clean_rows(spark, odd).select("order_id", F.col("ingested_at").alias("_at"), *version)
    cond = [got[c].eqNullSafe(clean[c]) for c in ["order_id", *version]]
    repeats = got.join(clean, [*cond, clean["_at"] < got["ingested_at"]], "left_semi")
    assert got.count() > 0 and repeats.count() == 0
