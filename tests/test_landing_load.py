"""Loads from landed CSV lines, on small invented files."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import history
from starmart.operators.quality import QualityGateError
from starmart.plans import landing_load
from starmart.session import new_work_dir
from starmart.sources import control_log, csv_lines, parquet_io

D = dt.date
LINE = "line_id bigint, file_name string, line_no int, line string"
ORDERS = [
    csv_lines.ORDER_HEADER,
    "1,C1,Bonn,P1,2,2024-01-05",
    "2,C1,Kiel,P2,1,2024-02-01",
    "2,C1,Kiel,P2,3,2024-02-01",
    "3,C1,Bonn,P9,1,2024-02-02",
    "4,C2,,P1,0,2024-02-02",
    "5,C2,Rome,P1,1,2024-01-05,extra",
]


@pytest.fixture()
def landed(spark):
    """A folder with two stored products, a product file that changes one and adds one, and an order file."""
    base = new_work_dir(spark, "landed")

    def lines(name, texts):
        rows = [(i, "f.csv", i, text) for i, text in enumerate(texts, 1)]
        spark.createDataFrame(rows, LINE).write.parquet(f"{base}/{name}.parquet")

    stored = [("P1", "one", "toys", decimal.Decimal("1.00"), dt.datetime(2022, 1, 1)),
              ("P3", "three", "toys", decimal.Decimal("3.00"), dt.datetime(2023, 1, 1))]
    spark.createDataFrame(
        stored, "product_id string, product_name string, category string, unit_price decimal(12,2), updated_at timestamp"
    ).write.parquet(f"{base}/product_catalog.parquet")
    lines("product_csv_lines", [csv_lines.PRODUCT_HEADER, "P1,uno,,5.00", "P2,two,books,7.50", "P2,two,books,free",
                                "P3,three,toys,4.00"])
    lines("order_csv_lines", ORDERS)
    return base


def test_refresh_keeps_keys_and_repeats_without_change(spark, landed):
    root = new_work_dir(spark, "products")
    first = sorted(map(tuple, landing_load.refresh_products(spark, landed, root).collect()))
    assert first == [(1, "P1", "uno", None, decimal.Decimal("5.00")), (2, "P3", "three", "toys", decimal.Decimal("4.00")),
                     (3, "P2", "two", "books", decimal.Decimal("7.50"))]
    assert sorted(map(tuple, landing_load.refresh_products(spark, landed, root).collect())) == first
    assert [r.line for r in spark.read.parquet(f"{root}/product_quarantine").collect()] == ["P2,two,books,free"]


def test_product_changes_before_the_current_version_are_refused(spark, landed):
    rows = {(r.product_id, str(r.unit_price), r.effective_date, r.expiry_date, r.is_current)
            for r in landing_load.scd2_product_merge(spark, landed).collect()}
    load = D(2022, 12, 1)
    assert rows == {
        ("P1", "1.00", D(2022, 1, 1), load, False), ("P1", "5.00", load, None, True),
        ("P2", "7.50", load, None, True), ("P3", "3.00", D(2023, 1, 1), None, True),
    }


def test_delivery_merge_leaves_corrupt_keys_and_old_versions_alone(spark):
    target = spark.createDataFrame(
        [("A", 1, D(2020, 1, 1), D(2021, 1, 1), False), ("A", 2, D(2021, 1, 1), None, True),
         ("B", 1, D(2020, 1, 1), None, True), ("B", 2, D(2020, 1, 1), None, True), ("C", 1, D(2020, 1, 1), None, None)],
        "id string, price int, effective_date date, expiry_date date, is_current boolean")
    incoming = spark.createDataFrame([("A", None), ("B", 9), ("C", 9)], "id string, price int")
    merged, refused = history.merge_delivery(target, incoming, "id", ["price"], "2022-01-01")
    assert refused.count() == 0
    changed = [tuple(r) for r in merged.exceptAll(target).collect()]
    assert sorted(changed, key=repr) == [("A", 2, D(2021, 1, 1), D(2022, 1, 1), False), ("A", None, D(2022, 1, 1), None, True)]
    assert merged.count() == 6


def test_warehouse_run_from_lines(spark, landed):
    root = new_work_dir(spark, "warehouse")
    fact = landing_load.load_landed_orders(spark, landed, root)
    expected = [(1, 1, 1, 1, 2, decimal.Decimal("10.00"), 2024, 1), (2, 3, 2, 2, 3, decimal.Decimal("22.50"), 2024, 2)]
    assert sorted(map(tuple, fact.collect())) == expected
    reasons = {r.line: r.reject_reason for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert reasons == {ORDERS[4]: "unknown_product", ORDERS[5]: "invalid_quantity", ORDERS[6]: "malformed_record"}
    assert spark.read.parquet(f"{root}/rejection_rate").first()["rejected_share"] == 0.5
    assert control_log.read_mark(control_log.read_log(spark, f"{root}/control_log"), landing_load.SOURCE) == 2
    again = landing_load.load_landed_orders(spark, landed, root)
    assert sorted(map(tuple, again.collect())) == expected
    assert spark.read.parquet(f"{root}/quarantine").count() == 3


def test_aborting_gate_leaves_fact_and_mark(spark, landed):
    root = new_work_dir(spark, "warehouse")
    with pytest.raises(QualityGateError):
        landing_load.load_landed_orders(spark, landed, root, abort=True)
    assert not parquet_io.table_exists(spark, f"{root}/fact")
    assert control_log.read_mark(control_log.read_log(spark, f"{root}/control_log"), landing_load.SOURCE) is None


def test_next_delivery_takes_only_new_orders_and_keeps_stored_values(spark, landed):
    root = new_work_dir(spark, "warehouse")
    landing_load.load_landed_orders(spark, landed, root)
    stored = {r.order_id: tuple(r) for r in parquet_io.replace_table(
        spark.read.parquet(f"{root}/fact"), new_work_dir(spark, "copy")).collect()}
    texts = ["1,C1,Bonn,P1,9,2024-01-05", "7,C1,Rome,P1,1,2024-03-01", "8,C1,Oslo,P1,1,2023-12-01", "9,C3,Bonn,P2,1,2024-01-05", "broken"]
    lines = spark.createDataFrame([(100 + i, "g.csv", i, text) for i, text in enumerate(texts)], LINE)
    cheaper = spark.read.parquet(f"{root}/dim_product").withColumn("unit_price", F.lit(decimal.Decimal("1.00")).cast("decimal(12,2)"))
    for _ in range(2):
        fact = {r.order_id: tuple(r) for r in landing_load.load_lines(spark, lines, cheaper, root).collect()}
        assert {k: fact[k] for k in stored} == {k: tuple(r for r in v) for k, v in stored.items()}
        one = decimal.Decimal("1.00")
        assert {k: v for k, v in fact.items() if k not in stored} == {
            7: (7, 1, 3, 4, 1, one, 2024, 3), 8: (8, 1, None, 3, 1, one, 2023, 12), 9: (9, 3, 4, 1, 1, one, 2024, 1)}
    assert [r.city for r in spark.read.parquet(f"{root}/late_observations").collect()] == ["Oslo"]
    assert spark.read.parquet(f"{root}/quarantine").where("line = 'broken'").count() == 1
