"""Tables kept current day by day, against rebuilds from all deliveries. All rows are made up here."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators import history, quality, replay, star
from starmart.plans import history_jobs, pipeline, upkeep
from starmart.session import new_work_dir
from starmart.sources import parquet_io, tables

FEED = ("order_id bigint, customer_id string, customer_city string, product_id string, quantity int, "
        "order_date date, ingested_at timestamp, source_file string")
CATALOG = "product_id string, product_name string, category string, unit_price decimal(12,2), updated_at timestamp"
START = dt.datetime(2024, 3, 1, 12)
CITIES = ["Bonn", "Rome", None]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def catalog(spark):
    price = [decimal.Decimal("2.50"), None, decimal.Decimal("4.00")]
    return spark.createDataFrame(
        [(f"P{i}", f"p{i}", ["toys", "books", None][i], price[i], START) for i in range(3)], CATALOG).cache()


@pytest.fixture(scope="module")
def feed(spark):
    """Four arrival days with corrections that change product, city and month, and a repeated delivery."""
    draw, rows = random.Random(11), []
    for day in range(4):
        for i in range(30):
            order = draw.randrange(45)
            date = dt.date(2024, 1, 1) + dt.timedelta(days=order % 7 * 9 + (draw.randrange(40) if draw.random() < 0.3 else 0))
            rows.append((order, f"C{order % 5}", draw.choice(CITIES), f"P{draw.randrange(3)}", draw.randrange(4), date,
                         START + dt.timedelta(days=day, minutes=i), "f"))
    return spark.createDataFrame([*rows, rows[-1]], FEED).cache()


def test_days_loaded_one_by_one_equal_one_pass_and_a_rebuild(spark, feed, catalog):
    clean = quality.clean_rows(quality.tag_reject_reason(feed, catalog)).cache()
    products, root = star.latest_products(catalog), new_work_dir(spark, "days")
    loaded = None
    for day in range(4):
        date = (START + dt.timedelta(days=day)).date()
        for _ in range(2 if day == 2 else 1):  # a repeated day changes nothing more
            changed = upkeep.load_day(spark, clean.where(utc_date("ingested_at") == F.lit(date)), products, root, str(date))
        loaded = changed if loaded is None else loaded.unionByName(changed)
    whole = replay.order_changes(upkeep.priced_sales(clean, products), upkeep.SALE)
    assert _rows(upkeep.partition_changes(loaded)) == _rows(upkeep.partition_changes(whole))
    totals = upkeep.running_totals(upkeep.category_changes(whole))
    assert _rows(spark.read.parquet(f"{root}/category_totals").select(*totals.columns)) == _rows(totals)
    sales = spark.read.parquet(f"{root}/sales")
    latest = star.latest_per_key(upkeep.priced_sales(clean, products), ["order_id"], [F.col("ingested_at").desc()])
    assert _rows(sales.select(*latest.columns)) == _rows(latest)
    report = {r.category: r.total_revenue for r in star.category_totals(latest).collect()}
    final = star.latest_per_key(totals, ["category"], [F.col("arrival_date").desc()]).where("orders > 0")
    assert {r.category: r.total_revenue for r in final.collect()} == report

    flagged = spark.createDataFrame([((START + dt.timedelta(days=d)).date(),) for d in (1, 3)], "arrival_date date")
    assert upkeep.withdraw_batches(spark, clean, flagged, products, root).count() > 0
    others = clean.where(~utc_date("ingested_at").isin([r[0] for r in flagged.collect()]))
    rest = star.latest_per_key(upkeep.priced_sales(others, products), ["order_id"], [F.col("ingested_at").desc()])
    assert _rows(spark.read.parquet(f"{root}/sales").select(*rest.columns)) == _rows(rest)
    assert upkeep.withdraw_batches(spark, clean, flagged, products, root).count() == 0


def test_feed_without_clean_deliveries_changes_nothing(spark, feed, catalog, tmp_path):
    feed.withColumn("quantity", F.lit(0)).write.parquet(f"{tmp_path}/order_feed.parquet")
    catalog.write.parquet(f"{tmp_path}/product_catalog.parquet")
    assert upkeep.category_revenue_upkeep(spark, str(tmp_path)).count() == 0
    assert upkeep.order_location_upkeep(spark, str(tmp_path)).count() == 0


def test_history_known_on_each_day_equals_a_rebuild_of_that_day(spark, feed, catalog):
    clean = quality.clean_rows(quality.tag_reject_reason(feed, catalog)).cache()
    known = upkeep.known_history(clean).cache()
    for day in range(4):
        arrived = clean.where(F.col("ingested_at") < F.lit(START + dt.timedelta(days=day, hours=12)))
        orders = star.latest_per_key(arrived, ["order_id"], [F.col("ingested_at").desc()])
        rebuilt = history_jobs.customer_history_from_orders(orders)
        now = upkeep.history_known_on(known, str((START + dt.timedelta(days=day)).date()))
        assert _rows(now) == _rows(rebuilt.select(*now.columns))
    assert known.where("known_to IS NOT NULL").count() > 0


def test_history_extended_by_a_day(spark):
    d = dt.date
    stored = spark.createDataFrame(
        [(1, "A", "Bonn", d(2024, 1, 1), d(2024, 2, 1), False), (2, "A", "Rome", d(2024, 2, 1), None, True),
         (3, "B", None, d(2024, 1, 5), None, True)], history.HISTORY_COLUMNS)
    seen = spark.createDataFrame(
        [("A", d(2024, 1, 9), "Kiel"), ("A", d(2024, 2, 1), "Bonn"), ("A", d(2024, 3, 1), "Bonn"), ("B", d(2024, 2, 2), None),
         ("C", d(2023, 1, 1), "Rome")], "customer_id string, date date, city string")
    extended, late = history.extend_history(stored, seen)
    assert _rows(late) == [("A", "Kiel", d(2024, 1, 9))]
    assert _rows(extended) == [
        (1, "A", "Bonn", d(2024, 1, 1), d(2024, 2, 1), False), (2, "A", "Rome", d(2024, 2, 1), d(2024, 2, 1), False),
        (3, "B", None, d(2024, 1, 5), None, True), (4, "A", "Bonn", d(2024, 2, 1), None, True),
        (5, "C", "Rome", d(2023, 1, 1), None, True)]


def test_only_observations_that_arrive_late_rebuild_a_history(spark):
    d = dt.date
    master = spark.createDataFrame(
        [(1, "A", "Bonn", "staff", d(2024, 1, 1), d(2024, 6, 1), False), (2, "A", "Rome", "staff", d(2024, 6, 1), None, True),
         (3, "B", "Bonn", "staff", d(2024, 1, 1), d(2024, 6, 1), False), (4, "B", "Rome", "staff", d(2024, 6, 1), None, True)],
        "customer_key bigint, customer_id string, city string, segment string, effective_date date, expiry_date date, is_current boolean")
    seen = spark.createDataFrame(
        [("A", d(2024, 3, 1), "Kiel", d(2024, 3, 2)), ("B", d(2024, 3, 1), "Kiel", d(2024, 7, 1)), ("C", d(2024, 3, 1), "Kiel", d(2024, 7, 1))],
        "customer_id string, date date, city string, arrived date")
    rebuilt, affected = history.rebuild_for_late_observations(master, seen)
    assert _rows(affected) == [("B",)]
    assert _rows(rebuilt.where("customer_id = 'B'").select("city", "effective_date", "expiry_date")) == [
        ("Bonn", d(2024, 1, 1), d(2024, 3, 1)), ("Kiel", d(2024, 3, 1), d(2024, 6, 1)), ("Rome", d(2024, 6, 1), None)]
    assert rebuilt.select(master.columns).where("customer_id = 'A'").exceptAll(master).count() == 0


def test_snapshot_before_the_current_version_is_refused(spark):
    target = spark.createDataFrame([(1, "A", "Bonn", "staff", dt.date(2024, 5, 1), None, True)],
                                   "customer_key bigint, customer_id string, city string, segment string, effective_date date, "
                                   "expiry_date date, is_current boolean")
    snapshot = spark.createDataFrame([(dt.date(2024, 1, 1), "A", "Rome", "staff")],
                                     "snapshot_date date, customer_id string, city string, segment string")
    with pytest.raises(history.EarlierLoadError):
        history.merge_snapshots(target, snapshot)


def test_later_runs_store_new_categories_metrics_and_customer_versions(spark, catalog):
    root = new_work_dir(spark, "runs")
    moved = catalog.withColumn("category", F.lit("garden"))
    for cat, order, city in ((catalog, 1, "Bonn"), (moved, 2, "Rome")):
        day = dt.datetime(2024, 5, order)
        rows = [(order, "C1", city, "P0", 2, day.date(), day, "f"), (None, "C1", city, "P0", 2, day.date(), day, "f")]
        pipeline.run_incremental(spark, spark.createDataFrame(rows, FEED), cat, root)
    assert [tuple(r) for r in pipeline.category_report(spark, root).collect()] == [("garden", decimal.Decimal("10.00"))]
    assert spark.read.parquet(f"{root}/rejection_rate").count() == 2
    assert [r.city for r in parquet_io.published(spark, f"{root}/customer_history").orderBy("customer_key").collect()] == ["Bonn", "Rome"]
    bad = spark.createDataFrame([(5, "C1", "Rome", "P0", 0, dt.date(2024, 6, 1), dt.datetime(2024, 6, 1), "f")], FEED)
    with pytest.raises(quality.QualityGateError):
        pipeline.run_incremental(spark, bad, moved, root, abort=True)
    assert pipeline.stored_fact(spark, root).count() == 2
