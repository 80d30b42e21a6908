"""Jobs bring large tables together once, not again for every step."""

import re

from pyspark.sql import functions as F

from starmart.operators import replay
from starmart.plans import history_jobs, loads, reports, upkeep
from starmart.sources import parquet_io


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_subtotals_exchange_no_repeated_rows(spark, tiny):
    assert "Expand" not in plan(reports.revenue_subtotals(spark, tiny))


def test_versioned_fact_is_not_joined_back_to_its_orders(spark, tiny):
    assert not re.search(r"Join \[order_id", plan(history_jobs.fact_sales_versioned(spark, tiny)))


def test_rebuilt_orders_are_not_joined_to_themselves(spark, tiny):
    assert not re.search(r"Join \[order_id", plan(history_jobs.scd2_late_observation_rebuild(spark, tiny)))


def test_order_changes_exchange_orders_once(spark):
    days = F.timestamp_seconds(F.col("id") * 86400)
    clean = spark.range(6).select((F.col("id") % 2).alias("order_id"), days.alias("ingested_at"), F.col("id").alias("quantity"))
    changes = replay.order_changes(clean, ["quantity"])
    assert plan(changes).count("Exchange hashpartitioning") == 1
    found = {(r["order_id"], r["after"][0], r["before"] and r["before"][0]) for r in changes.collect()}
    assert found == {(0, 0, None), (0, 2, 0), (0, 4, 2), (1, 1, None), (1, 3, 1), (1, 5, 3)}


def test_order_changes_compute_columns_after_the_exchange(spark):
    clean = spark.range(4).select((F.col("id") % 2).alias("order_id"), F.timestamp_seconds(F.col("id") * 86400).alias("ingested_at"))
    changes = replay.order_changes(clean, [(F.col("order_id") + 7).alias("computed")])
    assert "+ 7" not in plan(changes).split("Exchange hashpartitioning")[1]
    days = [(r["order_id"], r["after"]["computed"], r[replay.DAY].day, r["until"] and r["until"].day) for r in changes.collect()]
    assert sorted(days, key=repr) == [(0, 7, 1, 3), (0, 7, 3, None), (1, 8, 2, 4), (1, 8, 4, None)]


def test_sales_of_all_days_are_stored_without_exchanging_orders_again(spark, tiny, monkeypatch):
    stored, write = {}, parquet_io.write_partitioned
    monkeypatch.setattr(parquet_io, "write_partitioned", lambda df, path, *a, **k: (
        stored.setdefault(path.rsplit("/", 1)[1], plan(df)), write(df, path, *a, **k))[1])
    assert upkeep.category_revenue_upkeep(spark, tiny).count() > 0
    assert "Exchange" not in stored["sales"]


def test_backfill_prices_only_differing_orders(spark, tiny, tmp_path, monkeypatch):
    root, priced, with_revenue = str(tmp_path), [], loads._with_revenue
    loads.replay_into(spark, tiny, root)
    monkeypatch.setattr(loads, "_with_revenue", lambda orders, *a, **k: priced.append(orders.count()) or with_revenue(orders, *a, **k))
    changed = loads.backfill_skipped(spark, tiny, root).count()
    assert changed > 0 and priced == [changed]
