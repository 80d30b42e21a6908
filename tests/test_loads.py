"""Storage and loading jobs: laws of upserts, partitions and replays, and
day-by-day brute forces for the one-pass replays."""

import datetime as dt
import decimal
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.plans import loads, pipeline, reports
from starmart.plans.common import DEDUP_SQL, DIMENSIONS_SQL, TAGGED_SQL
from starmart.plans.quality_jobs import MARK_SQL
from starmart.session import new_work_dir
from starmart.sources import parquet_io
from tests.oracle import assert_same, duckdb_rows

INCREMENTAL_SQL = (
    "WITH delta_feed AS (SELECT * FROM order_feed WHERE order_id > " + MARK_SQL + "), "
    + ",\n".join([TAGGED_SQL.replace("FROM order_feed o", "FROM delta_feed o"), DEDUP_SQL, DIMENSIONS_SQL])
    + "\nSELECT order_id, product_key, customer_key, date_key, quantity, revenue FROM fact"
)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_roundtrip_keeps_every_row(spark, odd):
    back = loads.parquet_roundtrip(spark, odd)
    feed = spark.read.parquet(f"{odd}/order_feed.parquet")
    assert back.schema == feed.schema
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_partitioned_write_and_pruning(spark, tiny):
    path = loads.write_partitioned_fact(spark, tiny)
    table = spark.read.parquet(path)
    assert _rows(table.select(*reports.fact_with_date_parts(spark, tiny).columns)) == _rows(
        reports.fact_with_date_parts(spark, tiny))
    inv = parquet_io.partition_inventory(spark, path, ["year", "month"])
    assert inv.agg(F.sum("row_count")).first()[0] == table.count()
    scan = spark.read.parquet(path).where((F.col("year") == 2026) & (F.col("month") == 1))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    dirs = [d for d in os.listdir(_local(path)) if d.startswith("year=")]
    assert len(dirs) == len({r.year for r in inv.collect()})


def test_compaction_changes_no_row(spark, tiny):
    path = loads.write_partitioned_fact(spark, tiny, files_per_partition=4)
    before = _rows(spark.read.parquet(path))
    files_before = {(r.year, r.month): r.files for r in parquet_io.partition_inventory(spark, path, ["year", "month"]).collect()}
    chosen = parquet_io.compact(spark, path, ["year", "month"])
    assert chosen
    after = _rows(spark.read.parquet(path))
    files_after = {(r.year, r.month): r.files for r in parquet_io.partition_inventory(spark, path, ["year", "month"]).collect()}
    assert before == after
    assert files_after.keys() == files_before.keys()
    assert all(files_after[k] <= files_before[k] for k in files_after)


def test_upsert_law_and_idempotence(spark, odd):
    from starmart.plans.common import deduplicated_orders

    result = loads.upsert(spark, odd)

    expected = deduplicated_orders(spark, odd, arrived_before=loads.BATCH_END)
    assert _rows(result) == _rows(expected)
    path = new_work_dir(spark, "orders")
    batch = deduplicated_orders(spark, odd, arrived_from=loads.SPLIT_DAY, arrived_before=loads.BATCH_END)
    once = _rows(loads.upsert_into(spark, path, deduplicated_orders(spark, odd, arrived_before=loads.SPLIT_DAY), batch))
    twice = _rows(loads.upsert_into(spark, path, None, batch))
    assert once == twice


def test_partition_upsert_moves_and_drops(spark):
    schema = "order_id bigint, v int, year int, month int"
    path = new_work_dir(spark, "moves")
    parquet_io.write_partitioned(spark.createDataFrame([(1, 1, 2024, 1), (2, 1, 2024, 2), (3, 1, 2024, 3)], schema),
                                 path, ["year", "month"])
    untouched = sorted(os.listdir(_local(f"{path}/year=2024/month=3")))
    batch = spark.createDataFrame([(2, 9, 2024, 1), (4, 9, 2024, 4)], schema)
    parquet_io.upsert_partitions(spark, batch, path, "order_id", ["year", "month"])
    got = {(r.order_id, r.v, r.month) for r in spark.read.parquet(path).collect()}
    assert got == {(1, 1, 1), (2, 9, 1), (3, 1, 3), (4, 9, 4)}
    assert sorted(os.listdir(_local(f"{path}/year=2024/month=3"))) == untouched
    months = {r.month for r in parquet_io.partition_inventory(spark, path, ["year", "month"]).collect()}
    assert months == {1, 3, 4}


def test_fact_partition_upsert_law(spark, odd):
    from starmart.plans.common import deduplicated_orders

    got = loads.fact_partition_upsert(spark, odd)
    expected = deduplicated_orders(spark, odd, arrived_before=loads.BATCH_END).withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")})
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_incremental_load_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(loads.incremental_load(spark, base), base, INCREMENTAL_SQL)


def test_restart_converges_to_one_run(spark, odd):
    assert _rows(loads.restart_after_failed_run(spark, odd)) == _rows(loads.incremental_load(spark, odd))


def test_daily_job_is_incremental_load_plus_parts(spark, tiny):
    daily = loads.daily_load_with_compaction(spark, tiny).drop("year", "month")
    assert _rows(daily) == _rows(loads.incremental_load(spark, tiny))


def test_dim_key_extension_keeps_stored_keys(spark, odd):
    from starmart.operators import star
    from starmart.plans.common import deduplicated_orders

    stored = {(r.customer_id, r.city): r.customer_key for r in
              star.dim_customer(deduplicated_orders(spark, odd, arrived_before=loads.SPLIT_DAY)).collect()}
    ext = loads.dim_key_extension(spark, odd).collect()
    keys = sorted(r.customer_key for r in ext)
    assert keys == list(range(1, len(ext) + 1))
    for r in ext:
        if (r.customer_id, r.city) in stored:
            assert r.customer_key == stored[(r.customer_id, r.city)]


def _tagged_pandas(base):
    sql = "WITH " + TAGGED_SQL + " SELECT * FROM tagged"
    cols, rows = duckdb_rows(base, sql)
    df = pd.DataFrame(rows, columns=cols)
    df["day"] = df["ingested_at"].map(lambda t: t.astimezone(dt.timezone.utc).date())
    return df


def test_replay_matches_day_by_day_loop(spark, tiny):
    tagged = _tagged_pandas(tiny)
    mark, stored = None, {}
    for day in sorted(tagged["day"].unique()):
        rows = tagged[(tagged["day"] == day) & tagged["order_id"].notna()]
        delta = rows if mark is None else rows[rows["order_id"] > mark]
        clean = delta[delta["reject_reason"].isna()].sort_values("ingested_at")
        for r in clean.itertuples():
            stored[int(r.order_id)] = r
        if len(clean):
            top = int(clean["order_id"].max())
            mark = top if mark is None else max(mark, top)
    got = {r.order_id: (r.customer_id, r.quantity, r.order_date) for r in loads.replay_arrival_batches(spark, tiny).collect()}
    assert got == {k: (v.customer_id, v.quantity, v.order_date) for k, v in stored.items()}


def test_customer_keys_match_day_by_day_loop(spark, odd):
    tagged = _tagged_pandas(odd)
    clean = tagged[tagged["reject_reason"].isna()]
    dim: dict = {}
    for day in sorted(clean["day"].unique()):
        pairs = {(r.customer_id, r.customer_city if isinstance(r.customer_city, str) else None)
                 for r in clean[clean["day"] == day].itertuples()}
        new = sorted((p for p in pairs if p not in dim), key=lambda p: (p[0], p[1] is not None, p[1] or ""))
        for p in new:
            dim[p] = (len(dim) + 1, day)
    got = {(r.customer_id, r.city): (r.customer_key, r.first_arrival_date)
           for r in loads.customer_keys_over_batches(spark, odd).collect()}
    assert got == dim


def test_history_over_batches_matches_day_by_day_loop(spark, odd):
    tagged = _tagged_pandas(odd)
    clean = tagged[tagged["reject_reason"].isna()].copy()
    clean["city"] = clean["customer_city"].map(lambda c: c if isinstance(c, str) else None)
    versions: dict[str, list] = {}
    next_key = 0
    for day in sorted(clean["day"].unique()):
        today = clean[clean["day"] == day].sort_values(["order_id", "ingested_at"])
        obs = {}
        for r in today.itertuples():
            obs[(r.customer_id, r.order_date)] = r.city
        fresh = []
        for cust in sorted({c for c, _ in obs}):
            hist = versions.setdefault(cust, [])
            for d in sorted(d for c, d in obs if c == cust):
                city = obs[(cust, d)]
                if hist and d < hist[-1][2]:
                    continue
                if hist and hist[-1][1] == city:
                    continue
                if hist:
                    hist[-1][3] = d
                    hist[-1][4] = False
                v = [None, city, d, None, True]
                hist.append(v)
                fresh.append((cust, d, v))
        for cust, d, v in sorted(fresh, key=lambda x: (x[0], x[1])):
            next_key += 1
            v[0] = next_key
    expected = sorted((v[0], c, v[1], v[2], v[3], v[4]) for c, hs in versions.items() for v in hs)
    got = sorted(tuple(r) for r in loads.scd2_history_over_batches(spark, odd).collect())
    assert got == expected


def test_backfill_repairs_the_fact_once(spark, odd):
    root = new_work_dir(spark, "replay")
    loads.replay_into(spark, odd, root)
    log = _rows(spark.read.parquet(f"{root}/control_log"))
    changes = loads.backfill_skipped(spark, odd, root)
    columns, expected = duckdb_rows(odd, loads.SKIPPED_DELIVERY_BACKFILL_SQL)
    assert changes.columns == columns and _rows(changes) == sorted(expected, key=repr)
    fact = spark.read.parquet(f"{root}/fact")
    orders = reports.batch_dedup(spark, odd).drop("ingested_at")
    assert _rows(fact.select(*orders.columns)) == _rows(orders)
    assert loads.backfill_skipped(spark, odd, root).count() == 0
    assert _rows(spark.read.parquet(f"{root}/control_log")) == log


def _state(spark, root):
    from starmart.sources import control_log

    def table(name, drop=()):
        return _rows(spark.read.parquet(f"{root}/{name}").drop(*drop))

    mark = control_log.read_mark(control_log.read_log(spark, f"{root}/control_log"))
    return {
        "fact": table("fact"),
        "dim_product": table("dim_product"),
        "dim_customer": table("dim_customer"),
        "dim_date": table("dim_date"),
        "quarantine": table("quarantine"),
        "mark": mark,
    }


@pytest.mark.parametrize("step", ["quarantine", "dimensions", "fact", "mark"])
def test_stopping_after_any_step_then_rerunning_converges(spark, tiny, step):
    from starmart.plans import pipeline
    from starmart.sources import tables

    feed, catalog, seed = (tables.order_feed(spark, tiny), tables.product_catalog(spark, tiny),
                           tables.load_marks(spark, tiny))
    clean_root = new_work_dir(spark, "clean")
    pipeline.run_incremental(spark, feed, catalog, clean_root, seed_log=seed)
    root = new_work_dir(spark, "interrupted")
    pipeline.run_incremental(spark, feed, catalog, root, seed_log=seed, stop_after=step)
    pipeline.run_incremental(spark, feed, catalog, root, seed_log=seed)
    pipeline.run_incremental(spark, feed, catalog, root, seed_log=seed)
    assert _state(spark, root) == _state(spark, clean_root)


def test_second_run_uses_new_prices_and_keeps_rows_without_an_id(spark):
    catalog_schema = "product_id string, product_name string, category string, unit_price decimal(12,2), updated_at timestamp"
    feed_schema = ("order_id bigint, customer_id string, customer_city string, product_id string, quantity int, "
                   "order_date date, ingested_at timestamp, source_file string")
    day, root = dt.datetime(2024, 5, 1), new_work_dir(spark, "two-runs")

    def catalog(price):
        return spark.createDataFrame([("P1", "one", "toys", decimal.Decimal(price), day)], catalog_schema)

    def orders(*ids):
        return [(i, "C1", "Bonn", "P1", 2, day.date(), day, "f") for i in ids]

    pipeline.run_incremental(spark, spark.createDataFrame(orders(1), feed_schema), catalog(3), root)
    pipeline.run_incremental(spark, spark.createDataFrame(orders(1, 2), feed_schema), catalog(5), root)
    fact = pipeline.stored_fact(spark, root)
    assert {(r.order_id, int(r.revenue)) for r in fact.collect()} == {(1, 6), (2, 10)}
    assert fact.select("product_key").distinct().count() == 1
    last = pipeline.run_incremental(spark, spark.createDataFrame(orders(1, 2, None), feed_schema), catalog(5), root)
    assert last.stopped_early
    assert [r.reject_reason for r in parquet_io.read_quarantine(spark, f"{root}/quarantine").collect()] == ["missing_order_id"]


def test_a_large_partition_is_written_by_several_tasks(spark):
    path, size = new_work_dir(spark, "split"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        rows = spark.range(200_000, numPartitions=8).selectExpr("id", "hash(id) AS v", "2024 AS year")
        parquet_io.write_partitioned(rows, path, ["year"], sort_by=["id"])
    finally:
        spark.conf.set(size, before)
    stored = parquet_io.partition_inventory(spark, path, ["year"]).first()
    assert stored.row_count == 200_000 and stored.files > 1
