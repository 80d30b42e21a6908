"""Stored tables: broken files, compaction by size and upserts by recorded location."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from starmart.session import new_work_dir
from starmart.sources import control_log, parquet_io
from starmart.sources.clustering import share_of_files_read

SCHEMA = "order_id bigint, v int, year int, month int"
PARTS = ["year", "month"]


def _files(path):
    path = path.removeprefix("file:")
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_broken_file_stops_every_writer(spark):
    path = new_work_dir(spark, "broken")
    assert not parquet_io.table_exists(spark, path)
    rows = spark.createDataFrame([(i, i, 2024, 1 + i % 3) for i in range(300)], SCHEMA)
    parquet_io.write_partitioned(rows, path, PARTS)
    for name in _files(path):
        with open(name, "wb") as f:
            f.write(b"made up for this test, no Parquet file")
        crc = os.path.join(os.path.dirname(name), f".{os.path.basename(name)}.crc")
        os.path.exists(crc) and os.remove(crc)
    before = _files(path)
    batch = spark.createDataFrame([(1, 9, 2024, 1)], SCHEMA)
    for write in (
        lambda: parquet_io.upsert_partitions(spark, batch, path, "order_id", PARTS),
        lambda: parquet_io.append_new_rows(spark, batch, path, partition_col=None),
        lambda: control_log.read_log(spark, path).count(),
    ):
        with pytest.raises(Exception):
            write()
    assert _files(path) == before


def test_an_empty_table_counts_as_missing(spark):
    path = new_work_dir(spark, "empty")
    spark.createDataFrame([], SCHEMA).write.partitionBy(*PARTS).parquet(path)
    assert not parquet_io.table_exists(spark, path)


def test_compaction_by_size_never_adds_files(spark):
    path = new_work_dir(spark, "sizes")
    spark.range(60_000).selectExpr("id AS order_id", "hash(id) AS v", "2024 AS year", "1 AS month").repartition(2).write.partitionBy(
        *PARTS).parquet(path)
    spark.range(6_000).selectExpr("id AS order_id", "hash(id) AS v", "2024 AS year", "2 AS month").repartition(12).write.mode(
        "append").partitionBy(*PARTS).parquet(path)
    before, files = _rows(spark.read.parquet(path)), _files(path)
    large = {f: t for f, t in files.items() if "month=1/" in f}
    size = min(map(os.path.getsize, large))
    assert parquet_io.compact(spark, path, PARTS, target_bytes=size // 2, sort_by=["order_id"]) == [(2024, 2)]
    after = _files(path)
    assert large.items() <= after.items() and len(after) - len(large) < 12
    assert _rows(spark.read.parquet(path)) == before
    assert parquet_io.compact(spark, path, PARTS, target_bytes=size // 2) == [] and _files(path) == after


def test_compaction_along_a_curve_lets_filters_on_each_column_skip_files(spark):
    path = new_work_dir(spark, "curve")
    # One customer holds a third of all rows, and some rows have none.
    spark.range(90_000).selectExpr(
        "id AS order_id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 = 1 THEN NULL ELSE pmod(hash(id), 5000) END AS customer",
        "date_add(DATE'2024-01-01', CAST(pmod(xxhash64(id), 366) AS INT)) AS day", "2024 AS year", "1 + id % 2 AS month",
    ).repartition(40).write.partitionBy(*PARTS).parquet(path)
    before, files = _rows(spark.read.parquet(path).na.fill(-1)), _files(path)
    target = sum(map(os.path.getsize, files)) // 32
    apart = share_of_files_read(spark.read.parquet(path), PARTS, ["customer", "day"]).collect()
    assert len(apart) == 2 and all(r.files == 40 and min(r.customer_share, r.day_share) > 0.9 for r in apart)
    assert len(parquet_io.compact(spark, path, PARTS, target_bytes=target * 5 // 2, cluster_by=["customer", "day"])) == 2
    assert _rows(spark.read.parquet(path).na.fill(-1)) == before
    together = share_of_files_read(spark.read.parquet(path), PARTS, ["customer", "day"]).collect()
    assert all(4 <= r.files <= 8 and max(r.customer_share, r.day_share) < 0.7 for r in together)
    rows = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).count().agg(F.max("count"), F.avg("count")).first()
    assert rows[0] < 1.5 * rows[1]


def test_upsert_by_location_rewrites_only_the_months_concerned(spark):
    path, places = new_work_dir(spark, "located"), new_work_dir(spark, "places")

    def upsert(rows, gone=None):
        batch = spark.createDataFrame(rows, SCHEMA)
        return sorted(parquet_io.upsert_located(spark, batch, path, places, "order_id", PARTS, gone))

    assert upsert([(i, 0, 2021 + i // 12, 1 + i % 12) for i in range(48)]) == []
    files = _files(path)
    assert upsert([(3, 1, 2021, 4), (100, 1, 2025, 1)]) == [(2021, 4), (2025, 1)]
    changed = {os.path.dirname(f) for f in files.keys() - _files(path).keys()}
    assert [c[-17:] for c in changed] == ["year=2021/month=4"]
    assert upsert([(3, 2, 2022, 1)], gone=spark.createDataFrame([(20,)], "order_id bigint")) == [(2021, 4), (2022, 1), (2022, 9)]
    assert upsert([(3, 2, 2022, 1)]) == [(2022, 1)]
    stored = spark.read.parquet(path)
    assert stored.count() == 48 and _rows(stored.where("order_id IN (3, 20, 100)")) == [(3, 2, 2022, 1), (100, 1, 2025, 1)]
    assert _rows(spark.read.parquet(places).select("order_id", *PARTS)) == _rows(stored.select("order_id", *PARTS))
    found = parquet_io.stored_rows(spark, spark.createDataFrame([(3,), (7,)], "order_id bigint"), path, places, "order_id", PARTS)
    assert [r.order_id for r in found.orderBy("order_id").collect()] == [3, 7]
    assert found.where(F.col("v") > 5).count() == 0
