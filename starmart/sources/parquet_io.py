"""Parquet tables: replace, partitioned writes, inventory, pruned scans,
compaction by file size, append-only quarantine and partition-scoped upserts.

All writes go through Spark's file writer. Partition replacement uses dynamic
partition overwrite, which commits each rewritten partition as a whole and
leaves every other partition's files untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators.incremental import null_safe_anti_join
from starmart.session import materialize
from starmart.sources.clustering import along_curve

QUARANTINE_PARTITION = "arrival_month"
TARGET_FILE_BYTES = 128 << 20
#: Keys next to each other whose locations are stored in one folder.
LOCATION_BLOCK = 10_000_000


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``.

    Only a missing or empty folder counts as no table. Any other failure to read
    it, such as a broken file, is raised, so that no caller replaces stored rows.
    """
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            if files.select("path").isEmpty():
                return False
        raise


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing earlier content, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    files_per_partition: int = 1,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` partitioned by ``partition_cols``.

    Rows are clustered by partition before the write, so a partition is not
    written by every task; adaptive execution splits a large one over several.
    ``files_per_partition`` > 1 spreads every partition over about that many files.
    ``sort_by`` orders rows inside each file, which keeps Parquet's min/max
    statistics tight so range filters on those columns skip row groups.
    """
    cols = list(partition_cols)
    if files_per_partition > 1:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        clustered = df.repartition(tasks, *cols, F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition)))
    else:
        clustered = df.hint("rebalance", *cols)
    if sort_by:
        clustered = clustered.sortWithinPartitions(*cols, *sort_by)
    (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def partition_inventory(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> DataFrame:
    """One row per partition: its rows and the number of data files holding them."""
    t = spark.read.parquet(path)
    return t.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )


def pruned_count(spark: SparkSession, path: str, where: dict) -> DataFrame:
    """Count the rows of the partitions matching ``where`` (partition columns only).

    The filter is on partition columns, so the scan lists and reads only the
    matching directories.
    """
    t = spark.read.parquet(path)
    cond = F.lit(True)
    for c, v in where.items():
        cond = cond & (F.col(c) == F.lit(v))
    counted = t.where(cond).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(*[F.lit(v).cast(t.schema[c].dataType).alias(c) for c, v in where.items()], "row_count")


def compact(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    sort_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> list[tuple]:
    """Rewrite partitions made of many small files into files of about ``target_bytes``.

    A file is small below a quarter of that. Partitions with two small files or
    more are chosen from the file sizes (one row per partition), if fewer files can
    hold their rows. Only those are read and replaced, by dynamic partition overwrite.
    No partition gains files, and a second run finds nothing to do. ``sort_by``
    orders the rows of each file. ``cluster_by`` (numbers or dates) instead lays them out
    along a space-filling curve, so that filters on any of these columns skip files.
    Returns the chosen partition values.
    """
    cols = list(partition_cols)
    files = spark.read.parquet(path).groupBy(*cols, F.col("_metadata.file_path").alias("_file")).agg(
        F.max("_metadata.file_size").alias("_bytes"))
    sizes = files.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_files"),
        F.count_if(F.col("_bytes") < target_bytes / 4).alias("_small"),
        F.ceil(F.sum("_bytes") / target_bytes).cast("int").alias("_wanted"),
    )
    chosen = sizes.where((F.col("_small") >= 2) & (F.col("_wanted") < F.col("_files"))).select(*cols, "_wanted").collect()
    if not chosen:
        return []
    partitions = [tuple(r)[:-1] for r in chosen]
    table = spark.read.parquet(path)
    rows = table.where(_partition_filter(cols, partitions))
    ends = list(accumulate(r["_wanted"] for r in chosen))
    wanted = spark.createDataFrame(
        [(*r, end - r["_wanted"]) for r, end in zip(chosen, ends)], sizes.select(*cols, "_wanted", F.lit(0).alias("_first")).schema)
    if cluster_by:
        numbered, order = along_curve(rows, wanted, cols, cluster_by), ["_position"]
    else:
        numbered, order = rows.join(F.broadcast(wanted), cols).withColumn(
            "_number", F.pmod(F.xxhash64(*rows.columns), F.col("_wanted"))), sort_by
    # Each file is written by a task of its own.
    (
        numbered.repartitionById(ends[-1], (F.col("_first") + F.col("_number")).cast("int"))
        .sortWithinPartitions(*cols, *order)
        .select(*table.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )
    return partitions


def append_new_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_col: str | None = QUARANTINE_PARTITION,
    partition_value=None,
) -> None:
    """Append the distinct rows not yet stored at ``path`` (all columns, NULL equal to NULL).

    The table is partitioned by ``partition_col`` (by default the month of the
    UTC arrival date). Only stored partitions the new rows could fall into
    are read for the comparison, so a re-run compares against its own months
    and not the whole history. ``partition_col=None`` keeps an unpartitioned
    table.
    """
    if partition_col is None:
        batch = rows.distinct()
        if table_exists(spark, path):
            batch = null_safe_anti_join(batch, spark.read.parquet(path), list(rows.columns))
        batch.write.mode("append").parquet(path)
        return
    value = F.trunc(utc_date("ingested_at"), "month") if partition_value is None else partition_value
    cols = list(rows.columns)
    batch = rows.withColumn(partition_col, value).distinct()
    if table_exists(spark, path):
        bounds = batch.agg(F.min(partition_col), F.max(partition_col)).first()
        if bounds[0] is None:
            return
        stored = spark.read.parquet(path).where(F.col(partition_col).between(bounds[0], bounds[1]))
        batch = null_safe_anti_join(batch, stored, [*cols, partition_col])
    batch.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def read_quarantine(spark: SparkSession, path: str, partition_col: str = QUARANTINE_PARTITION) -> DataFrame:
    return spark.read.parquet(path).drop(partition_col)


def _partition_filter(partition_cols: Sequence[str], values: Sequence[tuple]):
    cond = None
    for vals in values:
        term = F.lit(True)
        for c, v in zip(partition_cols, vals):
            term = term & (F.col(c) == F.lit(v))
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def upsert_partitions(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: str,
    partition_cols: Sequence[str],
    newer_than: str | None = None,
) -> list[tuple]:
    """Upsert ``batch`` (one row per key) into the partitioned table at ``path``.

    Touched partitions are those receiving batch rows plus those currently
    holding a batch key (an order whose date moved it elsewhere). Only they
    are read and rewritten, by dynamic partition overwrite; every other
    partition keeps its files. A touched partition left without rows is
    overwritten with an empty result, so it no longer holds any row. The
    table is created when missing. Returns the touched partitions of an
    existing table (a short list: one entry per partition value, not per
    row); creating the table returns an empty list. With ``newer_than``
    (a column such as an arrival time), a batch row only replaces a stored
    row that is strictly older, so applying batches in any order, or twice,
    gives the same table.
    """
    cols = list(partition_cols)
    if not table_exists(spark, path):
        write_partitioned(batch, path, cols, sort_by=[key])
        return []
    # The batch is read several times from here on, and may itself read from the table.
    batch, stored = materialize(batch), spark.read.parquet(path)
    bounds = batch.agg(F.min(key), F.max(key)).first()
    if bounds[0] is None:
        return []
    # Rows are written sorted by key, so this range filter lets the reader skip
    # row groups that cannot hold a batch key.
    in_range = F.col(key).between(F.lit(bounds[0]), F.lit(bounds[1]))
    if newer_than is not None:
        current = stored.where(in_range).select(F.col(key).alias("_cur_key"), F.col(newer_than).alias("_cur_ts"))
        batch = (
            batch.join(current, batch[key] == current["_cur_key"], "left")
            .where(F.col("_cur_ts").isNull() | (F.col(newer_than) > F.col("_cur_ts")))
            .drop("_cur_key", "_cur_ts")
        )
    keys = batch.select(key).distinct()
    holders = stored.where(in_range).join(keys, key, "left_semi").select(*cols)
    touched = [tuple(r) for r in batch.select(*cols).unionByName(holders).distinct().collect()]
    _rewrite(spark, batch, keys, path, key, cols, touched)
    return touched


def _rewrite(spark: SparkSession, batch: DataFrame, keys: DataFrame, path: str, key: str, cols: list[str],
             touched: Sequence[tuple]) -> None:
    """Replace the ``touched`` partitions by their rows without ``keys``, plus the batch."""
    stored = spark.read.parquet(path)
    result = stored.where(_partition_filter(cols, touched)).join(keys, key, "left_anti").unionByName(batch.select(*stored.columns))
    present = {tuple(r) for r in result.select(*cols).distinct().collect()}
    (
        result.hint("rebalance", *cols)
        .sortWithinPartitions(*cols, key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )
    data_schema = spark.read.parquet(path).drop(*cols).schema
    for values in touched:
        if values not in present:
            sub = "/".join(f"{c}={v}" for c, v in zip(cols, values))
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{sub}")


def _located(rows: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    return rows.select(key, *cols, F.floor(F.col(key) / LOCATION_BLOCK).alias("key_block"))


def write_locations(spark: SparkSession, path: str, locations: str, key: str, partition_cols: Sequence[str]) -> None:
    """Record at ``locations`` which partition of the table at ``path`` holds each key."""
    write_partitioned(_located(spark.read.parquet(path), key, partition_cols), locations, ["key_block"], sort_by=[key])


def stored_rows(spark: SparkSession, keys: DataFrame, path: str, locations: str, key: str,
                partition_cols: Sequence[str]) -> DataFrame:
    """The rows of ``keys`` in the table at ``path``, read from the partitions that hold them and no others."""
    found = _lookup(spark, keys, locations, key).select(*partition_cols).distinct().collect()
    held = spark.read.parquet(path).where(_partition_filter(partition_cols, [tuple(r) for r in found]))
    return held.join(keys.select(key).distinct(), key, "left_semi")


def _lookup(spark: SparkSession, keys: DataFrame, locations: str, key: str) -> DataFrame:
    blocks = [r[0] for r in keys.select(F.floor(F.col(key) / LOCATION_BLOCK)).distinct().collect()]
    return spark.read.parquet(locations).where(F.col("key_block").isin(blocks)).join(keys.select(key).distinct(), key, "left_semi")


def upsert_located(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    locations: str,
    key: str,
    partition_cols: Sequence[str],
    gone: DataFrame | None = None,
) -> list[tuple]:
    """Upsert ``batch`` (one row per key) and remove the keys of ``gone``, by recorded locations.

    The locations say which partitions hold the keys, so only those and the ones
    that receive rows are read and rewritten, however old the batch's corrections
    are. ``batch`` and ``gone`` must not read from ``path``. Locations first gain the
    new places, and lose the old ones after the rows are written, so a run that stops
    part way can be repeated. Returns the rewritten partitions.
    """
    cols = list(partition_cols)
    if not table_exists(spark, path):
        write_partitioned(batch, path, cols, sort_by=[key])
        write_locations(spark, path, locations, key, cols)
        return []
    keys = batch.select(key) if gone is None else batch.select(key).unionByName(gone.select(key))
    new = _located(batch, key, cols)
    blocks = [r[0] for r in keys.select(F.floor(F.col(key) / LOCATION_BLOCK)).distinct().collect()]
    if not blocks:
        return []
    recorded = spark.read.parquet(locations).where(F.col("key_block").isin(blocks)).select(*new.columns)
    old = _lookup(spark, keys, locations, key).select(*cols)
    touched = [tuple(r) for r in old.unionByName(batch.select(*cols)).distinct().collect()]
    others = materialize(recorded.join(keys, key, "left_anti"))

    def record(rows: DataFrame) -> None:
        rows.hint("rebalance", "key_block").sortWithinPartitions("key_block", key).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("key_block").parquet(locations)

    record(materialize(recorded.unionByName(new).distinct()))
    _rewrite(spark, batch, keys, path, key, cols, touched)
    record(others.unionByName(new))
    return touched


def write_changes(changes: DataFrame, path: str) -> DataFrame:
    """Store the changes of a versioned table by the month they were applied in, and read them back."""
    return write_partitioned(changes.withColumn("applied_month", F.trunc("applied_on", "month")), path, ["applied_month"])


def replace_from(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` even when ``df`` reads from it.

    ``df`` is first checkpointed, which cuts its lineage to the files about
    to be replaced.
    """
    frozen = materialize(df)
    frozen.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path``, which it may read from, and read it back.

    Each version has a folder of its own, and a small log names the current one. A
    run that stops part way leaves the earlier version in place.
    """
    spark, folder = df.sparkSession, f"{path}/version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    number = 0 if (log := _versions(spark, path)) is None else log.agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, folder)], "number int, folder string").coalesce(1).write.mode("append").parquet(f"{path}/current")
    return spark.read.parquet(folder)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a published table; None if there is none yet."""
    log = _versions(spark, path)
    return None if log is None else spark.read.parquet(log.agg(F.max_by("folder", "number")).first()[0])


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(f"{path}/current") if table_exists(spark, f"{path}/current") else None
