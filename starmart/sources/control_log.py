"""The control log of incremental loads: one appended row per run.

A run is recorded by appending a row, so the log is never rewritten and a
completed run is only logged after its data is stored. Readers ignore failed
runs and rows logged twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources import parquet_io
from starmart.sources.tables import MARK_COLUMNS

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("mark", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def completed_mark(log: DataFrame, source: str = "order_feed") -> DataFrame:
    """One row, one column ``mark``: the largest non-NULL mark of completed runs (NULL if none)."""
    return log.where((F.col("source") == source) & (F.col("status") == "completed")).agg(
        F.max("mark").alias("mark")
    )


def read_mark(log: DataFrame, source: str = "order_feed") -> int | None:
    """The last completed mark as a driver-side scalar."""
    return completed_mark(log, source).first()["mark"]


def load_state(log: DataFrame) -> DataFrame:
    """Per source: mark, completed and failed run counts, and the last completion time."""
    runs = log.select(*MARK_COLUMNS).distinct()
    completed = F.col("status") == "completed"
    return runs.groupBy("source").agg(
        F.max(F.when(completed, F.col("mark"))).alias("mark"),
        F.count_distinct(F.when(completed, F.col("run_id"))).alias("completed_runs"),
        F.count_distinct(F.when(F.col("status") == "failed", F.col("run_id"))).alias("failed_runs"),
        F.max(F.when(completed, F.col("finished_at"))).alias("last_completed_at"),
    )


def append_run(
    spark: SparkSession,
    log_path: str,
    run_id: str,
    mark: int | None,
    status: str,
    started_at: dt.datetime,
    source: str = "order_feed",
) -> None:
    """Record one run by appending one row to the log table."""
    finished = dt.datetime.now(dt.timezone.utc) if status == "completed" else None
    row = [(run_id, source, mark, status, started_at, finished)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def append_runs(runs: DataFrame, log_path: str) -> None:
    """Append many run rows (a DataFrame in the log's schema) in one write."""
    runs.select(*MARK_COLUMNS).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log at ``log_path``; one that was never written has no rows."""
    if not parquet_io.table_exists(spark, log_path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)
