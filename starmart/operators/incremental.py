"""Incremental loading: deltas above a load mark, the next mark, upserts.

The mark is a load checkpoint (the largest loaded order id), not an
event-time watermark. It is passed into filters as a literal so the scan can
push the comparison down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import null_safe_join_condition


def delta_above(orders: DataFrame, mark: int | None, cursor: str = "order_id") -> DataFrame:
    """Rows whose cursor is strictly above the mark; without a mark every non-NULL cursor."""
    if mark is None:
        return orders.where(F.col(cursor).isNotNull())
    return orders.where(F.col(cursor) > F.lit(mark))


def next_mark(tagged_delta: DataFrame, previous: int | None, cursor: str = "order_id") -> DataFrame:
    """One row: previous mark, clean delta rows and the new mark (never lower)."""
    clean = F.col("reject_reason").isNull()
    prev = F.lit(previous).cast("bigint")
    return tagged_delta.agg(
        F.count_if(clean).alias("clean_rows"),
        F.max(F.when(clean, F.col(cursor))).alias("_top"),
    ).select(
        prev.alias("previous_mark"),
        "clean_rows",
        F.coalesce(F.greatest(prev, F.col("_top")), prev, F.col("_top")).alias("new_mark"),
    )


def upsert(stored: DataFrame | None, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Batch rows plus stored rows whose key the batch does not hold.

    The batch must carry one row per key; a batch row replaces the whole
    stored row. The anti-join shuffles only the keys it compares.
    """
    if stored is None:
        return batch
    keys = batch.select(F.col(key).alias("_batch_key"))
    kept = stored.join(keys, stored[key] == keys["_batch_key"], "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def late_deliveries(orders: DataFrame, log: DataFrame, source: str = "order_feed") -> DataFrame:
    """Deliveries that arrived after a completed run had already passed their order id.

    For an order id, the earliest run (by finish time, then run id) whose mark
    reaches it is the first *record* run — a run whose mark exceeds every
    earlier run's mark — with mark ≥ the id; the delivery is late exactly when
    that run finished before it arrived. Record runs are at most the number
    of loads, so they are collected and searched per Arrow batch with a
    binary search (O(log runs) per row) instead of a nested-loop join.
    """
    runs = (
        log.where(
            (F.col("source") == source)
            & (F.col("status") == "completed")
            & F.col("mark").isNotNull()
            & F.col("finished_at").isNotNull()
        )
        .select("run_id", "mark", "finished_at")
        .distinct()
        .orderBy("finished_at", "run_id")
        .collect()
    )
    records, top = [], None
    for r in runs:
        if top is None or r["mark"] > top:
            records.append(r)
            top = r["mark"]
    marks = np.array([r["mark"] for r in records], dtype=np.int64)
    schema = T.StructType(
        [
            T.StructField("_run", T.IntegerType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("_finished_at", T.TimestampType()),
        ]
    )
    spark = orders.sparkSession
    table = spark.createDataFrame([(i, r["run_id"], r["finished_at"]) for i, r in enumerate(records)], schema)

    @F.pandas_udf(T.IntegerType())
    def first_record_reaching(ids: pd.Series) -> pd.Series:
        pos = np.searchsorted(marks, ids.to_numpy(dtype=np.int64), side="left")
        return pd.Series(np.where(pos < len(marks), pos, -1), dtype="int32")

    rows = orders.where(F.col("order_id").isNotNull()).select("order_id", "ingested_at", "order_date")
    located = rows.withColumn("_run", first_record_reaching("order_id"))
    hit = located.join(F.broadcast(table), "_run").where(F.col("_finished_at") < F.col("ingested_at"))
    return hit.select("order_id", "ingested_at", "order_date", F.col("run_id").alias("passed_by")).distinct()


def null_safe_anti_join(rows: DataFrame, stored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` with no equal row in ``stored`` (all ``cols``, NULL equal to NULL)."""
    probe = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    return rows.join(probe, null_safe_join_condition(rows, probe, [(c, f"_s_{c}") for c in cols]), "left_anti")


def in_window(ts: Column, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.to_timestamp(F.lit(start)))
    if end is not None:
        cond = cond & (ts < F.to_timestamp(F.lit(end)))
    return cond
