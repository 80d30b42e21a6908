"""Dense, repeatable surrogate keys.

A key is the 1-based rank of a row in a total order of its natural key. A
global ``row_number`` would send every row to one task, so large inputs are
ranked in ranges instead:

1. range-partition the rows on the order columns and materialise the result,
   which fixes the sampled range boundaries (sampling is not repeatable);
2. count the rows of each range — one small row per partition;
3. turn the counts into running offsets and broadcast them (their size is
   the number of partitions, not the number of rows);
4. sort inside each range and add the offset to the position in the range.

Inputs whose size is bounded by the calendar or another fixed domain may use
a single ordered window instead (``bounded=True``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import null_safe_join_condition
from starmart.session import materialize


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def dense_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    key_col: str,
    start: int = 0,
    bounded: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = ``start`` + 1-based rank of each row in ``order``.

    String columns sort in code-point order and NULLs first unless a Column
    with another ordering is given. The order must be total (unique) for the
    keys to be repeatable.
    """
    cols = _as_columns(order)
    if bounded:
        return df.withColumn(key_col, F.lit(start).cast("bigint") + F.row_number().over(Window.orderBy(*cols)))
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    positioned = ranged.withColumn("_range", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = positioned.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    keyed = positioned.join(F.broadcast(offsets), "_range")
    return keyed.withColumn(
        key_col, (F.lit(start) + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    ).drop("_range", "_pos", "_offset")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest stored key, 0 for an empty table (a scalar on the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def new_members(candidates: DataFrame, stored: DataFrame, natural: Sequence[str]) -> DataFrame:
    """Distinct natural keys of ``candidates`` not in ``stored``; NULL equals NULL."""
    distinct = candidates.select(*natural).distinct()
    probe = stored.select(*[F.col(c).alias(f"_s_{c}") for c in natural])
    cond = null_safe_join_condition(distinct, probe, [(c, f"_s_{c}") for c in natural])
    return distinct.join(probe, cond, "left_anti")


def extend_keys(
    stored: DataFrame,
    candidates: DataFrame,
    natural: Sequence[str],
    key_col: str,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Stored members with their keys, plus new members keyed above the stored maximum.

    Stored keys never change; new keys are dense and ranked in ``order``
    (the natural key by default).
    """
    start = max_key(stored, key_col)
    fresh = dense_keys(new_members(candidates, stored, natural), order or list(natural), key_col, start=start)
    cols = [key_col, *natural]
    return stored.select(*cols).unionByName(fresh.select(*cols))
