"""Lay rows out along a space-filling curve, so that filters on several columns skip files.

Sorting by one column only helps filters on that column. Along a Z-order curve,
rows that are close in every column stay close, so each file covers a narrow
range of all of them and Parquet's min/max statistics rule most files out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

#: Bits of a position taken from the columns together, and from a hash of the row.
CURVE_BITS, SPREAD_BITS = 48, 14


def _number(df: DataFrame, column: str) -> Column:
    """A numeric or date column as a number."""
    is_date = isinstance(df.schema[column].dataType, DateType)
    return (F.unix_date(column) if is_date else F.col(column)).cast("double")


def _position(df: DataFrame, columns: Sequence[str]) -> Column:
    """Place on the curve through the ranges _low and _high of ``columns``; NULL lies at the lower end.

    Rows with equal values differ in their last bits, so a value that fills many
    files is spread over them.
    """
    bits = min(16, CURVE_BITS // len(columns))
    terms = [F.xxhash64(*df.columns).bitwiseAND(F.lit((1 << SPREAD_BITS) - 1))]
    for i, column in enumerate(columns):
        low, high = F.col("_low")[i], F.col("_high")[i]
        share = F.when(high > low, (_number(df, column) - low) / (high - low))
        cell = F.coalesce((share * ((1 << bits) - 1)).cast("long"), F.lit(0).cast("long"))
        terms += [
            F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), SPREAD_BITS + bit * len(columns) + i) for bit in range(bits)]
    return reduce(Column.bitwiseOR, terms)


def along_curve(rows: DataFrame, files: DataFrame, partition_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of ``files``, their _position on the curve and the _number of their file.

    ``files`` has one row per partition, with the number of files _wanted. The
    files of a partition get about equally many rows. Ranges and cuts are
    aggregates that read ``columns``, and one row per partition is broadcast.
    """
    cols = list(partition_cols)
    values = [_number(rows, c) for c in columns]
    ranges = rows.groupBy(*cols).agg(F.array(*map(F.min, values)).alias("_low"), F.array(*map(F.max, values)).alias("_high"))
    placed = rows.join(F.broadcast(ranges), cols).withColumn("_position", _position(rows, columns)).drop("_low", "_high")
    # A sketch of the positions in each partition; its cuts are picked at the shares 1/n, 2/n, ...
    sketch = placed.groupBy(*cols).agg(F.percentile_approx("_position", [i / 1000 for i in range(1, 1000)], 10_000).alias("_cuts"))
    cuts = sketch.join(F.broadcast(files), cols).select(*files.columns, F.expr(
        "transform(filter(sequence(0, _wanted - 1), i -> i > 0), i -> _cuts[least(998, int(1000L * i / _wanted) - 1)])").alias("_cuts"))
    number = F.size(F.filter("_cuts", lambda cut: cut < F.col("_position")))
    return placed.join(F.broadcast(cuts), cols).withColumn("_number", number).drop("_cuts")


def share_of_files_read(table: DataFrame, partition_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per partition its files, and for each column the share of them that a filter on one value reads.

    The share is the mean width of the files' ranges against the partition's
    range: 1 if every file spans everything, 1/n for n files that divide it.
    A column without two different values has NULL.
    """
    cols, source = list(partition_cols), table.select(*partition_cols, *columns, F.col("_metadata.file_path").alias("_file"))
    ends = [f(_number(table, c)).alias(f"_{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))]
    by_file = source.groupBy(*cols, "_file").agg(*ends)

    def share(c: str) -> Column:
        low, high = F.col(f"_low_{c}"), F.col(f"_high_{c}")
        return (F.avg(high - low) / F.nullif(F.max(high) - F.min(low), F.lit(0.0))).alias(f"{c}_share")

    return by_file.groupBy(*cols).agg(F.count(F.lit(1)).alias("files"), *map(share, columns))
