"""Joins that stay balanced when one key holds a large share of the rows.

A few customers and products carry most orders. In a shuffle join every row
of one key lands in one task, so a key with a third of the rows would make one
task do a third of the work. The hot values are found with Spark's frequent
items sketch (at most ``1 / share`` values come back) and then counted. A value is
hot if it holds more than half the rows of an average shuffle partition. It is
spread over sub-keys in proportion to its share, so that none fills a task. Rows of
the large side are spread by a hash of columns that differ between them; the matching
rows of the other side are repeated once per sub-key. All hot values together have at
most four sub-keys a partition, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
#: The frequent-items sketch finds no smaller shares.
LEAST_SHARE = 1e-4


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_share(df: DataFrame) -> float:
    """The share of all rows from which on one value weighs on a shuffle partition."""
    return max(0.5 / _partitions(df), LEAST_SHARE)


def frequent_values(df: DataFrame, col: str, min_share: float | None = None) -> dict:
    """Values of ``col`` that hold at least ``min_share`` of the rows or nearly so, with their number of sub-keys."""
    return frequent_values_by_column(df, [col], min_share)[col]


def frequent_values_by_column(df: DataFrame, cols: Sequence[str], min_share: float | None = None) -> dict[str, dict]:
    """:func:`frequent_values` for several columns: one pass finds candidates, a second one counts them.

    The sketch never misses a value above the share. NULL is left out.
    """
    share = min_share or hot_share(df)
    row = df.select(*cols).stat.freqItems(list(cols), support=share).first()
    candidates = {c: [v for v in row[i] if v is not None] for i, c in enumerate(cols)}
    cells = F.array(*[
        F.struct(F.lit(c).alias("c"), F.when(F.col(c).isin(candidates[c]), F.col(c)).cast("string").alias("v")) for c in cols])
    counts = {(r["c"], r["v"]): r["count"] for r in df.select(F.explode(cells).alias("x")).groupBy("x.c", "x.v").count().collect()}
    total = sum(counts.values()) / max(len(cols), 1)
    partitions, found = _partitions(df), {c: {} for c in cols}
    for c in cols:
        for value in candidates[c]:
            part = counts.get((c, str(value)), 0) / max(total, 1)
            if part >= share / 2:
                # Powers of two, so that few different numbers of sub-keys occur.
                found[c][value] = min(1 << max(math.ceil(2 * part * partitions) - 1, 0).bit_length(), partitions)
    return found


def _key_condition(big: DataFrame, small: DataFrame, keys: Sequence[tuple[str, str]], null_safe: set[str]) -> Column:
    cond = None
    for a, b in keys:
        term = big[a].eqNullSafe(small[b]) if a in null_safe else big[a] == small[b]
        cond = term if cond is None else cond & term
    return cond


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[tuple[str, str]],
    hot_col: tuple[str, str],
    hot_values: Sequence | Mapping,
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int | None = None,
    null_safe: Sequence[str] = (),
    extra: Column | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys`` (pairs of big/small column names).

    ``hot_col`` names the column on each side whose ``hot_values`` are spread, over
    as many sub-keys as they map to (a plain list: over ``salts``, by default one a
    partition). ``spread_by`` are columns of ``big`` hashed to pick a sub-key, so the
    choice is repeatable when a task is retried. ``extra`` adds a non-equi
    condition (for range joins). Without hot values this is a plain join.
    """
    ns = set(null_safe)
    if not hot_values:
        cond = _key_condition(big, small, keys, ns)
        return big.join(small, cond if extra is None else cond & extra, how)
    if not isinstance(hot_values, Mapping):
        hot_values = dict.fromkeys(hot_values, salts or _partitions(big))
    by_number: dict[int, list] = {}
    for value, number in hot_values.items():
        by_number.setdefault(number, []).append(value)

    def subkeys(column: str) -> Column:
        number = F.lit(1)
        for n, values in by_number.items():
            number = F.when(F.col(column).isin(values), F.lit(n)).otherwise(number)
        return number

    b = big.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), subkeys(hot_col[0])))
    s = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), subkeys(hot_col[1]) - 1)))
    cond = _key_condition(b, s, keys, ns) & (b[SALT] == s[SALT])
    if extra is not None:
        cond = cond & extra
    return b.join(s, cond, how).drop(b[SALT]).drop(s[SALT])
