"""Day-by-day loads computed in one pass.

A daily schedule applies each arrival day's deliveries in order. Replaying
that loop as one Spark job per day would run thousands of small jobs, so the
day-to-day state is derived in closed form instead:

- the load mark after day *d* is the running maximum of each day's largest
  clean order id (one row per day, so the running window is bounded by the
  calendar);
- a dimension member's key follows from the first day it appears;
- a history whose decisions depend on earlier decisions is replayed per
  customer in one sequential pass over each hash partition (``mapInPandas``
  on rows sorted by customer and day), over pre-aggregated observations: at
  most one per (arrival day, order date) and customer, so a customer's rows
  are bounded by the calendar rather than by its number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import utc_date
from starmart.operators.keys import dense_keys
from starmart.session import materialize

DAY = "arrival_date"


def daily_marks(tagged: DataFrame) -> DataFrame:
    """One row per arrival day: the mark before the day's run and after it.

    The delta of day *d* holds its rows above the previous mark; since ids at
    or below the mark cannot raise it, the mark after *d* is the running max
    of every day's largest clean id.
    """
    per_day = tagged.groupBy(utc_date("ingested_at").alias(DAY)).agg(
        F.max(F.when(F.col("reject_reason").isNull(), F.col("order_id"))).alias("_top")
    )
    w = Window.orderBy(DAY)
    return per_day.select(
        DAY,
        F.max("_top").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mark_before"),
        F.max("_top").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mark_after"),
    )


def daily_deltas(tagged: DataFrame, marks: DataFrame) -> DataFrame:
    """Tagged rows that were inside their own day's delta (above the mark before that day).

    The per-day table is bounded by the calendar and is broadcast.
    """
    rows = tagged.where(F.col("order_id").isNotNull()).withColumn(DAY, utc_date("ingested_at"))
    joined = rows.join(F.broadcast(marks.select(DAY, "mark_before")), DAY)
    return joined.where(F.col("mark_before").isNull() | (F.col("order_id") > F.col("mark_before"))).drop("mark_before")


def order_changes(clean: DataFrame, kept: Sequence[str | Column]) -> DataFrame:
    """What each arrival day changes in a table of the latest clean delivery per order.

    One row per order and day with a clean delivery: ``after`` is that day's latest
    one (a struct of the ``kept`` columns), ``before`` the one stored until then, NULL
    for a new order, and ``until`` the day that replaces it, NULL for what is stored in
    the end. An order's rows are bounded by its deliveries. They are brought together
    once, for the latest delivery of each day and for the days before and after it.
    Columns of ``kept`` that are computed from others are computed after that.
    """
    state = F.struct(*kept)
    daily = clean.where(F.col("order_id").isNotNull()).repartition("order_id").groupBy("order_id", utc_date("ingested_at").alias(DAY)).agg(
        F.max_by(state, "ingested_at").alias("after"))
    by_day = Window.partitionBy("order_id").orderBy(DAY)
    return daily.withColumns({"before": F.lag("after").over(by_day), "until": F.lead(DAY).over(by_day)})


def first_appearance_keys(
    rows: DataFrame, natural: list[str], key_col: str, day_col: str = DAY
) -> DataFrame:
    """Members keyed in the order they first appear: by first day, then natural key
    (NULL first). Equal to appending each day's new members above the maximum."""
    first = rows.groupBy(*natural).agg(F.min(day_col).alias("first_" + day_col))
    keyed = dense_keys(first, ["first_" + day_col, *natural], key_col)
    return keyed.select(key_col, *natural, "first_" + day_col)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("created_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("late", T.BooleanType()),
    ]
)


def _replay_partition(batches):
    """Replay observations sorted by (customer, arrival day, date), one customer at a time.

    State is one current version per customer; it is flushed when the
    customer changes, so memory holds a single customer's versions.
    """
    out: list[list] = []
    versions: list[list] = []
    current = None
    last = None

    def flush():
        out.extend([current, *v] for v in versions)
        versions.clear()

    for pdf in batches:
        cids = pdf["customer_id"].tolist()
        days = pdf[DAY].tolist()
        dates = pdf["date"].tolist()
        cities = pdf["city"].tolist()
        for cid, day, date, value in zip(cids, days, dates, cities):
            if cid != current:
                flush()
                current, last = cid, None
            if last is not None and date < last[1]:
                versions.append([value, date, None, None, day, None, True])
                continue
            if last is not None:
                if value == last[0]:
                    continue
                last[2], last[3], last[5] = date, False, day
            last = [value, date, None, True, day, None, False]
            versions.append(last)
        if len(out) >= 50_000:
            yield pd.DataFrame(out, columns=HISTORY_SCHEMA.names)
            out = []
    flush()
    if out:
        yield pd.DataFrame(out, columns=HISTORY_SCHEMA.names)


def stepwise_history(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """City history maintained one arrival day at a time, and the late observations.

    Versions carry the arrival days that opened and closed them (created_on, closed_on).

    Observations are one per (customer, arrival day, order date): the city of
    the delivery with the highest order id, then latest arrival. New versions
    are keyed after the maximum in (arrival day, customer, effective date)
    order, exactly as appending each day's versions would.
    """
    obs = clean.groupBy("customer_id", utc_date("ingested_at").alias(DAY), F.col("order_date").alias("date")).agg(
        F.max_by("customer_city", F.struct("order_id", "ingested_at")).alias("city")
    )
    ordered = obs.repartition("customer_id").sortWithinPartitions("customer_id", DAY, "date")
    replayed = materialize(ordered.mapInPandas(_replay_partition, HISTORY_SCHEMA))
    versions = replayed.where(~F.col("late"))
    keyed = dense_keys(versions, ["created_on", "customer_id", "effective_date"], "customer_key")
    history = keyed.select("customer_key", "customer_id", "city", "effective_date", "expiry_date", "is_current",
                           "created_on", "closed_on")
    late = replayed.where(F.col("late")).select(
        "customer_id", "city", F.col("effective_date").alias("order_date"), F.col("created_on").alias(DAY)
    )
    return history, late
