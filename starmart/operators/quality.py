"""Rule-based validation of delivered orders, quarantine and quality metrics.

Every row gets at most one reason: the first rule it fails, in rule order. The
clean and rejected views are two filters over the same tagged rows, so together
they always hold each input row exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import blank_after_space_trim, blank_after_whitespace_trim, utc_date
from starmart.operators.keys import dense_keys
from starmart.session import materialize

KNOWN_FLAG = "_known_product"

# Reject reasons of the order rules, in the order they are checked.
REASONS = (
    "missing_order_id",
    "missing_customer_id",
    "invalid_quantity",
    "unknown_product",
    "invalid_order_date",
)


@dataclass(frozen=True)
class Rule:
    """A named check; ``fails`` builds the column that is true when a row fails."""

    reason: str
    fails: Callable[[], Column]


def order_rules(known_flag: str = KNOWN_FLAG, allow_null_product: bool = False) -> list[Rule]:
    """The order-feed rules. ``known_flag`` is a column that is non-NULL when the
    product id exists in the catalog (see :func:`with_reference_flag`). A NULL
    product id is rejected unless ``allow_null_product`` is set."""

    def unknown_product() -> Column:
        unknown = F.col(known_flag).isNull()
        return unknown & F.col("product_id").isNotNull() if allow_null_product else unknown

    return [
        Rule("missing_order_id", lambda: F.col("order_id").isNull()),
        Rule("missing_customer_id", lambda: blank_after_space_trim("customer_id")),
        Rule("invalid_quantity", lambda: F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        Rule("unknown_product", unknown_product),
        Rule("invalid_order_date", lambda: F.col("order_date").isNull()),
    ]


def with_reference_flag(df: DataFrame, reference: DataFrame, key: str, ref_key: str, flag: str) -> DataFrame:
    """Add ``flag``, non-NULL exactly when ``df[key]`` equals some ``reference[ref_key]``.

    A left join to the distinct reference keys: each row matches at most once,
    so no row is lost or repeated. Comparison is exact and a NULL key never
    matches. The planner broadcasts the key list when its estimated size is
    small and otherwise shuffles both sides; adaptive execution splits a
    skewed (hot) key partition on the order side.
    """
    keys = reference.select(F.col(ref_key).alias(flag)).where(F.col(flag).isNotNull()).distinct()
    return df.join(keys, df[key] == keys[flag], "left")


def tag_first_failure(df: DataFrame, rules: Sequence[Rule], reason_col: str = "reject_reason") -> DataFrame:
    """Add ``reason_col``: the reason of the first failing rule, NULL when all pass."""
    reason = F.coalesce(*[F.when(r.fails(), F.lit(r.reason)) for r in rules])
    return df.withColumn(reason_col, reason)


def tag_reject_reason(orders: DataFrame, catalog: DataFrame, allow_null_product: bool = False) -> DataFrame:
    """Tag each order row with its first failing rule; columns are otherwise unchanged."""
    flagged = with_reference_flag(orders, catalog, "product_id", "product_id", KNOWN_FLAG)
    tagged = tag_first_failure(flagged, order_rules(KNOWN_FLAG, allow_null_product))
    return tagged.select(*orders.columns, "reject_reason")


def failing_rule(orders: DataFrame, catalog: DataFrame | None, reason: str) -> DataFrame:
    """Rows failing one rule, judged on its own (a row may fail others too)."""
    df = orders
    if reason == "unknown_product":
        df = with_reference_flag(orders, catalog, "product_id", "product_id", KNOWN_FLAG)
    rule = next(r for r in order_rules(KNOWN_FLAG) if r.reason == reason)
    return df.where(rule.fails()).select(*orders.columns)


def clean_rows(tagged: DataFrame, reason_col: str = "reject_reason") -> DataFrame:
    return tagged.where(F.col(reason_col).isNull()).drop(reason_col)


def rejected_rows(tagged: DataFrame, reason_col: str = "reject_reason") -> DataFrame:
    return tagged.where(F.col(reason_col).isNotNull())


def batch_counts(tagged_delta: DataFrame, key: str = "order_id") -> DataFrame:
    """One pass over a tagged delta: rows, clean, rejected, distinct clean keys."""
    clean = F.col("reject_reason").isNull()
    return tagged_delta.agg(
        F.count(F.lit(1)).alias("delta_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(~clean).alias("rejected_rows"),
        F.count_distinct(F.when(clean, F.col(key))).alias("fact_rows"),
    ).withColumn("is_empty", F.col("delta_rows") == 0)


def rejection_rate(tagged: DataFrame, batch_col: str = "arrival_date", batch: Column | None = None) -> DataFrame:
    """Total, clean and rejected rows and the rejected share per batch.

    The batch defaults to the UTC arrival date of ``ingested_at``.
    """
    batch = utc_date("ingested_at") if batch is None else batch
    rejected = F.col("reject_reason").isNotNull()
    return (
        tagged.groupBy(batch.alias(batch_col))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(~rejected).alias("clean_rows"),
            F.count_if(rejected).alias("rejected_rows"),
        )
        .withColumn("rejected_share", F.try_divide(F.col("rejected_rows").cast("double"), F.col("total_rows")))
    )


def reason_breakdown(tagged: DataFrame, batch_col: str = "arrival_date", batch: Column | None = None) -> DataFrame:
    """Rejected rows per batch and reason; reasons that do not occur are absent."""
    batch = utc_date("ingested_at") if batch is None else batch
    return (
        rejected_rows(tagged)
        .groupBy(batch.alias(batch_col), F.col("reject_reason"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def quality_gate(metrics: DataFrame, threshold: float, batch_col: str = "arrival_date") -> DataFrame:
    """Flag batches whose rejected share is strictly above ``threshold``."""
    return metrics.select(
        batch_col,
        "rejected_share",
        (F.col("rejected_share") > F.lit(threshold)).alias("alert"),
    )


def rejection_rate_by_file(tagged: DataFrame) -> DataFrame:
    rejected = F.col("reject_reason").isNotNull()
    return (
        tagged.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(rejected).alias("rejected_rows"))
        .withColumn("rejected_share", F.try_divide(F.col("rejected_rows").cast("double"), F.col("total_rows")))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """NULLs, blank strings and distinct non-NULL values of every column.

    The table is unpivoted to (column, value) once and aggregated in two
    levels; the first level combines map-side, so a value held by a large
    share of rows costs no more than any other.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    instants = {f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"}

    def exact_text(c: str) -> Column:
        # Instants compare by their microseconds, whatever the session time zone.
        return F.unix_micros(F.col(c)).cast("string") if c in instants else F.col(c).cast("string")

    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    exact_text(c).alias("value"),
                    F.lit(c in text_cols).alias("is_text"),
                )
                for c in df.columns
            ]
        )
    )
    per_value = (
        df.select(cells.alias("cell"))
        .select("cell.*")
        .groupBy("column_name", "value", "is_text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(
            F.sum(F.when(F.col("is_text") & blank_after_whitespace_trim("value"), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )


def duplicate_deliveries(orders: DataFrame, key: str = "order_id", version_cols: Sequence[str] | None = None) -> DataFrame:
    """Keys delivered more than once, with how many distinct versions were sent."""
    version_cols = list(version_cols or ["customer_id", "customer_city", "product_id", "quantity", "order_date"])
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.struct(*version_cols)).alias("distinct_versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def resolved_rejections(tagged: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys whose first rejected delivery was later followed by a clean delivery.

    Two aggregations per key joined on the key; no row-level window, so a key
    with many deliveries is combined map-side.
    """
    keyed = tagged.where(F.col(key).isNotNull())
    first_reject = (
        keyed.where(F.col("reject_reason").isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct("ingested_at", "reject_reason"), F.col("ingested_at")).alias("r"))
        .select(key, F.col("r.ingested_at").alias("first_rejected_at"), F.col("r.reject_reason").alias("reject_reason"))
    )
    clean = keyed.where(F.col("reject_reason").isNull()).select(key, F.col("ingested_at").alias("_clean_at"))
    joined = first_reject.join(clean, key).where(F.col("_clean_at") > F.col("first_rejected_at"))
    return joined.groupBy(key, "first_rejected_at", "reject_reason").agg(F.min("_clean_at").alias("resolved_at"))


def quarantine_waits(tagged: DataFrame, key: str = "order_id") -> DataFrame:
    """(reject_reason, wait) of each key ever rejected: microseconds from its first rejected
    delivery to the next clean one, NULL while there is none."""
    rejected = F.when(F.col("reject_reason").isNotNull(), F.struct("ingested_at", "reject_reason"))
    first = tagged.where(F.col(key).isNotNull()).withColumn("_first", F.min(rejected).over(Window.partitionBy(key)))
    resolved = F.col("reject_reason").isNull() & (F.col("ingested_at") > F.col("_first.ingested_at"))
    return (
        first.where(F.col("_first").isNotNull())
        .groupBy(key, "_first").agg(F.min(F.when(resolved, F.col("ingested_at"))).alias("_at"))
        .select(F.col("_first.reject_reason").alias("reject_reason"),
                (F.unix_micros("_at") - F.unix_micros("_first.ingested_at")).alias("wait"))
    )


def wait_percentiles(waits: DataFrame, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Resolved and open keys per reason, and exact percentiles of the waits in hours.

    Waits are ranked in ranges over all tasks and the wanted ranks looked up,
    so no reason's waits meet in one task.
    """
    waits = materialize(waits)
    ranked = dense_keys(waits.where(F.col("wait").isNotNull()), ["reject_reason", "wait"], "rank")
    # One row a reason from here on.
    totals = materialize(waits.groupBy("reject_reason").agg(
        F.count("wait").alias("resolved_orders"), F.count_if(F.col("wait").isNull()).alias("open_orders")))
    before = F.coalesce(
        F.sum("resolved_orders").over(Window.orderBy("reject_reason").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = totals.withColumn("_before", before).where(F.col("resolved_orders") > 0).select(
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("percent"), F.expr(f"_before + (resolved_orders * {p} + 99) div 100").alias("rank"))
            for p in percents
        ])).alias("w")
    ).select("w.*")
    found = ranked.join(F.broadcast(wanted), "rank").groupBy("reject_reason").agg(
        *[(F.max(F.when(F.col("percent") == p, F.col("wait"))) / 3.6e9).alias(f"p{p}_hours") for p in percents])
    return totals.join(found, "reject_reason", "left").select(
        "reject_reason", "resolved_orders", "open_orders", *[f"p{p}_hours" for p in percents])


class QualityGateError(RuntimeError):
    """Raised when a gate set to abort finds a flagged batch."""


def raise_alerts(gate: DataFrame, abort: bool = False, batch_col: str = "arrival_date") -> DataFrame:
    """Log one alert per flagged batch; raise instead when ``abort`` is set.

    Flagged batches number at most one per batch (arrival day), so only that
    short list reaches the driver. Returns ``gate`` unchanged.
    """
    import logging

    log = logging.getLogger("starmart.quality")
    flagged = gate.where(F.col("alert")).select(batch_col, "rejected_share").orderBy(batch_col).collect()
    for row in flagged:
        log.warning("quality gate: batch %s rejected share %.4f above threshold", row[0], row[1])
    if abort and flagged:
        raise QualityGateError(f"{len(flagged)} batch(es) above the rejection threshold")
    return gate


def bursts(deliveries: DataFrame, minutes: int) -> DataFrame:
    """Runs of each ``source`` in which no delivery comes over ``minutes`` after the one before.

    Deliveries within the same stretch of ``minutes`` always belong together. So each
    source is first reduced to one row a stretch, and only those rows are put in order:
    a source with a third of all rows has no more of them than any other.
    """
    length = minutes * 60_000_000
    at = F.unix_micros("ingested_at")
    slots = deliveries.groupBy("source", F.floor(at / length).alias("slot"), "source_file").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    by_slot = slots.groupBy("source", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("source").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > length, F.lit(True))
    numbered = by_slot.withColumn("_starts", starts).select("source", "slot", F.count_if("_starts").over(in_order).alias("burst"))
    runs = slots.join(numbered, ["source", "slot"]).groupBy("source", "burst").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("deliveries"),
        F.count_distinct("source_file").alias("files"))
    silent = F.col("first") - F.lag("last").over(Window.partitionBy("source").orderBy("burst"))
    return runs.select(
        "source", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "deliveries",
        "files", (silent / 3_600_000_000).alias("silent_hours"))
