"""Type 2 (versioned) dimensions: seeding, change detection, snapshot merges,
histories derived from observations, point-in-time joins and integrity checks.

A version is valid on the half-open range ``[effective_date, expiry_date)``;
a NULL expiry means open. Merges are set-based: per business key, windows over
that key's observations (at most one per snapshot date) replace the
row-by-row loop, so the work is spread over all customers at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import dense_keys, max_key

VERSION_COLUMNS = ["customer_key", "customer_id", "city", "segment", "effective_date", "expiry_date", "is_current"]
HISTORY_COLUMNS = "customer_key bigint, customer_id string, city string, effective_date date, expiry_date date, is_current boolean"
FAR_FUTURE = "9999-12-31"


class EarlierLoadError(ValueError):
    """A load is dated before a version it would end."""


def latest_snapshot_rows(snapshots: DataFrame, key: str = "customer_id", date_col: str = "snapshot_date") -> DataFrame:
    """One row per (snapshot date, key): the latest extracted; ties by the greatest
    city, segment, then email (NULL lowest). Rows without a key are dropped."""
    w = Window.partitionBy(date_col, key).orderBy(
        F.col("extracted_at").desc(),
        F.col("city").desc_nulls_last(),
        F.col("segment").desc_nulls_last(),
        F.col("email").desc_nulls_last(),
    )
    return (
        snapshots.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def initialize(dim: DataFrame, load_date: str) -> DataFrame:
    """Every row becomes a current version effective on ``load_date``, with no expiry."""
    return dim.withColumns(
        {
            "effective_date": F.lit(load_date).cast("date"),
            "expiry_date": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )


def split_parts(versions: DataFrame, flag: str = "is_current") -> DataFrame:
    """Label each row 'current', 'history' or 'invalid' (NULL flag); no row is lost."""
    part = F.when(F.col(flag), "current").when(~F.col(flag), "history").otherwise("invalid")
    return versions.withColumn("part", part)


def corrupt_keys(target: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys with a NULL current flag or two or more current rows."""
    return (
        target.groupBy(key)
        .agg(
            F.count_if(F.col("is_current").isNull()).alias("null_flags"),
            F.count_if(F.col("is_current")).alias("current_rows"),
        )
        .where((F.col("null_flags") > 0) | (F.col("current_rows") >= 2))
    )


def change_status(target: DataFrame, incoming: DataFrame, key: str = "customer_id", tracked: str = "city") -> DataFrame:
    """Classify every key as new, absent, unchanged, changed or conflict.

    Current target rows are reduced to one row per key (their count and, when
    single, their tracked value) and full-outer joined to the incoming rows.
    """
    current = (
        target.where(F.col("is_current"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.first(tracked).alias("_old"))
    )
    inc = incoming.select(F.col(key).alias("_ikey"), F.col(tracked).alias("_new"), F.lit(True).alias("_seen"))
    j = current.join(inc, current[key] == inc["_ikey"], "full_outer")
    status = (
        F.when(F.col("_n") >= 2, "conflict")
        .when(F.col("_n").isNull(), "new")
        .when(F.col("_seen").isNull(), "absent")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged")
        .otherwise("changed")
    )
    return j.select(
        F.coalesce(F.col(key), F.col("_ikey")).alias(key),
        status.alias("status"),
        F.when(F.col("_n") == 1, F.col("_old")).alias(f"old_{tracked}"),
        F.col("_new").alias(f"new_{tracked}"),
    )


def merge_snapshots(
    target: DataFrame,
    snapshots: DataFrame,
    key: str = "customer_id",
    tracked: Sequence[str] = ("city",),
    carried: Sequence[str] = ("segment",),
    date_col: str = "snapshot_date",
    key_col: str = "customer_key",
) -> DataFrame:
    """Apply snapshots (one row per key and date) to a versioned table, dates in order.

    Per key, the current version's tracked values come first, then the key's
    snapshot rows by date; a row starts a version when there is no earlier
    state or a tracked value differs (NULL equal to NULL). This is the result
    of merging the snapshots one date after another, computed in one pass.
    New versions take tracked and carried values from the snapshot; keys go
    above the target's maximum, ranked by (date, key). The expired current
    version ends on the first new version's date. Keys with a corrupt target
    (NULL flag or several current rows) pass through and their snapshot rows
    are ignored; expired rows always pass through. Raises ``EarlierLoadError`` if a
    snapshot row is dated before its key's current version.
    """
    tracked, carried = list(tracked), list(carried)
    bad = corrupt_keys(target, key).select(key)
    healthy_target = target.join(bad, key, "left_anti")
    incoming = snapshots.join(bad, key, "left_anti")
    since = healthy_target.where(F.col("is_current")).select(key, "effective_date")
    if early := incoming.join(since, key).where(F.col(date_col) < F.col("effective_date")).select(key, date_col).first():
        raise EarlierLoadError(f"{key} {early[0]} has a current version later than the snapshot of {early[1]}")

    state = healthy_target.where(F.col("is_current")).select(
        key, *tracked, *[F.lit(None).cast(incoming.schema[c].dataType).alias(c) for c in carried],
        F.lit(None).cast("date").alias("_date"), F.lit(0).alias("_stage"),
    )
    observed = incoming.select(key, *tracked, *carried, F.col(date_col).alias("_date"), F.lit(1).alias("_stage"))
    seq = state.unionByName(observed)
    w = Window.partitionBy(key).orderBy("_stage", "_date")
    same = F.lit(True)
    for c in tracked:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = (
        seq.withColumn("_has_prev", F.lag("_stage").over(w).isNotNull())
        .withColumn("_same", same)
        .where((F.col("_stage") == 1) & (~F.col("_has_prev") | ~F.col("_same")))
    )
    wv = Window.partitionBy(key).orderBy("_date")
    fresh = starts.select(
        key,
        *tracked,
        *carried,
        F.col("_date").alias("effective_date"),
        F.lead("_date").over(wv).alias("expiry_date"),
        F.lead("_date").over(wv).isNull().alias("is_current"),
    )
    start = max_key(target, key_col)
    fresh = dense_keys(fresh, ["effective_date", key], key_col, start=start)

    first_new = fresh.groupBy(key).agg(F.min("effective_date").alias("_first_new"))
    current = healthy_target.where(F.col("is_current")).join(first_new, key, "left")
    expired_or_kept = current.select(
        *[c for c in target.columns if c not in ("expiry_date", "is_current")],
        F.coalesce(F.col("_first_new"), F.col("expiry_date")).alias("expiry_date"),
        F.col("_first_new").isNull().alias("is_current"),
    )
    history = healthy_target.where(~F.col("is_current"))
    corrupt_rows = target.join(bad, key, "left_semi")
    cols = target.columns
    missing = [F.lit(None).cast(target.schema[c].dataType).alias(c) for c in cols if c not in fresh.columns]
    fresh = fresh.select(*[c for c in fresh.columns if c in cols], *missing)
    return (
        history.select(*cols)
        .unionByName(expired_or_kept.select(*cols))
        .unionByName(fresh.select(*cols))
        .unionByName(corrupt_rows.select(*cols))
    )


def merge_delivery(
    target: DataFrame, incoming: DataFrame, key: str, tracked: Sequence[str], load_date: str
) -> tuple[DataFrame, DataFrame]:
    """Merge one delivery (one row per key) into a versioned table without a surrogate key.

    New keys and changed tracked values (NULL equal to NULL) start a version on
    ``load_date`` and expire the current one. A change is refused where the
    current version starts after ``load_date``. Keys with several current
    rows or a NULL current flag stay as they are. Returns the merged table and
    the refused rows of the delivery.
    """
    day = F.lit(load_date).cast("date")
    columns = [c for c in target.columns if c not in ("effective_date", "expiry_date", "is_current")]
    incoming = incoming.select(*columns).join(corrupt_keys(target, key).select(key), key, "left_anti")
    new = incoming.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
    old = target.select(F.when(F.col("is_current"), F.col(key)).alias("_old_key"), F.struct(*target.columns).alias("_old"))
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    changed = F.col("_old").isNotNull() & F.col("_new").isNotNull() & changed
    joined = old.join(new, F.col("_old_key") == F.col("_key"), "full_outer").withColumn(
        "_status",
        F.when(F.col("_old").isNull(), "new").when(changed & (F.col("_old.effective_date") > day), "refused")
        .when(changed, "changed").otherwise("kept"),
    )

    def row(source: str, expiry: Column, current: Column, effective: Column) -> Column:
        given = {"effective_date": effective, "expiry_date": expiry, "is_current": current}
        return F.struct(*[given.get(c, F.col(f"{source}.{c}") if c in columns else None).alias(c) for c in target.columns])

    expired = row("_old", day, F.lit(False), F.col("_old.effective_date"))
    as_it_was = row("_old", F.col("_old.expiry_date"), F.col("_old.is_current"), F.col("_old.effective_date"))
    started = row("_new", F.lit(None).cast("date"), F.lit(True), day)
    rows = (
        F.when(F.col("_status") == "new", F.array(started))
        .when(F.col("_status") == "changed", F.array(expired, started))
        .otherwise(F.array(as_it_was))
    )
    merged = joined.select(F.explode(rows).alias("_row")).select("_row.*")
    return merged, joined.where(F.col("_status") == "refused").select("_new.*")


def applied_changes(versions: DataFrame, opened_on: Column, closed_on: Column) -> DataFrame:
    """Versions as the dates that opened and closed them left them, with that date as ``applied_on``.

    A NULL date gives no row. :func:`state_after` reads the table of any date back.
    """
    dated = versions.withColumns({"_opened": opened_on, "_closed": closed_on})
    as_opened = {"expiry_date": F.lit(None).cast("date"), "is_current": F.lit(True), "applied_on": F.col("_opened")}
    columns = [*versions.columns, "applied_on"]
    opened = dated.where(F.col("_opened").isNotNull()).withColumns(as_opened).select(*columns)
    return opened.unionByName(
        dated.where(F.col("_closed").isNotNull()).withColumn("applied_on", F.col("_closed")).select(*columns))


def merge_changes(base: DataFrame, merged: DataFrame, key_col: str = "customer_key") -> DataFrame:
    """The rows of ``base`` (no ``applied_on``) and what each snapshot date merged into it changed."""
    was = base.select(F.col(key_col).alias("_key"), F.col("is_current").alias("_was"))
    row = merged.join(was, merged[key_col] == was["_key"], "left")
    fresh = F.col("_key").isNull()
    changes = applied_changes(
        row, F.when(fresh, F.col("effective_date")),
        F.when(~F.col("is_current") & (fresh | F.col("_was")), F.col("expiry_date")),
    )
    stored = base.select(*merged.columns, F.lit(None).cast("date").alias("applied_on"))
    return stored.unionByName(changes.select(*stored.columns))


def state_after(changes: DataFrame, day: str, key_col: str = "customer_key") -> DataFrame:
    """The versioned table as it stood after ``day`` was applied."""
    seen = changes.where(F.col("applied_on").isNull() | (F.col("applied_on") <= F.lit(day).cast("date")))
    w = Window.partitionBy(key_col).orderBy(F.col("applied_on").desc_nulls_last(), F.col("is_current"))
    return seen.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop(
        "_rn", "applied_on", "applied_month")


def history_from_observations(
    observations: DataFrame,
    key: str = "customer_id",
    value: str = "city",
    date_col: str = "date",
    key_col: str = "customer_key",
) -> DataFrame:
    """Versions from dated observations (one per key and date): a version starts
    wherever the value differs from the previous observation (NULL equal to NULL).
    Keys are ranked by (key, effective date); A → B → A gives three versions."""
    w = Window.partitionBy(key).orderBy(date_col)
    prev_seen = F.lag(date_col).over(w).isNotNull()
    same = F.lag(value).over(w).eqNullSafe(F.col(value))
    starts = observations.withColumn("_start", ~(prev_seen & same)).where(F.col("_start"))
    wv = Window.partitionBy(key).orderBy(date_col)
    versions = starts.select(
        key,
        value,
        F.col(date_col).alias("effective_date"),
        F.lead(date_col).over(wv).alias("expiry_date"),
        F.lead(date_col).over(wv).isNull().alias("is_current"),
    )
    keyed = dense_keys(versions, [key, "effective_date"], key_col)
    return keyed.select(key_col, key, value, "effective_date", "expiry_date", "is_current")


def extend_history(stored: DataFrame, observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The city history after one more day of observations (customer_id, date, city; one per customer and date).

    Observations dated before their customer's current version are late and change
    nothing. Of the others, in date order, each whose city differs from the one before
    starts a version and ends the previous one on its date. New versions are keyed
    above the stored maximum, by customer and date. Returns the whole table and the
    late observations.
    """
    seen = observations.select("customer_id").distinct()
    current = stored.where(F.col("is_current")).join(seen, "customer_id", "left_semi").select(
        "customer_id", F.col("effective_date").alias("date"), "city", F.lit(0).alias("_stage"))
    customer = Window.partitionBy("customer_id")
    since = F.max(F.when(F.col("_stage") == 0, F.col("date"))).over(customer)
    states = current.unionByName(observations.select("customer_id", "date", "city", F.lit(1).alias("_stage"))).withColumn("_since", since)
    is_late = F.coalesce(F.col("date") < F.col("_since"), F.lit(False))
    w = customer.orderBy("_stage", "date")
    starts = states.where(~is_late).withColumn(
        "_same", F.lag("_stage").over(w).isNotNull() & F.lag("city").over(w).eqNullSafe(F.col("city"))
    ).where((F.col("_stage") == 1) & ~F.col("_same"))
    following = F.lead("date").over(customer.orderBy("date"))
    versions = starts.select("customer_id", "city", F.col("date").alias("effective_date"), following.alias("expiry_date"),
                             following.isNull().alias("is_current"))
    keyed = dense_keys(versions, ["customer_id", "effective_date"], "customer_key", start=max_key(stored, "customer_key"))
    ended = keyed.groupBy("customer_id").agg(F.min("effective_date").alias("_ended"))
    closes = F.col("is_current") & F.col("_ended").isNotNull()
    kept = stored.join(ended, "customer_id", "left").select(
        *[c for c in stored.columns if c not in ("expiry_date", "is_current")],
        F.when(closes, F.col("_ended")).otherwise(F.col("expiry_date")).alias("expiry_date"),
        (F.col("is_current") & ~closes).alias("is_current"),
    )
    late = states.where((F.col("_stage") == 1) & is_late).select("customer_id", "city", F.col("date").alias("order_date"))
    return kept.select(*stored.columns).unionByName(keyed.select(*stored.columns)), late


def valid_on(eff: Column, exp: Column, d: Column) -> Column:
    """``d`` lies in the half-open range [eff, exp); a NULL expiry is open."""
    return (eff <= d) & (exp.isNull() | (d < exp))


def carry_versions(points: DataFrame, versions: DataFrame, key: str, date_col: str, version_cols: Sequence[str]) -> DataFrame:
    """``points`` with a struct column ``version``: the version of their key valid on their date, or NULL.

    The points are merged into their key's version starts, and one pass in date order
    carries the version started last. Where a version ends inside an older one, that
    one is taken up again. Several versions on a date: the latest effective date wins,
    then the highest value of the first of ``version_cols``. Each key's points pass
    through one task, so give one row per key and date; :func:`as_of_join` takes facts.
    """
    version = F.struct("effective_date", *version_cols, "expiry_date")
    usable = versions.where(
        F.col(key).isNotNull() & (F.col("expiry_date").isNull() | (F.col("expiry_date") > F.col("effective_date")))
    ).select(F.col(key).alias("_key"), F.col("effective_date").alias("_date"), version.alias("_version"))
    per_key = Window.partitionBy("_key")
    end = F.coalesce("_version.expiry_date", F.lit(FAR_FUTURE).cast("date"))
    older = F.max(end).over(per_key.orderBy("_version").rowsBetween(Window.unboundedPreceding, -1))
    inner_ends = usable.select("_key", F.col("_version.expiry_date").alias("_date"), older.alias("_older")).where(
        F.col("_date") < F.col("_older"))
    resumed = inner_ends.select("_key", "_date").join(usable.select("_key", "_version"), "_key").where(
        valid_on(F.col("_version.effective_date"), F.col("_version.expiry_date"), F.col("_date"))
    ).groupBy("_key", "_date").agg(F.max("_version").alias("_version"))
    asked = points.select(F.col(key).alias("_key"), F.col(date_col).alias("_date"), F.struct(*points.columns).alias("_point"))
    timeline = usable.unionByName(resumed).unionByName(asked, allowMissingColumns=True)
    is_point = F.col("_point").isNotNull()
    w = per_key.orderBy("_date", is_point, "_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.select("_date", "_point", F.last("_version", ignorenulls=True).over(w).alias("_version")).where(is_point)
    return carried.select("_point.*", F.when(F.col("_date") < end, F.col("_version")).alias("version"))


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, date_col: str, version_cols: Sequence[str], how: str = "inner",
    asked: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the version of its key valid on its date; see :func:`carry_versions` for ties.

    Versions are found once per key and date. Facts then join on both, so those of a
    key with a large share of all rows spread over as many tasks as they have dates,
    and no version is copied for them. ``asked`` may name a table with the keys and dates
    of all facts that is cheaper to read than the facts themselves.
    """
    asked = (facts if asked is None else asked).select(F.col(key).alias("_key"), F.col(date_col).alias("_date")).na.drop().distinct()
    found = carry_versions(asked, versions.withColumnRenamed(key, "_key"), "_key", "_date", version_cols).where("version IS NOT NULL")
    joined = facts.join(found, (facts[key] == found["_key"]) & (facts[date_col] == found["_date"]), how)
    return joined.select(
        *[facts[c] for c in facts.columns], *[found[f"version.{c}"].alias(c) for c in version_cols],
        found["version.effective_date"].alias("version_effective_date"))


def valid_versions_on(versions: DataFrame, day: str) -> DataFrame:
    """Versions whose range contains ``day``, whatever their current flag."""
    d = F.lit(day).cast("date")
    return versions.where(valid_on(F.col("effective_date"), F.col("expiry_date"), d))


def integrity_violations(versions: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per key and broken rule, the number of the key's rows involved.

    Overlaps are found by a sweep in effective-date order: a row overlaps an
    earlier one when it starts before the furthest end seen so far, and a
    later one when the next start falls before its own end. No pairs are
    formed, so a key with many versions costs one sort of its rows.
    """
    far = F.lit(FAR_FUTURE).cast("date")
    flag = F.col("is_current")
    simple = versions.groupBy(key).agg(
        F.count_if(flag).alias("multiple_current"),
        F.count_if(flag.isNull()).alias("null_current_flag"),
        F.count_if(flag & F.col("expiry_date").isNotNull()).alias("current_with_expiry"),
        F.count_if(~flag & F.col("expiry_date").isNull()).alias("expired_without_expiry"),
        F.count_if(F.col("expiry_date") < F.col("effective_date")).alias("inverted_range"),
    )
    rules = ["multiple_current", "null_current_flag", "current_with_expiry", "expired_without_expiry", "inverted_range"]
    stacked = simple.select(
        key,
        F.explode(F.array(*[F.struct(F.lit(r).alias("violation"), F.col(r).alias("row_count")) for r in rules])).alias("v"),
    ).select(key, "v.violation", "v.row_count")
    stacked = stacked.where(
        F.when(F.col("violation") == "multiple_current", F.col("row_count") >= 2).otherwise(F.col("row_count") > 0)
    )

    ranged = versions.where(F.col("expiry_date").isNull() | (F.col("expiry_date") > F.col("effective_date")))
    w = Window.partitionBy(key).orderBy("effective_date", "customer_key")
    end = F.coalesce(F.col("expiry_date"), far)
    swept = ranged.select(
        key,
        F.col("effective_date"),
        end.alias("_end"),
        F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_end"),
        F.lead("effective_date").over(w).alias("_next_start"),
    )
    involved = (F.col("effective_date") < F.col("_prev_end")) | (F.col("_next_start") < F.col("_end"))
    overlaps = (
        swept.where(involved)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(key, F.lit("overlapping_ranges").alias("violation"), "row_count")
    )
    return stacked.unionByName(overlaps)


def change_runs(versions: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Per key with two or more versions: versions, distinct values (NULL counted)
    and whether a value recurs after a different one came between."""
    w = Window.partitionBy(key).orderBy(*order)
    run_start = F.lag(F.lit(1)).over(w).isNull() | ~F.lag(value).over(w).eqNullSafe(F.col(value))
    marked = versions.withColumn("_run_start", run_start)
    per_key = marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct(value)).alias("distinct_cities"),
        F.count_if("_run_start").alias("_runs"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        key, "versions", "distinct_cities", (F.col("_runs") > F.col("distinct_cities")).alias("returned")
    )


def price_history(catalog: DataFrame, key: str = "product_id", ts: str = "updated_at", value: str = "unit_price",
                  carried: Sequence[str] = ("product_name", "category")) -> DataFrame:
    """Type 2 history of a value from repeated records: a version starts wherever
    the value differs from the previous record's (NULL equal to NULL)."""
    rows = catalog.select(key, ts, value, *carried).distinct()
    w = Window.partitionBy(key).orderBy(ts)
    start = F.lag(ts).over(w).isNull() | ~F.lag(value).over(w).eqNullSafe(F.col(value))
    kept = rows.withColumn("_start", start).where(F.col("_start"))
    return kept.select(
        key,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(w).alias("valid_to"),
        value,
        *carried,
        F.lead(ts).over(w).isNull().alias("is_current"),
    )


def rebuild_for_late_observations(
    master: DataFrame,
    observations: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the histories that late observations contradict.

    ``observations`` hold (customer_id, date, city, arrived), one per customer and
    date. An observation is late when it is dated before the version that was
    current on the day it arrived; it contradicts the history when its city differs from
    the version valid on its date (NULL equal to NULL) or no version covers
    it. Each affected customer's timeline — its versions' starts plus the
    contradicting observations, an observation after a version starting the
    same day — is turned back into versions wherever the city changes; the
    new versions take keys above the stored maximum, ranked by (customer,
    effective date), and carry the segment of the version they fall in.
    Customers with a corrupt current flag are left alone. Returns the full
    rebuilt table and the affected customer ids.
    """
    bad = corrupt_keys(master).select("customer_id")
    healthy = master.join(bad, "customer_id", "left_anti")
    late = as_of_join(observations, healthy, "customer_id", "arrived", ["customer_key"]).where(F.col("date") < F.col("version_effective_date")).select("customer_id", "date", "city")
    placed = as_of_join(
        late.withColumnRenamed("city", "obs_city"), healthy, "customer_id", "date",
        ["customer_key", "city", "segment"], how="left",
    )
    contradicting = placed.where(F.col("customer_key").isNull() | ~F.col("obs_city").eqNullSafe(F.col("city")))
    affected = contradicting.select("customer_id").distinct()
    starts = healthy.join(affected, "customer_id", "left_semi").select(
        "customer_id", F.col("effective_date").alias("date"), "city", "segment", F.lit(0).alias("_stage"),
        "customer_key",
    )
    obs = contradicting.select(
        "customer_id", "date", F.col("obs_city").alias("city"), "segment", F.lit(1).alias("_stage"),
        F.lit(None).cast("bigint").alias("customer_key"),
    )
    timeline = starts.unionByName(obs)
    w = Window.partitionBy("customer_id").orderBy("date", "_stage", "customer_key")
    same = F.lag("city").over(w).eqNullSafe(F.col("city")) & F.lag("date").over(w).isNotNull()
    kept = timeline.withColumn("_same", same).where(~F.col("_same"))
    wv = Window.partitionBy("customer_id").orderBy("date", "_stage", "customer_key")
    versions = kept.select(
        "customer_id", "city", "segment", F.col("date").alias("effective_date"),
        F.lead("date").over(wv).alias("expiry_date"), F.lead("date").over(wv).isNull().alias("is_current"),
    )
    keyed = dense_keys(versions, ["customer_id", "effective_date", "city"], "customer_key", start=max_key(master, "customer_key"))
    untouched = master.join(affected, "customer_id", "left_anti")
    return untouched.unionByName(keyed.select(*master.columns)), affected
