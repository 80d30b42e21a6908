"""Type 2 history: reference SQL for single steps, a stepwise brute force for merges."""

import datetime as dt
import random

import pandas as pd
import pytest

from starmart.operators import history
from starmart.plans import history_jobs as h
from starmart.sources import tables
from tests.brute_force import merge_snapshots_stepwise
from tests.oracle import assert_same

CASES = [
    (h.snapshot_dedup, h.SNAPSHOT_DEDUP_SQL),
    (h.scd2_initialize, h.SCD2_INITIALIZE_SQL),
    (h.scd2_current_and_history, h.SCD2_CURRENT_AND_HISTORY_SQL),
    (h.scd2_change_detection, h.SCD2_CHANGE_DETECTION_SQL),
    (h.scd2_merge, h.SCD2_MERGE_SQL),
    (h.scd2_customer_history, h.SCD2_CUSTOMER_HISTORY_SQL),
    (h.point_in_time_join, h.POINT_IN_TIME_JOIN_SQL),
    (h.fact_sales_versioned, h.FACT_SALES_VERSIONED_SQL),
    (h.scd2_integrity_check, h.SCD2_INTEGRITY_CHECK_SQL),
    (h.dimension_as_of, h.DIMENSION_AS_OF_SQL),
    (h.product_price_history, h.PRODUCT_PRICE_HISTORY_SQL),
    (h.scd2_snapshot_merge_job, h.SCD2_SNAPSHOT_MERGE_JOB_SQL),
    (h.customer_moves, h.CUSTOMER_MOVES_SQL),
    (h.scd2_city_segment_history, h.SCD2_CITY_SEGMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_snapshot_job_equals_stepwise_merges(spark, request, folder):
    base = request.getfixturevalue(folder)
    versions = pd.read_parquet(f"{base}/customer_versions.parquet")
    snaps = h.snapshot_dedup(spark, base).toPandas()
    expected = sorted(merge_snapshots_stepwise(versions, snaps), key=lambda r: r[0])
    got = sorted((tuple(r) for r in h.scd2_snapshot_merge_job(spark, base).collect()), key=lambda r: r[0])
    assert len(got) == len(expected)
    assert got == expected


def test_any_snapshot_date_can_be_read_back(spark, odd):
    versions = pd.read_parquet(f"{odd}/customer_versions.parquet")
    snaps = h.snapshot_dedup(spark, odd).toPandas()
    changes = history.merge_changes(tables.customer_versions(spark, odd), h.merged_customer_history(spark, odd)).cache()
    for day in ("2022-12-31", "2023-04-01", "2025-07-15"):
        until = snaps[snaps["snapshot_date"] <= dt.date.fromisoformat(day)]
        expected = sorted(merge_snapshots_stepwise(versions, until), key=lambda r: r[0])
        assert sorted(map(tuple, history.state_after(changes, day).collect()), key=lambda r: r[0]) == expected, day


def _versions(spark, rows):
    return spark.createDataFrame(
        rows, "customer_key bigint, customer_id string, city string, segment string, "
              "effective_date date, expiry_date date, is_current boolean")


def _snaps(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date date, customer_id string, city string, segment string")


D = dt.date


def test_merge_cases(spark):
    target = _versions(spark, [
        (1, "C1", "Austin", "consumer", D(2022, 1, 1), None, True),
        (2, "C2", "Boston", "consumer", D(2022, 1, 1), None, True),
        (3, "C3", None, "consumer", D(2022, 1, 1), None, True),
        (4, "C4", "Old", "consumer", D(2021, 1, 1), D(2022, 1, 1), False),
        (5, "C5", "X", "consumer", D(2022, 1, 1), None, True),
        (6, "C5", "Y", "consumer", D(2022, 2, 1), None, True),
    ])
    snaps = _snaps(spark, [
        (D(2023, 1, 1), "C1", "Austin", "business"),
        (D(2023, 1, 1), "C2", "Denver", "consumer"),
        (D(2023, 1, 1), "C3", None, "consumer"),
        (D(2023, 1, 1), "C4", "New", "consumer"),
        (D(2023, 1, 1), "C5", "Z", "consumer"),
        (D(2023, 1, 1), "C6", "Paris", "staff"),
        (D(2023, 2, 1), "C2", "Boston", "consumer"),
        (D(2023, 3, 1), "C2", "Boston", "consumer"),
    ])
    out = {r.customer_key: r for r in history.merge_snapshots(target, snaps).collect()}
    assert out[1].is_current and out[1].segment == "consumer"
    assert (out[2].expiry_date, out[2].is_current) == (D(2023, 1, 1), False)
    assert out[3].is_current
    assert not out[4].is_current
    assert out[5].is_current and out[6].is_current
    fresh = sorted((r for r in out.values() if r.customer_key > 6), key=lambda r: r.customer_key)
    assert [(r.customer_key, r.customer_id, r.city) for r in fresh] == [
        (7, "C2", "Denver"), (8, "C4", "New"), (9, "C6", "Paris"), (10, "C2", "Boston")]
    assert (fresh[0].expiry_date, fresh[0].is_current) == (D(2023, 2, 1), False)
    assert fresh[3].is_current and fresh[3].expiry_date is None


def test_history_from_observations_a_b_a(spark):
    obs = spark.createDataFrame(
        [("C1", D(2024, 1, 1), "A"), ("C1", D(2024, 1, 2), "A"), ("C1", D(2024, 1, 3), "B"),
         ("C1", D(2024, 1, 4), None), ("C1", D(2024, 1, 5), None), ("C1", D(2024, 1, 6), "A")],
        "customer_id string, date date, city string")
    rows = history.history_from_observations(obs).orderBy("customer_key").collect()
    assert [(r.city, r.effective_date.day, r.expiry_date and r.expiry_date.day, r.is_current) for r in rows] == [
        ("A", 1, 3, False), ("B", 3, 4, False), (None, 4, 6, False), ("A", 6, None, True)]


def test_as_of_join_boundaries_and_open_ranges(spark):
    versions = _versions(spark, [
        (1, "C1", "A", "s", D(2020, 1, 1), D(2024, 3, 1), False),
        (2, "C1", "B", "s", D(2024, 3, 1), None, True),
        (3, "C2", "E", "s", D(2024, 1, 1), D(2024, 1, 1), False),
    ])
    facts = spark.createDataFrame(
        [(1, "C1", D(2024, 2, 29)), (2, "C1", D(2024, 3, 1)), (3, "C1", D(2030, 1, 1)),
         (4, "C2", D(2024, 1, 1)), (5, "C1", D(2019, 12, 31))],
        "order_id bigint, customer_id string, order_date date")
    out = {r.order_id: r.city for r in history.as_of_join(
        facts, versions, "customer_id", "order_date", ["customer_key", "city"], how="left").collect()}
    assert out == {1: "A", 2: "B", 3: "B", 4: None, 5: None}


def test_as_of_join_equals_a_search_of_all_versions(spark):
    """Overlapping, repeated, inverted and open ranges, ties, NULLs and one key with most facts."""
    rnd = random.Random(5)

    def day():
        return D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(60))

    versions = [(k, rnd.choice(["C1", "C1", "C2", "C3", None]), f"city{k % 7}", "s", day(), rnd.choice([None, day(), day(), day()]), False)
                for k in range(60)]
    facts = [(i, rnd.choice(["C1", "C1", "C1", "C2", "C3", "C4", None]), rnd.choice([None, *[day() for _ in range(9)]]))
             for i in range(600)]
    expected = {}
    for order, customer, date in facts:
        valid = [(v[4], v[0], v[2]) for v in versions if customer and date and v[1] == customer and v[4] <= date
                 and (v[5] is None or date < v[5])]
        expected[order] = max(valid, default=(None, None, None))
    facts_df = spark.createDataFrame(facts, "order_id bigint, customer_id string, order_date date")
    args = (facts_df, _versions(spark, versions), "customer_id", "order_date", ["customer_key", "city"])
    rows = history.as_of_join(*args, how="left").collect()
    assert len(rows) == len(facts)
    assert {r.order_id: (r.version_effective_date, r.customer_key, r.city) for r in rows} == expected
    assert {r.order_id for r in history.as_of_join(*args).collect()} == {i for i, v in expected.items() if v[0]}


def test_integrity_overlaps_without_pairs(spark):
    versions = _versions(spark, [
        (1, "C1", "A", "s", D(2020, 1, 1), D(2021, 1, 1), False),
        (2, "C1", "B", "s", D(2020, 6, 1), D(2020, 7, 1), False),
        (3, "C1", "C", "s", D(2021, 1, 1), None, True),
        (4, "C1", "D", "s", D(2022, 1, 1), D(2022, 1, 1), False),
        (5, "C2", "A", "s", D(2020, 1, 1), None, True),
        (6, "C2", "B", "s", D(2020, 1, 1), None, True),
    ])
    got = {(r.customer_id, r.violation): r.row_count for r in history.integrity_violations(versions).collect()}
    assert got[("C1", "overlapping_ranges")] == 2
    assert got[("C2", "overlapping_ranges")] == 2
    assert got[("C2", "multiple_current")] == 2


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_merged_history_is_well_formed_outside_corrupt_customers(spark, request, folder):
    base = request.getfixturevalue(folder)
    from starmart.sources import tables

    corrupt = {r.customer_id for r in history.corrupt_keys(tables.customer_versions(spark, base)).collect()}
    legacy_broken = {r.customer_id for r in history.integrity_violations(tables.customer_versions(spark, base)).collect()}
    merged = h.scd2_snapshot_merge_job(spark, base)
    broken = {r.customer_id for r in history.integrity_violations(merged).collect()}
    assert broken <= corrupt | legacy_broken
    current = merged.where("is_current").groupBy("customer_id").count().where("count <> 1").collect()
    assert {r.customer_id for r in current} <= corrupt


def test_derived_history_breaks_no_rule(spark, odd):
    assert h.scd2_customer_history(spark, odd).transform(history.integrity_violations).count() == 0
