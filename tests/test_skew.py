"""Hot keys: salted joins give exactly the rows of plain joins, and a key holding
a third of all rows is found by the sketch."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import history, star
from starmart.operators.joins import frequent_values, salted_join


def _orders(spark, n=3000):
    rows = []
    for i in range(n):
        cust = "C_HOT" if i % 3 == 0 else f"C{i % 97:03d}"
        city = None if i % 11 == 0 else ["Austin", "Boston", "Austin "][i % 3]
        rows.append((i, cust, city, f"P{i % 7}", 1 + i % 4, dt.date(2024, 1, 1) + dt.timedelta(days=i % 400)))
    return spark.createDataFrame(
        rows, "order_id bigint, customer_id string, customer_city string, product_id string, quantity int, order_date date")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_third_of_rows_is_found_and_salting_changes_nothing(spark):
    orders = _orders(spark)
    hot = frequent_values(orders, "customer_id", 0.01)
    assert "C_HOT" in hot
    customers = star.dim_customer(orders)
    plain = star.attach_customer_keys(orders, customers, [])
    salted = star.attach_customer_keys(orders, customers, hot)
    assert _rows(plain) == _rows(salted)
    assert salted.count() == orders.count()


def test_salted_left_join_keeps_unmatched_rows(spark):
    big = spark.createDataFrame([(1, "H"), (2, "H"), (3, "X"), (4, None)], "id bigint, k string")
    small = spark.createDataFrame([("H", 10), ("Y", 20)], "k2 string, v int")
    out = salted_join(big, small, keys=[("k", "k2")], hot_col=("k", "k2"), hot_values=["H"], spread_by=["id"],
                      how="left", salts=4)
    assert _rows(out.select("id", "v")) == _rows(spark.createDataFrame(
        [(1, 10), (2, 10), (3, None), (4, None)], "id bigint, v int"))


def test_as_of_join_with_a_hot_key_equals_a_range_join(spark):
    orders = _orders(spark)
    obs = orders.groupBy("customer_id", F.col("order_date").alias("date")).agg(
        F.max_by("customer_city", "order_id").alias("city"))
    hist = history.history_from_observations(obs)
    facts = orders.select("order_id", "customer_id", "order_date")
    plain = facts.join(hist, "customer_id").where("effective_date <= order_date AND (expiry_date IS NULL OR order_date < expiry_date)")
    columns = ["order_id", "customer_id", "order_date", "customer_key", "city"]
    assert _rows(history.as_of_join(facts, hist, "customer_id", "order_date", ["customer_key", "city"]).select(columns)) == _rows(plain.select(columns))


def test_copies_follow_the_share_of_each_hot_key(spark):
    """With 2,000 shuffle partitions, 60 hot keys must not be copied 2,000 times each."""
    orders = spark.range(60_000).selectExpr("IF(id % 3 = 0, 'C_HOT', 'C' || id % 59) AS customer_id", "id % 2 AS product_id")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        hot = star.hot_keys(orders)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(hot["customer_id"]) == 60 and sum(hot["customer_id"].values()) <= 4 * 2000
    assert 1000 <= hot["customer_id"]["C_HOT"] <= 2000 and hot["customer_id"]["C1"] <= 64
    assert set(hot["product_id"]) == {0, 1}
