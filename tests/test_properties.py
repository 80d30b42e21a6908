"""Property-based checks of the building blocks against plain Python."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import csv_fields
from starmart.operators.keys import dense_keys
from tests.brute_force import split_csv

TEXT = st.text(alphabet=string.ascii_letters + "é Ωß\t,\"", max_size=6)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.text(alphabet="ab é\U0001F600", max_size=3), st.one_of(st.none(), TEXT)),
                unique=True, max_size=40))
def test_dense_keys_rank_in_code_point_order(spark, pairs):
    df = spark.createDataFrame(pairs, "customer_id string, city string")
    expected = sorted(pairs, key=lambda p: (p[0].encode("utf-8"), p[1] is not None, (p[1] or "").encode("utf-8")))
    for bounded in (False, True):
        keyed = dense_keys(df, ["customer_id", "city"], "k", partitions=3, bounded=bounded)
        got = [(r.customer_id, r.city) for r in keyed.orderBy("k").collect()]
        assert got == expected
        assert sorted(r.k for r in keyed.collect()) == list(range(1, len(pairs) + 1))


@SLOW
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_csv_split_matches_a_character_scan(spark, parts):
    line = ",".join(parts)
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).first().f
    assert got == split_csv(line)
