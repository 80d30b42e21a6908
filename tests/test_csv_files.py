"""Reading landing CSV files with declared schemas."""

import os
import tempfile

from starmart.sources import csv_files

# Made-up landing file for the test: a good line, a line with a bad quantity,
# a line with too few fields and a value with surrounding spaces.
LINES = [
    "order_id,customer_id,customer_city,product_id,quantity,order_date",
    "1,C1,Austin,P1,2,2024-01-01",
    "2,C2,Boston,P2,two,2024-01-02",
    "3,C3,Denver",
    "4, C4 ,\"Santa Fe, NM\",P4,007,2024-01-04",
]


def test_declared_schema_keeps_values_and_flags_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "orders.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    df = csv_files.read_orders_csv(spark, folder)
    rows = {r.order_id: r for r in df.collect() if r.order_id is not None}
    assert rows[1].malformed is False and rows[1].quantity == 2
    assert rows[4].customer_id == " C4 " and rows[4].customer_city == "Santa Fe, NM" and rows[4].quantity == 7
    assert rows[2].malformed and rows[3].malformed
