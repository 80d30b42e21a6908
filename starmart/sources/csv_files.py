"""Landing CSV files read with declared schemas.

Declared types avoid the extra scan of schema inference and keep one bad
cell from turning a whole column into text. Lines that do not fit the schema
are kept, with their raw text in ``_corrupt_record``, so they can be
quarantined; values keep their spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

ORDER_CSV_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
    ]
)
PRODUCT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
    ]
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header and a declared schema, flagging malformed lines.

    The result is persisted before ``malformed`` is derived, because Spark
    does not allow a query that reads only the corrupt-record column of a
    CSV scan.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    df = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .schema(with_corrupt)
        .csv(path)
        .persist()
    )
    return df.withColumn("malformed", F.col(CORRUPT).isNotNull())


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, ORDER_CSV_SCHEMA)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PRODUCT_CSV_SCHEMA)
