"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_work_dir

ASCII_LOWER = bytes(range(256)).lower()


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then read settled rows: a lost executor repeats no Python work,
    and ids drawn while writing never change.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only, so that no character changes its position."""
    return text.encode("utf-8", "surrogatepass").translate(ASCII_LOWER).decode("utf-8", "surrogatepass")


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int, text_column: str = "text"
) -> DataFrame:
    """(doc_id, text, label) of about ``limit`` labelled documents at most, drawn by a hash of their ids.

    ``learn`` says which label rows may be learned from. Ids labelled both ways are left out.
    """
    known = (
        labels.filter(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
        .filter(F.col("label") == F.col("other"))
        .drop("other")
    )
    share = limit / max(known.count(), 1)
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < F.lit(share * (1 << 32)))
    return documents.select("doc_id", F.col(f"`{text_column}`").alias("text")).join(F.broadcast(drawn), "doc_id")
