"""Group documents whose texts are equal but for the case of A-Z.

Texts are cut into blocks of a fixed size. Distinct blocks are sorted, and their
positions are their names. Pairs of neighbouring names are then sorted and named
in turn, until one name stands for each text. Equal names mean equal texts: hashes
only speed up lookups, and blocks whose hashes clash are told apart by their bytes.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.common import ASCII_LOWER, free_name, staged, table

BLOCK_BYTES = 8192


def _normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER)


def _blocks(text: str | None, size: int) -> list[bytes]:
    raw = _normalised(text)
    return [raw[i : i + size] for i in range(0, max(len(raw), 1), size)]


def _key(block: bytes, bits: int) -> int:
    """A short stand-in for a block, by which names find their way back; clashes are resolved by the bytes."""
    return xxhash.xxh3_64_intdigest(block) >> (64 - bits)


@F.pandas_udf(StringType())
def _sha256(texts: pd.Series) -> pd.Series:
    return texts.map(lambda x: hashlib.sha256(_normalised(x)).hexdigest())


def _numbered(rows: DataFrame, name: str = "name") -> DataFrame:
    """Distinct rows with their place in sorted order, which is unique across partitions."""
    return rows.distinct().sortWithinPartitions(*rows.columns).withColumn(name, F.monotonically_increasing_id())


def _pairs(names: Column) -> Column:
    """Neighbours two by two; an odd last one is paired with -1."""
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(names) - 1) / 2).cast("int")),
        lambda i: F.struct(
            names[2 * i].alias("left"), F.coalesce(F.get(names, 2 * i + 1), F.lit(-1).cast("long")).alias("right")
        ),
    )


def _names_in_order(rows: DataFrame) -> DataFrame:
    """One array of names a row, from (row, position, name)."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "name")))
    return rows.groupBy("row").agg(ordered["name"].alias("names"))


def _block_names(documents: DataFrame, ids: DataFrame, block_bytes: int, key_bits: int) -> DataFrame:
    """The names of each row's blocks, in order."""

    @F.pandas_udf("array<struct<key: long, block: binary>>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [{"key": _key(b, key_bits), "block": b} for b in _blocks(x, block_bytes)])

    blocks = documents.select(F.explode(split("text")).alias("b")).select("b.key", "b.block")
    names = staged(_numbered(blocks).select("key", "name"), "block-names")
    # Among n blocks about n * n / 2**64 pairs of keys clash: a handful for 100 billion blocks.
    clashes = [r.key for r in names.groupBy("key").count().filter("count > 1").select("key").toLocalIterator()]
    positions = ids.select("row", F.posexplode("keys").alias("position", "key"))
    clashing = F.col("key").isin(clashes)
    found = positions.filter(~clashing).join(names, "key").select("row", "position", "name")
    if clashes:
        exact = staged(_numbered(blocks.filter(clashing)), "clashing-blocks").withColumn("name", -2 - F.col("name"))
        # The text of the few rows concerned is looked up again by id and digest.
        text = documents.select("doc_id", _sha256("text").alias("text_sha256"), F.posexplode(split("text")).alias("position", "b"))
        text = text.select("doc_id", "text_sha256", "position", "b.key", "b.block").filter(clashing).distinct()
        same = ids["doc_id"].eqNullSafe(text["doc_id"]) & (ids["text_sha256"] == text["text_sha256"])
        content = ids.join(text, same).select("row", "position", "key", "block")
        found = found.unionByName(content.join(exact, ["key", "block"]).select("row", "position", "name"))
    return _names_in_order(found)


def name_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES, key_bits: int = 63) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text): row, doc_id, text_sha256, n_blocks, name.

    Two rows have equal texts exactly when n_blocks and name are equal. NULL
    counts as an empty text. Rows that repeat are rows of their own.
    """

    @F.pandas_udf("array<long>")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [_key(b, key_bits) for b in _blocks(x, block_bytes)])

    documents = documents.select("doc_id", "text")
    ids = staged(
        documents.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", _sha256("text").alias("text_sha256"), keys("text").alias("keys")
        ),
        "text-keys",
    )
    named = _block_names(documents, ids, block_bytes, key_bits)
    longest = ids.agg(F.max(F.size("keys"))).first()[0] or 1
    single = None
    while longest > 1:
        named = staged(named, "names")
        done = named.filter(F.size("names") == 1)
        single = done if single is None else single.unionByName(done)
        pairs = named.filter(F.size("names") > 1).select("row", F.posexplode(_pairs(F.col("names"))).alias("position", "p"))
        pairs = pairs.select("row", "position", "p.left", "p.right")
        numbers = staged(_numbered(pairs.select("left", "right")), "pair-names")
        named = _names_in_order(pairs.join(numbers, ["left", "right"]).select("row", "position", "name"))
        longest = (longest + 1) // 2
    named = named if single is None else named.unionByName(single)
    return ids.join(named, "row").select(
        "row", "doc_id", "text_sha256", F.size("keys").alias("n_blocks"), F.col("names")[0].alias("name")
    )


def duplicate_groups(documents: DataFrame, **options) -> DataFrame:
    """For each row: keep_id (largest doc_id with an equal text), group_size, kept and text_sha256.

    Exactly one row of a group is kept, also where rows or ids repeat. NULL ids count as the smallest.
    """
    named = staged(name_texts(documents, **options), "text-names")
    # Settled first, the groups let Spark split the rows of a very large one when it joins them.
    best = staged(
        named.groupBy("n_blocks", "name").agg(
            F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size")
        ),
        "text-groups",
    )
    return named.join(best, ["n_blocks", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    )


def remove_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all columns of ``documents``."""
    digest = free_name(documents, "digest")
    kept = duplicate_groups(documents).filter("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    marked = documents.withColumn(digest, _sha256("text"))
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[digest] == kept["text_sha256"])
    return marked.join(kept, same, "leftsemi").dropDuplicates(["doc_id", digest]).drop(digest)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return duplicate_groups(table(spark, base_dir, "documents"))
