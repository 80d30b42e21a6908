"""Clean a document table and pack it into training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's docs, so a lost executor
never repeats an earlier stage. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, exact_dedup, packing, simhash, toxicity
from starmart.llm.common import staged, table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the lexicon learned from the toxicity labels scores 0.5 or more."""
    return toxicity.remove_toxic(docs, toxicity.learn_from_labels(docs, table(spark, base_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of those whose texts are equal but for the case of A-Z."""
    return exact_dedup.remove_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash fingerprints."""
    return simhash.remove_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name)
    return docs
