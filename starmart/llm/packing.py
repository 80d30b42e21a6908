"""Pack tokenised documents into sequences of a fixed length with little padding.

Whole sequences are cut from long documents first. What is left of each document
is packed by the cutting-stock method: a linear program over patterns (which
lengths share a sequence) is solved by column generation, where a knapsack finds
the next useful pattern. Only a histogram of lengths reaches the driver. Rounded
patterns are then dealt to the documents by their rank among those of like length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import staged, table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Lengths are counted in steps of so many tokens, which bounds the linear program.
STEP = 8
#: How the vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: This text in a document is one token, the one after the last of the vocabulary.
END_OF_TEXT = "<|endoftext|>"
#: Matching SPLIT fails on runs of white space of a million characters, so long runs are cut out before.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def encoder(vocabulary: bytes) -> Callable[[str], list[int]]:
    """The byte-level tokenizer of a file of lines "base64-token rank"."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    special = {END_OF_TEXT: len(ranks)}
    words = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(END_OF_TEXT, end):
                end -= 1  # SPLIT leaves the last one to the word that follows
            ids += words.encode(text[at : run.start()], allowed_special="all") + spaces.encode_ordinary(text[run.start() : end])
            at = end
        return ids + words.encode(text[at:], allowed_special="all")

    return encode


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``room`` with any number of each size, and its value."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fits = np.searchsorted(sizes, c, "right")
        value[c] = value[c - 1]
        if fits:
            worth = value[c - sizes[:fits]] + prices[:fits]
            k = int(worth.argmax())
            if worth[k] > value[c]:
                value[c], taken[c] = worth[k], k
    pattern, c = np.zeros(len(sizes)), room
    while c > 0:
        if taken[c] < 0:
            c -= 1
        else:
            pattern[taken[c]] += 1
            c -= sizes[taken[c]]
    return float(value[room]), pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a row) and how often each is used, within ``gap`` of the fewest sequences.

    Starts from patterns of a single size and exchanges one pattern at a time
    for the one that the current prices value most. No solution needs less than
    ``sizes @ demand / room`` sequences, so coming that close is an end as well.
    """
    copies = room // sizes
    patterns, inverse, used = np.diag(copies).astype(float), np.diag(1 / copies), demand / copies
    fewest = sizes @ demand / room
    for _ in range(40 * len(sizes)):
        if used.sum() <= (1 + gap) * fewest:
            break
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), room)
        if value <= 1 + gap:
            break
        direction = inverse @ pattern
        ratio = np.full(len(used), np.inf)
        np.divide(used, direction, out=ratio, where=direction > 1e-9)
        leaves = int(ratio.argmin())
        step = max(ratio[leaves], 0.0)
        used = np.maximum(used - step * direction, 0)
        used[leaves], patterns[leaves] = step, pattern
        row = inverse[leaves] / direction[leaves]
        inverse -= np.outer(direction, row)
        inverse[leaves] = row
    return patterns.astype(int), used


@dataclass
class Plan:
    """Which sequence and slot the piece with a given size and rank takes."""

    runs: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)
    ranks: Counter = field(default_factory=Counter)
    sequences: int = 0

    def add(self, pattern: dict[int, int], times: int) -> None:
        """Use ``pattern`` (pieces of each size) for the next ``times`` sequences."""
        slot = 0
        for size, count in pattern.items():
            self.runs.setdefault(size, []).append((self.ranks[size], count, self.sequences, slot))
            self.ranks[size] += count * times
            slot += count
        self.sequences += times

    def places(self, sizes: np.ndarray, ranks: np.ndarray) -> pd.DataFrame:
        out = np.zeros((2, len(sizes)), np.int64)
        for size in np.unique(sizes):
            rows = sizes == size
            first, count, sequence, slot = np.array(self.runs[int(size)]).T
            run = np.searchsorted(first, ranks[rows], "right") - 1
            nth = ranks[rows] - first[run]
            out[:, rows] = sequence[run] + nth // count[run], slot[run] + nth % count[run]
        return pd.DataFrame({"sequence_id": out[0], "slot": out[1]})


def plan_sequences(histogram: dict[int, int], room: int) -> Plan:
    """Patterns for ``histogram`` (pieces of each size). Pieces of size ``room`` fill a sequence each."""
    plan, rest = Plan(), Counter(histogram)
    if full := rest.pop(room, 0):
        plan.add({room: 1}, full)
    if rest:
        sizes = np.array(sorted(rest))
        patterns, used = cutting_patterns(sizes, np.array([rest[int(s)] for s in sizes], float), room)
        for pattern, times in zip(patterns, np.floor(used + 1e-6).astype(int)):
            parts = {int(s): int(n) for s, n in zip(sizes, pattern) if n}
            times = min([int(times), *(rest[s] // n for s, n in parts.items())])
            if times:
                plan.add(parts, times)
                rest.subtract({s: n * times for s, n in parts.items()})
    # Rounding leaves less than one sequence a pattern: largest first, each where it fits most tightly.
    bins: list[tuple[int, Counter]] = []
    for size in sorted(rest.elements(), reverse=True):
        fitting = [i for i, (left, _) in enumerate(bins) if left >= size]
        if fitting:
            i = min(fitting, key=lambda i: bins[i][0])
            bins[i][1][size] += 1
            bins[i] = (bins[i][0] - size, bins[i][1])
        else:
            bins.append((room - size, Counter({size: 1})))
    for _, parts in bins:
        plan.add(parts, 1)
    return plan


def _pieces(documents: DataFrame, vocabulary: bytes, sequence_tokens: int, step: int) -> DataFrame:
    """Tokenise and cut: one row a piece, ranked among the pieces of its size from the same task."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen, task = encoder(vocabulary), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), END_ID], "<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    size = -(-len(piece) // step)
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), task, size, seen[size]))
                    seen[size] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "size", "nth"])
            yield out.astype({"doc_id": "Int64"})

    types = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, size int, nth long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, types)


def pack(
    documents: DataFrame, vocabulary: bytes, sequence_tokens: int = SEQUENCE_TOKENS, step: int = STEP
) -> DataFrame:
    """One row for each piece of a document and its place in a sequence.

    Every row of ``documents`` (doc_id, text) is packed, also if it repeats. NULL
    counts as an empty text, which is one end id. ``sequence_tokens`` must be a
    multiple of ``step``.
    """
    pieces = staged(_pieces(documents, vocabulary, sequence_tokens, step), "pieces")
    counts = pieces.groupBy("task", "size").count()
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("task", "size", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(histogram, sequence_tokens // step)

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return plan.places(size.to_numpy(), rank.to_numpy())

    placed = pieces.join(first, ["task", "size"]).withColumn("place", place("size", F.col("first") + F.col("nth")))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("*", "place.*").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
    )


def read_vocabulary(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences."""
    return pack(table(spark, base_dir, "documents"), read_vocabulary())
