"""Find passages of benchmark items in documents.

Wu-Manber search over words: every window of ten consecutive item words is a
pattern. A table of two-word blocks says how far the search may jump without
missing a pattern, blocks that end a pattern lead to the few patterns with the
same ending and beginning, and comparing all words settles an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import free_name, staged, table

WINDOW_WORDS = 10
#: Windows that one pass over the documents looks for, at about 1 KB of memory each in every Python worker.
PASS_WINDOWS = 250_000

#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 0x20
    for c in range(256)
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Windows:
    """The windows of some items, with one search table for each window length."""

    def __init__(self, items: list[tuple[str, str]], length: int = WINDOW_WORDS):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            w = words(text)
            for start in range(max(1, len(w) - length + 1) if w else 0):
                owners[tuple(w[start : start + length])].add(item_id)
        by_length = defaultdict(list)
        for window in owners:
            by_length[len(window)].append(window)
        self.owners = owners
        self.tables = [self._table(n, windows) for n, windows in sorted(by_length.items())]

    @staticmethod
    def _table(length: int, windows: list[tuple[bytes, ...]]):
        block = min(2, length)
        shift: dict[tuple[bytes, ...], int] = {}
        endings: dict[tuple[bytes, ...], set] = defaultdict(set)
        for window in windows:
            for end in range(block, length + 1):
                key = window[end - block : end]
                shift[key] = min(shift.get(key, length), length - end)
            endings[window[length - block :] + window[:block]].add(window)
        return length, block, shift, endings

    def search(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """Number of words, starts and ends of occurrences, and the items they belong to."""
        w = words(text)
        starts, ends, found = [], [], set()
        for length, block, shift, endings in self.tables:
            end, jump = length, length - block + 1
            while end <= len(w):
                step = shift.get(tuple(w[end - block : end]), jump)
                if step:
                    end += step
                    continue
                start = end - length
                near = endings.get(tuple(w[end - block : end] + w[start : start + block]))
                if near and (window := tuple(w[start:end])) in near:
                    starts.append(start)
                    ends.append(end)
                    found |= self.owners[window]
                end += 1
        return len(w), starts, ends, sorted(found)


def _searcher(items: list[tuple[str, str]], length: int):
    built: list[Windows] = []

    @F.pandas_udf("n long, starts array<int>, ends array<int>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(Windows(items, length))
        return pd.DataFrame([built[0].search(x) for x in texts], columns=["n", "starts", "ends", "items"])

    return search.asNondeterministic()


def _passes(items: DataFrame, id_column: str, text_column: str, length: int, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of at most ``limit`` windows, longer ones in overlapping parts; one empty list if there are none."""
    rows = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), text_column).na.drop()
    part, size = [], 0
    for item_id, text in rows.toLocalIterator():
        w = words(text)
        for start in range(0, max(1, len(w) - length + 1) if w else 0, limit):
            piece = w[start : start + limit + length - 1]
            windows = max(1, len(piece) - length + 1)
            if part and size + windows > limit:
                yield part
                part, size = [], 0
            part.append((item_id, b" ".join(piece).decode("utf-8", "surrogatepass")))
            size += windows
    yield part


def find_passages(
    documents: DataFrame,
    items: DataFrame,
    result: str = "passages",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_windows: int = PASS_WINDOWS,
) -> DataFrame:
    """``documents`` with a struct column ``result``: n_words, n_hit (words inside any occurrence), items.

    Items reach the executors in parts of at most ``pass_windows`` windows; the
    documents are read once for each part. Rows that repeat keep their own result. A NULL
    text has no words, and an item without words matches nothing. An item
    shorter than a window is one window.
    """
    found: list[str] = []
    for part in _passes(items, item_id_column, item_text_column, window_words, pass_windows):
        if found:
            documents = staged(documents, "passages")
        found.append(free_name(documents, f"{result}_{len(found)}"))
        documents = documents.withColumn(found[-1], _searcher(part, window_words)(F.col(f"`{text_column}`")))
    merged = free_name(documents, result)
    return documents.withColumn(merged, _merged(found)).drop(*found).withColumnRenamed(merged, result)


def _merged(found: list[str]) -> Column:
    spans = [
        F.zip_with(F.col(c)["starts"], F.col(c)["ends"], lambda s, e: F.sequence(s, e - 1)) for c in found
    ]
    hit = F.array_distinct(F.flatten(F.concat(*spans)))
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(c)["items"] for c in found])))
    return F.struct(
        F.col(found[0])["n"].alias("n_words"), F.size(hit).cast("long").alias("n_hit"), items.alias("items")
    )


def remove_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no window of any item occurs."""
    result = free_name(documents, "passages")
    return find_passages(documents, items, result, **options).filter(F.col(result)["n_hit"] == 0).drop(result)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, how many of its words lie in benchmark passages, and whose they are."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    p = F.col("passages")
    return find_passages(documents, table(spark, base_dir, "benchmark")).select(
        "doc_id",
        p["n_words"].alias("n_words"),
        p["n_hit"].alias("n_hit"),
        F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"),
        (p["n_hit"] > 0).alias("contaminated"),
    )
