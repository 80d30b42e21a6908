"""Link documents whose SimHash fingerprints differ in few bits.

Distinct fingerprints meet in binary tries. Two nodes of a trie are followed
down together, adding up the bits in which their paths differ, and a pair of
nodes is dropped once it exceeds the allowed distance. Two fingerprints within
``k`` bits agree on at least one of ``k + 1`` bands of bits, and on two of
``k + 2``. So there is a trie for each band, or each two bands, that begins with
their bits, and Spark deals out the work by them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import ASCII_LOWER, staged, table
from starmart.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints in one trie; larger ones are split into pairs of subtries.
TRIE_ROWS = 50_000
#: Node pairs followed at once, and pairs of fingerprints below which all are compared directly.
FRONTIER = 1 << 20
DIRECT = 64
#: Columns that name a trie: its bands, their bits, and the two subtries compared.
TRIE = ["band", "bits", "x", "y"]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed number; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def close_pairs(codes: np.ndarray, groups: np.ndarray, sides: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes within ``max_bits`` of each other in the same group.

    The rows are sorted by group, side and code. A group with sides 0 and 1
    only pairs rows of different sides.
    """
    edges = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    stops = np.append(edges[1:], len(codes))
    split = edges + np.array([np.searchsorted(sides[a:b], 1) for a, b in zip(edges, stops)], dtype=np.int64)
    two = (split > edges) & (split < stops)
    start = np.stack([edges, np.where(two, split, stops), np.where(two, split, edges), stops, np.zeros_like(edges)])
    ones = {}
    stack = [(0, start)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack += [(depth, pairs[:, ::2]), (depth, pairs[:, 1::2])]
            continue
        a, b, c, d, wrong = pairs
        small = (b - a) * (d - c) <= DIRECT if depth < 64 else np.ones(len(a), bool)
        if small.any():
            yield from _compare(codes, pairs[:, small], max_bits)
        a, b, c, d, wrong = pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum(codes >> np.uint64(63 - depth) & np.uint64(1), dtype=np.int64)])
        count = ones[depth]
        m, n = b - (count[b] - count[a]), d - (count[d] - count[c])
        same = a == c
        below = np.concatenate(
            [
                np.stack([a, m, c, n, wrong]),
                np.stack([m, b, n, d, wrong]),
                np.stack([a, m, n, d, wrong + 1]),
                np.stack([m, b, c, n, wrong + 1])[:, ~same],
            ],
            axis=1,
        )
        full = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits)
        stack.append((depth + 1, below[:, full]))


def _compare(codes: np.ndarray, pairs: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    a, b, c, d, _ = pairs
    sizes = (b - a) * (d - c)
    for part in np.array_split(np.arange(len(a)), int(sizes.sum()) // (4 * FRONTIER) + 1):
        n = sizes[part]
        which = np.repeat(part, n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        width = (d - c)[which]
        i, j = a[which] + place // width, c[which] + place % width
        close = (i < j) & (np.bitwise_count(codes[i] ^ codes[j]) <= max_bits)
        yield i[close], j[close]


def _stars(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """A link from each linked index to the smallest index of its component."""
    root = np.arange(size)
    for i, j in pairs:
        while len(i):
            a, b = root[i], root[j]
            differ = a != b
            i, j, a, b = i[differ], j[differ], a[differ], b[differ]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (up := root[root] != root).any():
                root[up] = root[root[up]]
    linked = np.flatnonzero(root != np.arange(size))
    return linked, root[linked]


def _join_tries(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each trie; the rows of a trie arrive one after another."""
    rest = None

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows[TRIE].to_numpy()
        tries = np.concatenate([[0], np.cumsum((key[1:] != key[:-1]).any(axis=1))])
        codes, sides = rows["code"].to_numpy().view(np.uint64), rows["side"].to_numpy()
        order = np.lexsort((codes, sides, tries))
        i, j = _stars(len(rows), close_pairs(codes[order], tries[order], sides[order], max_bits))
        prints = rows["fingerprint"].to_numpy()[order]
        return pd.DataFrame({"a": prints[i], "b": prints[j]})

    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        last = (rows[TRIE] == rows[TRIE].iloc[-1]).all(axis=1) if len(rows) else np.zeros(0, bool)
        if not last.all():
            yield links(rows[~last])
        rest = rows[last]
    if rest is not None and len(rest):
        yield links(rest)


def _joined(pieces: Sequence[tuple[int, int]]) -> Column:
    """The bits of the fingerprint at each (start, length), counted from the left, one after another as the last bits."""
    parts = [F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - size) for start, size in pieces]
    sizes = [size for _, size in pieces]
    return reduce(Column.bitwiseOR, [F.shiftleft(part, sum(sizes[i + 1 :])) for i, part in enumerate(parts)], F.lit(0).cast("long"))


def _tries(max_bits: int, agreeing: int) -> list[Column]:
    """(band, bits, code) for each choice of ``agreeing`` bands; the code begins with the bits outside them."""
    edges = [64 * i // (max_bits + agreeing) for i in range(max_bits + agreeing + 1)]
    bands = [(a, b - a) for a, b in zip(edges, edges[1:])]
    return [
        F.struct(
            F.lit(number).alias("band"), _joined(chosen).alias("bits"),
            F.shiftleft(_joined([x for x in bands if x not in chosen]), sum(size for _, size in chosen)).alias("code"),
        )
        for number, chosen in enumerate(combinations(bands, agreeing))
    ]


def link_fingerprints(
    prints: DataFrame, max_bits: int = MAX_BITS, trie_rows: int = TRIE_ROWS, agreeing: int | None = None
) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``max_bits`` bits of each other.

    Of a cluster in which everything is close, only enough links to connect it come back.
    Tries begin with ``agreeing`` bands: by default one while evenly spread fingerprints then
    fit into ``trie_rows``, and two beyond that. Two mean 15 copies of each fingerprint
    instead of 5, where splitting ever larger tries would need more and more.
    """
    distinct = staged(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    if agreeing is None:
        agreeing = 1 if distinct.count() >> 64 // (max_bits + 1) <= trie_rows else 2
    banded = distinct.select("fingerprint", F.explode(F.array(*_tries(max_bits, agreeing))).alias("t")).select("fingerprint", "t.*")
    large = staged(banded.groupBy("band", "bits").count().filter(F.col("count") > trie_rows), "large-tries")
    # A trie of n rows is cut at the depth of about log2(n / trie_rows) bits: each node there meets those within reach.
    depth = F.coalesce(F.ceil(F.log2(F.col("count") / trie_rows)), F.lit(0)).cast("int")
    node = F.when(F.col("depth") > 0, F.expr("shiftrightunsigned(code, 64 - depth)")).otherwise(F.lit(0).cast("long"))
    other = F.explode(
        F.filter(F.expr("transform(sequence(0L, shiftleft(1L, depth) - 1), x -> x ^ node)"),
                 lambda x: F.bit_count(x.bitwiseXOR(F.col("node"))) <= max_bits)
    )
    dealt = (
        banded.join(large, ["band", "bits"], "left").withColumn("depth", depth).withColumn("node", node)
        .withColumn("other", other)
        .select(
            "band", "bits", F.least("node", "other").alias("x"), F.greatest("node", "other").alias("y"),
            (F.col("node") > F.col("other")).cast("int").alias("side"), "code", "fingerprint",
        )
    )
    together = dealt.repartition(*TRIE).sortWithinPartitions(*TRIE)
    return together.mapInPandas(lambda batches: _join_tries(batches, max_bits), "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, trie_rows: int = TRIE_ROWS
) -> DataFrame:
    """For each row of ``documents`` its fingerprint and component_id, the smallest doc_id it is linked to.

    Rows that repeat get the same answer each. NULL counts as an empty text,
    and a component in which every doc_id is NULL has a NULL id.
    """

    @F.pandas_udf("long")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    prints = staged(documents.select("doc_id", encode("text").alias("fingerprint")), "fingerprints")
    roots = connected_components(link_fingerprints(prints, max_bits, trie_rows))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    classes = staged(classes, "fingerprint-classes")
    ids = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(classes.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def remove_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The documents that give their component its id. Rows that share an id stay or go together."""
    found = near_duplicates(documents, **options)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "leftsemi")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near copies they form."""
    return near_duplicates(table(spark, base_dir, "documents"))
