"""Exact and near duplicates against direct comparison of all texts."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, simhash
from starmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, ROW int, name string"
LONG = "the quick brown fox jumps over a lazy dog near the river bank " * 300
TEXTS = [
    (1, "Hello World"), (2, "hello world"), (3, "HELLO WORLD!"), (4, None), (5, ""), (6, LONG), (7, LONG.upper()),
    (8, LONG + "x"), (None, "hello world"), (9, "é É"), (10, "É É"), (11, LONG[:-40]), (2, "hello world"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 0, "n") for i, t in TEXTS], SCHEMA)


def _lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("block_bytes, key_bits", [(8192, 63), (16, 63), (16, 2)])
def test_equal_texts_form_a_group(documents, block_bytes, key_bits):
    got = exact_dedup.duplicate_groups(documents, block_bytes=block_bytes, key_bits=key_bits).collect()
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(_lower(text), []).append(i)
    expected = sorted((str(i), max(x or -1 for x in groups[_lower(t)]), len(groups[_lower(t)])) for i, t in TEXTS)
    assert sorted((str(r.doc_id), r.keep_id, r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def test_removal_keeps_one_row_with_its_columns(documents):
    left = exact_dedup.remove_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(_lower(r.text) for r in left.collect()) == sorted({_lower(t) for _, t in TEXTS})


def _fingerprint(text):
    words = _lower(text).split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3)) if words]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("trie_rows", [50_000, 2])
def test_near_duplicates_match_all_pairs(spark, trie_rows):
    texts = [t for _, t in TEXTS] + [LONG + f" {i}" for i in range(30)] + [f"text number {i} of some" for i in range(30)]
    documents = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = [_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = max(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents, trie_rows=trie_rows).collect()}
    assert got == {100 - i: (f"{prints[i]:016x}", 100 - component[i]) for i in range(len(texts))}
    left = simhash.remove_near_duplicates(documents)
    assert {r.doc_id for r in left.collect()} == {100 - c for c in component}


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, 200 + i) for i in range(1, 50)] + [(5, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {200 + i: 200 for i in range(1, 50)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert exact_dedup.remove_duplicates(empty).count() == simhash.remove_near_duplicates(empty).count() == 0


def test_large_cluster_comes_back_connected_without_all_pairs(spark):
    prints = spark.range(1 << 12).select(F.col("id").alias("fingerprint"))
    links = simhash.link_fingerprints(prints)
    assert links.count() < 6 * (1 << 12)
    assert connected_components(links).select("root").distinct().count() == 1


@pytest.mark.parametrize("max_bits, agreeing, trie_rows", [(4, 1, 50_000), (4, 2, 50_000), (4, 2, 3), (3, 2, 50_000), (0, 1, 50_000)])
def test_links_connect_what_a_direct_comparison_connects(spark, max_bits, agreeing, trie_rows):
    draw = random.Random(7)
    prints = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        near = draw.choice(prints)
        for bit in draw.sample(range(64), draw.randint(1, 7)):
            near ^= 1 << bit
        prints.append(near)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    component = {p: p for p in signed}
    for a, b in combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits and component[a] != component[b]:
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {p: new if c == old else c for p, c in component.items()}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.link_fingerprints(table, max_bits, trie_rows, agreeing)
    assert {r.node: r.root for r in connected_components(links).collect()} == {p: c for p, c in component.items() if p != c}
