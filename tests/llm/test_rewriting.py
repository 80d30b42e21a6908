"""Manifests, fill-in-middle and subword ids against plain restatements, round trips and the library."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import dataset_manifest, fill_in_middle, subword_ids


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and for each node its siblings on every level as (before, after)."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, joined = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for k, leaves in enumerate(spans[i : i + 8]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(_sha(*run))
            joined.append(list(itertools.chain(*spans[i : i + 8])))
        nodes, spans = parents, joined
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 9, "de": 70, "en": 1500, "fr": 8, "it": 2, "nl": 1, "pt": 3, "sv": 64, "tr": 1}
    rows = [(lang, i * 3 % n if n != 64 else i, f"{lang}{i}" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    documents = spark.createDataFrame(rows, "lang string, doc_id long, root string").repartition(5)
    leaves = documents.withColumn("leaf", dataset_manifest.row_digest(["doc_id", "root"]))
    found = dataset_manifest.build_manifest(leaves, "leaf", "lang", "doc_id")
    assert found.columns == ["lang", "doc_id", "root", "leaf", "manifest"]
    got = found.withColumn("folded", dataset_manifest.fold(F.col("leaf"), F.col("manifest.path"))).collect()

    expected, subroots = [], []
    for lang in sorted(sizes, key=lambda x: (x is not None, x)):
        field = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
        nodes = [x[1] for x in sorted((i, _sha(field(i), field(t))) for g, i, t in rows if g == lang)]
        subroot, paths = _tree(nodes)
        subroots.append(subroot)
        expected += [(len(subroots) - 1, leaf, path) for leaf, path in zip(nodes, paths)]
    root, above = _tree(subroots)
    assert {r.folded for r in got} == {r.manifest.root for r in got} == {root}
    assert sorted((r.leaf, r.manifest.subroot, [tuple(s) for s in r.manifest.path]) for r in got) == sorted(
        (leaf, subroots[k], path + above[k]) for k, leaf, path in expected)


def test_manifest_of_few_rows(spark):
    def build(rows):
        table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string")
        return dataset_manifest.build_manifest(table, "leaf", "lang", "doc_id").collect()

    assert build([]) == []
    assert build([(None, None, "ab")])[0].manifest == ("ab", "ab", [])
    root = _sha(_sha("ab", "ab"), "c")
    assert [r.manifest.root for r in build([("x", 1, "ab"), ("x", 1, "ab"), ("y", None, "c")])] == [root] * 3


def test_skip_list_reaches_every_rank():
    lengths = [random.Random(3).randrange(9) for _ in range(700)]
    for n in (0, 1, 7, 8, 9, 64, 65, 700):
        units = fill_in_middle.SkipList(lengths[:n])
        assert [units.offset(k) for k in range(n + 1)] == [0, *itertools.accumulate(lengths[:n])]


def test_fill_in_middle_round_trip(spark):
    texts = ["", None, "\n", "a", "one\ntwo\r\nthree", "é\n字\n\n" * 40 + "end <P", "has <M> in it\nand more", "x\n" * 5000, "y" * 100_000]
    rows = [(i, texts[i % len(texts)], 0) for i in range(90)] + [(None, "a\nb\n", 1), (3, "a", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form int")
    done = fill_in_middle.fill_in_middle(documents)
    found = done.withColumn("restored", fill_in_middle.restore(F.col("fim.output"), F.col("fim.form"))).collect()
    forms = set()
    for r in found:
        text, fim = r.text or "", r.fim
        forms.add(fim.form)
        assert r.restored == text and fim.n == len(text.split("\n")) - (not text or text.endswith("\n"))
        if not text or "<M>" in text:
            assert fim.form == "plain" and fim.output == text and fim.prefix_chars is None
            continue
        digest = _sha(f"7:{'' if r.doc_id is None else r.doc_id}")
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        lines = text.splitlines(keepends=True) if "\r" not in text else ["one\n", "two\r\n", "three"]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        assert fim.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (fim.prefix_chars, fim.middle_chars) == (len(prefix), len(middle))
    assert forms == {"plain", "psm", "spm"}
    assert {r.fim.form for r in fill_in_middle.fill_in_middle(documents, rate=0).collect()} == {"plain"}
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return subword_ids.read_model()


def test_ids_equal_the_library(spark, tiny, model):
    pieces = subword_ids.PieceTable(model)
    draw = random.Random(5)
    made = ["", " ", "   a  b ", "▁x", "a\0b", "<s> <0x41> </s>", "ab", " " * 100_000, "ab" * 50_000, "=" * 77, "naïve 😀 字字 ไทย"]
    made += ["".join(draw.choices("abcdest \n=-_0123ABé", k=draw.randrange(1, 60))) for _ in range(20_000)]
    made += [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect() if r.text]
    for text in made:
        assert pieces.encode(text).tolist() == pieces.library.encode(text), text[:200]


def test_encode_and_decode_tables(spark, model):
    texts = ["Two  words\n", None, "", "x" * 300, "é字 "]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, decoded int")
    found = subword_ids.decode(subword_ids.encode(documents, model), model)
    assert found.columns == ["doc_id", "text", "decoded", "ids"]
    nothing = found.selectExpr("CAST(NULL AS array<int>) AS ids")
    assert subword_ids.decode(nothing, model).first().decoded.n == 0
    assert [r.decoded.text for r in found.orderBy("doc_id").collect()] == [texts[0], texts[0], "", "", *texts[3:]]
    assert all(r.decoded.n == len(r.ids) for r in found.collect())
    assert {r.ids[0] for r in found.collect()} == {1} and {r.ids[-1] for r in found.collect()} == {2}
    assert subword_ids.encode(documents.limit(0), model).count() == 0
