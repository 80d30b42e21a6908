"""Learned scores: held-out accuracy on texts the tests build, and exact sums."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import lm_scoring, quality, toxicity
from starmart.llm.common import labelled_sample

random.seed(5)
SYLLABLES = ["ka", "lo", "mi", "ren", "sut", "ol", "ber", "tan"]


def _prose(n):
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(n))


def test_quality_model_tells_held_out_junk_from_prose():
    texts = [_prose(80) if i % 3 else _prose(40).upper().replace(" ", "!! ") for i in range(400)]
    good = np.array([i % 3 > 0 for i in range(400)])
    model = quality.fit([quality.features(t) for t in texts[:300]], good[:300])
    right = [(model.score(t) >= 0.7) == y for t, y in zip(texts[300:], good[300:])]
    assert np.mean(right) > 0.95
    assert all(0 <= model.score(t) <= 1 for t in (None, "", "x" * 1_000_000))
    assert quality.fit([], np.zeros(0, bool)).score("a") == 0.5


def test_toxicity_lexicon_with_folding_and_exceptions(spark):
    bad, toxic = ["dumbwit", "dumbhead", "zorgle"], [int(i % 5 == 0) for i in range(600)]
    texts = [_prose(60) + (f" {random.choice(bad)} {_prose(20)}" if y else " dumbbell rack") for y in toxic]
    lexicon = toxicity.learn(spark.createDataFrame(list(zip(texts, toxic)), "text string, label int"))
    assert lexicon.score(_prose(50) + " you ZORGLE") >= 0.5
    assert lexicon.score(_prose(50) + " z0rgle!") >= 0.5
    assert lexicon.score(_prose(50) + " zоrglе") >= 0.5  # two Cyrillic letters
    assert lexicon.score(_prose(20_000) + " zorgle " + _prose(20_000)) >= 0.5
    assert max(lexicon.score(x) for x in (None, "", _prose(2000), "a dumbbell rack")) < 0.5
    assert toxicity.learn(spark.createDataFrame([], "text string, label int")).score("zorgle") == 0


def test_toxicity_counts_the_worst_passage():
    lexicon = toxicity.Lexicon({" zorgle ": 4.0, " dumb": 2.0}, {"dumbbell", "zorgle fruit"})
    for _ in range(200):
        words = random.choices(["zorgle", "dumbwit", "dumbbell", "fruit", "a", "b"], [1, 1, 1, 1, 20, 20], k=random.randint(0, 300))
        weights = [
            4.0 if w == "zorgle" and words[i + 1 : i + 2] != ["fruit"] else 2.0 if w == "dumbwit" else 0.0
            for i, w in enumerate(words)]
        size = toxicity.PASSAGE_WORDS
        most = max((sum(weights[i : i + size]) for i in range(len(words))), default=0.0)
        assert math.isclose(lexicon.density(toxicity.fold(" ".join(words))), most / (size + min(size, len(words))))


def test_labels_held_out_or_contradictory_are_not_learned(spark):
    documents = spark.createDataFrame([(i, f"t{i}") for i in [1, 2, 2, 3, 4, None]], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, 1), (None, 1)], "doc_id long, quality int")
    rows = labelled_sample(documents, labels, "quality", F.col("doc_id") != 4, 100).collect()
    assert sorted((r.doc_id, r.label) for r in rows) == [(1, 1), (2, 0), (2, 0)]


@pytest.mark.parametrize("frequent", [1 << 17, 2, 0])
def test_word_counts_and_base_score(spark, frequent):
    rows = [(1, "A b  a\tc"), (2, "a NEW word"), (3, None), (4, ""), (5, "b b é"), (5, "b b é"), (None, "unseen a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    learn = F.coalesce(F.col("doc_id") != 2, F.lit(False))
    got = lm_scoring.score_texts(documents, learn, lm_scoring.read_pieces(), frequent).collect()
    tokens = lambda t: [*(t or "").lower().split(), ""]
    counts = Counter(w for i, t in rows if i not in (2, None) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
         round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t)), 9)) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 9)) for r in got) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in got)


def test_spelling_sums_over_all_segmentations():
    spelling = lm_scoring.Spelling(lm_scoring.read_pieces())

    def total(text):
        return 1.0 if not text else sum(
            math.exp(spelling.log[text[:i]]) * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in spelling.log)

    for word in ("the", "reader", "xylo"):
        assert math.isclose(spelling.log_probability(word), math.log(total("▁" + word)), rel_tol=1e-9)
    assert math.isfinite(spelling.log_probability("ab" * 5000)) and math.isfinite(spelling.log_probability("\U0001f9ff"))


def test_scoring_without_training_texts(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm_scoring.score_texts(documents, F.lit(False), lm_scoring.read_pieces()).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert lm_scoring.score_texts(documents.limit(0), F.lit(True), lm_scoring.read_pieces()).count() == 0


def test_known_words_are_scored_by_their_spelling(spark):
    rows = [(1, "reader reader reader reading"), (2, "reader"), (3, "reading"), (4, "readers")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = lm_scoring.read_pieces()
    words = spark.createDataFrame([("reader", 3), ("reading", 1)], "word string, count long")
    spelling = lm_scoring.Spelling(model, lm_scoring.fit_pieces(words, model))
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(documents, F.col("doc_id") == 1, model).collect()}
    for doc_id, word in rows[1:]:
        # Four words and one end of a text were counted, and one more of each.
        expected = math.log10(5 / 7) + spelling.log_probability(word) / math.log(10) + math.log10(2 / 7)
        assert math.isclose(got[doc_id], expected, rel_tol=1e-9)
    assert got[2] > got[3] > got[4]


def test_long_words_and_unknown_characters_count_towards_the_pieces():
    spelling = lm_scoring.Spelling(lm_scoring.read_pieces())
    used, fit = spelling.expected_pieces(["xyz" * 2000], np.array([2.0]))
    assert math.isclose(sum(len(piece) * n for piece, n in used.items()), 2 * 6001, rel_tol=1e-6) and math.isfinite(fit)
    used, _ = spelling.expected_pieces(["\U0001f9ff", "a"], np.array([3.0, 1.0]))
    assert all(math.isclose(used[f"<0x{byte:02X}>"], 3) for byte in "\U0001f9ff".encode())
