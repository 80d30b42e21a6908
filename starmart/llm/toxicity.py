"""Score how toxic a text is with a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand for
letters replaced. An Aho-Corasick pass then finds lexicon entries at the starts
of words. Their weights are added up, unless an exception phrase covers them,
and set against the length of the passage they stand in; the worst passage of a
text counts, so neither an insult in a long text nor chance matches far apart
weigh more or less for the length of the rest. Entries, weights and exceptions
are counted by Spark in labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import free_name, id_remainder, labelled_sample, staged, table

#: Labelled documents that the lexicon is learned from, at most.
SAMPLE_ROWS = 10_000
#: One in so many of them sets the scale of the scores instead.
CALIBRATION_SHARE = 4
SHORTEST_STEM = 4
#: Share of toxic documents, and number of them, that an entry must occur in.
LEAST_SHARE, LEAST_DOCUMENTS = 0.005, 3
#: How much likelier an entry must be in a toxic document than in another, as a logarithm.
LEAST_WEIGHT = 3.0
#: Entries and exception phrases of a lexicon, at most: the weightiest and the commonest.
LEXICON_ENTRIES, LEXICON_EXCEPTIONS = 20_000, 50_000
#: Words within which matches add up.
PASSAGE_WORDS = 100

#: Letters of other alphabets that look like Latin ones.
LOOK_ALIKES = str.maketrans("авеікмнорстухѕјԁһԛԝαβεικνορτυχ", "abeikmhopctyxsjdhqwabeikvoptux")
DIGIT_LETTERS = str.maketrans("013457@$", "oieastas")
DIGITS_IN_WORD = re.compile(r"[013457@$]+(?=[^\W\d_])")
LOOK_ALIKE = re.compile("[Ͱ-ӿԀ-ԯ]")
WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """The words of a text in plain letters, with one space before, between and after them."""
    folded = (text or "").lower()
    if LOOK_ALIKE.search(folded):
        folded = folded.translate(LOOK_ALIKES)
    folded = DIGITS_IN_WORD.sub(lambda m: m[0].translate(DIGIT_LETTERS), folded)
    return f" {' '.join(WORD.findall(folded))} "


@dataclass
class Lexicon:
    """Weights of entries (" stem" or " word "), phrases that clear a match, and the density that scores 0.5."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    middle: float = 1.0

    def __post_init__(self):
        self.search = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            self.search.add_word(entry, (len(entry), weight))
        self.search.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.middle)

    def matches(self, folded: str) -> list[tuple[int, str, str, float]]:
        """Start, word, word with its successor, and weight of the best entry for each matched word, in text order."""
        best: dict[int, float] = {}
        if self.weights:
            for end, (size, weight) in self.search.iter(folded):
                start = end - size + 1
                best[start] = max(weight, best.get(start, 0.0))
        found = []
        for start, weight in sorted(best.items()):
            stop = folded.index(" ", start + 1)
            follow = folded.find(" ", stop + 1)
            found.append((start, folded[start + 1 : stop], folded[start + 1 : follow if follow > 0 else stop], weight))
        return found

    def density(self, folded: str) -> float:
        """The most weight that matches without an exception have in one passage, against its length.

        The length has ``PASSAGE_WORDS`` added, so that one match does not condemn a text of few words.
        """
        passage: deque[tuple[int, float]] = deque()
        place = before = 0
        total = most = 0.0
        for start, word, phrase, weight in self.matches(folded):
            if word in self.exceptions or phrase in self.exceptions:
                continue
            place += folded.count(" ", before, start)
            before = start
            passage.append((place, weight))
            total += weight
            while passage[0][0] <= place - PASSAGE_WORDS:
                total -= passage.popleft()[1]
            most = max(most, total)
        return most / (PASSAGE_WORDS + min(PASSAGE_WORDS, folded.count(" ") - 1)) if most else 0.0

    def score(self, text: str | None) -> float:
        density = self.density(fold(text))
        return density / (density + self.middle)


def _entries(folded: str) -> list[str]:
    words = set(folded.split())
    stems = {f" {w[:n]}" for w in words for n in range(SHORTEST_STEM, len(w))}
    return [*stems, *(f" {w} " for w in words if len(w) > 2)]


def _longest_words(folded: str) -> str:
    return " ".join(sorted(set(folded.split()), key=lambda w: (-len(w), w))[:3])


def _middle(densities: np.ndarray, toxic: np.ndarray) -> float:
    """The density that separates the classes with the fewest errors; halfway between neighbours."""
    if not toxic.any():
        return 1.0
    order = np.argsort(densities)
    values, labels = np.append(0.0, densities[order]), np.append(False, toxic[order])
    errors = np.cumsum(labels) + (~labels)[::-1].cumsum()[::-1] - ~labels
    cuts = np.flatnonzero(np.diff(values, append=values[-1] + 1) > 0)
    best = cuts[errors[cuts] == errors[cuts].min()]
    low = values[best[0]]
    above = values[values > low]
    return float((low + above[0]) / 2) if len(above) else float(low + 1)


def _each(function: Callable, kind: str) -> Callable:
    """``function`` of one folded text as a column function."""

    def column(texts: pd.Series) -> pd.Series:
        return texts.map(function)

    return F.pandas_udf(column, kind)


def learn(sample: DataFrame) -> Lexicon:
    """Learn from the rows (text, label) of a sample. Without toxic examples nothing scores above zero.

    Texts stay in Spark: the lexicon, and one density for each text that sets the
    scale, are all that reaches the driver.
    """
    folded = sample.select("label", _each(fold, "string")("text").alias("text"))
    # Copies of one text would make each of its words look typical: texts with the same longest words count once.
    distinct = folded.groupBy("label", _each(_longest_words, "string")("text").alias("name")).agg(F.min("text").alias("text"))
    rows = staged(distinct.withColumn("held", F.pmod(F.xxhash64("name"), F.lit(CALIBRATION_SHARE)) == 0), "toxicity-sample")
    learned, held = rows.filter("not held"), rows.filter("held")
    sizes = {r["label"]: r["count"] for r in learned.groupBy("label").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)

    def counts(name: str, found) -> DataFrame:
        """In how many toxic and other texts each of the strings that ``found`` returns occurs."""
        return learned.select("label", F.explode(_each(found, "array<string>")("text")).alias(name)).groupBy(name).agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))

    odds = F.log((F.col("toxic") + 0.5) / (bad + 1) * (good + 1) / (F.col("clean") + 0.5))
    entries = counts("entry", _entries).filter(F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * bad))
    weighty = entries.select("entry", odds.alias("weight")).filter(F.col("weight") >= LEAST_WEIGHT)
    lexicon = Lexicon(dict(map(tuple, weighty.orderBy(F.desc("weight"), "entry").limit(LEXICON_ENTRIES).collect())))

    phrases = counts("phrase", lambda text: list({x for m in lexicon.matches(text) for x in m[1:3]})).filter("toxic = 0")
    lexicon.exceptions = {r["phrase"] for r in phrases.orderBy(F.desc("clean"), "phrase").limit(LEXICON_EXCEPTIONS).collect()}
    scale = held.select("label", _each(lexicon.density, "double")("text").alias("density")).toPandas()
    lexicon.middle = _middle(scale["density"].to_numpy(), scale["label"].to_numpy(dtype=bool))
    return lexicon


def score_toxicity(documents: DataFrame, lexicon: Lexicon, result: str = "score", text_column: str = "text") -> DataFrame:
    """``documents`` with a toxicity score from 0 to below 1. Empty and NULL texts score 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(x) for x in texts], dtype="float64")

    return documents.withColumn(result, score.asNondeterministic()(F.col(f"`{text_column}`")))


def remove_toxic(documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they were."""
    score = free_name(documents, "toxicity")
    return score_toxicity(documents, lexicon, score).filter(F.col(score) < threshold).drop(score)


def learn_from_labels(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from all labels but those of the fifth of documents held out for testing."""
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    return learn(labelled_sample(documents, labels, "toxic", ~held_out, SAMPLE_ROWS))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents from a lexicon that never sees the labels of a fifth of them."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    lexicon = learn_from_labels(documents, table(spark, base_dir, "labels"))
    return score_toxicity(documents, lexicon).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
