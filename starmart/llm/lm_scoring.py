"""Probability of texts under a language model of word spellings.

Every way to put a word together from the pieces of an existing vocabulary adds
to the word's probability, summed by a forward recursion in log space. The
pieces' own probabilities are fitted to the training texts by expectation
maximisation: the vocabulary's ranks weight the first segmentations, and the
uses expected over all training words, as often as the texts hold them, weight
the next ones until the fit no longer improves. The most frequent words reach
every task, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import ASCII_LOWER, id_remainder, staged, table

#: Words that every task holds, at most.
FREQUENT_WORDS = 1 << 17
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 1 << 18
#: Steps by which word counts are compared to find the frequent ones.
STEPS_PER_DOUBLING = 8
#: The fit ends when a round raises the mean log probability of a training word by less.
LEAST_GAIN = 0.01
#: Stands for the end of a text; no word is empty.
END = b""


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()


class Pieces:
    """Finds every piece that starts anywhere in a text by walking a trie from all places at once."""

    def __init__(self, pieces: dict[str, int]):
        prefixes = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        nodes = {"": 0} | {p: i for i, p in enumerate(prefixes, 1)}
        # In this order a node's number follows from where its parent and last character stand in the sorted branches.
        self.branches = np.array([nodes[p[:-1]] << 21 | ord(p[-1]) for p in prefixes])
        self.piece = np.array([pieces.get(p, -1) for p in nodes])

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Start, end and number of each piece, as three rows; the last character must be in no piece."""
        at, node, size, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            branch = node << 21 | codes[at + size]
            place = np.minimum(np.searchsorted(self.branches, branch), len(self.branches) - 1)
            on = self.branches[place] == branch
            at, node, size = at[on], place[on] + 1, size + 1
            piece = self.piece[node]
            whole = piece >= 0
            found.append(np.stack([at[whole], at[whole] + size, piece[whole]]))
        return np.concatenate(found, axis=1)


@cache
def _vocabulary(model: bytes) -> tuple[dict[str, float], Pieces]:
    """Weights of the pieces by their rank, and a search for all pieces but single bytes.

    A vocabulary score is minus the rank of its piece. Frequencies fall with
    rank as 1 / (rank + 1) does.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i))]
    search = Pieces({pieces.id_to_piece(i): n for n, i in enumerate(ids) if not pieces.is_byte(i)})
    return {pieces.id_to_piece(i): 1 / (1 - pieces.get_score(i)) for i in ids}, search


class Lattice:
    """All segmentations of some words: steps (start, end, piece) between the places of their joined text.

    Steps are in order of the characters before their end, so those of one
    ``level`` only build on earlier levels, whichever word they belong to.
    """

    def __init__(self, spelling: Spelling, words: list[str]):
        # No piece holds a space, so none reaches into the next word.
        text = "".join(f"▁{word} " for word in words)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.first = np.cumsum(sizes) - sizes
        self.last = self.first + sizes - 1
        start, end, piece = spelling.search.find(codes)
        # Characters that are no piece are spelled in bytes.
        self.others = sorted(set(text) - spelling.log.keys() - {" "})
        if self.others:
            others = np.array([ord(c) for c in self.others])
            at = np.flatnonzero(np.isin(codes, others))
            start, end = np.append(start, at), np.append(end, at + 1)
            piece = np.append(piece, len(spelling.log) + np.searchsorted(others, codes[at]))
        depth = end - np.repeat(self.first, sizes)[end]
        order = np.lexsort((end, depth))
        self.start, self.end, self.piece, depth = start[order], end[order], piece[order], depth[order]
        bounds = np.flatnonzero(np.diff(depth, prepend=-1, append=-1)).tolist()
        self.levels = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
        spelled = [sum(spelling.log[b] for b in _byte_pieces(c)) for c in self.others]
        self.step = np.append(spelling.logs, spelled)[self.piece]
        self.forward = np.full(len(text), -np.inf)
        self.forward[self.first] = 0.0
        for level in self.levels:
            ends = self.end[level]
            firsts = np.flatnonzero(np.diff(ends, prepend=-1))
            reached = self.forward[self.start[level]] + self.step[level]
            self.forward[ends[firsts]] = np.logaddexp.reduceat(reached, firsts)

    def uses(self, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, then of ``others``, in words that occur ``counts`` times."""
        passing = np.zeros(len(self.forward))
        passing[self.last] = counts
        share = np.exp(self.forward[self.start] + self.step - self.forward[self.end])
        for level in reversed(self.levels):
            share[level] *= passing[self.end[level]]
            # A word's steps to one place all start at different ones.
            passing[self.start[level]] += share[level]
        return np.bincount(self.piece, share)


def _byte_pieces(character: str) -> list[str]:
    return [f"<0x{byte:02X}>" for byte in character.encode("utf-8", "surrogatepass")]


class Spelling:
    """Probability of a word over all its segmentations into vocabulary pieces.

    ``expected`` counts of pieces, if given, outweigh the vocabulary's ranks a
    hundredfold. A word begins with a piece marked as a beginning and ends where
    the next such piece follows, so the probabilities of all words add up to 1.
    """

    def __init__(self, model: bytes, expected: dict[str, float] | None = None):
        weights, self.search = _vocabulary(model)
        if expected:
            prior = sum(expected.values()) / 100 / sum(weights.values())
            weights = {piece: expected.get(piece, 0.0) + prior * w for piece, w in weights.items()}
        total = sum(weights.values())
        self.log = {piece: math.log(w / total) for piece, w in weights.items()}
        self.logs = np.fromiter(self.log.values(), float, len(self.log))

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        lattice = Lattice(self, words)
        return lattice.forward[lattice.last]

    def log_probability(self, word: str) -> float:
        return float(self.log_probabilities([word])[0])

    def expected_pieces(self, words: list[str], counts: np.ndarray) -> tuple[dict[str, float], float]:
        """How often each piece is used on average over all segmentations, and the words' log probability."""
        if not words:
            return {}, 0.0
        lattice = Lattice(self, words)
        uses = lattice.uses(counts)
        used = Counter({piece: n for piece, n in zip(self.log, uses.tolist()) if n})
        for character, n in zip(lattice.others, uses[len(self.log) :].tolist()):
            for piece in _byte_pieces(character):
                used[piece] += n
        return dict(used), float(lattice.forward[lattice.last] @ counts)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over rows (text, learn); words that only other texts hold have a count of 0."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()

        def passed_on() -> pd.DataFrame:
            return pd.DataFrame({"word": list(counts.keys()), "count": list(counts.values())})

        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"]):
                words = _words(text)
                if learn:
                    counts.update(words)
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys([*words, END], 0))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield passed_on()
                    counts = Counter()
        yield passed_on()

    found = texts.mapInPandas(count, "word binary, count long")
    return found.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("count").alias("count"))


def fit_pieces(words: DataFrame, model: bytes) -> dict[str, float]:
    """Expected uses of each vocabulary piece in training words (word, count), once the fit has settled."""

    def one_round(expected: dict[str, float]) -> dict[str, float]:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            spelling, used = Spelling(model, expected), Counter()
            for batch in batches:
                uses, fit = spelling.expected_pieces(batch["word"].tolist(), batch["count"].to_numpy(float))
                used.update(uses)
                used[""] += fit
            yield pd.DataFrame({"piece": list(used.keys()), "n": list(used.values())}).astype({"piece": object, "n": float})

        pieces = words.select("word", "count").mapInPandas(count, "piece string, n double").groupBy("piece").agg(F.sum("n"))
        return dict(map(tuple, pieces.collect()))

    total = words.agg(F.sum("count")).first()[0]
    expected: dict[str, float] = {}
    fit = -math.inf
    while total:
        expected = one_round(expected)
        before, fit = fit, expected.pop("") / total
        if fit - before < LEAST_GAIN:
            break
    return expected


def _spelled(word: Column, model: bytes, expected: dict[str, float]) -> Column:
    """Log probability of a word's spelling."""
    built: list[Spelling] = []

    @F.pandas_udf("double")
    def spell(words: pd.Series) -> pd.Series:
        if not built:
            built.append(Spelling(model, expected))
        return pd.Series(built[0].log_probabilities(words.tolist()), dtype="float64")

    return spell(word)


def _frequent_from(words: DataFrame, limit: int) -> int:
    """The smallest step of the counts' logarithm from which on there are at most ``limit`` words."""
    total, least = 0, 1 << 30
    for step, n in words.filter("count > 0").groupBy("step").count().orderBy(F.desc("step")).collect():
        total += n
        if total > limit:
            break
        least = step
    return least


def _add_up(texts: DataFrame, frequent: dict[bytes, tuple[int, float, float]]) -> DataFrame:
    """Sums over each text's frequent words, and its other words joined by spaces."""

    @F.pandas_udf("n_tokens long, known long, base double, chance double, others string")
    def add(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            tokens = [*_words(text), END]
            known, base, chance, others = 0, 0.0, 0.0, []
            for word, n in Counter(tokens).items():
                if found := frequent.get(word):
                    known += n * found[0]
                    base += n * found[1]
                    chance += n * found[2]
                else:
                    others += [word] * n
            rows.append((len(tokens), known, base, chance, b" ".join(others).decode("utf-8", "surrogatepass") if others else None))
        return pd.DataFrame(rows, columns=["n_tokens", "known", "base", "chance", "others"])

    return texts.select("doc_id", add("text").alias("s")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*")


def score_texts(documents: DataFrame, learn: Column, model: bytes, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) with counts from those where ``learn`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one
    smoothed counts) and score (the model), both as decimal logarithms. The end
    of a text is a token, so an empty or NULL text has one. Repeated rows count
    and are scored each.
    """
    step = F.floor(F.log2("count") * STEPS_PER_DOUBLING)
    words = staged(count_words(documents.select("text", learn.alias("learn"))).withColumn("step", step), "words")
    seen = F.col("count") > 0
    ends = F.sum(F.when(F.col("word") == "", F.col("count")))
    sums = [F.coalesce(c, F.lit(0)) for c in (F.sum("count"), ends)]
    total, ended, distinct = words.filter(seen).agg(*sums, F.count("*")).first()
    expected = fit_pieces(words.filter(seen & (F.col("word") != "")), model)
    # A text ends or goes on with a word; each has one count more.
    word = math.log10(total - ended + 1) + _spelled(F.col("word"), model, expected) / math.log(10)
    chance = F.when(F.col("word") == "", math.log10(ended + 1)).otherwise(word) - math.log10(total + 2)
    base = F.log10(F.col("count") + 1) - math.log10(total + distinct + 1)
    logs = [seen.cast("int").alias("known"), base.alias("base"), chance.alias("chance")]
    least = _frequent_from(words, frequent_words)
    often = F.coalesce(F.col("step") >= least, F.lit(False))
    frequent = {w.encode(): (k, b, c) for w, k, b, c in words.filter(often).select("word", *logs).toLocalIterator()}
    sums = staged(_add_up(documents, frequent), "sums")
    others = sums.select("row", F.explode(F.split("others", " ")).alias("word"))
    found = others.join(words.filter(~often).select("word", *logs), "word").groupBy("row")
    rest = found.agg(*[F.sum(c).alias(f"other_{c}") for c in ("known", "base", "chance")])
    added = {c: F.col(c) + F.coalesce(F.col(f"other_{c}"), F.lit(0)) for c in ("known", "base", "chance")}
    return sums.join(rest, "row", "left").select(
        "doc_id", "n_tokens", added["known"].alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        added["base"].alias("base_score"), added["chance"].alias("score"),
    )


def read_pieces(folder: str | None = None) -> bytes:
    """The piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of all documents from a model that never counts a seventh of them."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = score_texts(table(spark, base_dir, "documents").select("doc_id", "text"), ~held_out, read_pieces())
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
