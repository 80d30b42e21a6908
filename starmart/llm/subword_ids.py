"""Encode texts with a SentencePiece model of merged pairs, in time proportional to their length.

Merging neighbours step by step is slow on long words. But every prefix of a text
has exactly one last piece, and it depends on little: an automaton finds the pieces
that end there, and of those only one stands next to the last piece of what comes
before it without merging with it. The ids are then read from the end backwards.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table

#: Letters, or other characters without letters, with the spaces before them. ² goes with punctuation in some pieces.
WORD = re.compile(r"▁*(?:[^\W\d_²]+|(?:[^\w▁]|[\d_²])+)|▁+")
#: The ids of so many words are kept for the next time, if they are no longer than this, and answers for so many pairs.
KEPT_WORDS, KEPT_LENGTH = 1 << 19, 32
KEPT_PAIRS = 1 << 20
NONE = -1


class _Words(dict):
    """Ids of words, found when they are first asked for."""

    def __init__(self, ids: Callable[[str], bytes]):
        self.ids = ids

    def __missing__(self, word: str) -> bytes:
        found = self.ids(word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found


class _Pairs(dict):
    """Answers for pairs of numbers, each pair as one number."""

    def __init__(self, answer: Callable[[int, int], bool]):
        self.answer = answer

    def __missing__(self, pair: int) -> bool:
        if len(self) >= KEPT_PAIRS:
            self.clear()
        self[pair] = self.answer(pair >> 32, pair & 0xFFFFFFFF)
        return self[pair]


class PieceTable:
    """Encoder for the pieces of one model."""

    def __init__(self, model: bytes):
        self.library = _library(model)
        lib, size = self.library, self.library.get_piece_size()
        special = {i for i in range(size) if lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i)}
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in range(size) if i not in special}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        letters = set("".join(self.scores))
        if not all(map(lib.is_byte, self.bytes)) or letters - self.scores.keys() or any(map(lib.is_unused, range(size))):
            raise ValueError("the model must have a piece for each byte and each letter of its pieces, and use all pieces")
        #: For each piece that can occur: scores of the merges that make it, and its outer parts before each of them.
        self.merges: list[tuple[list[float], list[str], list[str]]] = []
        self.ids: list[bytes] = []
        self.lengths: list[int] = []
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            if merges := self._history(piece):
                self.automaton.add_word(piece, (len(self.ids), len(piece)))
                self.merges.append(merges)
                self.ids.append(lib.piece_to_id(piece).to_bytes(4, "little"))
                self.lengths.append(len(piece))
        self.automaton.make_automaton()
        # If no piece reaches over the end of a word, words can be encoded one by one.
        self.word = WORD if all(len(WORD.findall(piece)) == 1 for piece in self.scores) else re.compile("(?s).+")
        self.apart = _Pairs(self._stay_apart)
        self.words = _Words(self._word_ids)

    def _history(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """The merges that make a piece from its letters, best score first, then from the left; None if it ends as several."""
        parts, scores, first, last = list(piece), [], [piece[0]], [piece[-1]]
        while len(parts) > 1:
            found = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return None
            score, i = max(found)
            parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
            scores.append(score)
            first.append(parts[0])
            last.append(parts[-1])
        return scores, first, last

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether two pieces stay apart when their letters are merged side by side."""
        (left, _, ends), (right, starts, _) = self.merges[a], self.merges[b]
        i = j = 0
        while True:
            across = self.scores.get(ends[i] + starts[j])
            in_left = left[i] if i < len(left) else None
            in_right = right[j] if j < len(right) else None
            if in_left is not None and (in_right is None or in_left >= in_right) and (across is None or in_left >= across):
                i += 1
            elif across is not None and (in_right is None or across >= in_right):
                return False
            elif in_right is None:
                return True
            else:
                j += 1

    def _word_ids(self, text: str) -> bytes:
        """Ids of a text, four bytes each. Letters that no piece has become the ids of their bytes."""
        last, apart = [NONE] * (len(text) + 1), self.apart
        for end, (piece, length) in self.automaton.iter(text):
            end += 1
            if last[end] == NONE:
                before = last[end - length]
                if before == NONE or apart[before << 32 | piece]:
                    last[end] = piece
        out, at = [], len(text)
        while at:
            piece = last[at]
            if piece == NONE:
                at -= 1
                out.append(b"".join(self.bytes[b].to_bytes(4, "little") for b in text[at].encode("utf-8", "surrogatepass")))
            else:
                at -= self.lengths[piece]
                out.append(self.ids[piece])
        return b"".join(reversed(out))

    def encode(self, text: str) -> np.ndarray:
        words = self.word.findall(self.library.normalize(text))
        return np.frombuffer(b"".join([self.words[w] for w in words]), "<u4")


@lru_cache(1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(1)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def encode(
    documents: DataFrame, model: bytes, result: str = "ids", text_column: str = "text", begin: bool = True, end: bool = True
) -> DataFrame:
    """``documents`` with the ids of each text as an array column ``result``.

    The ids equal those of the SentencePiece library. ``begin`` and ``end`` add the
    model's ids for them. A NULL text counts as empty. Rows are encoded one by one,
    so repeated rows have equal ids. ``result`` replaces a column of that name. Store
    the ids before making several columns from them, or Spark encodes again for each.
    """

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        pieces = _table(model)
        first = [pieces.library.bos_id()] * begin
        last = [pieces.library.eos_id()] * end
        return pd.Series([np.concatenate([first, pieces.encode(t or ""), last]).astype("int32") for t in texts])

    return documents.withColumn(result, ids(F.col(f"`{text_column}`")))


def decode(tokenised: DataFrame, model: bytes, ids_column: str = "ids", result: str = "decoded") -> DataFrame:
    """``tokenised`` with a struct column ``result`` for each array of ids: their number n, sha256 and text.

    The digest is that of the ids as little-endian unsigned 32-bit integers. NULL
    counts as no ids, which have an empty text. ``result`` replaces a column of that name.
    """

    @F.pandas_udf("n long, sha256 string, text string")
    def read(ids: pd.Series) -> pd.DataFrame:
        library, rows = _library(model), []
        for row in ids:
            row = np.zeros(0, "<u4") if row is None else np.asarray(row, "<u4")
            rows.append((len(row), hashlib.sha256(row.tobytes()).hexdigest(), library.decode(row.tolist())))
        return pd.DataFrame(rows, columns=["n", "sha256", "text"])

    return tokenised.withColumn(result, read(F.col(f"`{ids_column}`")))


def read_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text decoded from them."""
    model, decoded = read_model(), F.col("decoded")
    return decode(encode(table(spark, base_dir, "documents").select("doc_id", "text"), model), model).select(
        "doc_id", decoded["n"].alias("n_tokens"), decoded["sha256"].alias("ids_sha256"),
        F.sha2(decoded["text"], 256).alias("decoded_sha256"),
    )
