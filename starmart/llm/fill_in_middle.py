"""Rearrange documents so that a model learns to fill in a missing middle part.

A text is cut at two places between its units (lines) into prefix, middle and
suffix, and the middle moves to the end. Marks say what each part is.
"""

from __future__ import annotations

import hashlib
import re
import struct

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the next lane spans.
SPAN = 8


class SkipList:
    """The units of a text in order, with express lanes.

    Each link says how many units and how many code points it passes. The lowest
    lane links neighbours; each link of a higher lane spans SPAN links of the one below.
    """

    def __init__(self, lengths: list[int]):
        self.lanes = [[(1, n) for n in lengths]]
        while len(self.lanes[-1]) > SPAN:
            below = self.lanes[-1]
            spans = [below[i : i + SPAN] for i in range(0, len(below), SPAN)]
            self.lanes.append([(sum(u for u, _ in span), sum(c for _, c in span)) for span in spans])

    def offset(self, rank: int) -> int:
        """How many code points the first ``rank`` units hold."""
        link = units = points = 0
        for lane in reversed(self.lanes):
            link *= SPAN
            while link < len(lane) and units + lane[link][0] <= rank:
                units += lane[link][0]
                points += lane[link][1]
                link += 1
        return points


def line_lengths(text: str) -> list[int]:
    """Code points of each line, its line feed included."""
    lines = text.split("\n")
    return [len(line) + 1 for line in lines[:-1]] + [len(lines[-1])] * bool(lines[-1])


def rearrange(text: str, draws: tuple[int, int, int, int], rate: int, suffix_first: int) -> tuple:
    """Number of units, form, code points of prefix and middle, and the rearranged text.

    The first two draws choose the cuts, the third whether to rearrange at all
    (``rate`` per cent), the fourth whether the suffix comes first.
    """
    lengths = line_lengths(text)
    n = len(lengths)
    if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= rate:
        return n, "plain", None, None, text
    units = SkipList(lengths)
    first, second = sorted(units.offset(draw % (n + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    documents: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, result: str = "fim", text_column: str = "text"
) -> DataFrame:
    """``documents`` with a struct column ``result``: n, form, prefix_chars, middle_chars and output.

    ``seed`` and the row's doc_id alone decide the cuts and the form, so a repeated
    row gives the same output and a lost task too. ``rate`` per cent of the texts
    are rearranged, ``suffix_first`` per cent of those in the form ``spm``. Texts that
    are empty (NULL counts as empty) or contain a mark stay ``plain``. A NULL doc_id
    counts as empty text. ``result`` replaces a column of that name.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def apply(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for key, text in zip(keys, texts):
            draws = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
            rows.append(rearrange(text, draws, rate, suffix_first))
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return documents.withColumn(result, apply(key, F.coalesce(F.col(f"`{text_column}`"), F.lit(""))))


def restore(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)))
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )


def document_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is cut and rearranged, with digests of the result and of the text restored from it."""
    fim = F.col("fim")
    return fill_in_middle(table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[fim[c].alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")],
        F.sha2(fim["output"], 256).alias("output_sha256"),
        F.sha2(restore(fim["output"], fim["form"]), 256).alias("restored_sha256"),
    )
