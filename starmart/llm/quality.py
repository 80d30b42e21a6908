"""Score how likely a text is good prose.

Naive Bayes support vectors: a text is the set of its four-byte sequences, each
weighted by how much more often it occurs in good than in bad texts. A linear
model over those weights is fitted to the hinge loss by dual coordinate descent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import id_remainder, labelled_sample, table

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 8000
#: Documents of which one in so many sets the scale of the scores instead of the weights.
CALIBRATION_SHARE = 5
BITS = 18
REPETITION_STEPS = 64


def features(text: str | None) -> np.ndarray:
    """Sorted ids of the hashed four-byte sequences of a text, then one id for how much it repeats itself."""
    raw = np.frombuffer(b"   " + (text or "").encode("utf-8", "surrogatepass") + b"   ", np.uint8).astype(np.uint32)
    grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    ids = np.unique(grams * np.uint32(2654435761) >> np.uint32(32 - BITS))
    repeats = min(int(4 * math.log2(len(grams) / len(ids))), REPETITION_STEPS - 1)
    return np.append(ids, np.uint32((1 << BITS) + repeats))


@dataclass
class QualityModel:
    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, ids: np.ndarray) -> float:
        ratios = self.ratios[ids]
        return float(self.weights[ids] @ ratios / math.sqrt(ratios @ ratios + 1e-9) + self.bias)

    def score(self, text: str | None) -> float:
        x = self.slope * self.margin(features(text)) + self.offset
        return 1 / (1 + math.exp(-min(max(x, -30), 30)))


def fit(rows: list[np.ndarray], good: np.ndarray, epochs: int = 10, cost: float = 1.0) -> QualityModel:
    """Fit the model to feature ids and labels. With one class only, every score is that class's smoothed share."""
    size = (1 << BITS) + REPETITION_STEPS
    counts = np.ones((2, size))
    for ids, y in zip(rows, good):
        counts[int(y)][ids] += 1
    totals = np.array([max((~good).sum(), 1), max(good.sum(), 1)])
    ratios = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    model = QualityModel(np.zeros(size), ratios, 0.0, 0.0, math.log((good.sum() + 1) / ((~good).sum() + 1)))
    held = np.arange(len(rows)) % CALIBRATION_SHARE == 0
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        return model
    order = np.flatnonzero(~held)
    values = {}
    for i in order:
        v = ratios[rows[i]]
        values[i] = v / math.sqrt(v @ v + 1e-9)
    signs, duals, random = np.where(good, 1.0, -1.0), np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in random.permutation(order):
            slack = signs[i] * (model.weights[rows[i]] @ values[i] + model.bias) - 1
            dual = min(max(duals[i] - slack / 2, 0.0), cost)
            if step := (dual - duals[i]) * signs[i]:
                model.weights[rows[i]] += step * values[i]
                model.bias += step
                duals[i] = dual
    margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(held)])
    model.slope, model.offset = _logistic(margins, good[held])
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the chance that ``y`` holds, with smoothed targets as Platt scaling uses."""
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        g, h = p - target, p * (1 - p) + 1e-9
        hessian = np.array([[h @ (x * x) + 1e-3, h @ x], [h @ x, h.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [g @ x + 1e-3 * (slope - 1), g.sum()])
        slope, offset = slope - np.clip(step[0], -2, 2), offset - np.clip(step[1], -2, 2)
    return float(slope), float(offset)


def learn(sample: DataFrame) -> QualityModel:
    """Fit a model to the rows (doc_id, text, label) of a bounded sample; only feature ids reach the driver."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: features(x).astype("<u4").tobytes())

    rows = sample.select("doc_id", "label", encode("text").alias("ids")).toPandas().sort_values(["doc_id", "ids"])
    return fit([np.frombuffer(x, "<u4") for x in rows["ids"]], rows["label"].to_numpy(dtype=bool))


def score_quality(documents: DataFrame, model: QualityModel, result: str = "score", text_column: str = "text") -> DataFrame:
    """``documents`` with the chance that each text is good prose; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in texts], dtype="float64")

    return documents.withColumn(result, score(F.col(f"`{text_column}`")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents from a model that never sees the labels of a quarter of them."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = learn(labelled_sample(documents, table(spark, base_dir, "labels"), "quality", ~held_out, SAMPLE_ROWS))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
