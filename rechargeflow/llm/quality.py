"""Ordinal quality model for documents with graded ratings.

A cumulative-link regression has one weight for each hashed text feature, shared by
all grades, and ordered thresholds between the grades:
P(grade > k) = sigmoid(score - threshold_k). That gives an expected grade, and the
probability of reaching any grade, to select documents by.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets of hashed features.
WIDTH = 1 << 16
#: Measures of a text's shape, in the first buckets.
SHAPES = 54
#: Value of a word that occurs, and letters of a word that count as its stem.
PRESENT, STEM = 0.3, 5
BARE_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and their values: how kinds of characters follow each other, how long and repetitive
    the text is, and which words occur, as written, without punctuation, and by their stems."""
    text = text or ""
    lower = text.lower().encode("utf-8", "surrogatepass")
    words = lower.split()
    n = max(1, len(words))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    between = lambda low, high: (codes >= ord(low)) & (codes <= ord(high))
    kind = np.select([codes == 32, codes == 10, between("0", "9"), between("A", "Z"), between("a", "z"), codes > 127], range(6), 6)
    pairs = np.bincount(kind[:-1] * 7 + kind[1:], minlength=49) / max(1, len(codes) - 1)
    shape = [1.0, len(set(words)) / n, min(1, len(codes) / n / 20), np.log1p(n) / 10, sum(w[-1:] in b".!?" for w in words) / n]
    bare = set(BARE_WORD.findall(lower))
    found = {*words, *bare, *(w[:STEM] + b"*" for w in bare if len(w) >= STEM)}
    hashed = np.unique(np.fromiter(map(crc32, found), np.uint32, len(found)) % np.uint32(WIDTH - SHAPES)) + np.uint32(SHAPES)
    return np.r_[np.arange(SHAPES), hashed].astype(np.int32), np.r_[pairs, shape, np.full(len(hashed), PRESENT)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalModel:
    """Shared weights, and ascending thresholds between the sorted ``grades``."""

    def __init__(self, grades: list[float]):
        self.grades = np.array(grades, float)
        self.weights = np.zeros(WIDTH)
        self.thresholds = np.linspace(-1, 1, max(0, len(grades) - 1))

    def tail(self, score: float) -> np.ndarray:
        """Probability of each grade or a higher one."""
        return np.r_[1.0, sigmoid(score - self.thresholds)]

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12, rate: float = 0.1, penalty: float = 1e-5) -> None:
        """Ascend the likelihood of the grades row by row, with a step for each weight that shrinks as it moves."""
        if len(self.grades) < 2:
            return
        squares, threshold_squares = np.full(WIDTH, 1e-6), np.full(len(self.thresholds), 1e-6)
        for _ in range(passes):
            for (at, x), label in zip(rows, labels):
                tail = np.r_[self.tail(x @ self.weights[at]), 0.0]
                # P(grade) is the difference of two tails; their slopes are p(1 - p).
                p, slope = max(tail[label] - tail[label + 1], 1e-9), tail * (1 - tail)
                g = (slope[label] - slope[label + 1]) / p * x - penalty * self.weights[at]
                squares[at] += g * g
                self.weights[at] += rate * g / np.sqrt(squares[at])
                push = np.zeros(len(self.thresholds))
                if label:
                    push[label - 1] -= slope[label] / p
                if label < len(push):
                    push[label] += slope[label + 1] / p
                threshold_squares += push * push
                self.thresholds = np.maximum.accumulate(self.thresholds + rate * push / np.sqrt(threshold_squares))

    def grade(self, text: str | None) -> tuple[float | None, list[float]]:
        """Expected grade and the probability of reaching each grade."""
        if not len(self.grades):
            return None, []
        at, x = text_features(text)
        tail = self.tail(x @ self.weights[at])
        return float(self.grades[0] + tail[1:] @ np.diff(self.grades)), tail.tolist()


def train_quality_model(docs: DataFrame, ratings: DataFrame, sample_size: int = 16_000) -> OrdinalModel:
    """Fit on about ``sample_size`` rated documents, read whole.

    ``ratings``: doc_id and grade, a number. Null grades are ignored; a document rated
    several times counts each time. The grades found become the model's scale.
    """
    ratings = ratings.where("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("double").alias("grade"))
    sizes = {r["grade"]: r["count"] for r in ratings.groupBy("grade").count().collect()}
    model = OrdinalModel(sorted(sizes))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = ratings.where(order < 1e6 * sample_size / max(1, sum(sizes.values()))).orderBy(order, "doc_id", "grade").limit(2 * sample_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [text_features(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([at.tobytes() for at, _ in found], pa.binary()), pa.array([x[:SHAPES].tolist() for _, x in found], pa.list_(pa.float64()))], ["grade", "buckets", "shape"])

    # The sample is bounded, so every task can hold its ids and texts aren't shuffled.
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = rated.mapInArrow(run, "grade double, buckets binary, shape array<double>").toArrow().to_pandas()
    rows = rows.sort_values(["grade", "buckets"]).sample(frac=1, random_state=1)
    features = []
    for buckets, shape in zip(rows["buckets"], rows["shape"]):
        at = np.frombuffer(buckets, np.int32)
        features.append((at, np.r_[shape, np.full(len(at) - SHAPES, PRESENT)]))
    model.fit(features, np.searchsorted(model.grades, rows["grade"]))
    return model


def grade_documents(docs: DataFrame, model: OrdinalModel, select_from: float, least_probability: float = 0.5) -> DataFrame:
    """Grade every document by its whole text.

    Returns one row for each row of ``docs``: doc_id; expected_grade; p_select, the
    probability of grade ``select_from`` or higher; and selected, whether that is at
    least ``least_probability``. A null text is graded like an empty one. Without any
    ratings to learn from, grades are null and nothing is selected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    step = int(np.searchsorted(model.grades, select_from))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            grades, tails = [], []
            for text in b.column(1):
                grade, tail = shared.value.grade(text.as_py())
                grades.append(grade)
                tails.append(tail[step] if step < len(tail) else 0.0)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(grades, pa.float64()), pa.array(tails, pa.float64()), pa.array([p >= least_probability for p in tails], pa.bool_())], ["doc_id", "expected_grade", "p_select", "selected"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, expected_grade double, p_select double, selected boolean")
