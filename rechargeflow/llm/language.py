"""Language identification by sparse multinomial logistic regression.

Features are character n-grams of one to three letters, hashed, weighted by TF-IDF
and scaled to length one. The weights are learned online with
follow-the-regularised-leader, whose elastic-net penalty leaves most at zero, and
a temperature fitted on rows that the weights have not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of hashed n-grams.
WIDTH = 1 << 15
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often the text, in lower case, has n-grams of each bucket."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(WIDTH)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(1, min(3, len(codes)) + 1):
        gram = (gram[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
        counts += np.bincount(gram >> np.uint32(17), minlength=WIDTH)
    return counts


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageModel:
    """Weights for each bucket and language, with the temperature of the probabilities."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((WIDTH + 1, len(languages)))  # the last row is the bias

    def features(self, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf
        return np.append(x / max(np.sqrt(x @ x), 1e-12), 1.0)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        p = np.exp((scores - scores.max(axis=-1, keepdims=True)) / self.temperature)
        return p / p.sum(axis=-1, keepdims=True)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.5) -> None:
        """``rows``: buckets and values of each example, in random order."""
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(passes):
            for (at, x), label in zip(rows, labels):
                w = -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((1 + np.sqrt(n[at])) / rate + l2)
                scores = x @ w
                p = np.exp(scores - scores.max())
                error = p / p.sum()
                error[label] -= 1
                g = x[:, None] * error
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
                n[at] += g * g
        self.weights = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    def calibrate(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """Take the temperature with the least log loss."""
        if not len(rows):
            return
        scores = np.stack([x @ self.weights[at] for at, x in rows])

        def loss(temperature: float) -> float:
            self.temperature = temperature
            return -np.log(np.maximum(self.probabilities(scores)[np.arange(len(labels)), labels], 1e-12)).mean()

        self.temperature = min(np.geomspace(0.02, 5, 60), key=loss)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = self.probabilities(self.features(ngram_counts(text)) @ self.weights)
        return self.languages[int(p.argmax())], float(p.max())


def train_language_model(labelled: DataFrame, sample_size: int = 4000) -> LanguageModel:
    """Learn from the columns text and lang of ``labelled``.

    The IDF counts all its texts. The weights are fitted on about ``sample_size``
    whole texts, an equal number of each language as far as there are enough. Copies
    of a text are in that sample once.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WIDTH, np.int64)
        for b in batches:
            for text in b.column(0):
                total += ngram_counts(text.as_py()) > 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["bucket", "n"])

    frequency = np.zeros(WIDTH)
    for r in labelled.select("text").mapInArrow(document_frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        frequency[r["bucket"]] = r["n"]
    model = LanguageModel(languages, np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1)
    if not languages:
        return model

    order = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(1e6 * sample_size / len(languages) / n)) for k, n in sizes.items()))

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            buckets, values = [], []
            for text in b.column(2):
                counts = ngram_counts(text.as_py())
                at = np.flatnonzero(counts)
                buckets.append(at.astype(np.int32).tobytes())
                values.append(counts[at].astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(buckets, pa.binary()), pa.array(values, pa.binary())], ["place", "lang", "buckets", "counts"])

    chosen = labelled.where(order < share[F.col("lang")]).dropDuplicates(["lang", "text"]).select(order.alias("place"), "lang", "text")
    counted = chosen.mapInArrow(sparse, "place long, lang string, buckets binary, counts binary")
    sample = counted.orderBy("place", "lang").limit(2 * sample_size).toPandas()
    sample = sample.sample(frac=1, random_state=1)
    rows = []
    for buckets, counts in zip(sample["buckets"], sample["counts"]):
        at = np.frombuffer(buckets, np.int32)
        x = np.frombuffer(counts, np.float32) * model.idf[at]
        rows.append((np.append(at, WIDTH), np.append(x / np.sqrt(x @ x) if len(x) else x, 1.0)))
    labels = sample["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    cut = len(rows) - len(rows) // 5
    model.fit(rows[:cut], labels[:cut])
    model.calibrate(rows[cut:], labels[cut:])
    return model


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` with lang_pred and score (0 to 1), the probability of that language, as further columns.

    A text without letters, or null, is ``und`` with score 0. Columns of ``docs`` that have these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shared.value.predict(t.as_py()) for t in b.column(place)]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*b.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, as text, leaves ``fold`` over when divided by ``folds``. Null ids are in every fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True))


def identify_languages(docs: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Predict the language of every document with a model learned from all folds but one.

    Returns doc_id, held_out, lang_pred and score. Only ``text`` is used for a prediction.
    """
    held_out = in_fold("doc_id", folds, held_out_fold)
    model = train_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
