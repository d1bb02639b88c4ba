"""Scoring texts by prediction by partial matching (PPM).

The model is a trie of byte contexts up to a fixed order. A byte that followed the
longest known context is coded by how often it did; otherwise the coder escapes to
the next shorter context, from which the bytes of the longer one are excluded.
Escapes are estimated by the number of different bytes seen. As the trie no longer
changes while texts are scored, every byte string has one code length. It is worked out
once for each string that occurs; tasks hold those of the most frequent strings, and the
others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.language import in_fold
from rechargeflow.llm.storage import stored

#: Ends a text. Neither this byte nor the one that pads the first contexts occurs in UTF-8.
END, PAD = 0xFF, 0xFE
#: Bytes that are scored at a time.
SLICE = 1 << 20


def tokens_of(text: bytes) -> list[bytes]:
    return text.split()


def as_bytes(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def packed(text: bytes, order: int) -> Iterator[np.ndarray]:
    """For each byte and the end, the ``order`` bytes before it and itself as one number, the earliest in the lowest place."""
    whole = np.frombuffer(bytes([PAD]) * order + text + bytes([END]), np.uint8)
    for start in range(0, len(text) + 1, SLICE):
        part = whole[start : start + SLICE + order]
        gram = np.zeros(len(part) - order, np.uint64)
        for k in range(order + 1):
            gram |= part[k : k + len(gram)].astype(np.uint64) << np.uint64(8 * k)
        yield gram


@dataclass
class Level:
    """Contexts of one length with what was seen after them. Sorted by context, then byte."""

    grams: np.ndarray  # context and byte
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray  # of each context's counts
    distinct: np.ndarray  # bytes seen after each context
    excluded: np.ndarray  # counts that those bytes have in the next shorter context


def find(values: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each sought value lies in the sorted ``values``, and whether it is there."""
    if not len(values):
        return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
    at = np.minimum(np.searchsorted(values, sought), len(values) - 1)
    return at, values[at] == sought


class ByteModel:
    """PPM code lengths from the counts of all byte strings of length ``order`` + 1 and less."""

    def __init__(self, order: int, grams: dict[int, tuple[np.ndarray, np.ndarray]]):
        """``grams``: for each context length the packed strings and their counts."""
        self.order, self.levels = order, []
        for k in range(order + 1):
            gram, count = grams.get(k, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            sort = np.argsort(gram)
            gram, count = gram[sort], count[sort].astype(np.float64)
            context, at = np.unique(self.context(gram, k), return_inverse=True)
            excluded = np.zeros(len(context))
            if k:
                shorter = self.levels[-1]
                where, there = find(shorter.grams, gram >> np.uint64(8))
                excluded = np.bincount(at, np.where(there, shorter.counts[where], 0), len(context))
            self.levels.append(Level(gram, count, context, np.bincount(at, count, len(context)), np.bincount(at, minlength=len(context)).astype(float), excluded))

    @staticmethod
    def context(gram: np.ndarray, order: int) -> np.ndarray:
        return gram & np.uint64((1 << 8 * order) - 1)

    def walk(self, gram: np.ndarray) -> np.ndarray:
        """Log10 probability of each string's byte after its context, from the longest context down."""
        result = np.zeros(len(gram))
        left = np.arange(len(gram))
        # What the bytes of the longer context take away from the totals of the next one.
        count_out, distinct_out = np.zeros(len(gram)), np.zeros(len(gram))
        for k in range(self.order, -1, -1):
            level, own = self.levels[k], gram[left] >> np.uint64(8 * (self.order - k))
            at, known = find(level.contexts, self.context(own, k))
            if not len(level.contexts):
                continue
            total = np.where(known, level.total[at] - count_out[left], 0)
            distinct = np.where(known, level.distinct[at] - distinct_out[left], 0)
            there, seen = find(level.grams, own)
            scale = np.maximum(total + distinct, 1)
            escapes = ~seen & (distinct > 0)
            result[left] += np.log10(np.where(seen, level.counts[there], np.where(escapes, distinct, scale)) / scale)
            count_out[left], distinct_out[left] = np.where(known, level.excluded[at], 0), np.where(known, level.distinct[at], 0)
            left = left[~seen]
        result[left] -= np.log10(np.maximum(256 - distinct_out[left], 1))
        return result

    def score(self, text: bytes) -> float:
        """Log10 probability of the text and its end."""
        return float(sum(self.walk(gram).sum() for gram in packed(text, self.order)))


class CostTable:
    """Log10 probabilities of byte strings, found by hash."""

    def __init__(self, order: int, gram: np.ndarray, cost: np.ndarray):
        """``gram``: packed strings of length ``order`` + 1, the most frequent first."""
        self.order = order
        self.shift = np.uint64(64 - max(10, int(len(gram)).bit_length() + 1))
        self.slots = np.full(1 << int(64 - self.shift), ~np.uint64(0))
        self.costs = np.zeros(len(self.slots))
        slot, first = np.unique(self.slot(gram), return_index=True)
        self.slots[slot], self.costs[slot] = gram[first], cost[first]
        # Strings whose slot a more frequent one has.
        gram, cost = np.delete(gram, first), np.delete(cost, first)
        sort = np.argsort(gram)
        self.others, self.other_costs = gram[sort], cost[sort]

    def slot(self, gram: np.ndarray) -> np.ndarray:
        return ((gram * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def score(self, text: bytes) -> tuple[float, np.ndarray]:
        """Log10 probability of the strings of the text that are in the table, and all its other strings."""
        total, missing = 0.0, []
        for gram in packed(text, self.order):
            slot = self.slot(gram)
            known = self.slots[slot] == gram
            total += self.costs[slot[known]].sum()
            gram = gram[~known]
            at, known = find(self.others, gram)
            total += self.other_costs[at[known]].sum()
            missing.append(gram[~known])
        return float(total), np.concatenate(missing)


def count_strings(texts: DataFrame, order: int) -> DataFrame:
    """gram (packed byte string) and n over all rows of ``text``, added up in each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        raw: list[np.ndarray] = []

        def fold() -> None:
            gram, n = np.unique(np.concatenate(raw), return_counts=True)
            raw.clear()
            held.append((gram, n))
            if len(held) > 8:
                merge()

        def merge() -> None:
            gram, at = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
            held[:] = [(gram, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64))]

        for b in batches:
            for text in b.column(0):
                raw += packed(as_bytes(text.as_py()), order)
                if sum(map(len, raw[-64:])) > SLICE or len(raw) > 2000:
                    fold()
            if held and len(held[0][0]) > 4_000_000:
                merge()
                yield from emit(held.pop())
        if raw:
            fold()
        if held:
            merge()
            yield from emit(held.pop())

    def emit(counted: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        gram, n = counted
        for k in range(0, len(gram), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(gram[k : k + 100_000].view(np.int64)), pa.array(n[k : k + 100_000])], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def suffixes(gram: np.ndarray, n: np.ndarray, cut: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings without their first ``cut`` bytes, with their counts added up."""
    gram, at = np.unique(gram >> np.uint64(8 * cut), return_inverse=True)
    return gram, np.bincount(at, n, len(gram))


def string_costs(training: DataFrame, others: DataFrame, order: int, most_at_once: int = 1_000_000) -> DataFrame:
    """gram, n and cost for every byte string of length ``order`` + 1 in ``training`` or ``others``.

    n is how often it occurs in both, cost its log10 probability under the PPM model
    of all strings in ``training``. A string's cost depends on those that share the end
    of its context. So strings that share its last two bytes are worked on together,
    and only the counts for shorter contexts, at most 2^16 or so, are sent to every task.
    """
    near = min(order, 2)
    counted = stored(
        count_strings(training, order).withColumn("trained", F.col("n"))
        .unionByName(count_strings(others, order).withColumn("trained", F.lit(0).cast("long")))
        .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))
    )
    short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    if near:
        ends = counted.where("trained > 0").groupBy(F.shiftrightunsigned("gram", 8 * (order - near + 1)).alias("gram")).agg(F.sum("trained").alias("trained")).toArrow()
        gram, n = ends["gram"].to_numpy().view(np.uint64), ends["trained"].to_numpy()
        short = {k: suffixes(gram, n, near - 1 - k) for k in range(near)}
    shared = counted.sparkSession.sparkContext.broadcast(short)

    def priced(gram: np.ndarray, n: np.ndarray, trained: np.ndarray) -> Iterator[pa.RecordBatch]:
        known = trained > 0
        model = ByteModel(order, shared.value | {k: suffixes(gram[known], trained[known], order - k) for k in range(near, order + 1)})
        for k in range(0, len(gram), 100_000):
            part = gram[k : k + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(n[k : k + 100_000]), pa.array(model.walk(part))], ["gram", "n", "cost"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        rows, most = 0, most_at_once
        for b in batches:
            held.append([c.to_numpy() for c in b.columns])
            rows += b.num_rows
            if rows > most:
                ending, gram, n, trained = map(np.concatenate, zip(*held))
                # More strings with the last ending may follow.
                cut = int(np.searchsorted(ending, ending[-1]))
                if cut:
                    yield from priced(gram[:cut].view(np.uint64), n[:cut], trained[:cut])
                held, rows = [[ending[cut:], gram[cut:], n[cut:], trained[cut:]]], rows - cut
                most = max(most_at_once, 2 * rows)
        if rows:
            _, gram, n, trained = map(np.concatenate, zip(*held))
            yield from priced(gram.view(np.uint64), n, trained)

    ending = F.shiftrightunsigned("gram", 8 * (order - near)).bitwiseAND(F.lit((1 << 8 * near) - 1))
    together = counted.select(ending.alias("ending"), "gram", "n", "trained").repartition("ending").sortWithinPartitions("ending")
    return stored(together.mapInArrow(run, "gram long, n long, cost double"))


def frequent_costs(costs: DataFrame, order: int, most_strings: int) -> CostTable:
    """The table of the most frequent strings, ``most_strings`` at most."""
    size = F.floor(16 * F.log2("n"))
    least, kept = None, 0
    for r in costs.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        kept += r["count"]
        if kept > most_strings:
            break
        least = r["size"]
    rows = costs.where(F.lit(False) if least is None else size >= least).toArrow()
    sort = np.argsort(-rows["n"].to_numpy(), kind="stable")
    return CostTable(order, rows["gram"].to_numpy().view(np.uint64)[sort], rows["cost"].to_numpy()[sort])


def count_words(texts: DataFrame, most_held: int = 400_000) -> DataFrame:
    """word and n over all rows of ``text``, added up in each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for b in batches:
            for text in b.column(0):
                counts.update(tokens_of(as_bytes(text.as_py())))
                if len(counts) > most_held:
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, folds: int = 7, held_out_fold: int = 2, order: int = 4, frequent_share: float = 2e-6, most_strings: int = 1_000_000) -> DataFrame:
    """Score every document with a byte model and a word model learned from all folds but one.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score and score. Texts are scored whole with A-Z in lower
    case; a null text counts as empty. ``base_score`` is the log10 probability of
    the words and one end under word counts with one added to each; ``score`` is
    that of the bytes and their end under the PPM model.

    Words that make up more than ``frequent_share`` of the training tokens, which
    can't be more than 1 / frequent_share, are looked up in each task. All others meet their counts in a join,
    where none of them can have more than that share of the rows. In the same way, tasks
    hold the code lengths of the ``most_strings`` most frequent byte strings and those of all others are joined.
    """
    held_out = in_fold("doc_id", folds, held_out_fold)
    training = docs.where(~held_out).select("text")
    words = stored(count_words(training))
    n_texts = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens = n_words + n_texts
    scale = float(np.log10(train_tokens + distinct + (n_texts > 0) + 1))
    frequent = words.where(F.col("n") > frequent_share * train_tokens).toArrow().to_pandas()
    costs = string_costs(training, docs.where(held_out).select("text"), order)
    shared = docs.sparkSession.sparkContext.broadcast((frequent_costs(costs, order, most_strings), dict(zip(map(bytes, frequent["word"]), np.log10(frequent["n"] + 1.0)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent = shared.value
        for b in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for value in b.column(2):
                text = as_bytes(value.as_py())
                tokens = tokens_of(text)
                logs = [frequent.get(t) for t in tokens]
                known = [x for x in logs if x is not None]
                rare = [t for t, x in zip(tokens, logs) if x is None]
                score, strings = table.score(text)
                row = (len(tokens) + 1, len(known) + (n_texts > 0), sum(known) + np.log10(n_texts + 1) - scale * (len(tokens) + 1), score, rare, strings.view(np.int64))
                for column, x in zip(columns, row):
                    column.append(x)
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *map(pa.array, columns, kinds)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare", "strings"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<binary>, strings array<long>"
    # Row numbers tell documents apart even where an id repeats; storing them makes them final.
    scored = stored(docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    more = (
        scored.select("row", F.explode("rare").alias("word")).join(words, "word")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    more_bytes = scored.select("row", F.explode("strings").alias("gram")).join(costs, "gram").groupBy("row").agg(F.sum("cost").alias("more_score"))
    return scored.drop("rare", "strings").join(more, "row", "left").join(more_bytes, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
