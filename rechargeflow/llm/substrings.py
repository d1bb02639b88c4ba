"""Removing long byte strings that occur more than once in a corpus.

This is suffix sorting by blocks, cut down to what the question needs: suffixes
have to be told apart only in their first ``length`` bytes. Two ideas bound the work.

A difference cover is a set of residues such that any two positions meet it after
the same number of steps, fewer than its period. So if two strings of ``length``
bytes are equal, so are two shorter ones that both start at covered positions
inside them. Ranking only those, a tenth of all positions, finds every stretch in
which a repeated string can start.

Long repeats are settled next, by comparing longer strings at covered positions.
Of all copies of such a string only the first stays open, to stand for the others.

The suffixes that start at the places still open are then sorted one range at a
time, and each range is dealt into buckets, so neither a task nor the disk ever
holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.storage import discard, stored

#: Difference covers by period; each difference between residues occurs exactly once.
COVERS = {
    1: (0,),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}
#: Strings that a task compares at a time.
CHUNK = 2_000_000


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on. Of n strings, any two that differ have equal ones with a chance of n**2 / 2**65."""
    if length < 8:
        width, h = 1, data.astype(np.uint64) + np.uint64(1)
    else:  # eight bytes from each position on, read in one go
        width, h = 8, np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,)).copy()
    while width < length:
        step = min(width, length - width)
        mixed = h[: len(h) - step] * np.uint64(0xBF58476D1CE4E5B9 + 2 * width)
        mixed += h[step:]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        h, width = mixed, width + step
    return h


def packed(values: np.ndarray) -> bytes:
    """Sorted values as steps from one to the next, which compress better."""
    return np.diff(np.sort(values), prepend=np.uint32(0)).astype(np.uint32).tobytes()


def unpacked(steps: list[bytes] | None) -> np.ndarray:
    return np.concatenate([np.cumsum(np.frombuffer(m, np.uint32), dtype=np.int64) for m in steps]) if steps else np.zeros(0, np.int64)


def equal_runs(h: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values that ``order`` sorts: the smallest index of each value, and for each place in the order the number of its value."""
    h = h[order]
    new = np.r_[True, h[1:] != h[:-1]] if len(h) else np.zeros(0, bool)
    return np.minimum.reduceat(order, np.flatnonzero(new)) if len(h) else order, np.cumsum(new) - 1


def repeats(h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first index of each value in the values' order, the indexes of values that occur more than once, and whether each of these is its value's first."""
    order = np.argsort(h)
    first, run = equal_runs(h, order)
    often = np.bincount(run, minlength=len(first))[run] > 1
    return first, order[often], order[often] == first[run[often]]


def repeated_strings(texts: DataFrame, length: int, candidates: Callable[..., np.ndarray], buckets: int, part: tuple[int, int] = (0, 1)) -> DataFrame:
    """Find the strings of ``length`` bytes that start at more than one candidate place.

    ``texts``: row, text and columns of marks, from which ``candidates(size, *marks)``
    tells the places of a text. Only strings in the given part of the order are looked
    at: (k, n) is the k-th of n. Returns for each row with such strings marks: packed,
    twice each place, plus one at the string's first occurrence in the order of rows.

    A task sends each different string once, so even one that is in every text reaches
    its bucket no more often than there are chunks of texts. Buckets answer by chunk,
    and the answers for a chunk are then dealt out to its texts.
    """
    low, high = (int(2**32 * k / part[1]) for k in (part[0], part[0] + 1))
    schema = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("places", pa.binary()), ("rows", pa.binary()), ("starts", pa.binary())])
    answer = pa.schema([schema.field(c) for c in ("chunk", "places", "rows", "starts")])

    def send(chunk: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows, sizes, hashes, places = zip(*chunk)
        starts = np.cumsum([0, *sizes[:-1]])
        h = np.concatenate(hashes)
        at = np.concatenate([p + start for p, start in zip(places, starts)]).astype(np.uint32)
        first, again, is_first = repeats(h)
        spread = (rows[0] * 0x9E3779B97F4A7C15 % 2**64 >> 32) % buckets
        sent = [(spread, rows[0], None, packed(at[again] * np.uint32(2) + is_first), np.array(rows, np.int64).tobytes(), starts.tobytes())]
        h, at = h[first], at[first]
        bucket = ((h >> np.uint64(32)) - np.uint64(low)) * np.uint64(buckets) // np.uint64(high - low)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            sent.append((k, rows[0], h[cuts[k] : cuts[k + 1]].tobytes(), at[cuts[k] : cuts[k + 1]].tobytes(), None, None))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*sent), schema)], schema=schema)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = [], 0
        for b in batches:
            for row, text, *marks in zip(*b.columns):
                data = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
                if len(data) < length:
                    continue
                at = candidates(len(data) - length + 1, *(m.as_py() for m in marks))
                if not len(at):
                    continue
                h = string_hashes(data, length)[at]
                if part[1] > 1:
                    own = (h >> np.uint64(32) >= low) & (h >> np.uint64(32) < high)
                    h, at = h[own], at[own]
                chunk.append((row.as_py(), len(data), h, at))
                held += len(at) + len(data) // 64
                if held >= CHUNK:
                    yield send(chunk)
                    chunk, held = [], 0
        if chunk:
            yield send(chunk)

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        known = table.filter(pa.compute.is_valid(table["rows"])).select(answer.names).cast(answer)
        sent = table.filter(pa.compute.is_valid(table["hashes"]))
        if not len(sent):
            return known
        places = [np.frombuffer(p.as_buffer(), np.uint32) for p in sent["places"]]
        _, again, is_first = repeats(np.concatenate([np.frombuffer(h.as_buffer(), np.uint64) for h in sent["hashes"]]))
        ends = np.cumsum([len(p) for p in places])
        order = np.argsort(again)
        again, is_first = again[order], is_first[order]
        found = np.concatenate(places)[again] * np.uint32(2) + is_first
        cuts = np.searchsorted(again, np.r_[0, ends])
        hit = np.flatnonzero(np.diff(cuts))
        own = pa.table([sent["chunk"].take(pa.array(hit)), pa.array([packed(found[cuts[k] : cuts[k + 1]]) for k in hit], pa.binary()), pa.nulls(len(hit), pa.binary()), pa.nulls(len(hit), pa.binary())], schema=answer)
        return pa.concat_tables([known, own])

    def deal_out(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_valid(table["rows"]))
        rows, starts = (np.frombuffer(known[c][0].as_py(), np.int64) for c in ("rows", "starts"))
        found = np.sort(unpacked(table["places"].to_pylist()))
        cuts = np.r_[np.searchsorted(found, 2 * starts), len(found)]
        hit = np.flatnonzero(np.diff(cuts))
        return pa.table({"row": rows[hit], "marks": pa.array([packed((found[cuts[k] : cuts[k + 1]] - 2 * starts[k]).astype(np.uint32)) for k in hit], pa.binary())})

    sent = texts.mapInArrow(deal, "bucket int, chunk long, hashes binary, places binary, rows binary, starts binary")
    answers = sent.groupBy("bucket").applyInArrow(match, "chunk long, places binary, rows binary, starts binary")
    return answers.groupBy("chunk").applyInArrow(deal_out, "row long, marks binary")


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """For each of ``size`` places, whether one of the stretches of ``width`` places covers it."""
    opened = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    opened -= np.bincount(np.clip(starts + width, 0, size), minlength=size + 1)
    return np.cumsum(opened[:-1]) > 0


def remove_repeated_strings(docs: DataFrame, length: int = 200, passes: int = 2, bytes_per_bucket: int = 16_000_000) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes, a null text as empty. Strings lie within one
    text, may overlap, and are judged on the texts as they came, so all occurrences
    go, the first included. Returns one row for each row of ``docs``: doc_id,
    n_bytes, n_removed, n_spans (unbroken removed stretches), kept_sha256 (of the
    bytes left, joined) and removed (the stretches as start and end, in bytes).
    """
    period = max(p for p in COVERS if p == 1 or 2 * p <= length)
    cover = np.array(COVERS[period])
    longer = length + period - 1
    text = F.coalesce("text", F.lit(""))
    texts = stored(docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("sha256")).withColumn("row", F.monotonically_increasing_id()))
    total = texts.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    buckets = int(8 + total // bytes_per_bucket)

    def cover_places(size: int) -> np.ndarray:
        # A sample is shorter than the strings by period - 1, so it fits at that many more places.
        at = (np.arange(0, size, period)[:, None] + cover).ravel()
        return at[at < size]

    def may_repeat(size: int, samples: bytes) -> np.ndarray:
        return covered(size, (unpacked([samples]) >> 1) - period + 1, period)

    def long_places(size: int, samples: bytes) -> np.ndarray:
        at = cover_places(size)
        return at[may_repeat(size, samples)[at]]

    def open_places(size: int, samples: bytes, long: bytes | None) -> np.ndarray:
        # The strings in a longer one that occurred before are the same as those there.
        marks = unpacked([long] if long else None)
        return np.flatnonzero(may_repeat(size, samples) & ~covered(size, marks[marks % 2 == 0] >> 1, period))

    samples = stored(repeated_strings(texts.select("row", "text"), length - period + 1, cover_places, buckets))
    likely = stored(texts.select("row", "text").join(samples.withColumnRenamed("marks", "samples"), "row"))
    sizes = stored(texts.select("row", "doc_id", "n_bytes", "sha256"))
    discard(samples)
    discard(texts)
    long = repeated_strings(likely, longer, long_places, buckets)
    left = stored(likely.join(long.withColumnRenamed("marks", "long"), "row", "left").select("row", "text", "samples", "long"))
    discard(likely)
    parts = [stored(repeated_strings(left, length, open_places, buckets, (k, passes))) for k in range(passes)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns: list[list] = [[], [], []]
            for text, long, marks in zip(*b.columns[1:]):
                data = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
                gone = covered(len(data), unpacked(marks.as_py()) >> 1, length)
                if long.is_valid:
                    gone |= covered(len(data), unpacked([long.as_py()]) >> 1, longer)
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                for column, x in zip(columns, (int(gone.sum()), hashlib.sha256(data[~gone].tobytes()).hexdigest(), [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])):
                    column.append(x)
            kinds = [pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, columns, kinds)], ["row", "n_removed", "kept", "removed"])

    starts = reduce(DataFrame.unionByName, parts).groupBy("row").agg(F.collect_list("marks").alias("marks"))
    changed = (
        left.select("row", "text", "long").join(starts, "row", "left").where("long is not null or marks is not null")
        .mapInArrow(cut, "row long, n_removed long, kept string, removed array<struct<start: long, end: long>>")
    )
    return sizes.join(changed, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce(F.when(F.col("removed").isNotNull(), F.size("removed")), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept", "sha256").alias("kept_sha256"), "removed",
    )
