"""Benchmark items that occur inside training documents.

An item is short and a document can be long, so their Jaccard similarity says
little; what counts is the share of the item's shingles that the document holds.
The MinHash sketch is therefore taken of the item alone, and documents are searched
for its values. Its size depends on the item's: of n shingles, at most
``n * (1 - min_containment)`` may be absent from a match, so one value more than
that must meet at least one. Candidates are confirmed by comparing the words of all shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.storage import stored

MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z as lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one shingle."""
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    each = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = (total ^ each[k : k + n]) * MIX
        total ^= total >> np.uint64(31)
    return total


class Sketches:
    """MinHash sketches of a block of items, and their whole shingles for the confirmation."""

    def __init__(self, items: list[tuple[object, str | None]], size: int, min_containment: float):
        self.least = min_containment
        self.items, holders = [], defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            own_size = min(size, len(words))
            hashes = np.unique(shingle_hashes(words, own_size))
            if not len(hashes):
                continue
            size_of_sketch = min(len(hashes), int(len(hashes) * (1 - min_containment) + 1e-9) + 1)
            for h in hashes[:size_of_sketch].tolist():
                holders[h].append(len(self.items))
            self.items.append((item_id, own_size, shingles_of(words, own_size)))
        # A document is searched once for each length of shingles; few items are shorter than one shingle.
        self.sizes = sorted({own_size for _, own_size, _ in self.items})
        self.holders = dict(holders)
        self.values = np.array(sorted(holders), np.uint64)
        # One bit for each value of the lowest bits rules out most of a document's shingles at once.
        self.bits = np.zeros(1 << 20, bool)
        self.bits[(self.values & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def search(self, words: list[bytes]) -> Iterator[tuple[object, float]]:
        """Items of which ``words`` hold enough shingles, and the share they hold."""
        met, held = set(), {}
        for size in self.sizes:
            hashes = shingle_hashes(words, size)
            maybe = hashes[self.bits[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)]]
            met |= {k for h in np.intersect1d(maybe, self.values).tolist() for k in self.holders[h]}
        for k in sorted(met):
            item_id, size, shingles = self.items[k]
            if size not in held:
                held[size] = shingles_of(words, size)
            share = len(shingles & held[size]) / len(shingles)
            if share >= self.least:
                yield item_id, share


def shingles_of(words: list[bytes], size: int) -> set[bytes]:
    return {b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))}


def find_contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_containment: float = 0.8, items_per_block: int = 10_000) -> DataFrame:
    """Find the items of which a document holds at least ``min_containment`` of the shingles.

    ``items``: item_id, text. Returns doc_id, item_id and containment, one row for
    each pair found. Words end at ASCII white space and A-Z count as lower case. An
    item with fewer than ``shingle_words`` words is one shingle, and documents that hold
    its words in a row match. Null and wordless texts
    match nothing. Repeated rows of either table give repeated rows.

    Items are searched for in blocks of ``items_per_block``, so that what each task
    holds stays bounded however many items there are.
    """
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", "text")
    count = items.count()
    blocks = -(-count // items_per_block) if count else 0
    if blocks > 1:
        items = stored(items.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))))

    def search(block: list[tuple[object, str | None]]) -> DataFrame:
        sketches = docs.sparkSession.sparkContext.broadcast(Sketches(block, shingle_words, min_containment))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found = [(k, *hit) for k, text in enumerate(b.column(1)) for hit in sketches.value.search(words_of(text.as_py()))]
                rows, ids, shares = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, items_arrow), pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])

        return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, item_id {item_type}, containment double")

    items_arrow = items.select("item_id").limit(0).toArrow().schema.field(0).type
    if blocks <= 1:
        return search([tuple(r) for r in items.collect()])
    each = (items.where(F.col("block") == k).select("item_id", "text").collect() for k in range(blocks))
    return reduce(DataFrame.unionByName, (search([tuple(r) for r in rows]) for rows in each))
