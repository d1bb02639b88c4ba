"""Phrase collocation mining: find words that occur together more often than apart.

Each task indexes the texts of its rows as an FM-index over word numbers and reads off
all short phrases with their counts; Spark adds up the counts of all tasks. Most
phrases are rare, so before phrases of n words are counted, those of fewer words are counted by hash. A phrase
can only be frequent if its parts are, so the others needn't be written out. Hashes
only decide what is looked at; every reported count is that of the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.llm.storage import stored

#: Bytes of text that are indexed together.
SHARD = 6 << 20
#: Size of the filter for frequent parts: 2**27 bits, 16 MB, whatever the input. Once it fills up, it only saves less work.
FILTER_BITS = 27
#: Bits of a row of the filter.
_ROW_BITS = 15

_BREAK = 0xFF  # never part of UTF-8
_BYTES = bytearray(range(256))
_BYTES[ord("A"):ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
_BYTES[ord("\t")] = ord(" ")
for _mark in b".,;:!?\n\x0b\x0c\r":
    _BYTES[_mark] = _BREAK


class PhraseIndex:
    """FM-index of word numbers, with suffixes sorted by their first ``depth`` words.

    Rows are suffixes in sorted order, so a phrase is an interval of rows. The word
    before each row (the BWT) extends phrases to the left: sorting rows by it leads to the
    interval of the longer phrase. That interval lies within the one of the phrase
    without its last word, which gives the extension to the right. One step extends all phrases.
    """

    def __init__(self, text: bytes, depth: int, seed: int = 0):
        """``text`` is lower-case, with ``_BREAK`` between pieces. ``seed`` sets phrases of different languages apart."""
        chars = np.frombuffer(text, np.uint8)
        is_word = (chars != 32) & (chars != _BREAK)
        edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(chars[is_word])]).dictionary_encode()
        self.words = words.dictionary
        self.word_hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words.to_pylist()), np.uint64, len(self.words))
        breaks = np.searchsorted(np.flatnonzero(chars == _BREAK), starts)
        place = np.arange(len(starts)) + np.cumsum(np.diff(breaks, prepend=0) > 0)
        # Word 0 stands between pieces and after the last one.
        self.text = np.zeros((place[-1] + 1 if len(place) else 0) + depth, np.int64)
        self.text[place] = words.indices.to_numpy() + 1
        self.depth = depth
        size, most = len(self.text) - depth + 1, len(self.words) + 1
        key, limit = self.text[:size], most
        for n in range(1, depth):
            if limit * most >= 2**63:
                key = np.unique(key, return_inverse=True)[1]
                limit = size
            key, limit = key * most + self.text[n:n + size], limit * most
        self.rows = np.argsort(key)
        self.bwt = np.where(self.rows > 0, self.text[self.rows - 1], 0)
        self.by_bwt = np.argsort(self.bwt, kind="stable")

    def phrases(self, keep: Callable[[int, Phrases], np.ndarray]) -> Iterator[Phrases]:
        """The phrases of 1, 2, ... words; only those for which ``keep`` is true are yielded and extended."""
        first = self.text[self.rows]
        start = np.flatnonzero(np.diff(first, prepend=-1))
        count = np.diff(start, append=len(first))
        start, count = start[first[start] > 0], count[first[start] > 0]
        found = Phrases(start, count, self.word_hashes[first[start] - 1])
        before = self.bwt[self.by_bwt]
        for length in range(1, self.depth + 1):
            found = Phrases(*(column[keep(length, found)] for column in found))
            yield found
            # For each row, the phrase that it starts with; and for each row one word longer, the phrase after that word.
            prefix = np.full(len(first), -1)
            steps = np.arange(found.count.sum()) - np.repeat(np.cumsum(found.count) - found.count, found.count)
            prefix[np.repeat(found.start, found.count) + steps] = np.repeat(np.arange(len(found.start)), found.count)
            suffix = np.where(before > 0, prefix[self.by_bwt], -1)
            start = np.flatnonzero((np.diff(before, prepend=-1) != 0) | (np.diff(suffix, prepend=-2) != 0))
            count = np.diff(start, append=len(first))
            whole = (suffix[start] >= 0) & (prefix[start] >= 0)
            start, count = start[whole], count[whole]
            last = self.word_hashes[self.text[self.rows[start] + length] - 1]
            found = Phrases(start, count, _mix(found.hashes[prefix[start]], last))

    def spell(self, found: Phrases, length: int) -> pa.Array:
        words = [self.words.take(pa.array(self.text[self.rows[found.start] + n] - 1)) for n in range(length)]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string())


class Phrases(NamedTuple):
    """Phrases of one length: their intervals of rows, and hashes that are the same in all tasks."""

    start: np.ndarray
    count: np.ndarray
    hashes: np.ndarray


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, cut between pieces where they are very long."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            text = text.as_py().translate(_BYTES)
            while len(text) > SHARD and (cut := text.find(_BREAK, SHARD)) >= 0:
                yield lang, text[:cut]
                text = text[cut:]
            held[lang].append(text)
            size += len(text)
            if size >= SHARD:
                yield from ((lang, bytes([_BREAK]).join(texts)) for lang, texts in held.items())
                held, size = defaultdict(list), 0
    yield from ((lang, bytes([_BREAK]).join(texts)) for lang, texts in held.items())


def _passes(filters: dict[int, np.ndarray]) -> Callable[[int, Phrases], np.ndarray]:
    """Whether phrases may be frequent, by the filter for their length if there is one."""

    def keep(length: int, found: Phrases) -> np.ndarray:
        if length not in filters:
            return np.ones(len(found.start), bool)
        bit = found.hashes >> np.uint64(64 - FILTER_BITS)
        return (filters[length][bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return keep


def _frequent(texts: DataFrame, length: int, shared: dict[int, Broadcast], min_count: int) -> np.ndarray:
    """The filter for phrases of ``length`` words: bits at the hashes that occur ``min_count`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = _passes({n: f.value for n, f in shared.items()})
        for lang, text in _shards(batches):
            *_, found = PhraseIndex(text, length, xxhash.xxh64_intdigest(lang)).phrases(keep)
            yield pa.record_batch([pa.array(found.hashes.view(np.int64)), pa.array(found.count)], ["hash", "n"])

    hashes = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = hashes.groupBy(F.shiftright(bit, _ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit.bitwiseAND(2**_ROW_BITS - 1)).alias("bits"))
    bits = np.zeros((2 ** (FILTER_BITS - _ROW_BITS), 2**_ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():  # at most 16 MB
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Count the phrases of up to ``max_words`` words in each language: lang, words (their number), phrase and n.

    Returns all phrases that occur ``min_count`` times and, as the phrase of no words, the number of all words.
    """
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    context, shared = docs.sparkSession.sparkContext, {}
    for length in range(2, max_words):
        shared[length] = context.broadcast(_frequent(texts, length, dict(shared), min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = _passes({n: f.value for n, f in shared.items()})
        for lang, text in _shards(batches):
            index = PhraseIndex(text, max_words, xxhash.xxh64_intdigest(lang))
            for length, found in enumerate(index.phrases(keep), 1):
                columns = [index.spell(found, length), pa.array(found.count)]
                if length == 1:
                    columns = [pa.concat_arrays([columns[0], pa.array([""])]), pa.concat_arrays([columns[1], pa.array([found.count.sum()])])]
                size = len(columns[0])
                words = np.full(size, length, np.int32)
                words[len(found.start):] = 0
                yield pa.record_batch([pa.array([lang]).take(pa.array(np.zeros(size, np.int32))), pa.array(words), *columns], ["lang", "words", "phrase", "n"])

    counts = texts.mapInArrow(count, "lang string, words int, phrase string, n long")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def exact_score(a: str, l: str, r: str) -> Column:
    """1,000,000 * a * a / (l * r), rounded down. Counts may have up to 15 digits."""
    return F.expr("cast(1000000 as decimal(7,0)) * ({0} * {0}) div ({1} * {2})".format(*(f"cast({c} as decimal(15,0))" for c in (a, l, r))))


def mine_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, min_share: int = 50, top: int = 2000) -> DataFrame:
    """Rank each language's phrases by how much their words belong together.

    ``docs`` has lang (null: ``und``) and text; other columns are ignored. Letters A-Z count as lower-case.
    Phrases have 2 to ``max_words`` words, don't cross ``.,;:!?`` or line breaks and occur at least
    ``min_count`` times (a), overlaps and repeated rows included. Cut into two
    parts that occur l and r times, a phrase scores 1,000,000 * a * a / (l * r), rounded down; the
    cut with the lowest score counts, the first of equal ones. A phrase is left out if a longer
    one around it occurs at least ``min_share`` percent as often.

    Returns each language's ``top`` phrases by score, count and bytes: lang, rank, phrase, a, l, r, n (all
    words of the language) and score. Null and empty texts have no words; without words there are no rows.
    """
    counts = stored(count_phrases(docs, max_words, min_count))
    phrases = counts.where("words > 1")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    # All shorter phrases of two or more words inside a phrase, by their start and length.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: part(start, size))))
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longest"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longest").alias("longest"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < min_share * F.col("n"))
    )

    cuts = own.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("words")).alias("rest"))
    for name, side in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact_score("a", "l", "r").alias("score"), "cut", "l", "r")).alias("lowest"))
    # A language's phrases are ranked in parts first, so that the last task gets a few thousand of them.
    ranked = lowest.select("lang", "phrase", "a", "lowest.*")
    for parts in (64, 4, 1):
        order = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
