"""Encoding texts as SentencePiece pieces, and decoding them.

All words of a batch form one lattice, kept as relations: the substrings of each word
up to the longest piece are joined with the piece table, the matches are the lattice's
edges, and the best path to each letter is folded from left to right, for all words
at once. A word that comes again is looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: What SentencePiece writes for a space.
SPACE = "▁"
#: A word has the spaces before it; pieces don't reach from one into the next.
WORD = re.compile(r" *[^ \n]+| +|\n")
#: Outweighs the ranks of all pieces in a word.
PER_PIECE = 1e8
STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceTable:
    """The pieces of a model with their scores, and the ids of single bytes for everything else."""

    def __init__(self, pieces: list[tuple[int, str, float]], byte_ids: list[int]):
        """``pieces``: id, text with plain spaces, and score. ``byte_ids``: the id of each byte."""
        self.byte_ids = np.array(byte_ids, np.int32)
        self.bytes_of = {i: text.encode() for i, text, _ in pieces} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.spellings = pa.array([self.bytes_of.get(i, b"") for i in range(max(self.bytes_of, default=-1) + 1)], pa.large_binary())
        # Worse than any piece, so bytes only stand for letters that no piece has.
        self.byte_score = min((score for *_, score in pieces), default=0.0) - 10
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in sorted({len(text) for _, text, _ in pieces}):
            own = [p for p in pieces if len(p[1]) == size]
            keys = np.zeros(len(own), np.uint64)
            for k in range(size):
                keys = (keys + np.array([ord(text[k]) + 1 for _, text, _ in own], np.uint64)) * STEP
            order = np.argsort(keys)
            self.by_length[size] = keys[order], np.array([p[0] for p in own], np.int32)[order], np.array([p[2] for p in own])[order]

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Read a SentencePiece model that has a piece for each byte."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{model_file} has no pieces for single bytes, so not every text could be restored")
        # Whole numbers are ranks of merges, not log probabilities. Then the fewest pieces win, and ranks decide between equals.
        by_rank = all(model.get_score(i) == int(model.get_score(i)) for i in ids)
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls([(i, model.id_to_piece(i).replace(SPACE, " "), model.get_score(i) - by_rank * PER_PIECE) for i in plain], byte_ids)

    def edges(self, letters: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Join all substrings with the pieces: length, starts, ids and scores. ``room``: letters from each place to its word's end."""
        key = np.zeros(len(letters), np.uint64)
        at = np.arange(len(letters))
        for size in range(1, max(self.by_length, default=0) + 1):
            at = at[room[at] >= size]
            key[at] = (key[at] + letters[at + size - 1] + np.uint64(1)) * STEP
            if size in self.by_length:
                keys, ids, scores = self.by_length[size]
                where = np.minimum(np.searchsorted(keys, key[at]), len(keys) - 1)
                same = keys[where] == key[at]
                yield size, at[same], ids[where[same]], scores[where[same]]

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has, along the paths with the highest sum of scores."""
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        place = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
        room = np.repeat(sizes, sizes) - place
        found = list(self.edges(letters, room))
        alone = np.ones(len(letters), bool)
        for size, start, *_ in found[:1]:
            if size == 1:
                alone[start] = False
        other = np.flatnonzero(alone)
        found.append((1, other, np.full(len(other), -1, np.int32), np.full(len(other), self.byte_score)))

        length = np.concatenate([np.full(len(start), size) for size, start, *_ in found])
        start, ids, scores = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
        # In the order of their ends within the words, every edge comes after all that lead to it.
        # Edges of one length never share an end, so each run of them is folded in one step.
        order = np.lexsort((np.repeat(np.arange(len(found)), [len(f[1]) for f in found]), place[start] + length))
        length, start, ids, scores = length[order], start[order], ids[order], scores[order]
        reached = place[start] + length
        cuts = np.flatnonzero(np.r_[True, (reached[1:] != reached[:-1]) | (length[1:] != length[:-1]) | ((ids[1:] < 0) != (ids[:-1] < 0))]) if len(start) else []
        # best[k] is the score of the best path that ends before letter k; a word's first letter has its own start.
        best, via = np.full(len(letters) + 1, -np.inf), np.zeros(len(letters) + 1, np.int64)
        for a, b in zip(cuts, [*cuts[1:], len(start)]):
            s = start[a:b]
            total = np.where(place[s] == 0, 0.0, best[s]) + scores[a:b]
            end = s + length[a]
            better = total > best[end]
            best[end[better]], via[end[better]] = total[better], np.flatnonzero(better) + a
        return self._trace(letters, ends, sizes, start, ids, via)

    def _trace(self, letters: np.ndarray, ends: np.ndarray, sizes: np.ndarray, start: np.ndarray, ids: np.ndarray, via: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the best edges back from the end of each word."""
        taken, word, at = [], np.arange(len(ends)), ends.copy()
        while len(word):
            edge = via[at]
            taken.append((word, edge))
            at = start[edge]
            more = at > ends[word] - sizes[word]
            word, at = word[more], at[more]
        words, edges = (np.concatenate([t[k] for t in taken]) for k in (0, 1)) if taken else (np.zeros(0, int),) * 2
        order = np.lexsort((start[edges], words))
        words, edges = words[order], edges[order]
        # A letter without a piece becomes the bytes of its UTF-8 form.
        spelled = [self.byte_ids[list(chr(int(letters[start[e]])).encode("utf-8", "surrogatepass"))] for e in edges[ids[edges] < 0]]
        width = np.ones(len(edges), int)
        width[ids[edges] < 0] = [len(s) for s in spelled]
        result = np.repeat(ids[edges], width)
        if spelled:
            result[result < 0] = np.concatenate(spelled)
        return result, np.bincount(words, width, len(ends)).astype(np.int64)

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces stand for."""
        return next(self.spell(pa.array([ids], pa.list_(pa.int32())))).decode("utf-8", "surrogatepass")

    def spell(self, texts: pa.ListArray) -> Iterator[bytes]:
        """The UTF-8 form of each list of pieces, without the space that encoding puts before a text. A null gives no bytes."""
        spelled = self.spellings.take(texts.flatten())
        _, places, letters = spelled.buffers()
        places = np.frombuffer(places, np.int64, len(spelled) + 1) if len(spelled) else np.zeros(1, np.int64)
        cuts = places[np.r_[0, np.cumsum(texts.value_lengths().fill_null(0))].astype(np.int64)].tolist()
        letters = memoryview(letters or b"")
        for start, end in zip(cuts, cuts[1:]):
            yield bytes(letters[start + 1 : end])


class Encoder:
    """Encodes texts and remembers the words it has met, up to ``most_words``."""

    def __init__(self, table: PieceTable, most_words: int = 500_000, at_a_time: int = 50_000):
        self.table, self.most_words, self.at_a_time = table, most_words, at_a_time
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.known) > self.most_words:
            self.forget()
        known, seen, words, counts = self.known, len(self.known), [], []
        for text in texts:
            own = WORD.findall(" " + text) if text else []
            words += [known.setdefault(w, len(known)) for w in own]
            counts.append(len(own))
        new = list(known)[seen:]
        parts = [self.table.segment(new[k : k + self.at_a_time]) for k in range(0, len(new), self.at_a_time)]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])
        self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in parts)])
        self.starts = np.cumsum(self.sizes) - self.sizes

        at = np.array(words, np.int64)
        ends = np.r_[0, np.cumsum(self.sizes[at])]
        where = np.repeat(self.starts[at] - ends[:-1], self.sizes[at]) + np.arange(ends[-1])
        cuts = ends[np.r_[0, np.cumsum(counts)].astype(np.int64)]
        empty = np.array([t is None for t in texts] + [False])
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32(), mask=empty), pa.array(self.ids[where]))


def encode_documents(docs: DataFrame, table: PieceTable) -> DataFrame:
    """doc_id, pieces (ids), n_pieces and restored, with one row for each row of ``docs``.

    Among all ways to cut a word into pieces, the one with the highest sum of the
    model's scores is taken; if those are merge ranks, the one with the fewest pieces
    and then the highest sum. Merging step by step can cut a word differently. Letters without a piece become bytes, so every text can
    be restored exactly; ``restored`` says that decoding gave the text back. An empty
    text has no pieces; for a null text all three are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                rows = whole.slice(k, 1000)
                texts = rows.column(1).to_pylist()
                pieces = encoder.encode(texts)
                restored = [None if t is None else b == t.encode("utf-8", "surrogatepass") for t, b in zip(texts, shared.value.spell(pieces))]
                yield pa.RecordBatch.from_arrays([rows.column(0), pieces, pieces.value_lengths(), pa.array(restored, pa.bool_())], ["doc_id", "pieces", "n_pieces", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<int>, n_pieces int, restored boolean")


def decode_documents(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """doc_id and text of encoded documents (doc_id, pieces)."""
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spelled = zip(b.column(1).is_null().to_pylist(), shared.value.spell(b.column(1)))
            texts = [None if empty else text.decode("utf-8", "surrogatepass") for empty, text in spelled]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
