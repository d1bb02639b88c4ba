import os
import random

import pytest

from rechargeflow.llm.pieces import Encoder, PieceTable, decode_documents, encode_documents

BYTES = list(range(1000, 1256))


def best_score(word, scores, other):
    """Highest sum over all ways to cut the word."""
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            part = word[start:end]
            if part in scores or end - start == 1:
                best[end] = max(best[end], best[start] + scores.get(part, other))
    return best[-1]


def test_paths_have_the_highest_score(spark):
    rng = random.Random(2)
    pieces = {"".join(rng.choice("abc ") for _ in range(n)).rstrip() or " " for n in (1, 1, 2, 2, 3, 3, 4, 5, 5, 6) for _ in range(5)} | {"a", " a", " "}
    scores = {p: -rng.random() * 5 for p in pieces}
    table = PieceTable([(k, p, s) for k, (p, s) in enumerate(scores.items())], BYTES)
    words = list({"".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 12))) for _ in range(300)})
    ids, sizes = table.segment([" " + w for w in words])
    ids = ids.tolist()
    for word, size in zip(words, sizes.tolist()):
        own, ids = ids[:size], ids[size:]
        assert table.decode(own) == word
        # A letter of two bytes counts once.
        total = sum(scores[table.bytes_of[i].decode()] if i < 1000 else table.byte_score for i in own) - table.byte_score * sum(c == "é" for c in word if c not in scores)
        assert total == pytest.approx(best_score(" " + word, scores, table.byte_score))
    assert ids == []


def test_documents_are_restored(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    table = PieceTable.load(os.path.join(folder, "piece_bpe_32k.model"))
    rows = [(1, "Hello  world\n a\n"), (2, None), (3, ""), (4, " "), (None, "▁ is no space, \0 \r\n\t 漢字 🙂"), (1, "x" * 5000 + " the" * 20_000), (5, "the the the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = encode_documents(docs, table)
    got = encoded.collect()
    assert [(r["doc_id"], r["restored"]) for r in got] == [(i, None if t is None else True) for i, t in rows]
    assert [r["n_pieces"] for r in got][1:3] == [None, 0] and got[-1]["n_pieces"] == 3
    assert [(r["doc_id"], r["text"]) for r in decode_documents(encoded, table).collect()] == rows
    assert encode_documents(docs.limit(0), table).count() == 0
    small = Encoder(table, most_words=1, at_a_time=2)
    assert [small.encode([t])[0].as_py() for _, t in rows] == [r["pieces"] for r in got]
