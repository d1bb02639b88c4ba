import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from rechargeflow.llm.compression import END, PAD, ByteModel, score_documents


def counted(texts, order):
    grams = Counter()
    for t in texts:
        whole = bytes([PAD]) * order + t + bytes([END])
        grams.update(whole[k : k + order + 1] for k in range(len(t) + 1))
    levels = {k: Counter() for k in range(order + 1)}
    for g, n in grams.items():
        for k in levels:
            levels[k][g[order - k :]] += n
    return levels


def byte_probability(levels, order, context, byte):
    """PPM by its definition: escape level by level and leave out the bytes seen before."""
    p, left_out = 1.0, set()
    for k in range(order, -1, -1):
        after = {g[k]: n for g, n in levels[k].items() if g[:k] == context[order - k :]}
        open_ = {b: n for b, n in after.items() if b not in left_out}
        if byte in open_:
            return p * open_[byte] / (sum(open_.values()) + len(open_))
        if open_:
            p *= len(open_) / (sum(open_.values()) + len(open_))
        left_out |= set(after)
    return p / (256 - len(left_out))


@pytest.mark.parametrize("order", [0, 1, 3])
def test_code_lengths_match_the_definition(order):
    rng = random.Random(order)
    texts = [bytes(rng.choice(b"aabc \0") for _ in range(rng.randrange(40))) for _ in range(12)]
    levels = counted(texts, order)
    as_number = lambda g: int.from_bytes(g, "little")
    model = ByteModel(order, {k: (np.array([as_number(g) for g in c], np.uint64), np.array(list(c.values()))) for k, c in levels.items()})
    for text in (b"", b"abcabc", b"zebra cab", b"\0\0\0\0\0\0", "éa b".encode(), *texts[:3]):
        whole = bytes([PAD]) * order + text + bytes([END])
        expected = sum(math.log10(byte_probability(levels, order, whole[k : k + order], whole[k + order])) for k in range(len(text) + 1))
        assert model.score(text) == pytest.approx(expected, rel=1e-5)
    context = (bytes([PAD]) * 3 + b"ab")[len(bytes([PAD]) * 3 + b"ab") - order :] if order else b""
    every = np.array([as_number(context + bytes([b])) for b in range(256)], np.uint64)
    assert (10 ** model.walk(every)).sum() == pytest.approx(1)


def test_document_scores(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choice(["The", "cat", "sat", "mat", f"r{rng.randrange(40)}"]) for _ in range(rng.randrange(60)))) for k in range(60)]
    rows += [(100, None), (101, ""), (101, "twice the id"), (None, "cat unseen"), (102, "the cat " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = lambda i: i is None or crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*(t or "").lower().split(), "<end>"]
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    scale = sum(counts.values()) + len(counts) + 1
    expected = sorted((str(i), held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(math.log10((counts[w] + 1) / scale) for w in tokens(t)), 6)) for i, t in rows)
    for share in (2e-6, 0.01, 2):
        got = score_documents(docs, frequent_share=share).collect()
        assert sorted((str(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == expected
        assert {r["train_tokens"] for r in got} == {sum(counts.values())}
    score = {r["doc_id"]: r["score"] for r in got}
    assert all(s < 0 for s in score.values()) and score[102] > -200_000
    assert score_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("order", [0, 1, 4])
def test_rare_strings_count_as_much_as_frequent_ones(spark, order):
    rng = random.Random(7)
    rows = [(k, "".join(rng.choice("aaabcdé ") for _ in range(rng.randrange(50)))) for k in range(40)] + [(50, None), (None, "zebra zebra")]
    held = lambda i: i is None or crc32(str(i).encode()) % 7 == 2
    levels = counted([(t or "").encode() for i, t in rows if not held(i)], order)

    def score(text):
        whole = bytes([PAD]) * order + text + bytes([END])
        return sum(math.log10(byte_probability(levels, order, whole[k : k + order], whole[k + order])) for k in range(len(text) + 1))

    expected = {i: pytest.approx(score((t or "").encode())) for i, t in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for most in (0, 20, 1_000_000):
        assert {r["doc_id"]: r["score"] for r in score_documents(docs, order=order, most_strings=most).collect()} == expected
