"""Phrases against a direct count."""

import random
import re
from collections import Counter

import pytest

from rechargeflow.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


def expected(rows, max_words, min_count, top):
    langs = {}
    for _, lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        langs.setdefault(lang or "und", []).extend(re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", text))
    result = []
    for lang, pieces in langs.items():
        f = Counter(tuple(p[i:i + k]) for p in pieces for k in range(1, max_words + 1) for i in range(len(p) - k + 1))
        total = sum(n for words, n in f.items() if len(words) == 1)
        frequent = [w for w, n in f.items() if len(w) > 1 and n >= min_count]
        covered = {
            w[i:i + k] for w in frequent for k in range(2, len(w)) for i in range(len(w) - k + 1) if 100 * f[w] >= 50 * f[w[i:i + k]]
        }
        rows = []
        for w in frequent:
            if w not in covered:
                score, _, left, right = min((1_000_000 * f[w] ** 2 // (f[w[:k]] * f[w[k:]]), k, f[w[:k]], f[w[k:]]) for k in range(1, len(w)))
                rows.append((-score, -f[w], " ".join(w).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, total, -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def mined(spark, rows, **settings):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    return sorted(tuple(r) for r in phrases.mine_phrases(table, **settings).collect())


@pytest.mark.parametrize("max_words, shard", [(3, phrases.SHARD), (4, 200)])
def test_phrases_equal_a_direct_count(spark, monkeypatch, max_words, shard):
    monkeypatch.setattr(phrases, "SHARD", shard)
    rng = random.Random(max_words)
    words = ["a", "B", "b", "Éa", "\U0001f600", "ffi", "\x00", "\xa0", "x\x1cy", "of", "the"]
    ends = [" ", "  ", "\t", " ", " ", ", ", ".", "\x0b", "\r\n", " ! "]
    rows = [(n, rng.choice(["en", "en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60)))) for n in range(150)]
    rows += [(None, "en", None), (1, "en", ""), (1, "xx", " . "), (2, "en", "new york new york city " * 2_000)] + [rows[0]] * 3
    found = mined(spark, rows, max_words=max_words, min_count=10, top=60)
    assert found == expected(rows, max_words, 10, 60) and len(found) > 50


def test_counts_may_be_large(spark):
    score = phrases.exact_score("a", "l", "r")
    table = spark.createDataFrame([(10**14 - 1, 10**14, 10**14 + 7), (5, 5, 5)], "a long, l long, r long")
    assert [r[0] for r in table.select(score).collect()] == [10**6 * (10**14 - 1) ** 2 // (10**14 * (10**14 + 7)), 10**6]


def test_without_words_there_are_no_rows(spark):
    assert mined(spark, []) == mined(spark, [(1, "en", None), (2, None, " .\n")]) == []
