import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from rechargeflow.llm.substrings import COVERS, remove_repeated_strings


@pytest.mark.parametrize("period", COVERS)
def test_every_difference_meets_the_cover(period):
    cover = COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def brute_force(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 2, bool)
        for k in range(len(t) - length + 1):
            if count[t[k : k + length]] > 1:
                gone[k + 1 : k + length + 1] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        yield str(doc_id), len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [5, 16, 40, 200])
def test_removed_bytes_match_brute_force(spark, length):
    rng = random.Random(length)
    passage = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [passage(n) for n in (length - 1, length, length + 1, 2 * length, 5 * length)]
    rows = [(k, passage(rng.randrange(3 * length)) + "".join(rng.choice(shared) + passage(rng.randrange(length)) for _ in range(rng.randrange(3)))) for k in range(40)]
    rows += [(100, None), (101, ""), (102, "a" * (length + 1)), (103, rows[0][1]), (103, rows[0][1]), (None, rows[3][1]), (104, passage(length)), (105, "x" * (length - 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = remove_repeated_strings(docs, length, passes=2).collect()
    result = sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got)
    assert result == sorted(brute_force(rows, length))
    assert remove_repeated_strings(docs.limit(0), length).count() == 0
