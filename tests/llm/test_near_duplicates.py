import random

import numpy as np
import pytest
import xxhash

from rechargeflow.llm.components import connected_components
from rechargeflow.llm.simhash import allot_thresholds, near_fingerprints, simhash, simhash_groups
from rechargeflow.llm.vectors import Quantiser, near_vectors, unit


def components(nodes, linked):
    """Smallest node reachable, by search over all pairs."""
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo += [y for y in nodes if y not in found and linked(x, y)]
    return found


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(200)] + [(1000, 1000 + k) for k in range(1, 100)] + [(5000, 5000)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in rows}
    assert len(rows) == len(roots) == 201 + 100
    assert len({roots[k] for k in range(201)}) == 1
    assert len({roots[1000 + k] for k in range(100)}) == 1
    assert roots[0] != roots[1000]


def test_simhash_bits_by_definition():
    text = "The  cat\tsat on\nthe MAT the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash(text, 4) % 2**64 == expected
    assert simhash("One word", 4) % 2**64 == xxhash.xxh64_intdigest(b"one word", 42)
    assert simhash(None, 4) == simhash(" \n", 4) == 0
    # A no-break space and the letter É are parts of words and keep their case.
    assert simhash("É B", 4) % 2**64 == xxhash.xxh64_intdigest("É b".encode(), 42)


def test_thresholds_add_up_at_least_cost():
    assert allot_thresholds([[0, 5, 9], [0, 1, 2], [0, 1, 50]], 0) == (3.0, [-1, 1, 0])


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_fingerprints_within_the_distance_are_connected(spark, max_bits):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(100)} | {0, 2**64 - 1}
    for v in list(values)[:60]:
        for bits in (1, 2, 4, 5):
            for b in rng.sample(range(64), bits):
                v ^= 1 << b
            values.add(v)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits).collect()
    near = lambda x, y: ((x ^ y) % 2**64).bit_count() <= max_bits
    assert all(near(r["a"], r["b"]) or max_bits for r in links)
    joined = {frozenset((r["a"], r["b"])) for r in links}
    assert components(signed, lambda x, y: frozenset((x, y)) in joined) == components(signed, near)


def test_document_groups(spark):
    text = " ".join(f"w{k}" for k in range(400))
    rows = [(5, text), (3, text.replace("w17 ", "other ")), (9, text.upper()), (1, None), (2, "  "), (4, "short"), (7, "SHORT"), (None, "lonely text")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r["doc_id"]: r for r in simhash_groups(docs).collect()}
    assert {k: v["component_id"] for k, v in got.items()} == {5: 3, 3: 3, 9: 3, 1: 1, 2: 1, 4: 4, 7: 4, None: None}
    assert got[1]["fingerprint"] == "0" * 16
    assert simhash_groups(docs.limit(0)).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    rows = []
    for k in range(60):
        base = rng.normal(size=12)
        for j in range(1 + k % 5):
            rows.append((len(rows), [float(v) for v in base + rng.normal(size=12) * 0.07], k % 3 if k % 10 else None))
    n = len(rows)
    rows += [(n, rows[5][1], rows[5][2]), (n + 1, [2 * v for v in rows[5][1]], rows[5][2]), (n + 2, None, 1), (n + 3, [0.0] * 12, 1),
             (n + 4, [float("nan")] * 12, 1), (n + 5, [1.0, None] + [0.0] * 10, 1), (n + 6, [float("inf")] * 12, 1), (n + 7, [], 1), (n + 8, [1.0, 2.0], 1), (n + 9, [1.0, 2.0], 1), (n + 10, [1e200, 2e200], 1)]
    label = {i: l for i, _, l in rows}
    clean = {i: np.array(v) / np.max(np.abs(v)) for i, v, l in rows if l is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda x, y: clean[x] @ clean[y] / np.linalg.norm(clean[x]) / np.linalg.norm(clean[y])
    linked = lambda x, y: x in clean and y in clean and label[x] == label[y] and len(clean[x]) == len(clean[y]) and cosine(x, y) >= 0.98
    expected = components([i for i, *_ in rows], linked)
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), rows_per_list=10).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["vec_id"]
        assert (r["component_id"], r["kept"]) == (expected[i], expected[i] == i)
        assert r["n_links"] == sum(linked(i, j) for j in label if j != i)


def test_links_among_many_lists(spark):
    """Every second vector lies barely within the distance of the one before it."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 24))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away = rng.normal(size=base.shape)
    away -= (away * base).sum(axis=1, keepdims=True) * base
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    x = np.stack([base, 0.982 * base + np.sqrt(1 - 0.982**2) * away], axis=1).reshape(-1, 24)
    table = spark.createDataFrame([(k, v.tolist(), "a") for k, v in enumerate(x)], "vec_id long, embedding array<double>, label string")
    linked = lambda **limits: sum(r["n_links"] for r in near_vectors(table, rows_per_list=10, **limits).collect())
    expected = int((x @ x.T >= 0.98).sum()) - len(x)
    assert expected >= 3000
    assert linked(most_probes=None) == expected
    assert 0.9 * expected <= linked() <= expected


def test_lists_grow_with_the_rows_and_probes_do_not():
    rng = np.random.default_rng(5)
    x = unit(rng.normal(size=(4000, 16)))
    for lists in (4, 100, 900):
        quantiser = Quantiser(x, lists)
        own = quantiser.encode(x)[0]
        row, _ = quantiser.probes(x[:500], own[:500], 0.2, 16)
        assert len(np.unique(own)) > lists / 2 and np.bincount(row).max() <= 16


def test_vectors_of_one_dimension_and_no_rows(spark):
    table = spark.createDataFrame([(1, [2.0], 1), (2, [5.0], 1), (3, [-1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert {r["vec_id"]: r["component_id"] for r in near_vectors(table, rows_per_list=1).collect()} == {1: 1, 2: 1, 3: 3}
    assert near_vectors(table.limit(0)).count() == 0
