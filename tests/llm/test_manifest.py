"""Merkle manifests against a direct construction of every tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rechargeflow.llm import manifest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """Root of a list of digests, and each one's proof as text."""
    proofs, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for n in run:
                for leaf in groups[n]:
                    proofs[leaf] += "".join(nodes[m] for m in run if m != n)
        groups = [[leaf for n in run for leaf in groups[n]] for run in runs]
        nodes = [digest(*(nodes[n] for n in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([x[2] for x in sorted(sources[s])]) for s in order}
    root, above = grow([trees[s][0] for s in order])
    return sorted(
        (str(x[1] if x[0] else None), x[2], trees[s][0], root, below + up)
        for s, up in zip(order, above) for x, below in zip(sorted(sources[s]), trees[s][1])
    )


def build(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("own", manifest.record_digest(*FIELDS))
    return manifest.merkle_manifest(table, "source", "doc_id", "own", keep=["doc_id"])


@pytest.mark.parametrize("sizes", [[1], [16, 17, 1, 300], [4097, 2] + [1] * 40])
def test_trees_equal_a_direct_construction(spark, sizes):
    # Sources sort by bytes, one is null, and texts have letters of several bytes.
    names = [None, "b", "Z", "é"] + [f"s{i}" for i in range(40)]
    rows = [(n * 3 % 5000, names[s], f"Tëxt {n}", "x", "y") for s, size in enumerate(sizes) for n in range(size)]
    rows += [rows[0], rows[0], (None, names[0], None, None, None), (None, "b", "", None, None)]
    found = build(spark, rows).withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof")))
    found = found.withColumn("proof", manifest.proof_text(F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_does_not_fit_its_proof(spark):
    rows = [(n, "a", f"Text {n}", None, None) for n in range(20)]
    found = build(spark, rows).withColumn("folded", manifest.fold_proof(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert len(found) == 20 and all(r.folded != r.root for r in found)


def test_an_empty_table_has_no_rows(spark):
    assert build(spark, []).count() == 0


def test_a_very_long_text_is_one_leaf(spark):
    rows = [(1, "a", "ä" * 3_000_000, None, None), (2, "a", "", None, None)]
    assert sorted(r.leaf for r in build(spark, rows).collect()) == sorted(x[1] for x in expected(rows))
