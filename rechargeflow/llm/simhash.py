"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are searched by the generalised pigeonhole principle. The 64 bits
are split into partitions; if two fingerprints differ in at most k bits, then in
at least one partition i they differ in at most t_i bits, as long as the t_i add
up to k - partitions + 1. Each fingerprint probes the values within t_i bits of
its own there, and the distance over all bits is checked for each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.components import connected_components
from rechargeflow.llm.groups import Columns, compare_in_groups
from rechargeflow.llm.storage import stored

#: Rough seconds for a probe that is shuffled and for a candidate that is compared; only their ratio matters.
PROBE_COST, CANDIDATE_COST = 5e-6, 1e-8


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if it is set in over half of the hashes of all word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[k : k + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fp (long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [simhash(t.as_py(), shingle_words) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def correlated_partitions(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bit positions into ``parts`` groups whose bits vary together. ``bits``: a row for each sampled fingerprint."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, found = list(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [left.pop(0)]
        while len(group) < size:
            best = max(left, key=lambda b: related[b, group].sum())
            left.remove(best)
            group.append(best)
        found.append(sorted(group))
    return found


def allot_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of -1 or more, one per partition, that add up to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the cost of threshold t in partition i; -1 leaves the partition out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(row, start=-1):
                if used + t not in step or cost + more < step[used + t][0]:
                    step[used + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def plan_search(sample: np.ndarray, count: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Choose (bit positions, threshold) of the partitions to probe, from a sample of the ``count`` fingerprints.

    The sample only steers the cost. Any plan finds every pair within ``max_bits``.
    """
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    left, right = bits[: len(bits) // 2], bits[len(bits) // 2 :]
    plans = []
    for parts in range(1, max_bits + 2):
        groups, costs = correlated_partitions(bits, parts), []
        for g in groups:
            a, b = left[:, g], right[:, g]
            apart = (a @ (1 - b.T) + (1 - a) @ b.T).round().astype(int).ravel()
            near = np.cumsum(np.bincount(apart, minlength=len(g) + 1)) / max(1, len(apart))
            row = [0.0]
            for t in range(max_bits + 1):
                probes = sum(comb(len(g), j) for j in range(t + 1))
                pairs = count * count * max(near[min(t, len(g))], probes / 2.0 ** len(g))
                row.append(count * probes * PROBE_COST + pairs * CANDIDATE_COST)
            costs.append(row)
        cost, thresholds = allot_thresholds(costs, max_bits - parts + 1)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def as_mask(bits: tuple[int, ...] | list[int]) -> int:
    """The signed long with these bits set."""
    return int(np.array([sum(1 << b for b in bits)], dtype=np.uint64).view(np.int64)[0])


def near_fingerprints(distinct: DataFrame, max_bits: int, sample_size: int = 2000) -> DataFrame:
    """Links (a, b) that connect all fingerprints (``fp``, each once) at most ``max_bits`` apart.

    Within a set of fingerprints that are all close to each other, only as many
    links are returned as connect them.
    """
    count = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fp")).limit(sample_size).toPandas()["fp"].to_numpy()
    members, queries = [], []
    for k, (bits, threshold) in enumerate(plan_search(sample, count, max_bits) if count > 1 else []):
        own = F.col("fp").bitwiseAND(F.lit(as_mask(bits)))
        flips = [as_mask(c) for j in range(threshold + 1) for c in combinations(bits, j)]
        members.append(F.struct(F.lit(k).alias("part"), own.alias("value")))
        queries.append(F.array(*(F.struct(F.lit(k).alias("part"), own.bitwiseXOR(F.lit(flip)).alias("value")) for flip in flips)))
    if not members:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    spread = lambda keys: distinct.select("fp", F.explode(keys).alias("key")).select("key.part", "key.value", "fp")

    def compare(queries: Columns, members: Columns) -> pd.DataFrame | None:
        q, m = queries["fp"], members["fp"]
        near = np.bitwise_count((q[:, None] ^ m[None, :]).view(np.uint64)) <= max_bits
        return spanning_links(*np.nonzero(near & (q[:, None] != m[None, :])), q, m)

    return compare_in_groups(spread(F.flatten(F.array(*queries))), spread(F.array(*members)), ["part", "value"], compare, "a long, b long")


def spanning_links(row: np.ndarray, column: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> pd.DataFrame | None:
    """Links that connect what the matches (row[k], column[k]) connect, at most one for each item."""
    if not len(row):
        return None
    of_column = np.arange(len(columns))
    of_row = np.full(len(rows), len(columns))
    while True:
        np.minimum.at(of_row, row, of_column[column])
        before = of_column.copy()
        np.minimum.at(of_column, column, of_row[row])
        if (before == of_column).all():
            break
    r, c = np.unique(row), np.unique(column)
    return pd.DataFrame({"a": np.r_[rows[r], columns[c]], "b": np.r_[columns[of_row[r]], columns[of_column[c]]]})


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group, with one row for each row of ``docs``. Letters A-Z count
    as lower case, words end at ASCII white space, and repeated shingles count
    each time. A text with fewer words is one shingle. A null text, or one without
    words, has fingerprint zero, which links like any other. Null doc_ids never
    become a component_id unless the group has no other.
    """
    marked = stored(fingerprints(docs, shingle_words))
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_fingerprints(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    component = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fp", "component_id")
    return marked.join(component, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
