"""Merkle manifests: one digest for a whole dataset, and a proof for each of its rows.

Rows are leaves. The leaves of a group, in a given order, form a tree in which every
node is the SHA-256 of up to ``FAN_OUT`` children; the groups' roots form a last tree in
the same way. Changing any row changes the dataset's root, and a row with its proof shows
that it belongs to that root without reading the others.

Trees are built by time-forward processing. A node's label is the time at which its last
leaf has been seen, and nodes are visited in that order. Each sends its digest to its
parent through a priority queue ordered by label, so a parent finds all of its children's
digests when its turn comes. The way back visits nodes in reverse: each parent sends its
children their siblings and its own steps to the root. Spark's shuffle sorts the nodes and
is the queue's external part: it carries digests between blocks of ``BLOCK`` leaves. Within
a block the queue holds a few dozen messages, so neither a large group nor a deep tree
needs memory. Every further round of blocks has 1/4096 of the leaves of the one before.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import accumulate, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.llm.storage import stored

FAN_OUT = 16
#: Levels that one sweep adds above its leaves.
LEVELS = 3
BLOCK = FAN_OUT**LEVELS

STEPS = "array<struct<left: string, right: string>>"
_NODE = "tree string, block long, time long, level int, size long, is_top boolean, digest string, children array<string>"


def record_digest(*columns: str) -> Column:
    """SHA-256 of the columns' values: ``-`` for null, else the text's length in bytes, ``:`` and the text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when it is hashed with its siblings step by step."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str, keep: list[str]) -> DataFrame:
    """Build the trees over ``rows`` and return each row's place in them.

    ``leaf`` is the column with the rows' digests. Leaves of a ``group`` stand in
    ascending ``order``, and groups in ascending order of their UTF-8 bytes; null comes first in
    both. Rows with equal ``order`` stand in order of their digests, so repeated rows
    all count and the result doesn't depend on how the input is stored. An empty table
    gives no rows. Other columns are ignored unless ``keep`` names them.

    Returns the ``keep`` columns, leaf, subroot (the group's root), root and proof: for each
    level the digests to the left and to the right of the path.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*keep).alias("row")))
    groups = _grow(_placed(leaves))
    subroots = F.struct("tree", "rounds", "digest").alias("row")
    top = _grow(_placed(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", subroots)))
    start = top.roots.select("tree", "rounds", F.array().cast(STEPS).alias("steps"), F.array("digest").alias("roots"))
    of_groups = _descend(top, start).select("row.tree", "row.rounds", "steps", F.concat(F.array("row.digest"), "roots").alias("roots"))
    return _descend(groups, stored(of_groups)).select(
        "row.*", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), F.col("steps").alias("proof")
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0 and add the tree's size.

    Rows are sorted across partitions. A tree's rows in one partition are
    numbered from the sum of its rows in earlier ones, so a large tree is spread out.
    """
    keys = ["tree", "order", "digest"]
    lined_up = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("line", F.monotonically_increasing_id()))
    lined_up = lined_up.withColumn("part", F.shiftright("line", 33))
    tree = Window.partitionBy("tree")
    runs = lined_up.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    runs = runs.select(
        "tree", "part",
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return lined_up.join(runs, ["tree", "part"]).select("tree", (F.col("line") + F.col("shift")).alias("place"), "size", "digest", "row")


class _Forest(NamedTuple):
    """``levels`` holds each round's leaves and nodes; ``roots`` has one row per tree and its number of rounds."""

    levels: list[tuple[DataFrame, DataFrame]]
    roots: DataFrame


def _grow(leaves: DataFrame) -> _Forest:
    """Send digests up. The top nodes of a round's blocks are the leaves of the next round."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, roots = [], []
    while not levels or largest > 1:
        nodes = leaves.select("tree", _block(), "place", "size", "digest").repartition("tree", "block")
        nodes = stored(nodes.sortWithinPartitions("tree", "block", "place").mapInArrow(_send_digests, _NODE))
        levels.append((leaves, nodes))
        tops = nodes.where("is_top")
        roots.append(tops.where(F.col("size") <= BLOCK).select("tree", F.lit(len(levels)).alias("rounds"), "digest"))
        leaves = tops.where(F.col("size") > BLOCK).select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest")
        largest = -(-largest // BLOCK)
    return _Forest(levels, reduce(DataFrame.unionByName, roots))


def _descend(forest: _Forest, start: DataFrame) -> DataFrame:
    """Send steps down to the leaves. ``start`` has those from each tree's root on."""
    reached = None
    for round_, (leaves, nodes) in reversed(list(enumerate(forest.levels, 1))):
        arrived = start.where(F.col("rounds") == round_).select("tree", F.lit(0).cast("long").alias("block"), "steps", "roots")
        if reached is not None:
            arrived = arrived.unionByName(reached.select("tree", F.col("time").alias("block"), "steps", "roots"))
        row = F.col("row") if "row" in leaves.columns else F.struct(F.lit(0)).alias("row")
        visits = [
            arrived.withColumns({"time": F.lit(_LAST), "level": F.lit(0)}),
            nodes.where("level > 0").select("tree", "block", "time", "level", "children"),
            leaves.select("tree", _block(), F.col("place").alias("time"), F.lit(0).alias("level"), "digest", row),
        ]
        visits = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), visits)
        columns = ["tree", "time", "digest", "row", "steps", "roots"]
        visits = visits.select("block", "level", "children", *columns).repartition("tree", "block")
        reached = visits.sortWithinPartitions("tree", "block", F.desc("time"), F.desc("level")).mapInArrow(_send_steps, visits.select(*columns).schema)
    return reached


#: Sorts what arrives from above before all nodes of a block.
_LAST = 2**62


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _height(size: int) -> int:
    """Levels above the leaves of a block that belongs to a tree of ``size`` leaves."""
    return next(h for h in count() if h == LEVELS or FAN_OUT**h >= size)


def _send_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Visit nodes in order of time. ``queue`` holds (time, level, index, digest) for the node with that label."""
    schema = pa.schema([
        ("tree", pa.string()), ("block", pa.int64()), ("time", pa.int64()), ("level", pa.int32()), ("size", pa.int64()),
        ("is_top", pa.bool_()), ("digest", pa.string()), ("children", pa.list_(pa.string())),
    ])
    queue: list[tuple[int, int, int, str]] = []
    unit, height, size = None, 0, 0
    found: list[tuple] = []

    def finish(level: int, index: int, time: int, digest: str, children: list[str]) -> None:
        if level == height:
            found.append((*unit, time, level, size, True, digest, children))
            return
        if level:
            found.append((*unit, time, level, size, False, digest, children))
        parent = index // FAN_OUT
        heapq.heappush(queue, ((parent + 1) * FAN_OUT ** (level + 1) - 1, level + 1, index, digest))

    def visit_before(now: int) -> None:
        while queue and queue[0][0] < now:
            time, level, index, digest = heapq.heappop(queue)
            children = [digest]
            while queue and queue[0][:2] == (time, level):
                children.append(heapq.heappop(queue)[3])
            finish(level, index // FAN_OUT, time, sha256("".join(children).encode()).hexdigest(), children)

    def rows() -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * len(schema)
        found.clear()
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for tree, block, place, size_, digest in zip(*(c.to_pylist() for c in batch.columns)):
            if unit != (tree, block):
                visit_before(_LAST)
                unit, height, size = (tree, block), _height(size_), size_
            visit_before(place)
            finish(0, place, place, digest, [])
        yield rows()
    visit_before(_LAST)
    yield rows()


def _send_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Visit nodes from the last to the first. ``queue`` holds (-time, -level, steps, roots) for the node with that label."""
    queue: list[tuple] = []
    for batch in batches:
        times, levels, children, steps, roots = (batch[c].to_pylist() for c in ("time", "level", "children", "steps", "roots"))
        leaves, found = [], []
        for i, (time, level) in enumerate(zip(times, levels)):
            if time == _LAST:
                # For the block's top node, which is the next one.
                heapq.heappush(queue, (-_LAST, 0, tuple((s["left"], s["right"]) for s in steps[i]), roots[i]))
                continue
            *_, above, ends = heapq.heappop(queue)
            if level == 0:
                leaves.append(i)
                found.append((above, ends))
                continue
            width = FAN_OUT ** (level - 1)
            first = (time + 1) // width - FAN_OUT
            for n in range(len(children[i])):
                step = ("".join(children[i][:n]), "".join(children[i][n + 1:]))
                heapq.heappush(queue, (1 - (first + n + 1) * width, 1 - level, (step, *above), ends))
        if leaves:
            kept = batch.select(["tree", "time", "digest", "row"]).take(pa.array(leaves))
            flat = [step for above, _ in found for step in above]
            ends = pa.array(accumulate((len(above) for above, _ in found), initial=0), pa.int32())
            sides = [pa.array([step[side] for step in flat], pa.string()) for side in (0, 1)]
            proofs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"]))
            yield pa.record_batch([*kept.columns, proofs, pa.array([r for _, r in found], pa.list_(pa.string()))], [*kept.schema.names, "steps", "roots"])
