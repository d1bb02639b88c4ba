"""Near-duplicate vectors by product quantisation.

Vectors lie in inverted lists, one for each label and coarse centroid, with the
rest towards the centroid coded in subspaces. A search adds up distances from
tables for each code and computes the exact cosine for what is left.

A coarse centroid joins two centres, one for each half of the dimensions. With k
centres a half there are k**2 lists, so their number keeps up with the rows while
finding a vector's own list costs only 2k distances.

On the unit sphere a cosine of c is a distance r with r**2 = 2 - 2c. A vector can
only be within r of a list if it is within r of the plane that separates the list's
centroid from its own. Of those lists it probes the nearest, or all of them on
request; then nothing is missed. A code's error e is stored with it; by the triangle
inequality, table distances above r + e rule a vector out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.components import connected_components
from rechargeflow.llm.groups import Columns, compare_in_groups
from rechargeflow.llm.simhash import spanning_links
from rechargeflow.llm.storage import stored


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``k`` clusters, started from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(x, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres = total[size > 0] / size[size > 0, None]
    return centres


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares of extreme values finite.
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Quantiser:
    """Coarse centres for each half of the dimensions, and a codebook of residuals for each subspace."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64):
        self.halves = np.array_split(np.arange(sample.shape[1]), 2)
        self.centres = [k_means(sample[:, half], int(np.ceil(np.sqrt(lists)))) for half in self.halves]
        rest = sample - self.centroids(self.cells(sample))
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(subspaces, sample.shape[1]))
        self.books = [k_means(rest[:, cut], codes) for cut in self.cuts]

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The list of each row."""
        first, second = (nearest(x[:, half], centres) for half, centres in zip(self.halves, self.centres))
        return first * len(self.centres[1]) + second

    def centroids(self, cells: np.ndarray) -> np.ndarray:
        first, second = np.divmod(cells, len(self.centres[1]))
        return np.concatenate([self.centres[0][first], self.centres[1][second]], axis=-1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row its list, its codes and the distance between it and what they stand for."""
        own = self.cells(x)
        rest = x - self.centroids(own)
        codes = np.stack([nearest(rest[:, cut], book) for cut, book in zip(self.cuts, self.books)], axis=1)
        back = np.concatenate([book[codes[:, s]] for s, book in enumerate(self.books)], axis=1)
        return own, codes.astype(np.uint8), np.linalg.norm(rest - back, axis=1)

    def probes(self, x: np.ndarray, own: np.ndarray, radius: float, most: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the lists, at most the ``most`` nearest, that can hold something within ``radius`` of the row."""
        order, gaps, between = [], [], []
        for half, centres, mine in zip(self.halves, self.centres, np.divmod(own, len(self.centres[1]))):
            norms = (centres**2).sum(axis=1)
            gap = norms - 2 * x[:, half] @ centres.T
            gap -= gap[np.arange(len(x)), mine][:, None]
            apart = norms[mine][:, None] + norms - 2 * centres[mine] @ centres.T
            # The nearest pairs of centres are made of each half's nearest.
            order.append(np.argsort(gap, axis=1, kind="stable")[:, :most])
            gaps.append(np.take_along_axis(gap, order[-1], axis=1))
            between.append(np.take_along_axis(apart, order[-1], axis=1))
        pairs = lambda a, b: (a[:, :, None] + b[:, None, :]).reshape(len(x), -1)
        gap, cell = pairs(*gaps), pairs(order[0] * len(self.centres[1]), order[1])
        # Between centroids that nearly coincide rounding counts, so a little is added.
        near = gap <= 2 * (radius + 1e-6) * (np.sqrt(np.maximum(pairs(*between), 0)) + 1e-7) + 1e-9
        if most is not None and gap.shape[1] > most:
            near &= gap <= np.partition(gap, most - 1, axis=1)[:, most - 1 : most]
        row, column = np.nonzero(near)
        return row, cell[row, column]

    def table_distances(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distances between the rows and the coded members of one list, by table lookup."""
        rest = x - self.centroids(np.array(cell))
        total = np.zeros((len(x), len(codes)))
        for s, (cut, book) in enumerate(zip(self.cuts, self.books)):
            table = ((rest[:, None, cut] - book[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, s]]
        return np.sqrt(np.maximum(total, 0))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, rows_per_list: int = 500, most_probes: int | None = 16, sample_size: int = 10_000) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``min_cosine``.

    ``vectors``: vec_id, embedding (array of numbers), label. Returns one row for
    each: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable) and kept (whether that is the row's own). A vector links
    with nothing if it, its label or vec_id is null, or if it is empty, zero or
    holds null or non-finite components; it is then its own component. Vectors of
    different lengths never link. Equal vectors are searched once and counted each.

    Each vector is compared with those in the ``most_probes`` lists nearest to it, so the work
    grows with the rows; a few links across more distant lists can be missed. None searches every
    list within reach and misses nothing. The quantiser is fitted on at most ``sample_size`` vectors.
    """
    number = F.col("embedding").cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("v", finite) & F.exists("v", lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", number.alias("v")).withColumn("usable", usable)
    # Ids of unusable rows are all that is kept of them.
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    classes = stored(rows.where("usable").groupBy("label", "v").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"), F.size("v").alias("width")))
    links = None
    for width, count in [(r["width"], r["count"]) for r in classes.groupBy("width").count().collect()]:
        found = links_of_width(classes.where(F.col("width") == width), count, min_cosine, 1 + count // rows_per_list, most_probes, sample_size)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return alone
    links = stored(links)
    counted = links.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    roots = connected_components(links.where("b is not null").select("a", "b"))
    of_class = (
        classes.join(counted.withColumnRenamed("a", "item"), "item", "left").join(roots.withColumnRenamed("node", "item"), "item", "left")
        .select("label", "v", "item", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "item").alias("root"))
    )
    of_class = of_class.join(of_class.groupBy("root").agg(F.min("item").alias("component_id")), "root").select("label", "v", "n_links", "component_id")
    linked = rows.where("usable").join(of_class, ["label", "v"]).select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return linked.unionByName(alone)


def links_of_width(classes: DataFrame, count: int, min_cosine: float, lists: int, most_probes: int | None, sample_size: int) -> DataFrame:
    """Rows (a, null, n): n vectors in other classes link with class a. Rows (a, b, null): links that connect the classes."""
    sample = classes.orderBy(F.xxhash64("item")).limit(sample_size).select("v").toPandas()["v"]
    quantiser = Quantiser(unit(np.stack(sample.to_list())), lists)
    radius = float(np.sqrt(2 - 2 * min_cosine))

    # An unlimited search looks at every list for each row.
    step = 512 if most_probes else max(1, min(512, 2**20 // lists))

    def place(batches: Iterator[pd.DataFrame], searching: bool) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for k in range(0, len(whole), step):
                df = whole.iloc[k : k + step]
                x = unit(np.stack(df["v"].to_list()))
                own, codes, error = quantiser.encode(x)
                row, cell = quantiser.probes(x, own, radius, most_probes) if searching else (np.arange(len(x)), own)
                yield pd.DataFrame({"label": df["label"].to_numpy()[row], "cell": cell, "item": df["item"].to_numpy()[row], "copies": df["copies"].to_numpy()[row], "x": [x[r].tobytes() for r in row], "codes": [codes[r].tobytes() for r in row], "error": error[row]})

    label = classes.schema["label"].dataType.simpleString()
    schema = f"label {label}, cell int, item long, copies long, x binary, codes binary, error double"
    rows = classes.select("label", "item", "copies", "v")

    def compare(queries: Columns, members: Columns) -> pd.DataFrame | None:
        unpack = lambda column, kind: np.stack([np.frombuffer(b, kind) for b in column])
        q, m = unpack(queries["x"], np.float64), unpack(members["x"], np.float64)
        far = quantiser.table_distances(q, int(members["cell"][0]), unpack(members["codes"], np.uint8))
        row, column = np.nonzero((far <= radius + members["error"][None] + 1e-6) & (queries["item"][:, None] != members["item"][None]))
        exact = np.concatenate([np.einsum("ij,ij->i", q[row[k : k + 65536]], m[column[k : k + 65536]]) for k in range(0, max(1, len(row)), 65536)])
        row, column = row[exact >= min_cosine], column[exact >= min_cosine]
        if not len(row):
            return None
        n = np.bincount(row, weights=members["copies"][column], minlength=len(q)).astype(np.int64)
        counted = pd.DataFrame({"a": queries["item"][n > 0], "n": n[n > 0]})
        return pd.concat([counted, spanning_links(row, column, queries["item"], members["item"])]).astype({"a": "Int64", "b": "Int64", "n": "Int64"})[["a", "b", "n"]]

    return compare_in_groups(rows.mapInPandas(lambda b: place(b, True), schema), rows.mapInPandas(lambda b: place(b, False), schema), ["label", "cell"], compare, "a long, b long, n long", block=400)
