"""Comparing queries with the members of their group, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Columns = dict[str, np.ndarray]


def compare_in_groups(queries: DataFrame, members: DataFrame, keys: list[str], compare: Callable[[Columns, Columns], pd.DataFrame | None], schema: str, block: int = 1000) -> DataFrame:
    """Call ``compare`` so that each query meets each member with equal ``keys`` once.

    ``queries`` and ``members`` have the same columns. A group larger than
    ``block`` on either side is dealt into blocks, and each pair of blocks is a
    unit of work of its own, so no task has to hold a whole group. ``compare``
    gets the columns of both sides as arrays and returns rows of ``schema``.
    """
    rest = [c for c in members.columns if c not in keys]
    count = lambda df, name: df.groupBy(keys).agg(F.ceil(F.count("*") / block).cast("int").alias(name))
    blocks = count(members, "member_blocks").join(count(queries, "query_blocks"), keys)
    deal = lambda df, own, other, is_query: (
        df.join(blocks, keys)
        .withColumn(own, F.pmod(F.xxhash64(*rest), F.col(f"{own}s")).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        .select(*keys, "query_block", "member_block", F.lit(is_query).alias("is_query"), *rest)
    )
    unit = [*keys, "query_block", "member_block"]
    rows = deal(queries, "query_block", "member_block", True).unionByName(deal(members, "member_block", "query_block", False))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in whole_units(batches, unit):
            starts = np.flatnonzero(np.r_[True, changes(df, unit)])
            columns = {c: df[c].to_numpy() for c in [*keys, *rest]}
            is_query = df["is_query"].to_numpy()
            found = []
            for start, end in zip(starts, np.r_[starts[1:], len(df)]):
                # Members sort before queries.
                middle = start + int(np.count_nonzero(~is_query[start:end]))
                if start < middle < end:
                    out = compare({c: v[middle:end] for c, v in columns.items()}, {c: v[start:middle] for c, v in columns.items()})
                    if out is not None and len(out):
                        found.append(out)
            if found:
                yield pd.concat(found, ignore_index=True)

    return rows.repartition(*unit).sortWithinPartitions(*unit, "is_query").mapInPandas(run, schema)


def changes(df: pd.DataFrame, unit: list[str]) -> np.ndarray:
    """For each row but the first, whether it starts another unit."""
    changed = np.zeros(max(0, len(df) - 1), dtype=bool)
    for c in unit:
        v = df[c].to_numpy()
        changed |= v[1:] != v[:-1]
    return changed


def whole_units(batches: Iterator[pd.DataFrame], unit: list[str]) -> Iterator[pd.DataFrame]:
    """Cut the sorted batches again so that no unit lies in two of them."""
    held: list[pd.DataFrame] = []
    for df in batches:
        if df.empty:
            continue
        if held and not bool((held[-1][unit].iloc[-1] == df[unit].iloc[0]).all()):
            yield pd.concat(held, ignore_index=True)
            held = []
        last = np.flatnonzero(changes(df, unit))
        if len(last):
            cut = int(last[-1]) + 1
            yield pd.concat([*held, df.iloc[:cut]], ignore_index=True)
            held = []
            df = df.iloc[cut:]
        held.append(df)
    if held:
        yield pd.concat(held, ignore_index=True)
