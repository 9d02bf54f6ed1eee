"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut into 2^bits ranges of about equally many rows. The ranges of a row give a cell of a
grid, and the cells are numbered along a Hilbert curve, whose neighbours are neighbours in all columns.
Rows sorted by that number are cut into runs of equal length, so each shard spans a small range of every
column, and filters on any of them skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import partitions, positions


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the curve of each row of ``cells`` (coordinates below 2^bits), by Skilling's transform."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> bit & 1)
    return index


def text_order(column: str) -> Column:
    """A number that sorts like the first seven bytes of a text column."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("long")


def curve_shards(rows: DataFrame, dimensions: list[Column], tie_break: list[str], shards: int = 16, bits: int = 5) -> DataFrame:
    """``rows`` with curve, shard and slot added; columns of these names are replaced.

    ``dimensions``: numeric columns, nulls lowest. ``tie_break``: columns that make the order total; the last must be
    unique. Shard sizes differ by one row at most, and slots count from 0 in each shard. Only the given columns are
    shuffled, so pass what the result needs and join texts later (``write_shards``).
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    rows = rows.withColumns(dict(zip(names, dimensions))).drop("curve", "shard", "slot")
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = rows.agg(*(F.percentile_approx(n, steps, 2000).alias(n) for n in names)).first()
    edges = [sorted(set(c or [])) for c in cuts]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(e, c.fillna(0), side="right")) for c, e in zip(columns, edges)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    placed = positions(rows.withColumn("curve", curve(*names)).drop(*names), ["curve", *tie_break], "_p")
    total = max(1, placed.count())
    return (placed.withColumn("shard", F.expr(f"cast(_p * {shards} div {total} as int)"))
            .withColumn("slot", F.expr(f"_p - (shard * cast({total} as bigint) + {shards - 1}) div {shards}")).drop("_p"))


def write_shards(rows: DataFrame, placed: DataFrame, key: str, path: str) -> None:
    """Write full rows as Parquet, a folder for each shard, in slot order; large shards get several files."""
    full = rows.drop("shard", "slot").join(placed.select(key, "shard", "slot"), key)
    full.repartitionByRange(partitions(rows.sparkSession), "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)
