"""Near-duplicate vectors through a pivot permutation index.

Every vector is described by its nearest pivots in order. Inverted lists hold the vectors of each pivot, and two vectors
are candidates when they share enough pivots; candidates are verified by cosine in double precision.

Lists are compared in blocks, so that a list with a third of all vectors spreads over many tasks. A pair that
shares several pivots is counted in one list only. A block returns sums and local components, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.tables import kept, partitions

PIVOTS, NEAREST, SHARED, BLOCK = 256, 12, 2, 1024


def comparable(vector: str, label: str) -> Column:
    """Whether a vector can be linked: a label, finite components, not all of them zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def spread(units: np.ndarray, most: int = PIVOTS, cosine: float = 0.8) -> np.ndarray:
    """The first ``most`` rows that are no nearer to each other than ``cosine``: pivots inside one group of near copies
    would order its vectors by chance."""
    chosen: list[int] = []
    for i, unit in enumerate(units):
        if len(chosen) < most and (not chosen or (units[chosen] @ unit).max() < cosine):
            chosen.append(i)
    return units[chosen]


def _postings(pivots: dict[int, np.ndarray]):
    """Rows with the nearest pivots of each vector, in order. ``pivots``: unit vectors by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = np.array([len(v) for v in batch["vector"]])
                for size in np.unique(sizes):
                    part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                    near = np.argsort(-(_units(part["vector"]) @ pivots[int(size)].T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                    ends = np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(near.ravel()))
                    yield part.append_column("near", lists)

    return run


def _local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through ``linked``, a symmetric matrix with its diagonal set."""
    rows, columns = np.nonzero(linked)
    roots = ids.copy()
    while True:
        new = roots.copy()
        np.minimum.at(new, rows, roots[columns])
        if (new == roots).all():
            return roots
        roots = new


def _compare(cosine: float, shared: int):
    """For groups of rows (label, size, pivot, one, two, own, id, copies, near, vector) sorted by the first five: how
    many vectors each is linked with in this block pair, and the smallest id that it reaches there."""

    def block(t: pa.Table) -> pa.RecordBatch:
        ids, copies, own = (t[c].to_numpy() for c in ("id", "copies", "own"))
        one, two, pivot = (t[c][0].as_py() for c in ("one", "two", "pivot"))
        unit = _units(t["vector"].combine_chunks())
        near = t["near"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        member = np.zeros((len(ids), int(near.max()) + 1), np.float32)
        np.put_along_axis(member, near, 1, axis=1)
        a, b = np.flatnonzero(own == one), np.flatnonzero(own == two)
        linked = (unit[a] @ unit[b].T >= cosine) & (member[a] @ member[b].T >= min(shared, near.shape[1]))
        linked &= member[a, :pivot] @ member[b, :pivot].T == 0  # else an earlier list counts the pair
        if one == two:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(ids), np.int64)
        links[a] += linked @ copies[b]
        if one != two:
            links[b] += copies[a] @ linked
        whole = np.eye(len(ids), dtype=bool)
        whole[np.ix_(a, b)] |= linked
        whole |= whole.T
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, _local_roots(whole, ids))], names=["id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if len(table):
                keys = np.stack([table[c].to_numpy() for c in ("label", "size", "pivot", "one", "two")])
                starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
                for i, j in zip(starts[:-1], starts[1:]):
                    yield block(table.slice(i, j - i))
                rest = table.slice(starts[-1])
        if rest is not None:
            yield block(rest)

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98, shared: int = SHARED) -> DataFrame:
    """One row for each vector: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id linked
    directly or through others, itself included).

    ``vectors``: vec_id, embedding (array of numbers), label (integer); other columns are ignored.
    Only vectors of equal label and dimension are compared. A vector that is null, empty, zero or holds null or
    non-finite components, or has no label or vec_id, is linked with nothing. Equal vectors are compared once, with their number.

    The pivots of each dimension are at most PIVOTS vectors out of eight times as many, drawn by a hash of their ids.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label", (comparable("embedding", "label") & F.col("vec_id").isNotNull()).alias("ok"))
    exact = ["label", "vector"]
    classes = kept(rows.where("ok").groupBy(*exact).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                   .withColumn("size", F.size("vector")), "vectors")
    pivots = {}
    for (size,) in classes.select("size").distinct().collect():  # dimensions are few
        drawn = classes.where(F.col("size") == size).orderBy(F.xxhash64("id"), "id").limit(8 * PIVOTS).select("vector").toArrow()
        pivots[size] = spread(_units(drawn["vector"].combine_chunks()))
    listed = classes.mapInArrow(_postings(pivots), classes.withColumn("near", F.array(F.lit(0))).schema)
    lists = listed.select("label", "size", "id", "copies", "near", "vector", F.explode("near").alias("pivot"))
    lengths = lists.groupBy("label", "size", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    key = ["label", "size", "pivot", "one", "two"]
    blocks = (
        lists.join(lengths, ["label", "size", "pivot"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "size", "pivot", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"), "own", "id", "copies", "near", "vector")
        .repartition(partitions(vectors.sparkSession), *key).sortWithinPartitions(*key)
    )
    found = kept(blocks.mapInArrow(_compare(cosine, shared), "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    known = classes.join(links, "id", "left").join(roots, "id", "left").select(
        *exact, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.where("ok").join(known, exact).select("vec_id", "n_links", "component_id").union(
        rows.where("not ok").select("vec_id", F.lit(0).cast("long"), "vec_id"))
