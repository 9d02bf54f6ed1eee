"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

1. Each text becomes its set of word shingles, and the set a MinHash signature. Texts with equal sets form
   one class at once; only the smallest document of a class goes on.
2. Classes that agree in a band of the signature are candidates. In a large group of near copies, pairs
   would grow with its square. So each class is first compared with one hub, the smallest of all its
   bands. Then classes are compared with a hub drawn from each band, and last with all others of the
   band, in blocks, but only where the two still lie in different components.
3. Candidates are compared batch by batch of their signatures. After each batch the posterior probability
   that the similarity reaches the threshold is known from the matches so far; a pair is dropped once it
   falls below the chosen miss probability.
4. Surviving pairs are verified on their full shingle sets.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.tables import by_row, kept, partitions
from bazaar.llm.words import lower_bytes, mix, shingles

BANDS, ROWS, BATCH = 20, 5, 20
BLOCK = 256


@functools.cache
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return (seeds[:count] | np.uint64(1))[:, None], seeds[count:, None]


def signature(hashes: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """MinHash signature: for each permutation, the upper 32 bits of the smallest value."""
    factor, shift = _permutations(count)
    least = np.full(count, 2**64 - 1, np.uint64)
    for at in range(0, hashes.size, 1024):
        np.minimum(least, (hashes[None, at : at + 1024] * factor + shift).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


@functools.cache
def least_matches(threshold: float, miss: float, batch: int = BATCH, most: int = BANDS * ROWS) -> tuple[int, ...]:
    """For each number of compared values (batch, 2 * batch, ...), the fewest matches to go on with.

    With a uniform prior, the similarity after m matches in n values has a Beta(m + 1, n - m + 1)
    posterior; its part above the threshold is a binomial tail.
    """
    def above(m: int, n: int) -> float:
        return sum(math.comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return tuple(next(m for m in range(n + 1) if above(m, n) >= miss) for n in range(batch, most + 1, batch))


def promising(a: np.ndarray, b: np.ndarray, least: tuple[int, ...], batch: int = BATCH) -> np.ndarray:
    """Indices of the signature pairs (rows of ``a`` and ``b``) that no batch rules out."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, needed in enumerate(least):
        part = slice(i * batch, (i + 1) * batch)
        matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def _sketch(size: int):
    def run(doc_id: int, text: str | None) -> Iterator[tuple]:
        found = shingles(lower_bytes(text), size)
        digest = xxhash.xxh3_128_digest(found.tobytes()) if found.size else None
        yield doc_id, found.size, digest, signature(found).tobytes() if found.size else None

    return run


@functools.lru_cache(maxsize=64)
def _shingles_of(text: str, size: int) -> np.ndarray:
    """Pairs of one text mostly come together, so its set is kept for a while."""
    return shingles(lower_bytes(text), size)


def similar(x: np.ndarray, y: np.ndarray, percent: float) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union."""
    if 100 * min(x.size, y.size) < percent * max(x.size, y.size):
        return False
    at = np.minimum(np.searchsorted(y, x), y.size - 1)
    both = int((y[at] == x).sum())
    return 100 * both >= percent * (x.size + y.size - both)


def _similar(percent: float, size: int):
    """Exact verification of text pairs."""

    def run(a: int, b: int, text_a: str, text_b: str) -> Iterator[tuple]:
        if similar(_shingles_of(text_a, size), _shingles_of(text_b, size), percent):
            yield a, b

    return run


def _links_in_blocks(least: tuple[int, ...], percent: float, size: int):
    """Verified links between different components from rows (bucket, one, two, band, doc_id, component, own, signature,
    text) sorted by the first three: of all pairs between a bucket's blocks ``one`` and ``two``."""

    def links(group: pa.Table) -> pa.RecordBatch:
        ids, component, own = (group[c].to_numpy() for c in ("doc_id", "component", "own"))
        one, two, band = (group[c][0].as_py() for c in ("one", "two", "band"))
        signed = _signatures(group["signature"].combine_chunks())
        sets = functools.cache(lambda i: shingles(lower_bytes(group["text"][i].as_py()), size))
        left, right = np.flatnonzero(own == one), np.flatnonzero(own == two)
        found = []
        for i in left.tolist():
            js = right[(component[right] != component[i]) & ((ids[right] > ids[i]) | (one != two))]
            js = js[promising(np.broadcast_to(signed[i], (js.size, signed.shape[1])), signed[js], least)]
            same = (signed[js, : band * ROWS] == signed[i, : band * ROWS]).reshape(js.size, band, ROWS)
            for j in js[~same.all(axis=2).any(axis=1)].tolist():  # others have met in an earlier band
                if similar(sets(i), sets(j), percent):
                    found.append((int(ids[i]), int(ids[j])))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), ()))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            keys = np.stack([table[c].to_numpy() for c in ("bucket", "one", "two")])
            starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
            for a, b in zip(starts[:-1], starts[1:]):
                yield links(table.slice(a, b - a))
            rest = table.slice(starts[-1])
        if rest is not None and rest.num_rows:
            yield links(rest)

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: float = 80, miss: float = 1e-4) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id (the smallest doc_id it is linked to,
    directly or through others).

    ``docs``: doc_id and text; other columns are ignored. A row without doc_id gets the component of an equal text, or
    null. Rows that share a doc_id are linked through it. Words are split at ASCII white
    space with A to Z in lower case. Two documents are linked when their sets of ``size``-word shingles
    share at least ``percent`` % of their union. A text of fewer words has one shingle; a null text or one
    without words has none and is linked with nothing. A band of 5 values in 20 finds a pair at 85 %
    similarity with a probability above 0.99999; ``miss`` is the most that pruning may add for a pair.
    """
    least = least_matches(percent / 100, miss)
    sketches = kept(by_row(docs.select("doc_id", "text"), _sketch(size),
                           "doc_id long, n_shingles long, digest binary, signature binary"), "sketches")
    classes = sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    signed = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature")
    width = 4 * ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))
    buckets = signed.select("doc_id", F.posexplode(bands).alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    members = kept(buckets.join(shared, "bucket"), "band-members")
    used = members.select("doc_id").distinct()
    candidates = kept(docs.select("doc_id", "text").join(signed.join(used, "doc_id", "left_semi"), "doc_id"), "candidates")

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(table.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return pairs.select("a", "b", f"{column}_a", f"{column}_b")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["a", "b"]).take(pa.array(promising(_signatures(batch["signature_a"]), _signatures(batch["signature_b"]), least)))

    def verified(pairs: DataFrame) -> DataFrame:
        return by_row(with_both(pairs, candidates, "text"), _similar(percent, size), "a long, b long")

    def with_hub(rows: DataFrame) -> DataFrame:
        pairs = rows.where("doc_id != hub").select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
        return kept(verified(with_both(pairs, candidates, "signature").mapInArrow(prune, "a long, b long")), "links")

    def apart(links: DataFrame) -> DataFrame:
        """Members of the buckets that still hold several components, with a hub drawn from each."""
        roots = connected_components(links, "a", "b").withColumnRenamed("node", "doc_id")
        rows = members.drop("hub").join(roots, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        drawn = F.min_by(F.struct("doc_id", "component"), F.xxhash64("bucket", "doc_id"))
        several = rows.groupBy("bucket").agg(F.min("component").alias("_a"), F.max("component").alias("_b"), drawn.alias("_hub"))
        return rows.join(several.where("_a != _b").select("bucket", "_hub"), "bucket").withColumn("hub", F.col("_hub.doc_id"))

    links = with_hub(members.groupBy("doc_id").agg(F.min("hub").alias("hub")))
    links = links.union(with_hub(apart(links).where("component != _hub.component")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rest = (
        apart(links).where("n > 2").withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"), "band", "doc_id", "component", "own")
        .join(candidates, "doc_id")
        .repartition(partitions(docs.sparkSession), "bucket", "one", "two").sortWithinPartitions("bucket", "one", "two")
    )
    links = links.union(kept(rest.mapInArrow(_links_in_blocks(least, percent, size), "a long, b long"), "links"))
    found = connected_components(links, "a", "b").select(F.col("node").alias("first_id"), "component")
    return (
        sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").join(found, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
