"""Line deduplication by sorted line hashes.

Every line that is long enough becomes a row (hash, document, position). The rows are range-partitioned
by hash, then document from the largest down, then position, so a line that fills a third of the table
spreads over as many partitions as its rows need. Each partition is then read as a stream: the first
document of a hash keeps its lines, later ones lose them. Only the first and last hash of a partition
can go on in a neighbour; for these, at most three documents a partition are gathered and merged.
The result holds no text: a compressed bitmap for each document says which lines stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import by_row, partitions
from bazaar.session import ensure_checkpoint_dir

_KEYS = ["high", "low", "doc_id", "at"]


def line_keys(text: str | None, min_chars: int) -> Iterator[tuple[int, int, int]]:
    """Hash (two signed 64-bit halves) and position of each line whose key has ``min_chars`` code points.

    A key is the line without ASCII white space at its ends and with A to Z in lower case.
    """
    for at, line in enumerate((text or "").encode("utf-8", "surrogatepass").split(b"\n")):
        if len(line) >= min_chars and len(key := line.strip().lower()) >= min_chars:
            if key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= min_chars:
                digest = xxhash.xxh3_128_digest(key)
                yield int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True), at


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The columns of a batch as arrays, and where each run of one hash starts (with the batch's end)."""
    high, low, doc, at = (batch.column(i).to_numpy() for i in range(4))
    new = np.flatnonzero((high[1:] != high[:-1]) | (low[1:] != low[:-1])) + 1
    return high, low, doc, at, np.concatenate([[0], new, [high.size]])


def _first_docs(docs: np.ndarray, before: list[int], most: int) -> list[int]:
    """The first ``most`` distinct documents of a run that goes on; documents arrive in descending order."""
    if len(before) < most:
        changes = docs[np.append(True, docs[1:] != docs[:-1])][: most + 1]
        before = [*before, *(int(d) for d in changes if not before or d != before[-1])][:most]
    return before


def _edge_hashes(min_docs: int):
    """Yields the first documents of a partition's first and last hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, key, docs = None, None, []
        for batch in batches:
            if batch.num_rows:
                high, low, doc, _, starts = _runs(batch)
                for i in dict.fromkeys([0, len(starts) - 2]):  # hashes between these two begin and end here
                    now = int(high[starts[i]]), int(low[starts[i]])
                    if now != key:
                        first = first or (key and (key, docs))
                        key, docs = now, []
                    docs = _first_docs(doc[starts[i] : starts[i + 1]], docs, min_docs)
        rows = [(*edge[0], edge[1]) for edge in (first, key and (key, docs)) if edge]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["high", "low", "docs"])

    return run


def _dropped(edges: dict[tuple[int, int], tuple[int, bool]], min_docs: int):
    """Yields the lines to drop. ``edges``: largest document, and whether enough documents hold the line,
    for each hash that may go on in another partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.RecordBatch | None = None  # the last hash of a batch, unless it is known from edges

        def decide(batch: pa.RecordBatch) -> pa.RecordBatch:
            high, low, doc, at, starts = _runs(batch)
            sizes = np.diff(starts)
            changes = np.append(True, (doc[1:] != doc[:-1])) if doc.size else np.empty(0, bool)
            changes[starts[:-1]] = True
            documents = np.add.reduceat(changes.astype(np.int64), starts[:-1])
            largest, enough = doc[starts[:-1]].copy(), documents >= min_docs
            for i in dict.fromkeys([0, len(sizes) - 1]):
                if known := edges.get((int(high[starts[i]]), int(low[starts[i]]))):
                    largest[i], enough[i] = known
            drop = np.repeat(enough, sizes) & (doc != np.repeat(largest, sizes))
            return pa.RecordBatch.from_arrays([pa.array(doc[drop]), pa.array(at[drop])], names=["doc_id", "at"])

        for batch in batches:
            if not batch.num_rows:
                continue
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
                rest = None
            high, low, _, _, starts = _runs(batch)
            last = starts[-2]
            if (int(high[last]), int(low[last])) not in edges:
                rest, batch = batch.slice(last), batch.slice(0, last)
            if batch.num_rows:
                yield decide(batch)
        if rest is not None:
            yield decide(rest)

    return run


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Lines (doc_id, at) of ``docs`` (doc_id, text) to drop: their key stands in ``min_docs`` documents
    or more, and this isn't the largest doc_id that holds it."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = by_row(docs.where("doc_id is not null").select("doc_id", "text"), lambda i, text: ((h, l, i, at) for h, l, at in line_keys(text, min_chars)),
                   "high long, low long, doc_id long, at int")
    order = [F.col("high"), F.col("low"), F.desc("doc_id"), F.col("at")]
    ordered = lines.repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order).checkpoint()
    found: dict[tuple[int, int], set[int]] = {}
    for r in ordered.mapInArrow(_edge_hashes(min_docs), "high long, low long, docs array<long>").collect():
        found.setdefault((r.high, r.low), set()).update(r.docs)  # two rows a partition
    edges = {k: (max(d), len(d) >= min_docs) for k, d in found.items()}
    return ordered.mapInArrow(_dropped(edges, min_docs), "doc_id long, at int")


def line_bitmap(dropped: list[int]) -> bytes:
    """Compressed bitmap of the lines that stay, up to the last one dropped; all later lines stay."""
    keep = np.ones(max(dropped) // 8 * 8 + 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def apply_bitmap(text: str | None, bitmap: bytes | None) -> str:
    """The lines that a bitmap keeps, joined by line feeds; all of them without a bitmap."""
    if bitmap is None:
        return text or ""
    lines = (text or "").split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return "\n".join(line for at, line in enumerate(lines) if at >= keep.size or keep[at])


def line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, n_dropped, keep) for each document that loses lines; ``apply_bitmap`` makes the text that stays."""
    spots = repeated_lines(docs, min_chars, min_docs).groupBy("doc_id").agg(F.collect_set("at").alias("at"))
    return by_row(spots, lambda i, at: [(i, len(at), line_bitmap(at))], "doc_id long, n_dropped long, keep binary")


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with n_lines (before dropping), n_dropped and kept_text added; columns of these names are replaced.

    ``docs``: doc_id and text. A null or empty text is one empty line, which stays. A document that holds a line
    several times keeps or loses all of them. A row without doc_id keeps its lines and doesn't count as a document;
    rows that share a doc_id count as one document and lose the same positions.
    """
    kept = F.udf(apply_bitmap, "string", useArrow=True)
    own = docs.drop("n_lines", "n_dropped", "keep", "kept_text")
    lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))), F.lit(0)) + 1
    return own.join(line_bitmaps(docs, min_chars, min_docs), "doc_id", "left").withColumns({
        "n_lines": lines.cast("long"), "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long"), "kept_text": kept("text", "keep")}).drop("keep")
