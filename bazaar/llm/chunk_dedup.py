"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of a text. At each word start it depends on the bytes just before it
only, and a chunk begins where the hash is the largest among the neighbouring word starts. The same
passage therefore falls into the same chunks wherever it stands, and an insertion shifts no chunk but
its own. Chunks are matched by a 64-bit digest over all documents. A run of matched chunks is cut from
every document but the smallest doc_id that holds it; a run must be long, so that neither common
phrases nor a chance match of digests removes text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import by_row
from bazaar.llm.words import mix, spans

#: Word starts on each side that a boundary must exceed, and the longest word, in bytes, that isn't split.
REACH, LONGEST = 4, 256
_GEAR = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: the table values of the last 32 bytes, each shifted by its distance."""
    rolled = _GEAR[data] & np.uint64(0xFFFFFFFF)
    for step in (1, 2, 4, 8, 16):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint64(step))
    return mix(rolled & np.uint64(0xFFFFFFFF))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where a chunk may begin: word starts, and code points every 256 bytes in longer words."""
    starts, ends = spans(data)
    if starts.size and (ends - starts).max() > LONGEST:
        inner = np.concatenate([np.arange(a + LONGEST, b, LONGEST) for a, b in zip(starts, ends) if b - a > LONGEST])
        while (middle := (data[np.minimum(inner, data.size - 1)] & 0xC0) == 0x80).any() and (inner < data.size).all():
            inner = inner + middle
        starts = np.unique(np.concatenate([starts, inner[inner < data.size]]))
    return starts


def chunks(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the chunks of a text (and its end), and the number of word starts before each."""
    data = np.frombuffer(raw, np.uint8)
    starts = word_starts(data)
    if not starts.size:
        return np.array([0, data.size]), np.array([0, 0])
    hashes = np.concatenate([[np.uint64(0)], gear_hashes(data)])[starts]
    peak = np.ones(starts.size, bool)
    for step in range(1, REACH + 1):
        peak[step:] &= hashes[step:] > hashes[:-step]
        peak[:-step] &= hashes[:-step] >= hashes[step:]
    peak[0] = False
    at = np.flatnonzero(peak)
    return np.concatenate([[0], starts[at], [data.size]]), np.concatenate([[0], at, [starts.size]])


def _rows(doc_id: int, text: str | None) -> Iterator[tuple[int, int, int, int, int]]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    if raw:
        bounds, words = (x.tolist() for x in chunks(raw))
        for a, b, i, j in zip(bounds, bounds[1:], words, words[1:]):
            digest = xxhash.xxh3_64_intdigest(raw[a:b].rstrip())
            yield digest - (1 << 63), doc_id, a, b, j - i


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(doc_id, passages): byte spans of each document to cut, for documents that have any.

    ``docs``: doc_id and text. A passage is a run of chunks of at least ``min_words`` words
    that all occur in a document of a smaller doc_id. Repeats inside one document stay.
    """
    found = by_row(docs.where("doc_id is not null").select("doc_id", "text"), _rows, "digest long, doc_id long, first int, last int, words int", 65_536)
    shared = found.groupBy("digest").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b")).where("_a < _b").drop("_b")
    spots = found.join(shared, "digest").where("doc_id > _a").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first", "last", "words"))).alias("spots"))

    def runs(doc_id: int, spots: list[dict]) -> Iterator[tuple]:
        joined: list[list[int]] = []
        for spot in spots:
            if joined and joined[-1][1] == spot["first"]:
                joined[-1][1:] = spot["last"], joined[-1][2] + spot["words"]
            else:
                joined.append([spot["first"], spot["last"], spot["words"]])
        if long := [{"first": a, "last": b} for a, b, words in joined if words >= min_words]:
            yield doc_id, long

    return by_row(spots, runs, "doc_id long, passages array<struct<first: int, last: int>>")


def cut(text: str | None, passages: list[dict] | None) -> str | None:
    """The text without the given byte spans."""
    if not passages or text is None:
        return text
    raw, at, parts = text.encode("utf-8", "surrogatepass"), 0, []
    for p in passages:
        parts.append(raw[at : p["first"]])
        at = p["last"]
    return b"".join([*parts, raw[at:]]).decode("utf-8", "replace")


def dedupe_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with clean_text (the text without repeated passages) and passages (spans cut, or null) added.

    Every row stays; a text that repeats as a whole becomes empty, a null text stays null, and a row without doc_id
    stays as it is. Rows that share a doc_id are one document, each cut at the spans of all. Columns named like the added ones are replaced.
    """
    cutter = F.udf(cut, "string", useArrow=True)
    own = docs.drop("clean_text", "passages")
    return own.join(repeated_passages(docs, min_words), "doc_id", "left").withColumn("clean_text", cutter("text", "passages"))
