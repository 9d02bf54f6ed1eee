"""Mines phrases: words that stand together more often than apart.

The documents fall into shards by a hash of their text. A phrase that occurs ``support`` times has its share of them, or
more, in at least one shard, so each shard is mined completely at that lower support. Longer phrases are counted only where
both parts that are one word shorter reached it somewhere. What any shard finds is a candidate, and a last pass
counts all candidates over all texts.

A shard is no task: its texts are spread over many, and Spark adds up their counts. Phrases that passed one
step are handed to the next as a bitmap of fixed size. When it fills up it lets more phrases through, which costs
time but changes nothing, as the last pass counts the phrases themselves and not their hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import by_row, kept
from bazaar.llm.words import mix, spans, word_hashes
from bazaar.operators.ranking import top_k_per_group

MOST_WORDS = 4
#: Bits of a bitmap, as powers of two: of the whole and of one block of it.
BITMAP, BLOCK = 26, 16
#: Bytes of text taken at once, phrases held before they are counted, and rows in a batch, in and out.
AT_ONCE, HELD, ROWS_IN, ROWS_OUT = 1 << 22, 1 << 22, 1 << 8, 1 << 17

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\f\r")] = True
_AS_SPACE = bytes(32 if _BREAKS[i] or i == 9 else i for i in range(256))
_GAPS = re.compile(rb"[ \t]{2,}|\t")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """Texts of one language and shard joined by line feeds, about ``AT_ONCE`` bytes, with A to Z in lower case."""
    waiting: dict[tuple[str, int], list[bytes]] = {}
    sizes: dict[tuple[str, int], int] = {}
    for batch in (whole.slice(i, ROWS_IN) for whole in batches for i in range(0, whole.num_rows, ROWS_IN)):
        for lang, shard, text in zip(*(batch[c].to_pylist() for c in ("lang", "shard", "text"))):
            key, raw = (lang, shard), text.encode("utf-8", "surrogatepass").lower()
            waiting.setdefault(key, []).append(raw)
            sizes[key] = sizes.get(key, 0) + len(raw)
            if sum(sizes.values()) > AT_ONCE:
                key = max(sizes, key=sizes.get)
                yield *key, b"\n".join(waiting.pop(key))
                del sizes[key]
    for key, parts in waiting.items():
        yield *key, b"\n".join(parts)


class _Words:
    """The words of a text: where they stand, in which piece, and their hashes, which differ by language."""

    def __init__(self, raw: bytes, lang: str) -> None:
        self.raw = _GAPS.sub(b" ", raw)
        flat = self.raw.translate(_AS_SPACE)
        self.starts, self.ends = spans(np.frombuffer(flat, np.uint8))
        salt = np.frombuffer(lang.encode("utf-8", "surrogatepass")[:8].ljust(8), np.uint64)
        self.hashes = mix(word_hashes(flat) ^ mix(salt))
        self.pieces = np.cumsum(_BREAKS[np.frombuffer(self.raw, np.uint8)], dtype=np.int32)[self.starts]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``size`` words inside pieces, and a hash for every run of that many words."""
        count = max(0, self.hashes.size - size + 1)
        total = self.hashes[:count].copy()
        for i in range(1, size):
            total = mix(total * np.uint64(3) + self.hashes[i : count + i])
        return np.flatnonzero(self.pieces[:count] == self.pieces[size - 1 : count + size - 1]), total

    def texts(self, size: int, first: np.ndarray) -> list[bytes]:
        return [self.raw[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[first + size - 1].tolist())]


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - BITMAP)).astype(np.int64)
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def _in_shards(size: int, shorter: Broadcast | None):
    """Counts of phrases of ``size`` words in each shard, where both parts that are one word shorter are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for shard in list(held):
                halves, counts = np.unique(np.concatenate(held.pop(shard)), return_counts=True)
                for i in range(0, halves.size, ROWS_OUT):
                    hashes = halves[i : i + ROWS_OUT].astype(np.uint64) << np.uint64(32) | np.uint64(shard)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts[i : i + ROWS_OUT])], names=["hash", "count"])

        for lang, shard, raw in _texts(batches):
            words = _Words(raw, lang)
            at, hashes = words.phrases(size)
            if shorter is not None:
                passed = _marked(shorter.value, words.phrases(size - 1)[1])
                at = at[passed[at] & passed[at + 1]]
            # half of the hash is still finer than the bitmap, and the shard takes the rest
            held.setdefault(shard, []).append((hashes[at] >> np.uint64(32)).astype(np.uint32))
            if sum(part.size for parts in held.values() for part in parts) > HELD:
                yield from counted()
        yield from counted()

    return run


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each ``hash``. Its blocks are put together in tasks."""
    bit = F.shiftrightunsigned("hash", 64 - BITMAP)
    bits = hashes.select(F.shiftright(bit, BLOCK).cast("int").alias("block"), (bit % (1 << BLOCK)).cast("int").alias("at"))

    def packed(block: int, at: list[int]) -> list[tuple[int, bytes]]:
        marks = np.zeros(1 << BLOCK, bool)
        marks[at] = True
        return [(block, np.packbits(marks).tobytes())]

    found = np.zeros((1 << BITMAP - BLOCK, 1 << BLOCK - 3), np.uint8)
    for block, marks in by_row(bits.groupBy("block").agg(F.collect_set("at")), packed, "block int, marks binary", rows=64).collect():
        found[block] = np.frombuffer(marks, np.uint8)  # 8 MB in all
    return found.ravel()


def _everywhere(bitmaps: list[Broadcast]):
    """Counts of all marked phrases, as texts; the phrase of no words counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, raw in _texts(batches):
            words = _Words(raw, lang)
            yield _counts(lang, 0, [b""], np.array([words.starts.size]))
            for size, bitmap in enumerate(bitmaps, 1):
                at, hashes = words.phrases(size)
                at = at[_marked(bitmap.value, hashes[at])]
                _, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
                yield _counts(lang, size, words.texts(size, at[first]), counts)

    return run


def _counts(lang: str, size: int, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), size, np.int32)),
                                       pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                                      names=["lang", "size", "phrase", "count"])


def frequent_phrases(docs: DataFrame, support: int = 30, shards: int = 2) -> DataFrame:
    """Phrases of 1 to 4 words with ``support`` occurrences or more: lang, size, phrase (joined by spaces) and count.

    ``docs``: lang and text. A to Z count in lower case. Marks (``.,;:!?``) and line ends cut a text into pieces, spaces and
    tabs cut these into words, and a phrase lies inside a piece. Overlapping occurrences all count, as do those in repeated
    rows. A null text is empty; a null lang is ``und``. A row of size 0 holds the number of all words of a language.
    Fewer ``shards`` mean a higher support in each, and so fewer candidates; each shard is spread over many tasks anyway.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    own = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.pmod(F.xxhash64(text), F.lit(shards)).cast("int").alias("shard"), text.alias("text"))
    bitmaps: list[Broadcast] = []
    for size in range(1, MOST_WORDS + 1):
        found = own.mapInArrow(_in_shards(size, bitmaps[-1] if bitmaps else None), "hash long, count long")
        passed = found.groupBy("hash").agg(F.sum("count").alias("count")).where(F.col("count") >= -(-support // shards))
        bitmaps.append(spark.sparkContext.broadcast(_bitmap(passed)))
    counts = own.withColumn("shard", F.lit(0)).mapInArrow(_everywhere(bitmaps), "lang string, size int, phrase string, count long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= support) | (F.col("size") == 0))


def _exact(column: str):
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, support: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to 4 words with ``a`` >= ``support`` occurrences is cut in two where that gives the lowest score, the whole
    part of 2,000,000 * a / (l + r) for parts that occur ``l`` and ``r`` times; the first such cut counts. Phrases inside a longer
    one that makes up 80 % of their occurrences are left out. ``n`` is the number of words of the language. Ties in score go to
    the larger ``a``, then to the phrase in byte order. See ``frequent_phrases`` for ``docs``; an empty table gives an empty one.
    """
    frequent = kept(frequent_phrases(docs, support), "frequent-phrases")
    longer = frequent.where("size > 1").withColumnRenamed("count", "a")
    words = F.split("phrase", " ")

    cut = longer.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), words.alias("words"), "size").select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"))
    parts = frequent.where(F.col("size").between(1, MOST_WORDS - 1))
    scored = (cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
              .withColumns({"_a": _exact("a") * 2_000_000, "_parts": _exact("l") + _exact("r")}).withColumn("score", F.expr("_a div _parts")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = [(start, size) for size in range(2, MOST_WORDS) for start in range(1, MOST_WORDS - size + 2)]
    inside = longer.where("size > 2").select("lang", "a", "size", words.alias("words"), F.explode(F.array(*(
        F.struct(F.lit(start).alias("start"), F.lit(size).alias("width")) for start, size in inner))).alias("part")).where(
        "part.width < size and part.start + part.width - 1 <= size").select(
        "lang", F.expr("array_join(slice(words, part.start, part.width), ' ')").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = best.join(inside, ["lang", "phrase"], "left").where(F.col("around").isNull() | (_exact("around") * 100 < _exact("a") * 80))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    top = top_k_per_group(alone.select("lang", "phrase", "a", "best.*"), ["lang"], order, most, "phrase")
    total = frequent.where("size = 0").select("lang", F.col("count").alias("n"))
    return top.join(total, "lang").select("lang", F.col("position").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
