"""Bottom-k fingerprints of texts, as column expressions only.

A fingerprint holds the ``k`` smallest distinct hashes of a text's word shingles, in ascending order. The
fingerprint of several parts together is the bottom-k of their union, so parts can be sketched apart and
merged. Two fingerprints estimate the resemblance and containment of the shingle sets they stand for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import positions

K = 128
SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter, none without words.

    Words are split at ASCII white space, with A to Z in lower case; a null text has none.
    """
    trimmed = F.btrim(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(SPACE))

    def runs(words: Column) -> Column:
        return F.when(F.size(words) < size, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(size)))))

    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<bigint>")).otherwise(
        let(F.split(t, "[ \\t-\\r]+"), runs)))


def bottom(hashes: Column, k: int = K) -> Column:
    """The fingerprint of an array of shingle hashes."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(one: Column, other: Column, k: int = K) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, k)


def resemblance(one: Column, other: Column, k: int = K) -> Column:
    """Estimated share of the union of both shingle sets that they have in common; 1 for two empty sets."""
    return let(merged(one, other, k), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(
        F.size(F.array_intersect(u, F.array_intersect(one, other))) / F.size(u)))


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact while the fingerprint isn't full."""
    reach = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / reach)


def containment(one: Column, other: Column, k: int = K) -> Column:
    """Estimated share of the first shingle set that also lies in the second; null when the first is empty."""
    common = resemblance(one, other, k) * distinct_shingles(merged(one, other, k), k)
    return F.when(F.size(one) > 0, F.least(F.lit(1.0), common / distinct_shingles(one, k)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as a string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def merge_groups(parts: DataFrame, key: str, sketch: str, k: int = K) -> DataFrame:
    """One fingerprint (key, sketch) for each key from those of its parts; a key without hashes goes.

    The hashes of a key are cut to the ``k`` smallest in each task before they meet.
    """
    hashes = parts.select(key, F.explode(sketch).alias("_h")).distinct()
    ranked = hashes.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy("_h"))).where(F.col("_r") <= k)
    return ranked.groupBy(key).agg(F.sort_array(F.collect_list("_h")).alias(sketch))


def with_next(docs: DataFrame, share: int = 4) -> DataFrame:
    """(doc_id, text, n_chars, next_id, previous_id, wanted) of ``docs`` (doc_id, text).

    doc_id must be unique; rows without one are left out. The next document is that of the next larger doc_id, and the first after the last. ``wanted`` is the
    number of code points that the previous document takes from this one, its own length over ``share``.
    Only ids and lengths are put in order, over as many tasks as they need.
    """
    own = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    length = F.length("text").cast("long").alias("n_chars")
    placed = positions(own.select("doc_id", length), ["doc_id"], "at")
    count = placed.agg(F.count("*").alias("n")).scalar()
    beside = lambda step, name: placed.select(F.pmod(F.col("at") + step, count).alias("at"), F.struct("doc_id", "n_chars").alias(name))
    links = placed.join(beside(-1, "after"), "at").join(beside(1, "before"), "at").select(
        "doc_id", F.col("after.doc_id").alias("next_id"), F.col("before.doc_id").alias("previous_id"), F.floor(F.col("before.n_chars") / share).alias("wanted"))
    return own.join(links, "doc_id").withColumn("n_chars", length)  # the texts are shuffled once, whatever is used
