"""Fingerprints against the sets of shingles that they stand for."""

import random
import re

from pyspark.sql import functions as F

from bazaar.llm import fingerprints as P


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_estimates_follow_the_shingle_sets(spark):
    draw = random.Random(6)
    rows = [(None, ""), ("a b c d e", "A b c d e f"), ("a b c d e", "x a b c d e"), ("a b", "a b"), ("a b", "a b c d e"), (" ", "a")]
    for _ in range(60):
        words = [str(draw.randrange(400)) for _ in range(draw.randint(1, 900))]
        cut = draw.randrange(len(words))
        rows.append((" ".join(words), "\t".join(words[cut:] + words[: cut // 2])))
    df = spark.createDataFrame(rows, "one string, other string")
    sketch = lambda c: P.bottom(P.shingle_hashes(F.col(c)))
    got = df.withColumns({"a": sketch("one"), "b": sketch("other")}).select(
        "one", "other", P.resemblance(F.col("a"), F.col("b")).alias("alike"), P.containment(F.col("a"), F.col("b")).alias("inside"),
        P.distinct_shingles(F.col("a")).alias("size")).collect()
    for r in got:
        a, b = shingles(r.one), shingles(r.other)
        few = len(a | b) < P.K
        assert abs(r.alike - (len(a & b) / len(a | b) if a | b else 1)) <= (1e-9 if few else 0.2)
        assert abs(r.size - len(a)) <= (0 if len(a) < P.K else 0.4 * len(a))
        if a:
            assert abs(r.inside - len(a & b) / len(a)) <= (1e-9 if few else 0.3)
        else:
            assert r.inside is None


def test_merged_parts_equal_the_whole(spark):
    parts = spark.createDataFrame([(1, "a b c d e f"), (1, "g h i j k l m"), (1, "a b c d e f"), (2, None)], "id long, text string").withColumn(
        "sketch", P.bottom(P.shingle_hashes(F.col("text"))))
    got = P.merge_groups(parts, "id", "sketch").collect()
    assert [(r.id, len(r.sketch)) for r in got] == [(1, 5)]
    assert P.merge_groups(parts.limit(0), "id", "sketch").count() == 0


def test_neighbours_by_id(spark):
    docs = spark.createDataFrame([(7 * 10**15, "abcdefgh"), (-5, None), (3, "xyz"), (None, "left out")], "doc_id long, text string")
    got = {r.doc_id: (r.next_id, r.previous_id, r.n_chars, r.wanted) for r in P.with_next(docs).collect()}
    assert got == {-5: (3, 7 * 10**15, 0, 2), 3: (7 * 10**15, -5, 3, 0), 7 * 10**15: (-5, 3, 8, 0)}
    assert [tuple(r)[2:] for r in P.with_next(docs.where("doc_id = 3")).collect()] == [(3, 3, 0, 3)]
    assert P.with_next(docs.limit(0)).count() == 0
