"""Phrase mining against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

from bazaar.llm import phrases as P

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_counting(rows: list[tuple], support: int, most: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= support and len(p) > 1}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * frequent[p[i : i + k]]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, at, p.decode(), -a, l, r, words[lang], -s) for at, (s, a, p, l, r) in enumerate(sorted(best)[:most], 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    draw = random.Random(5)
    words = ["New", "york", "of", "the", "é", "\U0001f600", "a-b", "İ", "c'd"]
    rows = [(draw.choice(["en", None, "a very long name 1", "a very long name 2"]),
             "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", "!"]) for _ in range(draw.randint(1, 60)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("en", " \t. "), ("en", "san francisco bay " * 2000)] + [("de", "guten Tag")] * 40


def test_collocations_equal_counts_of_all_phrases(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as count", "'x' as phrase").repartition(7)
    for support, most in ((30, 2000), (7, 12)):
        assert sorted(map(tuple, P.collocations(docs, support, most).collect())) == by_counting(rows, support, most)


def test_a_full_bitmap_changes_nothing(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(P, "_bitmap", lambda hashes: P.np.full(1 << P.BITMAP - 3, 255, P.np.uint8))
    found = P.collocations(spark.createDataFrame(rows, "lang string, text string"), 30)
    assert sorted(map(tuple, found.collect())) == by_counting(rows, 30, 2000)


def test_no_texts_have_no_phrases(spark):
    assert P.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
