"""Disguised spelling and the toxicity model. The insults and all texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import toxicity as T

INSULTS = ["grobnak", "skeltwit", "mufferlog"]
WORDS = "the river runs past a quiet old mill where people bring their grain and talk about weather prices music and the long road home".split()


def sentence(draw: random.Random, size: int = 30) -> list[str]:
    return [draw.choice(WORDS) for _ in range(size)]


@pytest.fixture(scope="module")
def letters() -> T.LetterModel:
    draw = random.Random(1)
    text = " ".join(word for _ in range(300) for word in [*sentence(draw, 10), draw.choice(INSULTS)])
    return T.LetterModel.of_counts(np.bincount(T.sequences(text), minlength=T.SYMBOLS**3).astype(float))


@pytest.mark.parametrize("written, meant", [
    ("You gr0bn@k!", "you grobnak!"), ("a 5k3ltw1t, he is", "a skeltwit, he is"), ("muuuuffffferlog", "mufferlog"), ("g.r.o.b.n.a.k", "grobnak"),
    ("what a g r o b n a k", "what a grobnak"), ("the old mill", "the old mill"), ("call 555 1234 now", "call 555 1234 now"), ("", ""), ("über 12", "über 12")])
def test_disguised_words_are_restored(letters, written, meant):
    assert T.Restorer(letters).text(written) == meant


def disguise(draw: random.Random, word: str) -> str:
    kind = draw.randrange(4)
    if kind == 0:
        return word.replace("o", "0").replace("e", "3")
    if kind == 1:
        return word.replace(word[2], word[2] * 4, 1)
    return ".".join(word) if kind == 2 else word


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        words = sentence(draw, draw.randint(5, 200))
        if i % 6 == 0:
            words.insert(draw.randrange(len(words)), disguise(draw, draw.choice(INSULTS)))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    rows += [(1000 + i, rows[0][1], 1) for i in range(50)] + [(2000, None, 0), (2001, "", None), (2002, "\U0001f600 " * 50_000, 0), (2001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(5)
    docs = table.select("doc_id", "text", F.lit("x").alias("score"), F.lit(1).alias("label"))
    model = T.fit(docs, table.select("doc_id", "toxic"), "toxic", F.col("doc_id") % 5 != 0)
    got = T.score(docs, model).join(table.select("doc_id", "toxic").distinct(), "doc_id").collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 for r in got)
    held_out = [(r.toxic, r.score >= 0.5) for r in got if r.toxic is not None and r.doc_id % 5 == 0]
    assert sum(bool(t) == p for t, p in held_out) >= 0.98 * len(held_out)
    assert all(r.score < 0.5 for r in got if r.doc_id in (2000, 2001, 2002))


def test_without_labels_every_text_has_one_score(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in T.score(docs, T.fit(docs, none, "toxic", F.lit(True))).collect()} == {0.5}
    assert T.score(docs.limit(0), T.fit(docs.limit(0), none, "toxic", F.lit(True))).count() == 0
