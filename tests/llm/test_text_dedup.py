"""Deduplication of lines, passages and whole documents against brute force, on texts made up here."""

import random
import re
from collections import defaultdict

import pytest

from bazaar.llm import chunk_dedup, line_dedup, near_dedup
from bazaar.llm.components import connected_components
from bazaar.llm.words import shingles

DOCS = "doc_id long, text string"


def made_up(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abdeilmnorst") for _ in range(r.randint(2, 9))) for _ in range(words)]


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_lines_of_three_documents_stay_in_the_largest(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    r = random.Random(1)
    common = [" ".join(made_up(i, 6)) for i in range(12)] + ["short", "", "Ä" * 19, "ä" * 20]
    texts = {i: "\n".join(r.choice([c, c.upper(), f"  {c}\t", c + " x"]) for c in r.choices(common[:1] * 9 + common, k=r.randint(1, 9))) for i in range(300)}
    texts |= {900: None, 901: "", 902: "\n\n", 903: "\n".join([common[1]] * 5000)}
    space = " \t\n\x0b\f\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(space))
    held = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    got = rows(line_dedup.without_repeated_lines(spark.createDataFrame(list(texts.items()), DOCS)))
    assert set(got) == set(texts)
    for i, t in texts.items():
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["kept_text"]) == (len(lines), len(lines) - len(stay), "\n".join(stay))


def test_lines_of_odd_rows(spark):
    line = "the same line in all of these rows"
    odd = spark.createDataFrame([(None, line, 1, 2), (1, line, 1, 2), (1, line, 1, 2), (2, line, 1, 2), (3, line, None, None)], DOCS + ", keep int, n_lines int")
    got = line_dedup.without_repeated_lines(odd).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"], r["kept_text"]) for r in got) == [(0, 0, line), (1, 1, ""), (1, 1, ""), (2, 1, ""), (3, 0, line)]
    assert line_dedup.without_repeated_lines(odd.limit(0)).count() == 0


def test_repeated_passages_are_cut_and_other_text_stays(spark):
    passage = " ".join(made_up(99, 80))
    own = {i: " ".join(made_up(i, 200)) for i in range(40)}
    texts = {i: (f"{t[:400]} {passage} {t[400:]}" if i % 4 == 0 else t) for i, t in own.items()}
    texts |= {100: own[1], 101: None, 102: "", 103: "x" * 5000, 104: "é" * 3000, 105: "é" * 3000, 106: "word " * 3000}
    df = spark.createDataFrame([(i, t, "a") for i, t in texts.items()], DOCS + ", passages string")
    got = rows(chunk_dedup.dedupe_passages(df))
    assert set(got) == set(texts)
    for i, t in texts.items():
        clean = got[i]["clean_text"]
        if i % 4 == 0 and 0 < i < 40:
            left = set(clean.split()) & set(passage.split())
            assert len(left) < 40 and len(clean.split()) >= 200 - 2
        elif i == 100:
            assert clean == ""
        elif i != 105:
            assert clean == t
    assert chunk_dedup.dedupe_passages(df.limit(0)).count() == 0


def test_an_insertion_moves_no_other_chunk():
    raw = " ".join(made_up(5, 2000)).encode()

    def cut(text):
        bounds = chunk_dedup.chunks(text)[0].tolist()
        return {text[a:b] for a, b in zip(bounds, bounds[1:])}

    before, after = cut(raw), cut(raw[:5000] + b"inserted words " + raw[5000:])
    assert len(before) > 150 and len(before - after) <= 3


def brute_components(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in texts}
    ids = sorted(texts)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    r = random.Random(size)
    texts = {}
    for group in range(12):
        base = made_up(1000 + group, 120)
        for _ in range(70 if group == 0 else r.randint(1, 6)):  # the first group also has chains of copies of copies
            words = list(base)
            for _ in range(r.randint(0, 5)):
                words[r.randrange(len(words))] = "edited"
            texts[r.randrange(10**6)] = " ".join(words).title() if r.random() < 0.3 else "\n".join(words)
            if r.random() < 0.2:
                base = words
    texts |= {1: None, 2: "", 3: " \n", 4: "one", 5: "One", 6: "one two", 7: "a b c d e f " * 4000}
    df = spark.createDataFrame([(i, t, None) for i, t in texts.items()], DOCS + ", component_id long")
    got = {i: (x["n_shingles"], x["component_id"]) for i, x in rows(near_dedup.near_duplicates(df, size, percent)).items()}
    assert got == brute_components(texts, size, percent)


def test_near_duplicates_without_ids_or_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (5, "a b"), (None, "c"), (5, "d")], DOCS)
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_dedup.near_duplicates(df).where("n_shingles > 0 and doc_id is not null").collect())
    assert got == [(5, 5), (5, 5)]
    assert near_dedup.near_duplicates(df.limit(0)).count() == 0


def test_pruning_rarely_drops_similar_pairs():
    import numpy as np

    least = near_dedup.least_matches(0.8, 1e-4)
    r = np.random.default_rng(3)
    same = r.random((20_000, 100)) < 0.8
    a = np.zeros(same.shape, np.uint32)
    assert near_dedup.promising(a, (~same).astype(np.uint32), least).size > 20_000 * 0.995
    assert near_dedup.promising(a, (r.random(same.shape) > 0.4).astype(np.uint32), least).size < 20_000 * 0.1


def test_hashed_shingles_count_like_tuples():
    for text in ("", "a", "a b c", "a b a b a b a", "x  y\tz\nx y z"):
        words = text.split()
        assert len(shingles(text.encode(), 3)) == len({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else ())


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 180)] + [(7, 7), (300, None), (250, 200), (200, 230)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 180)} | {230: 200, 250: 200}
