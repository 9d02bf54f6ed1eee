"""Vectors, token ids, packing, shards, fingerprints and the classifier, on rows made up here."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm import curve_shards, fingerprints, packed_ids, pivot_index, quality, sequence_packing
from bazaar.llm.sentence_pieces import SentencePieces
from bazaar.llm.word_tokens import WordTokens
from bazaar.session import scratch_dir

DOCS = "doc_id long, text string"
ODD = [None, "", " ", "a", "Hello,  World!\n\tIt's 12.5 <|endoftext|> <|ENDOFTEXT|>", "İstanbul ß é é ▁x", "x" * 3000, "don't stop... now?! " * 200]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_ids_equal_the_library():
    path = folder("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for text, ids in zip(ODD, WordTokens(path).encode(pa.array(ODD))):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_word_ids_of_random_texts_equal_the_library():
    path, draw = folder("word_bpe_49k.json"), random.Random(8)
    library, words = Tokenizer.from_file(path), WordTokens(path)
    common = "aeinrstIİıŞçğé.,;:!?.,!  \n'-0127"
    letters = [common, common, "".join(map(chr, range(0x20, 0x250))), "".join(map(chr, range(0x300, 0x600))), "".join(map(chr, range(0x1E00, 0x2100)))]
    texts = ["BELEDİYESİ. İ! aİ?", *("".join(draw.choice(draw.choice(letters)) for _ in range(draw.randint(1, 60))) for _ in range(10_000))]
    wanted = library.encode_batch(texts, add_special_tokens=False)
    differ = [text for text, ids, want in zip(texts, words.encode(pa.array(texts)), wanted) if ids.tolist() != want.ids]
    assert not differ


def test_sentence_pieces_equal_the_library_and_decode():
    pieces = SentencePieces(folder("piece_bpe_32k.model"))
    for text, ids in zip(ODD, pieces.encode(pa.array(ODD))):
        assert ids.tolist() == pieces.library.encode(text or "")
        assert pieces.decode(ids) == (text or "").replace("▁", " ")


@pytest.mark.parametrize("bits", [1, 5, 16, 17])
def test_packed_ids_at_any_position(bits):
    stream = io.BytesIO()
    stream.close = lambda: None
    parts = [np.random.default_rng(n).integers(0, 1 << bits, n).astype("u4") for n in (5, 0, 70_000, 3, 140_001)]
    writer = packed_ids.IdWriter(stream, bits)
    for i, part in enumerate(parts):
        writer.add(i, part)
    writer.close()
    reader, whole = packed_ids.IdReader(stream, len(stream.getvalue())), np.concatenate(parts)
    for start, end in ((0, whole.size), (3, 4), (65_530, 65_560), (70_001, 200_000), (9, 9)):
        assert (reader.read(start, end) == whole[start:end]).all()


def test_id_files_round_trip(spark):
    path, end = folder("word_bpe_49k.json"), np.array([1], "<u4")
    out = scratch_dir(spark, "test-ids")
    packed_ids.write_ids(spark.createDataFrame([(3 * i % 8, t) for i, t in enumerate(ODD)], DOCS), path, end, out)
    library, start = Tokenizer.from_file(path), 0
    got = {r["doc_id"]: r for r in packed_ids.read_ids(spark, out).collect()}
    for doc_id, text in sorted((3 * i % 8, t) for i, t in enumerate(ODD)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(got[doc_id])[1:] == (start, ids.size, zlib.crc32(ids))
        start += ids.size


def test_packing_keeps_every_limit_and_row(spark):
    r = random.Random(4)
    rows = [(i, r.randint(1, 100) if i % 3 else 1, r.choice([0, 1]), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, tokens long, loss long, offset long").withColumns({"loss": F.col("loss") * F.col("tokens"), "one": F.lit(1)})
    got = sequence_packing.pack_examples(df, ["id"], ["tokens", "one", "loss"], [100, 8, 60 + 40]).toPandas()
    assert sorted(got.id) == list(range(4000))
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s.tokens.sum() <= 100 and len(s) <= 8 and s.loss.sum() <= 100
        assert s.offset.tolist() == [0, *s.tokens.cumsum().tolist()[:-1]]
    assert got.tokens.sum() / (100 * got.sequence_id.nunique()) > 0.9
    assert sequence_packing.pack_examples(df.limit(0), ["id"], ["tokens"], [100]).count() == 0


def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(30, 16))
    rows = []
    for i in range(600):
        v = base[i % 30 if i % 2 else 0] + r.normal(size=16) * r.choice([0, 0.03, 0.15])
        rows.append((i, [float(np.float32(x)) for x in v], i % 3 if i % 50 else None, i))
    rows += [(1000, None, 1, 0), (1001, [0.0] * 16, 1, 0), (1002, [None] * 16, 1, 0), (1003, [float("nan")] * 16, 1, 0), (1004, [], 1, 0), (1005, [1.0, 2.0], 1, 0), (1006, [2.0, 4.0], 1, 0)]
    got = {x["vec_id"]: (x["n_links"], x["component_id"]) for x in pivot_index.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links int")).collect()}
    plain = np.array([v for i, v, *_ in rows[:600]])
    unit = plain / np.linalg.norm(plain, axis=1, keepdims=True)
    label = np.array([-1 - i if k is None else k for i, _, k, _ in rows[:600]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(linked, False)
    found = np.array([got[i][0] for i in range(600)])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.99 * linked.sum()
    assert all(got[i] == (0, i) for i in range(1000, 1005)) and got[1005] == (1, 1005) and got[1006] == (1, 1005)


def test_hilbert_neighbours_and_even_shards(spark):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = cells[np.argsort(index := curve_shards.hilbert_index(cells, 3))]
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()
    df = spark.range(1003).select("id", (F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, "x").alias("shard"))
    got = curve_shards.curve_shards(df, [F.col("a"), curve_shards.text_order("shard")], ["id"]).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(got) == 1003 and len(sizes) == 16 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()


def test_fingerprints_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:1000]), None, " \n", "One two", "one  TWO"]
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).select("doc_id", fingerprints.bottom(fingerprints.shingle_hashes(F.col("text"))).alias("s"))
    a, b = df.select("doc_id", "s"), df.select(F.col("doc_id").alias("other"), F.col("s").alias("t"))
    got = {(r[0], r[1]): r[2:] for r in a.join(b).select("doc_id", "other", fingerprints.resemblance(F.col("s"), F.col("t")), fingerprints.containment(F.col("s"), F.col("t")), fingerprints.distinct_shingles(F.col("s"))).collect()}
    assert abs(got[0, 1][0] - 1 / 3) < 0.15 and abs(got[2, 0][1] - 1) < 0.2 and abs(got[0, 1][2] - 1996) < 500
    assert got[3, 4][0] == 1 and got[3, 5][0] == 0 and got[5, 6][0] == 1 and got[5, 6][2] == 1
    parts = df.where("doc_id in (0, 1)").withColumn("k", F.lit(1))
    whole = df.where("doc_id = 0").join(df.where("doc_id = 1").select(F.col("s").alias("t"))).select(fingerprints.merged(F.col("s"), F.col("t"))).first()[0]
    assert fingerprints.merge_groups(parts, "k", "s").first()["s"] == whole


def test_next_documents_of_sparse_ids(spark):
    ids = [3, 4, 9, 70, 71, 500]
    got = fingerprints.with_next(spark.createDataFrame([(i, "x" * i) for i in ids], DOCS)).collect()
    for r in got:
        at = ids.index(r["doc_id"])
        assert (r["next_id"], r["previous_id"], r["wanted"]) == (ids[(at + 1) % 6], ids[at - 1], ids[at - 1] // 4)


def test_classifier_on_held_out_texts(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice("aeionrst") for _ in range(5))
    made = [(i, " ".join(f"{word()}$$$" if i % 4 == 0 else word() for _ in range(30)), int(i % 4 > 0)) for i in range(500)]
    docs, labels = spark.createDataFrame([(i, t) for i, t, _ in made] + [(900, None)], DOCS), spark.createDataFrame([(i, q) for i, _, q in made] + [(900, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels, "quality", F.col("doc_id") < 400)
    got = {x["doc_id"]: x["score"] for x in quality.score(docs, model).collect()}
    assert len(got) == 501 and all((got[i] >= 0.5) == q for i, _, q in made[400:]) and 0 <= got[900] <= 1
    assert quality.fit(docs.limit(0), labels, "quality", F.lit(True)).score("x") == 0.5
