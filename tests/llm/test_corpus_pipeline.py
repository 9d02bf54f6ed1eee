"""All stages of the corpus pipeline on a small table with odd rows and columns that clash with the operators' own."""

import random

import pytest

import corpus_pipeline

WORDS = "river mill grain road music weather price people home market garden stone letter winter summer bread water light paper engine".split()
LINE = "This line of twenty letters or more stands in many documents"
SCHEMA = ("doc_id long, text string, lang string, n_chars long, score string, keep string, kept_text string, n_lines string, n_dropped string, "
          "passages string, clean_text string, tokens string, digest string")


def prose(draw: random.Random, size: int) -> str:
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    texts = [prose(draw, 80) for _ in range(60)] + ["bad bad bad spam spam " * 10 + prose(draw, 3) for _ in range(20)]
    passage = prose(draw, 70)
    texts += [texts[0], texts[1] + " end", None, "", f"{prose(draw, 40)}\n{LINE}", f"{LINE}\n{prose(draw, 40)}", f"{prose(draw, 40)}\n{LINE}\nlast",
              f"{prose(draw, 60)} {passage} {prose(draw, 60)}", f"{prose(draw, 60)} {passage} {prose(draw, 60)}", "x" * 50_000, texts[2]]
    ids = [*range(len(texts) - 1), 2]  # the last row repeats a document
    extra = SCHEMA.count(",") - 3
    rows = [(i, text, None, len(text or ""), *[f"own {i}"] * extra) for i, text in zip(ids, texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_takes_effect_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.kept(stage(spark, docs, folder), "test")
        rows = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert all(r.score == r.keep == r.kept_text == r.passages == r.clean_text == r.digest == f"own {r.doc_id}" for r in rows), name
        assert all(r.n_chars == len(r.text or "") for r in rows), name
        seen[name] = {r.doc_id: r.text for r in rows}
    assert not set(range(60, 80)) & set(seen["quality"]) and set(range(60)) <= set(seen["quality"])
    assert [LINE in seen["lines"][i] for i in (84, 85, 86)] == [False, False, True]
    assert {80, 81} <= set(seen["lines"]) and not {80, 81} & set(seen["near duplicates"])
    before, after = seen["near duplicates"][88], seen["passages"][88]
    assert seen["passages"][87] == seen["near duplicates"][87] and len(before) - 700 < len(after) < len(before) - 250
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(seen["passages"])


def test_an_empty_table_goes_through(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
