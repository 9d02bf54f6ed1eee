"""Cleans and packs a folder's documents for training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame, which is stored as Parquet and read again as
the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import chunk_dedup, line_dedup, near_dedup, quality, sequence_packing
from bazaar.llm.queries import word_tokenizer
from bazaar.llm.tables import kept
from bazaar.sources.tables import read_table


class _Own:
    """The columns of ``docs``, all but doc_id and text under names that no operator uses."""

    def __init__(self, docs: DataFrame) -> None:
        self.names = {c: c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)}
        self.docs = docs.toDF(*self.names.values())

    def back(self, done: DataFrame, text: str = "text") -> DataFrame:
        """The columns as they were, with another column as the text; a null text stays null, and n_chars follows the text."""
        new = {c: F.col(own).alias(c) for c, own in self.names.items()}
        if text != "text":
            new["text"] = F.when(F.col("text").isNotNull(), F.col(text)).alias("text")
            if "n_chars" in new:
                new["n_chars"] = F.coalesce(F.length(new["text"]), F.lit(0)).cast("long").alias("n_chars")
        return done.select(*new.values())


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the classifier gives less than 0.3."""
    own = _Own(docs)
    model = quality.fit(own.docs, read_table(spark, root, "labels"), "quality", F.lit(True))
    return own.back(quality.score(own.docs, model).where("score >= 0.3"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops lines that stand in three documents or more from all but one of them."""
    own = _Own(docs)
    return own.back(line_dedup.without_repeated_lines(own.docs), "kept_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the smallest doc_id of each group of documents with 80 % of their five-word shingles in common.

    Rows that share a doc_id are one document and stay or go together.
    """
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that a document of smaller doc_id already has."""
    own = _Own(docs)
    return own.back(chunk_dedup.dedupe_passages(own.docs), "clean_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the ids of all documents into sequences of 4096 tokens; one row for each piece, with its ids."""
    return sequence_packing.pack_documents(docs.select("doc_id", "text"), word_tokenizer(), end_id=2, with_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
