"""The operators applied to the tables ``documents``, ``labels`` and ``embeddings`` of a folder.

Each function takes (spark, root), reads whole tables and returns a row for each document, vector or
piece, with digests in place of long results.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (chunk_dedup, curve_shards, fingerprints, line_dedup, near_dedup, packed_ids, phrases, pivot_index,
                        quality, sentence_pieces, sequence_packing, toxicity)
from bazaar.session import scratch_dir
from bazaar.sources.tables import read_table


def word_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that a document of smaller doc_id already has."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    done = chunk_dedup.dedupe_passages(docs)
    return done.select("doc_id", F.coalesce(F.size("passages"), F.lit(0)).alias("n_passages"),
                       (F.coalesce(F.length("text"), F.lit(0)) - F.coalesce(F.length("clean_text"), F.lit(0))).alias("n_chars_cut"),
                       F.col("clean_text").alias("text"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each text, and of the text with its last quarter replaced by the next one's start."""
    docs = fingerprints.with_next(read_table(spark, root, "documents"))
    sketch = lambda text: fingerprints.bottom(fingerprints.shingle_hashes(F.col(text)))
    own = docs.withColumn("own", sketch("text"))
    heads = own.select(F.col("previous_id").alias("doc_id"), F.left("text", F.col("wanted").cast("int")).alias("head"), F.col("own").alias("next"))
    stays = (F.col("n_chars") - F.floor(F.col("n_chars") / 4)).cast("int")
    both = own.join(heads, "doc_id").withColumn("edited_text", F.concat(F.left("text", stays), "head")).withColumn("edited", sketch("edited_text"))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.resemblance(F.col("own"), F.col("next")).alias("near_next"),
        fingerprints.distinct_shingles(F.col("own")).alias("n_shingles"))


def repeated_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before, lines dropped as repeated, and a digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or through others."""
    groups = near_dedup.near_duplicates(read_table(spark, root, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of equally many documents, close in source, language and length."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        curve_shards.text_order("source").alias("_source"), curve_shards.text_order("lang").alias("_lang"))
    placed = curve_shards.curve_shards(rows, [F.col("_source"), F.col("_lang"), F.col("size")], ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to packed files in doc_id order, and report each document as read back."""
    tokenizer, end = word_tokenizer(), np.array([1], "<u4")
    folder = scratch_dir(spark, "packed-ids")
    packed_ids.write_ids(read_table(spark, root, "documents"), tokenizer, end, folder)
    return packed_ids.read_ids(spark, folder)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces packed into sequences of 4096 tokens."""
    return sequence_packing.pack_documents(read_table(spark, root, "documents"), word_tokenizer(), end_id=2)


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label at a cosine of 0.98 or more: links of each, and the group it belongs to."""
    groups = pivot_index.near_vectors(read_table(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _held_out() -> Column:
    """Whether a document is held out from learning: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a classifier that learned on the other four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, root, "labels"), "quality", ~_held_out())
    return quality.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def sentence_piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every whole text, with a digest of the text that they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_documents(docs, model)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of two to four words in each language, with the counts behind their scores."""
    return phrases.collocations(read_table(spark, root, "documents").select("lang", "text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from a model that learned on the other four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, root, "labels"), "toxic", ~_held_out())
    return toxicity.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
