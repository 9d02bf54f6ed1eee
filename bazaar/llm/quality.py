"""A supervised text classifier on hashed word and character n-gram vectors.

Words and the character n-grams inside them (white space marks a word's ends) are hashed into a table of
learned vectors. A text is the average of its vectors, and a softmax layer over it gives the label. A word that
repeats the one before it counts as a sign of its own, whatever the word.

The model is trained on a bounded sample of labelled texts by stochastic gradient descent in numpy. As the layer
above the average is linear, the trained vectors reduce to one number for each hash, so scoring a text is a
mean over its hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.words import SPACE, word_hashes

BUCKETS, SIZE, GRAMS = 1 << 16, 8, (1, 2, 3, 4)


def features(text: str | None) -> np.ndarray:
    """Hashes of a text in the table of vectors; none for a text without words."""
    raw = b" " + (text or "").encode("utf-8", "surrogatepass") + b" "
    words = word_hashes(raw)
    if not words.size:
        return np.empty(0, np.uint32)
    words[1:][words[1:] == words[:-1]] = 1
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    space = SPACE[data]
    data[space] = 32
    parts = [(words >> np.uint64(48)).astype(np.uint32)]
    for size in GRAMS:
        count = data.size - size + 1
        gram, whole = np.full(max(0, count), size, np.uint32), np.ones(max(0, count), bool)
        for i in range(size):
            gram = gram * np.uint32(0x01000193) ^ data[i : i + count]
            if 0 < i < size - 1 or size == 1:
                whole &= ~space[i : i + count]
        gram = (gram ^ gram >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        parts.append((gram >> np.uint32(16))[whole])
    return np.concatenate(parts)


@dataclass
class Model:
    """``weights``: what each hash adds to the log odds of label 1 in a text's mean. ``share``: of label 1 among the
    texts learned from, the score of a text without words."""

    weights: np.ndarray
    bias: float
    share: float

    def score(self, text: str | None) -> float:
        if not (hashes := features(text)).size:
            return self.share
        return float(1 / (1 + np.exp(-np.clip(self.weights[hashes].mean() + self.bias, -30, 30))))


def train(texts: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 5, rate: float = 0.5) -> Model:
    """Fit to texts as (distinct hashes, share of each) and their labels 0 or 1."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(texts)
    for step in range(steps):
        if step % len(texts) == 0:
            order = random.permutation(len(texts))
        i = order[step % len(texts)]
        hashes, share = texts[i]
        mean = share @ vectors[hashes]
        odds = np.exp((z := mean @ layer + bias) - z.max())
        error = (odds / odds.sum() - np.eye(2, dtype=np.float32)[labels[i]]) * np.float32(rate * (1 - step / steps))
        change = layer @ error
        layer -= np.outer(mean, error)
        bias -= error
        vectors[hashes] -= np.outer(share * np.float32(SIZE), change)
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]), float(np.mean(labels)))


def fit(docs: DataFrame, labels: DataFrame, label: str, usable: Column, sample: int = 6000) -> Model:
    """Train on at most ``sample`` rows of ``labels`` (doc_id and a 0/1 column) for which ``usable`` holds.

    The rows are drawn by a hash of doc_id. Rows without a label or without a document or words are ignored; of repeated doc_ids
    the smallest label counts. Whole texts become hashes and shares in tasks, and only these reach the driver.
    """
    drawn = (labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                count = np.bincount(features(text), minlength=BUCKETS)
                if (hashes := np.flatnonzero(count)).size:
                    rows.append((label, hashes.astype("<u2").tobytes(), (count[hashes] / count.sum()).astype("<f4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=["label", "hashes", "share"])

    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", "text").mapInArrow(
        run, "label int, hashes binary, share binary").toArrow()
    if not len(rows):
        return Model(np.zeros(BUCKETS), 0.0, 0.5)
    return train(_Sample(rows), rows["label"].to_numpy()[_order(rows)])


def _order(rows: pa.Table) -> np.ndarray:
    return pc.sort_indices(rows["hashes"]).to_numpy()


class _Sample(Sequence):
    """Hashes and shares of each text, in an order that doesn't depend on tasks, read where Arrow has them."""

    def __init__(self, rows: pa.Table) -> None:
        self.order = _order(rows)
        self.hashes, self.share = rows["hashes"], rows["share"]

    def __len__(self) -> int:
        return len(self.order)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        at = int(self.order[i])
        return np.frombuffer(self.hashes[at].as_buffer(), "<u2"), np.frombuffer(self.share[at].as_buffer(), "<f4")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with score added, the probability of label 1 (0 to 1) for each text, null and empty ones too."""
    table = docs.sparkSession.sparkContext.broadcast(model)

    @F.udf("double", useArrow=True)
    def scored(text: str | None) -> float:
        return table.value.score(text)

    return docs.withColumn("score", scored("text"))
