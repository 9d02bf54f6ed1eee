"""Scores texts for toxicity after undoing disguised spelling.

A disguised word came through a noisy channel: letters turned into digits or signs (``1d10t``), were repeated (``stuuupid``)
or set apart (``l.o.s.e.r``). Each such word becomes a lattice of what may have been meant, and a Viterbi search finds the
likeliest path under a model of three-letter sequences, counted over all texts. The restored text is then scored
by a logistic model on the runs of five letters that it holds.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import briefly_kept

#: Letters that a digit or sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
         "*": "aeiou"}
#: Log-probabilities that the channel changes a letter to a sign, repeats one, or sets a word's letters apart.
TO_SIGN, REPEATED, APART = -2.0, -1.0, -0.5
#: Symbols of the letter model: 0 for what stands between words, 1 to 26 for a to z, then other letters, and the last for digits and signs.
SYMBOLS = 64
BUCKETS, RUN = 1 << 20, 5

_WORD = re.compile(r"[\w@$|+*](?:[\w@$|+*!]*[\w@$|+*])?")
_LETTERS_APART = re.compile(r"(?<!\S)[^\W\d_]([ .\-_*])[^\W\d_](?:\1[^\W\d_])+(?!\w)")
_SIGN, _LETTER, _THRICE = re.compile(r"[0-9@$!|+*]"), re.compile(r"[^\W\d_]"), re.compile(r"([^\W\d_])\1\1+")

_SYMBOL = np.zeros(128, np.uint8)
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOL[[ord(c) for c in "0123456789@$|+*"]] = SYMBOLS - 1


def symbols(text: str) -> np.ndarray:
    """The symbols of a text in lower case, with a single 0 between words and at both ends."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.where(codes < 128, _SYMBOL[codes & 127], 27 + codes % (SYMBOLS - 28)).astype(np.uint32)
    return out[np.append(True, (out[1:] != 0) | (out[:-1] != 0))]


def sequences(text: str) -> np.ndarray:
    """Three-symbol sequences of a text, as numbers."""
    s = symbols(text)
    return (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]


@dataclass
class LetterModel:
    """Log-probability of a symbol after two others."""

    table: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> LetterModel:
        counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
        return cls(np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32))

    @classmethod
    def of_texts(cls, texts: DataFrame) -> LetterModel:
        """Counted over all of ``texts`` (text)."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(SYMBOLS**3, np.int64)
            waiting, size = [], 0
            for text in itertools.chain((t for batch in batches for t in batch["text"].to_pylist() if t), [None]):
                if text is None or size > 1 << 20:
                    total += np.bincount(sequences("\n".join(waiting).lower()), minlength=total.size)
                    waiting, size = [], 0
                if text:
                    waiting.append(text)
                    size += len(text)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], names=["sequence", "count"])

        counts = np.zeros(SYMBOLS**3)
        found = texts.select("text").mapInArrow(run, "sequence int, count long").groupBy("sequence").agg(F.sum("count").alias("count")).toArrow()
        counts[found["sequence"].to_numpy()] = found["count"].to_numpy()  # at most SYMBOLS ** 3 rows
        return cls.of_counts(counts)

    def likeliest(self, lattice: list[list[tuple[str, float]]]) -> str:
        """The best path through a lattice: for each place, what may stand there, with its log-probability.

        The search keeps the best path for each last two symbols.
        """
        best = {(0, 0): (0.0, "")}
        for ways in [*lattice, [(" ", 0.0)]]:
            found: dict[tuple[int, int], tuple[float, str]] = {}
            for (one, two), (weight, path) in best.items():
                for letters, cost in ways:
                    a, b, total = one, two, weight + cost
                    for letter in letters:
                        c = _symbol(letter)
                        if b or c:
                            total += float(self.table[a, b, c])
                            a, b = b, c
                    here = total, path + letters
                    if (a, b) not in found or here > found[a, b]:
                        found[a, b] = here
            best = found
        return max(best.values())[1][:-1]


@functools.lru_cache(maxsize=4096)
def _symbol(letter: str) -> int:
    return int(_SYMBOL[ord(letter)] if ord(letter) < 128 else 27 + ord(letter) % (SYMBOLS - 28))


class Restorer:
    """Undoes disguised spelling; words are remembered."""

    def __init__(self, letters: LetterModel, most_words: int = 200_000) -> None:
        self.letters, self.most_words = letters, most_words
        self.known: dict[str, str] = {}

    def text(self, text: str) -> str:
        """The text in lower case, with disguised words as they were meant."""
        joined = _LETTERS_APART.sub(self._apart, text.lower())
        return _WORD.sub(lambda found: self.word(found[0]), joined)

    def word(self, word: str) -> str:
        if (found := self.known.get(word)) is None:
            if len(self.known) >= self.most_words:
                self.known.clear()
            found = self.known[word] = self._word(word)
        return found

    def _apart(self, found: re.Match[str]) -> str:
        letters, gap = found[0][::2], found[1]
        between = [("", APART / len(letters)), (" " if gap == " " else gap, 0.0)]
        lattice = [[(letters[0], 0.0)]]
        for letter in letters[1:]:
            lattice += [between, [(letter, 0.0)]]
        return self.letters.likeliest(lattice)

    def _word(self, word: str) -> str:
        if not (_THRICE.search(word) or (_SIGN.search(word) and _LETTER.search(word))):
            return word
        lattice: list[list[tuple[str, float]]] = []
        at = 0
        while at < len(word):
            if again := _THRICE.match(word, at):
                lattice.append([(again[1], REPEATED), (again[1] * 2, REPEATED)])
                at = again.end()
                continue
            meant = SIGNS.get(word[at], "")
            lattice.append([(word[at], 0.0), *((letter, TO_SIGN - math.log(len(meant))) for letter in meant)])
            at += 1
        return self.letters.likeliest(lattice)


def runs(text: str) -> np.ndarray:
    """Buckets of all runs of ``RUN`` letters, word limits among them, in a restored text."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 128) & (_SYMBOL[codes & 127] == 0), 0, codes)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    count = max(0, codes.size - RUN + 1)
    total = np.zeros(count, np.uint32)
    for i in range(RUN):
        total = (total ^ codes[i : count + i]) * np.uint32(0x01000193)
    total = (total ^ total >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return total >> np.uint32(12)


@dataclass
class Model:
    """``weights``: what a run of letters adds to the log odds of a toxic text that holds it, by bucket."""

    letters: LetterModel
    weights: np.ndarray
    bias: float

    @functools.cached_property
    def restorer(self) -> Restorer:
        return Restorer(self.letters)

    def score(self, text: str | None) -> float:
        found = runs(self.restorer.text(text or ""))
        held = np.unique(found[self.weights[found] != 0])
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + float(self.weights[held].sum())))))


def logistic(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int, steps: int = 400, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model; ``rows`` and ``columns`` are the places of the ones in a sparse table."""
    weights, bias = np.zeros(width), math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    held, seen_w, seen_b = np.bincount(columns, minlength=width), np.full(width, 1e-8), 1e-8
    for _ in range(steps):
        odds = bias + np.bincount(rows, weights[columns], minlength=labels.size)
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels
        slope = np.bincount(columns, error[rows], minlength=width) + penalty * weights / 10
        slope[held == 0] = 0
        seen_w += slope**2
        seen_b += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(seen_w)
        bias -= 0.5 * error.sum() / math.sqrt(seen_b)
    return weights, bias


def fit(docs: DataFrame, labels: DataFrame, label: str, usable: Column, sample: int = 20_000) -> Model:
    """Count the letter model over all of ``docs`` (doc_id, text) and learn from at most ``sample`` labelled texts.

    ``labels`` holds doc_id and a 0/1 column; rows for which ``usable`` doesn't hold, without a label or without a document are
    ignored. Equal texts count once, under the smallest doc_id. The texts are drawn by a hash. Runs of letters that stand in
    toxic texts clearly more often than in others become the model's columns.
    """
    letters = LetterModel.of_texts(docs)
    known = labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(known, "doc_id").groupBy("hash").agg(F.min(F.struct("doc_id", "label")).alias("first"))
    drawn = texts.orderBy("hash").limit(sample).select("first.*")
    shared = docs.sparkSession.sparkContext.broadcast(letters)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in batches:
            found = [np.unique(runs(restorer.text(text or ""))).astype("<u4").tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], names=["label", "runs"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for toxic, found in zip(batch["label"].to_pylist(), batch["runs"].to_pylist()):
                total[toxic, np.frombuffer(found, "<u4")] += 1
        some = np.flatnonzero(total.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0, some]), pa.array(total[1, some])], names=["run", "clean", "toxic"])

    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text")
    with briefly_kept(rows.mapInArrow(held, "label int, runs binary"), "labelled-runs") as table:
        sizes = dict(map(tuple, table.groupBy("label").count().collect()))
        clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
        weights = np.zeros(BUCKETS, np.float32)
        if not toxic or not clean:
            return Model(letters, weights, math.log((toxic + 0.5) / (clean + 0.5)))
        often = table.mapInArrow(counted, "run long, clean long, toxic long").groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
            (F.col("toxic") >= 3) & ((F.col("toxic") + 0.5) * clean > 4 * (F.col("clean") + 0.5) * toxic))
        chosen = np.sort(often.toArrow()["run"].to_numpy())  # at most BUCKETS numbers

        def only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [np.flatnonzero(np.isin(chosen, np.frombuffer(r, "<u4"))).astype("<u4").tobytes() for r in batch["runs"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], names=["label", "runs"])

        learned = table.mapInArrow(only, "label int, runs binary").toArrow().sort_by([("label", "ascending"), ("runs", "ascending")])
    places = [np.frombuffer(r, "<u4") for r in learned["runs"].to_pylist()]
    at = np.repeat(np.arange(len(places)), [p.size for p in places])
    weights[chosen], bias = logistic(at, np.concatenate(places).astype(np.int64), learned["label"].to_numpy().astype(float), chosen.size)
    return Model(letters, weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with score added (a column of that name is replaced): the probability that a text is toxic, 0 to 1.

    A null or empty text has the score of a text without signs of toxicity. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.udf("double", useArrow=True)
    def scored(text: str | None) -> float:
        return shared.value.score(text)

    return docs.withColumn("score", scored("text"))
