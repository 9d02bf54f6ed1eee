"""Packing of training examples into sequences under several limits at once.

An example uses tokens, segments and loss-bearing tokens. A sequence is filled by the dot-product
heuristic of vector bin packing: of the examples that still fit, it takes the one whose use, weighed by
the room that is left, is largest. So a sequence short of segments draws long examples, and one short of
loss-bearing tokens draws prompts.

Examples are dealt to tasks by a hash of their key, and each task packs them in windows, carrying what its
last sequences hold over to the next window. A task leaves one poorly filled sequence, however many
examples there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import partitions
from bazaar.llm.word_tokens import word_tokens

WINDOW = 8192


def fill(uses: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Sequences as lists of row numbers of ``uses`` (rows of amounts, none above ``limits``)."""
    kinds, kind = np.unique(uses, axis=0, return_inverse=True)
    waiting = [[] for _ in kinds]
    for i in range(len(uses) - 1, -1, -1):
        waiting[kind.reshape(-1)[i]].append(i)
    left = np.array([len(w) for w in waiting])
    share = kinds / limits
    out = []
    while left.any():
        room, sequence = limits.copy(), []
        while True:
            fits = np.flatnonzero((kinds <= room).all(axis=1) & (left > 0))
            if not fits.size:
                break
            best = fits[np.argmax(share[fits] @ (room / limits))]
            sequence.append(waiting[best].pop())
            left[best] -= 1
            room = room - kinds[best]
        out.append(sequence)
    return out


def pack_examples(examples: DataFrame, key: list[str], uses: list[str], limits: list[int]) -> DataFrame:
    """``examples`` with sequence_id and offset added; columns of these names are replaced.

    ``key``: columns that together name an example. ``uses``: columns with what it needs of each of ``limits``, not null;
    an example that needs more than a limit is an error. ``offset`` is the sum of the first of ``uses`` over the
    examples before it in its sequence. Sequence ids are unique, with gaps.
    """
    top = np.array(limits, np.int64)
    rows = examples.drop("sequence_id", "offset")
    dealt = rows.repartition(partitions(rows.sparkSession), *key).sortWithinPartitions(*key)
    part = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    schema = dealt.withColumns({"sequence_id": part, "offset": part}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, next_id = None, None

        def packed(table: pa.Table, last: bool) -> tuple[pa.Table, pa.Table]:
            """Rows in finished sequences, and the rest: the emptier half unless this is the last window."""
            nonlocal next_id
            amounts = np.stack([table[u].to_numpy().astype(np.int64) for u in uses], axis=1)
            if (amounts > top).any():
                raise ValueError(f"an example exceeds the limits {limits} of {uses}")
            next_id = table["sequence_id"][0].as_py() if next_id is None else next_id
            sequences = fill(amounts, top)
            sequences.sort(key=lambda s: -amounts[s, 0].sum())
            done = sequences if last else sequences[: max(1, len(sequences) * 3 // 4)]
            order = np.concatenate([np.array(s) for s in done])
            sizes = np.array([len(s) for s in done])
            used = amounts[order, 0]
            before = np.cumsum(used) - used
            starts = np.repeat(before[np.cumsum(sizes) - sizes], sizes)
            ids = np.repeat(np.arange(next_id, next_id + len(done)), sizes)
            next_id += len(done)
            full = table.take(pa.array(order)).drop_columns(["sequence_id", "offset"])
            rest = np.setdiff1d(np.arange(len(table)), order)
            return full.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(before - starts)), table.take(pa.array(rest))

        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW):
                new = pa.Table.from_batches([batch.slice(at, WINDOW)])
                pool = new if pool is None else pa.concat_tables([pool, new])
                if len(pool) >= WINDOW:
                    full, pool = packed(pool, False)
                    yield from full.combine_chunks().to_batches()
        if pool is not None and len(pool):
            yield from packed(pool, True)[0].combine_chunks().to_batches()

    return dealt.withColumns({"sequence_id": part, "offset": part}).mapInArrow(run, schema)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids, with ``end_id`` after them, in pieces of at most ``length``.

    ``docs``: doc_id and text (null: empty). Result: doc_id, start, length, ids_crc32, doc_tokens and, if asked for, ids.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows, pieces = [], []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), word_tokens(tokenizer).encode(batch["text"])):
                ids = np.concatenate([ids, end])
                for at in range(0, ids.size, length):
                    piece = ids[at : at + length]
                    rows.append((doc_id, at, piece.size, zlib.crc32(piece), ids.size))
                    if with_ids:
                        pieces.append(piece.astype(np.int32))
            if rows:
                arrays = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if with_ids:
                    ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces))))
                yield pa.RecordBatch.from_arrays(arrays, names=columns + ["ids"] * with_ids)

    schema = ", ".join(f"{c} long" for c in columns) + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, segments: int = 512, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents (``token_pieces``) with the sequence and offset that each is packed at.

    In plain text every token bears loss, so the third limit equals the first. Each row of ``docs`` is
    packed, the empty ones as their end id.
    """
    pieces = token_pieces(docs, tokenizer, end_id, length, with_ids).withColumns({"_segments": F.lit(1), "_loss": F.col("length")})
    return pack_examples(pieces, ["doc_id", "start"], ["length", "_segments", "_loss"], [length, segments, length]).drop("_segments", "_loss")
