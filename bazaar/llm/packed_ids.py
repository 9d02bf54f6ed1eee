"""Token ids in binary files, each id in the fewest bits that the vocabulary needs.

A file holds consecutive documents::

    blocks      ids in ``bits`` bits each, most significant bit first, in blocks of BLOCK ids
    offsets     uint64 byte offset of each block
    documents   int64 doc_id and uint64 number of ids for each document
    footer      magic, bits, number of documents and of ids

As every id has the same width, any range of ids is found by arithmetic and unpacked with numpy. Files are
written by tasks under a name of their own. A manifest, which Spark commits, lists the files that count, so
a task that is lost or runs twice leaves no trace in the data.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import by_row, partitions
from bazaar.llm.word_tokens import word_tokens

BLOCK = 1 << 16
_FOOTER = struct.Struct("<8sIQQ")
_MAGIC = b"bitids01"
_NO_ID = -(1 << 63)  # stands for a null doc_id


def pack(ids: np.ndarray, bits: int) -> bytes:
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


class IdWriter:
    """Writes the ids of one document after another to a binary stream."""

    def __init__(self, stream, bits: int) -> None:
        self.stream, self.bits, self.rest, self.waiting = stream, bits, [], 0
        self.at, self.offsets, self.docs, self.sizes = 0, [], [], []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.sizes.append(ids.size)
        self.rest.append(ids)
        self.waiting += ids.size
        if self.waiting >= BLOCK:
            self._blocks(self.waiting // BLOCK * BLOCK)

    def _blocks(self, count: int) -> None:
        ids = np.concatenate(self.rest)
        for i in range(0, count, BLOCK):
            packed = pack(ids[i : min(i + BLOCK, count)], self.bits)
            self.offsets.append(self.at)
            self.stream.write(packed)
            self.at += len(packed)
        self.rest, self.waiting = [ids[count:]], ids.size - count

    def close(self) -> None:
        if self.waiting:
            self._blocks(self.waiting)
        self.stream.write(np.array(self.offsets, "<u8").tobytes() + np.array(self.docs, "<i8").tobytes() + np.array(self.sizes, "<u8").tobytes())
        self.stream.write(_FOOTER.pack(_MAGIC, self.bits, len(self.docs), int(sum(self.sizes))))
        self.stream.close()


class IdReader:
    """Random access to a file: ``docs``, ``ends`` (ids up to each document's end) and ``read``."""

    def __init__(self, stream, size: int) -> None:
        self.stream = stream
        stream.seek(size - _FOOTER.size)
        magic, self.bits, n_docs, self.n_ids = _FOOTER.unpack(stream.read(_FOOTER.size))
        if magic != _MAGIC:
            raise ValueError("not a file of packed ids")
        n_blocks = -(-self.n_ids // BLOCK)
        stream.seek(size - _FOOTER.size - 8 * (n_blocks + 2 * n_docs))
        self.offsets = np.frombuffer(stream.read(8 * n_blocks), "<u8")
        self.docs = np.frombuffer(stream.read(8 * n_docs), "<i8")
        self.ends = np.cumsum(np.frombuffer(stream.read(8 * n_docs), "<u8").astype(np.int64))

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` to before ``end``."""
        if start >= end:
            return np.empty(0, "<u4")
        first = start // 8 * 8  # eight ids always end with a whole byte, and so does each block before the last
        self.stream.seek(int(self.offsets[start // BLOCK]) + (first % BLOCK) * self.bits // 8)
        data = self.stream.read(-(-(end - first) * self.bits // 8))
        return unpack(data, self.bits, end - first)[start - first :]


def write_ids(docs: DataFrame, tokenizer: str, end: np.ndarray, folder: str) -> None:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order to ``folder``, a new path.

    ``tokenizer``: a file for ``word_tokens``. ``end``: ids to put after each document, so that a null or empty text
    has these only. Null doc_ids come first, and rows that share a doc_id in any order. The folder must be one that all executors reach.
    """
    bits = max(1, (word_tokens(tokenizer).size - 1).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        writer, name, part = None, f"{uuid.uuid4().hex}.ids", 0
        for batch in batches:
            texts = word_tokens(tokenizer).encode(batch["text"])
            for part, doc_id, ids in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), texts):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    writer = IdWriter(store.open_output_stream(f"{base}/{name}"), bits)
                writer.add(_NO_ID if doc_id is None else doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            row = [part], [name], [len(writer.docs)], [int(sum(writer.sizes))]
            yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *map(pa.array, row[1:])], names=["part", "file", "n_docs", "n_ids"])

    ranged = docs.select("doc_id", "text").repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    files = ranged.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(run, "part int, file string, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/manifest")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the files that the manifest lists."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = spark.read.parquet(f"{folder}/manifest").select("part", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def run(part: int, file: str, start: int) -> Iterator[tuple]:
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/{file}"
        with store.open_input_file(path) as stream:
            reader = IdReader(stream, store.get_file_info(path).size)
            first, n = 0, len(reader.docs)
            while first < n:  # documents of about sixteen blocks at a time
                at = int(reader.ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(reader.ends, at + 16 * BLOCK, side="right")))
                ids = reader.read(at, int(reader.ends[last - 1]))
                for i in range(first, last):
                    a, b = (int(reader.ends[i - 1]) if i else 0), int(reader.ends[i])
                    doc_id = int(reader.docs[i])
                    yield None if doc_id == _NO_ID else doc_id, start + a, b - a, zlib.crc32(ids[a - at : b - at])
                first = last

    spread = files.repartition(partitions(spark), "part")
    return by_row(spread, run, "doc_id long, start long, n_tokens long, ids_crc32 long")
