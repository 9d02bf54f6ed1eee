"""Encoding with a SentencePiece vocabulary over a trie of distinct words, and decoding.

Spaces become the mark U+2581 and start a word. The distinct words of a column of texts are sorted, which is the
depth-first order of their trie, and each prefix is segmented once: the forward state of a prefix is the
last piece of its best segmentation, and words that share a prefix share its states.

The vocabulary is one of merges, not of piece probabilities, so the best segmentation is the one that merging
by rank gives. A segmentation is that one exactly if every two neighbouring pieces stay apart when they are merged
alone, which makes the forward step a test of the last piece against each piece that can follow.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

MARK, CUT = "▁", "\x1e"
#: Words and pairs of pieces remembered in a process, and the text taken at once, in characters.
MOST_WORDS, MOST_PAIRS, AT_ONCE = 600_000, 2_000_000, 1 << 22


@functools.lru_cache(maxsize=2)
def sentence_pieces(path: str) -> SentencePieces:
    """The vocabulary of a file, kept for the life of the process."""
    return SentencePieces(path)


class SentencePieces:
    def __init__(self, path: str) -> None:
        self.library = p = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(p)) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))]
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.scores = {p.id_to_piece(i): p.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b""] * len(p)
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        self.encoded = {piece: np.array([i], "<i4").tobytes() for piece, i in self.ids.items()}
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {"": b""}

    def merge(self, text: str) -> list[str]:
        """Segmentation of a short text: the best neighbours merge, the leftmost of equals first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _id(self, piece: str) -> bytes:
        """A piece as ids; a character outside the vocabulary as those of its bytes."""
        return self.encoded.get(piece) or np.array([self.bytes[b] for b in piece.encode("utf-8")], "<i4").tobytes()

    def segment(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each distinct word, which may have the mark as its first character only."""
        ids, apart, longest = self.ids, self.apart, self.longest
        found, before = {}, ""
        pieces, codes, encoded = [""], [0], [b""]  # the last piece of each prefix, its number, all ids so far
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del pieces[shared + 1 :], codes[shared + 1 :], encoded[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # exactly one last piece stays apart from what stands before it; it's mostly a short one
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    piece = word[start:end]
                    code = ids.get(piece)
                    if code is None:
                        if end - start > 1:
                            continue
                        code = len(self.texts) + ord(piece)
                    pair = codes[start] << 21 | code
                    stays = apart.get(pair)
                    if stays is None:
                        last = pieces[start]
                        stays = apart[pair] = self.merge(last + piece) == ([last, piece] if last else [piece])
                    if stays:
                        pieces.append(piece)
                        codes.append(code)
                        encoded.append(encoded[start] + self._id(piece))
                        break
            found[word] = encoded[-1]
            before = word
        if len(apart) > MOST_PAIRS:
            apart.clear()
        return found

    def _of_words(self, words: list[str]) -> list[bytes]:
        ids = [self.known.get(word) for word in words]
        new = [word for word, i in zip(words, ids) if i is None]
        found = self.segment([w for w in new if MARK * 2 not in w])
        for word in new:
            if word not in found:  # runs of spaces have pieces of their own; the library adds the first mark
                found[word] = np.array(self.library.encode(word[1:]), "<i4").tobytes()
        if len(self.known) > MOST_WORDS:
            self.known = {"": b""}
        self.known.update((w, i) for w, i in found.items() if len(w) <= 32)
        return [found[w] if i is None else i for w, i in zip(words, ids)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null or empty text has none."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + AT_ONCE, side="right")))
            yield from self._encode(texts.slice(at, to - at))
            at = to

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        marked = pc.replace_substring(pc.binary_join_element_wise(MARK, texts, ""), " ", MARK)
        # words end before a mark; no piece holds a line feed or the cut itself, so these stand alone
        for pattern, by in ((f"([^{MARK}]){MARK}", rf"\1{CUT}{MARK}"), ("\n", f"{CUT}\n{CUT}")):
            marked = pc.replace_substring_regex(marked, pattern, by)
        split = pc.split_pattern(marked, CUT)
        words = split.flatten().dictionary_encode()
        ids = self._of_words(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, first = np.frombuffer(b"".join(ids), "<i4"), np.cumsum(sizes) - sizes
        word = words.indices.to_numpy()
        count = sizes[word]
        ends = np.concatenate([[0], np.cumsum(count)])
        out = pool[np.repeat(first[word] - ends[:-1], count) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        empty, odd = pc.equal(texts, "").to_pylist(), pc.match_substring(texts, CUT).to_pylist()
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if odd[i]:
                yield np.array(self.library.encode(texts[i].as_py()), "<i4")
            else:
                yield out[a:a] if empty[i] else out[a:b]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded) of ``docs`` (doc_id, text): the ids of each whole text and the text they decode to.

    A null or empty text has no ids and decodes to an empty text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                pieces = sentence_pieces(model)
                ids = list(pieces.encode(part["text"]))
                ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(map(pieces.decode, ids), pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
