"""Token ids of whole texts from the ``tokenizers`` library, which is asked once for each word.

For a tokenizer that drops white space before it forms tokens and marks the last token of a word, no
token spans two words, so the ids of a text are those of its words in turn. Texts are handled by the
column: Arrow finds the distinct words, and numpy puts their ids in place.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered in a process, the longest one, and the text taken at once, in bytes.
MOST_WORDS, LONGEST, AT_ONCE = 1_000_000, 48, 1 << 23
_MARKS = ".,;:!?"


@functools.lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, kept for the life of the process."""
    return WordTokens(path)


class WordTokens:
    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.last = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(self.size)])
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens around them; a null text has none."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + AT_ONCE, side="right")))
            yield from self._encode(texts.slice(at, to - at))
            at = to

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        # a special token is matched in the text as it is, so a text that may hold one keeps its case
        same = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(same)
        found = split.flatten().dictionary_encode()
        ids = self._of_words(found.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        word = found.indices.to_numpy()
        count = sizes[word]
        ends = np.concatenate([[0], np.cumsum(count)])
        out = pool[np.repeat(first[word] - ends[:-1], count) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return (out[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))

    def _of_words(self, words: list[str]) -> list[bytes]:
        known = self.known
        ids = [known.get(word) for word in words]
        new = [word for word, found in zip(words, ids) if found is None]
        if new:
            found = self._learn(new)
            ids = [found[word] if i is None else i for word, i in zip(words, ids)]
        return ids

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words. Marks at a word's end are tokens apart from the letters before them; where lower case adds
        a sign to a letter, the sign joins the marks, and the word is left whole."""
        parts = {word: (core, word[len(core) :]) for word in words
                 if (core := word.rstrip(_MARKS)) != word and core.isalpha() and core.lower().isalpha()}
        asked = dict.fromkeys(x for word in words for x in parts.get(word, (word,)) if x not in self.known)
        plain = [x for x in asked if x.isalpha() and x == x.lower()]  # one run of letters each
        ids = np.array(self._ask(["\n".join(plain)])[0], "<u4")
        cuts = np.flatnonzero(self.last[ids]) + 1
        found = {}
        if cuts.size == len(plain):
            raw, cuts = ids.tobytes(), (4 * cuts).tolist()
            found = {x: raw[a:b] for x, a, b in zip(plain, [0, *cuts], cuts)}
        rest = [x for x in asked if x not in found]
        found.update((x, np.array(i, "<u4").tobytes()) for x, i in zip(rest, self._ask(rest)))
        for word, pair in parts.items():
            found[word] = b"".join(found[x] if x in found else self.known[x] for x in pair)
        if len(self.known) > MOST_WORDS:
            self.known = {"": b""}
        self.known.update((x, i) for x, i in found.items() if len(x) <= LONGEST)
        return found

    def _ask(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
