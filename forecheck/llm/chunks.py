"""Token ids of whole texts, put together from those of their blank-separated chunks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of memory for chunks and their ids; beyond it only those of the last texts stay, which holds the common ones.
REMEMBERED = 200 << 20
# What a remembered chunk takes besides its own letters and ids.
_ENTRY = 200
_MARKS = string.punctuation


def without_marks(chunk: str) -> str:
    """A chunk without the marks after its last letter; the tokenizers always split a word from its marks.

    Chunks that may hold a special token stay whole, and so do those whose last letter normalising might change.
    """
    word = chunk.rstrip(_MARKS)
    cut = word != chunk and "a" <= word[-1:] <= "\u024f" and word[-1].islower() and "<|" not in chunk
    return word if cut else chunk


class ChunkEncoder:
    """Encodes texts by way of ``encode_new``, which gives the ids of chunks not seen lately.

    The word tokenizers used here drop white space and never join pieces across it, so a text's ids
    are those of its chunks in order. They also lower-case, so A-Z are lower-cased first, unless there may
    be special tokens, which their case tells from ordinary text. ``encode_new`` returns little-endian
    unsigned 32-bit integers.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[bytes]], room: int = REMEMBERED):
        self.encode_new, self.room, self.size = encode_new, room, 0
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, new: list[str]) -> None:
        known = self.known
        words = list(map(without_marks, new))
        marked = [(c, w, c[len(w):]) for c, w in zip(new, words) if c != w]
        unseen = [w for w in dict.fromkeys(words + [m for _, _, m in marked]) if w not in known]
        known.update(zip(unseen, self.encode_new(unseen)))
        known.update([(c, known[w] + known[m]) for c, w, m in marked])
        for added in (unseen, [c for c, _, _ in marked]):
            self.size += _ENTRY * len(added) + sum(map(len, added)) + sum(map(len, map(known.__getitem__, added)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin in it (and the last one's end)."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        chunks, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        found = list(map(self.known.get, chunks))
        self._learn([c for c, f in zip(chunks, found) if f is None])
        found = [self.known[c] if f is None else f for c, f in zip(chunks, found)]
        if self.size > self.room:
            last = [(c, f) for c, f in zip(chunks, found) if len(c) < _ENTRY]
            self.known, self.size = {"": b"", **dict(last)}, 2 * _ENTRY * len(last)
        pool = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first, counts = np.cumsum(sizes) - sizes, sizes[at]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = pool[np.repeat(first[at] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))]
