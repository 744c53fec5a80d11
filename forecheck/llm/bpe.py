"""Byte-pair encoding and decoding, with merges found through a segment tree.

The leaves hold the ranks of adjacent pairs, so the root is the leftmost pair of lowest rank. A merge
changes three leaves, in logarithmic time each, which keeps very long words cheap.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecheck.llm.chunks import REMEMBERED, ChunkEncoder
from forecheck.llm.rows import held_by_worker, map_texts

_NONE = 1 << 62


def merge(symbols: list[int], ranks: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost among equals, until no pair has a rank.

    ``ranks`` gives a pair's rank, ``made`` the symbol that the merge of a rank makes.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length()
    rank = ranks.get
    tree = [_NONE] * (2 * size)
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if (r := rank(pair)) is not None:
            tree[size + i] = r * n + i
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    after, before = list(range(1, n + 1)), list(range(-1, n))
    symbols = symbols + [-1]
    while (best := tree[1]) != _NONE:
        r, i = divmod(best, n)
        gone = after[i]
        symbols[i], symbols[gone] = made[r], -1
        after[i] = right = after[gone]
        before[right] = i
        left = before[i]
        for at, pair in ((gone, None), (i, (symbols[i], symbols[right])), (left, (symbols[left], symbols[i]))):
            if 0 <= at < n - 1:
                r = rank(pair) if pair else None
                at += size
                tree[at] = _NONE if r is None else r * n + at - size
                while at > 1:
                    low = min(tree[at], tree[at ^ 1])
                    at >>= 1
                    if tree[at] == low:
                        break
                    tree[at] = low
    return [s for s in symbols if s >= 0]


class Bpe:
    """A byte-level BPE model with word ends, as stated in a ``tokenizers`` JSON file.

    The file's own normaliser and splitter prepare the text; merging and decoding are done here.
    """

    def __init__(self, spec: str):
        data, self.library = json.loads(spec), Tokenizer.from_str(spec)
        model = data["model"]
        if model["type"] != "BPE" or model["continuing_subword_prefix"] or model["unk_token"] or data["decoder"]:
            raise ValueError("only BPE without unknown token, subword prefix and decoder is supported")
        suffix, vocab = model["end_of_word_suffix"] or "", model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)}
        self.made = [vocab[a + b] for a, b in pairs]
        # The vocabulary writes visible Latin-1 bytes as themselves, and the others, in order, from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.byte_of = {c: b for b, c in letters.items()}
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + suffix] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split_ascii = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.encode = ChunkEncoder(lambda chunks: [self._chunk(c) for c in chunks], REMEMBERED // 2)

    def _piece(self, piece: bytes) -> bytes:
        """Ids of one piece, given in UTF-8."""
        symbols = [self.inner[b] for b in piece]
        symbols[-1] = self.last[piece[-1]]
        return array("I", merge(symbols, self.ranks, self.made)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        # Letters alone are one piece; printable ASCII has nothing to normalise but its case.
        low = chunk.lower()
        if low.isalpha() and unicodedata.is_normalized("NFC", chunk) and "\u03a3" not in chunk:
            return self._piece(low.encode())
        if chunk.isascii() and chunk.isprintable() and "<" not in chunk:
            return b"".join([self._piece(p.encode()) for p in self.split_ascii.findall(low)])
        out = []
        for part in self.split_special.split(chunk) if self.split_special else [chunk]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                clean = self.library.normalizer.normalize_str(part)
                out += [self._piece(bytes(map(self.byte_of.__getitem__, p)))
                        for p, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]
        return b"".join(out)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts whose ids lie between the bounds: tokens with blanks between them, special ones included."""
        tokens = self.tokens.take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens), " ")


def encode_and_decode(docs: DataFrame, tokenizer_file: str, keep=("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text of each document.

    Null and empty texts have no ids and decode to "". Every row gives one row; nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def start():
        bpe = held_by_worker(Bpe, spec)  # with the chunks it has met

        def scan(texts):
            ids, bounds = bpe.encode(texts)
            offsets = pa.py_buffer((4 * bounds).astype(np.int32))
            coded = pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(ids)])
            return coded, bpe.decode(ids, bounds)
        return scan
    return map_texts(docs, start, "ids binary, decoded string", keep, arrow=True, holds=True)


def round_trip_digests(docs: DataFrame, tokenizer_file: str, also: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, n_tokens, SHA-256 of its ids and of the decoded text, and the columns ``also``."""
    return encode_and_decode(docs, tokenizer_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"), *also)
