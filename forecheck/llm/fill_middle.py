"""Fill-in-the-middle training texts: documents cut in three and put together in another order.

A document becomes a piece table: descriptors of spans in immutable buffers, which hold the text and the
sentinels. Cutting splits a descriptor and arranging permutes them, so text is copied once, into the output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.rows import map_texts

# What stands before the prefix, the middle and the suffix, in the order of the text.
SENTINELS = (b"<P>", b"<M>", b"<S>")
# Which of prefix (0), middle (1) and suffix (2) comes first, second and third.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
_CHUNK = 1 << 20


class PieceTable:
    """A text as ``pieces`` (buffer, start, stop) over immutable ``buffers``; empty pieces count."""

    def __init__(self, *buffers: bytes):
        self.buffers = [memoryview(b) for b in buffers]
        self.pieces = [(0, 0, len(buffers[0]))]

    def cut(self, piece: int, at: int) -> None:
        """Split a piece in two, ``at`` bytes into its buffer."""
        buffer, start, stop = self.pieces[piece]
        self.pieces[piece:piece + 1] = [(buffer, start, at), (buffer, at, stop)]

    def arrange(self, order: Sequence[int]) -> None:
        """Put the pieces in another order."""
        self.pieces = [self.pieces[i] for i in order]

    def mark(self) -> None:
        """Put before each piece the whole buffer that follows the text's by as much as the piece's place."""
        self.pieces = [p for i, piece in enumerate(self.pieces)
                       for p in ((i + 1, 0, len(self.buffers[i + 1])), piece)]

    def spans(self) -> Iterator[memoryview]:
        return (self.buffers[b][start:stop] for b, start, stop in self.pieces)

    def text(self) -> str:
        return b"".join(self.spans()).decode()

    def sha256(self) -> str:
        """Digest of the text, streamed from the pieces."""
        digest = hashlib.sha256()
        for span in self.spans():
            digest.update(span)
        return digest.hexdigest()


def unit_starts(text: bytes) -> np.ndarray:
    """For each byte of UTF-8 text, whether a unit begins there: a run of A-Z and a-z, or any other character."""
    data = np.frombuffer(text, np.uint8)
    letter = ((data | 32) - np.uint8(97)) < 26
    starts = ~letter & ((data & 0xC0) != 0x80)
    starts[:1] |= letter[:1]
    starts[1:] |= letter[1:] & ~letter[:-1]
    return starts


def _offset(starts: np.ndarray, unit: int) -> int:
    """The byte at which a unit begins, counted from 0; the text's end for the one after the last."""
    for at in range(0, len(starts), _CHUNK):
        some = starts[at:at + _CHUNK]
        if unit < (n := np.count_nonzero(some)):
            return at + int(np.flatnonzero(some)[unit])
        unit -= n
    return len(starts)


def _characters(text: memoryview) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearrange(text: str, draws: Sequence[int], rate: int, spm_rate: int) -> tuple:
    """(units, form, characters of prefix and of middle, new text, its SHA-256) by four random numbers."""
    data = text.encode()
    starts = unit_starts(data)
    n = int(np.count_nonzero(starts))
    table = PieceTable(data, *SENTINELS)
    if not data or draws[2] % 100 >= rate or any(s in data for s in SENTINELS):
        return n, PLAIN, None, None, text, table.sha256()
    form = "spm" if draws[3] % 100 < spm_rate else "psm"
    first, second = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    table.cut(0, _offset(starts, first))
    table.cut(1, _offset(starts, second))
    prefix, middle, _ = map(_characters, table.spans())
    table.mark()
    table.arrange([i for part in ORDERS[form] for i in (2 * part, 2 * part + 1)])
    return n, form, prefix, middle, table.text(), table.sha256()


def restored(output: str, form: str) -> str:
    """The text that ``rearrange`` was given, from its output and form alone."""
    if form == PLAIN:
        return output
    data, order = output.encode(), ORDERS[form]
    table, at = PieceTable(data), 0
    for place, part in enumerate(order):
        # No sentinel occurs in the text, and none can arise where a piece meets the next sentinel.
        found = data.index(SENTINELS[part], at)
        at = found + len(SENTINELS[part])
        table.cut(2 * place, found)
        table.cut(2 * place + 1, at)
    table.arrange([2 * order.index(part) + 2 for part in range(len(order))])
    return table.text()


def draws(seed: int) -> Column:
    """Four 32-bit numbers that depend on ``seed`` and doc_id alone; a null id counts as empty text."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, spm_rate: int = 20) -> DataFrame:
    """Per document: doc_id, n (units), form, prefix_chars, middle_chars, output and output_sha256.

    A document is cut at two of its units' bounds. ``rate`` percent of the documents are rearranged, and of these
    ``spm_rate`` percent put the suffix first. Texts that are null, empty or hold a sentinel stay ``plain``, with
    null prefix_chars and middle_chars. Repeated rows come out alike; other columns are not read.
    """
    def start():
        def scan(texts, numbers):
            return zip(*[rearrange(t, d, rate, spm_rate) for t, d in zip(texts, numbers)])
        return scan
    return map_texts(docs, start, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, "
                                  "output_sha256 string", also=[draws(seed)])


def restore(rows: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``restored``, the original text made from output and form."""
    def start():
        return lambda outputs, forms: [list(map(restored, outputs, forms))]
    keep = [c for c in rows.columns if c != "output"]
    return map_texts(rows.withColumnRenamed("output", "text"), start, "restored string", keep, ["form"])
