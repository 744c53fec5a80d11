"""Benchmark passages in documents, found even where numbers, names or units have been exchanged.

Numbers, names and units become typed placeholders, windows of the resulting templates are joined by
hash, and windows whose fillings are exchanged otherwise than in the rest of the passage don't count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from forecheck.llm.rows import KEY, document_key, map_batches, map_texts
from forecheck.session import checkpoint_root

WINDOW = 8
MIN_SHARE = 0.5
REMEMBERED = 400_000
# Bits of the map of benchmark windows that goes to every task: its size doesn't depend on the benchmark.
MAP_BITS = 1 << 24
UNITS = frozenset("""mm cm m km in ft mi mg g kg lb oz t ml l s sec min h hr hours minutes seconds days weeks
    months years km/h mph m/s % $ € £ usd eur dollars euros cents degrees °c °f kelvin w kw v a hz j cal
    meters metres miles feet inches pounds grams litres liters""".split())
_CORE = regex.compile(r"[\p{L}\p{N}%$€£°](?:.*[\p{L}\p{N}%$€£°])?")
_NUMBER = regex.compile(r"[-+]?[$€£]?\p{N}+(?:[.,:/]\p{N}+)*%?")
_SIGN = regex.compile(r"[-*/^\p{Sm}]")
_WORD, _NUM, _UNIT, _CAPITAL, _OPERATOR = range(5)
# What stands for a word of each kind in a template.
_HOLES = np.array([xxhash.xxh64_intdigest(f"<{n}>") for n in ("word", "number", "unit", "name", "sign")], np.uint64)
_BASE = 0x9E3779B97F4A7C15


class Templates:
    """Turns texts into windows of canonical words; remembers words between texts."""

    def __init__(self) -> None:
        self._forget()
        self.powers = np.ones((2, 1), np.uint64)  # of the base, and of its inverse

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.table = np.zeros(1024, [("word", np.uint64), ("kind", np.int8), ("ends", bool)])

    @staticmethod
    def _token(chunk: str) -> tuple[int, int, bool]:
        """Hash of the lower-case word or sign (0: nothing to compare), its kind, and whether it ends a sentence."""
        ends = chunk[-1] in ".!?:"
        word = chunk if chunk.isalpha() else chunk[:-1]
        if not word.isalpha() or not (ends or word is chunk):
            core = _CORE.search(chunk)
            if not core:
                return (xxhash.xxh64_intdigest(chunk) | 1, _OPERATOR, False) if _SIGN.fullmatch(chunk) else (0, _WORD, False)
            word = core[0]
        low = word.lower()
        # Words in capitals throughout are words: texts written that way would be all names.
        name = word[0].isupper() and (len(word) == 1 or not word.isupper())
        kind = _UNIT if low in UNITS else _CAPITAL if name else _WORD
        if not word.isalpha() and _NUMBER.fullmatch(word):
            kind = _NUM
        return xxhash.xxh64_intdigest(low) | 1, kind, ends

    def rolled(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """A hash of each ``size`` successive tokens."""
        while self.powers.shape[1] < len(tokens):
            n = 2 * self.powers.shape[1]
            steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64).repeat(n, 1)
            steps[:, 0] = 1
            self.powers = np.cumprod(steps, axis=1, dtype=np.uint64)
        n = len(tokens) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens * self.powers[0, :len(tokens)])))
        hashes = (sums[size:] - sums[:-size]) * self.powers[1, :n]
        return hashes ^ hashes >> np.uint64(29)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' hashes and kinds, and their hashes with those of the signs of arithmetic between them.

        A capital makes a name only inside a sentence.
        """
        if len(self.known) > REMEMBERED:
            self._forget()
        chunks, known = text.split(), self.known
        new = [c for c in set(chunks) if c not in known]
        while len(known) + len(new) > len(self.table):
            self.table = np.concatenate((self.table, np.zeros_like(self.table)))
        if new:
            self.table[len(known):len(known) + len(new)] = list(map(self._token, new))
            known.update(zip(new, range(len(known), len(known) + len(new))))
        found = self.table[np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))]
        found = found[found["word"] != 0]
        whole = found["word"]
        found = found[found["kind"] != _OPERATOR]
        words, kinds = found["word"], found["kind"].copy()
        kinds[np.flatnonzero(kinds == _CAPITAL)[np.concatenate(([True], found["ends"][:-1]))[kinds == _CAPITAL]]] = _WORD
        return words, kinds, whole

    def templates(self, words: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """A hash of each window with placeholders for numbers, units and names; 0 if they outnumber its words."""
        hashes = self.rolled(np.where(kinds == _WORD, words, _HOLES[kinds]), WINDOW)
        if len(hashes):
            holes = np.concatenate(([0], np.cumsum(kinds != _WORD)))
            hashes[(holes[WINDOW:] - holes[:-WINDOW]) * 2 > WINDOW] = 0
        return hashes


_FOUND = "found array<struct<window bigint, at int, slots array<bigint>, size int>>"


def _found(hashes: np.ndarray, at: np.ndarray, words: np.ndarray, kinds: np.ndarray) -> list[tuple]:
    """The windows at some places: hash, place and what fills the placeholders."""
    signed, holes = words.view(np.int64), kinds != _WORD
    return [(int(h), i, signed[i:i + WINDOW][holes[i:i + WINDOW]].tolist(), 0)
            for h, i in zip(hashes[at].view(np.int64).tolist(), at.tolist())]


def _whole(hashes: np.ndarray, at: np.ndarray, size: int) -> list[tuple]:
    return [(h, i, [], size) for h, i in zip(hashes[at].view(np.int64).tolist(), at.tolist())]


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window, at, slots, size): each window's hash, place and fillings.

    Windows with names have them once as placeholders and once as words, as a text in capitals has them. Items
    without a usable template, short ones among them, have windows of ``size`` words and signs as they stand, eight
    at most; ``size`` is 0 for all others.
    """
    def start():
        scan = Templates()

        def one(text: str) -> list[tuple]:
            words, kinds, whole = scan(text)
            plain = np.where(kinds == _CAPITAL, _WORD, kinds)
            rows = []
            for k in (kinds, plain):
                hashes = scan.templates(words, k)
                rows += [r for r in _found(hashes, np.flatnonzero(hashes), words, k) if r not in rows]
            if not rows and len(whole):
                hashes = scan.rolled(whole, size := min(WINDOW, len(whole)))
                rows = _whole(hashes, np.arange(len(hashes)), size)
            return rows
        return lambda texts: [list(map(one, texts))]
    return map_texts(benchmark, start, _FOUND, ["item_id"]).select("item_id", F.inline("found"))


def _document_windows(docs: DataFrame, bits: bytes, sizes: list[int]) -> DataFrame:
    """The document's key and id with its windows that are in the map ``bits``, those of ``sizes`` words included."""
    def start():
        scan, held = Templates(), np.frombuffer(bits, np.uint8)

        def known(hashes: np.ndarray) -> np.ndarray:
            at = hashes % np.uint64(MAP_BITS)
            return np.flatnonzero(held[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)

        def one(text: str) -> list[tuple]:
            words, kinds, whole = scan(text)
            hashes = scan.templates(words, kinds)
            at = known(hashes)
            found = _found(hashes, at[hashes[at] != 0], words, kinds) if len(at) else []
            for size in sizes:
                hashes = scan.rolled(whole, size)
                found += _whole(hashes, known(hashes), size)
            return found
        return lambda texts: [list(map(one, texts))]
    return map_texts(docs, start, _FOUND, [*KEY, "doc_id"]).select(*KEY, "doc_id", F.inline("found"))


def _window_map(windows: DataFrame) -> bytes:
    """A bit for each benchmark window, gathered by 8-byte words of the map."""
    words = windows.selectExpr(f"window & {MAP_BITS - 1} AS bit").selectExpr(
        "bit div 64 AS w", "shiftleft(1L, CAST(bit % 64 AS INT)) AS b")
    held = np.zeros(MAP_BITS // 64, np.int64)
    for w, b in words.groupBy("w").agg(F.bit_or("b").alias("b")).collect():  # at most one row per word of the map
        held[w] = b
    return held.tobytes()


def held(matches: list[dict]) -> tuple[int, int]:
    """How many windows and how many words of an item one copy holds, from its windows with equal templates.

    A match has the window's place in the item, its ``size`` in words and both fillings. Windows with the item's own
    fillings always count. Others count if they exchange each filling for what most matches have in its place.
    """
    votes = Counter(pair for m in matches for pair in set(zip(m["item_slots"], m["slots"])))
    usual: dict[int, int] = {}
    for (old, new), _ in sorted(votes.items(), key=lambda x: (-x[1], x[0])):
        usual.setdefault(old, new)
    windows = {(m["item_at"], m["size"] or WINDOW) for m in matches if m["item_slots"] == m["slots"]
               or all(usual[old] == new for old, new in zip(m["item_slots"], m["slots"]))}
    return len(windows), len({at + k for at, size in windows for k in range(size)})


def _with_held(copies: DataFrame) -> DataFrame:
    """``copies`` with ``n_windows`` and ``n_words`` in place of their ``matches``."""
    kept = [f for f in copies.schema if f.name != "matches"]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [held(batch.column("matches")[i].as_py()) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), *[pa.array([c[i] for c in counts], pa.int32()) for i in (0, 1)]],
                names=[*names, "n_windows", "n_words"])
    return map_batches(copies, run, StructType([*kept, StructField("n_windows", IntegerType()),
                                                StructField("n_words", IntegerType())]))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(document key, doc_id, item_id, n_windows, share): documents holding ``min_share`` of a benchmark item.

    ``share`` is the part of the item's words that lie in windows found in one copy. Between windows, words may be
    added, left out or exchanged, and within them fillings may be exchanged as ``held`` says. Items under eight words have to occur as a whole, word
    for word and with their signs of arithmetic, so an item of one word marks every document with that word. A copy
    may be in capitals throughout. Null texts are empty, and items without words are never reported. Repeated items
    count once.
    """
    checkpoint_root(docs.sparkSession)
    items = _item_windows(benchmark.select("item_id", "text")).distinct().checkpoint()
    width = F.when(F.col("size") == 0, WINDOW).otherwise(F.col("size"))
    totals = items.select("item_id", F.explode(F.sequence("at", F.col("at") + width - 1)).alias("word")).groupBy(
        "item_id").agg(F.count_distinct("word").alias("n_item"))
    sizes = sorted(r["size"] for r in items.where("size > 0").select("size").distinct().collect())
    found = _document_windows(docs.select("doc_id", "text", *document_key()), _window_map(items), sizes)
    pairs = found.join(items.select("item_id", "window", "size", F.col("at").alias("item_at"), F.col("slots").alias("item_slots")),
                       ["window", "size"]).withColumn("shift", F.col("at") - F.col("item_at"))
    own = [*KEY, "doc_id", "item_id"]
    # Added and missing words move the rest of a copy a little; the next copy lies a window or more away.
    along = Window.partitionBy(*own).orderBy("shift")
    pairs = pairs.withColumn("new", F.coalesce((F.col("shift") - F.lag("shift").over(along) >= WINDOW).cast("int"), F.lit(0)))
    copies = (pairs.withColumn("copy", F.sum("new").over(along)).groupBy(*own, "copy")
              .agg(F.collect_set(F.struct("item_at", "size", "item_slots", "slots")).alias("matches")).join(totals, "item_id")
              .where(WINDOW * F.size(F.array_distinct("matches.item_at")) >= min_share * F.col("n_item")))
    return (_with_held(copies).groupBy(*own)
            .agg(F.max("n_windows").alias("n_windows"), F.max(F.col("n_words") / F.col("n_item")).alias("share"))
            .where(F.col("share") >= min_share))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The documents that hold no benchmark item; their columns are unchanged."""
    rows = docs.select(F.struct("*").alias("doc"), *document_key())
    return rows.join(contaminated(docs, benchmark, min_share).select(*KEY).distinct(), KEY, "left_anti").select("doc.*")
