"""How filters of a corpus overlap, and what each removes in every order in which they could be applied.

Spark counts documents by part and by the set of filters that they fail. Each part's counts then form a
decision diagram with one level per filter. Swapping neighbouring levels leads from one order to the next,
and the path of documents that pass everything gives an order's steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.rows import map_texts
from forecheck.session import reach_package

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
FILTERS = "ABCDE"
_WEIGHTS = ["n", "n_good", "n_toxic"]
_STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


class Diagram:
    """Documents by the filters that they fail: a node per level holds the total of its branches.

    A node is [weights, passed, failed]; below the last level stand the weights alone. ``None`` is a branch
    without documents. ``order`` names each level's filter by its bit.
    """

    def __init__(self, masks: dict[int, tuple[int, ...]], n_filters: int):
        self.order = list(range(n_filters))
        self.root = self._build(masks, 0)

    def _build(self, masks: dict[int, tuple[int, ...]], level: int):
        if not masks:
            return None
        if level == len(self.order):
            return next(iter(masks.values()))
        halves: tuple[dict, dict] = ({}, {})
        for mask, weights in masks.items():
            halves[mask >> level & 1][mask] = weights
        return self._node(*(self._build(half, level + 1) for half in halves))

    @staticmethod
    def weights(node) -> tuple[int, ...] | None:
        return node[0] if isinstance(node, list) else node

    def _node(self, passed, failed) -> list | None:
        both = [w for w in map(self.weights, (passed, failed)) if w]
        return [tuple(map(sum, zip(*both))), passed, failed] if both else None

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one; all other levels stay as they are."""
        nodes = [self.root]
        for _ in range(level):
            nodes = [child for node in nodes if node for child in node[1:]]
        for node in filter(None, nodes):
            (pp, pf), (fp, ff) = (child[1:] if child else (None, None) for child in node[1:])
            node[1:] = self._node(pp, fp), self._node(pf, ff)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...] | None, tuple[int, ...] | None]]:
        """(filter, weights that pass it, weights that it removes) along the path that passes everything."""
        node = self.root
        for bit in self.order:
            passed, failed = node[1:] if node else (None, None)
            yield bit, self.weights(passed), self.weights(failed)
            node = passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap with their next ones, one after another, to meet every order of n levels once."""
    if n < 2:
        return
    inner = adjacent_swaps(n - 1)
    for turn in range(factorial(n - 1)):
        down = turn % 2 == 0
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        # The last filter now stands at one end, so the others' levels may begin one further on.
        if (at := next(inner, None)) is not None:
            yield at + down


def order_steps(masks: dict[int, tuple[int, int, int]], filters: str) -> list[tuple]:
    """A row for every step of every order, from (documents, good ones, toxic ones) by mask of failed filters."""
    diagram = Diagram(masks, len(filters))
    fails = [sum(w[0] for m, w in masks.items() if m >> i & 1) for i in range(len(filters))]
    alone = [masks.get(1 << i, (0,))[0] for i in range(len(filters))]
    rows, removed_in_all = [], [0] * len(filters)
    for swap in (None, *adjacent_swaps(len(filters))):
        if swap is not None:
            diagram.swap(swap)
        name = "".join(filters[i] for i in diagram.order)
        for step, (i, passed, gone) in enumerate(diagram.steps(), 1):
            removed, good, toxic = gone or (0, 0, 0)
            removed_in_all[i] += removed
            rows.append((i, name, step, (passed or (0,))[0], removed, fails[i] - removed, alone[i], good, toxic))
    return [(*row[1:], removed_in_all[row[0]]) for row in rows]


def _failures(texts: Sequence[str]) -> tuple[list[int], list[bytes]]:
    masks, digests = [], []
    for text in texts:
        data = text.encode()
        words = data.split()
        masks.append((len(words) < MIN_WORDS)
                     | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
                     | (100 * (len(data) - len(data.translate(None, _CAPITALS))) > MAX_CAPITAL_PERCENT * len(text)) << 2
                     | (len(data.translate(None, _SYMBOLS)) < len(data)) << 3)
        digests.append(hashlib.sha256(data).digest())
    return masks, digests


def failed_filters(docs: DataFrame, part: Column) -> DataFrame:
    """doc_id, part and ``mask``, the filters that each document fails: bit 0 for A, and so on.

    A: too few words. B: too many repeated words. C: too many capitals. D: symbols of markup or tables.
    E: a document of smaller id has the same text; rows that share an id, or have none, don't fail by each other.
    Null texts are empty. Copies are told by the SHA-256 of their text, and only their smallest id is gathered.
    """
    rows = docs.select("doc_id", "text", F.coalesce(part.cast("string"), F.lit("")).alias("part"))
    found = map_texts(rows, lambda: _failures, "mask int, digest binary", ["doc_id", "part"])
    # One row per text, joined by text and id together: a text with many copies is no hot key.
    first = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return found.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("mask"))


def audit(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with documents kept, removed and lost.

    ``failures`` has doc_id, part and mask; ``labels`` has quality and toxic (1: yes) for some documents, and
    repeated labels count once. ``redundant`` documents fail the step's filter but went earlier, ``unique_fails``
    fail it alone, and ``shapley`` is what the filter removes summed over all orders. No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    counts = failures.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("n_toxic"))
    names = [field.split()[0] for field in _STEPS.split(", ")]

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        masks = {int(m): tuple(map(int, w)) for m, *w in rows[["mask", *_WEIGHTS]].itertuples(index=False)}
        return pd.DataFrame([(rows["part"].iloc[0], *r) for r in order_steps(masks, filters)], columns=names)
    reach_package(failures.sparkSession)
    return counts.groupBy("part").applyInPandas(steps, _STEPS)
