"""Exact top-k inner products through an impact-ordered index.

Every dimension's postings are cut into segments of equal quantised value. A query takes segments by
descending impact on its score, stops once the rows that could still be among the best are proven few,
and rescores exactly those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecheck.llm.rows import map_batches

TOP = 5
SCALE = 256
LEVEL = 16
SHARD_ROWS = 1 << 16


class ImpactIndex:
    """A shard of integer vectors with their postings by dimension and quantised value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows, dims, low, high, starts, stops = [], [], [], [], [], []
        at = 0
        for d in range(vectors.shape[1]):
            order = np.argsort(vectors[:, d], kind="stable")
            values = vectors[order, d]
            levels = values // LEVEL
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(levels)) + 1, [len(values)]))
            self.rows.append(order)
            dims += [d] * (len(cuts) - 1)
            low.append(values[cuts[:-1]])
            high.append(values[cuts[1:] - 1])
            starts.append(cuts[:-1] + at)
            stops.append(cuts[1:] + at)
            at += len(values)
        self.rows = np.concatenate(self.rows)
        self.dims = np.array(dims)
        self.low, self.high, self.starts, self.stops = map(np.concatenate, (low, high, starts, stops))

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k best (id, score) without the row ``own``; equal scores go to the smaller id."""
        n, width = self.vectors.shape
        weight = query[self.dims].astype(np.float64)
        impact = np.maximum(weight * self.low, weight * self.high)
        order = np.argsort(-impact, kind="stable")
        sizes = (self.stops - self.starts)[order]
        done = np.cumsum(sizes)
        bound, seen = np.zeros(n), np.zeros(n)
        others, at = self.ids != own, 0
        few = max(4 * k, n // 64)
        members = np.flatnonzero(others)
        for part in range(1, 9):
            upto = int(np.searchsorted(done, part * done[-1] / 8)) + 1 if part < 8 else len(order)
            taken = order[at:upto]
            if len(taken) == 0:
                continue
            lengths = sizes[at:upto]
            shift = np.repeat(self.starts[taken] - (np.cumsum(lengths) - lengths), lengths)
            rows = self.rows[shift + np.arange(len(shift))]
            bound += np.bincount(rows, np.repeat(impact[taken], lengths), n)
            seen += np.bincount(rows, minlength=n)
            at = upto
            # What a row has not met yet adds at most the next segment's impact for each dimension.
            most = bound + (width - seen) * (impact[order[at]] if at < len(order) else 0)
            most += 1e-9 * np.abs(most)
            if others.sum() <= k:
                break
            likely = members[np.argpartition(-most[members], min(k, len(members)) - 1)[:k]]
            least = (self.vectors[likely] @ query).min()
            members = members[most[members] >= least]
            if len(members) <= few:
                break
        scores = self.vectors[members] @ query
        best = np.lexsort((self.ids[members], -scores))[:k]
        return list(zip(self.ids[members[best]].tolist(), scores[best].tolist()))


def quantised(vector: str = "embedding", scale: int = SCALE) -> Column:
    """floor(scale * x) of each component as a long; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best rows of ``vectors`` for each query.

    Both tables have vec_id and embedding. A query's own row, by vec_id, is no match for it; a query with
    fewer rows than k gets them all. Rows without an id or a usable vector take no part; repeated queries
    count once and repeated rows each. Vectors of unequal length compare over the shorter one.

    The rows are dealt into shards of bounded size, and every shard sees all queries one after another,
    so no task holds more than its shard and a batch of queries.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    rows = vectors.select("vec_id", quantised().alias("vector")).where(usable)
    asked = queries.select("vec_id", quantised().alias("vector")).where(usable).distinct()
    size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n, width = size[0], size[1] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-n // SHARD_ROWS), min(tasks, n // 1024), 1)

    def table(batch: pa.RecordBatch) -> np.ndarray:
        lists = batch.column("vector")
        flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        if len(flat) == width * len(lists):
            return flat.reshape(-1, width)
        out = np.zeros((len(lists), width), np.int64)
        for i, part in enumerate(np.split(flat, ends[:-1])):
            out[i, :len(part)] = part
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            shard_of, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            ids, values = batch.column("vec_id").to_numpy(), table(batch)
            found = []
            for s in np.unique(shard_of).tolist():
                if s != shard:
                    shard, held, index = s, [], None
                own = shard_of == s
                if (new := own & ~asks).any():
                    held.append((ids[new], values[new]))
                for i in np.flatnonzero(own & asks).tolist():
                    if index is None and held:
                        index = ImpactIndex(*map(np.concatenate, zip(*held)))
                        held = []
                    if index is not None:
                        found += [(ids[i], values[i].tolist(), v, x) for v, x in index.search(values[i], ids[i], k)]
            columns = list(zip(*found)) or [[]] * 4
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["query_id", "vector", "vec_id", "score"])

    dealt = rows.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"),
                        "vec_id", "vector")
    sent = asked.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
                        F.lit(True).alias("asks"), "vec_id", "vector")
    ordered = dealt.unionByName(sent).repartition("shard").sortWithinPartitions("shard", "asks")
    best = map_batches(ordered, run, "query_id bigint, vector array<bigint>, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
