"""Log-probabilities of texts under a smoothed n-gram model, read through a weighted backoff automaton.

Documents are gathered into blocks of bounded size. Each block sends its distinct n-grams, with their counts, to
the shards of a hash range; a shard adds them up and sends each block the totals of its own n-grams. The block
then builds the part of the automaton that its texts can reach, so no task ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.rows import TEXTS_AT_ONCE, map_batches
from forecheck.session import reach_package, run_folder

ORDER = 2
# Weight of the shorter context's estimate against a context's own counts.
PRIOR = 20.0
# Added to each token's count in the estimate without context, which also covers one unknown token.
FLOOR = 0.1
BLOCK_TOKENS = 100_000
# N-grams that a shard is meant to hold; the number of shards follows the size of the corpus.
SHARD_GRAMS = 1_000_000
# No word holds a blank, so these are no word's hashes.
_START, _END = (np.uint64(xxhash.xxh64_intdigest(f" {x}")) for x in ("start", "end"))
_BLOCKS = ("block bigint, doc_ids array<bigint>, train array<boolean>, lengths array<bigint>, tokens binary, "
           "words binary")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """Non-negative integers in as many bytes each as the largest needs, ordered by significance to compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, values.itemsize).T[:width].tobytes()


def unpacked(data: bytes, dtype=np.uint64) -> np.ndarray:
    found = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((found.shape[1], np.dtype(dtype).itemsize), np.uint8)
    values[:, :data[0]] = found.T
    return values.reshape(-1).view(dtype)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words, lower-cased and split at ASCII white space, and each text's number of words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = lists.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()], np.uint64)
    found = hashes[coded.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    return found[found != 0], np.bincount(text[found != 0], minlength=len(texts))


def token_blocks(docs: DataFrame, train: Column) -> DataFrame:
    """Rows of about ``BLOCK_TOKENS`` tokens: documents with their lengths, and tokens as places in ``words``.

    Each document has its words and one end. A document is never split, so the longest one bounds a block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            ids, learn, lengths, tokens = zip(*held)
            words, tokens = np.unique(np.concatenate(tokens), return_inverse=True)
            values = [block, [i for x in ids for i in x], [i for x in learn for i in x],
                      np.concatenate(lengths), packed(tokens.astype("<u4")), words.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _TYPES)], names=_NAMES)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                words, lengths = _words(some.column(2))
                tokens = np.insert(words, np.cumsum(lengths), _END)
                held.append((some.column(0).to_pylist(), some.column(1).to_pylist(), lengths + 1, tokens))
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield row()
                    block, held, size = block + 1, [], 0
        if held:
            yield row()

    rows = docs.select("doc_id", F.coalesce(train, F.lit(False)), F.coalesce("text", F.lit("")))
    return map_batches(rows, run, _BLOCKS)


_TYPES = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
_NAMES = ["block", "doc_ids", "train", "lengths", "tokens", "words"]


class Block:
    """A block's n-grams: for each length from 1 on, the distinct ones and which of them ends at each token.

    A start stands before each document; n-grams don't reach across it. ``-1`` means that none ends there.
    """

    def __init__(self, row: dict, order: int):
        lengths = np.asarray(row["lengths"], np.int64)
        words = np.frombuffer(row["words"], np.uint64)
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.lengths = lengths
        self.hashes = np.insert(words[unpacked(row["tokens"], "<u4")], np.cumsum(lengths) - lengths, _START)
        self.train = np.repeat(np.array(row["train"], bool), lengths + 1)
        place = np.arange(len(self.hashes)) - np.repeat(self.starts, lengths + 1)
        self.grams: list[np.ndarray] = []
        self.at: list[np.ndarray] = []
        key = self.hashes
        for n in range(1, order + 1):
            if n > 1:
                key = np.concatenate((key[:1], (key[:-1] ^ (key[:-1] >> np.uint64(31))) * _MIX + self.hashes[1:]))
            whole = place >= n - 1
            # For more than one word, 56 bits tell n-grams apart and take less room on their way to the shards.
            grams, at = np.unique(key[whole] & ~np.uint64(255) if n > 1 else key[whole], return_inverse=True)
            self.grams.append(grams)
            self.at.append(np.full(len(key), -1))
            self.at[-1][whole] = at

    def counts(self, n: int) -> np.ndarray:
        """How often each n-gram of a length occurs in this block's training documents."""
        at = self.at[n - 1]
        return np.bincount(at[self.train & (at >= 0)], minlength=len(self.grams[n - 1]))


def _edge(shard: int, shards: int) -> np.uint64:
    """The least hash of a shard's range."""
    return np.uint64((shard << 64) // shards)


def block_grams(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """(shard, n, block, grams, counts): each block's distinct n-grams in a shard's range of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, out = Block(row, order), []
            for n, grams in enumerate(block.grams, 1):
                counts, edges = block.counts(n), np.array([_edge(s, shards) for s in range(shards)])
                cuts = np.append(np.searchsorted(grams, edges), len(grams))
                for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        steps = np.diff(grams[a:b], prepend=edges[shard])
                        out.append((shard, n, row["block"], packed(steps), packed(counts[a:b])))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["shard", "n", "block", "grams", "counts"]),
                                             schema=_GRAMS, preserve_index=False)
    return map_batches(blocks, run, "shard int, n int, block bigint, grams binary, counts binary")


_GRAMS = pa.schema([("shard", pa.int32()), ("n", pa.int32()), ("block", pa.int64()), ("grams", pa.binary()),
                    ("counts", pa.binary())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def gram_totals(grams: DataFrame, shards: int) -> DataFrame:
    """(block, shard, n, totals, n_known): how often all training documents have each of a block's n-grams.

    ``n_known`` is given once for each shard and length: how many distinct n-grams the training documents have.
    """
    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        least = _edge(int(rows["shard"].iloc[0]), shards)
        keys = [least + np.cumsum(unpacked(g), dtype=np.uint64) for g in rows["grams"]]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([unpacked(c, np.int64) for c in rows["counts"]])
        # Counts stay far below 2^53, so sums of doubles are exact.
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        ends = np.cumsum(list(map(len, keys)))
        known = np.zeros(len(rows), np.int64)
        known[0] = np.count_nonzero(totals[distinct != _START])
        return rows[["block", "shard", "n"]].assign(
            totals=[packed(totals[at[a:b]]) for a, b in zip(ends - list(map(len, keys)), ends)], n_known=known)

    reach_package(grams.sparkSession)
    return grams.groupBy("shard", "n").applyInPandas(
        add_up, "block bigint, shard int, n int, totals binary, n_known bigint")


class BackoffAutomaton:
    """States are contexts seen in training; arcs read a word, and a failure arc leads to the next shorter context.

    Built over the n-grams of a block from their totals in all training documents. Within a context h a word has
    the probability (count(h, word) + prior * p(word | shorter context)) / (count(h) + prior), so a word that h
    never had costs the failure arc's weight prior / (count(h) + prior) and then what the shorter context says.
    """

    def __init__(self, block: Block, totals: list[np.ndarray], n_tokens: int, n_words: int, prior: float = PRIOR):
        self.width, order = len(block.grams[0]), len(totals)
        word, base = block.at[0], np.cumsum([1, *map(len, block.grams)])
        # State 0 has no context; then come the contexts of one word, of two words and so on.
        self.fail, self.penalty = np.zeros(base[order - 1], np.int64), np.zeros(base[order - 1])
        probability = (totals[0] + FLOOR) / (n_tokens + FLOOR * (n_words + 1))
        self.base = np.log10(probability)
        keys, weights, targets = [], [], []
        for n in range(1, order + 1):
            grams = len(block.grams[n - 1])
            end = np.zeros(grams, np.int64)
            ends = np.flatnonzero(block.at[n - 1] >= 0)
            end[block.at[n - 1][ends]] = ends
            shorter = block.at[n - 2][end] if n > 1 else None
            if n > 1:
                context = block.at[n - 2][end - 1]
                probability = (totals[n - 1] + prior * probability[shorter]) / (totals[n - 2][context] + prior)
            seen = (totals[n - 1] > 0) | (n == 1)
            state = np.zeros(grams, np.int64) if n == 1 else base[n - 2] + context
            if n < order:
                known = totals[n - 1] > 0
                own = base[n - 1] + np.arange(grams)
                self.fail[own] = 0 if n == 1 else base[n - 2] + shorter
                self.penalty[own] = np.log10(prior / (totals[n - 1] + prior))
                target = np.where(known, own, self.fail[own])
            else:
                target = base[n - 2] + shorter if n > 1 else np.zeros(grams, np.int64)
            keys.append((state * self.width + word[end])[seen])
            weights.append(np.log10(probability[seen]))
            targets.append(target[seen])
        self.arcs = dict(zip(np.concatenate(keys).tolist(), range(sum(map(len, keys)))))
        self.weights, self.targets = np.concatenate(weights).tolist(), np.concatenate(targets).tolist()
        self.fail, self.penalty = self.fail.tolist(), self.penalty.tolist()
        start = np.searchsorted(block.grams[0], _START)
        self.start = int(base[0] + start) if order > 1 and totals[0][start] else 0

    def score(self, words: list[int]) -> float:
        """Log10 probability of a text's tokens, given as places among the block's words."""
        arcs, weights, targets, width = self.arcs.get, self.weights, self.targets, self.width
        total, state = 0.0, self.start
        for word in words:
            while (arc := arcs(state * width + word)) is None:
                total += self.penalty[state]
                state = self.fail[state]
            total += weights[arc]
            state = targets[arc]
        return total


_SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def log_probabilities(docs: DataFrame, train: Column, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end for each text. The documents where
    ``train`` holds teach the counts; ``n_known`` tokens of a text occur in them. ``base_score`` is the log10
    probability without context and ``score`` that of the model of ``order``. Null texts are empty and have their
    end alone, and each row counts as a document. Without training documents every token has probability 1.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ngram_model")
    token_blocks(docs, train).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    tokens = F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")
    learned = F.expr("aggregate(zip_with(lengths, train, (x, t) -> IF(t, x, 0L)), 0L, (a, x) -> a + x)")
    n_all, n_tokens = (x or 0 for x in blocks.agg(F.sum(tokens), F.sum(learned)).first())
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), order * n_all // SHARD_GRAMS)
    gram_totals(block_grams(blocks, order, shards), shards).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    n_words = totals.where("n = 1").agg(F.sum("n_known")).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, found = Block(row, order), [[] for _ in range(order)]
            for part in sorted(row["found"], key=lambda x: x["shard"]):
                found[part["n"] - 1].append(unpacked(part["totals"], np.int64))
            counts = list(map(np.concatenate, found))
            model = BackoffAutomaton(block, counts, n_tokens, n_words, prior)
            place = block.at[0]
            marked = place == np.searchsorted(block.grams[0], _START)
            known, base = (counts[0] > 0)[place] & ~marked, np.where(marked, 0, model.base[place])
            stops = block.starts + block.lengths + 1
            scores = [model.score(place[a + 1:b].tolist()) for a, b in zip(block.starts, stops)]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(block.lengths),
                pa.array(np.add.reduceat(known.astype(np.int64), block.starts)),
                pa.array(np.add.reduceat(base, block.starts)), pa.array(scores, pa.float64())],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    found = totals.groupBy("block").agg(F.collect_list(F.struct("shard", "n", "totals")).alias("found"))
    return map_batches(blocks.join(found, "block"), run, _SCORES).select(
        "doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
