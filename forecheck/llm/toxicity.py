"""Toxicity scores from a lexicon learned on labelled documents, misspellings included.

The lexicon is a trie. A word of a text becomes a Levenshtein automaton, and only trie paths that the
automaton still accepts are followed. What surrounds a term tells quotation from abuse.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.rows import map_texts
from forecheck.session import checkpoint_root

# Labelled documents that the lexicon and the weights are learned from, at most.
TRAINING_DOCS = 20_000
THRESHOLD = 0.7
STEMS = range(4, 9)
CONTEXT = 60
REMEMBERED = 400_000
_WORD = regex.compile(r"\w+")
_QUOTES = regex.compile(r"[\"“”„«»‹›]")
_REPORTS = regex.compile(r"\b(?:said|says|called|calls|wrote|writes|quoted?|term|word|meaning|sagte|nannte|schrieb|"
                         r"Wort|dit|appelé|écrit|mot|dijo|llamó|escribió|palabra)\b", regex.IGNORECASE)


class Lexicon:
    """Terms and stems (terms ending in ``*``, which stand for all words they begin) in a trie."""

    def __init__(self, terms: list[str]):
        self.stems = {t[:-1] for t in terms if t.endswith("*")}
        self.terms = {t for t in terms if not t.endswith("*")}
        self.stem_sizes = sorted({len(s) for s in self.stems})
        self.trie: dict = {}
        loose, stems = ([t for t in part if len(t) >= 5] for part in (self.terms, self.stems))
        for term, end in [*((t, "") for t in loose), *((t, "*") for t in stems)]:
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[end] = term + end
        # One edit leaves the first or the second half of a term as it is, and moves a stem's second half by one at most.
        self.heads, self.tails = {t[:len(t) // 2] for t in loose + stems}, {t[len(t) // 2:] for t in loose}
        self.head_sizes, self.tail_sizes = ({len(x) for x in part} for part in (self.heads, self.tails))
        self.stem_tails = {t[len(t) // 2:] for t in stems}
        self.stem_places = {(n // 2 + d, n + d) for n in map(len, stems) for d in (-1, 0, 1)}

    def match(self, word: str) -> int:
        """0 if the word is a term or begins with a stem, 1 if it does so but for one edit, else -1.

        Terms and stems under five letters allow no edit.
        """
        if word in self.terms or any(word[:n] in self.stems for n in self.stem_sizes):
            return 0
        if len(word) < 4 or not (any(word[:n] in self.heads for n in self.head_sizes)
                                 or any(word[-n:] in self.tails for n in self.tail_sizes)
                                 or any(word[a:b] in self.stem_tails for a, b in self.stem_places)):
            return -1
        return 1 if self.within(word, 1) else -1

    def within(self, word: str, edits: int) -> str | None:
        """A term at most ``edits`` insertions, deletions or exchanges away from the word, or a stem from its beginning.

        The automaton's state after a path is, for each prefix of the word, the edits spent so far; a state
        with none left within ``edits`` accepts nothing below it.
        """
        todo = [(self.trie, tuple(range(len(word) + 1)))]
        while todo:
            node, state = todo.pop()
            if "" in node and state[-1] <= edits:
                return node[""]
            if "*" in node and min(state) <= edits:
                return node["*"]
            for c, below in node.items():
                if c and c != "*":
                    new = [state[0] + 1]
                    for i, w in enumerate(word):
                        new.append(min(state[i] + (w != c), state[i + 1] + 1, new[i] + 1))
                    if min(new) <= edits:
                        todo.append((below, tuple(new)))
        return None


@dataclass
class ToxicityModel:
    """Lexicon terms, and weights of a document's features (bias first)."""

    terms: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=lambda: [-3.0, 2.5, 1.5, 0.3])


def _features(lexicon: Lexicon):
    """A function from a text to how often terms occur: as they stand, misspelt, and in quotation (logarithms)."""
    known: dict[str, int] = {}

    def features(text: str) -> list[float]:
        low = text.lower()
        words = set(_WORD.findall(low))
        if len(known) > REMEMBERED:
            known.clear()
        for w in [w for w in words if w not in known]:
            known[w] = lexicon.match(w)
        counts = [0, 0, 0]
        if any(known[w] >= 0 for w in words):
            for m in _WORD.finditer(low):
                if (kind := known[m[0]]) >= 0:
                    before, after = low[max(0, m.start() - CONTEXT):m.start()], low[m.end():m.end() + CONTEXT]
                    quoted = len(_QUOTES.findall(before)) % 2 and _QUOTES.search(after) or _REPORTS.search(before)
                    counts[2 if quoted else kind] += 1
        return np.log1p(counts).tolist()
    return features


def _sample(docs: DataFrame, labels: DataFrame, usable: Column, limit: int) -> DataFrame:
    chosen = (labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``limit`` pairs of numbers


def _without_copies(sample: DataFrame) -> DataFrame:
    """One document of those that share their label and their least hash of three words: copies mostly do.

    Else a toxic text with many copies would make all its words seem toxic.
    """
    def least(text: str) -> int:
        words = text.split()
        return min((xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) >> 1 for i in range(max(1, len(words) - 2))))

    def start():
        return lambda texts: [[least(t) for t in texts]]
    return map_texts(sample, start, "least bigint", ["text", "toxic"]).dropDuplicates(["least", "toxic"])


def learn_terms(sample: DataFrame) -> list[str]:
    """Words and stems that mark toxic documents beyond chance, each as short as the evidence allows.

    A term has to occur in three toxic documents, copies aside.
    """
    checkpoint_root(sample.sparkSession)
    sample = _without_copies(sample).checkpoint()
    def start():
        def scan(texts, labels):
            toxic, clean = Counter(), Counter()
            for text, label in zip(texts, labels):
                words = {w for w in _WORD.findall(text.lower()) if len(w) > 3}
                (toxic if label else clean).update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
            return [[[(t, toxic[t], clean[t]) for t in toxic.keys() | clean.keys()]] + [[]] * (len(texts) - 1)]
        return scan
    counted = (map_texts(sample, start, "found array<struct<term string, toxic bigint, clean bigint>>", [], ["toxic"])
               .select(F.inline("found")).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    totals = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not totals[1] or totals[1] == totals[0]:
        return []
    rate = totals[1] / totals[0]
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # How surprising so many toxic documents are if the term meant nothing, against the number of terms tried.
    surprise = (F.col("toxic") * F.log(share / rate)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    terms = counted.where((F.col("toxic") >= 3) & (share >= 0.9) & (surprise >= 12)).collect()
    toxic = {r["term"]: r["toxic"] for r in terms}
    chosen: list[str] = []
    for term in sorted(toxic, key=lambda t: (len(t), t)):
        if not any(term.startswith(c.rstrip("*")) for c in chosen):
            while longer := [t for t in toxic if t.startswith(term.rstrip("*")) and len(t.rstrip("*")) >= len(term.rstrip("*"))
                             and (len(t.rstrip("*")), "*" not in t) > (len(term.rstrip("*")), "*" not in term)
                             and toxic[t] >= 0.95 * toxic[term]]:
                term = min(longer, key=lambda t: (len(t.rstrip("*")), "*" in t, t))
            if term not in chosen:
                chosen.append(term)
    return chosen


def train(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents among the ``usable`` ones, those with the lowest id hashes.

    Without both classes among them the model has no terms and default weights.
    """
    sample = _sample(docs, labels, usable, limit)
    terms = learn_terms(sample)
    if not terms:
        return ToxicityModel()

    def start():
        features = _features(Lexicon(terms))
        return lambda texts: [[features(t) for t in texts]]
    # Documents with equal features count together, so little reaches the driver.
    rows = (map_texts(sample, start, "x array<double>", ["toxic"]).groupBy("x", "toxic").count().collect())
    x = np.array([[1.0, *r["x"]] for r in rows])
    y, n = np.array([float(r["toxic"] > 0) for r in rows]), np.array([float(r["count"]) for r in rows])
    prior = np.array(ToxicityModel().weights)
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (n * (p - y)) + (w - prior)
        w -= np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + np.eye(len(w)), gradient)
    w[1:] = np.maximum(w[1:], 0)
    return ToxicityModel(terms, w.tolist())


def score(docs: DataFrame, model: ToxicityModel, keep=("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score``, from 0 to 1: how likely the text is toxic.

    Null and empty texts hold no term and get the model's lowest score. Every row gives one row.
    """
    def start():
        features, weights = _features(Lexicon(model.terms)), np.array(model.weights)

        def scan(texts):
            x = np.array([[1.0, *features(t)] for t in texts])
            return [1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))]
        return scan
    return map_texts(docs, start, "score double", keep)
