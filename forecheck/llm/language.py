"""Language identification by mixtures: which languages a text holds, and in what proportions.

Words carry the likelihood of their character n-grams in each language. Expectation-maximisation finds
the proportions a text mixes the languages in, and a language joins the set only where it raises the
log-likelihood by more than its penalty.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecheck.llm.rows import map_texts

UNDETERMINED = "und"
# Training documents of each language; the likelihoods are counted over these.
DOCS_PER_LANGUAGE = 1000
BUCKETS = 1 << 15
ROUNDS = 12
REMEMBERED = 400_000
_WORDS = regex.compile(r"\p{L}+")


@lru_cache(1 << 16)
def _bucket(gram: str) -> int:
    return xxhash.xxh32_intdigest(gram) % BUCKETS


def grams(word: str) -> list[int]:
    """Buckets of a word's character trigrams, its ends marked, and of the whole word."""
    marked = f"^{word}$"
    return [*map(_bucket, [marked[i:i + 3] for i in range(len(marked) - 2)]), xxhash.xxh32_intdigest(marked) % BUCKETS]


@dataclass
class LanguageModel:
    """Log-likelihood of every n-gram bucket (row) in each language (column)."""

    languages: list[str]
    weights: np.ndarray

    def words(self, words: list[str]) -> np.ndarray:
        """A row of log-likelihoods for each word. Its n-grams overlap, so they count as three independent ones."""
        buckets = [grams(w) for w in words]
        sizes = np.fromiter(map(len, buckets), np.int64, len(words))
        sums = np.add.reduceat(self.weights[np.concatenate(buckets)], np.cumsum(sizes) - sizes)
        return sums * np.minimum(1, 3 / sizes)[:, None]


def train(docs: DataFrame, usable: Column, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Count n-grams over about ``per_language`` documents of each language among the ``usable`` ones.

    A language's documents are those with the lowest hashes of their id, up to the hash range in which their
    number is reached. Rows without a language or a text are passed over. Only one number per language and
    bucket reaches the driver.
    """
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 12))
    labelled = docs.where(usable & F.col("lang").isNotNull())
    counts = labelled.groupBy("lang", order.alias("range")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("range")) - F.col("n")  # 4096 rows at most
    cuts = (counts.withColumn("before", before).where(F.col("before") < per_language)
            .groupBy("lang").agg(F.max("range").alias("cut")))
    sample = labelled.join(F.broadcast(cuts), "lang").where(order <= F.col("cut"))  # one row per language

    def start():
        def scan(texts, langs):
            counts: dict[str, Counter] = {}
            for text, lang in zip(texts, langs):
                own = counts.setdefault(lang, Counter())
                for word, n in Counter(_WORDS.findall(text.lower())).items():
                    for g in grams(word):
                        own[g] += n
            rows = [[(k, g, n) for g, n in own.items()] for k, own in counts.items()]
            # The first rows of a batch of texts carry the batch's sums.
            return [rows + [[]] * (len(texts) - len(rows))]
        return scan
    found = map_texts(sample, start, "found array<struct<lang string, gram int, n bigint>>", [], ["lang"])
    rows = (found.select(F.inline("found")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("ns"))
            .orderBy("lang").collect())
    counts = np.full((BUCKETS, len(rows)), 0.1)
    for k, r in enumerate(rows):
        counts[r["grams"], k] += r["ns"]
    return LanguageModel([r["lang"] for r in rows], np.log(counts / counts.sum(0)).astype(np.float32))


def mixture(scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns by expectation-maximisation, and the log-likelihood they give.

    ``scores`` has a row of log-likelihoods for each distinct word, ``counts`` how often it occurs.
    """
    top = scores.max(1, keepdims=True)
    likely, share = np.exp(scores - top), np.full(scores.shape[1], 1 / scores.shape[1])
    total = counts.sum()
    for _ in range(ROUNDS):
        share = np.maximum(share * (counts / (likely @ share) @ likely) / total, 1e-12)
    return share, float(counts @ (np.log(likely @ share) + top[:, 0]))


def proportions(scores: np.ndarray, counts: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Proportions of the language set with the best likelihood, less a penalty for each further language.

    The set grows from the best single language; each further one has to be worth ``penalty`` times the
    logarithm of the number of words.
    """
    alone = counts @ scores
    chosen, best = [int(alone.argmax())], float(alone.max())
    shares, cost = np.ones(1), penalty * np.log(counts.sum() + 1)
    # No language can add more than where its words are likelier than in the best one.
    most = counts @ np.maximum(scores - scores[:, chosen], 0)
    for k in most.argsort()[::-1].tolist():
        if k not in chosen:
            if most[k] <= cost:
                break
            found, value = mixture(scores[:, [*chosen, k]], counts)
            if value - best <= cost:
                continue
            chosen, best, shares = [*chosen, k], value, found
    out = np.zeros(scores.shape[1])
    out[chosen] = shares
    return out


def identify(docs: DataFrame, model: LanguageModel, keep=("doc_id",)) -> DataFrame:
    """The ``keep`` columns, the language with the largest share (lang_pred), that share (score) and the
    whole set (languages: a map from language to share).

    A text that is null or has no letter is ``und`` with score 0; so is every text if nothing could be
    learned. Equal shares go to the language that comes first in the alphabet.
    """
    def start():
        known: dict[str, int] = {}
        table = np.empty((1024, len(model.languages)), np.float32)

        def one(text: str) -> tuple[str, float, dict]:
            nonlocal table
            words = Counter(_WORDS.findall(text.lower()))
            if not words or not model.languages:
                return UNDETERMINED, 0.0, {}
            if new := [w for w in words if w not in known]:
                while len(known) + len(new) > len(table):
                    table = np.concatenate((table, np.empty_like(table)))
                table[len(known):len(known) + len(new)] = model.words(new)
                known.update(zip(new, range(len(known), len(known) + len(new))))
            rows = table[list(map(known.__getitem__, words))].astype(np.float64)
            shares = proportions(rows, np.fromiter(words.values(), np.float64, len(words)))
            at = int(shares.argmax())
            held = {model.languages[k]: float(shares[k]) for k in np.flatnonzero(shares)}
            return model.languages[at], min(1.0, float(shares[at])), held

        def scan(texts):
            if len(known) > REMEMBERED:
                known.clear()
            return zip(*map(one, texts))
        return scan
    return map_texts(docs, start, "lang_pred string, score double, languages map<string,double>", keep)


def with_known_language(docs: DataFrame, model: LanguageModel, min_share: float = 0.0) -> DataFrame:
    """The documents that are in the model's languages; their columns are unchanged.

    Texts without letters go, and so do those of which no language has ``min_share``. By default texts that
    mix languages stay, whatever the mixture.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return identify(rows, model, ["doc"]).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_share)).select("doc.*")
