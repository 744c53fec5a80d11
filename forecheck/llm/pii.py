"""Personal data in texts: strict patterns, and further candidates judged by gradient-boosted trees.

Generators propose spans generously, overlapping ones too. Trees learn from format and context how
addresses and numbers look that are written more loosely than the strict patterns allow; strict spans, rewritten
that way, are their examples. A threshold calibrated on held-out candidates decides which ones are reported. All of it runs as Spark expressions: the
fitted trees become a column, so texts are neither shuffled nor leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
TREES, DEPTH = 10, 3
# Share of the held-out candidates above the threshold that must be rewritten strict spans.
PRECISION = 0.99

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# A run of characters is tried from its start alone (or from the end of the last match), and possessive
# repeats never go back, so long runs take linear time and no stack.
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_GENERATORS = {
    "contact": rf"(?<!{_LOCAL}){_LOCAL}++\x20?(?:@|[(\[]at[)\]])\x20?{_HOST}++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?{_HOST}++)*+",
    "number": r"[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9])++",
}
_CUES = r"(?i)(?:mail|contact|write|call|phone|tel|mobile|fax|card|visa|account|ssn|passport|iban|address|ip)[^\n]{0,12}$"


def _luhn(span: Column) -> Column:
    return F.coalesce(F.call_function("luhn_check", F.regexp_replace(span["value"], "[^0-9]", "")), F.lit(False))


_FEATURES = {
    "digits": lambda c: F.length(F.regexp_replace(c["value"], "[^0-9]", "")),
    "length": lambda c: F.length(c["value"]),
    "groups": lambda c: F.size(F.split(c["value"], "[^0-9A-Za-z]+")),
    "dots": lambda c: F.length(F.regexp_replace(F.regexp_replace(c["value"], r"[(\[]dot[)\]]", "."), r"[^.]", "")),
    "spelt": lambda c: F.rlike(c["value"], F.lit(r"[(\[]at[)\]]")).cast("int"),
    "bars": lambda c: F.length(F.regexp_replace(c["value"], "[^/:]", "")),
    "last": lambda c: F.length(F.regexp_extract(c["value"], "[0-9]*$", 0)),
    "luhn": lambda c: _luhn(c).cast("int"),
    "glued": lambda c: (F.rlike(c["before"], F.lit(r"[\p{L}\p{N}_=]$")) | F.rlike(c["after"], F.lit(r"^[\p{L}\p{N}_]"))).cast("int"),
    "cue": lambda c: F.rlike(c["before"], F.lit(_CUES)).cast("int"),
}
_CHUNK = 256
_SPAN = "array<struct<start:int,stop:int,value:string,before:string,after:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used, in lambdas too."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(pattern: str, needs: str = "") -> Column:
    """All matches in ``text`` with their offsets in code points and 24 characters around them."""
    values, gaps = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
    after = F.transform(F.slice(gaps, 2, F.size(gaps)), lambda g: F.left(g, F.lit(24)))
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"), after.alias("after"))

    def step(held: Column, part: Column) -> Column:
        start = held["at"] + F.length(part["gap"])
        stop = start + F.length(part["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value"),
                        F.right(part["gap"], F.lit(24)).alias("before"), part["after"].alias("after"))
        return F.struct(stop.alias("at"), F.concat(held["out"], F.array(span)).alias("out"))

    def located(parts: Column) -> Column:
        # An array that grows is copied at each step, so matches are taken in chunks whose offsets are summed first.
        chunks = F.transform(F.sequence(F.lit(0), F.greatest((F.size(parts) - 1) / _CHUNK, F.lit(0)).cast("int")),
                             lambda i: F.slice(parts, i * _CHUNK + 1, F.lit(_CHUNK)))
        return _bound(chunks, lambda chunks: _bound(F.aggregate(
            chunks, F.array(F.lit(0)), lambda at, chunk: F.concat(at, F.array(F.aggregate(
                chunk, F.element_at(at, -1), lambda n, part: n + F.length(part["gap"]) + F.length(part["value"]))))),
            lambda offsets: F.flatten(F.transform(chunks, lambda chunk, i: F.aggregate(
                chunk, F.struct(F.get(offsets, i).alias("at"), F.array().cast(_SPAN).alias("out")), step,
                lambda held: held["out"])))))
    found = _bound(parts, located)
    some = F.rlike("text", F.lit(pattern))
    if needs:
        some = F.contains("text", F.lit(needs)) & some
    return F.when(some, found).otherwise(F.array().cast(_SPAN))


def _digits(span: Column) -> Column:
    return F.length(F.regexp_replace(span["value"], "[^0-9]", ""))


_VALID = {
    "email": None,
    "ip": lambda s: F.rlike(s["value"], F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    "card": lambda s: _digits(s).between(16, 19) & _luhn(s),
    "phone": lambda s: _digits(s).between(8, 15),
}


def _with_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))


def strict_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``: the strict patterns' spans (kind, start, stop), by kind as in ``KINDS``, then start."""
    for kind in KINDS:
        docs = docs.withColumn(f"__{kind}", _matches(_PATTERNS[kind], _NEEDS.get(kind, "")))
    parts = [_with_kind(F.filter(f"__{k}", _VALID[k]) if _VALID[k] else F.col(f"__{k}"), k) for k in KINDS]
    return docs.withColumn("base", F.concat(*parts)).drop(*[f"__{k}" for k in KINDS])


def _overlaps(spans: Column, c: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < c["stop"]) & (c["start"] < s["stop"]))


def _described(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda c: F.struct(
        F.lit(kind).alias("kind"), c["start"].alias("start"), c["stop"].alias("stop"),
        *[f(c).cast("double").alias(name) for name, f in _FEATURES.items()]))


# Looser ways to write what a strict pattern finds: (strict kind, kind of candidate, new value).
_LOOSER = (
    ("email", "contact", lambda v: F.concat(F.substring_index(v, "@", 1), F.lit(" (at) "),
                                            F.replace(F.substring_index(v, "@", -1), F.lit("."), F.lit(" (dot) ")))),
    ("phone", "number", lambda v: F.regexp_replace(v, r"^\+", "")),
    ("phone", "number", lambda v: F.regexp_replace(v, r"^\+[0-9]{1,3}[\x20-]*(?=[(0-9])", "")),
    # A social security number in the place of a phone number.
    ("phone", "number", lambda v: F.regexp_replace(F.right(F.concat(F.lit("0"), F.regexp_replace(v, "[^0-9]", "")), F.lit(9)),
                                                   "^(...)(..)(....)$", "$1-$2-$3")),
)


def _with_looser(docs: DataFrame) -> DataFrame:
    """``docs`` with ``looser``: the addresses and phone numbers in ``text``, rewritten, as candidates with their features."""
    for kind in ("email", "phone"):
        spans = _matches(_PATTERNS[kind], _NEEDS[kind])
        docs = docs.withColumn(f"__{kind}", F.filter(spans, _VALID[kind]) if _VALID[kind] else spans)

    def rewritten(strict: str, kind: str, change) -> Column:
        return _described(F.transform(f"__{strict}", lambda s: s.withField("value", change(s["value"]))), kind)
    return docs.withColumn("looser", F.concat(*[rewritten(*way) for way in _LOOSER])).drop("__email", "__phone")


def _with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``candidates``: what the generators propose, each with its features."""
    for kind, pattern in _GENERATORS.items():
        docs = docs.withColumn(f"__{kind}", _matches(pattern))

    return docs.withColumn("candidates", F.concat(*[_described(F.col(f"__{k}"), k) for k in _GENERATORS])).drop(*[f"__{k}" for k in _GENERATORS])


def _tree(node, names: list[str], row: Column) -> Column:
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(row[names[split.featureIndex()]] <= float(split.threshold()), _tree(node.leftChild(), names, row))
            .otherwise(_tree(node.rightChild(), names, row)))


class SpanModel:
    """Boosted trees over a candidate's features, as a column, and the threshold to report it from."""

    def __init__(self, trees=(), threshold: float = 2.0):
        self.trees, self.threshold = trees, threshold

    def likely(self, row: Column) -> Column:
        """Probability that the candidate ``row`` is personal data."""
        margin = reduce(lambda a, b: a + b, [w * _tree(root, list(_FEATURES), row) for w, root in self.trees])
        return 1 / (1 + F.exp(-2 * margin))


def train(docs: DataFrame) -> SpanModel:
    """Fit trees on the candidates of all documents.

    Addresses and phone numbers that the strict patterns find count as personal data in each looser way to write
    them; candidates apart from strict spans count as none, unless they are addresses spelt out. A quarter of both
    is held out to find the threshold. With one class only, nothing beyond the strict spans is reported. Candidates
    with equal features are one row that weighs as many as they are, so rows grow more slowly than the documents.
    """
    found = _with_looser(_with_candidates(strict_spans(docs.select(F.coalesce("text", F.lit("")).alias("text")))))
    others = F.filter("candidates", lambda c: ~_overlaps(F.col("base"), c) & ~((c["spelt"] > 0) & (c["dots"] > 0)))
    labelled = [F.transform(c, lambda c: F.struct(c.alias("c"), F.lit(label).alias("label")))
                for c, label in ((others, 0.0), (F.col("looser"), 1.0))]
    checkpoint_root(docs.sparkSession)
    rows = found.select(F.inline(F.concat(*labelled))).select("label", "c.*")
    rows = (rows.withColumn("held_out", F.pmod(F.xxhash64(*rows.columns), F.lit(4)) == 0)
            .groupBy("held_out", "label", *_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint())
    fit = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(rows.where(~F.col("held_out")))
    sizes = [r["count"] for r in fit.groupBy("label").count().collect()]
    if len(sizes) < 2:
        return SpanModel()
    # Places to split at come from all rows if these are no more than the square of the bins.
    bins = max(32, isqrt(sum(sizes)) + 1)
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=bins, weightCol="n", seed=7).fit(fit)
    trees = [(w, t._call_java("rootNode")) for w, t in zip(fitted.treeWeights, fitted.trees)]
    row = F.struct(*_FEATURES)
    steps = {r["p"]: (r["n"], r["right"]) for r in rows.where("held_out").select(
        F.floor(SpanModel(trees).likely(row) * 100).alias("p"), "label", "n").groupBy("p").agg(
        F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("right")).collect()}
    threshold, n, right = 2.0, 0, 0.0
    for p in sorted(steps, reverse=True):
        n, right = n + steps[p][0], right + steps[p][1]
        if p < 50 or right < PRECISION * n:
            break
        threshold = p / 100
    return SpanModel(trees, threshold)


def personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """doc_id, ``base`` (strict spans) and ``spans`` (these and the reported candidates) of each document.

    Spans have kind, start and stop (code points, end exclusive) and are ordered by kind, then start; the
    kinds of candidates, contact and number, come last. Candidates that overlap a strict span are left to
    it. A null text is empty and has no spans. Every row gives one row; nothing is shuffled.
    """
    model = model or train(docs)
    rows = strict_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    if not model.trees or model.threshold > 1:
        return rows.select("doc_id", "base", F.col("base").alias("spans"))
    rows = _with_candidates(rows)
    more = F.filter("candidates", lambda c: (model.likely(c) >= model.threshold) & ~_overlaps(F.col("base"), c))
    more = F.transform(more, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["stop"].alias("stop")))
    return rows.select("doc_id", "base", F.concat("base", more).alias("spans"))
