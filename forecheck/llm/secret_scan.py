"""Secrets in texts: fixed patterns, and strings that compression can't explain in a sensitive context.

A candidate's novelty is the number of bytes it adds to its compressed surroundings, with zstandard
primed by a dictionary of identifiers. Words, names and repeated values add little; random keys add
nearly as many bytes as they hold.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame

from forecheck.llm.rows import map_texts

KINDS = ("assign", "access", "hex")
# What identifiers in code and configuration are commonly made of.
IDENTIFIERS = """user name value string number index count length result response request client server
config default version public private static return function class import export module package options
path file folder host port http https localhost example com org api url key token secret password auth
bearer authorization credential session cookie access account admin test data table column select where
insert update delete create index id uuid type true false null none undefined self this error message
abcdefghijklmnopqrstuvwxyz 0123456789 placeholder changeme your-token-here xxxxxxxx 00000000"""
CONTEXT = 200
# How far behind a sensitive word a candidate may begin.
REACH = 80
MIN_LENGTH = 16
# Compressed bytes that a candidate has to add, for each of its characters.
MIN_NOVELTY = 0.62
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_SENSITIVE = re.compile(r"(?:passw|passphrase|secret|token|api.?key|access.?key|auth|bearer|credential|private.?key|"
                        r"client.?id|signature|session.?id)", re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_LENGTH)
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")


class SecretScanner:
    """Finds the spans of secrets in a text; holds the primed compressor."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        primer = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Bytes that text[start:end] adds to its compressed surroundings, per character."""
        before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
        size = lambda s: len(self.compressor.compress(s.encode()))
        return (size(before + after + text[start:end]) - size(before + after)) / (end - start)

    def fixed(self, text: str) -> list[tuple[int, str, int]]:
        """(start, kind, end) of the fixed patterns, by start and then kind."""
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        return [(s, KINDS[k], e) for s, k, e in sorted(found)]

    def novel(self, text: str, taken: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """Incompressible strings in or shortly after a sensitive word that no fixed pattern has taken.

        Each run of candidate characters is judged once, from behind the last sensitive word in it that leaves enough
        of it, so a secret has one span. Texts of any length take time in proportion to it.
        """
        words, found = [m.end() for m in _SENSITIVE.finditer(text)], []
        starts, ends = [s for s, _, _ in taken], list(accumulate((e for _, _, e in taken), max))
        for run in _CANDIDATE.finditer(text) if words else ():
            start, end = run.span()
            last = bisect_right(words, end - MIN_LENGTH) - 1
            if last < 0 or words[last] < start - REACH:
                continue
            start = max(start, words[last])
            before = bisect_left(starts, end) - 1
            if before >= 0 and ends[before] > start:
                continue
            value = text[start:end]
            if _DIGIT.search(value) and _LETTER.search(value) and self.novelty(text, start, end) >= MIN_NOVELTY:
                found.append((start, "novel", end))
        return found


def secrets(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``base`` (fixed patterns) and ``spans`` (all), arrays of (kind, start, end).

    Offsets count code points, end exclusive. Spans are ordered by start and, where equal, as in
    ``KINDS``, with the kind ``novel`` last. Null and empty texts have none. Every row gives one row.
    """
    def start():
        scanner = SecretScanner()
        order = {k: i for i, k in enumerate([*KINDS, "novel"])}

        def scan(texts):
            base = [scanner.fixed(t) for t in texts]
            every = [sorted(b + scanner.novel(t, b), key=lambda x: (x[0], order[x[1]])) for t, b in zip(texts, base)]
            return [[[(k, s, e) for s, k, e in spans] for spans in column] for column in (base, every)]
        return scan
    kind = "array<struct<kind string, start int, stop int>>"
    return map_texts(docs, start, f"base {kind}, spans {kind}", keep)
