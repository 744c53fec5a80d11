"""Rearranged documents against a plain restatement of their rules. All texts are made up."""

import hashlib
import random
import re

from forecheck.llm import fill_middle

TEXTS = [None, "", " ", "one", "Two words", "a<P>b", "<S", "ends with <", "> begins", "é🙂 ünï\r\n", "x" * 300_000,
         "word " * 5000, "<M>", "P>S>M>"]


def expected(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), out


def test_documents_are_rearranged_and_restored(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(["ab", "C", "<", "P>", "S>", "é", "\n", " "], k=rng.randint(1, 30)))
                     for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id bigint, text string, n string")
    got = {r.doc_id: r for r in fill_middle.restore(fill_middle.fill_in_middle(docs)).collect()}
    outputs = {r.doc_id: r.output for r in fill_middle.fill_in_middle(docs).collect()}
    assert len(got) == len(texts) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        want, row = expected(i, text or ""), got[i]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, outputs[i]) == want
        assert row.output_sha256 == hashlib.sha256(want[4].encode()).hexdigest()
        assert row.restored == (text or "")


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    schema = "doc_id bigint, text string"
    rows = [r[1:] for r in fill_middle.fill_in_middle(
        spark.createDataFrame([(None, "some text here"), (None, "some text here")], schema)).collect()]
    assert len(rows) == 2 and rows[0] == rows[1]
    assert fill_middle.restore(fill_middle.fill_in_middle(spark.createDataFrame([], schema))).count() == 0
