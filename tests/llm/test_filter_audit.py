"""Filter audits against applying the filters one after another. All texts are made up."""

import itertools
import random

from pyspark.sql import functions as F

from forecheck.llm import filter_audit

DOCS = "doc_id bigint, text string, lang string, mask string"


def steps_one_by_one(docs, labels):
    """Rows of the audit, from applying every order's filters in turn to a list of (doc_id, text, part)."""
    fails = {}
    for k, (i, text, _) in enumerate(docs):
        words = text.encode().split()
        fails[k] = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                    "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                    "D": any(c in "#$%&*|" for c in text),
                    "E": i is not None and any(j is not None and j < i and t == text for j, t, _ in docs)}
    rows = {}
    for part in {p for _, _, p in docs}:
        mine = [k for k, d in enumerate(docs) if d[2] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [k for k in left if fails[k][f]]
                left = [k for k in left if not fails[k][f]]
                shapley[f] += len(gone)
                lost = [labels.get(docs[k][0], (0, 0)) for k in gone]
                rows[part, order, step] = [
                    len(left), len(gone), sum(fails[k][f] for k in mine) - len(gone),
                    sum(fails[k][f] and sum(fails[k].values()) == 1 for k in mine),
                    sum(good == 1 for good, _ in lost), sum(bad == 1 for _, bad in lost)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def test_every_order_equals_applying_the_filters(spark):
    rng = random.Random(7)
    def text():
        some = [rng.choice("abcdefgh") * rng.randint(1, 40) for _ in range(rng.choice([5, 120, 150]))]
        return " ".join(some) + rng.choice(["", "", " #", " ABC" * 40])
    copies = [text() for _ in range(6)]
    rows = [(i, rng.choice(copies) if rng.random() < 0.4 else text(), rng.choice(["en", "de", None])) for i in range(150)]
    rows += [(7, rows[7][1], "en"), (None, copies[0], "de"), (500, None, "fr"), (501, "", "fr"), (502, "y " * 90_000, "fr")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], DOCS)
    labels = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 150, 2)] + [(501, None, 1)]
    table = spark.createDataFrame([*labels, labels[0]], "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failed_filters(docs, F.col("lang")), table).collect()
    want = steps_one_by_one([(i, t or "", p or "") for i, t, p in rows], {i: (q, t) for i, q, t in labels})
    assert len(got) == len(want) == 4 * 120 * 5
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failed_filters(docs, F.col("lang")), labels).count() == 0
