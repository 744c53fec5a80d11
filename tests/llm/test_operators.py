"""The corpus operators on small rows, odd ones included. All texts, secrets and persons are made up."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecheck.llm import (bpe, contamination, language, line_dedup, pii, secret_scan, simhash, token_blocks, topk,
                           toxicity)
from forecheck.llm.chunks import ChunkEncoder
from forecheck.llm.simple8b import pack, unpack

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "no id"), (4, "same"), (4, "same"), (5, "x" * 70_000), (6, "Ünï 🙂 ΑΣ")]


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)


def words(seed, n, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicates_match_all_pairs(spark):
    base = words(1, 300)
    rows = [(i, base if i % 3 else base + " " + words(i, i % 5)) for i in range(40)] + [(100 + i, words(i, 50)) for i in range(20)]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, rows)).collect()}
    prints = {i: simhash.simhash(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in got.items()} == {i: (prints[i], group[i]) for i in prints}


def test_crowded_shards_are_divided_without_losing_links(spark):
    values = sorted({sum(1 << b for b in random.Random(i).sample(range(64), 2)) for i in range(60)})
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint bigint")
    reached, links = {}, simhash.near_links(rows, limit=8).collect()
    top = lambda x: x if reached.get(x, x) == x else top(reached[x])
    for a, b in links:
        reached[top(a)] = top(b)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    assert all(top(signed[a]) == top(signed[b]) for a in values for b in values if (a ^ b).bit_count() <= 3)


def test_one_of_each_near_duplicate_group_stays(spark):
    kept = simhash.drop_near_duplicates(docs(spark, [*ODD, (9, words(1, 80)), (8, words(1, 80))]))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 4, 8} <= set(ids) and not {2, 3, 9} & set(ids)


def test_shared_lines_go_and_counts_are_reversible(spark):
    rows = [(i, f"Common LINE \nown {i}\n") for i in range(10)] + ODD
    table = docs(spark, rows)
    out = line_dedup.without_shared_lines(table)
    assert out.columns == table.columns and out.count() == len(rows)
    assert {r.text for r in out.where("doc_id = 7").collect()} == {"own 7\n"}
    before = line_dedup.reference_counts(table)
    more = docs(spark, [(50, "Common LINE\nnew")])
    after = line_dedup.change_counts(line_dedup.change_counts(before, inserted=more), deleted=more)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before.collect()))


def test_filters_follow_insertions_and_deletions(spark, monkeypatch):
    """Documents join and leave: the changed filters hold the same keys as filters that are built anew."""
    monkeypatch.setattr(line_dedup, "SHARDS", 3)
    old = docs(spark, [(i, "\n".join(f"line {n}" for n in range(i % 2, 400, 2))) for i in range(6)])
    more = docs(spark, [(10 + i, "\n".join(f"new {n}" for n in range(900))) for i in range(3)])
    gone = old.where("doc_id = 1")
    before = line_dedup.reference_counts(old).checkpoint()
    after = line_dedup.change_counts(before, inserted=more, deleted=gone).checkpoint()
    changed = line_dedup.change_filters(line_dedup.build_filters(before, 3), before, after, 3)
    keys = {"before": before, "after": after}
    frequent = {k: {bytes(r.line) for r in t.where("n_docs >= 3").collect()} for k, t in keys.items()}
    assert len(frequent["before"]) == 400 and len(frequent["after"]) == 200 + 900
    for filters in (changed, line_dedup.build_filters(after, 3)):
        held = [line_dedup.CuckooFilter(table=r.filter) for r in filters.collect()]
        assert len(held) == 3 and sum((f.marks > 0).sum() for f in held) == 1100
        passed = line_dedup._may_be_frequent(after.withColumn("__k1", F.xxhash64("line")), filters)
        assert frequent["after"] <= {bytes(r.line) for r in passed.collect()}
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 100)
    assert {r.shards for r in line_dedup.change_filters(changed, before, after, 3).collect()} == {11}


def test_large_filters_give_the_same_result(spark, monkeypatch):
    rows = [(i, f"common\n{words(i % 7, 3)}\nown {i}\n\ncommon") for i in range(90)] + ODD
    want = sorted(map(tuple, line_dedup.line_digests(docs(spark, rows)).collect()), key=str)
    assert sum(r[2] for r in want) == 90 * 3
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", 0)
    seen, route = [], line_dedup._lines_to_filters
    monkeypatch.setattr(line_dedup, "_lines_to_filters", lambda *a: seen.append(a) or route(*a))
    assert sorted(map(tuple, line_dedup.line_digests(docs(spark, rows)).collect()), key=str) == want and seen


def test_shared_lines_match_a_plain_count(spark):
    rng = random.Random(5)
    pool = [" Mixed Case\t", "mixed case", "", "  ", "ΑΣ", "ας", *[f"line {n}" for n in range(30)]]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(80)] + ODD
    keys = lambda t: [x.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split("\n")]
    n_docs = {}
    for _, t in rows:
        for k in set(keys(t)) - {""}:
            n_docs[k] = n_docs.get(k, 0) + 1
    want = [(i, "\n".join(x for x, k in zip((t or "").split("\n"), keys(t)) if n_docs.get(k, 0) < 10)) for i, t in rows]
    got = line_dedup.drop_shared_lines(docs(spark, rows)).select("doc.doc_id", "kept").collect()
    assert max(n_docs.values()) >= 10 > min(n_docs.values())
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_cuckoo_filter_takes_members_in_and_out():
    values = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    held = line_dedup.CuckooFilter.of(values[:4000].tolist())
    assert held.contains(values[:4000]).all() and held.contains(values[4000:]).sum() < 10
    assert all(held.delete(v) for v in values[:2000].tolist())
    assert held.contains(values[2000:4000]).all() and held.contains(values[:2000]).sum() < 10


def test_simple8b_round_trip():
    rng = np.random.default_rng(2)
    for top in (1, 2, 300, 50_000, 2**40, 2**63):
        for n in (0, 1, 59, 240, 1001):
            values = rng.integers(0, top, n).astype(np.uint64)
            assert (unpack(pack(values)) == values).all()


def test_tokens_equal_the_library_and_blocks_read_back(spark, tokenizer_file, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file)
    texts = [t or "" for _, t in ODD] + ["It's <|endoftext|> DON'T 12.5%!?", "été. İ ***a***", words(3, 200)]
    table = docs(spark, enumerate(texts))
    ids = [library.encode(t, add_special_tokens=False).ids for t in texts]
    got = {r.doc_id: r for r in bpe.encode_and_decode(table, tokenizer_file).collect()}
    assert [np.frombuffer(got[i].ids, "<u4").tolist() for i in range(len(texts))] == ids
    assert [got[i].decoded for i in range(len(texts))] == [library.decode(x, skip_special_tokens=False) for x in ids]
    token_blocks.write_blocks(table, str(tmp_path / "blocks"), tokenizer_file)
    read = token_blocks.read_blocks(spark, str(tmp_path / "blocks")).orderBy("start").collect()
    assert [r.doc_id for r in read] == list(range(len(texts)))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in read] == [[*x, 1] for x in ids]


def test_letters_that_normalising_takes_apart_leave_other_words_alone(tokenizer_file):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        encode = token_blocks.library_encoder(f.read())
    texts = ["first \u0938\u095c\u0915 second third", "fourth \ufb2a fifth sixth"]
    ids, bounds = encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_any_script_have_the_library_s_ids(tokenizer_file):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        encode = token_blocks.library_encoder(f.read())
    # Latin, Greek, Cyrillic, Hebrew, Chinese, Korean and rare letters, those whose bytes the vocabulary hides among them.
    texts = ["Stra\u00dfe \u00c9t\u00e9 \u0120\u0142 na\u00efve", "\u039b\u03cc\u03b3\u03bf\u03c2 \u041c\u0418\u0420 \u05e9\u05dc\u05d5\u05dd",
             "\u4e2d\u6587 \ud55c\uad6d\uc5b4 \U00010400\U0001d400 \u01c5", "12 ... !", ""]
    for some in (texts, texts[:1], texts[3:], texts[4:]):
        ids, bounds = encode(pa.array(some))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t, add_special_tokens=False).ids for t in some]


def test_texts_are_encoded_together_up_to_a_size_in_bytes():
    texts = ["ab"] * 1000 + ["c" * 500, "", "\u00e9" * 40] + ["d"] * 30
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    parts = [p.column(1).to_pylist() for p in token_blocks.text_slices(batch, 1, 400)]
    assert [t for p in parts for t in p] == texts and len(parts) <= 2 + sum(len(t.encode()) for t in texts) // 400
    assert all(sum(len(t.encode()) for t in p[1:]) < 400 for p in parts)
    assert list(token_blocks.text_slices(batch.slice(0, 0), 1)) == []


def test_words_are_encoded_once_whatever_marks_follow():
    asked = []
    encode = ChunkEncoder(lambda chunks: asked.extend(chunks) or [len(c).to_bytes(4, "little") for c in chunks])
    ids, _ = encode(pa.array(["word word### word!! \u00e9t\u00e9, \u00e9t\u00e9.", "Word, \u00e9t\u00e9### <|word|>!!"]))
    assert sorted(asked) == sorted(["word", "###", "!!", "\u00e9t\u00e9", ",", ".", "Word", "<|word|>!!"])
    assert ids.tolist() == [4, 4, 3, 4, 2, 3, 1, 3, 1, 4, 1, 3, 3, 10]


def test_best_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    table = rng.normal(0, 0.3, (300, 12)).round(2)
    table[5:60] = table[4]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in topk.top_matches(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * table.astype(np.float32).astype(np.float64)).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        assert got[q] == sorted(((i, int(s)) for i, s in enumerate(scores) if i != q), key=lambda x: (-x[1], x[0]))[:5]
    assert set(got) == set(range(0, 300, 50))


def test_languages_and_texts_without_letters(spark):
    rows = [(i, words(i, 40, "abcde"), "aa", "s", 0) for i in range(30)] + [(100 + i, words(i, 40, "vwxyz"), "zz", "s", 0) for i in range(30)]
    model = language.train(spark.createDataFrame(rows, DOCS), F.lit(True))
    asked = docs(spark, [*ODD, (10, words(77, 30, "abcde")), (11, words(78, 30, "vwxyz")), (12, "12 !"),
                         (13, words(5, 60, "abcde") + " " + words(6, 30, "vwxyz"))])
    got = {r.doc_id: r for r in language.identify(asked, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 10, 11, 12, 13)] == ["und", "und", "aa", "zz", "und", "aa"]
    assert got[13].languages["zz"] == pytest.approx(1 / 3, abs=0.05)
    assert {10, 11, 13} <= {r.doc_id for r in language.with_known_language(asked, model).collect()}


def test_a_close_relative_does_not_hide_a_further_language():
    # Columns: the main language, a relative that is a little likelier for many words, and one with words of its own.
    scores = np.array([[-5.0, -4.0, -9.0]] * 80 + [[-5.0, -9.0, -9.0]] * 80 + [[-16.0, -16.0, -8.0]] * 9)
    shares = language.proportions(scores, np.ones(len(scores)))
    assert shares[2] == pytest.approx(9 / 169, abs=0.03) and shares[1] == 0


def test_toxic_terms_are_learned_and_found_misspelt(spark):
    rows = [(i, words(i, 30) + (" zonkhead blarg " if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    model = toxicity.train(docs(spark, rows), labels, F.col("doc_id") < 150)
    asked = docs(spark, [*ODD, *rows[150:], (900, "you zonkhad zonkhaed zonkheed")])
    got = {r.doc_id: r.score for r in toxicity.score(asked, model).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(150, 200)) and got[900] > got[1]
    lexicon = toxicity.Lexicon(["zonkhead"])
    assert [lexicon.match(w) for w in ("zonkhead", "zonkhed", "zonkheadx", "zankhead", "zankhed")] == [0, 1, 1, 1, -1]


def test_stems_are_found_misspelt_and_rare_terms_are_learned(spark):
    lexicon = toxicity.Lexicon(["zonkhea*", "blar*"])
    asked = ("zonkheaded", "zonkeading", "zankheads", "xzonkheads", "zankeads", "blurs")
    assert [lexicon.match(w) for w in asked] == [0, 1, 1, 1, -1, -1]
    # Ten of 610 toxic texts are in a language of their own.
    rows = [(i, words(i, 8) + (" zonkhead" if i < 600 else "")) for i in range(3000)] + [(4000 + i, words(i, 20, "uvwxyz") + " qwrtlump") for i in range(10)]
    sample = spark.createDataFrame([(t, int(i < 600 or i >= 4000)) for i, t in rows], "text string, toxic int")
    assert any("qwrtlump".startswith(t.rstrip("*")) for t in toxicity.learn_terms(sample))


def test_benchmark_items_are_found_with_other_numbers(spark):
    item = "A train leaves at 40 km per hour and 40 minutes later another one follows it at twice that speed"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id bigint, text string")
    table = docs(spark, [*ODD, (10, words(1, 30) + ". " + item), (11, item.replace("40", "75")),
                         (12, item.replace("40", "75", 1)), (13, words(2, 90))])
    got = {(r.doc_id, r.item_id): r.n_windows for r in contamination.contaminated(table, benchmark).collect()}
    # In document 12 only one of two equal numbers is exchanged: the eight windows without it are unchanged.
    assert got == {(10, 1): 13, (11, 1): 13, (12, 1): 8}
    assert contamination.without_benchmark(table, benchmark).count() == len(ODD) + 1


def test_benchmark_items_are_found_with_words_added_or_left_out(spark):
    item = words(21, 18) + " Anna " + words(22, 19)
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    parts = item.split()
    table = docs(spark, [(1, " ".join(parts[:19] + ["also"] + parts[19:])), (2, " ".join(parts[:19] + parts[20:])),
                         (3, item.replace("Anna", "Mary Jones")), (4, " ".join(parts[:18])), (5, item.upper())])
    got = {r.doc_id: r.n_windows for r in contamination.contaminated(table, benchmark).collect()}
    assert got == {1: 24, 2: 23, 3: 24, 5: 31}


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = ["What is the capital of France?", "What is 3 + 4 ?", "12 + 7 * 30 - 5 + 11 - 4 + 9 - 2 ="]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    table = docs(spark, [(1, f"{words(1, 9)}. {items[0]} Paris"), (2, items[0].upper()), (3, "What is the capital of Spain?"),
                         (4, "so what is 3 + 4 then"), (5, "what is 3 - 4"), (6, f"{items[2]} 58"), (7, items[2].replace("7", "8"))])
    # In document 7 six of the nine windows of the long sum are unchanged.
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(table, benchmark).collect()} == {(1, 0), (2, 0), (4, 1), (6, 2), (7, 2)}


def test_secrets_have_exact_spans_and_novel_ones_are_added():
    scan = secret_scan.SecretScanner()
    text = "é password = 'hunter2hunter2' AKIAABCDEFGHIJKL token: short"
    assert [text[s:e] for s, _, e in scan.fixed(text)] == ["password = 'hunter2hunter2", "AKIAABCDEFGHIJKL"]
    assert scan.novel("bearer qX7vR2mZ9pLk4TwB8sNd1HfY", []) and not scan.novel("bearer of the number 1111111111111111aaaa", [])


def test_every_candidate_near_a_sensitive_word_is_measured():
    # The keys are random characters made up for the test.
    keys = ["qX7vR2mZ9pLk4TwB8sNd1HfY", "Jc5Wy0GtE3uKa6QxM9bVz2Po", "r8DnS4hLi7FgU1eXk0CqT5Ym"]
    scan = secret_scan.SecretScanner()
    for text, held in ((f'api_keys: ["{keys[0]}", "{keys[1]}", "{keys[2]}"]', keys),
                       (f'token_for_release_pipeline: "{keys[0]}"', keys[:1])):
        assert [text[s:e] for s, _, e in scan.novel(text, scan.fixed(text))] == held


def test_a_secret_behind_several_sensitive_words_has_one_span():
    # The key is random characters made up for the test.
    key, scan = "qX7vR2mZ9pLk4TwB8sNd1HfY", secret_scan.SecretScanner()
    text = f"client_secret_token_{key}"
    assert [text[s:e] for s, _, e in scan.novel(text, [])] == [f"_{key}"]


def test_scanning_long_texts_for_secrets_takes_time_in_proportion():
    scan = secret_scan.SecretScanner()
    def seconds(n):
        text = "token_" * n + " " + f"secret x{'ab1' * 9} password=abcdefgh12 " * (n // 8)
        began = time.process_time()
        scan.novel(text, scan.fixed(text))
        return time.process_time() - began
    seconds(1000)
    assert seconds(80_000) < 8 * seconds(20_000) + 0.1


def test_offsets_stay_right_across_many_matches(spark):
    text = "é 1.2.3.4 " * 1500
    got = pii.personal_data(docs(spark, [(1, text)]), pii.SpanModel()).first().base
    assert [(s.kind, s.start, s.stop) for s in got if s.kind == "ip"] == [("ip", 10 * i + 2, 10 * i + 9) for i in range(1500)]


def test_personal_data_spans(spark):
    text = "é a@b.co_x@y.zz 999.1.2.3.4 1.2.3.4, 4111 1111 1111 1111 +1 (229) 555-4838"
    table = docs(spark, [*ODD, (10, text)])
    got = {r.doc_id: r for r in pii.personal_data(table, pii.SpanModel()).collect()}
    assert [(s.kind, text[s.start:s.stop]) for s in got[10].base] == [
        ("email", "a@b.co"), ("email", "_x@y.zz"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (229) 555-4838")]
    assert got[1].spans == got[5].spans == []


def contacts():
    # Addresses and numbers are made up for the test.
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    return [(i, f"{words(i, 5)} mail {words(i, 1)}@{words(i + 1, 1)}.org or call +1 ({digits(3)}) {digits(3)}-{digits(4)} "
                f"{words(i, 3)} on 20{digits(2)}/1{digits(1)}/2{digits(1)} for {digits(3)}.{digits(2)} {words(i, 3)} @ {words(i, 2)}") for i in range(400)]


def test_loosely_written_personal_data_is_reported(spark):
    model = pii.train(docs(spark, contacts()))
    text = "mail jane (at) example (dot) org or call 1 (229) 555-4838, ssn 219-09-9999 on 2021/12/24 for 120.50"
    found = pii.personal_data(docs(spark, [(1, text)]), model).first()
    assert not found.base and [text[s.start:s.stop] for s in found.spans] == [
        "jane (at) example (dot) org", "1 (229) 555-4838", "219-09-9999"]


def test_personal_data_is_learnt_from_every_document(spark):
    # All that there is to learn stands in one of very many documents.
    text = "\n".join(t for _, t in contacts())
    table = spark.range(400_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, text).otherwise("").alias("text"))
    assert pii.train(table).trees


def test_empty_tables_give_empty_results(spark, tokenizer_file):
    none = docs(spark, [(1, "x")]).where("false")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    results = [simhash.near_duplicates(none), line_dedup.line_digests(none), bpe.encode_and_decode(none, tokenizer_file),
               language.identify(none, language.train(none, F.lit(True))), secret_scan.secrets(none), pii.personal_data(none),
               toxicity.score(none, toxicity.train(none, labels, F.lit(True))), topk.top_matches(vectors, vectors),
               contamination.contaminated(none, none.select(F.col("doc_id").alias("item_id"), "text"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_clashing_extra_columns_pass_through(spark):
    table = docs(spark, [(i, words(i, 20)) for i in range(3)]).selectExpr(
        "*", "1 AS fingerprint", "2 AS score", "3 AS lines", "4 AS kept", "5 AS doc", "6 AS ids")
    benchmark = spark.createDataFrame([(1, "none of these words")], "item_id bigint, text string")
    for stage in (simhash.drop_near_duplicates, line_dedup.without_shared_lines, lambda d: contamination.without_benchmark(d, benchmark)):
        out = stage(table)
        assert out.columns == table.columns and out.count() == 3 and out.first().doc == 5
