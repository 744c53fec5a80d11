"""The corpus operators applied to a data folder: each job takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.llm import (bpe, contamination, fill_middle, filter_audit, language, line_dedup, ngram_model, pii,
                           secret_scan, simhash, token_blocks, topk, toxicity)
from forecheck.llm.rows import fold
from forecheck.session import run_folder
from forecheck.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def token_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as packed blocks and return where each document lies, read back from them."""
    path = f"{run_folder(spark, 'token_blocks')}/blocks"
    token_blocks.write_blocks(read_table(spark, folder, "documents"), path, _tokenizer())
    return token_blocks.block_digests(spark, path)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document are shared by many, and a digest of what is left."""
    return line_dedup.line_digests(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), _tokenizer())


def best_vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out)
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    return language.identify(docs, language.train(docs, ~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the part of it that they hold."""
    found = contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "n_windows", "share")


def _span_text(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, a digest of their spans, and all spans."""
    found = secret_scan.secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", *[_count("base", k) for k in secret_scan.KINDS],
                        F.sha2(_span_text("base"), 256).alias("base_sha256"), _span_text("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict patterns, a digest of their spans, and all spans."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *[_count("base", k) for k in pii.KINDS],
                        F.sha2(_span_text("base"), 256).alias("base_sha256"), _span_text("spans").alias("spans"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of the original restored from it."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return fill_middle.restore(made).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(F.encode("restored", "UTF-8"), 256).alias("restored_sha256"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents, step by step in every order."""
    failures = filter_audit.failed_filters(read_table(spark, folder, "documents"), F.col("lang"))
    return filter_audit.audit(failures, read_table(spark, folder, "labels"))


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents is held out from learning."""
    docs, held_out = read_table(spark, folder, "documents"), F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    scores = ngram_model.log_probabilities(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language the labelled ones teach; columns stay as they are."""
    return language.with_known_language(docs, language.train(docs, fold("doc_id", 4) != 2))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that ten or more documents share; the documents stay, and n_chars follows the text."""
    return line_dedup.without_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    return contamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def tokens_of_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their number and digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(docs, _tokenizer(), ["ids"])
