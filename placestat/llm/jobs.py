"""One job per operator: (spark, folder) to the operator's result over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.bpe import encode_texts, read_vocabulary
from placestat.llm.columns import in_part
from placestat.llm.decontaminate import find_benchmark
from placestat.llm.language import identify_languages
from placestat.llm.licences import scan_licences
from placestat.llm.page_text import extract_text
from placestat.llm.repeats import remove_repeats
from placestat.llm.simhash import near_duplicates
from placestat.llm.token_counts import count_tokens
from placestat.llm.toxicity import score_toxicity
from placestat.llm.urls import Rule, judge_urls
from placestat.llm.vectors import near_vectors
from placestat.llm.whitening import whiten

URL_RULES = (Rule("org", "/", True), Rule("example.org", "/es/", False), Rule("example.org", "/en/1", False),
             Rule("com", "/fr/", True), Rule("com", "/de/", False))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents whose crc32 leaves 0, 1 or 3 modulo 4."""
    docs = table(spark, folder, "documents")
    held_out = in_part("doc_id", 4, 2)
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences each document names: places of the exact phrases, and the labels of all notices found."""
    found = scan_licences(table(spark, folder, "documents"))
    exact = F.filter("found", lambda x: x["exact"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform(exact, lambda x: x["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["similarity"])), F.lit(0.0)).alias("score"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    `vocabulary` is a tokenizer file; by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(table(spark, folder, "documents"), read_vocabulary(spark, path), keep_ids=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages")
    return extract_text(pages, keep=["url"]).select("page_id", "url", "text", "n_chars")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near copies."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents whose crc32 leaves 0 or 2 modulo 3."""
    docs = table(spark, folder, "documents")
    held_out = in_part("doc_id", 3, 1)
    labels = table(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    found = score_toxicity(docs, labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item, with the item and its coverage."""
    found = find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", "n_words")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each web page, by URL_RULES and by the company its host keeps."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings: links, component and whether the vector stays."""
    found = near_vectors(table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has too."""
    return remove_repeats(table(spark, folder, "documents"), size=50, keep_text=False)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens.

    `vocabulary` is a tokenizer file; by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = count_tokens(table(spark, folder, "documents"), read_vocabulary(spark, path))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 directions in which they vary most, with variance 1 in each."""
    return whiten(table(spark, folder, "embeddings"), components=32)
