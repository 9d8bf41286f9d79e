"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import audit, compression, html, language, leaks, licences, mixing, neardup, quality, repeats, tokens
from flightdeck.workspace import read_table


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that gives away a benchmark item, with the item."""
    items = leaks.as_questions(read_table(spark, tables, "benchmark"))
    return leaks.find_leaks(read_table(spark, tables, "documents"), items)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in a mix of all sources."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    mixed = mixing.mix(docs, size=F.col("chars"))
    return mixed.select("row.doc_id", "row.source", "slot", "block", "start")


def token_counts(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary file defaults to one in the folder ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = tokens.count_tokens(tokens.read_vocabulary(path), "text")
    return read_table(spark, tables, "documents").select("doc_id", counted.alias("n_tokens"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_on(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.detect(model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", html.extract("html").alias("main"))
    return pages.select("page_id", "url", "main.*")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of which three-word runs agree to 85 per cent."""
    return neardup.near_duplicates(read_table(spark, tables, "documents"), size=3, percent=85)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", quality.judge(quality.fit_on(docs), "text").alias("q")).select("doc_id", "q.*")


def compression_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word statistics, compression ratios and verdict of every document."""
    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", compression.check("text").alias("c")).select("doc_id", "c.*")


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.find_notices(read_table(spark, tables, "documents"))


def passage_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stand in runs of 13 which an earlier document has, and a digest of the rest."""
    cleaned = repeats.drop_repeats(read_table(spark, tables, "documents"), size=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five filters removes from the documents of each language, in every order."""
    return audit.audit_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
