"""From raw documents to an ordered training corpus.

Each stage takes the documents that the one before kept and returns those it keeps
itself; the last one also puts them into training order. ``run`` applies all of them to
the table ``documents`` of a folder, writing the result of each stage to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import language, leaks, mixing, neardup, quality
from flightdeck.llm.staging import staged
from flightdeck.workspace import read_table

#: Least share of the winning language in the scores of all.
LEAST_LANGUAGE_SCORE = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all of them, does not reject."""
    return docs.where(quality.judge(quality.fit_on(docs), "text")["kept"])


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that can be told; all of them if none has a language label to learn from."""
    model = language.fit_on(docs)
    if not model.languages:
        return docs
    found = language.detect(model, "text")
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group, and one row of each document; rows without an id stay."""
    kept = neardup.near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id")
    firsts = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return firsts.unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that give away no item of the table ``benchmark``."""
    items = leaks.as_questions(read_table(spark, tables, "benchmark"))
    return docs.where(F.size(leaks.leaks_in("text", items)) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents in training order, with their slot in the mix of sources as ``mix_slot``."""
    mixed = mixing.mix(docs.drop("mix_slot")).repartitionByRange("slot", "start").sortWithinPartitions("slot", "start")
    return mixed.select("row.*", F.col("slot").alias("mix_slot"))


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The ordered corpus made from the table ``documents`` in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), f"corpus_{name}")
    return docs
