"""From raw documents to token ids for language-model training.

Every stage takes the documents that the one before it kept. Its result is written to
shared storage and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import bpe, decontamination, inputs, language, near_duplicates, quality


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents in which one language has at least half of the text."""
    found = docs.select(F.struct("*").alias("row"), language.identify(F.col("text"), language.learned(docs)).alias("found"))
    return found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= 0.5)).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that no quality rule rejects; rules are learned from ``labels``."""
    rules = quality.learn(docs, inputs.read(spark, base, "labels"))
    return quality.judged(docs.select(F.struct("*").alias("row"), "text"), rules).where("quality.rule = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by a number of their own, so those without an id, or with the id of
    another text, are kept as well.
    """
    rows = inputs.stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    kept = near_duplicates.groups(rows.select(F.col("number").alias("doc_id"), "row.text")).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias("number")), "number", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that hold no item of ``benchmark``."""
    items = inputs.read(spark, base, "benchmark")
    return docs.where(decontamination.leaked(F.col("text"), items) == 0)


def encode_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document: doc_id, lang, source, n_tokens, ids."""
    return bpe.encoded(docs.select("doc_id", "lang", "source", "text"), inputs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_text),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``base``."""
    docs = inputs.read(spark, base, "documents")
    for name, stage in STAGES:
        docs = inputs.stored(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
