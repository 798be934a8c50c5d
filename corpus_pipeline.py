"""From raw documents to packed training sequences, one stage at a time.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and
read back as the next stage's documents. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlens.llm import exact_dedup, language, near_duplicates, packing, passage_dedup
from convlens.llm.queries import rank_lines
from convlens.llm.storage import stored


def clear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, and those that fit two languages equally well."""
    return language.with_clear_language(docs, language.fit_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each passage only in its first document, and drop documents that have no word left."""
    cut = passage_dedup.without_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2048."""
    return packing.pack_examples(docs, rank_lines(), end_id=1)


STAGES = [
    ("language", clear_language),
    ("exact copies", distinct_texts),
    ("near duplicates", distinct_contents),
    ("repeated passages", first_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
