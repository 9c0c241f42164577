"""From raw documents to packed training windows, stage by stage.

Each stage reads what the one before it kept and is written as a Parquet table,
so a run that stops can go on from the last table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.llm.exact_dedup import drop_exact_copies
from termweave.llm.language import is_held_out, keep_known_languages
from termweave.llm.packing import pack_documents
from termweave.llm.quality import keep_good_documents
from termweave.llm.simhash import drop_near_copies
from termweave.llm.tokenizing import tokenizer_file
from termweave.session import fresh_path
from termweave.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter or in none of the labelled languages."""
    return keep_known_languages(docs, read_table(spark, sf_dir, "documents").where(~is_held_out()))


def check_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return keep_good_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return drop_near_copies(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents left into training windows."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("quality", check_quality),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
