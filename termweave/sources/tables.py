"""Readers for the line tables a data folder holds, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_LINES_SCHEMA = "file_name string, byte_offset bigint, arrived_at timestamp, line string"
COUNT_LINES_SCHEMA = "file_name string, byte_offset bigint, line string"
INDEX_LINES_SCHEMA = "file_name string, byte_offset bigint, line string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Scans with at most this many splits count as small: each split is at most
# spark.sql.files.maxPartitionBytes, so spreading them costs little.
SPREAD_MAX_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan over the cluster before heavy per-row work.

    A scan with only a few splits (one small row group, one file) is dealt
    round-robin so tokenizing is not left to a handful of tasks.  Large
    inputs arrive in many splits and are never reshuffled, even on a cluster
    with more cores than splits."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n = df.rdd.getNumPartitions()
    if n < cores and n <= SPREAD_MAX_SPLITS:
        return df.repartition(cores)
    return df


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines: (file_name, byte_offset, arrived_at, line)."""
    return read_table(spark, data_dir, "post_lines")


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of saved term-count folders: (file_name, byte_offset, line)."""
    return read_table(spark, data_dir, "count_lines")


def index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of saved index folders: (file_name, byte_offset, line)."""
    return read_table(spark, data_dir, "index_lines")


def stopword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of stop-word files: (list_name, line_no, line)."""
    return read_table(spark, data_dir, "stopword_lines")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headwords for stemming: (word)."""
    return read_table(spark, data_dir, "lexicon")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as (doc_id, text)."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files (a file, folder or glob) as lines, with no header or
    quoting: (file_name, byte_offset, arrived_at, line).

    The text source does not expose byte offsets, so ``byte_offset`` is null;
    a file's modification time stands for its arrival time."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("byte_offset"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )
