"""Stop-word lists: one word per line, '#' comments and blank lines skipped."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import DEFAULT_STOP_WORDS

# Leading and trailing characters up to U+0020 (spaces, tabs, controls) are
# trimmed from a word, as a Java String.trim does.
_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def read_stopwords(lines: DataFrame) -> DataFrame:
    """Distinct (list_name, word) of stop-word lines (list_name, line_no, line)."""
    word = F.regexp_replace(F.col("line"), _TRIM, "")
    return (
        lines.where(~F.col("line").startswith("#"))
        .select("list_name", word.alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def read_stopword_files(spark: SparkSession, path: str) -> DataFrame:
    """Stop-word text files as lines, the list named after its file."""
    raw = spark.read.text(path).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^([^.]*)", 1).alias("list_name"),
        F.col("value").alias("line"),
    )
    return raw


def default_stop_words(spark: SparkSession) -> DataFrame:
    """The 33 default English stop words as a ``word`` table."""
    return spark.createDataFrame([(w,) for w in DEFAULT_STOP_WORDS], "word string")


def stop_list(
    spark: SparkSession,
    source: DataFrame | str | None,
    list_name: str | None = None,
    fallback: bool = True,
) -> DataFrame:
    """The words of one list as a single ``word`` column.

    ``source`` is a frame of stop-word lines, a path to list files, or None.
    When the list cannot be read, the 33 default words replace it with a
    warning if ``fallback`` is set; otherwise the error is raised."""
    try:
        if source is None:
            raise FileNotFoundError("no stop-word list given")
        lines = read_stopword_files(spark, source) if isinstance(source, str) else source
        words = read_stopwords(lines)
        if list_name is not None:
            words = words.where(F.col("list_name") == list_name)
        return words.select("word").distinct()
    except Exception as exc:  # an unreadable list
        if not fallback:
            raise
        warnings.warn(
            f"stop-word list unreadable ({exc}); using the {len(DEFAULT_STOP_WORDS)} default words instead",
            stacklevel=2,
        )
        return default_stop_words(spark)
