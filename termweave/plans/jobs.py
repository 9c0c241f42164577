"""The two index jobs, end to end.

Job A (``build_index``): feed lines to a text index in one pass, analysing
with default stop words on surface forms, then stemming.

Job B (``build_term_counts`` then ``index_from_term_counts``): feed lines to
saved term counts, analysing with stems first and a custom stop list, then
an index built from the saved counts alone; only documents above the id
threshold survive the second step and every entry ends with ';'.

Each job has a DataFrame form (for composition and tests) and a ``run_*``
form taking folders, for spark-submit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.fields import ID_THRESHOLD, as_long
from termweave.functions.text import DEFAULT_STOP_WORDS
from termweave.operators.analysis import MAX_BROADCAST_ROWS, ready_stems, stem_terms
from termweave.operators.postings import count_terms, index_text
from termweave.plans import sql_parts
from termweave.plans.common import post_terms, terms_stem_then_stop, terms_stop_then_stem
from termweave.plans.timeline import index_by_day
from termweave.session import bounded_broadcast, fresh_path
from termweave.sources import feed, tables
from termweave.sources.counts import rejected_count_lines, valid_counts, validate_term_counts
from termweave.sources.sinks import read_index, write_index, write_index_by_day, write_term_counts
from termweave.sources.stopwords import stop_list


def index_from_lines(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Job A on feed lines: (term, postings) with 'doc_id:tf' joined by ';'."""
    return index_text(count_terms(terms_stop_then_stem(lines, lexicon)))


def term_counts_from_lines(lines: DataFrame, stop_words: DataFrame | None, lexicon: DataFrame) -> DataFrame:
    """Job B1 on feed lines: (term, doc_id, tf), small doc ids kept."""
    return count_terms(terms_stem_then_stop(lines, stop_words, lexicon))


def index_from_count_lines(count_lines: DataFrame) -> DataFrame:
    """Job B2 on saved count lines: (term, postings), each entry followed by ';'."""
    return index_text(validate_term_counts(count_lines), trailing=True)


def stemming_source(spark: SparkSession, lexicon_path: str | None, stems_path: str | None) -> DataFrame:
    """What terms are stemmed with: a lexicon's suffix rules, or a ready (term, stem) table."""
    return ready_stems(spark.read.parquet(stems_path)) if stems_path else spark.read.parquet(lexicon_path)


def run_build_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    lexicon_path: str | None = None,
    stems_path: str | None = None,
    shards: int | None = None,
) -> None:
    """Job A: read feed text files, write ``term TAB postings`` lines in ``shards`` files."""
    lines = tables.read_text_lines(spark, input_path)
    write_index(index_from_lines(lines, stemming_source(spark, lexicon_path, stems_path)), output_path, shards)


def run_build_daily_index(
    spark: SparkSession, input_path: str, output_path: str, lexicon_path: str | None = None, stems_path: str | None = None
) -> None:
    """Job A by creation day: ``term TAB postings`` lines in a folder for each day."""
    lines = tables.read_text_lines(spark, input_path)
    write_index_by_day(index_by_day(lines, stemming_source(spark, lexicon_path, stems_path)), output_path)


def run_build_term_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    lexicon_path: str | None,
    stopwords_path: str | None,
    list_name: str | None = None,
    stems_path: str | None = None,
    shards: int | None = None,
) -> None:
    """Job B1: read feed text files, write sorted ``term TAB doc_id TAB tf``
    lines; an unreadable stop list falls back to the default one with a warning."""
    lines = tables.read_text_lines(spark, input_path)
    stops = stop_list(spark, stopwords_path, list_name, fallback=True)
    counts = term_counts_from_lines(lines, stops, stemming_source(spark, lexicon_path, stems_path))
    write_term_counts(counts, output_path, shards)


def run_index_from_term_counts(
    spark: SparkSession, counts_path: str, output_path: str, shards: int | None = None
) -> None:
    """Job B2: read saved count files, drop invalid lines, write the index."""
    write_index(index_from_count_lines(tables.read_text_lines(spark, counts_path)), output_path, shards)


def staged_index(
    spark: SparkSession,
    lines: DataFrame,
    stop_words: DataFrame | None,
    lexicon: DataFrame,
    temp_path: str | None,
    shards: int | None = None,
) -> DataFrame:
    """Job B: counts saved to ``temp_path``, the index built from them only;
    without a path the two steps form one plan with no saved counts."""
    counts = term_counts_from_lines(lines, stop_words, lexicon)
    if temp_path is None:
        return index_text(valid_counts(counts), trailing=True)
    write_term_counts(counts, temp_path, shards)
    return index_from_count_lines(tables.read_text_lines(spark, temp_path))


def run_build_index_staged(
    spark: SparkSession,
    input_path: str,
    temp_path: str,
    output_path: str,
    lexicon_path: str | None,
    stopwords_path: str | None,
    list_name: str | None = None,
    stems_path: str | None = None,
    shards: int | None = None,
) -> None:
    """Job B with folders: input, temporary counts and output."""
    lines = tables.read_text_lines(spark, input_path)
    stops = stop_list(spark, stopwords_path, list_name, fallback=True)
    index = staged_index(spark, lines, stops, stemming_source(spark, lexicon_path, stems_path), temp_path, shards)
    write_index(index, output_path, shards)


# Queries over a data folder of line tables.


def _main_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_list(spark, tables.stopword_lines(spark, data_dir), "main", fallback=False)


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job A over the post_lines table."""
    return index_from_lines(tables.post_lines(spark, data_dir), tables.lexicon(spark, data_dir))


def build_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job B1 over post_lines with the 'main' stop list."""
    return term_counts_from_lines(
        tables.post_lines(spark, data_dir), _main_list(spark, data_dir), tables.lexicon(spark, data_dir)
    )


def build_term_counts_default_stops(spark: SparkSession, data_dir: str, stopwords_path: str | None = None) -> DataFrame:
    """Job B1 when the stop list cannot be read: the default words replace it."""
    stops = stop_list(spark, stopwords_path, fallback=True)
    return term_counts_from_lines(tables.post_lines(spark, data_dir), stops, tables.lexicon(spark, data_dir))


def index_from_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job B2 over the count_lines table."""
    return index_from_count_lines(tables.count_lines(spark, data_dir))


def build_index_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job B over post_lines, through a term-count folder in the shared scratch area."""
    return staged_index(
        spark,
        tables.post_lines(spark, data_dir),
        _main_list(spark, data_dir),
        tables.lexicon(spark, data_dir),
        fresh_path(spark, "term-counts"),
    )


def written_index(index: DataFrame, path: str, shards: int) -> DataFrame:
    """Write an index in exactly ``shards`` files and read its (term, postings) back."""
    write_index(index, path, shards)
    return read_index(index.sparkSession, path)


def shard_index_by_term(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The index of the saved counts, written in ``shards`` files, each term in one of them."""
    index = index_from_count_lines(tables.count_lines(spark, data_dir))
    return written_index(index, fresh_path(spark, "index"), shards)


def build_index_given_stems(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Job A over post_lines with stems from a ready table, written in ``shards`` files."""
    stems = ready_stems(tables.read_table(spark, data_dir, "stem_pairs"))
    return written_index(index_from_lines(tables.post_lines(spark, data_dir), stems), fresh_path(spark, "index"), shards)


def build_index_staged_given_stems(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Job B over post_lines with stems from a ready table, counts and index in ``shards`` files each."""
    stems = ready_stems(tables.read_table(spark, data_dir, "stem_pairs"))
    lines, stops = tables.post_lines(spark, data_dir), _main_list(spark, data_dir)
    index = staged_index(spark, lines, stops, stems, fresh_path(spark, "term-counts"), shards)
    return written_index(index, fresh_path(spark, "index"), shards)


def variant_diff(lines: DataFrame, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(term, doc_id, tf_a, tf_b) where job A's and job B's counts differ.

    Both analyses share tokens, case folding and stems, so one pass counts
    each (stem, doc_id) twice with conditions: job A keeps a token whose
    surface form is not a default stop word, job B one whose stem is not in
    its list and whose document is above the id threshold."""
    terms = post_terms(lines).withColumn("surface", F.col("term"))
    stemmed = stem_terms(terms, lexicon)
    stops = bounded_broadcast(
        stop_words.select(F.col("word").alias("_stop")).distinct(), MAX_BROADCAST_ROWS, "stop list"
    )
    marked = stemmed.join(stops, F.col("term") == F.col("_stop"), "left")
    in_a = ~F.col("surface").isin(DEFAULT_STOP_WORDS)
    in_b = F.col("_stop").isNull() & F.coalesce(as_long(F.col("doc_id")) > ID_THRESHOLD, F.lit(False))
    g = marked.groupBy("term", "doc_id").agg(
        F.count_if(in_a).cast("bigint").alias("tf_a"), F.count_if(in_b).cast("bigint").alias("tf_b")
    )
    return g.where(F.col("tf_a") != F.col("tf_b"))


def index_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, doc_id, tf_a, tf_b) where job A's and job B's counts differ."""
    return variant_diff(tables.post_lines(spark, data_dir), _main_list(spark, data_dir), tables.lexicon(spark, data_dir))


__all__ = [
    "build_index",
    "build_index_given_stems",
    "build_index_staged",
    "build_index_staged_given_stems",
    "build_term_counts",
    "build_term_counts_default_stops",
    "index_from_count_lines",
    "index_from_lines",
    "index_from_term_counts",
    "index_variant_diff",
    "run_build_daily_index",
    "run_build_index",
    "run_build_index_staged",
    "run_build_term_counts",
    "run_index_from_term_counts",
    "shard_index_by_term",
    "staged_index",
    "term_counts_from_lines",
]


# Reference SQL (DuckDB) for the job queries.
_COUNTS_A = sql_parts.chain_a() + ",\ncounts_a AS (SELECT term, doc_id, count(*) AS tf FROM terms_a GROUP BY term, doc_id)"
_COUNTS_B = sql_parts.chain_b() + ",\ncounts_b AS (SELECT term, doc_id, count(*) AS tf FROM terms_b GROUP BY term, doc_id)"

FEED_INDEX_SQL = (
    _COUNTS_A
    + "\nSELECT term, string_agg(doc_id || ':' || tf, ';' ORDER BY tf DESC, doc_id) AS postings FROM counts_a GROUP BY term"
)
FEED_TERM_COUNTS_SQL = _COUNTS_B + "\nSELECT term, doc_id, tf FROM counts_b"
FEED_TERM_COUNTS_DEFAULT_STOPS_SQL = (
    sql_parts.chain_b(stops="default")
    + "\nSELECT term, doc_id, count(*) AS tf FROM terms_b GROUP BY term, doc_id"
)
SAVED_COUNTS_INDEX_SQL = (
    "WITH "
    + sql_parts.COUNT_CTES.strip()
    + "\nSELECT term, string_agg(doc_id || ':' || tf || ';', '' ORDER BY tf DESC, doc_id) AS postings"
    + "\nFROM count_valid GROUP BY term"
)
STAGED_INDEX_SQL = (
    _COUNTS_B
    + "\nSELECT term, string_agg(doc_id || ':' || tf || ';', '' ORDER BY tf DESC, doc_id) AS postings"
    + "\nFROM counts_b WHERE TRY_CAST(doc_id AS BIGINT) > 100000 GROUP BY term"
)
INDEX_VARIANT_DIFF_SQL = (
    sql_parts.chains_a_and_b()
    + """,
counts_a AS (SELECT term, doc_id, count(*) AS tf FROM terms_a GROUP BY term, doc_id),
counts_b AS (SELECT term, doc_id, count(*) AS tf FROM terms_b
             WHERE TRY_CAST(doc_id AS BIGINT) > 100000 GROUP BY term, doc_id)
SELECT term, doc_id, coalesce(a.tf, 0) AS tf_a, coalesce(b.tf, 0) AS tf_b
FROM counts_a a FULL OUTER JOIN counts_b b USING (term, doc_id)
WHERE coalesce(a.tf, 0) <> coalesce(b.tf, 0)"""
)


def run_validate_feed(spark: SparkSession, input_path: str, clean_path: str, quarantine_path: str) -> None:
    """Split feed text files into a clean table of six-field posts and a
    quarantine table of rejected lines with the first rule they fail."""
    lines = tables.read_text_lines(spark, input_path)
    feed.accepted_posts(lines, extra=("arrived_at",)).write.mode("errorifexists").parquet(clean_path)
    feed.rejected_lines(lines).write.mode("errorifexists").parquet(quarantine_path)


def run_quarantine_counts(spark: SparkSession, counts_path: str, quarantine_path: str) -> None:
    """Write the saved-count lines an index build would drop, with their reason."""
    lines = tables.read_text_lines(spark, counts_path)
    rejected_count_lines(lines, keep_line=True).write.mode("errorifexists").parquet(quarantine_path)
