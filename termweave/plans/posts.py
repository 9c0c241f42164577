"""Queries over feed lines: parsing, validation, quarantine, token streams,
analysis chains, stemming vocabulary and stop-word tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.fields import created_at
from termweave.operators import analysis
from termweave.operators.analysis import MAX_BROADCAST_ROWS, stem_terms, tokenize
from termweave.operators.analysis import stem_vocabulary as _stem_vocabulary
from termweave.operators.kstem import kstem_vocabulary as _kstem_vocabulary
from termweave.plans import sql_parts
from termweave.plans.common import post_terms, post_tokens, terms_stem_then_stop, terms_stop_then_stem
from termweave.session import bounded_broadcast
from termweave.sources import feed, tables
from termweave.sources.stopwords import read_stopwords as _read_stopwords
from termweave.sources.stopwords import stop_list


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.post_lines(spark, data_dir)


def _main(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_list(spark, tables.stopword_lines(spark, data_dir), "main", fallback=False)


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines with exactly six fields, split into the post fields."""
    return feed.parse_posts(_lines(spark, data_dir))


def validate_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with accepted and the first failed rule."""
    return feed.validate_post_lines(_lines(spark, data_dir))


def rejected_lines_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines counted per file and reason."""
    return feed.rejected_lines_by_reason(_lines(spark, data_dir))


def file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, accepted, rejected, bytes and arrival time."""
    return feed.file_ingest_summary(_lines(spark, data_dir))


def filter_numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed posts whose doc_id and author_id are ASCII digit runs."""
    return feed.filter_numeric_ids(feed.parse_posts(_lines(spark, data_dir)))


def filter_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed posts whose author id, as a 64-bit number, is above 100000."""
    return feed.filter_authors(feed.parse_posts(_lines(spark, data_dir)))


def select_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the index jobs analyse: doc_id and text of every accepted line.

    Repeated and edited lines of a document stay rows of their own."""
    return feed.select_documents(feed.accepted_posts(_lines(spark, data_dir)))


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every stop-word list."""
    return _read_stopwords(tables.stopword_lines(spark, data_dir))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of accepted feed lines with their position in the text."""
    return post_tokens(_lines(spark, data_dir))


def analyze_stop_then_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first job's analysis of accepted lines, one row per kept token."""
    return terms_stop_then_stem(_lines(spark, data_dir), tables.lexicon(spark, data_dir))


def analyze_stem_then_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second job's analysis with the 'main' stop list, one row per kept token."""
    return terms_stem_then_stop(_lines(spark, data_dir), _main(spark, data_dir), tables.lexicon(spark, data_dir))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct lower-cased post term with its stem and a changed flag."""
    return _stem_vocabulary(post_terms(_lines(spark, data_dir)), tables.lexicon(spark, data_dir))


def kstem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct lower-cased post term with its Krovetz-style stem."""
    return _kstem_vocabulary(post_terms(_lines(spark, data_dir)), tables.lexicon(spark, data_dir))


def stopword_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (list_name, word): tokens equal to the word before and after stemming."""
    words = _read_stopwords(tables.stopword_lines(spark, data_dir))
    lexicon = tables.lexicon(spark, data_dir)
    # Count each surface term once, then stem the vocabulary, not every token.
    surface = post_terms(_lines(spark, data_dir)).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    stemmed = stem_terms(surface.withColumn("surface_term", F.col("term")), lexicon)
    small = bounded_broadcast(words.select("word").distinct(), MAX_BROADCAST_ROWS, "stop lists")
    n_surface = surface.join(small, F.col("term") == F.col("word")).select("word", F.col("n").alias("n_surface"))
    n_stemmed = (
        stemmed.join(small, F.col("term") == F.col("word"))
        .groupBy("word")
        .agg(F.sum("n").alias("n_stemmed"))
    )
    return (
        words.join(n_surface, "word", "left")
        .join(n_stemmed, "word", "left")
        .select(
            "list_name",
            "word",
            F.coalesce("n_surface", F.lit(0)).cast("bigint").alias("n_surface"),
            F.coalesce("n_stemmed", F.lit(0)).cast("bigint").alias("n_stemmed"),
        )
    )


def duplicate_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document ids on two or more accepted lines, re-delivered or changed."""
    posts = feed.accepted_posts(_lines(spark, data_dir), extra=("arrived_at",))
    # Digests stand for the texts, so no text is shuffled or copied.
    seen = posts.groupBy("doc_id", "file_name", F.unhex(F.sha2("text", 256)).alias("digest")).agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    )
    g = seen.groupBy("doc_id").agg(
        F.sum("n").alias("n_lines"),
        F.count_distinct("digest").alias("n_texts"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("first").alias("first_arrived"),
        F.max("last").alias("last_arrived"),
    )
    return g.where(F.col("n_lines") >= 2)


def late_post_lines(spark: SparkSession, data_dir: str, max_delay_seconds: int = 86400) -> DataFrame:
    """Accepted lines that arrived more than a day after their post was created."""
    posts = feed.accepted_posts(_lines(spark, data_dir), extra=("arrived_at",))
    c = posts.select("file_name", "byte_offset", "doc_id", created_at(F.col("doc_id")).alias("created"), "arrived_at")
    delay = F.unix_micros("arrived_at") - F.unix_micros("created")
    return c.where(
        F.col("created").isNotNull() & F.col("arrived_at").isNotNull() & (delay > max_delay_seconds * 1_000_000)
    ).select(
        "file_name",
        "byte_offset",
        "doc_id",
        "created",
        "arrived_at",
        F.floor(delay / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


_VERSION_FLOOR = "0001-01-01 00:00:00"


def _version(arrived_at: str = "arrived_at"):
    """Order of versions of one document: latest arrival (none lowest), then
    file name, then offset."""
    return F.struct(
        F.coalesce(arrived_at, F.lit(_VERSION_FLOOR).cast("timestamp")).alias("a"),
        F.col("file_name"),
        F.col("byte_offset"),
    )


def newest_version_counts(lines: DataFrame, stop_words: DataFrame | None, lexicon: DataFrame) -> DataFrame:
    """Second-job term counts of the newest line of each doc_id, tagged with
    that line's version: (term, doc_id, tf, arrived_at, file_name, byte_offset).

    A document also has one row with a null term and tf 0, which tells of its
    newest version even if no term of it is left."""
    posts = feed.accepted_posts(tables.spread(lines), extra=("arrived_at",))
    latest = posts.groupBy("doc_id").agg(
        F.max_by(F.struct("file_name", "byte_offset", "arrived_at", "text"), _version()).alias("l")
    )
    newest = latest.select("doc_id", "l.*")
    tokens = tokenize(newest, text="text", keep=("doc_id", "arrived_at", "file_name", "byte_offset"))
    terms = analysis.analyze_stem_then_stop(tokens, stop_words, lexicon)
    counts = terms.groupBy("term", "doc_id", "arrived_at", "file_name", "byte_offset").agg(
        F.count(F.lit(1)).alias("tf")
    )
    versions = newest.select("doc_id", "arrived_at", "file_name", "byte_offset", F.lit(0).cast("bigint").alias("tf"))
    return counts.unionByName(versions.withColumn("term", F.lit(None).cast("string")))


def replace_document_counts(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge version-tagged counts by document: the newer version of a
    doc_id replaces every stored row of it, so terms it no longer has go."""
    if stored is None:
        return incoming
    both = stored.unionByName(incoming).withColumn("_v", _version())
    newest = both.withColumn("_newest", F.max("_v").over(Window.partitionBy("doc_id")))
    return newest.where(F.col("_v") == F.col("_newest")).drop("_v", "_newest")


def upsert_post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts where only the newest version of each document counts."""
    counts = newest_version_counts(_lines(spark, data_dir), _main(spark, data_dir), tables.lexicon(spark, data_dir))
    return counts.where(F.col("term").isNotNull()).select("term", "doc_id", "tf")


# Reference SQL (DuckDB) for the feed queries.
_FEED = "WITH " + sql_parts.FEED_CTES.strip()
POST_FIELDS_SQL = (
    _FEED
    + "\nSELECT file_name, byte_offset, f[1] AS doc_id, f[2] AS author_id, f[3] AS screen_name,"
    + " f[4] AS display_name, f[5] AS text, f[6] AS entities FROM split_lines WHERE len(f) = 6"
)
LINE_VALIDATION_SQL = _FEED + "\nSELECT file_name, byte_offset, reason IS NULL AS accepted, reason FROM classified"
REJECTS_BY_REASON_SQL = (
    _FEED + "\nSELECT file_name, reason, count(*) AS n_lines FROM classified WHERE reason IS NOT NULL GROUP BY ALL"
)
FILE_INGEST_SQL = (
    _FEED
    + """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected, sum(strlen(line) + 1) AS n_bytes,
       timezone('UTC', max(arrived_at)) AS arrived_at
FROM classified GROUP BY file_name"""
)
NUMERIC_ID_POSTS_SQL = (
    f"SELECT * FROM ({POST_FIELDS_SQL})"
    " WHERE regexp_full_match(doc_id, '[0-9]+') AND regexp_full_match(author_id, '[0-9]+')"
)
AUTHOR_FILTERED_POSTS_SQL = (
    f"SELECT * FROM ({POST_FIELDS_SQL}) WHERE regexp_full_match(author_id, '[0-9]+')"
    " AND TRY_CAST(author_id AS BIGINT) > 100000"
)
POST_DOCUMENTS_SQL = f"{_FEED}\nSELECT doc_id, text FROM accepted"
STOP_WORDS_SQL = "WITH " + sql_parts.STOP_LIST_CTES.strip() + "\nSELECT list_name, word FROM stop_words_nonempty"
POST_TOKENS_SQL = (
    _FEED
    + ","
    + sql_parts.tokens_cte("post_tokens", "accepted", "file_name, byte_offset, doc_id")
    + "\nSELECT file_name, byte_offset, pos, doc_id, token FROM post_tokens"
)
TERMS_STOP_THEN_STEM_SQL = sql_parts.chain_a() + "\nSELECT file_name, byte_offset, pos, doc_id, term FROM terms_a"
TERMS_STEM_THEN_STOP_SQL = sql_parts.chain_b() + "\nSELECT file_name, byte_offset, pos, doc_id, term FROM terms_b"
STEM_VOCABULARY_SQL = (
    sql_parts.post_terms_ctes()
    + """
SELECT v.term, coalesce(s.stem, v.term) AS stem, coalesce(s.stem, v.term) <> v.term AS changed
FROM stem_vocab v LEFT JOIN post_stems s ON v.term = s.term"""
)
STOPWORD_HITS_SQL = (
    sql_parts.post_terms_ctes()
    + ","
    + sql_parts.STOP_LIST_CTES.strip()
    + """,
surface AS (SELECT term, count(*) AS n FROM post_terms GROUP BY term),
stemmed AS (SELECT coalesce(s.stem, t.term) AS stem, t.n FROM surface t LEFT JOIN post_stems s ON t.term = s.term),
by_stem AS (SELECT stem, sum(n) AS n FROM stemmed GROUP BY stem)
SELECT w.list_name, w.word, coalesce(a.n, 0) AS n_surface, coalesce(b.n, 0) AS n_stemmed
FROM stop_words_nonempty w LEFT JOIN surface a ON a.term = w.word LEFT JOIN by_stem b ON b.stem = w.word"""
)
DUPLICATE_DOC_IDS_SQL = (
    _FEED
    + """
SELECT doc_id, count(*) AS n_lines, count(DISTINCT text) AS n_texts, count(DISTINCT file_name) AS n_files,
       timezone('UTC', min(arrived_at)) AS first_arrived, timezone('UTC', max(arrived_at)) AS last_arrived
FROM accepted GROUP BY doc_id HAVING count(*) >= 2"""
)
LATE_LINES_SQL = (
    _FEED
    + f""",
dated AS (SELECT file_name, byte_offset, doc_id, {sql_parts.created_ms_sql("doc_id")} AS ms, arrived_at FROM accepted)
SELECT file_name, byte_offset, doc_id, epoch_ms(ms) AS created, timezone('UTC', arrived_at) AS arrived_at,
       CAST(floor((epoch_ms(arrived_at) - ms) / 1000) AS BIGINT) AS delay_seconds
FROM dated WHERE ms IS NOT NULL AND arrived_at IS NOT NULL AND epoch_ms(arrived_at) - ms > 86400000"""
)
NEWEST_VERSION_COUNTS_SQL = (
    "WITH "
    + sql_parts.FEED_CTES.strip()
    + """,
newest AS (
  SELECT file_name, byte_offset, doc_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY arrived_at DESC NULLS LAST, file_name DESC,
                                 byte_offset DESC) AS rn
    FROM accepted) WHERE rn = 1
),"""
    + sql_parts.tokens_cte("post_tokens", "newest", "file_name, byte_offset, doc_id")
    + """,
post_terms AS (SELECT file_name, byte_offset, doc_id, pos, lower(token) AS term FROM post_tokens),"""
    + sql_parts.stems_cte("post_stems", "post_terms")
    + ","
    + sql_parts.chain_b_part()
    + "\nSELECT term, doc_id, count(*) AS tf FROM terms_b GROUP BY term, doc_id"
)
