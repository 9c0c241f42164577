"""Per-author queries over accepted feed lines.

Author activity is heavily skewed (one author may write a tenth of all lines
or more), so every aggregate here is map-side combinable: counts, min/max,
``max_by`` and distinct counts planned as a (author, doc_id) pre-aggregation.
Top-k per author uses a rank filter the planner turns into a per-partition
group limit before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.fields import created_at
from termweave.operators.postings import index_text
from termweave.plans import sql_parts
from termweave.plans.common import terms_stop_then_stem
from termweave.sources import feed, tables


def author_activity(posts: DataFrame) -> DataFrame:
    """Per author_id: lines, distinct doc ids and creation-time span."""
    c = posts.select("author_id", "doc_id", created_at(F.col("doc_id")).alias("created"))
    per_doc = c.groupBy("author_id", "doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("created").alias("lo"), F.max("created").alias("hi")
    )
    return per_doc.groupBy("author_id").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_docs"),
        F.min("lo").alias("first_created"),
        F.max("hi").alias("last_created"),
    )


def author_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: accepted lines, distinct doc ids and first/last creation time."""
    return author_activity(feed.accepted_posts(tables.post_lines(spark, data_dir)))


def author_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each author's ``k`` most used terms under the first job's analysis."""
    lines = tables.post_lines(spark, data_dir)
    terms = terms_stop_then_stem(lines, tables.lexicon(spark, data_dir), carry=("author_id",))
    n = terms.groupBy("author_id", "term").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("author_id").orderBy(F.col("n").desc(), F.col("term").asc())
    return n.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def author_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen and display name from each author's most recently created post:
    the greatest doc_id as a decimal number, then latest arrival, file, offset."""
    posts = feed.accepted_posts(tables.post_lines(spark, data_dir), extra=("arrived_at",))
    digits = F.regexp_replace("doc_id", r"\A0+", "")
    order = F.struct(
        F.char_length(digits).alias("len"),
        digits.alias("digits"),
        F.coalesce("arrived_at", F.lit("0001-01-01 00:00:00").cast("timestamp")).alias("arrived"),
        F.col("file_name"),
        F.col("byte_offset"),
    )
    best = posts.groupBy("author_id").agg(
        F.max_by(F.struct("screen_name", "display_name", "doc_id"), order).alias("p")
    )
    return best.select("author_id", "p.screen_name", "p.display_name", "p.doc_id")


def author_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term, its authors most frequent first: 'author_id:n' entries."""
    lines = tables.post_lines(spark, data_dir)
    terms = terms_stop_then_stem(lines, tables.lexicon(spark, data_dir), carry=("author_id",))
    n = terms.groupBy("term", "author_id").agg(F.count(F.lit(1)).alias("tf"))
    return index_text(n, trailing=False, doc="author_id", with_size=True).withColumnRenamed(
        "n_entries", "n_authors"
    )


def approx_term_authors(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct authors per term from small HyperLogLog sketches."""
    lines = tables.post_lines(spark, data_dir)
    terms = terms_stop_then_stem(lines, tables.lexicon(spark, data_dir), carry=("author_id",))
    # Sketches ignore repeats, so tokens go straight in; partial sketches
    # merge on the map side before the shuffle.
    g = terms.groupBy("term").agg(F.hll_sketch_agg("author_id", lg_k).alias("s"))
    return g.select("term", F.hll_sketch_estimate("s").cast("double").alias("est_authors"))


# Reference SQL (DuckDB) for the author queries.
AUTHOR_ACTIVITY_SQL = (
    "WITH "
    + sql_parts.FEED_CTES.strip()
    + f"""
SELECT author_id, count(*) AS n_lines, count(DISTINCT doc_id) AS n_docs,
       epoch_ms(min({sql_parts.created_ms_sql("doc_id")})) AS first_created,
       epoch_ms(max({sql_parts.created_ms_sql("doc_id")})) AS last_created
FROM accepted GROUP BY author_id"""
)
AUTHOR_TOP_TERMS_SQL = (
    sql_parts.chain_a("author_id")
    + """,
n AS (SELECT author_id, term, count(*) AS n FROM terms_a GROUP BY author_id, term),
r AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY n DESC, term) AS rank FROM n)
SELECT author_id, term, n, rank FROM r WHERE rank <= 10"""
)
AUTHOR_PROFILE_SQL = (
    "WITH "
    + sql_parts.FEED_CTES.strip()
    + """,
o AS (
  SELECT *, row_number() OVER (
      PARTITION BY author_id
      ORDER BY length(ltrim(doc_id, '0')) DESC, ltrim(doc_id, '0') DESC, arrived_at DESC NULLS LAST,
               file_name DESC, byte_offset DESC) AS rn
  FROM accepted)
SELECT author_id, screen_name, display_name, doc_id FROM o WHERE rn = 1"""
)
TERM_AUTHOR_INDEX_SQL = (
    sql_parts.chain_a("author_id")
    + """,
n AS (SELECT term, author_id, count(*) AS n FROM terms_a GROUP BY term, author_id)
SELECT term, string_agg(author_id || ':' || n, ';' ORDER BY n DESC, author_id) AS postings, count(*) AS n_authors
FROM n GROUP BY term"""
)
