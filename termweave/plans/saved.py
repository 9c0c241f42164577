"""Queries over saved term-count and index folders (as line tables):
validation, quarantine, ordering, ranking, blocks, statistics and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import postings as P
from termweave.operators.analysis import analyze_stop_then_stem, tokenize
from termweave.plans import sql_parts
from termweave.session import fresh_path
from termweave.sources import tables
from termweave.sources.counts import parse_term_counts as _parse_counts
from termweave.sources.counts import rejected_count_lines as _rejected
from termweave.sources.counts import validate_term_counts as _validate
from termweave.sources.index_files import malformed_index_entries as _malformed
from termweave.sources.index_files import parse_index_lines as _parse_index
from termweave.sources.sinks import read_index, write_index, write_sorted_term_counts


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validate(tables.count_lines(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid saved counts summed per (term, doc_id)."""
    return P.sum_counts(_valid(spark, data_dir).select("term", "doc_id", "tf"))


def parse_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved count lines with three fields, as text."""
    return _parse_counts(tables.count_lines(spark, data_dir))


def validate_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved count lines that an index build keeps, tf typed."""
    return _valid(spark, data_dir)


def rejected_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved count lines an index build drops, with the first failed rule."""
    return _rejected(tables.count_lines(spark, data_dir))


def sort_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid counts in total order by term, then doc_id (bytes).

    They are saved as text files whose names follow that order, and read back."""
    path = fresh_path(spark, "sorted-counts")
    write_sorted_term_counts(_valid(spark, data_dir), path)
    saved = spark.read.text(path, lineSep="\n").select(F.split("value", "\t").alias("f"))
    counts = saved.select(F.col("f")[0].alias("term"), F.col("f")[1].alias("doc_id"), F.col("f")[2].cast("bigint").alias("tf"))
    return counts.orderBy("term", "doc_id")


def rank_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid saved counts per (term, doc_id) with their rank in the term."""
    return P.rank_postings(_pairs(spark, data_dir))


def hot_term_ranks(pairs: DataFrame, parts: int = 3) -> DataFrame:
    """Ranks within the terms that at least one in ``parts`` documents of ``pairs`` (term, doc_id, tf) contains."""
    n_docs = pairs.select("doc_id").distinct().count()
    hot = pairs.groupBy("term").agg(F.count("*").alias("df")).where(parts * F.col("df") >= n_docs).select("term")
    return P.rank_postings(pairs.join(hot, "term", "left_semi").select("term", "doc_id", "tf"))


def rank_postings_hot_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the hottest terms of the saved counts with its rank."""
    return hot_term_ranks(_pairs(spark, data_dir))


def look_up(queries: DataFrame, entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Documents that index ``entries`` (term, doc_id, tf) list under the terms of
    ``queries`` (query_id, query): (query_id, doc_id, n_terms, tf), tf summed over the terms."""
    terms = analyze_stop_then_stem(tokenize(queries, text="query", keep=("query_id",)), lexicon).distinct()
    pairs = P.sum_counts(entries.select("term", "doc_id", "tf"))
    found = pairs.join(terms, "term").groupBy("query_id", "doc_id")
    return found.agg(F.count("*").alias("n_terms"), F.sum("tf").cast("bigint").alias("tf"))


def index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the saved index finds for every search query."""
    entries = _parse_index(tables.index_lines(spark, data_dir))
    queries = tables.read_table(spark, data_dir, "search_queries")
    return look_up(queries, entries, tables.lexicon(spark, data_dir))


def top_postings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent documents of every term in the saved counts."""
    return P.top_postings(_pairs(spark, data_dir), k)


def block_postings(spark: SparkSession, data_dir: str, block_size: int = 1000) -> DataFrame:
    """Saved counts as fixed-size blocks of ranked posting entries."""
    return P.block_postings(_pairs(spark, data_dir), block_size)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term of the saved counts: df, cf and max_tf."""
    return P.document_frequency(_valid(spark, data_dir))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the saved counts: distinct terms and total tf."""
    return P.document_lengths(_valid(spark, data_dir))


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of size figures of the index the saved counts give."""
    return P.index_summary(_valid(spark, data_dir))


def parse_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid entries of saved index lines with their list position."""
    return _parse_index(tables.index_lines(spark, data_dir))


def malformed_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of saved index lines that are not posting entries."""
    return _malformed(tables.index_lines(spark, data_dir))


def merged_index(entries: DataFrame) -> DataFrame:
    """One posting list per term from index entries of any files and runs,
    entries of the same (term, doc_id) summed.  Saved indexes hold terms that
    list a large share of all documents, so lists are assembled from ranked
    blocks rather than sorted whole by one task."""
    pairs = P.sum_counts(entries.select("term", "doc_id", "tf"))
    return P.index_text(pairs, trailing=True, with_size=True).withColumnRenamed("n_entries", "n_docs")


def merge_index_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One posting list per term across every saved index file and run, written
    as a new index and read back."""
    path = fresh_path(spark, "merged-index")
    write_index(merged_index(_parse_index(tables.index_lines(spark, data_dir))), path)
    n_docs = F.regexp_count("postings", F.lit(";")).cast("bigint")
    return read_index(spark, path).select("term", "postings", n_docs.alias("n_docs"))


def upsert_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge (term, doc_id, tf) tables: a new entry replaces the old one for the
    same pair; rank orders each term's documents by tf desc, doc_id asc."""
    o = P.sum_counts(old.select("term", "doc_id", "tf")).withColumnRenamed("tf", "old_tf")
    n = P.sum_counts(new.select("term", "doc_id", "tf")).withColumnRenamed("tf", "new_tf")
    j = o.join(n, ["term", "doc_id"], "full_outer").select(
        "term",
        "doc_id",
        F.coalesce("new_tf", "old_tf").alias("tf"),
        F.when(F.col("new_tf").isNotNull(), F.lit("new")).otherwise(F.lit("old")).alias("source"),
    )
    return P.rank_postings(j)


def merge_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved index entries updated by newer saved counts, ranked; the updated
    index is written too."""
    old = _parse_index(tables.index_lines(spark, data_dir))
    updated = upsert_entries(old, _valid(spark, data_dir))
    write_ranked_index(updated, fresh_path(spark, "updated-index"))
    return updated


# Saved index runs are folders named index-a-... (first job) or index-b-...
# (second job).
_RUN = r"(?:\A|/)(index-([ab])-[^/]*)/"


def run_variant_diff(entries: DataFrame) -> DataFrame:
    """(term, doc_id, tf_a, tf_b) where the saved runs of the two jobs
    disagree: entries summed per (term, doc_id) within the last run of each
    kind by name, a missing pair counting 0; files in neither kind of run are
    ignored."""
    run, kind = F.regexp_extract("file_name", _RUN, 1), F.regexp_extract("file_name", _RUN, 2)
    e = entries.select("term", "doc_id", "tf", run.alias("_run"), kind.alias("_kind")).where(F.col("_kind") != "")
    # At most one row for each of the two kinds.
    last = e.groupBy("_kind").agg(F.max("_run").alias("_run"))
    e = e.join(F.broadcast(last), ["_kind", "_run"], "left_semi")
    g = e.groupBy("term", "doc_id").agg(
        F.sum(F.when(F.col("_kind") == "a", F.col("tf")).otherwise(0)).cast("bigint").alias("tf_a"),
        F.sum(F.when(F.col("_kind") == "b", F.col("tf")).otherwise(0)).cast("bigint").alias("tf_b"),
    )
    return g.where(F.col("tf_a") != F.col("tf_b"))


def saved_index_run_diff_lines(lines: DataFrame) -> DataFrame:
    """``run_variant_diff`` of saved index lines."""
    return run_variant_diff(_parse_index(lines))


def saved_index_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term-document pairs whose tf differs between the saved first-job and
    second-job index runs, to audit the two variants' outputs."""
    return saved_index_run_diff_lines(tables.index_lines(spark, data_dir))


def write_ranked_index(ranked: DataFrame, path: str, shards: int | None = None) -> None:
    """Save a ranked (term, doc_id, tf, rank) table as 'term TAB postings' lines."""
    index = P.join_blocks(P.blocks_from_ranked(ranked)).select("term", "postings")
    write_index(index, path, shards)


def approx_document_frequency(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct documents per term from small HyperLogLog sketches
    (exact lists while a term has few documents, at most 2^lg_k registers)."""
    v = _valid(spark, data_dir)
    g = v.groupBy("term").agg(F.hll_sketch_agg("doc_id", lg_k).alias("s"))
    return g.select("term", F.hll_sketch_estimate("s").cast("double").alias("est_df"))


def posting_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99/p999 of posting-list length over terms, with the
    exact maximum and vocabulary size."""
    v = _valid(spark, data_dir).select("term", "doc_id").distinct()
    df = v.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    q = F.percentile_approx("df", [0.5, 0.9, 0.99, 0.999], accuracy)
    r = df.agg(q.alias("q"), F.max("df").alias("max_df"), F.count(F.lit(1)).alias("n_terms"))
    return r.select(
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])],
        F.col("max_df").cast("bigint"),
        F.col("n_terms").cast("bigint"),
    )




# Reference SQL (DuckDB) for the saved-folder queries.
_COUNTS = "WITH " + sql_parts.COUNT_CTES.strip()
_PAIRS = _COUNTS + ",\npairs AS (SELECT term, doc_id, sum(tf) AS tf FROM count_valid GROUP BY term, doc_id)"
_RANKED = (
    _PAIRS
    + ",\nranked AS (SELECT term, doc_id, tf, row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_id) AS rank"
    + " FROM pairs)"
)
_INDEX = "WITH " + sql_parts.INDEX_CTES.strip()

PARSED_COUNTS_SQL = _COUNTS + "\nSELECT file_name, byte_offset, term, doc_id, tf FROM count_parsed"
VALID_COUNTS_SQL = _COUNTS + "\nSELECT file_name, byte_offset, term, doc_id, tf FROM count_valid"
REJECTED_COUNT_LINES_SQL = r"""
WITH s AS (SELECT file_name, byte_offset, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM count_lines),
r AS (
  SELECT file_name, byte_offset, CASE
      WHEN len(f) <> 3 THEN 'field_count'
      WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'doc_id_not_numeric'
      WHEN NOT regexp_full_match(f[3], '[0-9]+') THEN 'tf_not_numeric'
      WHEN TRY_CAST(f[2] AS BIGINT) IS NULL OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'out_of_range'
      WHEN TRY_CAST(f[2] AS BIGINT) <= 100000 THEN 'doc_id_not_above_threshold'
    END AS reason
  FROM s)
SELECT file_name, byte_offset, reason FROM r WHERE reason IS NOT NULL"""
SORTED_COUNTS_SQL = _COUNTS + "\nSELECT term, doc_id, tf FROM count_valid"
RANKED_POSTINGS_SQL = _RANKED + "\nSELECT term, doc_id, tf, rank FROM ranked"
TOP_POSTINGS_SQL = _RANKED + "\nSELECT term, doc_id, tf, rank FROM ranked WHERE rank <= 10"
POSTING_BLOCKS_SQL = (
    _RANKED
    + """
SELECT term, (rank - 1) // 1000 AS block, count(*) AS n_entries,
       string_agg(doc_id || ':' || tf, ';' ORDER BY rank) AS postings
FROM ranked GROUP BY term, (rank - 1) // 1000"""
)
TERM_STATISTICS_SQL = (
    _COUNTS
    + "\nSELECT term, count(DISTINCT doc_id) AS df, sum(tf) AS cf, max(tf) AS max_tf FROM count_valid GROUP BY term"
)
DOCUMENT_LENGTHS_SQL = (
    _COUNTS + "\nSELECT doc_id, count(DISTINCT term) AS n_terms, sum(tf) AS length FROM count_valid GROUP BY doc_id"
)
INDEX_SIZE_SQL = (
    _COUNTS
    + """
SELECT count(*) AS n_lines, count(DISTINCT term) AS n_terms, count(DISTINCT doc_id) AS n_docs,
       (SELECT count(*) FROM (SELECT DISTINCT term, doc_id FROM count_valid)) AS n_pairs,
       CAST(sum(tf) AS BIGINT) AS total_tf,
       (SELECT max(df) FROM (SELECT count(DISTINCT doc_id) AS df FROM count_valid GROUP BY term)) AS max_df
FROM count_valid"""
)
INDEX_ENTRIES_SQL = _INDEX + "\nSELECT file_name, byte_offset, position, term, doc_id, tf FROM index_entries"
MALFORMED_ENTRIES_SQL = r"""
WITH pieces AS (
  SELECT file_name, byte_offset,
         list_filter(string_split(substr(line, instr(line, chr(9)) + 1), ';'), lambda p: p <> '') AS ps
  FROM index_lines WHERE instr(line, chr(9)) > 0
),
numbered AS (SELECT file_name, byte_offset, unnest(ps) AS piece, generate_subscripts(ps, 1) AS piece_no FROM pieces)
SELECT file_name, byte_offset, CAST(0 AS BIGINT) AS piece_no, line AS piece FROM index_lines WHERE instr(line, chr(9)) = 0
UNION ALL
SELECT file_name, byte_offset, piece_no, piece FROM numbered
WHERE NOT (regexp_full_match(piece, '[0-9]+:[0-9]+')
           AND TRY_CAST(split_part(piece, ':', 1) AS BIGINT) IS NOT NULL
           AND TRY_CAST(split_part(piece, ':', 2) AS BIGINT) IS NOT NULL)"""
MERGED_SHARDS_SQL = (
    _INDEX
    + """,
pairs AS (SELECT term, doc_id, sum(tf) AS tf FROM index_entries GROUP BY term, doc_id)
SELECT term, string_agg(doc_id || ':' || tf || ';', '' ORDER BY tf DESC, doc_id) AS postings, count(*) AS n_docs
FROM pairs GROUP BY term"""
)
SAVED_RUN_DIFF_SQL = (
    _INDEX
    + r""",
kinds AS (
  SELECT term, doc_id, tf, regexp_extract(file_name, '(?:^|/)(index-([ab])-[^/]*)/', 1) AS run,
         regexp_extract(file_name, '(?:^|/)index-([ab])-[^/]*/', 1) AS kind
  FROM index_entries
),
last AS (SELECT kind, max(run) AS run FROM kinds GROUP BY kind),
g AS (
  SELECT term, doc_id, CAST(sum(CASE WHEN kind = 'a' THEN tf ELSE 0 END) AS BIGINT) AS tf_a,
         CAST(sum(CASE WHEN kind = 'b' THEN tf ELSE 0 END) AS BIGINT) AS tf_b
  FROM kinds JOIN last USING (kind, run) WHERE kind <> '' GROUP BY term, doc_id
)
SELECT term, doc_id, tf_a, tf_b FROM g WHERE tf_a <> tf_b"""
)
UPSERTED_INDEX_SQL = (
    "WITH "
    + sql_parts.INDEX_CTES.strip()
    + ","
    + sql_parts.COUNT_CTES.strip()
    + """,
old AS (SELECT term, doc_id, sum(tf) AS tf FROM index_entries GROUP BY term, doc_id),
new AS (SELECT term, doc_id, sum(tf) AS tf FROM count_valid GROUP BY term, doc_id),
merged AS (
  SELECT term, doc_id, coalesce(new.tf, old.tf) AS tf, CASE WHEN new.tf IS NOT NULL THEN 'new' ELSE 'old' END AS source
  FROM old FULL OUTER JOIN new USING (term, doc_id)
)
SELECT term, doc_id, tf, source, row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_id) AS rank FROM merged"""
)
