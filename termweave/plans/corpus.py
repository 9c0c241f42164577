"""Queries over a documents table (doc_id, text): tokens, stop words, counts,
postings, corpus stop words and the minimal index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.analysis import drop_default_stopwords, drop_stopwords, lowercase, tokenize
from termweave.operators.postings import collect_postings as _collect, count_terms as _count, index_text
from termweave.plans import sql_parts
from termweave.sources import tables
from termweave.sources.stopwords import stop_list


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.spread(tables.documents(spark, data_dir))


def document_tokens(docs: DataFrame) -> DataFrame:
    """Tokens of every document: (doc_id, token), case kept."""
    return tokenize(docs, text="text", keep=("doc_id",))


def document_terms(docs: DataFrame) -> DataFrame:
    """Lower-cased tokens minus the default stop words: (doc_id, term)."""
    return drop_default_stopwords(lowercase(document_tokens(docs)))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of the documents table."""
    return document_tokens(_docs(spark, data_dir))


def drop_default_stopwords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased document tokens without the 33 default stop words."""
    return document_terms(_docs(spark, data_dir))


def drop_custom_stopwords(spark: SparkSession, data_dir: str, list_name: str = "main") -> DataFrame:
    """Lower-cased document tokens without the words of one stop list (default 'main')."""
    words = stop_list(spark, tables.stopword_lines(spark, data_dir), list_name, fallback=False)
    return drop_stopwords(lowercase(document_tokens(_docs(spark, data_dir))), words)


def count_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse term-document matrix (term, doc_id, tf) of the documents."""
    return _count(document_terms(_docs(spark, data_dir)))


def collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered posting array per term, with n_docs and cf."""
    return _collect(_count(document_terms(_docs(spark, data_dir))))


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term, the documents holding it, most frequent first."""
    return index_text(_count(document_terms(_docs(spark, data_dir))), trailing=False)


def corpus_stop_words(docs: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Terms found in at least ``min_share`` of all documents: (term, df, share)."""
    n = docs.count()
    terms = lowercase(document_tokens(docs)).select("term", "doc_id").distinct()
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.where(F.col("df") >= F.lit(min_share) * F.lit(n)).select(
        "term", "df", (F.col("df") / F.lit(n)).cast("double").alias("share")
    )


def derive_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus stop words: terms in at least a fifth of all documents."""
    return corpus_stop_words(_docs(spark, data_dir))


# Reference SQL (DuckDB) for the queries above.
_DOC_TOKENS = "WITH " + sql_parts.tokens_cte("doc_tokens", "documents", "doc_id").strip()
_DOC_TERMS = (
    _DOC_TOKENS
    + f""",
doc_terms AS (
  SELECT doc_id, lower(token) AS term FROM doc_tokens WHERE lower(token) NOT IN {sql_parts.DEFAULT_STOPS_SQL}
),
doc_counts AS (SELECT term, doc_id, count(*) AS tf FROM doc_terms GROUP BY term, doc_id)"""
)

DOCUMENT_TOKENS_SQL = _DOC_TOKENS + "\nSELECT doc_id, token FROM doc_tokens"
DOCUMENT_TERMS_SQL = _DOC_TERMS + "\nSELECT doc_id, term FROM doc_terms"
DOCUMENT_TERMS_CUSTOM_STOPS_SQL = (
    _DOC_TOKENS
    + ","
    + sql_parts.STOP_LIST_CTES.strip()
    + "\nSELECT doc_id, lower(token) AS term FROM doc_tokens WHERE lower(token) NOT IN (SELECT word FROM stop_main)"
)
DOCUMENT_TERM_COUNTS_SQL = _DOC_TERMS + "\nSELECT term, doc_id, tf FROM doc_counts"
DOCUMENT_INDEX_SQL = (
    _DOC_TERMS
    + "\nSELECT term, string_agg(doc_id || ':' || tf, ';' ORDER BY tf DESC, doc_id) AS postings"
    + "\nFROM doc_counts GROUP BY term"
)
CORPUS_STOP_WORDS_SQL = (
    _DOC_TOKENS
    + """,
n_docs AS (SELECT count(*) AS n FROM documents),
df AS (SELECT lower(token) AS term, count(DISTINCT doc_id) AS df FROM doc_tokens GROUP BY 1)
SELECT term, df, CAST(df AS DOUBLE) / n AS share FROM df, n_docs WHERE df >= 0.2 * n"""
)
