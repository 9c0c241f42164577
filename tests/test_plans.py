"""Physical plans: no Python in the hot path, partial aggregation before the
shuffle, bounded broadcasts, pruned scans and pushed filters."""

import pytest

from termweave.plans import authors, corpus, jobs, posts, saved
from termweave.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [jobs.build_index, jobs.build_term_counts, corpus.index_documents])
def test_no_python_udfs(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query", [posts.kstem_vocabulary])
def test_vocabulary_is_made_once(spark, sf_small, query):
    assert "regexp_extract_all" not in _plan(query(spark, sf_small))


def test_ordinary_words_are_neither_cut_nor_translated(spark, sf_small):
    # The slow ways are kept for texts with long runs and for words beyond ASCII.
    plan = _plan(posts.stem_vocabulary(spark, sf_small))
    assert "[^ ]{256}" in plan and "octet_length" in plan


def test_partial_count_before_exchange(spark, sf_small):
    df = jobs.build_index(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in text


def test_stop_list_is_broadcast(spark, sf_small):
    assert "BroadcastExchange" in _plan(jobs.build_term_counts(spark, sf_small))


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = corpus.index_documents(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_filter_reaches_the_scan(spark, sf_small):
    df = tables.count_lines(spark, sf_small).where("file_name = 'x'")
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,x)]" in _plan(df)


@pytest.mark.parametrize("query", [saved.top_postings, authors.author_top_terms])
def test_top_k_limits_groups_before_the_shuffle(spark, sf_small, query):
    assert "WindowGroupLimit" in _plan(query(spark, sf_small))


def test_spread_only_touches_small_scans(spark):
    from termweave.sources.tables import SPREAD_MAX_SPLITS, spread

    cores = spark.sparkContext.defaultParallelism
    small = spark.range(10).coalesce(1)
    assert spread(small).rdd.getNumPartitions() == cores
    many = spark.range(1000).repartition(max(cores, SPREAD_MAX_SPLITS + 1))
    assert spread(many) is many
