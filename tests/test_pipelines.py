import warnings

import pytest
from termweave.operators.analysis import drop_stopwords, lowercase, stem_terms, tokenize
from termweave.operators.postings import count_terms
from termweave.plans import jobs
from termweave.sources.stopwords import stop_list
from tests.conftest import lines_df
from tests.fixtures import COUNTS_B1, INDEX_A, INDEX_B, POSTS, SAVED_COUNTS, SAVED_COUNTS_INDEX, STOP_LINES


def _empty_lexicon(spark):
    return spark.createDataFrame([], "word string")


def _stops(spark, words):
    lines = spark.createDataFrame(
        [("custom", i + 1, w) for i, w in enumerate(words)], "list_name string, line_no bigint, line string"
    )
    return stop_list(spark, lines, "custom", fallback=False)


def test_first_job_index(spark):
    idx = jobs.index_from_lines(lines_df(spark, POSTS), _empty_lexicon(spark)).collect()
    assert {r.term: r.postings for r in idx} == INDEX_A


def test_second_job_counts_and_index(spark, scratch):
    lines = lines_df(spark, POSTS)
    stops = _stops(spark, STOP_LINES)
    counts = jobs.term_counts_from_lines(lines, stops, _empty_lexicon(spark)).collect()
    assert {(r.term, r.doc_id, r.tf) for r in counts} == COUNTS_B1
    idx = jobs.staged_index(spark, lines, stops, _empty_lexicon(spark), f"{scratch}/counts").collect()
    assert {r.term: r.postings for r in idx} == INDEX_B
    saved = spark.read.text(f"{scratch}/counts").collect()
    assert len(saved) == len(COUNTS_B1)


def test_index_from_saved_counts(spark):
    cl = spark.createDataFrame(
        [("c/part-0", i, line) for i, line in enumerate(SAVED_COUNTS)], "file_name string, byte_offset bigint, line string"
    )
    idx = jobs.index_from_count_lines(cl).collect()
    assert {r.term: r.postings for r in idx} == SAVED_COUNTS_INDEX


def test_jobs_agree_when_their_differences_are_off(spark):
    """With no lexicon, the same stop list and no doc threshold, both jobs give
    the same postings but for the closing ';'."""
    from termweave.operators.postings import index_text
    from termweave.sources.counts import valid_counts

    lines = lines_df(spark, POSTS)
    lex = _empty_lexicon(spark)
    a = {r.term: r.postings for r in jobs.index_from_lines(lines, lex).collect()}
    counts = jobs.term_counts_from_lines(lines, None, lex)
    b = {r.term: r.postings for r in index_text(valid_counts(counts, doc_above=None), trailing=True).collect()}
    assert {t: p + ";" for t, p in a.items()} == b


@pytest.mark.parametrize(
    "stop_words, stop_then_stem, stem_then_stop",
    [
        ([], {("lamp", 2)}, {("lamp", 2)}),
        (["lamp"], {("lamp", 1)}, set()),
        (["lamps"], {("lamp", 1)}, {("lamp", 2)}),
    ],
)
def test_analysis_order(spark, stop_words, stop_then_stem, stem_then_stop):
    docs = spark.createDataFrame([(1, "lamps lamp")], "doc_id long, text string")
    lex = spark.createDataFrame([("lamp",)], "word string")
    stops = spark.createDataFrame([(w,) for w in stop_words], "word string")
    terms = lowercase(tokenize(docs))
    a = count_terms(stem_terms(drop_stopwords(terms, stops), lex)).collect()
    b = count_terms(drop_stopwords(stem_terms(terms, lex), stops)).collect()
    assert {(r.term, r.tf) for r in a} == stop_then_stem
    assert {(r.term, r.tf) for r in b} == stem_then_stop


def test_missing_stop_list_falls_back_with_warning(spark, scratch):
    with pytest.warns(UserWarning):
        words = stop_list(spark, f"{scratch}/no-such-list.txt", fallback=True)
    assert words.count() == 33
    with pytest.raises(Exception):
        stop_list(spark, f"{scratch}/no-such-list.txt", fallback=False)


def test_text_jobs_read_and_write_folders(spark, scratch, sf_small):
    src = f"{scratch}/feed"
    spark.createDataFrame([(p,) for p in POSTS], "value string").coalesce(2).write.text(src)
    lex_path = f"{sf_small}/lexicon.parquet"
    empty_lex = f"{scratch}/lex"
    _empty_lexicon(spark).write.parquet(empty_lex)
    jobs.run_build_index(spark, src, f"{scratch}/out-a", empty_lex)
    got = dict(tuple(r.value.split("\t")) for r in spark.read.text(f"{scratch}/out-a").collect())
    assert got == INDEX_A
    with pytest.raises(Exception):
        jobs.run_build_index(spark, src, f"{scratch}/out-a", empty_lex)
    stop_file = f"{scratch}/stops"
    spark.createDataFrame([(w,) for w in STOP_LINES], "value string").coalesce(1).write.text(stop_file)
    jobs.run_build_index_staged(spark, src, f"{scratch}/tmp-b", f"{scratch}/out-b", empty_lex, stop_file)
    got_b = dict(tuple(r.value.split("\t")) for r in spark.read.text(f"{scratch}/out-b").collect())
    assert got_b == INDEX_B
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        jobs.run_build_term_counts(spark, src, f"{scratch}/out-b1", lex_path, f"{scratch}/missing")
    assert any("default" in str(w.message) for w in caught)
    assert spark.read.text(f"{scratch}/out-b1").count() > 0


def test_staged_index_without_saved_counts_equals_saved_route(spark, scratch):
    lines = lines_df(spark, POSTS)
    stops = _stops(spark, STOP_LINES)
    direct = {r.term: r.postings for r in jobs.staged_index(spark, lines, stops, _empty_lexicon(spark), None).collect()}
    assert direct == INDEX_B


def test_total_tf_equals_token_count(spark, sf_small):
    from pyspark.sql import functions as F

    from termweave.plans import corpus

    terms = corpus.document_terms(corpus._docs(spark, sf_small))
    counts = count_terms(terms)
    assert counts.agg(F.sum("tf")).first()[0] == terms.count()


def test_ready_stems_apply_once_and_exactly(spark, scratch):
    pairs = [("ran", "run"), ("run", "go"), ("lamps", ""), ("Stone", "x")]
    spark.createDataFrame(pairs, "term string, stem string").write.parquet(f"{scratch}/stems")
    stems = jobs.stemming_source(spark, None, f"{scratch}/stems")
    lines = lines_df(spark, ["200001\t500001\ta\tA\tRan run lamps stone\t-"])
    got = {r.term: r.postings for r in jobs.index_from_lines(lines, stems).collect()}
    assert got == {t: "200001:1" for t in ("run", "go", "lamps", "stone")}


def test_written_index_has_the_asked_number_of_files(spark, sf_small, scratch):
    import glob

    index = jobs.index_from_term_counts(spark, sf_small)
    back = jobs.written_index(index, f"{scratch}/index", 8)
    assert sorted(back.collect()) == sorted(index.collect())
    files = glob.glob(f"{scratch}/index/part-*")
    assert len(files) == 8
    seen = set()
    for path in files:
        terms = [line.split(b"\t")[0] for line in open(path, "rb")]
        assert terms == sorted(terms) and not seen & set(terms)
        seen |= set(terms)
