import random

from pyspark.sql import functions as F

from termweave.operators import postings as P


def _counts(spark, rows):
    return spark.createDataFrame(rows, "term string, doc_id string, tf long")


def _random_counts(seed=3, n=3000):
    rng = random.Random(seed)
    return [(rng.choice(["a", "b", "hot"]), str(rng.randint(1, 400)), rng.randint(1, 5)) for _ in range(n)]


def test_order_is_tf_desc_then_doc_id_as_text(spark):
    c = _counts(spark, [("t", "42", 2), ("t", "200003", 2), ("t", "7", 5), ("t", "007", 1)])
    (row,) = P.index_text(c).collect()
    assert row.postings == "7:5;200003:2;42:2;007:1"
    (row,) = P.index_text(c, trailing=True).collect()
    assert row.postings == "7:5;200003:2;42:2;007:1;"


def test_ranks_blocks_and_top_k_agree(spark):
    rows = _random_counts()
    pairs = P.sum_counts(_counts(spark, rows))
    ranked = {(r.term, r.doc_id): (r.tf, r.rank) for r in P.rank_postings(pairs).collect()}
    expected = {}
    agg = {}
    for t, d, tf in rows:
        agg[(t, d)] = agg.get((t, d), 0) + tf
    for t in {k[0] for k in agg}:
        docs = sorted(((-tf, d) for (tt, d), tf in agg.items() if tt == t))
        for i, (neg, d) in enumerate(docs, 1):
            expected[(t, d)] = (-neg, i)
    assert ranked == expected
    top = P.top_postings(pairs, 10).collect()
    assert {(r.term, r.doc_id) for r in top} == {k for k, v in expected.items() if v[1] <= 10}
    blocks = P.block_postings(pairs, 7).collect()
    full = {r.term: r.postings for r in P.index_text(pairs).collect()}
    by_term = {}
    for b in sorted(blocks, key=lambda b: (b.term, b.block)):
        by_term.setdefault(b.term, []).append(b.postings)
        assert b.n_entries <= 7
    assert {t: ";".join(v) for t, v in by_term.items()} == full


def test_collect_postings_properties(spark):
    pairs = P.sum_counts(_counts(spark, _random_counts(5)))
    rows = P.collect_postings(pairs).collect()
    total = pairs.agg(F.sum("tf")).first()[0]
    assert sum(r.cf for r in rows) == total
    for r in rows:
        tfs = [p.tf for p in r.postings]
        assert tfs == sorted(tfs, reverse=True)
        assert r.n_docs == len(r.postings)


def test_results_do_not_depend_on_partitioning(spark):
    df = _counts(spark, _random_counts(11))
    a = {r.term: r.postings for r in P.index_text(P.sum_counts(df)).collect()}
    b = {r.term: r.postings for r in P.index_text(P.sum_counts(df.repartition(13))).collect()}
    assert a == b


def test_index_summary_handles_empty_input(spark):
    (row,) = P.index_summary(_counts(spark, [])).collect()
    assert (row.n_lines, row.n_terms, row.n_docs, row.n_pairs, row.total_tf, row.max_df) == (0, 0, 0, 0, None, None)
    (row,) = P.index_summary(_counts(spark, [("a", "1", 2), ("a", "1", 3), ("b", "1", 1), ("a", "2", 1)])).collect()
    assert (row.n_lines, row.n_terms, row.n_docs, row.n_pairs, row.total_tf, row.max_df) == (4, 2, 2, 3, 7, 2)


def test_skew_safe_ranks_equal_single_sort_ranks_with_a_hot_term(spark):
    import random

    rng = random.Random(17)
    # One made-up term holds most rows, so it spans many range partitions.
    rows = [("hot", f"{i:06d}", rng.randint(1, 4)) for i in range(4000)]
    rows += [(t, str(rng.randint(1, 300)), rng.randint(1, 9)) for t in ["a", "b", "c", "zz"] for _ in range(200)]
    pairs = P.sum_counts(_counts(spark, rows))
    want = {(r.term, r.doc_id): r.rank for r in P.rank_postings_single_sort(pairs).collect()}
    for parts in (1, 5, 16):
        got = {(r.term, r.doc_id): r.rank for r in P.rank_postings(pairs, partitions=parts).collect()}
        assert got == want


def test_skew_safe_ranks_keep_repeated_entries(spark):
    rows = [("t", "1", 2), ("t", "1", 2), ("t", "2", 5)] + [("u", str(i), 1) for i in range(50)]
    got = sorted((r.term, r.doc_id, r.tf, r.rank) for r in P.rank_postings(_counts(spark, rows), partitions=6).collect())
    assert [g for g in got if g[0] == "t"] == [("t", "1", 2, 2), ("t", "1", 2, 3), ("t", "2", 5, 1)]
    assert sorted(g[3] for g in got if g[0] == "u") == list(range(1, 51))


def test_skew_safe_ranks_over_an_input_without_fixed_order(spark):
    """Ranks stay consistent when the input's row order changes between
    evaluations (here the output of a shuffle join)."""
    import random

    rng = random.Random(23)
    old = _counts(spark, [("hot", str(i), rng.randint(1, 3)) for i in range(3000)]).repartition(9)
    new = _counts(spark, [("hot", str(i), rng.randint(1, 3)) for i in range(1500, 4500)]).repartition(5)
    joined = old.join(new.withColumnRenamed("tf", "tf_new"), ["term", "doc_id"], "full_outer").select(
        "term", "doc_id", F.coalesce("tf_new", "tf").alias("tf")
    )
    got = sorted(r.rank for r in P.rank_postings(joined, partitions=7).collect())
    assert got == list(range(1, 4501))


def test_a_frequent_term_is_put_together_from_slices(spark):
    import random
    from collections import defaultdict

    rng = random.Random(31)
    rows = [("hot", str(i), rng.randint(1, 3)) for i in range(2500)] + [("hot", "5", 1)]
    rows += [(t, str(rng.randint(1, 99)), rng.randint(1, 4)) for t in ["a", "b"] for _ in range(40)]
    lists = defaultdict(list)
    for term, doc, tf in rows:
        lists[term].append((-tf, doc))
    want = {t: ";".join(f"{doc}:{-tf}" for tf, doc in sorted(entries)) for t, entries in lists.items()}
    counts = _counts(spark, rows)  # repeats kept, as in saved counts
    got = {r.term: (r.postings, r.n_entries) for r in P.index_text(counts, with_size=True, partitions=9).collect()}
    assert got == {t: (text, len(lists[t])) for t, text in want.items()}
    arrays = {r.term: r for r in P.collect_postings(counts, partitions=9).collect()}
    for t, row in arrays.items():
        assert [(-p.tf, p.doc_id) for p in row.postings] == sorted(lists[t])
        assert (row.n_docs, row.cf) == (len(lists[t]), -sum(tf for tf, _ in lists[t]))
    # No task ranks the frequent term alone.
    ranked = P.rank_postings(counts, partitions=8)
    assert ranked.where("term = 'hot'").count() == 2501


def test_collect_postings_equals_python_build(spark, sf_small):
    from termweave.plans import corpus

    terms = corpus.document_terms(corpus._docs(spark, sf_small)).collect()
    counts = {}
    for r in terms:
        counts.setdefault(r.term, {}).setdefault(r.doc_id, 0)
        counts[r.term][r.doc_id] += 1
    want = {
        t: [(d, tf) for d, tf in sorted(docs.items(), key=lambda x: (-x[1], x[0]))] for t, docs in counts.items()
    }
    got = {r.term: [(p.doc_id, p.tf) for p in r.postings] for r in corpus.collect_postings(spark, sf_small).collect()}
    assert got == want
