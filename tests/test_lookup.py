from termweave.plans import saved


def test_ranks_of_hot_terms_only(spark):
    rows = [("hot", "200001", 1), ("hot", "200002", 5), ("hot", "200003", 5), ("hot", "1000000", 1)]
    rows += [("rare", "200004", 1)] + [(f"t{i}", str(300000 + i), 1) for i in range(7)]
    got = saved.hot_term_ranks(spark.createDataFrame(rows, "term string, doc_id string, tf long")).collect()
    assert {(r.term, r.doc_id): r["rank"] for r in got} == {
        ("hot", "200001"): 4, ("hot", "200002"): 1, ("hot", "200003"): 2, ("hot", "1000000"): 3,
    }


def test_lookup_sums_over_the_terms_of_a_query(spark):
    entries = [("river", "200001", 3), ("river", "200002", 1), ("stone", "200001", 1), ("stone", "200001", 1)]
    queries = [(1, "The River, stone river"), (2, None), (3, "the"), (4, "#?"), (5, "lake"), (6, "STONES")]
    got = saved.look_up(
        spark.createDataFrame(queries, "query_id long, query string"),
        spark.createDataFrame(entries, "term string, doc_id string, tf long"),
        spark.createDataFrame([("stone",)], "word string"),
    )
    assert {tuple(r) for r in got.collect()} == {(1, "200001", 2, 5), (1, "200002", 1, 1), (6, "200001", 1, 2)}
