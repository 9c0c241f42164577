from termweave.sources.stopwords import read_stopwords, stop_list


def _lines(spark, rows):
    return spark.createDataFrame(rows, "list_name string, line_no bigint, line string")


def test_comments_blanks_trimming_and_case(spark):
    rows = [
        ("main", 1, "# comment"),
        ("main", 2, "  the "),
        ("main", 3, "\tThe"),
        ("main", 4, "the"),
        ("main", 5, ""),
        ("main", 6, "   "),
        ("main", 7, "  #kept"),
        ("main", 8, "i’m"),
        ("empty", 1, "# nothing here"),
        ("empty", 2, ""),
    ]
    got = {(r.list_name, r.word) for r in read_stopwords(_lines(spark, rows)).collect()}
    assert got == {("main", "the"), ("main", "The"), ("main", "#kept"), ("main", "i’m")}


def test_empty_list_removes_nothing(spark):
    words = stop_list(spark, _lines(spark, [("empty", 1, "#"), ("empty", 2, "")]), "empty", fallback=False)
    assert words.count() == 0
