"""Feed and index queries on a few invented lines, with their rows written out."""

import datetime as dt

import pytest

from termweave.plans import  saved

EPOCH = dt.datetime(2020, 1, 1)


def post_id(created, n=0):
    """An id whose upper bits hold the creation time."""
    return str(((dt.datetime.fromisoformat(created) - EPOCH) // dt.timedelta(milliseconds=1) << 22) + n)


NOON, LATER, NEXT_DAY = post_id("2026-03-01 12:00:00"), post_id("2026-03-01 13:30:00"), post_id("2026-03-02 00:00:00")
NOON_AT, LATER_AT, NEXT_DAY_AT = (dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 1, 13, 30), dt.datetime(2026, 3, 2))
ARRIVED = {"a": dt.datetime(2026, 3, 2, 12), "b": dt.datetime(2026, 3, 3), "c": None}
# Invented posts: file, offset and line.
LINES = [
    ("a", 0, f"{NOON}\t500001\tann\tAnn\tRiver stones, the river\tRtID,77;;#,Sun,sun;;/,a.example,https://a.example;;@"),
    ("a", 90, f"{LATER}\t500002\tbo\tBo\tstone lamp\tRtID,;;#,SUN;;/;;@,Ann"),
    ("b", 0, f"{LATER}\t500002\tbo2\tBo\tstone lamp\t-"),
    ("b", 90, f"{NEXT_DAY}\t500001\tann2\tAnn B\tlamp\tRtID,;;#,lost;;@"),
    ("c", 0, "7\t500001\tann0\tAnn\tlamp river\t-"),
    ("c", 50, "x\t500001\tann0\tAnn\tlamp\t-"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "post_lines": ([(f, at, ARRIVED[f], line) for f, at, line in LINES], "file_name string, byte_offset long, arrived_at timestamp, line string"),
        "lexicon": ([("stone",)], "word string"),
        "stopword_lines": ([("main", 0, "stone"), ("main", 1, "stones"), ("other", 0, "sea")], "list_name string, line_no long, line string"),
        "count_lines": ([("n", 0, "river\t200001\t4"), ("n", 20, "river\t200003\t1"), ("n", 40, "river\t200003\t1"), ("n", 60, "lamp\t200001\t2")], "file_name string, byte_offset long, line string"),
        "index_lines": ([("o", 0, "river\t200001:9;200002:3")], "file_name string, byte_offset long, line string"),
        "search_queries": ([(1, "LAMP stones"), (2, None), (3, "the"), (4, "river")], "query_id long, query string"),
        "documents": ([(i, "sea sea" if i < 2 else f"word{i}") for i in range(10)], "doc_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_counts_are_saved_in_order(spark, folder):
    rows = [tuple(r) for r in saved.sort_term_counts(spark, folder).collect()]
    assert rows == [("lamp", "200001", 2), ("river", "200001", 4), ("river", "200003", 1), ("river", "200003", 1)]
