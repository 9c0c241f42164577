from pyspark.sql import functions as F

from termweave.sources import feed
from tests.conftest import lines_df
from tests.fixtures import EXPECTED_REASONS, POSTS


def test_validation_reasons_follow_rule_order(spark):
    v = feed.validate_post_lines(lines_df(spark, POSTS)).orderBy("byte_offset").collect()
    assert [r.reason for r in v] == EXPECTED_REASONS
    assert [r.accepted for r in v] == [r is None for r in EXPECTED_REASONS]


def test_parse_posts_keeps_exactly_six_fields(spark):
    p = feed.parse_posts(lines_df(spark, POSTS + ["", "   "])).orderBy("byte_offset").collect()
    kept = [r.byte_offset // 1000 for r in p]
    assert kept == [0, 1, 2, 3, 4, 5, 6, 7, 10, 11, 12, 13, 14]
    assert p[5].entities == "-"  # trailing tabs after a filled sixth field are ignored
    assert p[3].text == '"river lamp'  # quotes are data


def test_numeric_and_author_filters(spark):
    parsed = feed.parse_posts(lines_df(spark, POSTS))
    numeric = {r.byte_offset // 1000 for r in feed.filter_numeric_ids(parsed).collect()}
    assert numeric == {0, 1, 2, 3, 4, 5, 6, 7, 14}
    authors = {r.byte_offset // 1000 for r in feed.filter_authors(parsed).collect()}
    assert authors == {0, 1, 2, 3, 4, 5, 6, 10, 12}


def test_leading_zero_author_is_read_by_value(spark):
    lines = ["1\t000100001\ta\tb\tx\t-", "2\t000100000\ta\tb\tx\t-"]
    v = feed.validate_post_lines(lines_df(spark, lines)).orderBy("byte_offset").collect()
    assert [r.reason for r in v] == [None, "author_not_above_threshold"]


def test_non_ascii_digits_are_not_numeric(spark):
    lines = ["١٢\t500001\ta\tb\tx\t-", "12 \t500001\ta\tb\tx\t-", "12 \t500001\ta\tb\tx\t-"]
    v = feed.validate_post_lines(lines_df(spark, lines)).collect()
    assert {r.reason for r in v} == {"doc_id_not_numeric"}


def test_ingest_summary_counts_bytes_with_line_end(spark):
    s = feed.file_ingest_summary(lines_df(spark, ["é\t1", "ab"])).collect()[0]
    assert (s.n_lines, s.n_accepted, s.n_rejected, s.n_bytes) == (2, 0, 2, (4 + 1) + (2 + 1))


def test_rejected_lines_by_reason(spark):
    r = feed.rejected_lines_by_reason(lines_df(spark, POSTS)).collect()
    got = {(x.reason, x.n_lines) for x in r}
    assert got == {
        ("author_not_above_threshold", 1),
        ("field_count", 2),
        ("doc_id_not_numeric", 2),
        ("author_not_numeric", 2),
        ("author_out_of_range", 1),
    }
    assert all(x.file_name == "feed/f.tsv" for x in r)


def test_accepted_posts_carry_arrival(spark):
    df = feed.accepted_posts(lines_df(spark, POSTS, arrived_at="2026-03-02 10:00:00"), extra=("arrived_at",))
    assert df.where(F.col("arrived_at").isNull()).count() == 0
    assert df.count() == 7


def test_accepted_shape_agrees_with_rule_by_rule_validation(spark, data_root):
    import os

    from termweave.sources import tables

    for name in ("sf0.01", "odd"):
        lines = tables.post_lines(spark, os.path.join(data_root, name))
        fast = {(r.file_name, r.byte_offset) for r in feed.accepted_posts(lines).collect()}
        slow = {
            (r.file_name, r.byte_offset)
            for r in feed.validate_post_lines(lines).where("accepted").collect()
        }
        assert fast == slow


def test_accepted_shape_on_edge_lines(spark):
    lines = POSTS + ["1\t2", "\t\t\t\t\t", "1\t200000\ta\tb\tc\td\t\t", "1\t200000\t\t\t\td", "1\t200000\ta\tb\tc\t\td"]
    df = lines_df(spark, lines)
    fast = {r.byte_offset for r in feed.accepted_posts(df).collect()}
    slow = {r.byte_offset for r in feed.validate_post_lines(df).where("accepted").collect()}
    assert fast == slow
