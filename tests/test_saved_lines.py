"""Saved index and count lines with every malformed shape (made-up content)."""

from termweave.operators import postings as P
from termweave.sources.counts import rejected_count_lines, validate_term_counts

INDEX_LINES = [
    "orphan-line-without-tab",
    "river\t200002:10;abc:2;:3;123:;77:x;88:-1;99;200001:9",
    "river\t200001:1;200001:1;",
    "stone\t100:1;200:2;300:3",
    "\t5:1",
    "empty\t",
    "huge\t1:99999999999999999999;2:1",
    "",
]


def _lines(spark, lines, folder="saved/index-a-000"):
    rows = [(f"{folder}/part-r-00000", i * 100, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")


COUNT_LINES = [
    "river\t200001\t1",
    "river\t 200002\t1",
    "river\t200003\t-1",
    "river\t200004\t0",
    "river\t200005\tx",
    "river\t200006\t1.5",
    "river\t200007\t",
    "river\t200008\t99999999999999999999",
    "river\t200009\t007",
    "river\t99999\t4",
    "river\t200010",
    "river\t200011\t1\textra",
    "",
    "river\t200001\t1",
]


def test_count_validation_and_reasons(spark):
    lines = _lines(spark, COUNT_LINES, "saved/counts-000")
    kept = sorted((r.doc_id, r.tf) for r in validate_term_counts(lines).collect())
    assert kept == [("200001", 1), ("200001", 1), ("200004", 0), ("200009", 7)]
    reasons = {r.byte_offset // 100: r.reason for r in rejected_count_lines(lines).collect()}
    assert reasons == {
        1: "doc_id_not_numeric",
        2: "tf_not_numeric",
        4: "tf_not_numeric",
        5: "tf_not_numeric",
        6: "field_count",
        7: "out_of_range",
        9: "doc_id_not_above_threshold",
        10: "field_count",
        11: "field_count",
        12: "field_count",
    }
    pairs = P.sum_counts(validate_term_counts(lines).select("term", "doc_id", "tf"))
    assert {(r.doc_id, r.tf) for r in pairs.collect()} == {("200001", 2), ("200004", 0), ("200009", 7)}
