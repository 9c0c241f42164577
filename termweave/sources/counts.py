"""Saved term counts: lines of ``term TAB doc_id TAB tf``.

Counts are read back as text, checked, and typed.  Only documents above the
id threshold reach an index built from saved counts; repeated (term, doc_id)
lines are kept as separate entries, never merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.fields import ID_THRESHOLD, as_long, field_count, is_digits, split_fields
from termweave.sources.tables import read_text_lines


def parse_term_counts(lines: DataFrame) -> DataFrame:
    """Lines with exactly three fields as (file_name, byte_offset, term, doc_id, tf) text."""
    f = lines.select("file_name", "byte_offset", split_fields(F.col("line")).alias("_f"))
    return f.where(field_count(F.col("_f")) == 3).select(
        "file_name",
        "byte_offset",
        F.get("_f", 0).alias("term"),
        F.get("_f", 1).alias("doc_id"),
        F.get("_f", 2).alias("tf"),
    )


def read_term_counts(spark, path: str) -> DataFrame:
    """Saved count files (a folder or glob) as raw (term, doc_id, tf) text
    rows, dropping lines without exactly three fields."""
    return parse_term_counts(read_text_lines(spark, path))


def valid_counts(parsed: DataFrame, doc_above: int | None = ID_THRESHOLD) -> DataFrame:
    """Keep numeric doc_id and tf that fit 64 bits, doc_id above ``doc_above``;
    ``tf`` becomes a number.  Accepts already-typed counts as well."""
    doc_value = as_long(F.col("doc_id").cast("string"))
    tf_value = as_long(F.col("tf").cast("string"))
    cond = doc_value.isNotNull() & tf_value.isNotNull()
    if doc_above is not None:
        cond = cond & (doc_value > doc_above)
    typed = {"doc_id": F.col("doc_id").cast("string").alias("doc_id"), "tf": tf_value.alias("tf")}
    out = [typed.get(c, F.col(c)) for c in parsed.columns]
    return parsed.where(F.coalesce(cond, F.lit(False))).select(*out)


def validate_term_counts(lines: DataFrame, doc_above: int | None = ID_THRESHOLD) -> DataFrame:
    """Typed counts (file_name, byte_offset, term, doc_id, tf) of the valid lines."""
    return valid_counts(parse_term_counts(lines), doc_above)


def rejected_count_lines(lines: DataFrame, doc_above: int = ID_THRESHOLD, keep_line: bool = False) -> DataFrame:
    """Each line an index build would drop, with the first rule it fails
    (and the raw line with ``keep_line``, for a quarantine table)."""
    f = lines.select("file_name", "byte_offset", "line", split_fields(F.col("line")).alias("_f"))
    doc_id, tf = F.get("_f", 1), F.get("_f", 2)
    reason = (
        F.when(field_count(F.col("_f")) != 3, F.lit("field_count"))
        .when(~is_digits(doc_id), F.lit("doc_id_not_numeric"))
        .when(~is_digits(tf), F.lit("tf_not_numeric"))
        .when(as_long(doc_id).isNull() | as_long(tf).isNull(), F.lit("out_of_range"))
        .when(as_long(doc_id) <= doc_above, F.lit("doc_id_not_above_threshold"))
    )
    out = ["file_name", "byte_offset", reason.alias("reason")] + (["line"] if keep_line else [])
    return f.select(*out).where(F.col("reason").isNotNull())
