"""Feed lines: splitting, validation and quarantine of tab-separated posts.

A feed line is ``doc_id TAB author_id TAB screen_name TAB display_name TAB
text TAB entities``.  Validation rules run in a fixed order and a rejected line
carries the first rule it fails, so rejects can be quarantined and counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.fields import (
    ID_THRESHOLD,
    as_long,
    field_count,
    is_digits,
    split_fields,
)

POST_FIELDS = ("doc_id", "author_id", "screen_name", "display_name", "text", "entities")
REJECT_REASONS = (
    "field_count",
    "doc_id_not_numeric",
    "author_not_numeric",
    "author_out_of_range",
    "author_not_above_threshold",
)


def _with_fields(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return lines.select(*keep, split_fields(F.col("line")).alias("_f"))


def _fields(prefix_cols: list, with_fields: DataFrame) -> DataFrame:
    return with_fields.select(
        *prefix_cols, *[F.get("_f", i).alias(n) for i, n in enumerate(POST_FIELDS)]
    )


def reject_reason(fields, author_above: int | None = ID_THRESHOLD):
    """The first failed rule of a split line, null when it is accepted."""
    doc_id, author = F.get(fields, 0), F.get(fields, 1)
    reason = (
        F.when(field_count(fields) != 6, F.lit("field_count"))
        .when(~is_digits(doc_id), F.lit("doc_id_not_numeric"))
        .when(~is_digits(author), F.lit("author_not_numeric"))
        .when(as_long(author).isNull(), F.lit("author_out_of_range"))
    )
    if author_above is not None:
        reason = reason.when(as_long(author) <= author_above, F.lit("author_not_above_threshold"))
    return reason


# An accepted line in one pattern: digit doc_id, digit author_id, three more
# fields, a non-empty sixth field, then only tabs.  Filtering on the raw line
# keeps the split out of the filter, so lines are split once, after it.
_ACCEPTED_SHAPE = r"\A[0-9]++\t[0-9]++\t[^\t]*+\t[^\t]*+\t[^\t]*+\t[^\t]++\t*+\z"


def accepted_line(line, author_above: int | None = ID_THRESHOLD):
    """True for lines every validation rule accepts (see ``reject_reason``)."""
    author = F.substring_index(F.substring_index(line, "\t", 2), "\t", -1)
    ok = line.rlike(_ACCEPTED_SHAPE) & author.try_cast("bigint").isNotNull()
    if author_above is not None:
        ok = ok & (author.try_cast("bigint") > author_above)
    return F.coalesce(ok, F.lit(False))


def parse_posts(lines: DataFrame) -> DataFrame:
    """Lines with exactly six fields, split into the post fields as text."""
    wf = _with_fields(lines, ("file_name", "byte_offset"))
    return _fields(["file_name", "byte_offset"], wf.where(field_count(F.col("_f")) == 6))


def filter_numeric_ids(posts: DataFrame) -> DataFrame:
    """Posts whose doc_id and author_id are both non-empty ASCII digit runs."""
    return posts.where(is_digits(F.col("doc_id")) & is_digits(F.col("author_id")))


def filter_authors(posts: DataFrame, above: int = ID_THRESHOLD) -> DataFrame:
    """Posts whose author id, read as a 64-bit integer, exceeds ``above``."""
    return posts.where(F.coalesce(as_long(F.col("author_id")) > above, F.lit(False)))


def select_documents(posts: DataFrame) -> DataFrame:
    """The indexed part of a post: (doc_id, text)."""
    return posts.select("doc_id", "text")


def validate_post_lines(lines: DataFrame, author_above: int | None = ID_THRESHOLD) -> DataFrame:
    """Every line with ``accepted`` and the first failed rule as ``reason``."""
    wf = _with_fields(lines, ("file_name", "byte_offset"))
    reason = reject_reason(F.col("_f"), author_above)
    return wf.select(
        "file_name",
        "byte_offset",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def accepted_posts(
    lines: DataFrame,
    extra: tuple[str, ...] = (),
    author_above: int | None = ID_THRESHOLD,
) -> DataFrame:
    """Accepted lines split into the six fields, with file_name, byte_offset and
    any ``extra`` input columns (such as arrived_at) carried along."""
    keep = ("file_name", "byte_offset", *extra)
    ok = lines.where(accepted_line(F.col("line"), author_above))
    return _fields(list(keep), _with_fields(ok, keep))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason and raw text, for a quarantine table."""
    wf = lines.select("file_name", "byte_offset", "line", split_fields(F.col("line")).alias("_f"))
    reason = reject_reason(F.col("_f"))
    return wf.select("file_name", "byte_offset", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def rejected_lines_by_reason(lines: DataFrame) -> DataFrame:
    """Rejected line counts per (file_name, reason)."""
    v = validate_post_lines(lines)
    return (
        v.where(~F.col("accepted"))
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def file_ingest_summary(lines: DataFrame) -> DataFrame:
    """Per feed file: lines, accepted, rejected, bytes (line plus its end) and arrival."""
    wf = lines.select(
        "file_name",
        "arrived_at",
        (F.octet_length("line") + 1).alias("_bytes"),
        reject_reason(split_fields(F.col("line"))).isNull().alias("_ok"),
    )
    return wf.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_ok")).alias("n_accepted"),
        F.count_if(~F.col("_ok")).alias("n_rejected"),
        F.sum("_bytes").cast("bigint").alias("n_bytes"),
        F.max("arrived_at").alias("arrived_at"),
    )
