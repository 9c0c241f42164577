"""Column expressions for tab-separated records and numeric ids.

Ids stay text: '007' and '7' are different documents.  Where a job needs an
id's value it reads it with ``try_cast``, so an oversized id drops a row
instead of failing the job (ANSI mode stays on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_THRESHOLD = 100000
# Post ids carry their creation time: milliseconds since this instant sit
# above bit 22 of the id.
EPOCH_MS = 1577836800000  # 2020-01-01T00:00:00Z
TIME_SHIFT_BITS = 22


def split_fields(line: Column) -> Column:
    """Tab-separated fields after dropping trailing tabs, as a line reader that
    discards trailing empty fields sees them; inner empty fields are kept."""
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)


def field_count(fields: Column) -> Column:
    """Number of split fields, -1 for a null line."""
    return F.coalesce(F.size(fields), F.lit(-1))


def is_digits(value: Column) -> Column:
    """One or more ASCII digits and nothing else (no sign, space or other script)."""
    return F.coalesce(value.rlike(r"\A[0-9]+\z"), F.lit(False))


def as_long(value: Column) -> Column:
    """The value of an all-digits field, null when it is not digits or does not
    fit a signed 64-bit integer."""
    return F.when(is_digits(value), value.try_cast("bigint"))


def created_ms(doc_id: Column) -> Column:
    """``created_at`` in milliseconds since 1970."""
    v = as_long(doc_id)
    return F.when(v > ID_THRESHOLD, F.lit(EPOCH_MS) + F.shiftright(v, TIME_SHIFT_BITS))


def created_at(doc_id: Column) -> Column:
    """Creation time encoded in a post id, null for ids that are not digits,
    do not fit 64 bits or are at or below the legacy-id threshold."""
    return F.timestamp_millis(created_ms(doc_id))


def entry(doc_id: Column, tf: Column) -> Column:
    """A posting entry 'doc_id:tf'."""
    return F.concat(doc_id.cast("string"), F.lit(":"), tf.cast("string"))
