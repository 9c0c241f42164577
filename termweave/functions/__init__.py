"""Column-level building blocks: tokenizing, case folding, fields and ids."""

from termweave.functions.fields import (
    ID_THRESHOLD,
    as_long,
    created_at,
    entry,
    field_count,
    is_digits,
    split_fields,
)
from termweave.functions.text import (
    DEFAULT_STOP_WORDS,
    MAX_TOKEN_LENGTH,
    TOKEN_PATTERN,
    TOKEN_PATTERN_RE2,
    fold_case,
    token_array,
)

__all__ = [
    "DEFAULT_STOP_WORDS",
    "ID_THRESHOLD",
    "MAX_TOKEN_LENGTH",
    "TOKEN_PATTERN",
    "TOKEN_PATTERN_RE2",
    "as_long",
    "created_at",
    "entry",
    "field_count",
    "fold_case",
    "is_digits",
    "split_fields",
    "token_array",
]
