"""Licence scans of whole texts.

One Aho-Corasick automaton finds the notice phrases in a text's words, another
one the identifier tags (``SPDX-License-Identifier:``) in its characters.  The
expression after a tag is parsed with the shunting-yard method, where ``with``
binds tighter than ``and``, and ``and`` tighter than ``or``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.rows import ship_package, values
from termweave.sources.tables import read_table, spread

# Phrases that alone count as a mention of a licence.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Phrases of licence notices; they only add labels.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "all rights reserved": "proprietary",
}
# Families of identifiers by how they begin; the longest beginning counts.
FAMILIES = ("mit", "apache", "gpl", "lgpl", "agpl", "mpl", "bsd", "isc", "cc-by", "cc0", "unlicense", "epl", "zlib")
# Licences that allow any use if the notice stays.
PERMISSIVE = {"mit", "apache", "bsd", "isc", "cc0", "unlicense", "zlib", "cc-by"}
TAG = "spdx-license-identifier:"

# Everything but ASCII letters, digits and longer characters parts words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


@cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase in BASE_PHRASES | NOTICE_PHRASES:
        phrases.add_word(f" {phrase} ", phrase)
    tags.add_word(TAG, TAG)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def family(identifier: str) -> str:
    """The licence family of an identifier such as ``gpl-2.0-or-later``; the identifier itself if none is known."""
    return max((f for f in FAMILIES if identifier.startswith(f)), key=len, default=identifier)


def parse_expression(text: str) -> list[str] | None:
    """A lower-case licence expression in postfix order, or null if it is malformed.

    Reads as far as the expression goes and ignores what follows it."""
    output: list[str] = []
    operators: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(text):
        if operand_next and token == "(":
            operators.append(token)
        elif operand_next and token not in _BINDS and token != ")":
            output.append(token)
            operand_next = False
        elif not operand_next and token in _BINDS:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[token]:
                output.append(operators.pop())
            operators.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in operators:
            while operators[-1] != "(":
                output.append(operators.pop())
            operators.pop()
        else:
            break
    if operand_next or "(" in operators:
        return None
    return output + operators[::-1]


def evaluate(postfix: list[str]) -> tuple[set[str], bool]:
    """Families that an expression names, and whether it can be met with permissive licences alone.

    An exception after ``with`` changes neither."""
    stack: list[tuple[set[str], bool]] = []
    for token in postfix:
        if token in _BINDS:
            (right, right_free), (left, left_free) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((left, left_free))
            else:
                stack.append((left | right, left_free or right_free if token == "or" else left_free and right_free))
        else:
            stack.append(({family(token)}, family(token) in PERMISSIVE))
    return stack.pop()


COLUMNS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "expressions array<string>, permissive boolean"
)


def scan_text(text: str | None) -> tuple:
    """The COLUMNS of one text."""
    text = text or ""
    phrases, tags = _automata()
    words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split(b" ")
    words = [word for word in words if word]
    line = b" ".join([b"", *words, b""]).decode()
    base, labels, starts = set(), set(), []
    n_notices = 0
    at = counted = 0
    for end, phrase in phrases.iter(line):
        if phrase in BASE_PHRASES:
            start = end - len(phrase)
            # Words before the phrase, counted on from the last match; ends never go back, starts may.
            counted += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            starts.append(counted - 1)
            base.add(BASE_PHRASES[phrase])
        else:
            labels.add(NOTICE_PHRASES[phrase])
            n_notices += 1
    expressions, permissive = [], []
    lower = text.lower() if ":" in text else ""
    for end, _ in tags.iter(lower):
        postfix = parse_expression(lower[end + 1 : _line_end(lower, end)])
        if postfix:
            named, free = evaluate(postfix)
            labels |= named
            permissive.append(free)
            expressions.append(" ".join(postfix))
    evidence = len(starts) + n_notices + 2 * len(expressions)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
        ",".join(sorted(base | labels)), 1 - 0.5**evidence, expressions, all(permissive) if permissive else None,
    )


def _line_end(text: str, start: int) -> int:
    end = text.find("\n", start)
    return len(text) if end < 0 else end


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string()), pa.bool_()]
    for batch in batches:
        rows = [scan_text(text) for text in values(batch.column("text"))]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        found = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names=["doc_id", *names])


def scan_texts(docs: DataFrame) -> DataFrame:
    """Licence mentions of ``docs`` (doc_id, text), one row each: doc_id and

    - ``n_words``, ``n_base``: words, and places where a base phrase stands;
    - ``first_word``, ``last_word``: smallest and largest start of those places, in words from 0, else null;
    - ``base_labels``, ``labels``: licences of the base phrases, and those of notices and tags too;
    - ``score``: 0 without a mention, and half as far from 1 with each one (a tag counts as two);
    - ``expressions``, ``permissive``: tag expressions in postfix order, and whether
      permissive licences alone can meet all of them (null without a tag).

    A null text is an empty one; malformed tag expressions are left out."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan_batches, f"doc_id long, {COLUMNS}")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions in every document."""
    return scan_texts(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))
