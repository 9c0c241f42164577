"""Byte-pair encoding of long texts, a word at a time.

A byte-level tokenizer first splits a text by a pattern and merges bytes only
within the pieces.  A single space between two characters that aren't white
space always begins a piece, so a text may be cut there: each part encodes to
the same ids on its own.  Words repeat, so their ids are remembered."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import tiktoken

ID_BYTES = 4
# Remembered words in one Python worker, about 100 MB of memory at most.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 40

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_GAP = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(path: str | None = None) -> bytes:
    """The content of a tokenizer file; byte_bpe_50k.json of $TOKENIZER_DIR by default."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_bytes()


def _byte_of_character() -> dict[str, int]:
    """Bytes by the characters that stand for them in a vocabulary: printable
    Latin-1 characters for themselves, those from 256 on for the others in order."""
    plain = [b for b in range(256) if 33 <= b < 127 or b > 160 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Ids of each word after a space, worked out when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < REMEMBERED and len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes and decodes with a byte-level BPE tokenizer file.

    Ids come as unsigned 32-bit little-endian numbers in one byte string."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        vocab, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merged = [vocab[a + b] for a, b in merges]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("this needs a byte-level BPE tokenizer whose ids follow the order of its merges")
        as_byte = _byte_of_character()
        ranks = {bytes(map(as_byte.__getitem__, token)): i for token, i in vocab.items() if token not in special}
        self.special = special
        self._bpe = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._words = _Words(lambda text: array("I", self._bpe.encode_ordinary(text)).tobytes())
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in special.items()}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()
        first, *words = _CUT.split(text) if _GAP.search(text) else text.split(" ")
        start = self._words.encode(first) if first else b""
        return start + b"".join(map(self._words.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def text_encoder(file: bytes) -> TextEncoder:
    """The encoder of a tokenizer file, one for all tasks of a Python worker."""
    return TextEncoder(file)
