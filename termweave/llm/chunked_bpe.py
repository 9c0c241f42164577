"""Byte-pair encoding that encodes passages shared by documents once.

A rolling hash over eight bytes places chunk boundaries, so a passage is cut
alike in every document that holds it, whatever stands before it.  Only the
inner part of a chunk, from its first to its last gap between two letters, has
the same ids everywhere; a worker encodes it once and looks it up as long as it
keeps turning up.  What two neighbours leave at their joint is encoded as one piece.  A
chunk without such gaps goes into the joint whole, which thereby grows until
both of its ends agree with an encoding of the whole text."""

from __future__ import annotations

import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.rows import ship_package, values
from termweave.llm.tokenizing import TextEncoder, text_encoder, tokenizer_file
from termweave.sources.tables import read_table, spread

WINDOW = 8
# One boundary in about so many bytes.
CHUNK = 1024
# Chunks remembered by one Python worker, those used last, about 60 MB at most with CHUNK bytes each.
REMEMBERED = 20_000
LONGEST_REMEMBERED = 8 * CHUNK

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FIRST_GAP = re.compile(rb"[A-Za-z] (?=[A-Za-z])")
_LAST_GAP = re.compile(rb"(?s:.*)[A-Za-z]( )(?=[A-Za-z])")


def chunk_boundaries(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, which depend on the eight bytes before them only."""
    if len(data) <= WINDOW:
        return [len(data)]
    windows = np.ndarray(len(data) - WINDOW + 1, "<u8", data, strides=(1,))
    ends = np.flatnonzero((windows * _MIX) >> np.uint64(40) < (1 << 24) // CHUNK) + WINDOW
    return [*ends[ends < len(data)].tolist(), len(data)]


class ChunkEncoder:
    """Encodes texts by their chunks and remembers what it has encoded."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder
        # The chunk that was not needed for longest comes first, and goes first.
        self.known: OrderedDict[bytes, bytes] = OrderedDict()
        self.reused_bytes = 0

    def _inner_ids(self, part: bytes) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            ids = self.encoder.encode(part.decode())
            if len(part) <= LONGEST_REMEMBERED:
                self.known[part] = ids
                if len(self.known) > REMEMBERED:
                    self.known.popitem(last=False)
        else:
            self.known.move_to_end(part)
            self.reused_bytes += len(part)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The same ids as TextEncoder.encode gives."""
        if not text:
            return b""
        if any(token in text for token in self.encoder.special):
            return self.encoder.encode(text)
        data, start, out, joint = text.encode("utf-8", "replace"), 0, [], []
        for end in chunk_boundaries(data):
            chunk, start = data[start:end], end
            first, last = _FIRST_GAP.search(chunk), _LAST_GAP.match(chunk)
            if not first or last.start(1) < first.end():
                joint.append(chunk)
                continue
            joint.append(chunk[: first.end() - 1])
            out.append(self.encoder.encode(b"".join(joint).decode()))
            out.append(self._inner_ids(chunk[first.end() - 1 : last.start(1)]))
            joint = [chunk[last.start(1) :]]
        out.append(self.encoder.encode(b"".join(joint).decode()))
        return b"".join(out)


@lru_cache(maxsize=2)
def chunk_encoder(file: bytes) -> ChunkEncoder:
    """The chunk encoder of a tokenizer file, one for all tasks of a Python worker."""
    return ChunkEncoder(text_encoder(file))


def encode_texts(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text): (doc_id, ids), with no ids for a null or empty text."""
    ship_package(docs.sparkSession)
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = chunk_encoder(file.value)
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(text), "<i4") for text in values(batch)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, np.int32)]))

    return docs.select("doc_id", encoded("text").alias("ids"))


def _digests(batches: Iterator[pa.RecordBatch], file: bytes) -> Iterator[pa.RecordBatch]:
    encoder = chunk_encoder(file)
    decimal = [str(i) for i in range(max(encoder.encoder.token_bytes) + 1)]
    for batch in batches:
        counts, as_ids, as_text = [], [], []
        for text in values(batch.column("text")):
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            counts.append(len(ids))
            as_ids.append(sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
            as_text.append(sha256(encoder.encoder.decode(ids).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(as_ids, pa.string()), pa.array(as_text, pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def digest_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both:
    (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    ship_package(spark)
    file = spark.sparkContext.broadcast(tokenizer_file())
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return spread(docs).mapInArrow(
        lambda batches: _digests(batches, file.value), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
