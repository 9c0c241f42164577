"""Packing documents into training windows of several sizes.

Every window size is a tier.  A document fills windows of the largest size
first; what is left of it goes to the smallest tier that holds it.  From the
largest tier down, a window takes the longest rest of its tier, then the
longest shorter ones that fit, and at last a part cut from a longer one, so it
ends exactly full.  Windows of a tier are then dealt to training steps of equal
token counts, heavy ones (long pieces, whose attention costs most) and light
ones in turn, so the steps take about equally long."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.rows import ship_package, values
from termweave.llm.tokenizing import ID_BYTES, text_encoder, tokenizer_file
from termweave.sources.tables import read_table, spread

TIERS = (256, 512, 1024, 2048)
END_ID = 1
STEP_TOKENS = 1 << 16
# Documents are packed together until they hold this many tokens.
POOL_TOKENS = 1 << 22

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "tier long, step_id long"
)


@dataclass
class Window:
    """``pieces``: document, start in it, length."""

    tier: int
    pieces: list[tuple[int, int, int]] = field(default_factory=list)

    @property
    def attention(self) -> int:
        return sum(length * length for _, _, length in self.pieces)


def pack(pieces: list[tuple[int, int, int]], tiers: tuple[int, ...] = TIERS) -> tuple[list[Window], list[tuple[int, int, int]]]:
    """Full windows made of ``pieces`` (document, start, length), and the pieces
    left over, which are too few for another one of the smallest size."""
    windows, rests = [], []
    for doc, start, length in pieces:
        whole = length - length % tiers[-1]
        windows += [Window(tiers[-1], [(doc, start + at, tiers[-1])]) for at in range(0, whole, tiers[-1])]
        if length > whole:
            rests.append((length - whole, doc, start + whole))
    rests.sort()
    left = sum(length for length, _, _ in rests)
    for tier, shorter in zip(reversed(tiers), [*reversed(tiers[:-1]), 0], strict=True):
        while left >= tier and rests[-1][0] > shorter:
            window, gap = Window(tier), tier
            while gap:
                # The longest rest that fits, or else a part of the longest one.
                at = bisect_right(rests, gap, key=lambda rest: rest[0])
                length, doc, start = rests.pop(at - 1 if at else -1)
                taken = min(length, gap)
                window.pieces.append((doc, start, taken))
                if length > taken:
                    insort(rests, (length - taken, doc, start + taken))
                gap -= taken
            windows.append(window)
            left -= tier
    return windows, [(doc, start, length) for length, doc, start in rests]


def deal_to_steps(windows: list[Window], step_tokens: int = STEP_TOKENS) -> list[list[Window]]:
    """Windows of one tier in steps of at most ``step_tokens``, with even shares of the attention cost."""
    n_steps = -(-len(windows) * windows[0].tier // step_tokens) if windows else 0
    steps: list[list[Window]] = [[] for _ in range(n_steps)]
    for k, window in enumerate(sorted(windows, key=lambda w: -w.attention)):
        turn, place = divmod(k, n_steps)
        steps[place if turn % 2 == 0 else n_steps - 1 - place].append(window)
    return steps


def _pack_partition(batches: Iterator[pa.RecordBatch], file: bytes, end_id: int, tiers: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(file)
    end = end_id.to_bytes(ID_BYTES, "little")
    first = TaskContext.get().partitionId() << 32
    n_windows = n_steps = 0
    docs: dict[int, tuple[int | None, bytes]] = {}
    waiting: list[tuple[int, int, int]] = []

    def flush(last: bool) -> pa.RecordBatch:
        nonlocal waiting, n_windows, n_steps
        windows, waiting = pack(waiting, tiers)
        if last and waiting:
            length = sum(length for _, _, length in waiting)
            windows.append(Window(next(t for t in tiers if t >= length), waiting))
            waiting = []
        rows = []
        for tier in tiers:
            for step in deal_to_steps([w for w in windows if w.tier == tier]):
                for window in step:
                    offset = 0
                    for doc, start, length in window.pieces:
                        doc_id, ids = docs[doc]
                        part = memoryview(ids)[ID_BYTES * start : ID_BYTES * (start + length)]
                        rows.append((doc_id, start, length, crc32(part), len(ids) // ID_BYTES, first + n_windows, offset, tier, first + n_steps))
                        offset += length
                    n_windows += 1
                n_steps += 1
        for doc in docs.keys() - {doc for doc, _, _ in waiting}:
            del docs[doc]
        names = [column.split()[0] for column in PIECES.split(", ")]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    number = pooled = 0
    for batch in batches:
        for doc_id, text in zip(values(batch.column("doc_id")), values(batch.column("text")), strict=True):
            ids = encoder.encode(text) + end
            docs[number] = (doc_id, ids)
            waiting.append((number, 0, len(ids) // ID_BYTES))
            number += 1
            pooled += len(ids) // ID_BYTES
            if pooled >= POOL_TOKENS:
                yield flush(last=False)
                pooled = 0
    yield flush(last=True)


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int = END_ID, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in windows of at most ``tiers[-1]`` tokens.

    ``tokenizer`` is the content of a tokenizer file.  A document is its text's
    ids and ``end_id``; a null text has the latter only.  Each row is a piece:
    ``length`` ids from ``start`` on, at ``offset`` in the window ``sequence_id``
    of size ``tier``, which is part of the training step ``step_id``.  All
    windows are full but the last one of each partition.  Rows that share a
    doc_id are packed as documents of their own."""
    ship_package(docs.sparkSession)
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack_partition(batches, file.value, end_id, tiers), PIECES
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows of 256 to 2048 tokens."""
    return pack_documents(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")), tokenizer_file())
