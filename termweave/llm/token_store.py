"""Token ids on disk, with document boundaries in Elias-Fano form.

A store is a Parquet folder.  Each row is a block of documents in ascending
doc_id order: one array of all their ids, in two bytes each if the vocabulary
allows, and the ends of the documents in it.  An end is cut into low bits, which
are stored as they are, and high bits, which are stored as the gaps between ones
in a bit string: about two bits and the low ones for each document instead of a
64-bit offset.  The place of every 256th one is noted, so any boundary is found
without reading the bit string from its start."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.rows import ship_package, values
from termweave.llm.tokenizing import ID_BYTES, text_encoder, tokenizer_file
from termweave.session import fresh_path
from termweave.sources.tables import read_table

END_ID = 2
# A block is closed once it holds this many ids.
BLOCK_TOKENS = 1 << 21
SELECT_STEP = 256

BLOCKS = (
    "block long, doc_ids array<long>, n_tokens long, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, selected array<int>"
)


@dataclass
class EliasFano:
    """Ascending numbers in near-minimal space."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    selected: np.ndarray

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        n = len(numbers)
        low_bits = max(0, (int(numbers[-1]) // n).bit_length() - 1) if n else 0
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        ones = (numbers >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), ones[::SELECT_STEP].astype(np.int32))

    def select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``, from the bits around them: of the high
        bits, only stretches between noted ones that hold a wanted one are read."""
        places = np.asarray(places, np.int64)
        if len(places) and not 0 <= places.min() <= places.max() < self.n:
            raise IndexError(places)
        high, ones = np.frombuffer(self.high, np.uint8), np.zeros(len(places), np.int64)
        order = np.argsort(places, kind="stable")
        steps, first = np.unique(places[order] // SELECT_STEP, return_index=True)
        for step, wanted in zip(steps.tolist(), np.split(order, first[1:]), strict=True):
            start = int(self.selected[step])
            end = int(self.selected[step + 1]) if step + 1 < len(self.selected) else 8 * len(high)
            bits = np.unpackbits(high[start // 8 : -(-end // 8)])
            ones[wanted] = start + np.flatnonzero(bits[start % 8 :])[places[wanted] % SELECT_STEP]
        at = places[:, None] * self.low_bits + np.arange(self.low_bits)
        low = np.frombuffer(self.low, np.uint8)[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
        return ((ones - places) << self.low_bits) + low @ (1 << np.arange(self.low_bits))


def _blocks(batches: Iterator[pa.RecordBatch], file: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(file)
    end = end_id.to_bytes(ID_BYTES, "little")
    id_bytes = 2 if max(max(encoder.token_bytes), end_id) < 1 << 16 else ID_BYTES
    number = TaskContext.get().partitionId() << 32
    doc_ids, parts, ends, total = [], [], [], 0

    def block() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4").astype(f"<u{id_bytes}")
        bounds = EliasFano.of(np.array(ends, np.int64))
        row = {
            "block": number, "doc_ids": doc_ids, "n_tokens": total, "id_bytes": id_bytes, "ids": ids.tobytes(),
            "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high, "selected": bounds.selected.tolist(),
        }
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row.values(), kinds, strict=True)], names=list(row))

    for batch in batches:
        for doc_id, text in zip(values(batch.column("doc_id")), values(batch.column("text")), strict=True):
            ids = encoder.encode(text) + end
            total += len(ids) // ID_BYTES
            doc_ids.append(doc_id)
            parts.append(ids)
            ends.append(total)
            if total >= BLOCK_TOKENS:
                yield block()
                number += 1
                doc_ids, parts, ends, total = [], [], [], 0
    if doc_ids:
        yield block()


def write_token_store(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path``.

    Documents lie in ascending doc_id order, those without a doc_id first, and
    each one ends with ``end_id``.  A null text has no other id."""
    ship_package(docs.sparkSession)
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, file.value, end_id), BLOCKS).write.parquet(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One block at a time as Python objects."""
    return (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist())


def _places(row: dict, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the documents at ``wanted`` start and end in their block, by its select structure."""
    bounds = EliasFano(row["n_docs"], row["low_bits"], row["low"], row["high"], np.array(row["selected"]))
    return np.where(wanted > 0, bounds.select(np.maximum(wanted - 1, 0)), 0), bounds.select(wanted)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        starts, ends = _places(row, np.arange(row["n_docs"]))
        ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
        sums = [crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        yield pa.RecordBatch.from_pydict(
            {
                "block": np.full(len(ends), row["block"]), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": starts, "n_tokens": ends - starts, "ids_crc32": pa.array(sums, pa.int64()),
            }
        )


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        starts, ends = _places(row, np.array([d["place"] for d in row["wanted"]]))
        ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
        for doc, start, end in zip(row["wanted"], starts.tolist(), ends.tolist(), strict=True):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array([doc["doc_id"]], pa.int64()), "ids": pa.array([ids[start:end].astype(np.int32)], pa.list_(pa.int32()))}
            )


def read_documents(store: DataFrame, wanted: DataFrame) -> DataFrame:
    """The token ids of chosen documents: (doc_id, ids), with their end id.

    ``store`` is a token store as ``spark.read.parquet`` gives it.  Documents
    whose doc_id is in ``wanted`` (doc_id) are found by their block's select
    structure; a null matches none, and rows that share a doc_id are all
    returned."""
    ship_package(store.sparkSession)
    places = store.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).join(wanted.select("doc_id"), "doc_id", "left_semi")
    by_block = places.groupBy("block").agg(F.collect_list(F.struct("place", "doc_id")).alias("wanted"))
    blocks = store.withColumn("n_docs", F.size("doc_ids")).drop("doc_ids", "n_tokens").join(by_block, "block")
    return blocks.mapInArrow(_chosen, "doc_id long, ids array<int>")


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a token store lies: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts all ids before the document's first one, ``ids_crc32`` is
    the checksum of its ids as 32-bit numbers."""
    ship_package(spark)
    blocks = spark.read.parquet(path)
    # A row for each two million ids, so this running sum stays short.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    inside = blocks.withColumn("n_docs", F.size("doc_ids")).mapInArrow(_documents, "block long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return inside.join(starts, "block").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def store_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token ids, and their places read back from the files."""
    path = fresh_path(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return read_boundaries(spark, path)
