"""Sessions of author activity, kept current as feed files arrive.

Posts of one author belong to the same session while neighbours were created at
most half an hour apart.  Posts created within the same half hour by the clock
are therefore always together, and only adjacent half hours can be joined.  The
stream keeps a small summary of each half hour in Spark's own streaming state,
so a line that comes late looks at the half hours around it and no others.  A
session's changes go through Spark's file sink, which stores each batch once,
however often the stream stops and restarts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from termweave.functions.fields import created_ms
from termweave.sources import feed

GAP_MS = 30 * 60 * 1000

CHANGES = "author_id string, start_ms bigint, end_ms bigint, n_docs bigint, n_lines bigint, change bigint"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Part = tuple[int, int, int, int]


def session_keeper() -> StatefulProcessor:
    """What the stream does with an author's posts.  As a local class it travels
    with the query, so executors need not have this package installed."""

    class AuthorSessions(StatefulProcessor):
        """Turns an author's new posts (doc_id, ms) into new, changed and withdrawn sessions."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.parts = handle.getMapState("parts", "half_hour bigint", "lo bigint, hi bigint, n_docs bigint, n_lines bigint")
            self.docs = handle.getMapState("docs", "half_hour bigint", "doc_ids array<string>")
            self.changes = handle.getValueState("changes", "n bigint")

        def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
            known: dict[int, Part | None] = {}
            before: set[int] = set()
            touched: set[int] = set()
            for chunk in rows:
                new = {half_hour: posts for half_hour, posts in chunk.groupby(chunk["ms"] // GAP_MS)}
                before |= {session[0] for session in self._sessions(known, {n for h in new for n in (h - 1, h, h + 1)})}
                for half_hour, posts in new.items():
                    known[half_hour] = self._add(known, half_hour, posts)
                touched |= new.keys()
            after = self._sessions(known, touched)
            gone = before - {session[0] for session in after} - self._starts_beside(known, touched)
            change = self.changes.get()[0] + 1 if self.changes.exists() else 0
            self.changes.update((change,))
            found = [(key[0], *session, change) for session in after] + [(key[0], start, None, 0, 0, change) for start in gone]
            yield pd.DataFrame(found, columns=["author_id", "start_ms", "end_ms", "n_docs", "n_lines", "change"]).astype({"end_ms": "Int64"})

        def _part(self, known: dict[int, Part | None], half_hour: int) -> Part | None:
            if half_hour not in known:
                place = (int(half_hour),)
                known[half_hour] = tuple(self.parts.getValue(place)) if self.parts.containsKey(place) else None
            return known[half_hour]

        def _add(self, known: dict[int, Part | None], half_hour: int, posts: pd.DataFrame) -> Part:
            place, old = (int(half_hour),), self._part(known, half_hour)
            doc_ids = set(posts["doc_id"]) | (set(self.docs.getValue(place)[0]) if old else set())
            lo, hi, n_lines = int(posts["ms"].min()), int(posts["ms"].max()), len(posts)
            if old:
                lo, hi, n_lines = min(lo, old[0]), max(hi, old[1]), n_lines + old[3]
            part = (lo, hi, len(doc_ids), n_lines)
            self.docs.updateValue(place, (sorted(doc_ids),))
            self.parts.updateValue(place, part)
            return part

        def _sessions(self, known: dict[int, Part | None], half_hours: set[int]) -> list[Part]:
            """The sessions (start, end, n_docs, n_lines) that have posts in any of ``half_hours``."""
            found, covered = [], None
            for half_hour in sorted(half_hours):
                if self._part(known, half_hour) is None or covered is not None and half_hour <= covered:
                    continue
                first = half_hour
                while self._joined(known, first - 1):
                    first -= 1
                parts, covered = [self._part(known, first)], first
                while self._joined(known, covered):
                    covered += 1
                    parts.append(self._part(known, covered))
                found.append((parts[0][0], parts[-1][1], sum(p[2] for p in parts), sum(p[3] for p in parts)))
            return found

        def _joined(self, known: dict[int, Part | None], half_hour: int) -> bool:
            """Whether this half hour and the next one belong to one session."""
            here, following = self._part(known, half_hour), self._part(known, half_hour + 1)
            return here is not None and following is not None and following[0] - here[1] <= GAP_MS

        def _starts_beside(self, known: dict[int, Part | None], touched: set[int]) -> set[int]:
            """Starts of the sessions next to the new posts that these did not reach."""
            return {session[0] for session in self._sessions(known, {n for h in touched for n in (h - 1, h + 1)})}

    return AuthorSessions()


def start_sessions(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the sessions of every author current, from a stream of feed lines.

    Each batch adds its new, changed and withdrawn sessions to ``out_dir``.
    Rejected lines and those whose doc_id holds no creation time are left out;
    repeated lines count as lines, their document once."""
    spark = stream.sparkSession
    posts = feed.accepted_posts(stream).select("author_id", "doc_id", created_ms(F.col("doc_id")).alias("ms"))
    changes = (
        posts.where(F.col("ms").isNotNull())
        .groupBy("author_id")
        .transformWithStateInPandas(session_keeper(), CHANGES, outputMode="Append", timeMode="None")
    )
    writer = changes.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # Keyed maps need this state store; a query keeps the one that it was started with.
    provider = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_PROVIDER, provider)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions after the last processed batch: (author_id, session_start, session_end, n_docs, n_lines)."""
    changes = spark.read.schema(CHANGES).parquet(out_dir)
    newest = changes.groupBy("author_id", "start_ms").agg(F.max_by(F.struct("end_ms", "n_docs", "n_lines"), "change").alias("_s"))
    return newest.where(F.col("_s.end_ms").isNotNull()).select(
        "author_id",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis("_s.end_ms").alias("session_end"),
        "_s.n_docs",
        "_s.n_lines",
    )
