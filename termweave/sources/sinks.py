"""Text sinks for term counts and indexes.

Every writer fails if its output folder exists (Spark's default save mode).
Layouts: ``by_term`` puts each term in exactly one file and sorts every file
by term; ``total_order`` range-partitions so the files, read in name order,
form one sorted sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _shards(df: DataFrame, shards: int | None) -> int:
    if shards is not None:
        return shards
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shard_by_term(df: DataFrame, shards: int | None = None, then_by: tuple[str, ...] = ()) -> DataFrame:
    """Hash-partition by term into ``shards`` partitions, each sorted by term
    (then ``then_by``); a term lands in exactly one partition."""
    return df.repartition(_shards(df, shards), "term").sortWithinPartitions("term", *then_by)


def _write_lines(df: DataFrame, cols: list, path: str) -> None:
    df.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def write_term_counts(counts: DataFrame, path: str, shards: int | None = None) -> None:
    """Save ``term TAB doc_id TAB tf`` lines, one term per file, files sorted
    by term then doc_id (bytes)."""
    _write_lines(shard_by_term(counts, shards, ("doc_id",)), ["term", "doc_id", "tf"], path)


def write_sorted_term_counts(counts: DataFrame, path: str, shards: int | None = None) -> None:
    """Save term counts in total order: concatenating the files in name order
    gives the lines sorted by term, then doc_id."""
    ordered = counts.repartitionByRange(_shards(counts, shards), "term", "doc_id").sortWithinPartitions(
        "term", "doc_id"
    )
    _write_lines(ordered, ["term", "doc_id", "tf"], path)


def write_index(index: DataFrame, path: str, shards: int | None = None) -> None:
    """Save ``term TAB postings`` lines: exactly ``shards`` files, each term in
    one file, every file sorted by term."""
    n = _shards(index, shards)
    _write_lines(shard_by_term(index, n), ["term", "postings"], path)
    _add_empty_shards(index.sparkSession, path, n)


def _add_empty_shards(spark, path: str, shards: int) -> None:
    """Spark writes no file for an empty partition; create an empty part file
    for each such shard so the folder always holds exactly ``shards`` files."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    present = set()
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-"):
            present.add(int(name[5:10]))
    for i in range(shards):
        if i not in present:
            fs.create(jvm.org.apache.hadoop.fs.Path(folder, f"part-{i:05d}-empty.txt"), False).close()


def write_index_by_day(index: DataFrame, path: str) -> None:
    """Save a (day, term, postings) index as text partitioned by day, so a
    search for a date range reads only those days' folders.

    Rows are dealt out by ranges of (day, term), so a large day is written by
    several tasks, as several files."""
    (
        index.repartitionByRange("day", "term")
        .sortWithinPartitions("day", "term")
        .select("day", F.concat_ws("\t", "term", "postings").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("day")
        .text(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(term, postings) of an index that ``write_index`` saved."""
    parts = F.split("value", "\t", 2)
    return spark.read.text(path, lineSep="\n").select(parts[0].alias("term"), parts[1].alias("postings"))


def read_index_by_day(spark: SparkSession, path: str) -> DataFrame:
    """(day, term, postings) of an index that ``write_index_by_day`` saved."""
    day = F.regexp_extract("_metadata.file_path", r"/day=([0-9-]+)/[^/]*$", 1).cast("date")
    parts = F.split("value", "\t", 2)
    return spark.read.text(path, lineSep="\n").select(day.alias("day"), parts[0].alias("term"), parts[1].alias("postings"))
