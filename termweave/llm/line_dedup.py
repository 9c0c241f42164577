"""Lines that repeat an earlier line of the corpus, exactly or but for a few edits.

How many characters may differ grows with the length of the shorter line.  If k
may, a line is cut into k + 1 segments, and at least one of them stands unchanged
in every line within k edits, moved by no more characters than edits can lie
before and after it.  Lines are therefore indexed under the hashes of their
segments and of the places where those of other lines can have moved to.  Lines
that meet there are candidates, and the edit distance of the whole lines decides.
Most are settled by the earliest line under their key; only the others are
compared with every earlier one there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.rows import stored
from termweave.session import bounded_broadcast
from termweave.sources.tables import read_table

# Lines of so many characters may differ in one, and in one more with every fourfold length.
# In shorter ones a single character often changes what they say.
FIRST_EDIT = 8
BROADCAST_KEYS = 1_000_000

HAS_WORD = r"[^\x20\x09-\x0D]"


def _lines(docs: DataFrame) -> DataFrame:
    """Each line with a word: its document and place, a 128-bit hash, and the line."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(HAS_WORD))
    return lines.select(
        F.struct("doc_id", "line_no").alias("place"),
        F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("hash"),
        "line",
    )


def allowed_edits(n: Column, first_edit: int = FIRST_EDIT) -> Column:
    """Edits within which a line of ``n`` characters and a longer one are repeats."""
    # Half a unit more keeps exact powers clear of rounding.
    return F.floor(F.log2(F.floor(n / first_edit) + 0.5) / 2).cast("int") + 1


def _close(a: str, b: str, first_edit: int) -> Column:
    """Whether two whole lines are within the edits allowed."""
    edits = allowed_edits(F.least(F.length(a), F.length(b)), first_edit)
    return F.call_function("levenshtein", F.col(a), F.col(b), edits) >= 0


def _sketch(line: str) -> Column:
    """For 128 groups of neighbouring characters, whether the line has an odd number of them.

    An edit removes two such neighbours and adds two at most, so it changes four groups at most."""

    def add(sketch: Column, char: Column) -> Column:
        group = F.hash(sketch["last"], char)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), group)
        first = group.bitwiseAND(F.lit(64)) == 0
        a, b = (F.when(here, sketch[half].bitwiseXOR(bit)).otherwise(sketch[half]) for half, here in (("a", first), ("b", ~first)))
        return F.struct(char.alias("last"), a.alias("a"), b.alias("b"))

    none = F.lit(0).cast("bigint")
    return F.aggregate(F.split(line, ""), F.struct(F.lit("").alias("last"), none.alias("a"), none.alias("b")), add, lambda s: F.struct(s["a"], s["b"]))


def _indexed(lines: DataFrame, first_edit: int) -> DataFrame:
    """``lines`` under every key that they may share with a line close to them.

    Segments are measured on a length rounded down, so that most lines of similar
    length are cut alike; a line near the lower end of its range is also cut as
    the lines below it are.  Segments of the first half are placed from the start
    of the line, the others from its end."""
    n, k = F.col("_n"), F.col("_k")
    long = lines.withColumn("_n", F.length("line")).where(n >= first_edit)
    lengths = F.array(n, F.greatest(n - allowed_edits(n, first_edit), F.lit(first_edit)))
    lengths = long.withColumn("_length", F.explode(lengths)).withColumn("_k", allowed_edits(F.col("_length"), first_edit))
    least = f"shiftleft({first_edit}, 2 * _k - 2)"
    cut = F.expr(f"_length - (_length - {least}) % greatest(1, shiftright({least}, 2))")
    # The second length only counts where it is cut in another way.
    cuts = lengths.withColumn("_cut", cut).where((F.col("_length") == n) | (F.col("_cut") + F.expr(f"greatest(1, shiftright({least}, 2))") <= n))
    segments = cuts.withColumn("_i", F.explode(F.sequence(F.lit(0), k)))
    moves = F.least(F.col("_i"), k - F.col("_i"))
    moved = segments.withColumn("_move", F.explode(F.sequence(-moves, moves)))
    width = F.expr("cast(_cut div (_k + 1) as int)")
    start = F.when(2 * F.col("_i") <= k, F.col("_i") * width).otherwise(n - (k + 1 - F.col("_i")) * width) + F.col("_move")
    key = F.xxhash64("_cut", "_i", F.substring(F.col("line"), start + 1, width))
    return moved.select(key.alias("key"), *lines.columns)


def near_repeats(lines: DataFrame, first_edit: int = FIRST_EDIT) -> DataFrame:
    """Hashes of the lines that are close to another line which comes first."""
    keys = _indexed(lines.select("hash", "line"), first_edit).groupBy("key").agg(F.min("hash.a").alias("low"), F.max("hash.a").alias("high"))
    shared = bounded_broadcast(stored(keys.where("low <> high").select("key")), BROADCAST_KEYS, "keys shared by lines")
    # Only places and hashes go through the join and the shuffle, never the lines themselves.
    members = _indexed(lines, first_edit).select("key", "hash", "place").join(shared, "key")
    members = stored(members.groupBy("key", "hash").agg(F.min("place").alias("place")))
    found = bounded_broadcast(stored(members.select("hash").distinct()), BROADCAST_KEYS, "lines that share keys")
    texts = stored(lines.join(found, "hash", "left_semi").select("hash", "line").distinct())
    sketch = F.struct(F.length("line").alias("length"), allowed_edits(F.length("line"), first_edit).alias("edits"), _sketch("line").alias("groups"))
    members = stored(members.join(texts.select("hash", sketch.alias("sketch")), "hash"))

    apart = sum(F.bit_count(F.col(f"sketch.groups.{half}").bitwiseXOR(F.col(f"other.sketch.groups.{half}"))) for half in "ab")
    near = F.abs(F.col("sketch.length") - F.col("other.sketch.length")) <= F.col("sketch.edits")
    alike = (F.col("other.place") < F.col("place")) & near & (apart <= 4 * F.least("sketch.edits", "other.sketch.edits"))

    def repeats(later: DataFrame, earlier: DataFrame) -> DataFrame:
        pairs = later.join(earlier, "key").where(alike).select("hash", F.col("other.hash").alias("other_hash")).distinct()
        others = texts.select(F.col("hash").alias("other_hash"), F.col("line").alias("other_line"))
        lines_of = pairs.join(texts, "hash").join(others, "other_hash")
        return lines_of.where(_close("line", "other_line", first_edit)).select("hash").distinct()

    other = F.struct("place", "hash", "sketch")
    settled = stored(repeats(members, members.groupBy("key").agg(F.min(other).alias("other"))))
    left = members.join(settled, "hash", "left_anti")
    return settled.union(repeats(left, members.select("key", other.alias("other"))))


def first_lines(docs: DataFrame, first_edit: int = FIRST_EDIT) -> DataFrame:
    """Lines of each row of ``docs`` (doc_id, text) that repeat no earlier one: (doc_id, n_lines, n_repeats, kept_lines).

    Lines are ordered by doc_id and place; ``kept_lines`` are places from 0, and
    ``n_lines`` counts the lines with a word, the only ones looked at.  A line
    close to an earlier one is a repeat even if that one is a repeat itself.
    Lines of ``first_edit`` characters, four at least, may differ in one, and in
    one more with every fourfold length.  Rows that share a doc_id are taken as
    one document."""
    if first_edit < 4:
        raise ValueError("first_edit must be 4 or more")
    lines = _lines(docs)
    firsts = lines.groupBy("hash").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    kept = firsts.join(near_repeats(lines, first_edit), "hash", "left_anti")
    by_document = kept.groupBy(F.col("place.doc_id").alias("_id")).agg(F.array_sort(F.collect_set("place.line_no")).alias("kept_lines"))
    n_lines = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(HAS_WORD)))
    counted = docs.select("doc_id", n_lines.alias("n_lines"))
    kept_lines = F.coalesce("kept_lines", F.array().cast("array<int>"))
    return counted.join(by_document, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size(kept_lines)).alias("n_repeats"), kept_lines.alias("kept_lines")
    )


def drop_repeated_lines(docs: DataFrame, first_edit: int = FIRST_EDIT) -> DataFrame:
    """``docs`` with repeated lines taken out of its texts; lines without a word stay."""
    found = first_lines(docs, first_edit).select(F.col("doc_id").alias("_id"), F.col("kept_lines").alias("_kept")).dropDuplicates(["_id"])
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~line.rlike(HAS_WORD) | F.array_contains("_kept", i))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left")
    return joined.select(*[(F.array_join(kept, "\n") if c == "text" else docs[c]).alias(c) for c in docs.columns])


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its lines no earlier document or line has."""
    return first_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
