"""Document fingerprints from the corpus's own middle vocabulary (I-Match).

Words that many or hardly any documents use say little about whether two texts
are alike, so only those in a band of inverse document frequency count.  This
lexicon is divided at random into many subsets.  A text has a signature for
each subset it has words of: a hash of these words, distinct and in order.  An
edit changes only the signatures of the subsets whose words it touches, so the
share of equal signatures tells how alike two texts are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.rows import stored
from termweave.sources.tables import read_table, spread

# Shares of all documents that a word of the lexicon is found in, both included.
BAND = (0.001, 0.1)
# Most words of the lexicon; if more are in the band, those in the most documents count.
LEXICON = 1 << 17
# A fingerprint has the signatures of the first of all 4096 subsets that the text has words of.
SUBSET_BITS = 12
SIGNATURES = 32

_SIGNATURE_BITS = 32 - SUBSET_BITS
_BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Even 64-bit hashes of the distinct words of a text, in lower case; none for null."""
    words = F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS)), "")
    return F.transform(words, lambda word: F.xxhash64(word).bitwiseAND(-2))


def middle_words(docs: DataFrame, band: tuple[float, float] = BAND, most: int = LEXICON) -> DataFrame:
    """The lexicon of ``docs`` (text): hashes (word) of the words within the band, at most ``most``."""
    found = docs.select(F.explode(word_hashes(F.col("text"))).alias("word")).groupBy("word").count()
    n = docs.count()
    inside = found.where(F.col("count").between(band[0] * n, band[1] * n))
    return stored(inside.orderBy(F.desc("count"), "word").limit(most).select("word"))


def add_fingerprint(df: DataFrame, words: str, whole: str, name: str) -> DataFrame:
    """``df`` with a new column ``name``: signatures of the first subsets that a
    text's words in column ``words`` (distinct hashes in ascending order) are from.

    A text without any word of the lexicon has the one signature in column
    ``whole``, or none if this is null."""
    subset = lambda i: F.shiftrightunsigned(F.get(words, i), 64 - SUBSET_BITS)
    begins = F.filter(F.transform(words, lambda _, i: i), lambda i: (i == 0) | (subset(i) != subset(i - 1)))

    def signature(begin: Column, i: Column) -> Column:
        end = F.coalesce(F.get("_begins", i + 1), F.size(words))
        content = F.pmod(F.xxhash64(F.slice(words, begin + 1, end - begin)), F.lit(1 << _SIGNATURE_BITS))
        return F.shiftleft(subset(begin), _SIGNATURE_BITS) + content

    found = F.slice(F.transform("_begins", signature), 1, SIGNATURES)
    without = F.array_compact(F.array(F.pmod(whole, F.lit(1 << 32))))
    # The beginnings are a column of their own, so that they are worked out once.
    return df.withColumn("_begins", begins).withColumn(name, F.when(F.size(words) > 0, found).otherwise(without)).drop("_begins")


def likeness(one: Column, other: Column) -> Column:
    """Share of equal signatures of two fingerprints, from 0 to 1, over the first
    subsets that either text has words of; 1 for two texts without words."""
    subsets = lambda signatures: F.transform(signatures, lambda s: F.shiftright(s, _SIGNATURE_BITS))
    compared = F.slice(F.array_sort(F.array_union(subsets(one), subsets(other))), 1, SIGNATURES)
    equal = F.array_intersect(compared, subsets(F.array_intersect(one, other)))
    return F.when(F.size(compared) > 0, F.size(equal) / F.size(compared)).otherwise(1.0)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def following_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, taken) for each distinct doc_id of ``docs`` (doc_id, text):
    the next larger one, the smallest after the largest, and a quarter of the
    text's length.  A null doc_id comes first.

    The ids are sorted in ranges; only the first id of each range is gathered."""
    ids = docs.groupBy("doc_id").agg(F.max(F.floor(F.coalesce(F.length("text"), F.lit(0)) / 4)).cast("int").alias("taken"))
    # Stored, so that every use below sees the same ranges.
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    firsts = ranged.groupBy("range").agg(F.min(F.struct("doc_id")).alias("first")).orderBy("range").collect()
    after = [(row["range"], next_row["first"]) for row, next_row in zip(firsts, firsts[1:] + firsts[:1])]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    firsts = docs.sparkSession.createDataFrame(after, f"range int, after struct<doc_id: {id_type}>")
    following = F.lead(F.struct("doc_id")).over(Window.partitionBy("range").orderBy("doc_id"))
    return (
        ranged.withColumn("following", following)
        .join(F.broadcast(firsts), "range")
        .select("doc_id", F.coalesce("following", "after")["doc_id"].alias("next_id"), "taken")
    )


def edited_texts(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the next doc_id and an edited text, whose
    last quarter gave way to the beginning of the next text: (id, next_id, text, edited).

    The ids are structs, which makes a null doc_id an id like any other."""
    texts = docs.select(F.struct("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    links = following_ids(docs).select(F.struct("doc_id").alias("previous"), F.struct(F.col("next_id").alias("doc_id")).alias("id"), "taken")
    beginnings = texts.join(links, "id").groupBy("previous", F.col("id").alias("next_id")).agg(F.min(F.left("text", "taken")).alias("beginning"))
    taken = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - taken), F.left("beginning", taken))
    return texts.join(beginnings, F.col("id") == F.col("previous")).select("id", "next_id", "text", edited.alias("edited"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of the texts of ``docs`` (doc_id, text) and of edited versions:
    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).

    An edited text has its last quarter replaced by the beginning of the next
    document's text.  A null text counts as empty.  Rows that share a doc_id are
    each edited with the same next document; where several rows are next, with
    the one whose beginning is the smallest, and compared with the one whose
    fingerprint is."""
    # Zero stands for the text itself: it brings along what else is known of the
    # text, and keeps texts without words of the lexicon.
    lexicon = middle_words(docs)
    lexicon = F.broadcast(lexicon.unionByName(docs.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("word"))))
    whole = lambda words: F.when(F.size(words) > 0, F.xxhash64(F.sort_array(words)))
    texts = edited_texts(docs).select(
        "id",
        F.monotonically_increasing_id().alias("row"),
        F.struct("next_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")).alias("known"),
        word_hashes(F.col("text")).alias("own"),
        word_hashes(F.col("edited")).alias("new"),
    )
    texts = texts.withColumn("known", F.struct("known.*", whole("own").alias("own"), whole("new").alias("new")))
    # Hashes are even, so one more marks a word of the edited text.
    marked = F.concat(F.array(F.lit(0).cast("bigint")), "own", F.transform("new", lambda word: word + 1))
    words = texts.select("id", "row", "known", F.explode(marked).alias("marked")).select(
        "id",
        "row",
        F.when(F.col("marked") == 0, F.col("known")).alias("known"),
        F.col("marked").bitwiseAND(-2).alias("word"),
        (F.col("marked") % 2 != 0).alias("is_new"),
    )
    words = words.join(lexicon, "word")
    # Texts are dealt out by id already, so this needs no further shuffle.
    found = words.groupBy("id", "row").agg(
        F.first("known", ignorenulls=True).alias("known"),
        F.sort_array(F.collect_list(F.when(~F.col("is_new") & (F.col("word") != 0), F.col("word")))).alias("own"),
        F.sort_array(F.collect_list(F.when(F.col("is_new"), F.col("word")))).alias("new"),
    )
    found = add_fingerprint(add_fingerprint(found, "own", "known.own", "one"), "new", "known.new", "other")
    found = stored(found.select("id", "known.next_id", "known", F.col("one").alias("own"), F.col("other").alias("new")))
    following = found.groupBy(F.col("id").alias("next_id")).agg(F.min("own").alias("next"))
    return found.join(following, "next_id").select(
        "id.doc_id",
        "known.n_chars",
        "known.edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("new")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited text from another one."""
    return compare_with_edits(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))
