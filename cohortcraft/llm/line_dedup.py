"""Line deduplication by an exact set-similarity join.

A line is the set of its words. A line is removed where an earlier line, by document id and then
position, is the same or has a Jaccard similarity of at least ``threshold``.

1. Words are ordered by rarity. Each distinct line keeps its words in that order.
2. Prefix filter: similar lines share one of their ``n - ceil(threshold * n) + 1`` rarest words, so
   lines are filed under those only. Length filter: their sizes differ by the threshold at most.
   Positional filter: the words behind the shared one must suffice to reach the threshold. Bitmap
   filter: each of a line's 128 bits tells whether an odd number of its words falls there, so two lines have at
   least as many words of their own as they have different bits.
3. Pairs that pass are verified by their exact overlap.

Only whether an earlier match exists counts, so not all pairs are needed. Each line is first compared
with the earliest line under each of its rare words, one pair per filed word; in a group of near
copies this settles nearly every line. The few lines left are compared with all earlier ones.

Any fixed order of the words gives the same result; rarity only keeps the lists short. It is looked up
in a table of fixed size: a byte per hash bucket with the magnitude of the number of its words.
Words are told apart by 32-bit hashes; that two different words of a pair of lines share one has odds of
about one in a million.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortcraft.llm.words import WORD, words
from cohortcraft.plans import store

RARITY_BUCKETS = 1 << 18
#: Lines are filed under one slice of the words after another, which bounds the disk that takes.
WORD_SLICES = 2
#: Columns of 64 bits each.
BITMAPS = ("bits", "more_bits")
_HASH_BITS = 57


def _saved(df: DataFrame, path: str) -> DataFrame:
    """The same rows, written once to the shared folder."""
    spark = df.sparkSession
    with store.shuffle_files_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def _saved_by_id(df: DataFrame, path: str, name: str) -> DataFrame:
    """The same rows as table ``name``, stored in buckets of id, so that joins on id need not shuffle them again."""
    spark = df.sparkSession
    with store.shuffle_files_removed(spark):
        df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").option("path", path).saveAsTable(name)
    return spark.table(name)


def rarity_table(docs: DataFrame) -> bytes:
    """Per hash bucket, the number of binary digits of the number of its words in the corpus."""
    rows = docs.select(F.explode(words(F.col("text").cast("string"))).alias("word")).groupBy(
        F.pmod(F.xxhash64("word"), F.lit(RARITY_BUCKETS)).cast("int").alias("bucket")).agg(
        F.floor(F.log2(F.count(F.lit(1)))).cast("int").alias("digits")).collect()
    table = bytearray(RARITY_BUCKETS)
    for bucket, digits in rows:
        table[bucket] = digits
    return bytes(table)


def rare_first(line: Column, table: bytes) -> Column:
    """The line's distinct words as longs that sort by rarity, then hash."""
    digits = lambda h: F.ascii(F.substring(F.lit(table), F.pmod(h, F.lit(RARITY_BUCKETS)).cast("int") + 1, F.lit(1)).cast("string"))
    code = lambda h: F.shiftleft(digits(h).cast("long"), _HASH_BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << _HASH_BITS) - 1)))
    return F.sort_array(F.array_distinct(F.transform(F.transform(words(line), lambda w: F.xxhash64(w)), code)))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, text_id, pos, line) for every line with a word; doc and text_id name the document."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64(text).alias("text_id"),
                       F.posexplode(F.split(text, "\n")).alias("pos", "line")).where(F.rlike("line", F.lit(WORD)))


def _parity(part: int) -> Column:
    """64 bits: whether an odd number of the line's words has each hash from ``64 * part`` on, modulo all bits."""
    place = lambda w: F.pmod(w, F.lit(64 * len(BITMAPS))) - 64 * part
    bit = lambda w: F.when(place(w).between(0, 63), F.call_function("shiftleft", F.lit(1).cast("long"), place(w))).otherwise(F.lit(0).cast("long"))
    return F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def _enough(n: Column, m: Column, threshold: float) -> Column:
    """Smallest overlap of sets of n and m words that reaches the threshold."""
    return F.ceil((n + m) * F.lit(threshold / (1 + threshold)) - 1e-9)


def _could_match(threshold: float) -> Column:
    """Length, positional and bitmap filters on a word that lines x and y are both filed under."""
    n, m = F.col("n"), F.col("y_n")
    rest = 1 + F.least(n - F.col("at"), m - F.col("y_at"))
    enough = _enough(n, m, threshold)
    return (n * threshold <= m + 1e-9) & (m * threshold <= n + 1e-9) & (rest >= enough) & (
        sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"y_{c}"))) for c in BITMAPS) <= n + m - 2 * enough)


def _verified(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """Ids of the later line of each pair (id, y_id) whose overlap reaches the threshold."""
    x = lines.select("id", F.struct("first", "words").alias("x"))
    y = lines.select(F.col("id").alias("y_id"), F.struct("first", "words").alias("y"))
    both = pairs.join(x, "id").join(y, "y_id")
    overlap = F.size(F.array_intersect("x.words", "y.words"))
    return both.where(overlap >= _enough(F.size("x.words"), F.size("y.words"), threshold)).select(
        F.when(F.col("x.first") > F.col("y.first"), F.col("id")).otherwise(F.col("y_id")).alias("id")).distinct()


def lines_with_earlier_match(lines: DataFrame, threshold: float, folder: str) -> DataFrame:
    """(id) of each distinct line that is similar to an earlier other line.

    ``lines`` has id, first (its earliest place), words (hashes, rarest first) and the bitmaps. Steps are stored
    in ``folder``.
    """
    n = F.size("words")
    filed = lines.select("id", *BITMAPS, F.col("first.doc").alias("doc"), n.alias("n"), F.posexplode(
        F.slice("words", 1, n - F.ceil(n * F.lit(threshold) - 1e-9).cast("int") + 1)).alias("at", "word"),
    ).withColumn("at", F.col("at") + 1)
    other = [F.col(c).alias(f"y_{c}") for c in ("id", *BITMAPS, "doc", "n", "at")]
    possible = (F.col("id") != F.col("y_id")) & _could_match(threshold)
    slices = [F.pmod("word", F.lit(WORD_SLICES)) == i for i in range(WORD_SLICES)]

    mine = ("id", *BITMAPS, "n", "at")
    leader = F.min(F.struct("doc", "id", *BITMAPS, "n", "at")).over(W.partitionBy("word"))
    near = [
        _saved(filed.where(part).withColumn("y", leader).select(
            *mine, *[F.col(f"y.{c}").alias(f"y_{c}") for c in mine],
        ).where(possible).select("id", "y_id").distinct(), f"{folder}/near-{i}") for i, part in enumerate(slices)
    ]
    settled = _saved(_verified(reduce(DataFrame.unionByName, near).distinct(), lines, threshold), f"{folder}/settled")

    earlier = F.col("y_doc").isNull() | (F.col("y_doc") <= F.coalesce("doc", F.col("y_doc")))
    rest = [
        _saved(filed.where(part).join(settled, "id", "left_anti").join(filed.where(part).select("word", *other), "word").where(
            earlier & possible).select("id", "y_id").distinct(), f"{folder}/rest-{i}") for i, part in enumerate(slices)
    ]
    return settled.unionByName(_verified(reduce(DataFrame.unionByName, rest).distinct(), lines, threshold)).distinct()


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc, text_id, removed): positions, from 0, of the lines to remove from each document.

    Reads doc_id and text; other columns are ignored. Only documents that lose a line are returned.
    Lines without a word are neither removed nor compared. Documents without an id come first.
    Rows that repeat both doc_id and text are one document.
    """
    spark = docs.sparkSession
    run = uuid.uuid4().hex
    folder, table_name = f"{store.shared_dir(spark)}/line_dedup/{run}", f"lines_{run}"
    table = rarity_table(docs)
    place = F.struct("doc", "text_id", "pos")
    coded = _lines(docs).select(F.xxhash64("line").alias("id"), place.alias("place"), F.transform(
        rare_first(F.col("line"), table), lambda w: F.hash(w)).alias("words"))
    try:
        lines = _saved_by_id(coded.groupBy("id").agg(F.min("place").alias("first"), F.any_value("words").alias("words")).select(
            "*", *[_parity(i).alias(c) for i, c in enumerate(BITMAPS)]), f"{folder}/steps/lines", table_name)
        matched = lines_with_earlier_match(lines, threshold, f"{folder}/steps").withColumn("matched", F.lit(True))
        verdict = lines.select("id", "first").join(matched, "id", "left")
        places = _lines(docs).select(place.alias("place"), F.xxhash64("line").alias("id"))
        gone = places.join(verdict, "id").where(F.col("matched") | ~F.col("place").eqNullSafe(F.col("first")))
        removed = _saved(gone.groupBy("place.doc", "place.text_id").agg(
            F.sort_array(F.collect_set("place.pos")).alias("removed")), f"{folder}/removed")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        store.remove_own(spark, f"{folder}/steps")
    return removed


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without their repeated lines. All columns and rows are kept; text changes.

    A document whose lines are all removed keeps an empty text.
    """
    gone = repeated_lines(docs, threshold)
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_doc"),
                       F.xxhash64(F.col("text").cast("string")).alias("_text_id"))
    joined = rows.join(gone, rows["_doc"].eqNullSafe(gone["doc"]) & (rows["_text_id"] == gone["text_id"]), "left")
    left = F.array_join(F.filter(F.split("_row.text", "\n"), lambda _, i: ~F.array_contains("removed", i)), "\n")
    return joined.select(F.when(F.col("removed").isNull(), F.col("_row")).otherwise(
        F.col("_row").withField("text", left)).alias("_row")).select("_row.*")
