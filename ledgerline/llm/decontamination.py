"""Benchmark decontamination: find benchmark windows in training documents.

The benchmark's word windows form a hash table that is broadcast (in blocks,
each below a fixed number of windows); documents are scanned window by window
against it, a hit is verified word by word, and the words it covers are
counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

WINDOW = 10
# Windows per broadcast table: about 300 MB of ten-word windows.
BROADCAST_WINDOWS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with
    A-Z in lower case.  Null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _window_hash(words: Column | str, start: Column, length: int) -> Column:
    # Word by word: slice() would copy the whole text's words for each window.
    return F.xxhash64(*[F.get(words, start + k) for k in range(length)])


def _windows(words: str, length: int) -> Column:
    """Start (0-based), length and hash of every window of ``length`` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"),
        _window_hash(words, i, length).alias("hash")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark: ``hash``, ``length``, ``words`` and
    the ``items`` that hold them.  An item shorter than ``window`` words is
    one window; an item without words has none."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    full = (items.where(F.size("words") >= window)
                 .select("item_id", "words", F.explode(_windows("words", window)).alias("w"))
                 .select("item_id", F.expr("slice(words, w.start + 1, w.length)").alias("words")))
    short = items.where((F.size("words") > 0) & (F.size("words") < window))
    return (full.unionByName(short).groupBy("words").agg(F.collect_set("item_id").alias("items"))
                .select(_window_hash("words", F.lit(0), window).alias("hash"), F.size("words").alias("length"),
                        "words", "items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Documents that hold benchmark windows: ``doc_id``, ``text_hash``,
    ``n_hit`` (words inside any occurrence) and ``items`` (ids found, sorted as
    strings).  Null texts hold nothing; repeated rows give one row."""
    checkpoint_root(docs.sparkSession)
    table = benchmark_windows(benchmark, window).checkpoint()
    sizes = {r["length"]: r["count"] for r in table.groupBy("length").count().collect()}
    blocks = max(1, -(-sum(sizes.values()) // broadcast_windows))
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          words_of(F.col("text")).alias("doc_words"))
    every = F.concat(*[_windows("doc_words", n) for n in sorted(sizes)]) if sizes else \
        _windows("doc_words", window)
    scanned = (scanned.withColumn("windows", every)
                      # Not explode(): the filter Spark derives from it would
                      # build all windows of a text a second time.
                      .withColumn("w", F.explode_outer("windows"))
                      .select("doc_id", "text_hash", "doc_words", "w.*"))
    found = []
    for block in range(blocks):
        part = table.where(F.pmod("hash", F.lit(blocks)) == block)
        # The words are compared only where the hashes agree: inside
        # coalesce() the comparison is no join key.
        found.append(scanned.join(F.broadcast(part.drop("length")), "hash")
                     .where(F.expr("coalesce(slice(doc_words, start + 1, length) = words, false)"))
                     .select("doc_id", "text_hash", "start", "length", "items"))
    hits = reduce(DataFrame.unionByName, found)
    covered = F.flatten(F.collect_list(F.expr("sequence(start, start + length - 1)")))
    return hits.groupBy("doc_id", "text_hash").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.col("items").cast("array<string>"))))).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window.  All
    columns stay; so do repeated and null rows that hold none."""
    hits = benchmark_hits(docs, benchmark, window).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"])
                     & (F.xxhash64(docs["text"]) == hits["hit_hash"]), "left_anti")
