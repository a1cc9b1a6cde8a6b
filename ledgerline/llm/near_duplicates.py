"""Near-duplicate documents by fast similarity sketches.

A document is the set of its word shingles.  Its sketch has a fixed number of
bins: in each round every shingle is hashed into one bin and the least value
stays; bins that are empty after as many rounds as there are bins are filled
one by one, so every bin fills and the share of equal bins keeps close to the
similarity of the sets.  Documents that agree in a band of bins are candidates,
and links are confirmed on the full sets.

Groups may be huge, so pairs within a group are not listed.  Documents with
equal sets count once; in each band bucket all others are compared with one
central leader and found links are joined to components; where a bucket still
holds several components, their documents are compared if they share one of
their rarest shingles, which no similar pair can avoid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.session import checkpoint_root, new_work_dir

WORDS = 4
PERCENT = 80
BINS, BAND = 128, 4
# Leaders per bucket before the rest is compared by rare shingles.
LEADERS = 2


def shingle_set(text: Column, words: int = WORDS) -> Column:
    """Hashes of the distinct shingles of a text.  With fewer words, the whole
    sequence is the only shingle; without words there is none."""
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    # The lambda binds the word list, so that a text is split once.
    tokens = F.array(F.array_remove(F.split(plain, r"[\x20\x09-\x0D]+"), ""))
    return F.transform(tokens, lambda w: F.array_distinct(F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))),
        # Single words, as slice() would copy the whole list each time; words
        # past the end are null and leave the hash as it is.
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))).otherwise(F.array().cast("array<bigint>"))))[0]


def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A new hash of each value per seed (a 64-bit finaliser)."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The similarity sketch of a non-empty set of hashes."""
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    # The top bits of a value are the round, so earlier rounds win.
    for step in range(2 * bins):
        drawn = _mix(shingles, step)
        value = (drawn >> np.uint64(16)) + (np.uint64(step) << np.uint64(48))
        if step < bins:
            np.minimum.at(filled, (drawn % np.uint64(bins)).astype(np.int64), value)
        else:
            filled[step - bins] = min(filled[step - bins], value.min())
        if filled.max() < np.iinfo(np.uint64).max:
            break
    return filled


def _with_bands(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set and the hashes
    of the sketch's bands."""
    rows = sets.select("doc_id", F.size("shingles").cast("long").alias("n_shingles"), "shingles")
    doc_type = sets.schema["doc_id"].dataType.simpleString()

    def bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        salt = np.arange(BINS // BAND).astype(np.uint64)
        for frame in frames:
            whole, found = [], []
            for shingles in frame["shingles"]:
                values = np.asarray(shingles, np.int64).view(np.uint64)
                whole.append([int(_mix(values, s).sum().view(np.int64)) for s in (1001, 1002)])
                key = salt
                if len(values):
                    for part in sketch(values).reshape(-1, BAND).T:
                        key = _mix(key ^ part, 7)
                found.append(key.view(np.int64) if len(values) else None)
            frame = frame.drop(columns="shingles")
            frame["set_a"], frame["set_b"] = zip(*whole) if whole else ((), ())
            frame["bands"] = found
            yield frame

    return rows.mapInPandas(bands, f"doc_id {doc_type}, n_shingles long, set_a long, "
                                   "set_b long, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose full sets are similar enough.  Texts travel to
    their pairs and are cut into shingles there, as they take less room."""
    sides = [texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    met = pairs.join(sides[1], "b").join(sides[0], "a").select(
        "a", "b", *[shingle_set(F.col(f"text_{side}"), words).alias(f"set_{side}") for side in "ab"])
    both = F.size(F.array_intersect("set_a", "set_b"))
    return met.where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent).select("a", "b")


def _rare_meetings(nodes: DataFrame, texts: DataFrame, percent: int, words: int = WORDS) -> DataFrame:
    """Pairs of ``nodes`` of different components that may be similar enough.

    Both sets list their shingles from the rarest on.  At the first one that
    two similar sets share, each still has to hold all they have in common:
    so ``ahead``, the shingles from there on, has a least size for any partner
    and a larger one for a partner that isn't smaller.  Copies of one text that
    were edited too much to be linked use up these places with their edits, so
    they don't meet."""
    sets = texts.join(nodes, texts["doc_id"] == nodes["node"]).select("node", "component", shingle_set(F.col("text"), words).alias("shingles"))
    terms = sets.select("node", "component", F.size("shingles").alias("n"),
                        F.explode_outer("shingles").alias("shingle"))
    common = terms.groupBy("shingle").count().where("count > 1")
    # Shingles that no other set has come first, but nobody can meet at them.
    rare = (terms.join(common, "shingle").groupBy("node", "component", "n")
                 .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
                 .select("node", "component", "n", F.size("shared").alias("ahead"), F.posexplode("shared").alias("at", "s"))
                 .select("node", "component", "n", (F.col("ahead") - F.col("at")).alias("ahead"), "s.shingle")
                 .where(F.col("ahead") * 100 >= F.col("n") * percent))
    smaller = rare.where(F.col("ahead") * (100 + percent) >= F.col("n") * 2 * percent)
    larger = rare.select("shingle", F.col("node").alias("b"), F.col("component").alias("its"),
                         F.col("n").alias("size"), F.col("ahead").alias("its_ahead"))
    return smaller.join(larger, "shingle").where(
        (F.struct("n", "node") < F.struct("size", "b")) & (F.col("component") != F.col("its"))
        & (F.least("ahead", "its_ahead") * (100 + percent) >= (F.col("n") + F.col("size")) * percent)
    ).select(F.col("node").alias("a"), "b")


def group_near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Link documents whose sets of shingles of ``words`` words have at least
    ``percent`` % in common.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id
    reachable over links, itself included), one row per row of ``docs``.
    Null or empty texts are linked with nothing; rows without an id keep a null
    component.  Rows that repeat an id are one document, of its least text."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text")
    work = new_work_dir(spark, "near-duplicates")
    _with_bands(docs.select("doc_id", shingle_set(F.col("text"), words).alias("shingles"))) \
        .write.parquet(f"{work}/sketches")
    sketches = spark.read.parquet(f"{work}/sketches")

    # One representative stands for all documents with the same set.
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"),
                                                                F.any_value("bands").alias("bands"))
    rows = classes.select("node", F.explode("bands").alias("band"))
    rows.write.parquet(f"{work}/bands")
    rows = spark.read.parquet(f"{work}/bands")
    shared = rows.groupBy("band").count().where("count > 1")
    met_in = rows.join(shared, "band")
    # What a group was copied from agrees with most of it, while two copies
    # may differ too much: it leads, as it meets the most documents.
    central = met_in.groupBy("node").agg(F.sum("count").alias("meets"))
    met_in.drop("count").join(central, "node").write.parquet(f"{work}/buckets")
    buckets = spark.read.parquet(f"{work}/buckets").withColumn("component", F.col("node"))

    # Of all texts, only those of candidates are needed from here on.
    candidates = buckets.select("node").distinct()
    (docs.join(candidates, docs["doc_id"] == candidates["node"]).groupBy("doc_id").agg(F.min("text").alias("text"))
         .write.parquet(f"{work}/texts"))
    texts = spark.read.parquet(f"{work}/texts")

    links = tested = None
    for draw in range(LEADERS + 1):
        # Buckets that hold one component need no more comparisons.
        parts = buckets.groupBy("band", "component").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.struct("meets", "node")).alias("top"))
        open_ = parts.groupBy("band").agg(
            F.max_by(F.struct(F.col("top.node").alias("leader"), "component"),
                     F.struct("n", "top") if draw else F.struct("top")).alias("leader"),
            F.count(F.lit(1)).alias("n_parts")).where("n_parts > 1")
        if draw < LEADERS:
            met = (buckets.join(open_.select("band", "leader"), "band")
                          .where("component != leader.component")
                          .select(F.col("leader.leader").alias("a"), F.col("node").alias("b")))
        else:
            met = _rare_meetings(buckets.join(open_.select("band"), "band")
                                        .select("node", "component").distinct(), texts, percent, words)
        met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if tested is not None:
            met = met.join(tested, ["a", "b"], "left_anti")
        met.write.parquet(f"{work}/met-{draw}")
        met = spark.read.parquet(f"{work}/met-{draw}")
        tested = met if tested is None else tested.unionByName(met)
        _confirmed(met, texts, percent, words).write.parquet(f"{work}/links-{draw}")
        found = spark.read.parquet(f"{work}/links-{draw}")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            groups = connected_components(links)
            buckets = (buckets.drop("component").join(groups, "node", "left")
                              .withColumn("component", F.coalesce("component", "node")))
    members = known.join(classes.drop("bands"), ["set_a", "set_b", "n_shingles"]).select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))
    if links is not None:
        members = members.join(groups.withColumnRenamed("node", "b"), "b", "left").select(
            "a", F.coalesce("component", "b").alias("b"))
    # A repeated id may belong to several sets: its least component counts.
    members = members.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("component_id"))
    return (sketches.join(members, "doc_id", "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
