"""Fuzzy repeated passages by collinear chaining.

Runs of SEED words are hashed, and a sparse choice of them (the least hash of
every window) becomes a document's seeds.  Each seed that several documents
share is matched with its first holder only, so a passage that thousands share
costs one match per copy; where neighbouring seeds have different first holders,
the first document with both is matched as well.  Matches of two documents are chained in order: a
Fenwick tree finds the best earlier match to go on from, gaps cost.  The gaps
and ends of each chain are then aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import words_of
from ledgerline.session import new_work_dir

SEED, CHOICE = 8, 16
# A passage has at least so many words, of which this share agrees.
LEAST_WORDS, LEAST_SHARE = 50, 0.8
# Cost per word between two matches, and the longest gap a passage may have.
GAP_COST, LONGEST_GAP = 0.1, 40


def choose_seeds(hashes: np.ndarray, choice: int = CHOICE) -> np.ndarray:
    """Positions of the least hash of every window of ``choice`` hashes."""
    if len(hashes) <= choice:
        return np.array([hashes.argmin()]) if len(hashes) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, choice)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def chain_matches(here: list[int], there: list[int]) -> list[list[int]]:
    """Chains of matches that ascend on both sides, best first.

    Matches are given in the order of ``here``; a chain lists their indices.
    No match is in two chains."""
    ranks = {p: i + 1 for i, p in enumerate(sorted(set(there)))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    score, before = [], []
    pending: list[int] = []
    for i, (a, b) in enumerate(zip(here, there)):
        # Matches at one place do not follow each other.
        if pending and here[pending[-1]] < a:
            for j in pending:
                entry, at = (score[j] + GAP_COST * (here[j] + there[j]), j), ranks[there[j]]
                while at < len(tree):
                    tree[at] = max(tree[at], entry)
                    at += at & -at
            pending = []
        best, at = (float("-inf"), -1), ranks[b] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a + b)
        j = best[1]
        goes_on = j >= 0 and gain > 0 and max(a - here[j], b - there[j]) <= LONGEST_GAP + SEED
        score.append(SEED + (gain if goes_on else 0.0))
        before.append(j if goes_on else -1)
        pending.append(i)
    chains, used = [], set()
    for i in sorted(range(len(here)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def align(a: list[str], b: list[str]) -> int:
    """Words that agree, in order, between two short lists."""
    if a == b:
        return len(a)
    return sum(m.size for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())


def _extend(a: list[str], b: list[str]) -> int:
    """How far two lists agree from their start, over single differing words."""
    reach = i = misses = 0
    while i < min(len(a), len(b)) and misses < 3:
        if a[i] == b[i]:
            reach, misses = i + 1, 0
        else:
            misses += 1
        i += 1
    return reach


def _matched_turns(shared: DataFrame) -> DataFrame:
    """Matches that hold passages together whose parts have different first holders.

    Where two seeds in a row lead to different documents, or to places that do not
    follow each other, the two are looked up together: their first holder has both.
    ``shared`` lists all seeds in several documents, first holders included."""
    in_text = Window.partitionBy("doc_id").orderBy("at")
    after = {f"next_{c}": F.lead(c).over(in_text) for c in ("at", "seed", "source_id", "there")}
    reach = LONGEST_GAP + SEED
    turns = (shared.withColumns(after).where(F.col("next_at") - F.col("at") <= reach)
                   .where((F.col("source_id") != F.col("next_source_id"))
                          | ~(F.col("next_there") - F.col("there")).between(1, reach))
                   .select("doc_id", "at", "next_at", F.xxhash64("seed", "next_seed").alias("turn")))
    first = turns.groupBy("turn").agg(F.min(F.struct("doc_id", "at", "next_at")).alias("source"),
                                      F.max("doc_id").alias("last")).where("source.doc_id != last")
    return turns.join(first, "turn").where("doc_id != source.doc_id").select(
        "doc_id", F.col("source.doc_id").alias("source_id"), F.inline(F.array(
            F.struct("at", F.col("source.at").alias("there")),
            F.struct(F.col("next_at").alias("at"), F.col("source.next_at").alias("there")))))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS,
                      least_share: float = LEAST_SHARE) -> DataFrame:
    """Passages that a document shares with an earlier one (by id).

    Returns one row per passage: ``doc_id``, ``source_id``, ``start_word``,
    ``n_words``, ``source_start`` (0-based words) and ``share`` of agreeing
    words.  A passage that many documents share is reported for each of them
    but the first, with a document that holds the same words.  Documents with
    equal texts count as one: each copy is reported whole.  Null texts and ids
    and texts below ``least_words`` have no passages."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "passages")
    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), "text")
    firsts = texts.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    texts.select("doc_id", "h1", "h2", F.size(words_of(F.col("text"))).alias("n_words")).join(
        firsts.where("n > 1"), ["h1", "h2"]).where("doc_id != first_id").select(
        "doc_id", F.col("first_id").alias("source_id"), "n_words").write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    worded = docs.where("doc_id is not null and text is not null").select(
        "doc_id", words_of(F.col("text")).alias("words"))
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - SEED), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(SEED)]))
    hashed = worded.select("doc_id", F.when(F.size("words") >= least_words, hashes).alias("hashes"))

    def seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[frame["hashes"].notna()]
            chosen = [choose_seeds(np.asarray(h)) for h in frame["hashes"]]
            if chosen:
                rows = pd.DataFrame({
                    "doc_id": frame["doc_id"].repeat([len(c) for c in chosen]).to_numpy(),
                    "at": np.concatenate(chosen),
                    "seed": np.concatenate([np.asarray(h)[c] for h, c in zip(frame["hashes"], chosen)])})
                # Every use of a seed meets the first elsewhere.  A document's n-th
                # use also meets the n-th, so that repetitive passages chain as well.
                use = rows.groupby(["doc_id", "seed"]).cumcount()
                rows["again"] = False
                later = rows[use > 0].assign(again=True)
                later["seed"] += use[use > 0] * 0x9E3779B97F4A7C1
                yield pd.concat([rows, later])

    hashed.mapInPandas(seeds, f"doc_id {doc_type}, at int, seed long, again boolean").join(
        copies.select("doc_id"), "doc_id", "left_anti").write.parquet(f"{work}/seeds")
    found = spark.read.parquet(f"{work}/seeds")
    holders = found.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("source"),
                                        F.max("doc_id").alias("last"))
    found.join(holders.where("source.doc_id != last").select("seed", "source"), "seed").select(
        "doc_id", "at", "seed", "again", F.col("source.doc_id").alias("source_id"), F.col("source.at").alias("there")
        ).write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")
    held = ["doc_id", "source_id", "at", "there"]
    matches = (shared.where("doc_id != source_id").select(*held).union(_matched_turns(shared.where("not again")).select(*held))
                     .groupBy("doc_id", "source_id")
                     .agg(F.array_sort(F.collect_set(F.struct("at", "there"))).alias("m"))
                     .where(F.size("m") > 1))

    def chains(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, source, m in zip(frame["doc_id"], frame["source_id"], frame["m"]):
                here, there = [p["at"] for p in m], [p["there"] for p in m]
                told: set[int] = set()
                for chain in chain_matches(here, there):
                    # Ends may still grow by a window of seeds on each side.
                    if here[chain[-1]] - here[chain[0]] + SEED + 2 * LONGEST_GAP >= least_words and len(chain) > 1 \
                            and not told.issuperset(here[i] for i in chain):
                        told.update(here[i] for i in chain)
                        rows.append((doc, source, [here[i] for i in chain], [there[i] for i in chain]))
            yield pd.DataFrame(rows, columns=["doc_id", "source_id", "here", "there"])

    matches.mapInPandas(chains, f"doc_id {doc_type}, source_id {doc_type}, here array<int>, there array<int>"
                        ).write.parquet(f"{work}/chains")
    chained = spark.read.parquet(f"{work}/chains")

    # Chains ask for the words around them on both sides.  Whole texts are moved
    # once to meet the places asked for, each listed once however many chains
    # lead there; only the words cut out go on.
    for side, at in (("a", "here"), ("b", "there")):
        first = F.greatest(F.element_at(at, 1) - LONGEST_GAP, F.lit(0))
        chained = chained.withColumn(f"first_{side}", first).withColumn(
            f"n_{side}", F.element_at(at, -1) + SEED + LONGEST_GAP - F.col(f"first_{side}"))
    places = chained.select("doc_id", F.col("first_a").alias("first"), F.col("n_a").alias("n")).union(
        chained.select("source_id", "first_b", "n_b")).distinct()
    asked = places.groupBy(F.col("doc_id").alias("held_in")).agg(F.collect_list(F.struct("first", "n")).alias("places"))
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    (texts.join(asked, texts["doc_id"] == asked["held_in"])
          .select("held_in", words_of(F.col("text")).alias("words"), "places")
          .select("held_in", F.inline(F.transform("places", lambda p: F.struct(
              p["first"].alias("first"), p["n"].alias("n"),
              F.array_join(F.slice("words", p["first"] + 1, p["n"]), " ").alias("cut")))))
          .write.parquet(f"{work}/cuts"))
    cuts = spark.read.parquet(f"{work}/cuts")
    both = chained
    for side, doc in (("a", "doc_id"), ("b", "source_id")):
        both = both.join(cuts.select(F.col("held_in").alias(doc), F.col("first").alias(f"first_{side}"),
                                     F.col("n").alias(f"n_{side}"), F.split("cut", " ").alias(side)),
                         [doc, f"first_{side}", f"n_{side}"])
    both = both.select("doc_id", "source_id", "here", "there", "a", "b")

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, source, here, there, a, b in zip(*(frame[c] for c in (
                    "doc_id", "source_id", "here", "there", "a", "b"))):
                a, b = list(a), list(b)
                from_a, from_b = max(here[0] - LONGEST_GAP, 0), max(there[0] - LONGEST_GAP, 0)
                xs, ys = [p - from_a for p in here], [p - from_b for p in there]
                agree, x, y = SEED, xs[0] + SEED, ys[0] + SEED
                for p, q in zip(xs[1:], ys[1:]):
                    # Overlapping seeds agree on what they add.
                    overlap = max(x - p, y - q, 0)
                    agree += align(a[x:p], b[y:q]) + SEED - overlap
                    x, y = p + SEED, q + SEED
                ahead = _extend(a[x:], b[y:])
                back = _extend(a[:xs[0]][::-1], b[:ys[0]][::-1])
                words = x + ahead - xs[0] + back
                share = min(1.0, (agree + ahead + back) / words)
                if words >= least_words and share >= least_share:
                    rows.append((doc, source, here[0] - back, words, there[0] - back, share))
            yield pd.DataFrame(rows, columns=["doc_id", "source_id", "start_word", "n_words",
                                              "source_start", "share"])

    schema = (f"doc_id {doc_type}, source_id {doc_type}, start_word int, n_words int, "
              "source_start int, share double")
    whole = copies.where(F.col("n_words") >= least_words).select(
        "doc_id", "source_id", F.lit(0).alias("start_word"), "n_words",
        F.lit(0).alias("source_start"), F.lit(1.0).alias("share"))
    return both.mapInPandas(aligned, schema).unionByName(whole)
