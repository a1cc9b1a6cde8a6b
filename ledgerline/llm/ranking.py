"""Rank all documents for each of a set of queries by the words they share.

Documents are indexed in shards of their own, so the work is spread over tasks
and no list of documents is ever gathered whole.  Within a shard the short lists
of a query are summed up first, term by term.  The sums then act as one more
list, with a known highest value per run of documents, beside the long lists:
runs are visited in document order, and those whose highest values can't reach
the documents already found are skipped.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.alignment import starts, within
from ledgerline.session import new_work_dir

# Letters, digits and everything beyond ASCII form terms; A-Z is lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
# Queries answered in one pass over the index, and entries held by one shard.
QUERY_BLOCK = 5_000
SHARD_ENTRIES = 2_000_000
# Documents in a run, runs visited at a time, and the share of a shard's
# documents up to which lists count as short.
RUN, STEP, SHORT = 128, 64, 1 / 8


def terms_of(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split() if text else []


def term_weight(n_docs: int, n_holding: int) -> int:
    """How much a term says about a document: the rarer, the more."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


class Shard:
    """Lists of documents per term, for some of the documents."""

    def __init__(self, ids: list, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray,
                 times: np.ndarray, n_docs: int, n_terms: int):
        self.ids = ids
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(ids)), sizes)[order]
        norm = 50 + 50 * lengths * n_docs // n_terms
        times = times[order].astype(np.int64)
        # What an occurrence is worth before the weight of its term.
        self.worth = 10**9 * times // (1000 * times + 20 * norm[self.docs])
        self.terms, firsts = np.unique(terms[order], return_index=True)
        self.bounds = np.append(firsts, len(order))
        self.n_runs = -(-len(ids) // RUN)
        self.runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def runs_of(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of documents starts in a list, and its highest worth."""
        if at not in self.runs:
            a, b = self.bounds[at:at + 2]
            edges = a + np.searchsorted(self.docs[a:b], RUN * np.arange(self.n_runs + 1))
            highest = np.zeros(self.n_runs, np.int64)
            filled = np.flatnonzero(edges[1:] > edges[:-1])
            highest[filled] = np.maximum.reduceat(self.worth[a:b], edges[filled] - a)
            self.runs[at] = edges, highest
        return self.runs[at]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list, k: int) -> list:
        """The ``k`` best of ``best`` and this shard's documents, as (-score, id)."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        lists = [(self.bounds[i + 1] - self.bounds[i], i, w)
                 for i, t, w in zip(at, terms, weights) if self.terms[i] == t]
        lists.sort()
        n_short = int(np.searchsorted(np.cumsum([n for n, _, _ in lists]), SHORT * len(self.ids), "right"))

        sums = np.zeros(self.n_runs * RUN, np.int64)
        for _, i, weight in lists[:n_short]:
            a, b = self.bounds[i:i + 2]
            sums[self.docs[a:b]] += weight * self.worth[a:b]
        most = sums.reshape(-1, RUN).max(axis=1)
        for _, i, weight in lists[n_short:]:
            most = most + weight * self.runs_of(i)[1]

        # Sums of the short lists alone already show what a document must reach.
        least = max(1, -best[-1][0] if len(best) == k else 1)
        if len(sums) > k:
            least = max(least, np.partition(sums, -k)[-k])
        left = np.flatnonzero(most >= least)
        while len(left):
            runs, left = left[:STEP], left[STEP:]
            scores = sums.reshape(-1, RUN)[runs].ravel()
            for _, i, weight in lists[n_short:]:
                edges = self.runs_of(i)[0]
                sizes = edges[runs + 1] - edges[runs]
                entries = np.repeat(edges[runs], sizes) + within(sizes)
                place = np.repeat(RUN * np.arange(len(runs)), sizes) + self.docs[entries] % RUN
                scores[place] += weight * self.worth[entries]
            good = np.flatnonzero(scores >= least)
            docs = runs[good // RUN] * RUN + good % RUN
            best = heapq.nsmallest(k, [*best, *zip((-scores[good]).tolist(), (self.ids[d] for d in docs))])
            if len(best) == k:
                least = max(least, -best[-1][0])
                left = left[most[left] >= least]
        return best


def _blocks(items: DataFrame) -> Iterator[dict]:
    """Terms of every query by its id, some queries at a time."""
    block: dict = {}
    for item, text in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if len(block) >= QUERY_BLOCK and item not in block:
            yield block
            block = {}
        block.setdefault(item, set()).update(terms_of(text))
    yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of highest score for every item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``.

    A document's score sums, over the item's distinct terms, the term's weight
    times a worth that grows with its occurrences and shrinks with the document's
    length.  Scores are whole numbers; equal ones rank by ascending ``doc_id``, and
    those of 0 are left out.  Rows that repeat an ``item_id`` form one item.  Null
    and empty texts have no terms.  Documents without an id count for the
    statistics but aren't ranked; repeated rows each take a rank of their own.

    Items are read in blocks of ``QUERY_BLOCK``; each block is one pass over the
    documents."""
    found = [_rank_block(docs, items, block, k) for block in _blocks(items)]
    out = found[0]
    for other in found[1:]:
        out = out.unionByName(other)
    return out


def _rank_block(docs: DataFrame, items: DataFrame, block: dict, k: int) -> DataFrame:
    spark = docs.sparkSession
    number: dict[bytes, int] = {}
    queries = [[number.setdefault(t, len(number)) for t in sorted(terms)] for terms in block.values()]
    known = spark.sparkContext.broadcast(number)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            lengths, sizes, terms, times = [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                held, often = np.unique(np.fromiter(map(get, words, repeat(-1)), np.int64, len(words)),
                                        return_counts=True)
                asked = held >= 0
                lengths.append(len(words))
                sizes.append(asked.sum())
                terms.append(held[asked])
                times.append(often[asked])
            ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 *[pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v), pa.int32()))
                   for v in (terms, times)]], ["doc_id", "n", "terms", "times"])

    work = new_work_dir(spark, "ranking")
    (docs.select("doc_id", "text").mapInArrow(index, f"doc_id {doc_type}, n bigint, terms array<int>, times array<int>")
         .where("n > 0").write.parquet(work))
    indexed = spark.read.parquet(work)
    n_docs, n_terms = indexed.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the queries.
    holding = dict(indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [np.array([term_weight(n_docs, holding.get(t, 0)) for t in q], np.int64) for q in queries]
    asked = spark.sparkContext.broadcast(
        [(np.array(q, np.int64), w) for q, w in zip(queries, weights)])
    names = list(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in asked.value]

        def close(rows: list[pa.RecordBatch]) -> None:
            if not sum(len(r.column(2).flatten()) for r in rows):
                return
            shard = Shard([i for r in rows for i in r.column(0).to_pylist()],
                          np.concatenate([r.column(1).to_numpy() for r in rows]),
                          np.concatenate([r.column(2).value_lengths().to_numpy() for r in rows]),
                          *[np.concatenate([r.column(c).flatten().to_numpy() for r in rows]) for c in (2, 3)],
                          n_docs, n_terms)
            for i, (terms, worth) in enumerate(asked.value):
                best[i] = shard.search(terms, worth, best[i], k)

        rows, entries = [], 0
        for batch in batches:
            rows.append(batch)
            entries += len(batch.column(2).flatten())
            if entries >= SHARD_ENTRIES:
                close(rows)
                rows, entries = [], 0
        close(rows)
        yield pa.RecordBatch.from_pydict({
            "item": pa.array([i for i, b in enumerate(best) for _ in b], pa.int32()),
            "doc_id": pa.array([d for b in best for _, d in b], batch_type),
            "score": pa.array([-s for b in best for s, _ in b], pa.int64())})

    from pyspark.sql.pandas.types import to_arrow_type
    batch_type = to_arrow_type(docs.schema["doc_id"].dataType)
    ranked = (indexed.where("doc_id is not null").select("doc_id", "n", "terms", "times")
                     .mapInArrow(search, f"item int, doc_id {doc_type}, score bigint")
                     .withColumn("part", F.pmod(F.hash("doc_id"), F.lit(32))))
    # Every task sends its best; they are merged in two steps, so that one item's
    # rows don't all meet in one task when tasks are many.
    order = [F.desc("score"), F.asc("doc_id")]
    for keys in (["item", "part"], ["item"]):
        ranked = ranked.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    named = spark.createDataFrame(list(enumerate(names)), f"item int, item_id {item_type}")
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")
