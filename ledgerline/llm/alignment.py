"""Align the tokens of two tokenizers over the same texts.

Where tokens of both end at the same byte, the text is cut; what lies between
two cuts is a group.  Groups are found by pointer jumping: every token points to
the token reaching farthest right among those it overlaps, and doubling all
pointers at once leads each one to the last token of its group.

Tokens never cross the start of a word, so each distinct word of a block of
documents is encoded and aligned once.  Of every block only its distinct pairs of
token ids leave the task, so the most frequent pair has one row per block instead
of one per document, and no key is hot.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

# Characters of text handled together; a longer text makes a block of its own.
BLOCK_CHARS = 4_000_000
# The public split pattern of the byte-level vocabulary.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
# A single space between two other characters starts a token in both vocabularies.
WORD_START = re.compile(r"(?<=\S) (?=\S)")

FIGURES = ("n_a", "n_b", "n_groups", "n_links")
BLOCK_SCHEMA = (", ".join(f"{c} array<bigint>" for c in FIGURES)
                + ", groups array<string>, pairs array<bigint>, holders array<bigint>, "
                  "doc_sizes binary, doc_pairs binary, doc_times binary")


def starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs laid end to end begins."""
    return np.cumsum(sizes) - sizes


def within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run."""
    return np.arange(sizes.sum()) - np.repeat(starts(sizes), sizes)


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of every token, given the ascending byte ends of the
    tokens of two tokenizers over the same bytes."""
    n_a, n_b = len(ends_a), len(ends_b)
    # The token that holds another one's last byte reaches farthest right.
    over_a = np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    goes_on = ends_a[over_b] > ends_b
    points = np.concatenate([n_a + over_a, np.where(goes_on, over_b, n_a + np.arange(n_b))])
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            break
        points = farther
    number = np.cumsum(~goes_on) - 1
    groups = number[points - n_a]
    return groups[:n_a], groups[n_a:]


def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group with how often they occur in it."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def linked_ids(group_a, ids_a, group_b, ids_b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of ids (first << 32 | second) that share a group, with the group and
    the number of token pairs behind each."""
    group_a, ids_a, times_a = _distinct(group_a, ids_a)
    group_b, ids_b, times_b = _distinct(group_b, ids_b)
    partners = np.bincount(group_b)
    left = np.repeat(np.arange(len(ids_a)), partners[group_a])
    right = starts(partners)[group_a[left]] + within(partners[group_a])
    return group_a[left], ids_a[left] << 32 | ids_b[right], times_a[left] * times_b[right]


class Aligner:
    """Encodes words with both vocabularies and aligns them; one per worker."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks.splitlines())}
        self.first = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table,
                                       special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = np.zeros(max(table.values()) + 1, np.int64)
        self.bytes_a[list(table.values())] = [len(token) for token in table]
        size = self.second.vocab_size()
        self.bytes_b = np.array([
            1 if self.second.is_byte(i) else len(self.second.id_to_piece(i).replace("▁", " ").encode())
            for i in range(size)])
        # Every id as it stands in a list of groups: inside and at the end of its side.
        self.written = pa.array([f"{i}{mark}" for n, marks in ((len(self.bytes_a), ",|"), (size, ",;"))
                                 for i in range(n) for mark in marks], pa.large_binary())

    def align(self, words: list[str]) -> dict:
        """Aligns distinct words, each with a space before it.  A word whose
        tokens don't give back its bytes is not ``sound`` and has no tokens."""
        coded_a = [self.first.encode_ordinary(" " + w) for w in words]
        coded_b = self.second.encode(words, num_threads=1)
        n_bytes = np.array([len(w.encode()) + 1 for w in words], np.int64)
        ids, owners, sound = [], [], np.ones(len(words), bool)
        for coded, sizes in ((coded_a, self.bytes_a), (coded_b, self.bytes_b)):
            flat = np.fromiter((i for c in coded for i in c), np.int64)
            owner = np.repeat(np.arange(len(words)), [len(c) for c in coded])
            sound &= np.bincount(owner, sizes[flat], len(words)) == n_bytes
            ids.append(flat)
            owners.append(owner)
        ids = [i[sound[o]] for i, o in zip(ids, owners)]
        owners = [o[sound[o]] for o in owners]
        group_a, group_b = group_tokens(np.cumsum(self.bytes_a[ids[0]]), np.cumsum(self.bytes_b[ids[1]]))
        groups, pairs, times = linked_ids(group_a, ids[0], group_b, ids[1])
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        word_of = np.zeros(len(size_a), np.int64)
        word_of[group_a] = owners[0]

        # A group is written as the ids of one side, then those of the other.
        text = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        last_a = np.append(group_a[1:] != group_a[:-1], True)[:len(group_a)]
        last_b = np.append(group_b[1:] != group_b[:-1], True)[:len(group_b)]
        text[np.arange(len(group_a)) + starts(size_b)[group_a]] = 2 * ids[0] + last_a
        text[np.arange(len(group_b)) + np.cumsum(size_a)[group_b]] = (
            2 * len(self.bytes_a) + 2 * ids[1] + last_b)
        written = self.written.take(pa.array(text))
        n = [np.bincount(o, minlength=len(words)) for o in owners]
        ends = np.frombuffer(written.buffers()[1], np.int64)[:len(text) + 1]
        word_ends = ends[np.concatenate([[0], np.cumsum(n[0] + n[1])])]
        return {
            "sound": sound, "n_a": n[0], "n_b": n[1],
            "n_groups": np.bincount(word_of, minlength=len(words)),
            "n_links": np.bincount(word_of, size_a * size_b, len(words)).astype(np.int64),
            "groups": pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(words), [None, pa.py_buffer(word_ends), written.buffers()[2]]),
            "n_pairs": np.bincount(word_of[groups], minlength=len(words)),
            "pairs": pairs, "times": times}

    def block(self, texts: list[str | None]) -> dict:
        """The aligned documents of a block and its distinct pairs of ids."""
        index: dict[str, int] = {}
        places = [[index.setdefault(w, len(index)) for w in WORD_START.split(t)] if t else []
                  for t in texts]
        sizes = np.array([len(p) for p in places])
        word = np.fromiter((w for p in places for w in p), np.int64, sizes.sum())
        del places
        doc = np.repeat(np.arange(len(texts)), sizes)
        found = self.align(list(index))
        broken = np.bincount(doc, ~found["sound"][word], len(texts)) > 0
        doc, word = doc[~broken[doc]], word[~broken[doc]]
        out = {c: np.bincount(doc, found[c][word], len(texts)).astype(np.int64) for c in FIGURES}

        said = found["groups"].take(pa.array(word))
        ends = np.frombuffer(said.buffers()[1], np.int64)[:len(word) + 1]
        data = memoryview(said.buffers()[2] or b"")
        last = np.cumsum(np.bincount(doc, minlength=len(texts)))
        out["groups"] = [hashlib.sha256(data[a:b - 1]).hexdigest() if b > a else ""
                         for a, b in zip(ends[np.append(0, last[:-1])], ends[last])]

        # Pairs per document: words first, as they repeat, then their pairs.
        keys, seen = np.unique(doc * len(index) + word, return_counts=True)
        doc, word = np.divmod(keys, max(len(index), 1))
        pairs, local = np.unique(found["pairs"], return_inverse=True)
        n = found["n_pairs"][word]
        at = np.repeat(starts(found["n_pairs"])[word], n) + within(n)
        keys, inverse = np.unique(np.repeat(doc, n) * len(pairs) + local[at], return_inverse=True)
        times = np.bincount(inverse, np.repeat(seen, n) * found["times"][at], len(keys))
        doc, local = np.divmod(keys, max(len(pairs), 1))
        return out | {"pairs": pairs, "holders": np.bincount(local, minlength=len(pairs)),
                      "doc_sizes": pack(np.bincount(doc, minlength=len(texts))),
                      "doc_pairs": pack(np.diff(local, prepend=0)), "doc_times": pack(times)}


def pack(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype("<i4").tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<i4").astype(np.int64)


def blocks_of(sizes: list[int], most: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """First row and number of rows of each run of texts that fits in a block."""
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and total + size > most:
            yield first, i - first
            first, total = i, 0
        total += size
    if sizes:
        yield first, len(sizes) - first


_aligners: dict[str, Aligner] = {}


def align_tokens(docs: DataFrame, ranks_path: str | None = None,
                 model_path: str | None = None) -> DataFrame:
    """Aligns the tokens of a byte-level vocabulary (first) and of a merge-type
    piece vocabulary (second) over every whole text, a space before it.

    Returns one row per input row: ``doc_id``; ``n_a`` and ``n_b`` tokens,
    ``n_groups`` and ``n_links`` (pairs of tokens that share a group); ``count_sum``,
    over all links the number of documents whose texts link the same two ids;
    ``n_best``, the links for which no other partner of the first id is linked in
    more documents; ``groups_sha256``, a digest of all groups as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that a tokenizer can't give back byte for byte,
    has no tokens: zeros and an empty digest.  Repeated rows count as documents of
    their own.  A task holds one block of texts, or one long text, at a time.
    Paths default to files in the folder that TOKENIZER_DIR names; they are read
    once on the driver."""
    spark = docs.sparkSession
    files = []
    for path, name in ((ranks_path, "byte_bpe_50k.tiktoken"), (model_path, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            files.append(f.read())
    key = hashlib.sha256(b"".join(files)).hexdigest()
    shared = spark.sparkContext.broadcast(files)
    id_field = docs.select("doc_id").schema[0]
    id_type = id_field.dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            _aligners.clear()
            _aligners[key] = Aligner(*shared.value)
        for batch in batches:
            for first, n in blocks_of(batch.column(2).to_pylist()):
                rows = batch.slice(first, n)
                block = _aligners[key].block(rows.column(1).to_pylist())
                columns = [pa.array([v]) if isinstance(v, bytes) else
                           pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v))
                           for v in block.values()]
                ids = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), rows.column(0))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_ids", *block])

    work = new_work_dir(spark, "alignment")
    (docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
         .mapInArrow(encode, f"doc_ids array<{id_type}>, {BLOCK_SCHEMA}")
         .withColumn("block", F.monotonically_increasing_id())
         .write.parquet(f"{work}/blocks"))
    blocks = spark.read.parquet(f"{work}/blocks")

    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")) \
                 .select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    (held.groupBy("pair").agg(F.sum("holders").alias("count"))
         .write.parquet(f"{work}/counts"))
    counts = spark.read.parquet(f"{work}/counts").withColumn("a", F.shiftright("pair", 32))
    # One row per entry of the first vocabulary, whose size is fixed.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    looked_up = held.select("block", "place", "pair").join(counts, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("found"))
    ready = blocks.drop("pairs", "holders").join(looked_up, "block", "left").select(
        "doc_ids", *FIGURES, "groups", "doc_sizes", "doc_pairs", "doc_times",
        F.coalesce("found.count", F.array().cast("array<bigint>")).alias("counts"),
        F.coalesce("found.best", F.array().cast("array<boolean>")).alias("best"))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes, steps, times = (unpack(row[c].as_py()) for c in ("doc_sizes", "doc_pairs", "doc_times"))
                doc, place = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(steps)
                counts = row["counts"].values.to_numpy(zero_copy_only=False)
                best = row["best"].values.to_numpy(zero_copy_only=False).astype(bool)
                # Sums stay exact: they are integers added as such.
                count_sum, n_best = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
                np.add.at(count_sum, doc, times * counts[place])
                np.add.at(n_best, doc, times * best[place])
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, *[row[c].values for c in FIGURES], pa.array(n_best),
                     pa.array(count_sum), row["groups"].values],
                    ["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"])

    return ready.mapInArrow(total, f"doc_id {id_type}, " + ", ".join(f"{c} bigint" for c in FIGURES)
                            + ", n_best bigint, count_sum bigint, groups_sha256 string")
