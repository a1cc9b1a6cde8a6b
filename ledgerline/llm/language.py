"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
which a forward pass over its characters computes; a text's score is the
product over its words.  Piece probabilities are learned by expectation
maximisation: the expected piece counts of each language's words are found in
Spark and summed there, so only one number per language and piece reaches the
driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.sentencepiece import NORMAL, SPACE, load_vocabulary
from ledgerline.session import checkpoint_root

# Learning documents per language (in expectation), and learning steps.
LEARN_DOCS = 500
STEPS = 4
# Expected count given to every piece before learning.
SMOOTHING = 0.01
_BASE = np.uint64(1_000_003)


class PieceModel(NamedTuple):
    """Piece probabilities per language; the last row of ``probs`` stands for
    a letter outside the vocabulary, the row before it for "no such piece"."""
    langs: list[str]
    hashes: np.ndarray
    longest: int
    probs: np.ndarray


def _hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
    return h


def _piece_ids(words: list[str], model: PieceModel) -> list[np.ndarray]:
    """For words of one length n: per piece length k the (n - k + 1, words)
    matrix of piece rows starting at each character."""
    n, none = len(words[0]), len(model.hashes)
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    chars = chars.reshape(len(words), n).T.astype(np.uint64) + np.uint64(1)
    found, h = [], np.zeros_like(chars)
    for k in range(1, min(n, model.longest) + 1):
        h = h[:n - k + 1] * _BASE + chars[k - 1:]
        at = np.minimum(np.searchsorted(model.hashes, h), none - 1)
        # Any single letter can stand alone, known or not.
        found.append(np.where(model.hashes[at] == h, at, none + 1 if k == 1 else none))
    return found


def _sweep(ids: list[np.ndarray], probs: np.ndarray, n: int) -> list[np.ndarray]:
    """Forward pass: per position the log probability of the prefix, summed
    over its segmentations, of shape (languages, words)."""
    size = (len(probs), ids[0].shape[1])
    ahead, scale, logs = [np.ones(size)], np.zeros(size), [np.zeros(size)]
    for end in range(1, n + 1):
        total = np.zeros(size)
        for k in range(1, min(end, len(ids)) + 1):
            rows = ids[k - 1][end - k]
            total += ahead[end - k] * probs.take(rows, axis=1)
        ahead.append(total)
        logs.append(scale + np.log(total))
        if end % 16 == 0:
            # Rare letters would underflow: bring the open prefixes back to 1.
            ahead[-len(ids):] = [a / total for a in ahead[-len(ids):]]
            scale = scale + np.log(total)
    return logs


def word_scores(words: list[str], model: PieceModel) -> np.ndarray:
    """Log probability of each word (row) in each language (column), summed
    over all segmentations."""
    scores = np.zeros((len(words), len(model.langs)))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for part in np.array_split(group, len(group) // 20_000 + 1) if len(group) else []:
            marked = [SPACE + words[i] for i in part]
            ids = _piece_ids(marked, model)
            scores[part] = _sweep(ids, model.probs.T.copy(), len(marked[0]))[-1].T
    return scores


def expected_counts(words: list[str], counts: np.ndarray, lang: int,
                    model: PieceModel) -> np.ndarray:
    """Expected number of uses of each piece over ``counts`` copies of the
    words, by a forward and a backward pass."""
    probs = model.probs[:, lang][None]
    total = np.zeros(probs.size)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        part = np.flatnonzero(lengths == length)
        ids = _piece_ids([SPACE + words[i] for i in part], model)
        n = length + 1
        ahead = _sweep(ids, probs, n)
        back = _sweep([m[::-1] for m in ids], probs, n)
        for k, rows in enumerate(ids, 1):
            for start in range(n - k + 1):
                share = (ahead[start] + back[n - start - k] - ahead[n])[0]
                used = np.exp(share) * probs[0, rows[start]] * counts[part]
                total += np.bincount(rows[start], used, len(total))
    return total


def _words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased runs of letters and marks of each text."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ")
    return pc.split_pattern(pc.utf8_trim(letters, " "), " ")


def _steps(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def learn_languages(docs: DataFrame, model_path: str | None = None,
                    learn_docs: int = LEARN_DOCS) -> PieceModel:
    """Learn piece probabilities per ``lang`` from ``text``.

    Rows without text or language are left out.  About ``learn_docs``
    documents per language, picked by a hash of the text, are used; the rest
    would change the probabilities very little.  ``model_path`` names the
    vocabulary (by default the 32k merge model below TOKENIZER_DIR)."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_vocabulary(path)
    pieces = {_hash(p): p for p, k in zip(vocabulary.pieces, vocabulary.kinds)
              if k == NORMAL and p == p.lower()}
    hashes = np.array(sorted(pieces), np.uint64)

    usable = docs.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        raise ValueError("no document has both a text and a language")
    langs = sorted(sizes)
    share = F.create_map(*[F.lit(v) for lang in langs
                           for v in (lang, min(1.0, learn_docs / sizes[lang]))])
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000))
                          < share[F.col("lang")] * 1_000_000)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            words = _words(batch.column(1))
            lang = batch.column(0).take(pc.list_parent_indices(words))
            table = pa.table({"lang": lang, "word": words.flatten()})
            table = table.group_by(["lang", "word"]).aggregate([([], "count_all")])
            yield from table.rename_columns(["lang", "word", "n"]).to_batches()

    counts = (picked.mapInArrow(split, "lang string, word string, n long")
                    .where("word != ''").groupBy("lang", "word").agg(F.sum("n").alias("n"))
                    .checkpoint())
    model = PieceModel(langs, hashes, max(map(len, pieces.values())),
                       np.full((len(hashes) + 2, len(langs)), 1.0 / len(hashes)))
    model.probs[-2] = 0.0
    for _ in range(STEPS):
        current = spark.sparkContext.broadcast(model)

        def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for lang, part in frame.groupby("lang"):
                    used = expected_counts(part["word"].tolist(), part["n"].to_numpy(float),
                                           current.value.langs.index(lang), current.value)
                    at = np.flatnonzero(used)
                    yield pd.DataFrame({"lang": lang, "piece": at, "n": used[at]})

        used = (counts.mapInPandas(expect, "lang string, piece int, n double")
                      .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
        probs = np.full_like(model.probs, SMOOTHING)
        probs[used["piece"], used["lang"].map(langs.index)] += used["n"]
        probs[-2] = 0.0
        model = model._replace(probs=probs / probs.sum(axis=0))
    return model


def identify_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """The likeliest language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (its posterior probability
    under equal priors), one row per input row.  A null text or one without
    letters gets ``und`` and 0; ties go to the first language by name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = pa.array([*shared.value.langs, "und"])
        for batch in _steps(batches):
            words = _words(batch.column(1))
            coded = words.flatten().dictionary_encode()
            known = word_scores(coded.dictionary.to_pylist(), shared.value)
            if len(known):
                known[~np.array(pc.match_substring_regex(coded.dictionary, r"\p{L}"))] = 0.0
            codes = coded.indices.to_numpy()
            parent = pc.list_parent_indices(words).to_numpy()
            sums = np.stack([np.bincount(parent, column[codes], batch.num_rows)
                             for column in known.T], axis=1)
            best = sums.argmax(axis=1)
            top = 1.0 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            silent = ~sums.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), langs.take(pa.array(np.where(silent, len(langs) - 1, best))),
                 pa.array(np.where(silent, 0.0, top))], ["doc_id", "lang_pred", "score"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .mapInArrow(score, f"doc_id {doc_type}, lang_pred string, score double"))
