"""Document quality by hierarchical empirical Bayes.

A small classifier reads each document's text: style measures for junk, and the
summed evidence of its words for toxicity.  What it says about all documents of a site and of
a section of it is summed up in Spark; the summed rates are shrunk, the section
towards its site and the site towards the corpus, the more the fewer documents
there are.  A document's own evidence is then combined with the rate of its
section as a prior.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

# Labelled documents the classifier is fitted on (in expectation).
FIT_DOCS = 20_000
# Words (or word starts) with a weight, and the ridge that holds weights back: a
# word that few documents prove weighs little, but many such words add up.
TOXIC_WORDS, TOXIC_RIDGE = 2_000, 0.4
# Lengths of the word starts looked at, for languages that build long words.
STARTS = (4, 5, 6, 7, 8)
STYLE = ["symbols", "capitals", "digits", "columns", "variety", "repeats", "size", "variety_by_size"]


class QualityModel(NamedTuple):
    """Weights of words and word starts for toxic, in log-odds, and the log-odds without any;
    weights of the style measures for junk (after centring)."""
    toxic_words: dict[str, float]
    toxic_base: float
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def _words(text: Column) -> Column:
    """Distinct lower-cased words."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}]+"))


def _word_marks(text: Column) -> Column:
    """Distinct lower-cased words, and their starts with a star."""
    return F.transform(F.array(_words(text)), lambda ws: F.array_distinct(F.concat(ws, *[
        F.transform(F.filter(ws, lambda w: F.length(w) >= n),
                    lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STARTS])))[0]


def mark_finder(marks: Iterable[str]) -> Callable[[str], set[str]]:
    """A function that tells which of ``marks`` (words, and word starts with a
    star) some words have."""
    marks = frozenset(marks)
    # Most words share their first letters with no mark and need no more looks.
    least = min(STARTS)
    heads = {m[:least] for m in marks}

    def find(words: str) -> set[str]:
        near = [w for w in set(words.split(" ")) if w[:least] in heads]
        return marks.intersection(near) | marks.intersection(
            [w[:n] + "*" for w in near for n in STARTS if len(w) >= n])

    return find


def _style(text: Column) -> dict[str, Column]:
    """Measures of how a text is written, each between 0 and about 1."""
    size = F.greatest(F.length(text), F.lit(1))

    def share(of: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, of, "")) / size

    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    variety = F.size(F.array_distinct(words)) / F.size(words)
    log_size = F.log1p(F.size(words)) / 10
    return {"symbols": share(r"[#%&$*!=<>{}~^@\\]+"), "capitals": share(r"\p{Lu}+"),
            "digits": share(r"[0-9]+"), "columns": share(r"\|+"), "variety": variety,
            "repeats": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
            "size": log_size, "variety_by_size": variety * log_size}


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last is the intercept) by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_words(doc: np.ndarray, word: np.ndarray, toxic: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Weights of words (the last is the intercept) by logistic regression.

    ``doc`` and ``word`` list which document has which word, ``ridge`` holds the
    penalty of each word.  Newton's steps are solved by conjugate gradients, so
    that no table of documents by words is needed."""
    n, k = len(toxic), len(ridge)
    penalty = np.append(ridge, 1e-3)

    def logits(w: np.ndarray) -> np.ndarray:
        return np.bincount(doc, w[word], n) + w[-1]

    def sums(of: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(word, of[doc], k), of.sum())

    w = np.zeros(k + 1)
    w[-1] = np.log((toxic.sum() + 0.5) / (n - toxic.sum() + 0.5))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(logits(w), -30, 30)))
        spread = p * (1 - p) + 1e-9
        rest = sums(toxic - p) - penalty * w
        scale = penalty + sums(spread)
        step, way = np.zeros(k + 1), rest / scale
        size = rest @ way
        for _ in range(60):
            if size < 1e-10:
                break
            bent = sums(spread * logits(way)) + penalty * way
            far = size / (way @ bent)
            step, rest = step + far * way, rest - far * bent
            size, before = rest @ (rest / scale), size
            way = rest / scale + size / before * way
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> QualityModel:
    """Fit the classifier on labelled documents (``quality`` 0 or 1, ``toxic``
    0 or 1).  About ``fit_docs`` labels, picked by a hash of their id, are used
    and broadcast.  Labels or texts that are null are left out."""
    labels = labels.where("doc_id is not null and quality is not null and toxic is not null")
    share = min(1.0, fit_docs / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select(
        "doc_id", "quality", "toxic")
    known = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    total = known.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total["n"]:
        raise ValueError("no labelled document has a text")
    rate = total["toxic"] / total["n"]
    expected = F.col("n") * rate
    chosen = (known.select("toxic", F.explode_outer(_word_marks(F.col("text"))).alias("word"))
                   .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
                   .where((F.length("word") > 2) & (F.col("n") > 1) & (F.col("toxic") > expected))
                   .withColumn("surplus", (F.col("toxic") - expected) / F.sqrt(expected * (1 - rate) + 1))
                   .orderBy(F.desc(F.col("toxic") * F.log(F.col("toxic") / expected)), "word")
                   .limit(TOXIC_WORDS).select("word", "surplus").collect())
    places = {r["word"]: i for i, r in enumerate(chosen)}
    find = mark_finder(places)

    @F.pandas_udf("array<int>")
    def places_of(words: pd.Series) -> pd.Series:
        return words.map(lambda ws: [places[m] for m in find(ws)])

    style = known.select("quality", "toxic", places_of(F.array_join(_words(F.col("text")), " ")).alias("words"),
                         *[c.alias(n) for n, c in _style(F.col("text")).items()]).toPandas()
    has = style["words"].map(len).to_numpy()
    # The surer a word's surplus of toxic documents, the less it is held back.
    found = fit_words(np.repeat(np.arange(len(style)), has), np.concatenate(style["words"].to_list()).astype(int),
                      style["toxic"].to_numpy(float),
                      np.array([TOXIC_RIDGE / (r["surplus"] ** 2 + 1e-6) for r in chosen]))
    x = style[STYLE].to_numpy(float)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    weights = _fit_logistic((x - centre) / spread, 1 - style["quality"].to_numpy(float))
    return QualityModel({w: float(found[i]) for w, i in places.items()}, float(found[-1]), centre, spread, weights)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _sigmoid(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))


def score_quality(docs: DataFrame, model: QualityModel, site: str = "source",
                  section: str = "lang") -> DataFrame:
    """Junk and toxicity of every document.

    Returns ``doc_id``, ``text_hash``, ``p_junk``, ``p_toxic`` and ``kept``
    (both below one half), one row per input row.  ``site`` and ``section``
    name the columns of the two levels of priors; nulls form a group of their
    own.  A null text counts as empty, and an empty text is junk."""
    text = F.coalesce("text", F.lit(""))
    junk = F.lit(float(model.weights[-1]))
    for name, c, s, w in zip(STYLE, model.centre, model.spread, model.weights):
        junk = junk + (_style(text)[name] - float(c)) / float(s) * float(w)
    known, base, find = model.toxic_words, model.toxic_base, mark_finder(model.toxic_words)

    @F.pandas_udf("double")
    def toxic(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for words in parts:
            yield words.map(lambda ws: base + sum(known[m] for m in sorted(find(ws)))).astype(float)

    work = new_work_dir(docs.sparkSession, "quality")
    docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(site).alias("site"),
                F.col(section).alias("section"),
                (F.trim(text) == "").alias("blank"), junk.alias("junk"),
                toxic(F.array_join(_words(text), " ")).alias("toxic")
                ).write.parquet(work)
    # Set here, as Spark shares the split texts among measures only where no
    # condition stands around them.
    scored = docs.sparkSession.read.parquet(work).withColumn(
        "junk", F.when(F.col("blank"), 20.0).otherwise(F.col("junk")))

    kinds = ["junk", "toxic"]
    sections = scored.groupBy("site", "section").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(_sigmoid(F.col(k))).alias(k) for k in kinds])
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), *[F.sum(k).alias(k) for k in kinds])
    # Shrinkage: the strength k of a beta prior with the spread of site rates.
    whole = sites.agg(F.sum("n").alias("n"), *[F.sum(k).alias(k) for k in kinds]).first()
    overall = {k: min(max((whole[k] or 0) / max(whole["n"] or 0, 1), 1e-6), 1 - 1e-6) for k in kinds}
    spreads = sites.agg(*[(F.sum(F.col("n") * F.pow(F.col(k) / F.col("n") - overall[k], 2))
                           / F.sum("n")).alias(k) for k in kinds]).first()
    strength = {k: float(np.clip(overall[k] * (1 - overall[k]) / max(spreads[k] or 0, 1e-9) - 1, 10, 1e4))
                for k in kinds}

    def shrunk(k: str, towards: Column) -> Column:
        return (F.col(k) + strength[k] * towards) / (F.col("n") + strength[k])

    site_rates = sites.select(F.col("site").alias("its_site"), *[
        shrunk(k, F.lit(overall[k])).alias(f"site_{k}") for k in kinds])
    rates = sections.join(site_rates, F.col("site").eqNullSafe(F.col("its_site"))).select(
        F.col("site").alias("its_site"), F.col("section").alias("its_section"),
        *[(_logit(shrunk(k, F.col(f"site_{k}"))) - _logit(F.lit(overall[k]))).alias(f"prior_{k}") for k in kinds])
    judged = scored.join(rates, F.col("site").eqNullSafe(F.col("its_site"))
                         & F.col("section").eqNullSafe(F.col("its_section"))).select(
        "doc_id", "text_hash", *[_sigmoid(F.col(k) + F.col(f"prior_{k}")).alias(f"p_{k}") for k in kinds])
    return judged.withColumn("kept", (F.col("p_junk") < 0.5) & (F.col("p_toxic") < 0.5))
