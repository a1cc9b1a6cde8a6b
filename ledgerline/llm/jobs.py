"""One job per operator: applied to its whole table in a folder of Parquet
tables, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (alignment, decontamination, fingerprints, language, licenses,
                            near_duplicates, page_text, passages, quality, ranking, sentencepiece,
                            surrogates)
from ledgerline.llm.neighbours import with_next_text
from ledgerline.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited text
    (its last quarter replaced by the start of the next document) and of the
    next document, to watch how well fingerprints follow likeness.  For every
    hundredth id, ``n_within_radius`` counts the documents within the search
    radius, itself included.  Repeated rows give one row."""
    quarter = "floor(length(text) / 4)"
    pairs = with_next_text(_table(spark, folder, "documents")).select(
        "doc_id", "next_id", "text", F.length("text").cast("long").alias("n_chars"),
        F.expr(f"concat(substr(text, 1, length(text) - {quarter}), "
               f"substr(next_text, 1, {quarter}))").alias("edited"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"]
    texts = (pairs.withColumn("edited_sha256", F.sha2("edited", 256))
                  .withColumn("version", F.explode(F.array(
                      F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("body")),
                      F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("body")))))
                  .select(*keys[:-1], "version.*"))
    prints = fingerprints.fingerprint_texts(texts, keys, "body").groupBy(*keys[:-1]).agg(
        F.min(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.min(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    work = new_work_dir(spark, "fingerprints")
    prints.write.parquet(work)
    prints = spark.read.parquet(work)

    asked = prints.where("doc_id % 100 = 0")
    within = (fingerprints.search_radius(asked, prints).groupBy("fingerprint")
                          .agg(F.sum("n_rows").alias("n_within_radius")))
    counts = asked.select("doc_id", "fingerprint").distinct().join(within, "fingerprint")
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(
        F.min("fingerprint").alias("next_fingerprint"))
    joined = (prints.join(following, prints["next_id"].eqNullSafe(following["next_id"]), "left")
                    .drop("next_id")
                    .join(counts, ["doc_id", "fingerprint"], "left"))
    return joined.select(
        "doc_id", "n_chars", "edited_sha256",
        *[F.lpad(F.lower(F.hex(c)), 16, "0").alias(c) for c in ("fingerprint", "edited_fingerprint")],
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
        "n_within_radius")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents (by
    a checksum of their id) is held out from learning, so that accuracy can be
    measured on it."""
    docs = _table(spark, folder, "documents")
    quarter = F.crc32(F.col("doc_id").cast("string")) % 4
    model = language.learn_languages(docs.where(quarter != 2))
    found = language.identify_language(docs, model)
    return found.select("doc_id", F.coalesce(quarter == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that documents share with earlier ones."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles; the
    document with the smallest id of each group is kept."""
    groups = near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Junk and toxicity of every document, with its source as site and its
    language as section."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"))
    return quality.score_quality(docs, model).drop("text_hash")


def surrogate_key() -> str:
    """The secret behind surrogates, from LEDGERLINE_SURROGATE_KEY.  Without
    one, surrogates are repeatable but not secret."""
    return os.environ.get("LEDGERLINE_SURROGATE_KEY", "no secret")


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and whose."""
    docs = _table(spark, folder, "documents")
    hits = decontamination.benchmark_hits(docs, _table(spark, folder, "benchmark"))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.size(decontamination.words_of(F.col("text"))).cast("long").alias("n_words"))
    hits = hits.withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    joined = sizes.join(hits, (sizes["text_hash"] == hits["hit_hash"])
                        & sizes["doc_id"].eqNullSafe(hits["hit_id"]), "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text
    decoded from them, to compare runs and to prove the round trip."""
    coded = sentencepiece.encode_decode(_table(spark, folder, "documents"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.extract_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents most like each benchmark item, by the terms they share."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    return alignment.align_tokens(_table(spark, folder, "documents"))


# Stages of the corpus pipeline: each takes the documents that the stage before
# it kept, and the folder that holds the other tables.

def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither junk nor toxic; all columns stay."""
    model = quality.fit_quality(docs, _table(spark, folder, "labels"))
    bad = quality.score_quality(docs, model).where(~F.col("kept")).select(
        F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"])
                     & (F.xxhash64(docs["text"]) == bad["bad_hash"]), "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, by shingles of five words;
    all columns stay.  Documents are told apart by id and text, so different texts
    under one id are judged apart, and of rows equal in both one stays."""
    key = F.xxhash64("doc_id", "text", F.col("text").isNull())
    groups = near_duplicates.group_near_duplicates(docs.select(key.alias("doc_id"), "text"), words=5)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("gone")).distinct()
    left = docs.withColumn("row_key", key).join(gone, F.col("row_key") == F.col("gone"), "left_anti")
    repeated = docs.groupBy(key.alias("again")).count().where("count > 1").select("again")
    if repeated.isEmpty():
        return left.select(docs.columns)
    same = F.col("row_key") == F.col("again")
    return left.join(repeated, same, "left_anti").unionByName(
        left.join(repeated, same, "left_semi").dropDuplicates(["row_key"])).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark text; all columns stay."""
    return decontamination.remove_contaminated(docs, _table(spark, folder, "benchmark"))


def with_surrogates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced and their length brought up to
    date; all columns stay."""
    columns = docs.columns
    replaced = surrogates.replace_entities(docs, surrogate_key())
    if "n_chars" in columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*[F.col(f"`{c}`") for c in columns])


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return sentencepiece.encode_decode(docs)
