"""Prepare a document corpus for language-model training.

STAGES run in order on the ``documents`` of a folder: low-quality and toxic
documents go, one document of each group of near duplicates stays, documents
that hold benchmark text go, personal data is replaced, and what is left is
tokenised.  Every stage is written as Parquet and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import jobs
from ledgerline.session import new_work_dir

STAGES = [
    ("quality", jobs.keep_good_documents),
    ("near duplicates", jobs.keep_one_of_each_group),
    ("decontamination", jobs.keep_uncontaminated),
    ("personal data", jobs.with_surrogates),
    ("tokens", jobs.tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the tokens of each
    document that is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{work}/{step}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
