"""Corpus preparation, from raw documents to packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``.  What it returns is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martlens.llm.credentials import redact
from martlens.llm.jaccard_join import keep_one_of_each
from martlens.llm.packing import DocumentTokenizer, pack_documents
from martlens.llm.quality_grades import keep_good, train_grades
from martlens.llm.risk_rules import keep_accepted, split_ratings
from martlens.session import run_folder
from martlens.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose graded quality is too low, abusive ones included.

    Null and wordless texts go too; repeated rows share one verdict.
    """
    ratings, _ = split_ratings(read_table(spark, sf_dir, "labels"))
    return keep_good(docs, train_grades(docs, ratings))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules, whose cutoffs rest on ratings that the classifier has not seen.

    Null and wordless texts go too; repeated rows share one verdict.
    """
    _, held_out = split_ratings(read_table(spark, sf_dir, "labels"))
    return keep_accepted(docs, held_out)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of repeated rows; texts without words all stay."""
    return keep_one_of_each(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove secrets from the texts; every row stays, and null texts stay null."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; a null or empty text is one closing token."""
    return pack_documents(docs, DocumentTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [("quality classifier", quality_classifier), ("quality rules", quality_rules), ("near duplicates", near_duplicates),
          ("secret scans", secret_scans), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; the stages' results stay in a new folder of the run."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
