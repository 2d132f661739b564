"""From raw documents to a training mix, in five stages.

Bad documents go first, then near-duplicates, then benchmark text; secrets are
masked, and the rest is mixed by source. Each stage takes (spark, docs,
tables_dir) and returns a DataFrame that is written as Parquet and read again
as the next stage's documents, so a lost executor costs one stage's work at
most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspan.jobs import table
from ledgerspan.llm import decontamination, near_duplicates, quality_rules, secret_scan, source_mixing
from ledgerspan.llm.text import written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return quality_rules.keep_good(docs, table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark text."""
    return decontamination.remove_contaminated(docs, table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the mix, each with the ``repeats`` of its text and the ``part`` taken once more."""
    return source_mixing.mixed_texts(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret scan", without_secrets),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
