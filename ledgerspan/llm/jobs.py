"""Ready-to-run text jobs over a folder with ``documents``, ``labels``, ``pages`` and ``benchmark`` tables.

Every function takes a SparkSession and the folder and returns a DataFrame
over the whole table, with the parameters documented in each module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.jobs import table
from ledgerspan.llm import (
    decontamination,
    line_dedup,
    main_text,
    near_duplicates,
    passage_dedup,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_mixing,
    toxicity,
)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from each document."""
    mix = source_mixing.mixing_plan(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in each document."""
    return decontamination.contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and the verdict of the learned quality rules."""
    docs = table(spark, tables_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, table(spark, tables_dir, "labels"))
    judged = quality_rules.judge(quality_rules.with_statistics(docs.select("doc_id", "text")), rules)
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "rule")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_scan.scan_secrets(table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents found toxic, with their expected severity."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.learn_severity(docs, table(spark, tables_dir, "labels"))
    return toxicity.score_severity(docs, model).where("toxic")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; documents whose id hashes to 2 modulo 4 are held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = table(spark, tables_dir, "documents")
    model = quality_classifier.learn_quality(docs, table(spark, tables_dir, "labels").where(~held_out))
    return quality_classifier.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of documents that repeat lines of an earlier document."""
    return line_dedup.repeated_spans(table(spark, tables_dir, "documents")).drop("text_key")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = table(spark, tables_dir, "pages")
    return main_text.extract_main_text(pages, main_text.learn_penalties(pages))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once, wherever they begin."""
    return passage_dedup.repeated_passages(table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and component of near-duplicates of each document."""
    found = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")
