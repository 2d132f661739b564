"""Column expressions and small tables shared by the text operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspan.jobs import work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """A 64-bit hash of a text, used beside doc_id to tell rows with a repeated or null id apart."""
    return F.xxhash64(text)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once below the session's checkpoint folder and read back.

    A lost executor then costs no recomputation of what led to them, and the
    planner knows their true size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of two numbers at most that are sent to every task instead of shuffling the other side.
BROADCAST_ROWS = 2_000_000


def small_side(keys: DataFrame) -> DataFrame:
    """A written table of row keys, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    Joined with documents, a small side then leaves the texts where they are;
    a larger one is joined by a shuffle.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int):
    """At most ``size`` labelled documents, in hash order of their ids, as pandas columns ``text`` and ``label``."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label).distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), label).limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label).limit(size).toPandas()
