"""Removing lines that repeat across documents.

Texts are cut into units: lines, and the sentences of a line. Units are
normalised (case of A-Z, white space) and hashed, and digests are grouped over
all documents. The earliest occurrence, by document and place, stays; all
others are repeats. Repeats that follow each other form one span, and spans of
at least ``min_words`` words are removed, so short lines that many documents
have by chance or by custom stay. Writing without spaces is measured by its
characters. Offsets are code points of the original
text, end exclusive.

A digest that a large part of all units share is reduced within each task
before it is shuffled. Texts are cut once; digests and places are kept in a
table that both steps read. Null and empty texts have no units. A row with the same
id and text as another is the same document. An empty table gives no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerspan.llm.text import text_key, written

MIN_WORDS = 15
#: Where words are longer than four times this on average, as in writing without spaces, so many characters count as a word.
_LONG = 10

_UNIT = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)")


def text_units(docs: DataFrame) -> DataFrame:
    """One row per unit with a word: ``doc_id``, ``text_key``, ``unit`` number, ``start``, ``end``, ``words``, ``digest``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:

            def units() -> pa.RecordBatch:
                at = pa.array(owner, pa.int64())
                keys = [batch.column(name).take(at) for name in ("doc_id", "text_key")]
                places = [pa.array(column, pa.int32()) for column in (unit, start, end, words)]
                return pa.RecordBatch.from_arrays([*keys, *places, pa.array(digest, pa.binary())], names)

            owner, unit, start, end, words, digest = ([] for _ in range(6))
            for i, text in enumerate(batch.column("text").to_pylist()):
                number = 0
                for m in _UNIT.finditer(text):
                    if own := m[0].split():
                        owner.append(i)
                        unit.append(number)
                        start.append(m.start())
                        end.append(m.end())
                        words.append(max(len(own), len(m[0]) // _LONG if len(m[0]) > 4 * _LONG * len(own) else 0))
                        # Lower case of bytes changes A-Z alone.
                        digest.append(xxh3_128_digest(" ".join(own).encode("utf-8", "surrogatepass").lower()))
                        number += 1
                    if len(owner) >= 20_000:
                        yield units()
                        owner, unit, start, end, words, digest = ([] for _ in range(6))
            yield units()

    names = ["doc_id", "text_key", "unit", "start", "end", "words", "digest"]
    texts = docs.where("text is not null").select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, text_key long, unit int, start int, end int, words int, digest binary")


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Spans to remove: ``doc_id``, ``text_key``, ``start``, ``end``, ``words``, and ``kept_doc_id``, which keeps the first unit."""
    units = written(text_units(docs), "text-units")
    place = F.struct("doc_id", "text_key", "unit")
    shared = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    repeats = units.join(shared, "digest").where(place != F.col("first")).distinct()
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("unit")
    return (
        repeats.withColumn("run", F.col("unit") - F.row_number().over(in_text))
        .groupBy("doc_id", "text_key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            F.min_by("first.doc_id", "unit").alias("kept_doc_id"),
        )
        .where(F.col("words") >= min_words)
        .drop("run")
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, with all their columns, without the repeated spans."""
    spans = repeated_spans(docs, min_words).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def rest(text, own):
            if own is None:
                return text
            edges = [0, *(edge for span in own for edge in (span["start"], span["end"])), len(text)]
            return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

        return pd.Series([rest(*pair) for pair in zip(texts, spans)], dtype=object)

    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (text_key(F.col("d.text")) == F.col("s.text_key"))
    joined = docs.alias("d").join(spans.alias("s"), same, "left")
    return joined.select(*[cut("d.text", "s.spans").alias("text") if c == "text" else F.col(f"d.{c}") for c in docs.columns])
