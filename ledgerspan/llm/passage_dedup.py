"""Finding repeated passages with a sparse suffix array.

Only suffixes at content-selected places are kept: the minimisers, the places
whose hash of a few words is the least among their neighbours. Every passage
of ``min_words`` words has one near its start, at the same word in every copy.
Suffixes that begin with the same words are sorted, over range partitions, so
that those that also agree before the place stand side by side. Each suffix is
compared with its neighbours, and the match is extended to the left and right
word by word. Copies of a passage may be kept apart in the sort by texts that
share less of it. They are found by their windows: each run of ``min_words``
words around the first words of a suffix that its neighbour lacks is hashed,
once for each series of neighbours that have it, and equal hashes are matches.
Matches of one document that overlap form one passage, so passages may be of
any length.

Rows of the sort are split by range over all columns, so a passage that a
large part of the corpus shares is spread over many tasks; windows also join
what the borders of the partitions cut.

Words are runs of characters other than white space, compared by hash and
without case (A-Z). Null and empty texts, and texts shorter than the minimum,
have no passages. Rows equal in id and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerspan.llm import wordhash
from ledgerspan.llm.text import small_side, written

MIN_WORDS = 50

#: Words in the hash that selects places, and places of which the least hash is kept.
_GRAM, _CHOICE = 8, 16
#: Words kept on either side of a suffix's first words, as every passage has a selected place so near its ends, and bytes of the hash of each.
_BESIDE, _BYTES = _CHOICE, 4


def _row_key():
    return F.xxhash64("doc_id", "text")


def _selected(words: np.ndarray) -> np.ndarray:
    """Places with the least hash in some run of ``_CHOICE`` places."""
    grams = wordhash.window_hashes(words, _GRAM)
    if len(grams) < _CHOICE:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, _CHOICE)
    return np.unique(np.argmin(runs, axis=1) + np.arange(len(runs)))


def suffix_places(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Selected places: ``row`` (hash of id and text), ``place`` (word number) and ``head``, a hash of the suffix's first words."""
    head = min_words - _CHOICE + 1

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for words in wordhash.hashed_words(batch["text"]):
                heads, bounds = wordhash.window_hashes(words.hash, head), words.bounds()
                places = _selected(words.hash)
                places = places[places < len(heads)]
                text = words.text[places]
                whole = places + head <= bounds[text + 1]
                places, text = places[whole], text[whole]
                yield pd.DataFrame(
                    {"row": rows[text + words.first], "place": (places - bounds[text]).astype(np.int32), "head": heads[places].view(np.int64)}
                )

    texts = docs.where("text is not null").select(_row_key().alias("row"), "text")
    return texts.mapInPandas(select, "row long, place int, head long")


def _suffixes(docs: DataFrame, places: DataFrame, min_words: int) -> DataFrame:
    """The places with the words before them (nearest first) and after their head, as short hashes."""
    head = min_words - _CHOICE + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.reset_index(drop=True)
            for words in wordhash.hashed_words(batch["text"]):
                bounds, short = words.bounds(), words.hash.astype(f">u{_BYTES}")
                out = []
                for i in range(words.texts):
                    row, own = batch.loc[words.first + i], short[bounds[i] : bounds[i + 1]]
                    for place, key in row["places"]:
                        before = own[max(0, place - _BESIDE) : place][::-1].tobytes()
                        after = own[place + head : place + head + _BESIDE].tobytes()
                        out.append((key, before, after, row["doc_id"], row["row"], place))
                yield pd.DataFrame(out, columns=["head", "before", "after", "doc_id", "row", "place"])

    lists = written(places.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("place", "head"))).alias("places")), "shared-places")
    texts = docs.select("doc_id", "text", _row_key().alias("row")).join(small_side(lists.select("row")), "row", "left_semi").join(lists, "row")
    pandas_rows = texts.withColumn("places", F.transform("places", lambda p: F.array(p["place"].cast("long"), p["head"])))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"head long, before binary, after binary, doc_id {kind}, row long, place long"
    return pandas_rows.mapInPandas(read, schema).distinct()


def _agreeing(a: bytes, b: bytes) -> int:
    """Leading words that agree."""
    n = min(len(a), len(b))
    return (8 * n - (int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length()) // (8 * _BYTES)


def _windows(row: tuple, before: int, head: int, min_words: int) -> Iterator[tuple]:
    """The window that begins ``before`` words before the place, with its hash, if the text has it."""
    left, right = row[1][: _BYTES * before], row[2][: _BYTES * (min_words - head - before)]
    if len(left) + len(right) == _BYTES * (min_words - head):
        key = xxh3_64_intdigest(row[0].to_bytes(8, signed=True) + bytes([before]) + left + right)
        start = row[5] - before
        yield row[3], row[4], start, start + min_words, None, key - 2**63


def _compare(rows: Iterator[tuple], head: int, min_words: int) -> Iterator[tuple]:
    """Matches of each sorted suffix with the next, both ways, and windows to be matched by hash.

    Both are (doc_id, row, start, end, other_doc_id, window); either of the last two is null.

    Suffixes that agree in the ``k`` words before their place form a block of
    the sort. Equal windows from ``k`` words before are neighbours there, or
    lie in two series with a third between them. So ``held`` keeps the starts
    of a block's first two series and gives them out with the third, or where
    the block may go on in another partition; it has null for a block given out.
    """
    spare = min_words - head
    held: list[list[tuple] | None] = [None] * (spare + 1)
    last = None
    for row in rows:
        left = right = -1
        if last and last[0] == row[0]:
            left, right = _agreeing(last[1], row[1]), _agreeing(last[2], row[2])
            if left + head + right >= min_words:
                for x, y in ((last, row), (row, last)):
                    yield x[3], x[4], x[5] - left, x[5] + head + right, y[3], None
        if left < spare or right < spare:
            for k in range(spare + 1):
                if left < k and last:
                    held[k] = [row]
                elif right < spare - k:
                    if held[k] is not None and len(held[k]) < 2:
                        held[k].append(row)
                        continue
                    for start in [*(held[k] or []), row]:
                        yield from _windows(start, k, head, min_words)
                    held[k] = None
        last = row
    for k, starts in enumerate(held):
        for start in starts or []:
            yield from _windows(start, k, head, min_words)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that occur more than once: ``doc_id``, ``start`` and ``end`` in words, and ``other_doc_id`` that has it too."""
    head = min_words - _CHOICE + 1
    places = suffix_places(docs, min_words)
    shared = places.groupBy("head").count().where("count > 1").select("head")
    suffixes = written(_suffixes(docs, places.join(shared, "head"), min_words), "suffixes")
    order = ["head", "before", "after", "row", "place"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["head", "before", "after", "doc_id", "row", "place"]

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(batch[columns].itertuples(index=False, name=None) for batch in batches)
        found = _compare(rows, head, min_words)
        while part := list(islice(found, 20_000)):
            out = pd.DataFrame(part, columns=["doc_id", "row", "start", "end", "other_doc_id", "window"], dtype=object)
            yield out.astype({"row": "int64", "start": "int64", "end": "int64"})

    in_order = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    match = f"doc_id {kind}, row long, start long, end long, other_doc_id {kind}, window long"
    compared = written(in_order.mapInPandas(neighbours, match), "suffix-matches")

    windows = compared.where("window is not null").drop("other_doc_id")
    place = F.struct("row", "start", "doc_id")
    equal = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")).where("n > 1")
    itself = (F.col("row") == F.col("first.row")) & (F.col("start") == F.col("first.start"))
    apart = windows.join(equal, "window").withColumn("other_doc_id", F.when(itself, F.col("last.doc_id")).otherwise(F.col("first.doc_id")))
    matches = compared.where("window is null").drop("window").unionByName(apart.drop("window", "first", "last", "n"))

    in_text = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(in_text))
        .groupBy("doc_id", "row", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_doc_id").alias("other_doc_id"))
        .drop("row", "passage")
    )
