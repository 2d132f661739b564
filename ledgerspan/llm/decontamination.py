"""Removing benchmark text from training documents.

Texts are lower-cased (A-Z only) and cut into words of digits, letters and
non-ASCII characters. Every run of ``window`` consecutive words of a benchmark
item is a window; an item with fewer words is one window as a whole. The
windows form a hash set that is broadcast to the scan of the documents. Every
place in a document looks up the hash of its next few words there, and a hit
counts only if all words of the window agree. Items of one or two words are looked
up apart, so they do not slow the search for all others.

The broadcast set has a fixed bound: a benchmark with more than
``windows_per_pass`` different windows is split by hash into slices, each
broadcast in a pass of its own, so results are the same at any size.

Null and empty texts have no words and no hits. Repeated documents are judged
alike. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspan.llm.text import small_side, text_key, written

WINDOW = 10
WINDOWS_PER_PASS = 500_000

#: Windows are looked up by the hash of so many leading words; shorter ones by all their words.
LOOKUP_WORDS = 3

#: Slots of the table that tells at which words a shorter window can start.
_SLOTS = 1 << 16

#: What separates words: ASCII punctuation, space and control characters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower_ascii(text: Column) -> Column:
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _given(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)`` with ``value`` computed once a row, however often its lambdas use it."""
    return F.element_at(F.transform(F.array(value), build), 1)


def _lookup_keys(words: Column, n: int) -> Column:
    """For every word, a hash of it and the ``n - 1`` words after it."""
    return _given(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _joined(hashes, n))


def _joined(hashes: Column, n: int) -> Column:
    keys = hashes
    for shift in range(1, n):
        later = F.slice(hashes, shift + 1, F.greatest(F.size(hashes) - shift, F.lit(0)))
        keys = F.zip_with(keys, later, lambda a, b: F.xxhash64(a, b))
    return keys


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(_SLOTS)).cast("int")


def _places(words: Column, short: dict[int, bytes]) -> Column:
    """(start, key) of every word, and again with a shorter key where a window of so few words may start."""

    def placed(hashes: Column) -> Column:
        def keys(n: int) -> Column:
            return F.transform(_joined(hashes, n), lambda key, i: F.struct(i.alias("start"), key.alias("key")))

        def may_start(taken: bytes) -> Callable[[Column], Column]:
            return lambda place: F.substring(F.lit(taken), _slot(place["key"]) + 1, F.lit(1)) == F.lit(b"\x01")

        return F.concat(keys(LOOKUP_WORDS), *[F.filter(keys(n), may_start(taken)) for n, taken in short.items()])

    return _given(F.transform(words, lambda w: F.xxhash64(w)), placed)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per different window, an array of ``phrase`` words, with the ``items`` that have it."""

    def phrases(words: Column) -> Column:
        n = F.size(words)
        last = F.greatest(n - (window - 1), F.lit(1))
        starts = F.when(n > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.slice(words, i, window))

    windows = benchmark.select("item_id", F.explode(_given(_words(_lower_ascii(F.col("text"))), phrases)).alias("phrase"))
    return windows.groupBy("phrase").agg(F.collect_set("item_id").alias("items"))


def window_hits(
    docs: DataFrame, windows: DataFrame, window: int = WINDOW, windows_per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """Every occurrence of a benchmark window: ``doc_id``, ``text_key``, ``start``, ``length``, ``items``."""
    leading = lambda n: F.element_at(_lookup_keys(F.slice("phrase", 1, n), n), 1)
    keys = [F.when(F.size("phrase") >= n, leading(n)) for n in range(LOOKUP_WORDS, 0, -1)]
    keyed = windows.withColumn("key", F.coalesce(*keys))
    size = F.size("phrase")
    slots = F.collect_set(F.when(size < LOOKUP_WORDS, F.struct(size.alias("n"), _slot(F.col("key")).alias("slot"))))
    found = keyed.agg(F.count(F.lit(1)), slots).first()
    passes = -(-found[0] // windows_per_pass) or 1
    short: dict[int, bytearray] = {}
    for n, slot in found[1]:
        short.setdefault(n, bytearray(_SLOTS))[slot] = 1

    def with_places(words: Column) -> Column:
        return F.struct(words.alias("words"), _places(words, {n: bytes(t) for n, t in short.items()}).alias("places"))

    texts = docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), _given(_words(_lower_ascii(F.col("text"))), with_places).alias("t")
    )
    places = texts.select("doc_id", "text_key", "t.words", F.inline("t.places"))
    # Spelled out for each word, as a lambda here would make Spark copy the words for every place.
    agree = reduce(
        Column.__and__,
        [(F.size("phrase") <= i) | (F.get("phrase", F.lit(i)) == F.get("words", F.col("start") + i)) for i in range(window)],
    )

    def one_pass(i: int) -> DataFrame:
        part = keyed.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == i)
        return (
            places.join(F.broadcast(part), "key")
            .where(agree)
            .select("doc_id", "text_key", "start", F.size("phrase").alias("length"), "items")
        )

    return reduce(DataFrame.unionAll, [one_pass(i) for i in range(passes)])


def _covered(spans: Column) -> Column:
    """Words inside any of the (start, length) spans."""
    state = F.struct(F.lit(0).alias("next"), F.lit(0).cast("long").alias("total"))

    def add(acc: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(
            F.greatest(acc["next"], end).alias("next"),
            (acc["total"] + F.greatest(F.lit(0), end - F.greatest(acc["next"], span["start"]))).alias("total"),
        )

    return F.aggregate(F.array_sort(spans), state, add, lambda acc: acc["total"])


def contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, windows_per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """One row per text with hits: ``doc_id``, ``text_key``, ``n_hit`` words, ``spans`` and the ``items`` found.

    Spans are (start, length) in words, the first word being 0.
    """
    windows = written(benchmark_windows(benchmark, window), "benchmark-windows")
    hits = window_hits(docs, windows, window, windows_per_pass)
    return (
        hits.groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
        .withColumn("items", F.array_distinct(F.flatten("items")))
        .withColumn("n_hit", _covered(F.col("spans")))
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Per document: words, words inside benchmark windows, the number of items found and a digest of their ids."""
    hits = contaminated_texts(docs, benchmark, **settings).alias("h")
    rows = docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.size(_words(F.col("text"))).cast("long").alias("n_words"),
    ).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_key") == F.col("h.text_key"))
    items = F.array_sort(F.transform(F.coalesce("h.items", F.array().cast("array<bigint>")), lambda i: i.cast("string")))
    n_hit = F.coalesce("h.n_hit", F.lit(0).cast("long"))
    return rows.join(hits, same, "left").select(
        "d.doc_id",
        "d.n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    hits = written(contaminated_texts(docs, benchmark, **settings).select("doc_id", "text_key"), "contaminated")
    hits = small_side(hits).alias("h")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (text_key(F.col("d.text")) == F.col("h.text_key"))
    return docs.alias("d").join(hits, same, "left_anti")
