"""Mixing sources to target weights with Sainte-Laguë apportionment.

A mix asks for a share of all words and gives each source a target by weight;
no source may be repeated more than ``max_repeats`` times, and what a source
cannot supply is shared among the others by weight. Targets become whole
blocks of ``block_words`` words by highest quotients (Sainte-Laguë), first per
source, then per shard of a source. A shard is a hash slice of bounded size,
so a source that holds most of the corpus is spread over many tasks. Within a
shard the documents are laid end to end in a seeded order and the leading
blocks are taken; every full pass over the shard before that repeats each
document once.

All steps are DataFrame expressions. Only tables with one row per source or
per shard are ever ordered as a whole.

Null and empty texts have size 0 and contribute nothing. A null source is a
source of its own, ranked last. Repeated rows each count. An empty table gives
an empty result. Columns of the input are kept, apart from those the result
itself adds (``size``, ``source_size``, ``target``, ``taken``), which replace
any of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.llm.text import WORD, text_key, word_count, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 10
SHARD_WORDS = 2_000_000
SEED = 17

_ORDER, _SHARD = "_mix_order", "_mix_shard"


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Adds ``target`` (words) to one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn. The
    target is ``weight * level``, cut at ``max_repeats`` times the source's
    size; the common level is the one at which all targets sum to ``share``
    times the corpus. With sources in order of the level at which they are
    exhausted, that level follows from running sums.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (wanted - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum("_weight").over(onward)
    return (
        sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_level", level)
        .withColumn("_open", F.col("_limit") > F.col("_level") * F.col("_weight"))
        .withColumn("_common", F.max(F.when(F.col("_open"), F.col("_level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("_limit"), F.col("_common") * F.col("_weight")), F.col("_limit")))
        .drop("_weight", "_limit", "_level", "_open", "_common")
    )


def apportion(parties: DataFrame, votes: str, seats: Column, within: Sequence[str], party: str) -> DataFrame:
    """Adds ``blocks``: each party's seats when the highest quotients ``votes / (2k - 1)`` win.

    ``within`` are the columns of the group that shares ``seats``; ``party``
    breaks ties. A party's seats lie near its exact quota, so only the few
    quotients around the quota are ranked, never one row per seat.
    """
    group = Window.partitionBy(*within)
    slack = F.col("_quota") * F.col("_parties") / (2 * F.greatest("_seats", F.lit(1))) + 1
    quotas = (
        parties.withColumn("_seats", seats)
        .withColumn("_votes", F.sum(votes).over(group))
        .withColumn("_parties", F.count(F.lit(1)).over(group))
        .withColumn("_quota", F.coalesce(F.col(votes) * F.col("_seats") / F.nullif("_votes", F.lit(0)), F.lit(0.0)))
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_quota") - slack)).cast("long"))
        .withColumn("_last", F.ceil(F.col("_quota") + slack).cast("long"))
    )
    quotas = written(quotas, "quotas")
    contested = quotas.withColumn("_left", F.col("_seats") - F.sum("_sure").over(group)).withColumn(
        "_k", F.explode(F.sequence(F.col("_sure") + 1, F.col("_last") + 1))
    )
    ranking = group.orderBy((F.col(votes) / (2 * F.col("_k") - 1)).desc(), F.col(party).asc_nulls_last(), "_k")
    won = ((F.row_number().over(ranking) <= F.col("_left")) & (F.col(votes) > 0)).cast("long")
    return (
        contested.withColumn("_won", won)
        .groupBy(*parties.columns)
        .agg((F.first("_sure") + F.sum("_won")).alias("blocks"))
    )


def sized(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds each document's ``size`` in words and its place in the seeded order."""
    return docs.withColumn("size", word_count(F.col("text"))).withColumn(
        _ORDER, F.xxhash64(F.lit(seed), F.col("doc_id"), text_key(F.col("text")))
    )


def mix_sized(
    docs: DataFrame,
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``; ``sizes`` has the same documents' sizes, already written."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.col(_ORDER), F.lit(total // shard_words + 1))

    shards = sizes.groupBy("source", shard.alias(_SHARD)).agg(F.sum("size").alias("_shard_size"))
    targets = source_targets(shards.groupBy("source").agg(F.sum("_shard_size").alias("source_size")), weights, share, max_repeats)
    all_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    by_source = apportion(targets, "target", all_blocks, [], "source").withColumnRenamed("blocks", "_source_blocks")
    quotas = apportion(
        shards.alias("s").join(by_source.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).drop(F.col("t.source")),
        "_shard_size", F.col("_source_blocks"), ["source"], _SHARD,
    ).withColumn("_quota", F.least(F.col("blocks") * block_words, F.col("_shard_size") * max_repeats))

    own = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    rows = docs.select(*own).withColumn(_SHARD, shard).alias("d")
    same = F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col(f"d.{_SHARD}") == F.col(f"q.{_SHARD}"))
    joined = rows.join(quotas.alias("q"), same).select("d.*", "source_size", "target", "_shard_size", "_quota")
    laid = Window.partitionBy("source", _SHARD).orderBy(_ORDER, "doc_id", "size")
    before = F.coalesce(F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passes = F.coalesce(F.floor(F.col("_quota") / F.nullif(F.col("_shard_size"), F.lit(0))), F.lit(0))
    rest = F.col("_quota") - passes * F.col("_shard_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return joined.withColumn("taken", taken.cast("long")).select(*own, "source_size", "target", "taken").drop(_ORDER)


def mix_sources(docs: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes from it.

    ``taken`` counts repeats; it is at most ``max_repeats`` times ``size``.
    ``settings`` are those of ``mix_sized``.
    """
    documents = sized(docs, seed)
    sizes = written(documents.select("source", "size", _ORDER), "mix-sizes")
    return mix_sized(documents, sizes, **settings)


def mixing_plan(docs: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """As ``mix_sources``, with only ``doc_id`` and ``source`` of the documents: texts are read once and not moved."""
    sizes = written(sized(docs, seed).select("doc_id", "source", "size", _ORDER), "mix-sizes")
    return mix_sized(sizes, sizes, **settings)


def mixed_texts(docs: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """The documents in the mix, as ``mix_sources`` gives them, with what to read of each.

    The mix consists of ``text`` as often as ``repeats`` says, which may be 0,
    and of ``part`` once: the text's leading words that are taken beyond that,
    or null. Each document stays one row.
    """
    mix = mix_sources(docs, seed, **settings).where("taken > 0")
    repeats = F.floor(F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("long")
    rest = (F.col("taken") - F.col("repeats") * F.col("size")).cast("int")
    spaced_words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = F.when(rest > 0, F.array_join(F.slice(spaced_words, F.lit(1), rest), ""))
    return mix.withColumn("repeats", repeats).withColumn("part", part)
