"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least ``percent`` in 100. The result names each document's
component, the documents reachable over links.

How links are found, without comparing all pairs:

* Documents with equal sets are one node from the start.
* A set can only have a partner if enough of its shingles occur elsewhere. In
  any fixed order of all shingles, linked sets share several of their leading
  ones, so counting those in the leading half of each set, by hash, is enough.
  That takes one shuffle and leaves few sets.
* The shingles of those are ordered by how rare they are. A linked pair shares
  a shingle in the leading part of both sets, the prefix. Prefixes adapt: a set
  whose prefix would bring many candidates gets a longer one, and candidates
  must then share correspondingly more prefix shingles before they are verified.
* Sets that share a prefix shingle meet at its hub, the set among them with the
  most common shingles. In a group of copies the hub resembles the original,
  and most members prove linked to it at once. Only members that are not are
  compared with the others of the group, block by block, so groups of any size
  are spread over tasks of bounded size, and no pair is dropped.

Texts are lower-cased (A-Z). A text of fewer words than a shingle is one
shingle. Null texts and texts without words have an empty set and are linked
with nothing. Rows with a repeated or null id are judged by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.llm import wordhash
from ledgerspan.llm.components import components
from ledgerspan.llm.text import small_side, written

SHINGLE = 5
PERCENT = 75

#: Shingles in the sets of one block; most prefix shingles that candidates must share; verifying against scanning a candidate.
_BLOCK, _MOST_SHARED, _VERIFY = 400_000, 8, 10.0


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _text_sets(texts, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number and sorted different shingle hashes of each text."""
    for words in wordhash.hashed_words(texts):
        bounds, keys = words.bounds(), wordhash.window_hashes(words.hash, size)
        for i in range(words.texts):
            start, end = bounds[i], bounds[i + 1]
            if end - start >= size:
                yield words.first + i, np.unique(keys[start : end - size + 1])
            else:
                yield words.first + i, wordhash.window_hashes(words.hash[start:end], max(1, end - start))


def _set_hash(shingles: np.ndarray) -> np.int64:
    return np.sum(wordhash.mix(shingles + np.uint64(1)), dtype=np.uint64).astype(np.int64)


def _needed(size, percent: int):
    """Shingles of a set that any partner must share."""
    return -(-size * percent // 100)


def _leading_matches(size):
    """Leading shingles that two sets of at least this size must share to be linked."""
    return np.maximum(1, size // 4)


def document_sets(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per document: ``doc_id``, ``row`` (hash of id and text), ``node`` (hash of its set) and ``n_shingles``."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(_set_hash(own), len(own)) for _, own in _text_sets(batch["text"], shingle)]
            yield pd.DataFrame(found, columns=["node", "n_shingles"]).assign(doc_id=batch["doc_id"].values, row=batch["row"].values)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _row().alias("row")).mapInPandas(
        describe, f"doc_id {kind}, row long, node long, n_shingles long"
    )


def sets_with_company(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Nodes of which enough leading shingles lead other sets too for a partner to exist.

    The leading part is long enough for linked sets to share as many of its
    shingles as ``_leading_matches`` gives for the smaller set.

    Each slice of documents sends at most two rows for a shingle, whatever the
    number of its documents that have it; the others are counted on the spot.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in wordhash.slices(batch["text"]):
                sets = {int(_set_hash(own)): own for _, own in _text_sets(part, shingle) if len(own)}
                if not sets:
                    continue
                nodes, sizes = np.array(list(sets), np.int64), np.array([len(own) for own in sets.values()])
                needed = _needed(sizes, percent)
                leading = sizes - needed + _leading_matches(sizes)
                shingles = np.concatenate([own[:n] for own, n in zip(sets.values(), leading)])
                owner = np.repeat(np.arange(len(nodes)), np.minimum(leading, sizes))
                order = np.argsort(shingles, kind="stable")
                shingles, owner = shingles[order], owner[order]
                edge = np.append(True, shingles[1:] != shingles[:-1])
                sent = edge | np.append(edge[1:], True)
                shared = np.bincount(owner[~sent], minlength=len(nodes))
                yield pd.DataFrame({"shingle": shingles[sent].view(np.int64), "node": nodes[owner[sent]], "least": None, "shared": None})
                yield pd.DataFrame({"shingle": nodes, "node": nodes, "least": _leading_matches(needed), "shared": shared})

    rows = docs.select("text").mapInPandas(spread, "shingle long, node long, least int, shared int")
    same = Window.partitionBy("shingle")
    elsewhere = (F.min("node").over(same) != F.max("node").over(same)).cast("int")
    counted = rows.withColumn("shared", F.coalesce("shared", elsewhere)).where("shared > 0 or least is not null")
    return (
        counted.groupBy("node").agg(F.sum("shared").alias("shared"), F.max("least").alias("least"))
        .where("shared >= least")
        .select("node")
    )


def _ordered_sets(docs: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The sets of some rows, with their prefixes.

    ``shingles``: the set. ``prefix``: its shared shingles up to the end of the
    adapted prefix, rarest first; the first ``base`` of them form the plain
    prefix. ``matches``: prefix shingles that a partner must share. ``common``:
    how common its shingles are.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [own for _, own in _text_sets(batch["text"], shingle)]
            yield pd.DataFrame({"node": [_set_hash(own) for own in sets], "shingles": [own.view(np.int64) for own in sets]})

    texts = docs.select("text", _row().alias("row")).join(small_side(rows), "row", "left_semi").select("text")
    sets = written(texts.mapInPandas(read, "node long, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")
    places = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = places.join(counts, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    flat = ordered.select("node", F.col("shared.n").alias("n"), F.col("shared.shingle").alias("shared"))

    def adapt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for node, shingles, n, shared in zip(batch["node"], batch["shingles"], batch["n"], batch["shared"]):
                needed = _needed(len(shingles), percent)
                base = len(shared) - needed + 1
                if base < 1:
                    continue
                most = min(_MOST_SHARED, needed)
                scanned = np.cumsum(n)[base - 1 : base - 1 + most]
                matches = 1 + int(np.argmin(scanned * (1 + _VERIFY / np.arange(1, len(scanned) + 1))))
                out.append((node, shingles, shared[: base + matches - 1], base, matches, float(np.sum(n)) / len(shingles)))
            yield pd.DataFrame(out, columns=["node", "shingles", "prefix", "base", "matches", "common"])

    schema = "node long, shingles array<long>, prefix array<long>, base int, matches int, common double"
    return written(sets.join(flat, "node").mapInPandas(adapt, schema), "prefixes")


def _meetings(sets: DataFrame) -> DataFrame:
    """(``hub``, ``node``): every set with the hubs of its plain prefix, hubs included."""
    places = sets.select("node", "common", F.explode(F.slice("prefix", F.lit(1), F.col("base"))).alias("shingle"))
    hubs = places.groupBy("shingle").agg(F.max(F.struct("common", "node")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return places.join(hubs, "shingle").select("hub.node", F.col("node").alias("member")).distinct().toDF("hub", "node")


def _similar(both: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (one + other - both)


def _links_in_block(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join what is not yet joined, between the loose sets of a block and all its sets."""
    rows = rows.sort_values("loose").drop_duplicates("node", keep="last").reset_index(drop=True)
    known, at = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
    sizes = rows["shingles"].map(len).to_numpy()
    starts = np.append(0, np.cumsum(sizes))
    prefixes = [np.searchsorted(known, prefix) for prefix in rows["prefix"]]
    prefix_at, prefix_starts = np.concatenate(prefixes), np.append(0, np.cumsum([len(p) for p in prefixes]))[:-1]
    nodes, matches, loose = rows["node"].to_numpy(), rows["matches"].to_numpy(), rows["loose"].to_numpy()
    group = np.where(loose, np.arange(len(rows)), -1)  # members linked with the hub are joined already
    links, marked = [], np.zeros(len(known), bool)
    for i in np.flatnonzero(loose):
        marked[prefixes[i]] = True
        shared = np.add.reduceat(marked[prefix_at].astype(np.int32), prefix_starts)
        marked[prefixes[i]] = False
        fits = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        for j in np.flatnonzero((shared >= np.minimum(matches, matches[i])) & fits & (group != group[i])):
            if group[j] == group[i]:
                continue
            one, other = (at[starts[k] : starts[k + 1]] for k in (i, j))
            if _similar(len(np.intersect1d(one, other, assume_unique=True)), sizes[i], sizes[j], percent):
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[i]] = group[j]
    return links


def set_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (``a``, ``b``) between nodes; they join all nodes that similar pairs join, though not by every pair."""
    meetings = written(_meetings(sets), "meetings")
    hubs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    members = meetings.join(sets.select("node", "shingles"), "node").join(hubs, "hub")
    both = F.size(F.array_intersect("shingles", "hub_shingles"))
    sizes = F.size("shingles") + F.size("hub_shingles")
    linked = (F.col("hub") == F.col("node")) | (100 * both >= percent * (sizes - both))
    judged = written(members.select("hub", "node", F.size("shingles").alias("size"), (~linked).alias("loose")), "hub-links")

    weight = F.when(F.col("loose"), F.col("size")).otherwise(0)
    blocks = judged.groupBy("hub").agg(
        F.ceil(F.sum("size") / _BLOCK).cast("int").alias("columns"), F.ceil(F.sum(weight) / _BLOCK).cast("int").alias("lines")
    )
    own = judged.join(blocks.where("lines > 0"), "hub")
    line, column = F.pmod(F.xxhash64("node"), "lines").cast("int"), F.pmod(F.xxhash64("node"), "columns").cast("int")
    as_any = own.select("hub", "node", F.lit(False).alias("row_side"), "loose", F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("line"), column.alias("column"))
    as_loose = own.where("loose").select("hub", "node", F.lit(True).alias("row_side"), "loose", line.alias("line"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    placed = as_any.unionByName(as_loose).groupBy("hub", "line", "column", "node").agg(F.max("loose").alias("loose"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links_in_block(rows, percent), columns=["a", "b"])

    found = (
        placed.join(sets.select("node", "shingles", "prefix", "matches"), "node")
        .groupBy("hub", "line", "column")
        .applyInPandas(compare, "a long, b long")
    )
    return judged.where("not loose and hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b")).unionByName(found)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``row``, ``n_shingles``, and ``component_id``, the least id in its component.

    Ids may repeat, so ``root`` tells components apart; it is null for documents without words.
    """
    documents = written(document_sets(docs, shingle), "document-sets")
    company = written(sets_with_company(docs, shingle, percent), "company")
    rows = documents.where("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row")).join(company, "node", "left_semi")
    rows = written(rows.select("row"), "rows-with-company")
    roots = components(set_links(_ordered_sets(docs, rows, shingle, percent), percent))
    least = documents.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    rooted = written(least.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "roots")
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "root", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return documents.join(named, "node", "left").select("doc_id", "row", "n_shingles", component.alias("component_id"), "root")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, without near-duplicates: of each component the one with the least id stays."""
    judged = near_duplicates(docs, shingle, percent)
    first = judged.where("n_shingles > 0").groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("kept"))
    empty = judged.where("n_shingles = 0").select("row")
    kept = written(first.select("kept.row").unionByName(empty).distinct(), "kept-rows")
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("document")
    rows = docs.select(own, _row().alias("row")).join(kept, "row", "left_semi")
    return rows.dropDuplicates(["row"]).select("document.*")
