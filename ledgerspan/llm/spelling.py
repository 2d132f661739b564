"""Spelling variants: words that differ by one letter, gathered under their commonest form.

The vocabulary (frequent words of the corpus) is searched with an FM-index
that can be read from either end of a word. One error leaves one half of a word
intact, so two searches find every near word: match the first half exactly and
extend across the second half with one error, and the same from the word's last
letter backwards. A search state is an interval of suffix ranks over the
delimited vocabulary; numpy advances the states of many words at once.

No task holds the vocabulary. A word is looked up only among the words that
share the half matched exactly, so words are dealt to shards by their halves. A
half shared by more than ``CROWD`` words is spread over several shards, each of
which is asked.

Documents may hold nulls in any column, repeated rows and further columns: only
``text`` is read, null texts have no words, and repeated rows count each time.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.llm.text import written

#: Letters that make up words: ASCII letters and those from À to ÿ.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words that a shard holds on average, and words sharing one half beyond which they are spread.
SHARD, CROWD = 10_000, 10_000


def vocabulary(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least ``min_letters`` letters with their number of occurrences ``n``, if that is ``min_count`` or more.

    A-Z are lower-cased; other letters stay as they are.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    as_written = runs.where(F.length("run") >= min_letters).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    word = F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    return as_written.groupBy(word).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_halves(words: DataFrame) -> DataFrame:
    """Each word as ``read`` from either end, once per half by which it can be found; ``asked`` marks its own half.

    Words found by a half are at most one letter shorter or longer than the word asked for.
    """
    length, backward = F.length("word"), F.col("backward")
    half = lambda change: F.floor((length + change + backward) / 2).cast("int")
    read = words.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("backward")).select(
        "*",
        F.when(backward == 1, F.reverse("word")).otherwise(F.col("word")).alias("read"),
        half(0).alias("own"),
        F.explode(F.array_distinct(F.array(half(-1), half(0), half(1)))).alias("size"),
    )
    return read.select("word", "n", "backward", "read", "own", (F.col("size") == F.col("own")).alias("asked"), F.expr("left(read, size)").alias("half"))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced letter: ``word``, ``near`` and its count ``near_n``.

    ``words`` has each ``word`` once, with its count ``n``.
    """
    shards = 1 + 4 * words.count() // SHARD
    rows = _by_halves(words)
    # At most one row for every CROWD rows.
    crowded = rows.groupBy("backward", "half").count().where(F.col("count") > CROWD)
    parts = F.coalesce(F.ceil(F.col("count") / CROWD).cast("int"), F.lit(1))
    home = F.pmod(F.xxhash64("read"), parts).cast("int")
    dealt = (
        rows.join(F.broadcast(crowded), ["backward", "half"], "left")
        .withColumn("home", home)
        .withColumn("part", F.explode(F.when(F.col("asked"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array("home"))))
        .withColumn("shard", F.pmod(F.xxhash64("half", "part"), F.lit(shards)))
        .select("backward", "shard", "read", "n", "own", "asked", (F.col("part") == F.col("home")).alias("held"))
    )
    found = dealt.groupBy("backward", "shard").applyInPandas(_search_shard, "word string, near string, near_n long")
    return found.repartition("word").dropDuplicates(["word", "near"])


def spelling_forms(words: DataFrame, dominance: int = 2) -> DataFrame:
    """Each word with its commoner spelling, if it has one.

    ``form`` is the near word with the most occurrences (ties: first in
    code-point order), if it occurs at least ``dominance`` times as often as
    the word; ``root`` is where following the forms ends, the word itself if it
    has none. ``n_near`` counts near words and ``form_n`` is the form's count.
    """
    words = written(words.select("word", "n"), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= dominance * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    forms = written(forms, "spelling-forms")
    roots = _follow(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _follow(links: DataFrame) -> DataFrame:
    """Where the links from each word end. Each round doubles the steps taken, and counts double with each step, so rounds are few."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(
            links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def _points(words: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


class _Letters:
    """Words as one array of letter codes, from 1, with the start and length of each."""

    def __init__(self, words: list[str], alphabet: np.ndarray):
        self.codes = np.searchsorted(alphabet, _points(words)) + 1
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length


class _Index:
    """FM-index of distinct words, each stored from its last letter to its first and closed by a delimiter (0).

    Prepending letters to a suffix therefore reads a word from its start. It
    takes four bytes for each letter held and each letter of the alphabet.
    """

    def __init__(self, words: _Letters, letters: int):
        count = len(words.length)
        close = np.cumsum(words.length + 1) - 1  # where each word's delimiter stands
        size = int(close[-1]) + 1
        word = np.repeat(np.arange(count), words.length + 1)
        text = np.zeros(size, np.int64)
        place = np.arange(size)
        inside = place != close[word]
        text[inside] = words.codes[(words.start[word] + close[word] - 1 - place)[inside]]
        # Rank suffixes by 1, 2, 4 ... letters; they end at their word's delimiter, and equal ones keep the words' order.
        rank, reach = text, 1
        while reach <= words.length.max():
            ahead = place + reach
            key = rank * size + np.where(ahead < close[word], rank[np.minimum(ahead, size - 1)], 0)
            order = np.argsort(key, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=0) != 0)
            reach *= 2
        suffixes = np.argsort(rank, kind="stable")
        before = text[suffixes - 1]
        self.whole = word[suffixes[before == 0]]
        self.count = count
        # How many suffixes begin with a smaller letter, or with this one and follow from a suffix above each rank.
        self.bounds = np.zeros((size + 1, letters + 1), np.int32)
        self.bounds[place + 1, before] = 1
        np.cumsum(self.bounds, axis=0, out=self.bounds)
        self.bounds += np.cumsum(np.append(0, self.bounds[-1, :-1])).astype(np.int32)

    def extend(self, letter: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The bound of an interval of suffix ranks after one more letter."""
        return self.bounds[bound, letter]


def _one_error(index: _Index, asked: _Letters, half: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number of the asked word, number of the indexed word) that share the asked word's first half and differ by one error after it."""
    low, high = np.zeros(len(half), np.int64), np.full(len(half), index.count)
    letter = lambda word, at: asked.codes[asked.start[word] + at]
    for at in range(half.max()):
        on = np.flatnonzero(half > at)
        low[on], high[on] = (index.extend(letter(on, at), bound[on]) for bound in (low, high))
    word, at = np.arange(len(half)), half
    every = np.arange(1, letters + 1)
    found = []
    erred = tuple(np.zeros(0, np.int64) for _ in range(4))
    while len(word) or len(erred[0]):
        # Without an error so far: make one here, or match the next letter.
        alive = low < high
        word, at, low, high = (x[alive] for x in (word, at, low, high))
        open_ = at < asked.length[word]
        following = np.where(open_, letter(word, np.minimum(at, asked.length[word] - 1)), 0)
        after = np.where(at + 1 < asked.length[word], letter(word, np.minimum(at + 1, asked.length[word] - 1)), 0)
        lows, highs = (index.bounds[bound, 1:] for bound in (low, high))
        i, c = np.nonzero((lows < highs) & (every != following[:, None]))
        replaced = open_[i]
        # Of equal neighbouring letters, only the last counts as deleted.
        deleted = np.flatnonzero(open_ & (following != after))
        new = (
            np.concatenate([word[i], word[i][replaced], word[deleted]]),
            np.concatenate([at[i], at[i][replaced] + 1, at[deleted] + 1]),
            np.concatenate([lows[i, c], lows[i, c][replaced], low[deleted]]),
            np.concatenate([highs[i, c], highs[i, c][replaced], high[deleted]]),
        )
        on = np.flatnonzero(open_)
        word, at, low, high = word[on], at[on] + 1, lows[on, following[on] - 1], highs[on, following[on] - 1]
        # With an error: the rest has to match.
        of, place, first, last = (np.concatenate(x) for x in zip(erred, new))
        done = place == asked.length[of]
        first, last = (index.extend(np.where(done, 0, letter(of, np.minimum(place, asked.length[of] - 1))), x) for x in (first, last))
        alive = first < last
        found.append((of[done & alive], index.whole[first[done & alive]]))
        alive &= ~done
        erred = of[alive], place[alive] + 1, first[alive], last[alive]
    return tuple(np.concatenate(x) for x in zip(*found))


def _search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    held = rows[rows["held"]].drop_duplicates("read")
    asked = rows[rows["asked"]].drop_duplicates("read")
    pairs = []
    if len(held) and len(asked):
        names, counts = held["read"].to_numpy(), held["n"].to_numpy()
        alphabet = np.unique(_points(rows["read"]))
        index = _Index(_Letters(list(names), alphabet), len(alphabet))
        for first in range(0, len(asked), SHARD):
            block = asked.iloc[first : first + SHARD]
            of, near = _one_error(index, _Letters(list(block["read"]), alphabet), block["own"].to_numpy(np.int64), len(alphabet))
            pairs.append(pd.DataFrame({"word": block["read"].to_numpy()[of], "near": names[near], "near_n": counts[near]}))
    found = pd.concat(pairs) if pairs else pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"near_n": "int64"})
    if rows["backward"].iat[0]:
        found = found.assign(word=found["word"].str[::-1], near=found["near"].str[::-1])
    return found
