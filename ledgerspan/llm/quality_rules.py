"""Quality rules learned as an ordered decision list.

Each document is described by plain statistics of its words and lines.
Sequential covering learns rules for the bad documents of a labelled sample:
a rule is grown as a conjunction of thresholds on part of the sample, pruned
on the rest, and kept if it holds there; the documents it covers are set aside
and the next rule is learned. The list is applied as one Spark conditional
expression and can be read by people.

Only statistics of at most ``sample`` labelled documents reach the driver.

Null and empty texts have all statistics 0 and fail the base rule, as do texts
of fewer than 10 words and texts in which more than a fifth of the words lie
in repeated five-word windows. Repeated rows are judged alike. Columns of the
input are kept; a statistic's column replaces one of the same name. Without
labels the list is empty and only the base rule rejects.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerspan.llm import wordhash

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = ("mean_word_chars", "symbol_rate", "dup_line_rate", "repeat_rate", "mark_rate", "capital_rate", "again_rate")
SAMPLE = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?|~^_=+*#$%&<>@\\/"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip("\t\n\v\f\r ")]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside windows that occur twice or more in the text."""
    keys = wordhash.window_hashes(words, size)
    if len(keys) < 2:
        return 0
    _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[where] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edge)[:-1]))


def text_statistics(texts: Sequence[str | None]) -> pd.DataFrame:
    """One row of ``COUNTS`` and ``RATES`` per text."""
    rows = []
    for words in wordhash.hashed_words(texts, lower=False):
        bounds = words.bounds()
        for i in range(words.texts):
            text = texts[words.first + i]
            text = text if isinstance(text, str) else ""
            own = words.hash[bounds[i] : bounds[i + 1]]
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            tally = np.bincount(raw, minlength=256)
            n = len(own)
            space = int(tally[[32, 9, 10, 11, 12, 13]].sum())
            lines, repeats = _repeated_lines(text), _repeated_words(own)
            symbols, chars = int(tally[_SYMBOLS].sum()), len(text) - space
            per_word, per_char = max(n, 1), max(chars, 1)
            rows.append(
                (n, chars, symbols, lines, repeats, chars / per_word, symbols / per_char, lines / (text.count("\n") + 1),
                 repeats / per_word, tally[_MARKS].sum() / per_char, tally[_CAPITALS].sum() / per_char,
                 np.count_nonzero(own[1:] == own[:-1]) / per_word)
            )
    return pd.DataFrame(rows, columns=[*COUNTS, *RATES])


def with_statistics(docs: DataFrame) -> DataFrame:
    """The documents with a column for each statistic."""
    kept = [f for f in docs.schema if f.name not in COUNTS + RATES]
    added = [StructField(c, LongType()) for c in COUNTS] + [StructField(c, DoubleType()) for c in RATES]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[[f.name for f in kept]], text_statistics(list(batch["text"]))], axis=1)

    return docs.mapInPandas(describe, StructType(kept + added))


@dataclass(frozen=True)
class Rule:
    """All of (statistic, "<=" or ">", threshold) hold."""

    tests: tuple[tuple[str, str, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        out = np.ones(len(rows), bool)
        for name, sign, limit in self.tests:
            out &= (rows[name] > limit) if sign == ">" else (rows[name] <= limit)
        return out

    def column(self) -> Column:
        return reduce(
            Column.__and__, [F.col(n) > F.lit(x) if sign == ">" else F.col(n) <= F.lit(x) for n, sign, x in self.tests]
        )


def _grow(rows: pd.DataFrame, bad: np.ndarray, max_tests: int) -> tuple:
    """Add the threshold with the largest information gain over the covered rows until only bad ones are covered."""
    tests, inside = (), np.ones(len(rows), bool)
    while len(tests) < max_tests and bad[inside].sum() < inside.sum():
        p, n = bad[inside].sum(), inside.sum()
        best = (0.0, None)
        for name in RATES:
            values = rows[name].to_numpy()
            for limit in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 99))):
                for sign in (">", "<="):
                    now = inside & ((values > limit) if sign == ">" else (values <= limit))
                    k, m = bad[now].sum(), now.sum()
                    if k and (gain := k * (np.log2(k / m) - np.log2(p / n))) > best[0] + 1e-9:
                        best = (gain, (name, sign, float(limit)))
        if best[1] is None:
            break
        tests += (best[1],)
        inside = Rule(tests).covers(rows)
    return tests


def learn_rules(
    rows: pd.DataFrame, bad: np.ndarray, max_rules: int = 12, max_tests: int = 4, min_precision: float = 0.9
) -> list[Rule]:
    """The decision list for rows marked bad; ``rows`` has the columns ``RATES``."""
    rules: list[Rule] = []
    part = np.random.default_rng(7).random(len(rows)) < 2 / 3
    left = np.ones(len(rows), bool)
    while len(rules) < max_rules and bad[left & part].sum() >= 5:
        tests = _grow(rows[left & part], bad[left & part], max_tests)
        if not tests:
            break
        check, wrong = rows[left & ~part], bad[left & ~part]

        def worth(kept: tuple) -> tuple:
            inside = Rule(kept).covers(check)
            k, m = wrong[inside].sum(), inside.sum()
            return ((2 * k - m) / max(m, 1), -len(kept))

        rule = Rule(max((tests[:i] for i in range(1, len(tests) + 1)), key=worth))
        inside = rule.covers(check)
        if not inside.any() or wrong[inside].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~rule.covers(rows)
    return rules


def learn_from_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Rules for documents that ``labels.quality`` marks 0, from at most ``sample`` labelled ones in hash order."""
    chosen = (
        labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
        .orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    )
    described = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = described.select("quality", *RATES).limit(2 * sample).toPandas()
    return learn_rules(rows, (rows["quality"] == 0).to_numpy())


def judge(described: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``base_failed``, ``rule`` (number of the first rule that rejects, or null) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(rule.column(), F.lit(i)).otherwise(number)
    return (
        described.withColumn("base_failed", failed)
        .withColumn("rule", number)
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents that pass, with their own columns."""
    rules = learn_from_labels(docs, labels, sample)
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    return judge(with_statistics(docs.select("text", row)), rules).where("kept").select("row.*")
