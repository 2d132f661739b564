"""Toxicity as an ordered severity, by cumulative-link regression on words.

A document's features are the different words it has and the different
beginnings of words, hashed; those that occur with toxic labels about as often
as chance has it are left out. One weight vector is shared by all thresholds between
neighbouring grades: P(grade > k) = sigmoid(score - threshold k), with the
thresholds kept in order. The expected severity is the sum of these
probabilities.

Labels only say toxic or not, so the upper grades are made from the labelled
sample: its toxic documents are split at the median share of words that occur
mostly in toxic documents.

The model is fitted on at most ``sample`` labelled documents, taken in hash
order; its weights are one array of fixed size. Null and empty texts have no
features. Repeated rows score alike. Without toxic labels every severity is 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.llm import wordhash
from ledgerspan.llm.text import labelled_sample

SAMPLE = 8_000
#: Expected severity from which a document counts as toxic; one mild word in a long text gives little more.
TOXIC_FROM = 0.15

_BITS = 20
_BEGINNINGS = (4, 5, 6, 7, 8)
_RARE = 5
#: Standard deviations from chance at which a feature counts.
_TELLING = 5
_STEPS, _RATE, _DECAY = 500, 0.05, 1e-4


def features(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: text numbers and feature numbers, each pair once."""
    for words in wordhash.hashed_words(texts, split_symbols=True):
        letters = words.kind == wordhash.LETTER
        text = words.text[letters].astype(np.uint64)
        shift = np.uint64(64 - _BITS)
        found = [words.hash[letters]] + [wordhash.mix(words.prefixes(n)[letters] + np.uint64(n)) for n in _BEGINNINGS]
        pairs = np.unique(np.concatenate([(text << np.uint64(_BITS)) | (f >> shift) for f in found]))
        yield (pairs >> np.uint64(_BITS)).astype(np.int64) + words.first, (pairs & np.uint64(2**_BITS - 1)).astype(np.int64)


@dataclass
class SeverityModel:
    """Feature weights, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: Sequence[str | None]) -> np.ndarray:
        score = np.zeros(len(texts))
        for text, feature in features(texts):
            score += np.bincount(text, self.weights[feature], minlength=len(texts))
        return _above(score, self.thresholds).sum(axis=1)


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))


def fit(texts: Sequence[str | None], toxic: np.ndarray) -> SeverityModel:
    """Fit the model to texts and their 0/1 labels."""
    none = SeverityModel(np.zeros(2**_BITS, np.float32), np.array([50.0, 51.0]))
    if not toxic.any() or toxic.all():
        return none
    # Pairs are counted slice by slice and held in 32 bits; only those that tell something are joined.
    parts = []
    total, seen, seen_toxic = np.zeros(len(texts)), np.zeros(2**_BITS), np.zeros(2**_BITS)
    for text, feature in features(texts):
        total += np.bincount(text, minlength=len(texts))
        seen += np.bincount(feature, minlength=2**_BITS)
        seen_toxic += np.bincount(feature, toxic[text], minlength=2**_BITS)
        parts.append((text.astype(np.int32), feature.astype(np.int32)))
    total = np.maximum(total, 1)
    expected = seen * toxic.mean()
    telling = (np.abs(seen_toxic - expected) > _TELLING * np.sqrt(expected)) & (seen >= _RARE)
    parts = [(text[telling[feature]], feature[telling[feature]]) for text, feature in parts]
    text, feature = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    if not len(feature):
        return none
    known, column = np.unique(feature, return_inverse=True)

    share = np.bincount(column, toxic[text]) / seen[known]
    dense = np.bincount(text, share[column] > 0.8, minlength=len(texts)) / total
    grade = np.where(toxic > 0, 1 + (dense > np.median(dense[toxic > 0])), 0)

    wanted = (grade[:, None] > np.arange(2)[None, :]).astype(float)
    # Adam on the weights, the first threshold and the logarithm of the gap to the second.
    x = np.concatenate([np.zeros(len(known)), [1.0, 0.0]])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, _STEPS + 1):
        thresholds = np.array([x[-2], x[-2] + np.exp(x[-1])])
        error = (_above(np.bincount(text, x[column], minlength=len(texts)), thresholds) - wanted) / len(texts)
        slope = np.bincount(column, error.sum(axis=1)[text], minlength=len(known)) + _DECAY * x[:-2]
        slope = np.concatenate([slope, [-error.sum(), -error[:, 1].sum() * np.exp(x[-1])]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        x -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(2**_BITS, np.float32)
    weights[known] = x[:-2]
    return SeverityModel(weights, np.array([x[-2], x[-2] + np.exp(x[-1])]))


def learn_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """A model fitted to ``labels.toxic``."""
    rows = labelled_sample(docs, labels, "toxic", sample)
    return fit(list(rows["text"]), rows["toxic"].to_numpy())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document: ``doc_id``, expected ``severity`` (0 to 2) and ``toxic``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "severity": shared.value.severity(list(batch["text"]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, severity double")
    return scored.withColumn("toxic", F.col("severity") >= TOXIC_FROM)
