"""Scoring text quality with random-indexing word vectors and a small network.

Every token (a run of letters and digits, a run of symbols, or a mark for a
word said twice in a row) has a fixed sparse random vector. A token's word
vector is its own random vector plus the mean of those of its neighbours,
summed over the training texts. A document is the mean of its word vectors. A
two-layer numpy network turns that into a logit, and a temperature fitted on
texts kept out of training turns logits into calibrated probabilities.

The model is fitted on at most ``sample`` labelled documents, taken in hash
order, and has a fixed size. Only the text is an input of the score. Null and
empty texts get the score of a zero vector. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerspan.llm import wordhash
from ledgerspan.llm.text import labelled_sample

SAMPLE = 8_000
GOOD_FROM = 0.7

_TOKENS, _SIZE, _NEIGHBOURS, _HIDDEN = 2**15, 32, 2, 16
_AGAIN = 0
_STEPS, _RATE, _DECAY = 400, 0.02, 1e-4


def _random_vectors() -> np.ndarray:
    """Four places of +1 or -1 for each token number."""
    rng = np.random.default_rng(11)
    out = np.zeros((_TOKENS, _SIZE), np.float32)
    for _ in range(4):
        out[np.arange(_TOKENS), rng.integers(0, _SIZE, _TOKENS)] += rng.choice([-1, 1], _TOKENS)
    return out


def tokens(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: text numbers and token numbers, in reading order."""
    for words in wordhash.hashed_words(texts, lower=False, split_symbols=True):
        number = (words.hash % np.uint64(_TOKENS - 1)).astype(np.int64) + 1
        again = np.zeros(len(number), bool)
        again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
        yield words.text + words.first, np.where(again, _AGAIN, number)


@dataclass
class QualityModel:
    """Word vectors, the network's layers and the temperature."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def pooled(self, texts: Sequence[str | None]) -> np.ndarray:
        total, count = np.zeros((len(texts), self.vectors.shape[1])), np.zeros(len(texts))
        for text, token in tokens(texts):
            if len(text):
                first = np.flatnonzero(np.diff(text, prepend=-1))
                total[text[first]] += np.add.reduceat(self.vectors[token], first, axis=0)
                count += np.bincount(text, minlength=len(texts))
        return total / np.maximum(count, 1)[:, None]

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        # The last bits of a matrix product depend on how many texts are scored together.
        return _sigmoid(np.round(_forward(self.layers, self.pooled(texts))[1] / self.temperature, 9))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w, b, v, c = layers
    hidden = np.tanh(x @ w + b)
    return hidden, hidden @ v + c


def _word_vectors(texts: Sequence[str | None]) -> np.ndarray:
    """Each token's random vector plus the normalised sum of its neighbours'."""
    random = _random_vectors()
    around = np.zeros((_TOKENS, _SIZE))
    for text, token in tokens(texts):
        for step in range(1, _NEIGHBOURS + 1):
            near = text[step:] == text[:-step]
            left, right = token[:-step][near], token[step:][near]
            for a, b in ((left, right), (right, left)):
                for column in range(_SIZE):
                    around[:, column] += np.bincount(a, random[b, column], minlength=_TOKENS)
    length = np.linalg.norm(around, axis=1, keepdims=True)
    return (random + 2 * around / np.maximum(length, 1e-9)).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, 0.3, (x.shape[1], _HIDDEN)), np.zeros(_HIDDEN), rng.normal(0, 0.3, _HIDDEN), np.zeros(1)]
    mean, square = ([np.zeros_like(p) for p in layers] for _ in range(2))
    for step in range(1, _STEPS + 1):
        hidden, logit = _forward(layers, x)
        error = (_sigmoid(logit) - y) / len(y)
        back = error[:, None] * layers[2][None, :] * (1 - hidden**2)
        slopes = [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            slope = slope + _DECAY * layers[i]
            mean[i], square[i] = 0.9 * mean[i] + 0.1 * slope, 0.999 * square[i] + 0.001 * slope**2
            layers[i] = layers[i] - _RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit(texts: Sequence[str | None], good: np.ndarray) -> QualityModel:
    """Fit the model to texts and their 0/1 labels; one text in five only sets the temperature."""
    model = QualityModel(_word_vectors(texts), [np.zeros((_SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    if len(good) < 2 or good.min() == good.max():
        model.layers[3] += 0.0 if not len(good) else (4.0 if good[0] else -4.0)
        return model
    pooled, good = model.pooled(texts), good.astype(float)
    spare = np.arange(len(good)) % 5 == 4
    model.layers = _train(pooled[~spare], good[~spare])
    if spare.any():
        logit = _forward(model.layers, pooled[spare])[1]
        choices = np.geomspace(0.25, 8, 41)
        loss = [np.mean(np.logaddexp(0, logit / t) - good[spare] * logit / t) for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model fitted to ``labels.quality``."""
    rows = labelled_sample(docs, labels, "quality", sample)
    # An order of the texts' own, so that a model does not depend on how files hold them.
    order = sorted((xxh3_64_intdigest(text or ""), good, i) for i, (text, good) in enumerate(zip(rows["text"], rows["quality"])))
    rows = rows.iloc[[i for _, _, i in order]]
    return fit(list(rows["text"]), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.score(list(batch["text"]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
