"""Scores texts for toxicity with a bag of subwords.

Every word is the mean of the vectors of its character n-grams, a text is the mean
of its words, and a linear softmax on it gives the score. Vectors and softmax are
trained together. A misspelt or inflected word that no training text holds shares
most n-grams with known ones, so it scores alike.

The model learns from a bounded sample of labelled texts on the driver. Since text
vector and softmax are linear, each word adds a fixed amount to the score; tasks
work it out once per word and then score every whole text.
"""

from __future__ import annotations

import warnings
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from math import exp, fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

_MARKS = b".,;:!?()[]{}<>\"'`*_-"


def subwords(word: bytes) -> list[str]:
    """The word's distinct character n-grams (3 to 5, with marked ends) and the word itself."""
    text = f"<{word.strip(_MARKS).decode(errors='replace').lower()}>"
    grams = [text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)]
    return list(dict.fromkeys([text, *grams]))


@dataclass
class SubwordModel:
    """``effects`` holds what n-grams add to the log-odds of label 1; all others add nothing."""

    effects: dict[str, float]
    bias: float
    limit: int = 1_000_000

    def scorer(self) -> Callable[[bytes | None], float]:
        """A function from a text to its score between 0 and 1."""
        effects, telling, limit = self.effects, frozenset(self.effects), self.limit

        class Effects(dict):
            def __missing__(self, word: bytes) -> float:
                grams = subwords(word)
                # An exact sum, since a set has no fixed order.
                value = fsum(effects[g] for g in telling.intersection(grams)) / len(grams)
                if len(word) <= 64:
                    if len(self) >= limit:
                        self.clear()
                    self[word] = value
                return value

        known = Effects()

        def score(text: bytes | None) -> float:
            words = text.split() if text else []
            mean = sum(map(known.__getitem__, words)) / len(words) if words else 0.0
            return 1 / (1 + exp(-min(30.0, max(-30.0, self.bias + mean))))

        return score


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


class _Links:
    """Weighted links between rows of two matrices; sums go along them either way."""

    def __init__(self, left: np.ndarray, right: np.ndarray, weight: np.ndarray):
        self.sides = []
        for to, of in ((left, right), (right, left)):
            order = np.argsort(to, kind="stable")
            rows, starts = np.unique(to[order], return_index=True)
            self.sides.append((rows, starts, of[order], weight[order, None].astype(np.float32)))

    def gather(self, values: np.ndarray, n: int, back: bool = False) -> np.ndarray:
        rows, starts, of, weight = self.sides[back]
        out = np.zeros((n, values.shape[1]), np.float32)
        out[rows] = _sums(values.take(of, axis=0) * weight, starts)
        return out


class _Bags:
    """The words of labelled texts and the n-grams of these words, numbered once for all fits."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        self.labels = labels
        words: dict[bytes, int] = {}
        of_text = array("q"), array("q"), array("d")  # text, word, share of the text's words
        for i, text in enumerate(texts):
            found = Counter(text.split())
            for word, k in found.items():
                of_text[0].append(i)
                of_text[1].append(words.setdefault(word, len(words)))
                of_text[2].append(k / found.total())
        ids: defaultdict[str, int] = defaultdict(count().__next__)
        grams, lengths = array("i"), array("i")  # of all words in turn
        for word in words:
            found = subwords(word)
            grams.extend(map(ids.__getitem__, found))
            lengths.append(len(found))
        self.names, self.n_words = list(ids), len(words)
        self.grams, lengths = np.array(grams), np.array(lengths)
        self.words, self.share = np.repeat(np.arange(len(words), dtype=np.int32), lengths), np.repeat(1 / lengths, lengths)
        self.texts_of, self.words_of, self.text_share = map(np.array, of_text)

    def deviations(self, learnt: np.ndarray) -> np.ndarray:
        """By how many standard deviations each n-gram is commoner in one label's ``learnt`` texts;
        -1 for those not even half as common again there."""
        held = []
        for k in (0, 1):
            of_word = np.bincount(self.words_of[((self.labels == k) & learnt)[self.texts_of]], minlength=self.n_words)
            held.append(np.bincount(self.grams, of_word[self.words], len(self.names)))
        held[0] *= held[1].sum() / held[0].sum()
        more, less = np.maximum(*held), np.minimum(*held)
        return np.where(more > 1.5 * less, (more - less) / np.sqrt(np.maximum(more + less, 1e-9)), -1.0)

    def fit(self, learnt: np.ndarray, telling: np.ndarray, width: int, steps: int, seed: int) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
        """Learns the ``telling`` n-grams from the ``learnt`` texts: their numbers, effects and the
        bias, and the log-odds of all texts."""
        y, n_texts = self.labels, len(self.labels)
        at = np.flatnonzero(telling[self.grams])  # word by word
        used, g = np.unique(self.grams[at], return_inverse=True)
        # Words only carry weight from n-grams to texts, so each pair of these becomes one link.
        of_word = np.bincount(self.words[at], minlength=self.n_words)
        n = of_word[self.words_of]
        link = np.repeat((np.cumsum(of_word) - of_word)[self.words_of] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs, of_pair = np.unique(np.repeat(self.texts_of, n) * len(used) + g[link], return_inverse=True)
        weights = np.bincount(of_pair, np.repeat(self.text_share, n) * self.share[at][link])
        text_grams = _Links(pairs // len(used), pairs % len(used), weights)

        rng = np.random.default_rng(seed)
        gain = 50.0  # a text holds few telling words, so its mean is small
        vectors = rng.normal(0, 0.01, (len(used), width)).astype(np.float32)
        softmax = rng.normal(0, 0.5, (width, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        weight = ((0.5 / np.bincount(y[learnt], minlength=2))[y] * learnt)[:, None]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax, bias)]
        for step in range(1, steps + 1):
            bag = gain * text_grams.gather(vectors, n_texts)
            logits = bag @ softmax + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = ((p / p.sum(1, keepdims=True) - np.eye(2)[y]) * weight).astype(np.float32)
            back = gain * text_grams.gather(error @ softmax.T, len(used), True)
            slopes = (back + 1e-4 * vectors, bag.T @ error, error.sum(0))
            for value, slope, (m, v) in zip((vectors, softmax, bias), slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        effects = gain * (vectors @ (softmax[:, 1] - softmax[:, 0]))
        return used, effects, float(bias[1] - bias[0]), logits[:, 1] - logits[:, 0]


def train(
    texts: list[bytes],
    labels: list[int],
    width: int = 4,
    steps: int = 150,
    deviations: tuple[float, ...] = (5.0, 4.0, 3.0, 2.0, 1.0),
    folds: int = 5,
    seed: int = 5,
) -> SubwordModel:
    """Trains n-gram vectors and softmax together by Adam on all ``texts`` at once; both labels
    weigh the same. With one label only, every text scores as that label; with none, 0.

    Only n-grams that one label's texts hold clearly more often can tell labels apart; the others,
    by far the most, could only be learnt by heart. How clearly depends on how many texts there
    are: of ``deviations``, from strict to lax, the one is taken that predicts left-out texts best.
    If none does better than a guess, a warning is given and all texts score 0.5."""
    y = np.array(labels, int)
    if len(set(labels)) < 2:
        return SubwordModel({}, 30.0 if labels and labels[0] else -30.0)
    bags = _Bags(texts, y)
    fold = np.zeros(len(y), int)
    for k in (0, 1):
        fold[y == k] = np.arange((y == k).sum()) % folds
    parts, told, unlearnt = [], [], np.zeros(len(y))
    for learnt in (fold != f for f in range(folds)):
        if len(left := set(y[learnt])) == 2:
            parts.append(learnt)
            told.append(bags.deviations(learnt))
        else:  # without a label's only text, all others score as the other label
            unlearnt[~learnt] = 30.0 if 1 in left else -30.0
    best, least, worse = None, 0.25, 0  # the squared error of a guess
    for limit in deviations:
        odds = unlearnt.copy()
        for learnt, by in zip(parts, told):
            if (by > limit).any():
                odds[~learnt] = bags.fit(learnt, by > limit, width, steps, seed)[3][~learnt]
        errors = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y) ** 2
        error = (errors[y == 0].mean() + errors[y == 1].mean()) / 2
        if error < least:
            best, least, worse = limit, error, 0
        elif best is not None and (worse := worse + 1) == 2:
            break  # laxer limits only add n-grams that tell less
    everything = np.ones(len(y), bool)
    telling = bags.deviations(everything) > (np.inf if best is None else best)
    if not telling.any():
        warnings.warn(f"{(y == 1).sum()} texts of label 1 and {(y == 0).sum()} of label 0 teach nothing that tells others apart; all texts score 0.5")
        return SubwordModel({}, 0.0)
    used, effects, bias, _ = bags.fit(everything, telling, width, steps, seed)
    return SubwordModel({bags.names[i]: float(x) for i, x in zip(used, effects)}, bias)


def train_on_sample(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> SubwordModel:
    """Trains on up to ``per_label`` documents of each label, those with the smallest id hashes.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels, and ids with
    conflicting labels, teach nothing. This sample bounds what reaches the driver.
    """
    agreed = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("toxic").alias("low"), F.max("toxic").alias("high"))
    agreed = agreed.where("low = high").select("doc_id", F.col("low").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = [agreed.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_label) for k in (0, 1)]
    # At most 2 * per_label ids.
    chosen = F.broadcast(sample[0].unionByName(sample[1]))
    rows = docs.select("doc_id", F.encode(F.col("text"), "utf-8").alias("text")).join(chosen, "doc_id").where("text is not null").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    rows = [r for r in rows if r["text"].split()]
    return train([bytes(r["text"]) for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """The rows of ``docs`` with ``score``, 0 to 1, higher when label 1 is likelier; a column of
    that name is replaced. Null, empty and blank texts get the score of the bias alone."""
    kept = docs.drop("score")
    names = kept.columns
    schema = StructType([*kept.schema, StructField("score", DoubleType())])
    at = names.index("text")

    def rows(batches):
        of = model.scorer()
        for batch in batches:
            scores = pa.array(map(of, batch.column(at).cast(pa.binary()).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*names, "score"])

    return kept.mapInArrow(rows, schema)
