"""Toxicity scores from a small convolutional network over hashed words.

A word's embedding is the sum of those of three hashed features: the word and
two of its beginnings, so inflected forms share what their stem has learned.
Filters of several widths slide over the words, each keeps its largest value
in the text, and a logistic unit weighs them.  Training is plain numpy.
Because filters are linear, scoring looks up each word's contribution to each
filter instead of its embedding.

A threshold is calibrated for each language on texts kept from training, and
the score is shifted so that one cut serves all.  The language is guessed
from the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.llm.columns import (PIECE, folded, labelled_sample, mixed, per_row, pieces, prefix_sums, range_hash,
                                   text_bytes, words)

BITS = 17  # log2 of the buckets that features are hashed into
BEGINNINGS = (4, 5)  # bytes of a word's beginnings
WIDTHS = (1, 2, 3)
FILTERS = 4
SIZE = 12  # of an embedding
CUT = 0.7  # score from which a text counts as toxic


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's features, and the bounds of each text's words."""
    data = folded(data)
    start, end = words(data, offsets)
    sums = prefix_sums(data)
    out = np.empty((len(start), 1 + len(BEGINNINGS)), np.int64)
    for j, size in enumerate((None, *BEGINNINGS)):
        stop = end if size is None else np.minimum(start + size, end)
        h = mixed(range_hash(sums, start, stop) + np.uint64(j * 0x51ED2701))
        out[:, j] = h >> np.uint64(64 - BITS)
    return out, np.searchsorted(start, offsets)


def pooled(scores: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Largest value of each filter in each text, 0 at least; `scores` has a row per window."""
    last = np.maximum(bounds[1:] - width + 1, bounds[:-1])
    edges = np.minimum(np.stack([bounds[:-1], last], 1).ravel(), len(scores))  # texts shorter than a window may end beyond
    return np.maximum(per_row(np.maximum, scores, np.append(edges, edges[-1]), 0)[::2], 0)


@dataclass
class ToxicityModel:
    """What scoring needs: each bucket's share in each filter and in each language's likelihood."""

    table: np.ndarray  # (buckets, sum of widths * FILTERS)
    bias: np.ndarray  # by filter
    weights: np.ndarray  # by filter, then the constant
    profiles: np.ndarray  # (buckets, languages)
    shifts: np.ndarray  # by language, added to the logit

    def score(self, column: pa.Array) -> np.ndarray:
        """Score of each text from 0 to 1."""
        data, offsets = text_bytes(column)
        n = len(offsets) - 1
        most = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
        likely = np.zeros((n, self.profiles.shape[1]))
        for rows, part, at in pieces(data, offsets, overlap=200, size=1 << 18):
            features, bounds = word_features(part, at)
            shares = self.table[features[:, 0]]
            for j in range(1, features.shape[1]):
                shares += self.table[features[:, j]]
            found, col = [], 0
            for width in WIDTHS:
                k = max(0, len(shares) - width + 1)
                total = np.zeros((k, FILTERS), np.float32)
                for j in range(width):
                    total += shares[j:j + k, col:col + FILTERS]
                    col += FILTERS
                f = len(found) * FILTERS
                found.append(pooled(total + self.bias[f:f + FILTERS], np.minimum(bounds, k + width - 1), width))
            most[rows] = np.maximum(most[rows], np.hstack(found))
            likely[rows] += per_row(np.add, self.profiles[features[:, 0]].astype(np.float64), bounds, 0)
        logit = most @ self.weights[:-1] + self.weights[-1] + self.shifts[np.argmax(likely, axis=1)]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


class Network:
    """The trained part: embeddings, filters and the logistic unit, with Adagrad steps."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.embedding = np.zeros((1 << BITS, SIZE), np.float32)
        self.filters = [draw.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.full(len(WIDTHS) * FILTERS, 0.05, np.float32)
        self.weights = np.append(np.abs(draw.normal(0.5, 0.2, len(WIDTHS) * FILTERS)), -1).astype(np.float32)
        self.seen = [np.full_like(x, 1e-3) for x in (self.embedding, *self.filters, self.bias, self.weights)]

    def step(self, features: np.ndarray, bounds: np.ndarray, y: np.ndarray, importance: np.ndarray, rate: float) -> None:
        """One gradient step of the weighted logistic loss over a batch of texts."""
        n, text = len(y), np.repeat(np.arange(len(y)), np.diff(bounds))
        emb = self.embedding[features].sum(axis=1)
        pools, places = [], []
        for f, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            k = max(0, len(emb) - width + 1)
            total = sum(emb[j:j + k] @ filters[j] for j in range(width)) + self.bias[f * FILTERS:(f + 1) * FILTERS]
            most = pooled(total, np.minimum(bounds, k + width - 1), width)
            row, col = np.nonzero((total == most[text[:k]]) & (text[:k] == text[width - 1:])[:, None])
            place = np.full((n, FILTERS), -1)
            place[text[row], col] = row
            pools.append(most)
            places.append(place)
        h = np.hstack(pools)
        z = np.clip(h @ self.weights[:-1] + self.weights[-1], -30, 30)
        error = ((1 / (1 + np.exp(-z)) - y) * importance).astype(np.float32)
        slopes = error[:, None] * self.weights[:-1] * (h > 0)
        grads = [np.zeros_like(f) for f in self.filters]
        at, change = [], []
        for f, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            place, slope = places[f], slopes[:, f * FILTERS:(f + 1) * FILTERS] * (places[f] >= 0)
            for j in range(width):
                where = np.minimum(np.maximum(place, 0) + j, max(0, len(emb) - 1))
                grads[f][j] = np.einsum("nfd,nf->df", emb[where], slope)
                at.append(where.ravel())
                change.append((slope[:, :, None] * filters[j].T).reshape(-1, SIZE))
        at, change = np.concatenate(at), np.concatenate(change)
        used = np.abs(change).sum(1) > 0
        rows, inverse = np.unique(features[at[used]], return_inverse=True)
        total = np.zeros((len(rows), SIZE), np.float32)
        np.add.at(total, inverse.reshape(-1, features.shape[1]), change[used][:, None, :])
        self.seen[0][rows] += total ** 2
        self.embedding[rows] -= rate * total / np.sqrt(self.seen[0][rows])
        for i, (value, grad) in enumerate(zip((*self.filters, self.bias, self.weights),
                                              (*grads, slopes.sum(0), np.append(error @ h, error.sum()))), 1):
            self.seen[i] += grad ** 2
            value -= 0.3 * rate * grad / np.sqrt(self.seen[i])

    def table(self) -> np.ndarray:
        """Contribution of each bucket to each filter at each place in its window."""
        return np.hstack([self.embedding @ f for filters in self.filters for f in filters])


def fit_toxicity(texts: list[str], toxic: np.ndarray, langs: list[str], rounds: int = 12, batch: int = 64) -> ToxicityModel:
    """Train on four fifths of the texts and calibrate each language's threshold on all of them.

    Texts kept from training count five times in the calibration.
    """
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    found = [word_features(part, at) for _, part, at in pieces(data, offsets, size=int(max(PIECE, np.diff(offsets).max())))]
    features = np.concatenate([f for f, _ in found])
    bounds = np.append(0, np.cumsum(np.concatenate([np.diff(b) for _, b in found])))
    y, n = np.asarray(toxic, np.float32), len(texts)
    draw = np.random.default_rng(11)
    order = draw.permutation(n)
    kept, train = order[:n // 5], order[n // 5:]
    importance = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, n - y.sum())) * n
    net = Network()
    for r in range(rounds):
        for start in range(0, len(train), batch):
            rows = train[start:start + batch]
            own = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in rows] or [np.zeros(0, int)]).astype(int)
            if len(own) > max(WIDTHS):
                net.step(features[own], np.append(0, np.cumsum(bounds[rows + 1] - bounds[rows])), y[rows],
                         importance[rows], 0.15 / (1 + r / 4))
        draw.shuffle(train)
    names = sorted(set(langs))
    profiles = np.full((1 << BITS, len(names)), 0.5, np.float32)
    spoken = np.repeat(np.searchsorted(names, langs), np.diff(bounds))
    np.add.at(profiles, (features[:, 0], spoken), 1)
    profiles = np.log(profiles / profiles.sum(0))
    profiles -= profiles.mean(1, keepdims=True)
    model = ToxicityModel(net.table(), net.bias, net.weights, profiles, np.zeros(len(names)))
    scores = model.score(pa.array(texts, pa.string()))
    logit = np.log(scores / (1 - scores + 1e-13) + 1e-13)
    counts = np.where(np.isin(np.arange(n), kept), 5.0, 1.0)
    for i, name in enumerate(names):
        rows = np.array([x == name for x in langs])
        model.shifts[i] = np.log(CUT / (1 - CUT)) - best_threshold(logit[rows], y[rows], counts[rows])
    return model


def best_threshold(logit: np.ndarray, y: np.ndarray, counts: np.ndarray) -> float:
    """Middle of the widest gap among the cuts with the fewest weighted errors."""
    order = np.argsort(logit)
    z, y, counts = logit[order], y[order], counts[order]
    errors = np.append(0, np.cumsum(counts * y)) + np.append(np.cumsum((counts * (1 - y))[::-1])[::-1], 0)
    low, high = np.append(z[:1] - 2, z), np.append(z, z[-1:] + 2)
    gaps = np.where(errors == errors.min(), high - low, -1)
    best = int(np.argmax(gaps))
    return float(low[best] + high[best]) / 2


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   lang: str = "lang", per_label: int = 3000, at_most: int = 7000, max_chars: int = 20_000) -> DataFrame:
    """(key, score, predicted) of every row's whole text; predicted is 1 from score 0.7 on.

    `labels` has toxic (0 or 1) for keys of `docs` to learn from; about
    `per_label` texts per label are used, none longer than `max_chars`,
    `at_most` in all.  They are chosen by key, so only their texts are
    fetched.  Null and empty texts get the score of a text without words.
    With nothing to learn from, every score is 0.
    """
    known = (docs.select(key, F.coalesce(lang, F.lit("")).alias(lang), F.length(text).alias("_chars"))
             .join(labels.select(key, F.col(toxic).cast("int").alias(toxic)), key)
             .filter(F.col(toxic).isin(0, 1) & (F.col("_chars") <= max_chars)).select(key, toxic, lang))
    chosen = labelled_sample(known, toxic, key, per_label, at_most)
    rows = (docs.select(key, text).join(F.broadcast(chosen), key)  # at most `at_most` rows
            .orderBy(F.xxhash64(F.col(key), F.lit("sample"))).toArrow())
    model = None
    if len(rows):
        model = fit_toxicity(rows[text].to_pylist(), rows[toxic].to_numpy(), rows[lang].to_pylist())
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by BITS and the number of languages
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.score(batch.column(1)) if sent.value else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= CUT).astype(np.int32))],
                                             names=["key", "score", "predicted"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, score double, predicted int").withColumnRenamed("key", key))
