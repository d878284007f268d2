"""Language identification: the language family first, then the languages in it.

Texts become shares of hashed letter trigrams.  One linear support vector
machine per family, one against the rest, picks the family; within it, one
machine per pair of languages votes.  All machines are weight columns over
the same trigrams, so a text is read once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.llm.columns import folded, labelled_sample, per_row, pieces, text_bytes

BUCKETS = 1 << 13
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Members of language families, by ISO 639-1 code; a language in none is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "indic": ("hi", "bn", "ur", "mr", "gu", "pa", "ne"),
    "semitic": ("ar", "he", "mt", "am"),
}


def trigram_columns(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram that starts at each byte, and which bytes start one.

    Runs of separators give no trigram, and none crosses two texts.
    """
    x = folded(data).astype(np.uint32)
    code = np.zeros(len(x), np.uint32)
    if len(x) < 3:
        return code, np.zeros(len(x), bool)
    code[:-2] = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
    valid = np.zeros(len(x), bool)
    valid[:-2] = (x[1:-1] != 0) & ((x[:-2] != 0) | (x[2:] != 0))
    for back in (1, 2):
        cut = offsets[1:] - back
        valid[cut[cut >= 0]] = False
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - 13)).astype(np.int64), valid


def trigram_sums(column: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the weights of each text's trigrams, and their number."""
    data, offsets = text_bytes(column)
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    n = np.zeros(len(offsets) - 1)
    for rows, part, at in pieces(data, offsets):
        bucket, valid = trigram_columns(part, at)
        kept = np.flatnonzero(valid)
        bounds = np.searchsorted(kept, at)
        np.add.at(sums, rows, per_row(np.add, weights[bucket[kept]], bounds, 0))
        np.add.at(n, rows, np.diff(bounds))
    return sums, n


def trigram_shares(texts: list[str]) -> np.ndarray:
    """Share of each bucket among a text's trigrams, square-rooted, one row per text."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for i, text in enumerate(texts):
        data, offsets = text_bytes(pa.array([text]))
        bucket, valid = trigram_columns(data, offsets)
        counts = np.bincount(bucket[valid], minlength=BUCKETS)
        out[i] = counts / max(1, counts.sum())
    return out


def fit_margin(kernel: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Linear support vector machine: squared hinge loss, labels -1 and 1, weighted to balance.

    Nesterov's accelerated gradient descent on the share of each text in the
    weights, given the texts' inner products.
    """
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    v = np.ones(len(y), np.float32)
    for _ in range(12):  # largest curvature, by power iteration
        v = kernel @ (weight * v)
        top = float(np.linalg.norm(v))
        v /= max(top, 1e-30)
    rate = np.float32(1 / (2 * top + penalty))
    shares = ahead = np.zeros(len(y), np.float32)
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (kernel @ ahead))
        new = ahead - rate * (np.float32(penalty) * ahead - 2 * weight * slack * y)
        ahead = new + np.float32(t / (t + 3)) * (new - shares)
        shares = new
    return shares


@dataclass
class LanguageModel:
    """Weight columns: one per family, then one per pair of languages in a family."""

    families: list[tuple[str, ...]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # (BUCKETS, columns), for trigrams scaled to unit spread
    constants: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1, from the votes and margins) of each text."""
        sums, n = trigram_sums(column, self.weights)
        margins = sums / np.maximum(n, 1)[:, None] + self.constants
        k = len(self.families)
        squash = 1 / (1 + np.exp(-np.clip(2 * margins, -50, 50)))
        family = np.argmax(margins[:, :k], axis=1)
        family_score = squash[np.arange(len(margins)), family] if k > 1 else np.ones(len(margins))
        langs, scores = [], np.zeros(len(margins))
        for i, text in enumerate(column):
            members = self.families[family[i]]
            if not LETTER.search(text.as_py() or ""):
                langs.append(UNKNOWN)
                continue
            votes = dict.fromkeys(members, 0.0)
            for j, (a, b) in enumerate(self.pairs, k):
                if a in votes and b in votes:
                    votes[a] += (margins[i, j] > 0) + squash[i, j] / len(members)
                    votes[b] += (margins[i, j] <= 0) + (1 - squash[i, j]) / len(members)
            best = max(members, key=lambda lang: (votes[lang], lang))
            own = [squash[i, j] if a == best else 1 - squash[i, j]
                   for j, (a, b) in enumerate(self.pairs, k) if best in (a, b)]
            langs.append(best)
            scores[i] = min([family_score[i], *own])
        return langs, scores


def fit_languages(texts: list[str], langs: list[str], families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Fit the machines on labelled texts."""
    known = sorted(set(langs))
    of = {lang: next((f for f, m in families.items() if lang in m), lang) for lang in known}
    groups = [tuple(lang for lang in known if of[lang] == f) for f in sorted(set(of.values()))]
    shares = trigram_shares(texts)
    scale = np.sqrt(shares.var(axis=0)) + 1e-4
    x = np.hstack([shares / scale / 30, np.ones((len(texts), 1), np.float32)])
    kernel = x @ x.T
    y = np.array(langs)
    columns, pairs = [], []
    for group in groups:
        inside = np.where(np.isin(y, group), 1, -1).astype(np.float32)
        columns.append(x.T @ fit_margin(kernel, inside) if len(groups) > 1 else np.zeros(BUCKETS + 1))
    for group in groups:
        for a, b in combinations(group, 2):
            rows = np.flatnonzero(np.isin(y, (a, b)))
            side = np.where(y[rows] == a, 1, -1).astype(np.float32)
            columns.append(x[rows].T @ fit_margin(kernel[np.ix_(rows, rows)], side))
            pairs.append((a, b))
    w = np.array(columns, np.float64).T
    return LanguageModel(groups, pairs, np.ascontiguousarray(w[:-1] / (scale * 30)[:, None]), w[-1])


def identify_languages(docs: DataFrame, train: DataFrame, key: str = "doc_id", text: str = "text",
                       lang: str = "lang", per_language: int = 500, at_most: int = 6000,
                       max_chars: int = 20_000, keep: Sequence[str] = ()) -> DataFrame:
    """(key, columns to keep, lang_pred, score) of every row of `docs`.

    `train` has key, text and lang; the fit uses about `per_language` of its
    texts per language, none longer than `max_chars`, `at_most` in all.  A
    text that is null or has no letter is `und` with score 0; with nothing to
    learn from, every text is.
    """
    usable = train.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}") & (F.length(text) <= max_chars))
    rows = labelled_sample(usable.select(key, text, lang), lang, key, per_language, at_most).toArrow()
    texts, langs = rows[text].to_pylist(), rows[lang].to_pylist()
    model = fit_languages(texts, langs) if texts else None
    held = [key, *keep]
    kinds = ", ".join(f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(held))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            names, scores = model.predict(column) if model else ([UNKNOWN] * len(column), np.zeros(len(column)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names[1:], "lang_pred", "score"])

    found = docs.select(F.col(text).alias("text"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(held)])
    return found.mapInArrow(predict, f"{kinds}, lang_pred string, score double").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(held)], "lang_pred", "score")
