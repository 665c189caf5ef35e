"""Toxicity of texts by a support vector machine on a subsequence string kernel.

The kernel compares words by the letter subsequences they share, gaps
weighted down, so an insult with letters inserted, dropped or set apart still
resembles the plain one. Landmarks are the words that mark toxic training
documents; the Nyström method turns a sentence's kernel values against them
into a short vector. Labels belong to documents, so the machine learns from
all sentences of clean documents and, for each toxic one, from the sentence
that it finds worst and those that hold a landmark. A document scores as its worst sentence.

Ordinary words can be closer to an insult than its altered forms are ("closer"
and "losxer" to "loser"), so words known from clean documents count as
themselves and are not compared. The machine also learns from the landmarks
with a letter put in or changed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import labelled_texts

# Labelled documents used for fitting, at most; their texts meet on Spark's driver.
TRAINING_ROWS = 3_000
ORDER, DECAY, LONGEST = 3, 0.7, 24
# A landmark stands in at least this share of the toxic documents.
LANDMARK_SHARE = 0.03
LANDMARKS = 40
# Words with a smaller kernel value are not similar.
SIMILAR = 0.3
_SPACED = re.compile(r"(?<!\w)(?:\w[\W_]+){3,}\w(?!\w)")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def words_of(text: str) -> list[str]:
    """Lower-case words, signs inside them dropped and letters that stand apart joined."""
    text = _SPACED.sub(lambda m: re.sub(r"[\W_]+", "", m[0]), text.lower()) if _SPACED.search(text) else text.lower()
    return re.sub(r"[^\w\s]+|_+", "", text).split()


def _codes(words: list[str]) -> np.ndarray:
    """Character codes of words as rows, 0 after their ends."""
    return np.array(words, dtype=f"U{LONGEST}").view(np.uint32).reshape(len(words), LONGEST)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted count of common subsequences of ``ORDER`` letters, row by row."""
    a = a[:, : max(1, int((a > 0).sum(axis=1).max(initial=0)))]
    b = b[:, : max(1, int((b > 0).sum(axis=1).max(initial=0)))]
    rows, width = len(a), b.shape[1]
    prefix = np.zeros((ORDER, width + 1, rows), dtype=np.float32)
    prefix[0] = 1
    total = np.zeros(rows, dtype=np.float32)
    for x in a.T:
        same = ((b.T == x) & (x > 0)) * np.float32(DECAY**2)
        total += (same * prefix[ORDER - 1, :-1]).sum(axis=0)
        for order in range(ORDER - 1, 0, -1):
            run = np.zeros(rows, dtype=np.float32)
            for j in range(width):
                run = DECAY * run + same[j] * prefix[order - 1, j]
                prefix[order, j + 1] = DECAY * prefix[order, j + 1] + run
    return total


def altered_forms(word: str) -> list[str]:
    """The word with a foreign sign put in at, or in place of, each inner letter."""
    return [word[:k] + "*" + word[k + gone :] for gone in (0, 1) for k in range(1, len(word) - gone)]


def _letters(codes: np.ndarray) -> np.ndarray:
    bits = np.where(codes > 0, np.uint64(1) << (codes % 61).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: tuple[str, ...]
    ordinary: frozenset[str]
    whitening: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def similar_words(self, words: list[str]) -> dict[str, np.ndarray]:
        """Normalised kernel values against the landmarks of the words that share most letters with one."""
        words = [w for w in words if ORDER <= len(w) <= LONGEST and w not in self.ordinary]
        if not words or not self.landmarks:
            return {}
        codes, marks = _codes(words), _codes(list(self.landmarks))
        own, have = _letters(codes), _letters(marks)
        lengths = np.array([len(w) for w in words])
        values: dict[int, np.ndarray] = {}
        norm_marks = subsequence_kernel(marks, marks)
        for j, mark in enumerate(self.landmarks):
            near = np.bitwise_count(own & have[j]) >= 0.75 * np.bitwise_count(have[j])
            near &= (lengths <= 2 * len(mark)) & (2 * lengths >= len(mark))
            rows = np.flatnonzero(near)
            if len(rows):
                part = codes[rows]
                cross = subsequence_kernel(part, np.broadcast_to(marks[j], part.shape))
                strong = cross > 0
                rows, part, cross = rows[strong], part[strong], cross[strong]
                value = cross / np.sqrt(subsequence_kernel(part, part) * norm_marks[j]) if len(rows) else cross
                for row, v in zip(rows[value > SIMILAR].tolist(), value[value > SIMILAR].tolist()):
                    values.setdefault(row, np.zeros(len(self.landmarks), dtype=np.float32))[j] = v
        return {words[row]: v for row, v in values.items()}

    def sentences(self, text: str, similar: dict[str, np.ndarray]) -> np.ndarray:
        """Kernel values of every sentence with a similar word, taken from its closest words."""
        found = []
        for sentence in _SENTENCE.split(text):
            hits = [similar[w] for w in words_of(sentence) if w in similar]
            if hits:
                found.append(np.max(hits, axis=0))
        return np.array(found, dtype=np.float32).reshape(-1, len(self.landmarks))

    def margin(self, values: np.ndarray) -> float:
        """Of the worst sentence; texts without similar words have the value of an empty sentence."""
        return float(max(self.offset, (values @ self.whitening @ self.weights + self.offset).max(initial=self.offset)))

    def score(self, texts: list[str]) -> np.ndarray:
        words = [set(words_of(t)) for t in texts]
        similar = self.similar_words(sorted(set().union(*words)))
        near = similar.keys()
        margins = [
            self.margin(self.sentences(t, similar)) if not w.isdisjoint(near) else self.offset
            for t, w in zip(texts, words)
        ]
        return 1 / (1 + np.exp(-(self.slope * np.array(margins) + self.shift)))


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, solved on its active rows until they stay the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = penalty * weight.sum() * np.diag(np.append(np.ones(x.shape[1] - 1), 1e-6))
    w, active = np.zeros(x.shape[1]), np.ones(len(x), dtype=bool)
    for _ in range(50):
        part = x[active] * weight[active, None]
        solved = np.linalg.solve(part.T @ x[active] + ridge, part.T @ y[active])
        w = (w + solved) / 2 if w.any() else solved
        active = y * (x @ w) < 1
        if not active.any():
            break
    return w[:-1], float(w[-1])


def _covering_words(candidates: set[str], toxic: list[set[str]]) -> tuple[str, ...]:
    """Words chosen one by one by the toxic documents they stand in, each counting less after every choice.

    Copies of one document count as one between them; its rarer words tell how many there are.
    """
    held_by = Counter(w for ws in toxic for w in ws)
    weight = np.array([1 / np.quantile([held_by[w] for w in ws] or [1], 0.1) for ws in toxic])
    total = weight.sum()
    held = {w: np.flatnonzero([w in ws for ws in toxic]) for w in sorted(candidates)}
    chosen: list[str] = []
    while held and len(chosen) < LANDMARKS:
        best = max(held, key=lambda w: weight[held[w]].sum())
        if weight[held[best]].sum() < 0.02 * total:
            break
        chosen.append(best)
        weight[held.pop(best)] *= 0.7
    return tuple(chosen)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, keep: Column | None = None, label: str = "toxic", max_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents whose ``doc_id`` passes ``keep``.

    Without labels of both kinds, or without words that tell them apart, the
    score is the smoothed share of label 1 for every text.
    """
    rows = labelled_texts(docs, labels, label, F.lit(True) if keep is None else keep, max_rows)
    sample = dict(rows.select("text", "label").toLocalIterator())
    texts, y = list(sample), np.array(list(sample.values()))
    words = [set(words_of(t)) for t in texts]
    held = [Counter(w for ws, v in zip(words, y) if v == kind for w in ws if ORDER <= len(w) <= LONGEST) for kind in (0, 1)]
    toxic, clean = y.sum(), len(y) - y.sum()
    odds = {
        w: np.log((n + 0.5) / (toxic + 1)) - np.log((held[0][w] + 0.5) / (clean + 1))
        for w, n in held[1].items()
        if n >= max(3, LANDMARK_SHARE * toxic)
    }
    marks = _covering_words({w for w, v in odds.items() if v > 1.5}, [ws for ws, v in zip(words, y) if v])
    constant = float(np.log((toxic + 1) / (clean + 1)))
    if not marks or not clean:
        return ToxicityModel((), frozenset(), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0, constant)
    codes = _codes([a for a in marks for _ in marks]), _codes([b for _ in marks for b in marks])
    gram = subsequence_kernel(*codes).reshape(len(marks), -1).astype(np.float64)
    gram /= np.sqrt(np.outer(np.diag(gram), np.diag(gram)))
    size, axes = np.linalg.eigh(gram)
    whitening = axes @ np.diag(1 / np.sqrt(np.maximum(size, 1e-3))) @ axes.T
    # A word of one clean document only is new to that document, as rare words are to a text scored later.
    known = {w: n for w, n in held[0].items() if w not in marks and odds.get(w, 0) <= 1.5}
    model = ToxicityModel(marks, frozenset(w for w, n in known.items() if n > 1), whitening, np.zeros(len(marks)), 0.0, 1.0, 0.0)
    similar = model.similar_words(sorted(set().union(*words)))
    found = [model.sentences(t, similar) if not w.isdisjoint(similar.keys()) else np.zeros((0, len(marks))) for t, w in zip(texts, words)]
    found = [np.vstack([v, np.zeros((1, len(marks)))]) for v in found]
    named = [v.max(axis=1) > 0.95 for v in found]  # sentences that hold a landmark itself
    found = [v @ whitening for v in found]
    forms = [np.array([*model.similar_words(altered_forms(m)).values()]).reshape(-1, len(marks)) @ whitening for m in marks]
    insults = np.ones(len(marks), dtype=bool)
    worst = [int(np.linalg.norm(v, axis=1).argmax()) for v in found]
    for _ in range(3):
        taken = [n | (np.arange(len(n)) == k) if t else n | True for n, k, t in zip(named, worst, y)]
        x = np.vstack([v[rows] for v, rows in zip(found, taken)])
        sign = np.repeat(np.where(y > 0, 1.0, -1.0), [rows.sum() for rows in taken])
        altered = np.vstack([np.zeros((0, len(marks))), *(f for f, insult in zip(forms, insults) if insult)])
        # Toxic sentences and altered forms weigh as much together as clean sentences, half each.
        weight = np.where(sign > 0, (sign < 0).sum() / 2 / (sign > 0).sum(), 1.0)
        weight = np.append(weight, np.full(len(altered), (sign < 0).sum() / 2 / max(1, len(altered))))
        weights, offset = _support_vectors(np.vstack([x, altered]), np.append(sign, np.ones(len(altered))), weight, 1e-5)
        insults = gram @ whitening @ weights + offset > 0
        worst = [int((v @ weights).argmax()) for v in found]
    margins = np.array([max(offset, (v @ weights).max() + offset) for v in found])
    # Altered forms count as half as many toxic documents again.
    margins, y = np.append(margins, altered @ weights + offset), np.append(y, np.ones(len(altered)))
    counts = np.append(np.ones(len(found)), np.full(len(altered), toxic / 2 / max(1, len(altered))))
    slope, shift = 1.0, constant
    design = np.stack([margins, np.ones(len(margins))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(slope * margins + shift)))
        curve = (design * (counts * p * (1 - p))) @ design.T + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, design @ (counts * (y - p)) - 1e-2 * np.array([slope, 0]))
        slope, shift = slope + step[0], shift + step[1]
    return ToxicityModel(marks, frozenset(known), whitening, weights, offset, float(max(slope, 0.0)), float(shift))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a null text scores as an empty one."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.fillna("").tolist()
            scores = np.concatenate([model.score(texts[k : k + 1000]) for k in range(0, len(texts), 1000)] or [[]])
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "score": scores})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id bigint, score double")
