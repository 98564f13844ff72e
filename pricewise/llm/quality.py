"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A text is the set of its words and of the 1- to 3-grams of its word forms: a form keeps case
pattern, digits and punctuation ("Aa,", "A!!", "|") and says when a word repeats the one before.
Each indicator is scaled by its log-count ratio between the classes, as naive Bayes would weigh
it, and a linear hinge-loss model on top is fitted by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import blocks, distinct_sample, mix, prepare_session, span_hashes, words

TABLE_BITS = 18
_FORMS = np.arange(256, dtype=np.uint8)  # letters and digits as one sign per class
_FORMS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_FORMS[ord("A") : ord("Z") + 1] = ord("A")
_FORMS[ord("0") : ord("9") + 1] = ord("0")
_CLASSES = np.isin(np.arange(256), [ord("a"), ord("A"), ord("0")])
_REPEATED = np.uint64(0x9E3779B97F4A7C15)


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every distinct n-gram of every text, ordered by row."""
    found = [np.zeros(0, np.int64)]
    for first, data, offsets in blocks(texts):
        starts, ends, rows = words(data, offsets)
        if not len(starts):
            continue
        hashes = span_hashes(data, starts, ends)
        forms = _FORMS[data]
        keep = np.ones(len(data), bool)
        keep[1:] = (forms[1:] != forms[:-1]) | ~_CLASSES[forms[1:]]
        keep[starts] = True
        place = np.concatenate([[0], np.cumsum(keep)])
        shapes = span_hashes(forms[keep], place[starts], place[ends])
        same = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
        shapes[1:][same] = _REPEATED
        pairs = shapes[:-1] * np.uint64(3) + shapes[1:]
        triples = pairs[:-1] * np.uint64(5) + shapes[2:]
        grams = [(rows, hashes + np.uint64(1)), (rows, shapes)]
        grams += [(rows[:-1][rows[:-1] == rows[1:]], pairs[rows[:-1] == rows[1:]])]
        grams += [(rows[:-2][rows[:-2] == rows[2:]], triples[rows[:-2] == rows[2:]])]
        keys = [((row + first) << TABLE_BITS) | (mix(v) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for row, v in grams]
        found.append(np.unique(np.concatenate(keys)))
    keys = np.concatenate(found)
    return keys >> TABLE_BITS, keys & ((1 << TABLE_BITS) - 1)


@dataclass
class QualityModel:
    ratios: np.ndarray  # log-count ratio of each n-gram slot
    weights: np.ndarray  # ratio times hinge-loss weight
    bias: float
    slope: float  # logistic calibration of the margin
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        rows, slots = indicators(texts)
        norms = np.bincount(rows, self.ratios[slots] ** 2, len(texts))
        return np.bincount(rows, self.weights[slots], len(texts)) / np.sqrt(np.maximum(norms, 1e-9)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def _fit(rows: np.ndarray, slots: np.ndarray, good: np.ndarray, cost: float, passes: int):
    """Log-count ratios, then the hinge-loss weights and bias by dual coordinate descent."""
    width = 1 << TABLE_BITS
    counts = [np.bincount(slots[good[rows] == y], minlength=width) + 1.0 for y in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    ratios[(counts[0] + counts[1]) == 2] = 0
    ends = np.searchsorted(rows, np.arange(len(good) + 1))
    texts = [slots[a:b] for a, b in zip(ends[:-1], ends[1:])]
    values = [ratios[t] / max(np.sqrt((ratios[t] ** 2).sum()), 1e-9) for t in texts]
    signs = np.where(good, 1.0, -1.0)
    limits = np.where(good, cost, cost * max(good.sum(), 1) / max((~good).sum(), 1))
    weights, bias, dual = np.zeros(width), 0.0, np.zeros(len(good))
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for k in rng.permutation(len(good)):
            slope = signs[k] * (weights[texts[k]] @ values[k] + bias) - 1
            change = min(max(dual[k] - slope / 2, 0), limits[k]) - dual[k]  # unit text plus unit bias
            if change:
                dual[k] += change
                weights[texts[k]] += change * signs[k] * values[k]
                bias += change * signs[k]
    return ratios, weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the margins of unseen texts best."""
    inputs, fit = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (p - good) + 0.01 * fit
        fit -= np.linalg.solve(inputs.T @ (inputs * (p * (1 - p) + 1e-6)[:, None]) + 0.01 * np.eye(2), slope)
    return float(max(fit[0], 1e-3)), float(fit[1])


def fit_quality_model(labelled: DataFrame, most_texts: int = 8000, cost: float = 1.0, passes: int = 8) -> QualityModel:
    """Learn from a bounded sample, about ``most_texts``, of ``labelled`` (text, quality).

    The sample is drawn by a hash of the text; copies with the same label count once.  The margin is calibrated on texts that the model
    did not learn from, by halves.  Without texts of both classes every text scores the share of
    good ones, one half where there is no label at all.
    """
    prepare_session(labelled.sparkSession)
    rows = labelled.where("quality is not null").select(F.coalesce("text", F.lit("")).alias("text"), "quality")
    share = min(1.0, most_texts / max(rows.count(), 1))
    sample = distinct_sample(rows, F.lit(share)).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("quality", "ascending")]).combine_chunks()
    good = sample["quality"].to_numpy() > 0
    width = 1 << TABLE_BITS
    if good.all() or not good.any():
        odds = (good.sum() + 1) / ((~good).sum() + 1)
        return QualityModel(np.zeros(width), np.zeros(width), 0.0, 1.0, float(np.log(odds)))
    slot_rows, slots = indicators(sample["text"].combine_chunks())
    half, margins = np.arange(len(good)) % 2, np.zeros(len(good))
    for part in (0, 1):
        inside = half[slot_rows] == part
        place = np.cumsum(half == part) - 1
        ratios, weights, bias = _fit(place[slot_rows[inside]], slots[inside], good[half == part], cost, passes)
        other = ~inside
        norms = np.bincount(slot_rows[other], ratios[slots[other]] ** 2, len(good))
        unseen = np.bincount(slot_rows[other], (ratios * weights)[slots[other]], len(good))
        margins[half != part] = (unseen / np.sqrt(np.maximum(norms, 1e-9)) + bias)[half != part]
    ratios, weights, bias = _fit(slot_rows, slots, good, cost, passes)
    return QualityModel(ratios, ratios * weights, bias, *_calibrate(margins, good))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance from 0 to 1 that a whole text is good; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)
