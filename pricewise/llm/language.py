"""Language identification with string kernels.

Two texts are alike when they contain the same character n-grams of all lengths up to
``MAX_GRAM`` (a blended-spectrum presence kernel, on UTF-8 bytes, scaled to 1 for equal sets).
A few hundred landmark texts stand in for the full kernel matrix (Nystroem); ridge regression
on them learns one score per language.  Scoring a batch is two matrix products.

The scores only rank the languages that were learned.  Whether a text is in any of them is told
by how many of the n-grams inside its words the landmarks know, compared with other texts of the
language that ranks first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import blocks, distinct_sample, prepare_session, row_of_byte, window_hashes

MAX_GRAM = 4
TABLE_BITS = 20
UNKNOWN = "und"
WORD_GRAMS = [3, 4]  # shorter ones are shared by all languages of a script
LEAST_FAMILIAR = 0.4  # share of known n-grams, as a part of what is usual in the language
PRIOR_GRAMS = 4  # n-grams taken as usual beforehand, so that a few rare words decide nothing
_LETTERS = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray  # n-gram hash -> kernel column, -1 where no landmark has the n-gram
    landmarks: np.ndarray  # column presence of each landmark, divided by its norm
    weights: np.ndarray  # landmarks x languages
    usual: np.ndarray  # share of known n-grams inside words that is usual in each language

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One score per text and language: near 1 where the language fits, else near -1."""
        found = np.zeros((len(texts), len(self.languages)), np.float32)
        for first, data, offsets in blocks(texts, block_rows=256):
            presence = _presence(data, offsets, self.columns, self.landmarks.shape[1])
            found[first : first + len(presence)] = _kernel(presence, self.landmarks) @ self.weights
        return found

    def familiar(self, texts: pa.Array, languages: np.ndarray) -> np.ndarray:
        """Whether each text has about as many known n-grams as texts of its language have."""
        known, total = _word_grams(texts, self.columns >= 0)
        usual = self.usual[languages]
        return known + PRIOR_GRAMS * usual >= LEAST_FAMILIAR * usual * (total + PRIOR_GRAMS)


def _gram_slots(data: np.ndarray, offsets: np.ndarray):
    """(row, hash slot) of every n-gram that lies within one text."""
    rows = row_of_byte(offsets)
    for width, hashes in enumerate(window_hashes(data, list(range(1, MAX_GRAM + 1))), 1):
        inside = rows[: len(hashes)] == rows[width - 1 :]
        yield rows[: len(hashes)][inside], (hashes[inside] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _presence(data: np.ndarray, offsets: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    found = np.zeros((len(offsets) - 1, width), np.float32)
    for rows, slots in _gram_slots(data, offsets):
        at = columns[slots]
        known = at >= 0
        found[rows[known], at[known]] = 1
    return found


def _word_grams(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many n-grams inside its words have a known slot, and how many there are."""
    counts = np.zeros((2, len(texts)), np.int64)
    for first, data, offsets in blocks(texts):
        rows, size = row_of_byte(offsets), len(offsets) - 1
        breaks = np.concatenate([[0], np.cumsum(~_LETTERS[data])])
        for width, hashes in zip(WORD_GRAMS, window_hashes(data, WORD_GRAMS)):
            inside = (rows[: len(hashes)] == rows[width - 1 :]) & (breaks[width:] == breaks[:-width])
            at, slots = rows[: len(hashes)][inside], (hashes[inside] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            counts[0, first : first + size] += np.bincount(at[known[slots]], minlength=size)
            counts[1, first : first + size] += np.bincount(at, minlength=size)
    return counts[0], counts[1]


def _kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.maximum(presence.sum(1, keepdims=True), 1))
    return (presence @ landmarks.T) / norms


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 400,
    landmarks_per_language: int = 60,
    kernel_columns: int = 8192,
    ridge: float = 0.01,
) -> LanguageModel:
    """Learn from a bounded sample of ``labelled`` (text, lang), about ``texts_per_language`` each.

    The sample is drawn by a hash of the text, so reruns learn the same model; copies count once.  Rows without a
    label or without any letter are left out; without labelled rows no language is known.
    """
    prepare_session(labelled.sparkSession)
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("text", "lang")
    counts = rows.groupBy("lang").count()
    chance = F.least(F.lit(1.0), F.lit(float(texts_per_language)) / F.col("count"))
    drawn = distinct_sample(rows.join(F.broadcast(counts), "lang"), chance)
    sample = drawn.select(F.lower("text").alias("text"), "lang").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")]).combine_chunks()
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.full(1 << TABLE_BITS, -1, np.int32), np.zeros((0, 1), np.float32), np.zeros((0, 0)), np.zeros(0))
    classes = np.array([languages.index(x) for x in names])
    texts = sample["text"].combine_chunks()
    rng = np.random.default_rng(0)
    chosen = np.sort(np.concatenate([rng.permutation(np.flatnonzero(classes == k))[:landmarks_per_language] for k in range(len(languages))]))

    frequency = np.zeros(1 << TABLE_BITS, np.int64)
    for _, data, offsets in blocks(texts.take(pa.array(chosen))):
        pairs = [rows * (1 << TABLE_BITS) + slots for rows, slots in _gram_slots(data, offsets)]
        frequency += np.bincount(np.unique(np.concatenate(pairs)) & ((1 << TABLE_BITS) - 1), minlength=1 << TABLE_BITS)
    common = np.argsort(-frequency, kind="stable")[:kernel_columns]
    common = common[frequency[common] > 0]
    columns = np.full(1 << TABLE_BITS, -1, np.int32)
    columns[common] = np.arange(len(common))

    presence = np.concatenate([_presence(d, o, columns, len(common)) for _, d, o in blocks(texts, block_rows=256)])
    landmarks = presence[chosen] / np.sqrt(np.maximum(presence[chosen].sum(1, keepdims=True), 1))
    values, vectors = np.linalg.eigh(_kernel(presence[chosen], landmarks).astype(float))
    solid = values > 1e-6 * values[-1]
    root = vectors[:, solid] / np.sqrt(values[solid])
    features = _kernel(presence, landmarks) @ root
    goals = np.where(classes[:, None] == np.arange(len(languages)), 1.0, -1.0)
    normal = features.T @ features + ridge * len(features) / len(languages) * np.eye(features.shape[1])
    weights = root @ np.linalg.solve(normal, features.T @ goals)

    # A landmark knows all of its own n-grams, so only those that another one shares count for it.
    known, total = _word_grams(texts, columns >= 0)
    shared, _ = _word_grams(texts.take(pa.array(chosen)), (columns >= 0) & (frequency > 1))
    known[chosen] = shared
    share, worded = known / np.maximum(total, 1), total > 0
    usual = np.array([np.median(share[worded & (classes == k)]) if (worded & (classes == k)).any() else 0.0 for k in range(len(languages))])
    return LanguageModel(languages, columns, landmarks, weights.astype(np.float32), usual)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """struct(language, score): the best language of a whole text and its score from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0.  A text in none of the model's
    languages has score 0 too, beside the language that it is least unlike.
    """

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not model.languages:
            names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
        else:
            scores = model.scores(texts)
            first = scores.argmax(1)
            names = pa.array(model.languages).take(pa.array(first))
            best = np.clip((1 + scores.max(1).astype(float)) / 2, 0, 1) * model.familiar(texts, first) if len(texts) else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best)], ["language", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(F.lower(text))).otherwise(unknown)


def keep_recognised(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The documents whose text some language of the corpus claims with ``least_score`` or more.

    The languages are learned from the rows of ``docs`` that name one; a row's own ``lang`` has
    no part in its prediction.  All columns and repeated rows are kept as they are.
    """
    model = fit_language_model(docs)
    return docs.where(predict_language(F.col("text"), model)["score"] >= least_score)
