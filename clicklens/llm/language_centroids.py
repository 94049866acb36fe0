"""Tell a text's language by its nearest centroid of weighted letter runs.

Texts become vectors of hashed 2- and 3-byte runs, weighted by how rare a run
is among the training texts and scaled to length one. Each language has a few
centroids, found by clustering its training vectors by cosine; a text gets the
language of the nearest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window, functions as F

from clicklens.llm import words
from clicklens.llm.frames import pieces, small_side, stored

DIMENSIONS = 4096
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_NO_LETTERS = {i for i in range(256) if i < 65 or 90 < i < 97 or 122 < i < 128}
_FOLDED = np.array([32 if i in _NO_LETTERS else i + 32 if 65 <= i <= 90 else i for i in range(256)], dtype=np.uint32)


def run_counts(column: pa.Array) -> np.ndarray:
    """How often each hashed run of 2 and 3 bytes occurs in each text; other signs than letters count as blanks."""
    data, offsets = words.text_bytes(column)
    counts = np.zeros((len(column), DIMENSIONS), dtype=np.float32)
    if len(data) < 3:
        return counts
    signs = _FOLDED[data]
    # Upper-case letters of the Latin supplement (C3 80 to C3 9E) lie 32 below their lower-case forms.
    accented = (signs[:-1] == 0xC3) & (signs[1:] >= 0x80) & (signs[1:] <= 0x9E)
    signs[1:][accented] += 32
    pairs = signs[:-2] * np.uint32(257) + signs[1:-1]
    triples = (pairs * np.uint32(65_599) + signs[2:]) * np.uint32(2_654_435_761)
    pairs = pairs * np.uint32(2_246_822_519)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if end - start >= 3:
            for runs in (pairs, triples):
                counts[i] += np.bincount(runs[start:end - 2] >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids of up to k clusters by cosine, started from texts far apart."""
    centres = [vectors.mean(axis=0)]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[np.argmin(np.max(vectors @ np.stack(centres).T, axis=1))])
    centres = np.stack(centres)
    for _ in range(10):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = [vectors[nearest == c].sum(axis=0) for c in range(len(centres)) if (nearest == c).any()]
        centres = np.stack(sums) / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


@dataclass
class LanguageModel:
    """Centroids with their languages, the least cosine that fits each, and the weight of every run."""

    languages: list[str]
    centroids: np.ndarray
    least_scores: np.ndarray
    rarity: np.ndarray


def fit_languages(labelled: DataFrame, per_language: int = 400, clusters: int = 3) -> LanguageModel:
    """Learn from `labelled` (doc_id, text, lang): at most `per_language` texts of each language.

    The texts are chosen by a hash of doc_id. Rows without lang or letters are
    passed over. The model is a few vectors for each language; only these reach
    the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
              .select("doc_id").distinct())
    sample = (labelled.where("lang is not null").join(small_side(stored(chosen, "language-sample")), "doc_id",
                                                      "left_semi").select("lang", "text"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = 0, np.zeros(DIMENSIONS, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                found += (run_counts(piece.column("text")) > 0).sum(axis=0)
                texts += piece.num_rows
        # One more row counts the texts.
        yield pa.RecordBatch.from_arrays([pa.array(range(DIMENSIONS + 1), pa.int32()),
                                          pa.array(np.append(found, texts), pa.int64())], ["run", "texts"])

    sample = stored(sample, "language-texts")
    seen = np.zeros(DIMENSIONS + 1)
    for run, texts in sample.mapInArrow(occurrences, "run int, texts bigint").groupBy("run").sum("texts").collect():
        seen[run] = texts
    rarity = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 0.1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        counts = run_counts(pa.array(rows["text"], pa.large_string()))
        counts = counts[counts.any(axis=1)]
        if not len(counts):
            return pd.DataFrame({"lang": [], "centroid": [], "least_score": []})
        vectors = _weighted(counts, rarity)
        centres = _clusters(vectors, clusters)
        scores = vectors @ centres.T
        own = [scores[np.argmax(scores, axis=1) == c, c] for c in range(len(centres))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres),
                             "least_score": [0.7 * float(np.quantile(s, 0.01)) if len(s) else 0.0 for s in own]})

    fitted = sorted(sample.groupBy("lang").applyInPandas(
        centroids, "lang string, centroid array<float>, least_score double").collect())
    return LanguageModel([r.lang for r in fitted],
                         np.array([r.centroid for r in fitted], dtype=np.float32).reshape(len(fitted), DIMENSIONS),
                         np.array([r.least_score for r in fitted]), rarity)


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, lang_pred, score and fits.

    `score` is the cosine to the nearest centroid, from 0 to 1; `fits` is false
    if the text lies farther from it than nearly all texts it was learned from,
    as one in an unknown language does. A text that is null or has no letter is
    `und` with score 0. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = piece.column("text")
                known = np.array([bool(t.is_valid and _LETTER.search(t.as_py())) for t in texts]) \
                    & bool(model.languages)
                languages, scores, fits = [UNKNOWN] * len(texts), np.zeros(len(texts)), known.copy()
                if known.any():
                    cosines = _weighted(run_counts(texts), model.rarity) @ model.centroids.T
                    best = np.argmax(cosines, axis=1)
                    scores = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(float)
                    languages = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                    fits &= scores >= model.least_scores[best]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(languages), pa.array(scores),
                                                  pa.array(fits)], ["doc_id", "lang_pred", "score", "fits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, fits boolean")
