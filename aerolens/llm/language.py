"""Language identification with a sparse linear model over character n-grams.

A text's features are its letters' n-grams of one to three characters, hashed,
weighted by relative frequency and inverse document frequency.  Document
frequencies cover all training documents; the weights are learned from a bounded
sample of them by follow-the-regularised-leader with an elastic-net penalty, and
a temperature fitted on held-back samples turns scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.text import buffer_of, list_array, slices

UNKNOWN = "und"
FEATURES = 1 << 16
LONGEST_GRAM = 3
SAMPLE_PER_LANGUAGE = 600
SCALE = 40.0  # brings relative frequencies near 1, where the penalties below are meant to act


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts (FEATURES for none), each text's bounds, and which texts hold a letter.

    Row k of the first result has the n-grams of k + 1 characters that begin at
    each character.  Everything but letters counts as one blank character.
    """
    data, at = buffer_of(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())))
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[at]
    letter = _letters()[chars]
    chars = np.where(letter, chars, np.uint32(32))
    grams = np.full((LONGEST_GRAM, len(chars)), FEATURES, np.int32)
    h, any_letter = np.zeros(len(chars), np.uint32), np.zeros(len(chars), dtype=bool)
    for k in range(min(LONGEST_GRAM, len(chars))):
        n = len(chars) - k
        h = (h[:n] + chars[k:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        any_letter = any_letter[:n] | letter[k:]
        grams[k, :n] = np.where(any_letter, h % np.uint32(FEATURES), FEATURES)
        for back in range(1, k + 1):  # n-grams that would run into the next text
            ends = at[1:] - back
            grams[k, ends[ends >= at[:-1]]] = FEATURES
    has = np.diff(np.concatenate(([0], np.cumsum(letter)))[at]) > 0
    return grams, at, has


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each language and a last column of zeros for absent n-grams."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        grams, at, has = features(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        full = np.flatnonzero(has)
        score = np.zeros((len(self.languages), len(texts)))
        count = np.add.reduceat((grams != FEATURES).sum(axis=0), at[:-1][full]) if len(full) else np.zeros(0)
        for own, row in zip(score, self.weights, strict=True):
            total = sum(row[g] for g in grams)
            # Texts between two with letters add nothing but zeros.
            own[full] = np.add.reduceat(total, at[:-1][full]) / count if len(full) else 0
        p = _softmax(score.T / self.temperature)
        best = p.argmax(axis=1)
        return [self.languages[b] if h else UNKNOWN for b, h in zip(best, has, strict=True)], \
            np.where(has, p[np.arange(len(p)), best], 0.0)


def _softmax(score: np.ndarray) -> np.ndarray:
    e = np.exp(score - score.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts; one row for each feature reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(FEATURES + 1, np.int64), np.zeros(FEATURES + 1, dtype=bool)
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                grams, at, has = features(part.column("text"))
                for a, b in zip(at[:-1][has].tolist(), at[1:][has].tolist(), strict=True):
                    seen[grams[:, a:b]] = True
                    seen[FEATURES] = True  # the last place counts texts
                    total += seen
                    seen[:] = False
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["feature", "n"])

    rows = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    out = np.zeros(FEATURES + 1, np.int64)
    for feature, n in rows:
        out[feature] = n
    return out[:-1], int(out[-1])


def _sample(labelled: DataFrame, size: int) -> tuple[list[str], list[tuple[int, np.ndarray, np.ndarray]]]:
    """About ``size`` texts of each language, picked by a hash of text: (language, features, relative frequencies)."""
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], []
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, size / counts[k]))))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                grams, at, has = features(part.column("text"))
                own = [np.unique(grams[:, a:b], return_counts=True) for a, b in zip(at[:-1], at[1:], strict=True)]
                own = [(f[f < FEATURES], n[f < FEATURES] / max(n[f < FEATURES].sum(), 1)) for f, n in own]
                ends = np.concatenate(([0], np.cumsum([len(f) for f, _ in own])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), list_array(pa.array(np.concatenate([f for f, _ in own]).astype(np.int32)), ends),
                     list_array(pa.array(np.concatenate([x for _, x in own]).astype(np.float32)), ends)],
                    names=["lang", "f", "x"]).filter(pa.array(has))

    rows = picked.select("lang", "text").mapInArrow(measure, "lang string, f array<int>, x array<float>").toArrow()
    samples = [(languages.index(k.as_py()), f.values.to_numpy(), x.values.to_numpy())
               for k, f, x in zip(*(rows.column(c) for c in ("lang", "f", "x")), strict=True)]
    # The order is fixed by content and mixes the languages.
    return languages, sorted(samples, key=lambda s: zlib.crc32(s[1].tobytes() + s[2].tobytes()))


def _follow_the_leader(samples: list, n_languages: int, idf: np.ndarray, epochs: int = 4, alpha: float = 0.5,
                       beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Multinomial logistic regression by FTRL-proximal steps; the L1 part keeps the weights sparse."""
    z = np.zeros((n_languages, FEATURES))
    n = np.zeros((n_languages, FEATURES))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for label, f, x in samples:
            x = SCALE * x * idf[f]
            zf, nf = z[:, f], n[:, f]
            w = weights(zf, nf)
            error = _softmax(w @ x)
            error[label] -= 1
            g = error[:, None] * x
            z[:, f] = zf + g - (np.sqrt(nf + g * g) - np.sqrt(nf)) / alpha * w
            n[:, f] = nf + g * g
    return weights(z, n)


def train_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns text and lang; rows without either, or without letters, teach nothing.

    ``sample_per_language`` bounds the texts that weights are learned from.
    Without any usable row the model answers ``und``.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    frequency, total = _document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + frequency)) + 0.1
    languages, samples = _sample(labelled, sample_per_language)
    if not samples:
        return LanguageModel([], np.zeros((0, FEATURES + 1), np.float32), 1.0)
    held, taught = samples[::5], [s for i, s in enumerate(samples) if i % 5] or samples
    w = _follow_the_leader(taught, len(languages), idf)
    score = np.array([w[:, f] @ (SCALE * x * idf[f]) for _, f, x in held])
    label = np.array([s[0] for s in held])
    loss = {t: -np.log(_softmax(score / t)[np.arange(len(label)), label] + 1e-12).mean()
            for t in np.geomspace(0.5, 10, 31)}
    return LanguageModel(languages, np.hstack([w * idf * SCALE, np.zeros((len(w), 1))]).astype(np.float32),
                         float(min(loss, key=loss.get)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, from its whole text alone.

    A null text or one without a letter gets ``und`` and 0.  Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                language, score = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(language, pa.string()), pa.array(score)],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(predict, fields + "lang_pred string, score double")


def held_out() -> F.Column:
    """The fifth of the documents, by a checksum of doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model learned from the folder's labelled documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
