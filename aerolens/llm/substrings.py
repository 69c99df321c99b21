"""Remove repeated runs of words, keeping the first occurrence of each.

Windows of 20 words are partitioned as super-k-mers: consecutive windows that
share a minimiser travel as one packed string to its bucket (see ``repeats``),
where sorting brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.repeats import Runs, Units, covered, gather, runs_of, with_repeats
from aerolens.llm.text import buffer_of, run_hashes, slices, split_words, window_minima

WINDOW_WORDS = 20
MINIMISER_WORDS = 8


def _ranks(codes: np.ndarray, k: int) -> np.ndarray:
    """Number the runs of ``k`` codes so that equal runs, and only they, get equal numbers.

    Sorting pairs of numbers doubles the length that they stand for.
    """
    rank, size = codes.astype(np.int64), 1
    while size < k:
        step = min(size, k - size)
        pair = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pair, return_inverse=True)[1]
        size += step
    return rank


def word_windows(window: int = WINDOW_WORDS, minimiser: int = MINIMISER_WORDS) -> Units:
    """Passages of ``window`` words; the first occurrence stays."""
    def runs(data: np.ndarray, at: np.ndarray) -> Runs:
        words = split_words(data, at)
        h = run_hashes(words.hashes(), minimiser)
        place = window_minima(h, window - minimiser + 1)
        text, start, n = runs_of(place, words.at, window)
        return Runs(text, start - words.at[text], n, np.zeros(len(n), np.int64), h[place[start]])

    def edges(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(data, at)
        return words.at[:-1], words.starts, words.ends

    def judge(rows: dict[str, np.ndarray], strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(*buffer_of(strings))
        if len(words.codes) < window:
            return (np.zeros(0, np.int64),) * 3
        rank = _ranks(words.codes, window)
        row = words.text_of()[:len(rank)]
        inside = np.arange(len(rank)) + window <= words.at[row + 1]
        rank, row, place = rank[inside], row[inside], np.flatnonzero(inside)
        start = rows["start"][row] + place - words.at[row]
        order = np.lexsort((start, rows["version"][row], rows["doc_id"][row], rank))
        later = np.zeros(len(order), dtype=bool)
        later[1:] = rank[order][1:] == rank[order][:-1]
        again = order[later]
        return row[again], start[again], start[again] + window

    def names(data: np.ndarray, at: np.ndarray) -> np.ndarray:
        return run_hashes(split_words(data, at).hashes(), window)

    return Units(window, True, runs, edges, judge, names)


def drop_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier place in the same document.
    Returns doc_id, n_words, n_removed and kept_text, the remaining words joined
    by single spaces.  Null, empty and short texts lose nothing; other columns
    are not read.  See ``with_repeats`` for repeated rows and missing ids.
    """
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, at = buffer_of(part.column("text"))
                words = split_words(data, at)
                gone = covered(part.column("repeats"), words.at[:-1], len(words.starts))
                kept = np.concatenate(([0], np.cumsum(~gone)))[words.at]
                # Each kept word is taken with one byte after it, made a space; a text's last space is cut off.
                strings = gather(np.append(data, np.uint8(32)), words.starts[~gone], words.ends[~gone] + 1)
                flat, bounds = buffer_of(strings)
                flat = flat.copy()
                flat[bounds[1:] - 1] = 32
                text = gather(flat, bounds[kept[:-1]], np.maximum(bounds[kept[1:]] - 1, bounds[kept[:-1]]))
                n = np.diff(words.at)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(n - np.diff(kept)), text.cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    found = with_repeats(docs.select("doc_id", "text"), word_windows(window))
    return found.mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept_text string")


def cut_repeated_words(docs: DataFrame, window: int) -> DataFrame:
    """Cut the words that ``drop_repeated_words`` removes out of the texts, each with the white space after it.

    All else in the texts stays as it is, and so do the other columns, whatever their
    names.  A null text becomes empty.
    """
    inner = {c: c if c in ("doc_id", "text") else f"__{i}" for i, c in enumerate(docs.columns)}
    columns = list(inner.values())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, at = buffer_of(part.column("text"))
                words = split_words(data, at)
                gone = covered(part.column("repeats"), words.at[:-1], len(words.starts))
                ends = np.minimum(np.append(words.starts[1:], len(data))[:len(gone)], at[1:][words.text_of()])
                edge = np.zeros(len(data) + 1, np.int8)
                edge[words.starts[gone]] += 1
                edge[ends[gone]] -= 1
                stays = np.cumsum(edge[:-1]) == 0
                kept = np.concatenate(([0], np.cumsum(stays)))[at]
                text = gather(data[stays], kept[:-1], kept[1:]).cast(pa.string())
                yield part.set_column(part.schema.get_field_index("text"), "text", text).select(columns)

    found = with_repeats(docs.select(*(F.col(c).alias(a) for c, a in inner.items())), word_windows(window))
    return found.mapInArrow(cut, found.select(*columns).schema).toDF(*docs.columns)


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of words, of removed words, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_repeated_words(docs).select("doc_id", "n_words", "n_removed",
                                            F.sha2("kept_text", 256).alias("kept_sha256"))
