"""Draw documents that resemble a target collection.

Texts become counts of hashed word runs.  Each bucket gains the logarithm of how
much more common it is in the target than in the corpus, and a document's weight
is its mean gain.  Weights plus Gumbel noise, highest first, are a draw without
replacement in proportion to the exponentials of the weights.

The order comes from parallel sorting by regular sampling: sorted runs give
every k-th row as a sample, regular splitters from all samples cut the rows into
segments of like size, each segment is merged in its own task, and counts of the
segments before it turn places into ranks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aerolens.llm.text import pieces, slices
from aerolens.workspace import new_run_dir

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BETWEEN = re.compile(rb"[^0-9a-z\x80-\xff]")
BUCKETS = 10_000
LONGEST_RUN = 2
MIN_WORDS = 20
SEGMENT_ROWS = 20_000
MAX_SEGMENTS = 4096
SAMPLES_PER_SEGMENT = 64
_KEY = np.dtype([("score", "<i8"), ("doc_id", "<i8"), ("row", "<i8")])


def run_buckets(text: bytes, buckets: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the bucket of every run of 1 to ``longest`` words, piece by piece of the text."""
    held: list[bytes] = []
    for piece in pieces(text.lower(), BETWEEN):
        words = held + WORD.findall(piece)
        spaced = [b" " + w for w in words]
        codes, found = list(map(crc32, words)), []
        for size in range(1, longest + 1):
            if size > 1:
                codes = list(map(crc32, spaced[size - 1:], codes))
            found += codes[max(0, len(held) - size + 1):]  # runs that end in this piece
        yield len(words) - len(held), np.array(found, np.int64) % buckets
        held = words[len(words) - longest + 1:] if longest > 1 else []


def count_buckets(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    for _, found in run_buckets(text or b"", buckets, longest):
                        total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares in the target and in the corpus."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """The number of words and word runs of every document, and the floored mean of their gains (0 without any)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    words = runs = total = 0
                    for n, found in run_buckets(text or b"", len(gains), longest):
                        words, runs, total = words + n, runs + len(found), total + int(gains[found].sum())
                    rows.append((words, runs, total // runs if runs else 0))
                held = np.array(rows, np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, held.T.copy())],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.empty(batch.num_rows, _KEY)
    keys["score"] = -batch.column("score").to_numpy()
    keys["doc_id"], keys["row"] = batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()
    return keys


def rank_highest(rows: DataFrame, n_rows: int, wanted: int) -> DataFrame:
    """Add ``rank`` (from 1) to the ``wanted`` highest scores, ties to the smaller doc_id, and drop the rest.

    ``rows`` is a stored table of ``n_rows`` rows with longs ``score``, ``doc_id`` and
    ``row``, none null, ``row`` unique.
    """
    order = [F.desc("score"), F.asc("doc_id"), F.asc("row")]
    segments = min(MAX_SEGMENTS, math.ceil(n_rows / SEGMENT_ROWS)) or 1
    step = max(1, n_rows // (segments * SAMPLES_PER_SEGMENT))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wait = None
        for batch in batches:
            if wait is None:  # each run begins elsewhere, so that short runs give their share of samples
                wait = crc32(str(batch.column("row")[0]).encode()) % step
            yield batch.take(pa.array(range(wait, batch.num_rows, step), pa.int64()))
            wait = (wait - batch.num_rows) % step

    keyed = rows.select("score", "doc_id", "row")
    samples = keyed.sortWithinPartitions(*order).mapInArrow(sample, keyed.schema).collect()
    regular = np.sort(np.array([(-r["score"], r["doc_id"], r["row"]) for r in samples], _KEY))
    splitters = regular[SAMPLES_PER_SEGMENT - 1::SAMPLES_PER_SEGMENT]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(splitters, _keys(batch), side="left")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.astype(np.int64))],
                                             names=[*batch.schema.names, "segment"])

    dealt = rows.mapInArrow(cut, StructType([*rows.schema.fields, StructField("segment", LongType())]))
    sizes = dealt.groupBy("segment").agg(F.count("*").alias("n")).orderBy("segment").collect()
    starts, seen = [], 0
    for segment, n in sizes:
        if seen < wanted:
            starts.append((segment, seen))
        seen += n
    before = rows.sparkSession.createDataFrame(starts, "segment long, start long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return (dealt.join(F.broadcast(before), "segment").withColumn("rank", F.col("start") + place)
            .where(F.col("rank") <= wanted).drop("segment", "start"))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = MIN_WORDS,
                       seed: int = 7, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, the likelier the closer to the target's texts.

    Returns one row per document: doc_id, n_features, weight, score and rank, null
    for those not drawn.  Null and empty texts have no features, weight 0 and are
    never drawn, nor are documents without an integer doc_id, whose score is null.
    Repeated rows are ranked one by one.  Empty tables give no rows, an empty target
    an even preference.  Other columns are not read.
    """
    spark = docs.sparkSession
    gains = bucket_gains(count_buckets(docs, buckets, longest), count_buckets(target, buckets, longest))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    path = f"{new_run_dir(spark, 'resampling')}/weighed"
    (weigh_documents(docs, gains, longest).withColumn("score", F.col("weight") + noise)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    weighed = spark.read.parquet(path)
    enough = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    n = weighed.where(enough).count()
    ranked = rank_highest(weighed.where(enough), n, percent * n // 100).select("row", "rank")
    return weighed.join(ranked, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def run_target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that read like the benchmark texts."""
    return resample_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
