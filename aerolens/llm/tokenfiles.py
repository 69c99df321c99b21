"""Token ids as Parquet files that can be read in part.

A row holds one document: doc_id, part (the file's number), place (tokens of the
same file before it), n_tokens, and ids as a list column.  Ids are dictionary
encoded, the increasing columns delta encoded; small pages carry an index and
row groups a fixed size, so a reader of a few documents, or of the numbers
alone, skips the rest.  Files and rows are in ascending doc_id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm.text import list_array, slices
from aerolens.llm.tokens import default_tokenizer, encoder
from aerolens.workspace import new_run_dir

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 128 << 10


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text and write the files described above to the new folder ``path``.

    A null or empty text yields the end id alone.  Rows without a doc_id come
    first; rows that share one follow each other in the order of their texts.
    """
    ordered = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch):
                ids, at = encoder(tokenizer).ids(rows.column("text"), end_id)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(at) - 1, part, np.int32)), pa.array(place + at[:-1]),
                     pa.array(np.diff(at)), list_array(pa.array(ids), at)],
                    names=["doc_id", "part", "place", "n_tokens", "ids"])
                place += int(at[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(encode, f"doc_id {kind}, part int, place long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.enable.dictionary#doc_id", "false").option("parquet.enable.dictionary#place", "false")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of tokens in all documents before each."""
    files = spark.read.parquet(path)
    # One row for each file, so this window and the broadcast grow with the files only.
    before = (files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    return files.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """Replace each list of ids by its unsigned CRC-32 over little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            at = lists.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document, read them back and return each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, default_tokenizer())
    return checksums(read_token_files(spark, path))
