"""Deal documents to shards of nearly equal size, keeping equal texts together.

Longest processing time first: the largest group goes to the least loaded shard,
then the next one.  Only groups above a small share of a shard are placed one by
one, and there can be few of those.  All smaller ones are dealt by hash into
bundles of about that share, which are placed in the same way, so what the
session holds depends on the number of shards and not on the documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.workspace import new_run_dir

UNITS_PER_SHARD = 1000
CHUNK_BITS = 16


def place_longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size: largest first, each to the shard with the least so far, the lower number on ties."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = loads[0]
        placed[i] = shard
        heapq.heapreplace(loads, (load + sizes[i], shard))
    return placed


def deal_to_shards(docs: DataFrame, shards: int = 8, units_per_shard: int = UNITS_PER_SHARD) -> DataFrame:
    """Give every document a shard and its place in there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard (from
    0) and slot (from 0, without gaps).  Documents with equal texts share a shard;
    a null text counts as empty.  Shards differ in size by about one part in
    ``units_per_shard``, unless a single text's copies are larger than a shard.
    Repeated rows get slots of their own; an empty table gives no rows; other
    columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured_path = f"{new_run_dir(spark, 'shards')}/measured"
    (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same"),
                 F.monotonically_increasing_id().alias("row"))
     .write.parquet(measured_path))
    measured = spark.read.parquet(measured_path)

    units = shards * units_per_shard
    share = (measured.agg(F.sum("size")).first()[0] or 0) // units
    groups = measured.groupBy("same").agg(F.sum("size").alias("size"))
    alone = F.col("size") > share
    unit = (F.when(alone, F.col("same")).alias("alone"), F.when(~alone, F.pmod("same", F.lit(units))).alias("bundle"))
    sized = groups.groupBy(*unit).agg(F.sum("size").alias("size")).orderBy("alone", "bundle").collect()
    placed = [(r["alone"], r["bundle"], s) for r, s in
              zip(sized, place_longest_first([r["size"] for r in sized], shards), strict=True)]
    table = spark.createDataFrame(placed, "alone long, bundle long, shard int")

    by_group = table.where("alone is not null").select(F.col("alone").alias("same"), F.col("shard").alias("own"))
    by_bundle = table.where("bundle is not null").select("bundle", F.col("shard").alias("common"))
    dealt = (measured.withColumn("bundle", F.pmod("same", F.lit(units)))
             .join(F.broadcast(by_group), "same", "left").join(F.broadcast(by_bundle), "bundle", "left")
             .select("doc_id", "size", "text_crc32", "row", F.coalesce("own", "common").alias("shard"),
                     F.shiftright("row", CHUNK_BITS).alias("chunk")))

    # Slots count on from chunk to chunk, so no shard is numbered in one task.
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
              .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row")) - 1
    return (dealt.withColumn("place", place).join(starts, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal bytes for parallel training jobs."""
    dealt = deal_to_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
