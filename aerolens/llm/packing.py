"""Pack documents into training sequences of a fixed number of tokens.

Bins are kept by the room left in them and carry two bitmaps, of the sources and
of the duplicate clusters they hold.  A piece goes to the fullest bin with enough
room that holds neither its source nor its cluster: the search starts at the
tightest fit and continues to the next larger room until a bin is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.tokens import CONTEXT_TOKENS, count_tokens, default_tokenizer

SHARD_DOCUMENTS = 8192


class Bins:
    """Open bins by room left, then by the sources they hold."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.by_room: dict[int, dict[int, list[int]]] = {}
        self.clusters: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin: the bin's number and the piece's place in it."""
        for at in range(bisect_left(self.rooms, size), len(self.rooms)):
            room = self.rooms[at]
            for held, bins in self.by_room[room].items():
                if held & source:
                    continue
                for i in range(len(bins) - 1, -1, -1):
                    if not self.clusters[bins[i]] & cluster:
                        number = bins.pop(i)
                        if not bins:
                            del self.by_room[room][held]
                            if not self.by_room[room]:
                                del self.by_room[room], self.rooms[at]
                        self._keep(number, room - size, held | source, cluster)
                        return number, self.capacity - room
        self.clusters.append(0)
        self._keep(len(self.clusters) - 1, self.capacity - size, source, cluster)
        return len(self.clusters) - 1, 0

    def _keep(self, number: int, room: int, sources: int, cluster: int) -> None:
        self.clusters[number] |= cluster
        if room:
            if room not in self.by_room:
                self.by_room[room] = {}
                insort(self.rooms, room)
            self.by_room[room].setdefault(sources, []).append(number)


def pack_documents(lengths: DataFrame, capacity: int = CONTEXT_TOKENS) -> DataFrame:
    """Assign the pieces of documents to bins of ``capacity`` tokens.

    ``lengths`` has doc_id, source, cluster and n_tokens; each document also takes
    one token for its end.  A longer document is cut into full pieces, which fill
    a bin each, and a rest.  Returns doc_id, piece (from 0), start (the piece's
    first token in the document), n_tokens, bin_id and place (its first token in
    the bin).  No bin holds two pieces of one source or cluster.  Null sources are
    one source, and a null cluster conflicts with none.  Every row is packed,
    repeated ones too; a null length counts as 0.

    Documents are dealt by a hash into shards of bounded size, which are packed
    side by side; a source that holds most documents spreads over all shards.
    """
    shards = max(1, -(-lengths.count() // SHARD_DOCUMENTS))

    def pack(table: pa.Table) -> pa.Table:
        size = table.column("n_tokens").to_numpy()
        source = table.column("source").combine_chunks().dictionary_encode()
        source = np.asarray(source.indices.fill_null(len(source.dictionary)))
        cluster = table.column("cluster").combine_chunks().dictionary_encode()
        many = np.bincount(np.asarray(cluster.indices.drop_null()), minlength=len(cluster.dictionary)) > 1
        bit = np.where(many, np.cumsum(many) - 1, -1)  # a cluster of one document needs no bit
        cluster = [-1 if c is None else int(bit[c]) for c in cluster.indices.to_pylist()]
        bins, rows, full = Bins(capacity), [], 0
        first = int(table.column("shard")[0].as_py()) << 32
        rest = size % capacity
        for i in np.lexsort((table.column("order").to_numpy(), -rest)).tolist():
            pieces = int(size[i]) // capacity
            for piece in range(pieces):  # numbered from the top of the shard's range
                full += 1
                rows.append((i, piece, piece * capacity, capacity, first + (1 << 32) - full, 0))
            if rest[i]:
                c = cluster[i]
                number, place = bins.place(int(rest[i]), 1 << int(source[i]), 1 << c if c >= 0 else 0)
                rows.append((i, pieces, pieces * capacity, int(rest[i]), first + number, place))
        row, *columns = np.array(rows, np.int64).reshape(-1, 6).T
        return pa.table([table.column("doc_id").take(pa.array(row)), *map(pa.array, columns)],
                        names=["doc_id", "piece", "start", "n_tokens", "bin_id", "place"])

    kind = lengths.schema["doc_id"].dataType.simpleString()
    dealt = F.xxhash64("doc_id", "source", "n_tokens", "cluster")
    return (lengths.select("doc_id", F.col("source").cast("string").alias("source"), F.col("cluster").cast("long").alias("cluster"),
                           (F.coalesce("n_tokens", F.lit(0)) + 1).cast("long").alias("n_tokens"), dealt.alias("order"))
            .withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards)))
            .groupBy("shard").applyInArrow(
                pack, f"doc_id {kind}, piece long, start long, n_tokens long, bin_id long, place long"))


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of whole texts and pack them; equal texts form a duplicate cluster."""
    named = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("cluster"))
    lengths = count_tokens(named, tokenizer, keep=("doc_id", "source", "cluster"))
    # Counted once: packing needs the number of rows first.
    return pack_documents(lengths.checkpoint(), capacity)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the folder into sequences of one context window."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
