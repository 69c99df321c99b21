"""Find passages that occur more than once in a corpus, wherever they lie.

A passage is a window of a fixed number of units (words or bytes).  Every window
picks its minimiser, the short run of units with the smallest hash, so equal
windows pick equal ones.  Consecutive windows with one minimiser form a run:

1. Runs are listed by minimiser, as small rows without text.  A minimiser that
   occurs once in the corpus rules its whole run out.
2. The text of each remaining run travels as one packed string to the bucket of
   its minimiser.  Equal strings of one batch are combined first, so a group of
   copies sends one string for each batch, not one for each copy.
3. A bucket judges all windows with one minimiser and returns the spans that
   repeat.

A minimiser with more than ``MAX_GROUP`` runs, such as one inside a line that
millions of texts share, would fill its bucket.  The windows of its runs go out
one by one under hashes of their whole content, which spreads them.  Windows that
count as equal have equal hashes, also if their bytes differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.text import buffer_of, hash_each, mix, slices
from aerolens.workspace import work_root

MAX_GROUP = 10_000
CHUNK_BYTES = 12 << 20
GATHER_BYTES = 2 << 20  # strings are cut out of the texts in pieces of this size
RUN_BITS = 10  # bits for the number of windows in a run, and for the anchor's place in it

_PACKED = "key long, doc_id long, version long, start long, n int, anchor int, packed binary"
_NAMES = ["key", "doc_id", "version", "start", "n", "anchor", "packed"]
SETTLED = -1


@dataclass(frozen=True)
class Runs:
    """Runs of windows: the text each lies in, its first window, their number, the minimiser's place and hash."""

    text: np.ndarray
    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class Units:
    """What a passage is made of.

    ``runs`` lists the runs of a buffer of texts.  ``edges`` gives the first unit
    of every text and the byte ranges of all units.  ``judge`` takes the rows of
    whole buckets and returns, for each repeated span, its row, first unit and
    end.  ``keep_first`` spares the first occurrence.  ``names`` hashes the window
    that starts at each unit of a buffer; it is needed where ``judge`` finds windows
    equal whose bytes differ.
    """

    window: int
    keep_first: bool
    runs: Callable[[np.ndarray, np.ndarray], Runs]
    edges: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
    judge: Callable[[dict[str, np.ndarray], pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    names: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None


def runs_of(minima: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of all texts where the minimiser changes: text, first window and number of each run.

    ``minima`` has the minimiser's place for each window of the whole buffer; ``at`` bounds the texts in units.
    """
    sizes = np.maximum(np.diff(at) - window + 1, 0)
    full = np.flatnonzero(sizes)
    if not len(full):
        return (np.zeros(0, np.int64),) * 3
    change = np.zeros(len(minima) + 1, dtype=bool)
    change[1:-1] = minima[1:] != minima[:-1]
    first, last = at[full], at[full] + sizes[full]
    change[first] = True
    change[last] = True
    cuts = np.flatnonzero(change)
    text = full[np.clip(np.searchsorted(first, cuts, side="right") - 1, 0, None)]
    inside = (cuts >= at[text]) & (cuts < at[text] + sizes[text])
    n = np.diff(np.append(cuts, len(minima)))
    return text[inside], cuts[inside], n[inside]


def gather(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte strings ``data[begin:end]``, one for each pair."""
    size = end - begin
    at = np.concatenate(([0], np.cumsum(size)))
    picked = data[np.arange(at[-1]) + np.repeat(begin - at[:-1], size)]
    return pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(at), pa.py_buffer(picked)])


def pieces(begin: np.ndarray, end: np.ndarray) -> Iterator[slice]:
    """Cut byte ranges into runs that hold about ``GATHER_BYTES`` together; a longer range stands alone."""
    number = np.cumsum(end - begin) // GATHER_BYTES
    cuts = np.flatnonzero(np.diff(number, prepend=-1, append=-1)).tolist()
    yield from (slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def join_spans(owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge touching and overlapping spans of one owner."""
    if not len(owner):
        return owner, begin, end
    order = np.lexsort((begin, owner))
    owner, begin, end = owner[order], begin[order], end[order]
    reach = int(end.max()) + 1
    far = np.maximum.accumulate(end + owner * reach)
    new = np.ones(len(owner), dtype=bool)
    new[1:] = begin[1:] + owner[1:] * reach > far[:-1]
    new[1:] |= owner[1:] != owner[:-1]
    heads = np.flatnonzero(new)
    return owner[heads], begin[heads], np.maximum.reduceat(end, heads)


def _list_runs(docs: DataFrame, units: Units) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                data, at = buffer_of(part.column("text"))
                runs = units.runs(data, at)
                place = (runs.start << (2 * RUN_BITS)) | (runs.n << RUN_BITS) | runs.anchor
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.key.view(np.int64)), part.column("doc_id").take(pa.array(runs.text)),
                     pa.array(place)], names=["key", "doc_id", "place"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        listed, "key long, doc_id long, place long")


def _pack(docs: DataFrame, units: Units) -> DataFrame:
    """Cut the text of the listed runs out of each document and combine equal ones."""
    low = (1 << RUN_BITS) - 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                part = part.filter(part.column("runs").is_valid())
                if part.num_rows:
                    yield from combine(part)

    def combine(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, at = buffer_of(part.column("text"))
        lists = part.column("runs")
        text = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
        key, place, hot = (np.asarray(c.to_numpy(zero_copy_only=False)) for c in lists.flatten().flatten())
        start, n, anchor = place >> (2 * RUN_BITS), (place >> RUN_BITS) & low, place & low
        first, begin, end = units.edges(data, at)
        held = np.diff(np.append(first, len(begin)))
        # Rows that share a doc_id bring each other's runs; those beyond this text are not its own.
        fits = start + n + units.window - 1 <= held[text]
        text, key, start, n, anchor, hot = (x[fits] for x in (text, key, start, n, anchor, hot))
        # The windows of crowded minimisers go one by one.
        times = np.where(hot, n, 1)
        shift = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        text, key, start, n, anchor, hot = (np.repeat(x, times) for x in (text, key, start, n, anchor, hot))
        start, n, anchor = start + shift, np.where(hot, 1, n), np.where(hot, 0, anchor)
        doc = part.column("doc_id").to_numpy()[text]
        version = part.column("version").to_numpy()[text]
        order = np.lexsort((start, version, doc))
        text, key, start, n, anchor, hot, doc, version = (
            x[order] for x in (text, key, start, n, anchor, hot, doc, version))
        same = np.zeros(len(text), dtype=bool)
        same[1:] = (doc[1:] == doc[:-1]) & (version[1:] == version[:-1]) & (start[1:] == start[:-1]) & (
            n[1:] == n[:-1]) & (key[1:] == key[:-1])
        text, key, start, n, anchor, hot, doc, version = (
            x[~same] for x in (text, key, start, n, anchor, hot, doc, version))
        if not len(text):
            return
        unit = first[text] + start
        begin, end = begin[unit], end[unit + n + units.window - 2]
        named = hot if units.names else np.zeros(len(text), dtype=bool)
        content = np.zeros(len(text), np.uint64)
        if named.any():
            content[named] = units.names(data, at)[unit[named]]
        # The windows of crowded minimisers hold many times the bytes of their texts, and most of them are equal.
        a, b = begin[~named], end[~named]
        content[~named] = np.concatenate(
            [np.zeros(0, np.uint64), *(hash_each(gather(data, a[p], b[p])) for p in pieces(a, b))])
        key = np.where(hot, content.view(np.int64), key)
        own = mix(content ^ mix(key.view(np.uint64) + (n << RUN_BITS).astype(np.uint64) + anchor.astype(np.uint64)))
        _, lead, back, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
        sent = np.zeros(len(text), dtype=bool)
        sent[lead] = True  # the first of equal strings, as rows are in order
        told = ~sent if units.keep_first else count[back] > 1
        owner, a, b = join_spans(text[told], start[told], start[told] + n[told] + units.window - 1)
        doc_of, version_of = part.column("doc_id").to_numpy(), part.column("version").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(mix(owner.astype(np.uint64) + np.uint64(1)).view(np.int64)), pa.array(doc_of[owner]),
             pa.array(version_of[owner]), pa.array(a), pa.array((b - a).astype(np.int32)),
             pa.array(np.full(len(a), SETTLED, np.int32)), pa.nulls(len(a), pa.binary())], names=_NAMES)
        key, doc, version, start, n, anchor, begin, end = (
            x[sent] for x in (key, doc, version, start, n, anchor, begin, end))
        for p in pieces(begin, end):
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[p]), pa.array(doc[p]), pa.array(version[p]), pa.array(start[p]),
                 pa.array(n[p].astype(np.int32)), pa.array(anchor[p].astype(np.int32)),
                 gather(data, begin[p], end[p]).cast(pa.binary())], names=_NAMES)

    return docs.mapInArrow(packed, _PACKED)


def _judge(packed: DataFrame, units: Units) -> DataFrame:
    """Stream the sorted buckets, a few whole ones at a time, and return the repeated spans."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            held.append(batch)
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                key = table.column("key").to_numpy()
                cut = int(np.searchsorted(key, key[-1]))
                if cut:
                    yield from spans(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield from spans(pa.Table.from_batches(held))

    def spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = {name: table.column(name).to_numpy() for name in _NAMES[:-1]}
        known = np.flatnonzero(rows["anchor"] == SETTLED)
        fresh = np.ones(table.num_rows, dtype=bool)  # a document's exactly repeated rows send the same run again
        fresh[1:] = np.any([rows[k][1:] != rows[k][:-1] for k in _NAMES[:-1]], axis=0)
        open_ = np.flatnonzero((rows["anchor"] != SETTLED) & fresh)
        strings = table.column("packed").combine_chunks().cast(pa.large_binary())
        if isinstance(strings, pa.ChunkedArray):
            strings = pa.concat_arrays(strings.chunks)
        row, begin, end = units.judge({k: v[open_] for k, v in rows.items()}, strings.take(pa.array(open_)))
        row = np.concatenate((known, open_[row]))
        begin = np.concatenate((rows["start"][known], begin))
        end = np.concatenate((rows["start"][known] + rows["n"][known], end))
        row, begin, end = join_spans(row, begin, end)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_id"][row]), pa.array(rows["version"][row]), pa.array(begin), pa.array(end)],
            names=["doc_id", "version", "begin", "end"])

    return (packed.repartition("key").sortWithinPartitions("key", "doc_id", "version", "start", "n", "anchor")
            .mapInArrow(judged, "doc_id long, version long, begin long, end long"))


def with_repeats(docs: DataFrame, units: Units, max_group: int = MAX_GROUP) -> DataFrame:
    """Add ``repeats`` to every document: the (begin, end) spans, in units, of its repeated passages.

    ``docs`` needs an integer doc_id and text.  Rows that share a doc_id are
    versions of it, told apart by their text; a row repeated exactly is no second
    occurrence.  Rows without doc_id get no spans and are no evidence for others.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("text", F.col("text").cast("string")) \
        .withColumn("version", F.xxhash64("text"))
    work_root(docs.sparkSession)
    runs = _list_runs(docs, units)
    # Written out, so that Spark can split a crowded minimiser's side of the join below.
    shared = runs.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").checkpoint()
    found = (runs.join(shared, "key").groupBy("doc_id")
             .agg(F.collect_list(F.struct("key", "place", (F.col("c") > max_group).alias("hot"))).alias("runs")))
    packed = _pack(docs.select("doc_id", "text", "version").join(found, "doc_id", "left"), units)
    spans = (_judge(packed, units).groupBy("doc_id")
             .agg(F.collect_list(F.struct("version", "begin", "end")).alias("__spans")))
    own = F.filter("__spans", lambda s: s["version"] == F.col("version"))
    return (docs.join(spans, "doc_id", "left")
            .withColumn("repeats", F.transform(own, lambda s: F.struct(s["begin"], s["end"])))
            .drop("__spans", "version"))


def covered(repeats: pa.Array, first: np.ndarray, total: int) -> np.ndarray:
    """Mark the units inside the spans; ``first`` is each text's first unit in the buffer."""
    edge = np.zeros(total + 1, np.int64)
    text = np.repeat(np.arange(len(repeats)), repeats.value_lengths().fill_null(0).to_numpy())
    begin, end = (c.to_numpy() for c in repeats.flatten().flatten())
    np.add.at(edge, first[text] + begin, 1)
    np.add.at(edge, first[text] + end, -1)
    return np.cumsum(edge[:-1]) > 0
