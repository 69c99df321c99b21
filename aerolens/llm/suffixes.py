"""Remove byte strings that occur more than once anywhere in a corpus.

Texts are partitioned by minimisers (see ``repeats``).  A bucket holds runs of
400-byte windows around one anchor.  Two sparse suffix arrays order the anchors,
one by the text that follows them and one by the text before them read
backwards.  They are built by deep-shallow sorting: a multikey quicksort takes
eight bytes at a time to a shallow depth, and blind tries order the groups that
still share it.  The common prefixes of neighbours then tell which windows
around an anchor occur around another one too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.repeats import Runs, Units, covered, gather, join_spans, runs_of, with_repeats
from aerolens.llm.text import buffer_of, mix, slices, window_minima

WINDOW_BYTES = 400
GRAM_WORDS = 6  # the minimiser is a run of this many 8-byte words
SHALLOW_WORDS = 8  # the shallow depth, likewise
HELD_WINDOWS = 1 << 20  # repeated windows of a bucket are merged to spans whenever so many have gathered


def common_prefix(a: bytes, b: bytes) -> int:
    """The number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (apart.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes], members: list[int]) -> tuple[list[int], list[int]]:
    """Sort a group through a trie whose nodes know only where their strings part, not the text above.

    Returns the members in order and the prefix that each shares with the one
    before it.  A node is [depth, children by next byte]; a leaf is [-1, members].
    """
    root: list = [-1, [members[0]]]
    for i in members[1:]:
        own = strings[i]
        node = root
        while node[0] >= 0:
            at = node[0]
            node = node[1].get(own[at] if at < len(own) else -1) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        shared = common_prefix(own, other)
        if shared == len(own) == len(other):
            node[1].append(i)
            continue
        node = root
        while 0 <= node[0] < shared:
            node = node[1][own[node[0]]]
        branch = own[shared] if shared < len(own) else -1
        if node[0] == shared:
            node[1][branch] = [-1, [i]]
        else:
            node[:] = [shared, {other[shared] if shared < len(other) else -1: [*node], branch: [-1, [i]]}]
    order, prefix, ahead = [], [], [(root, 0)]
    while ahead:
        (depth, below), shared = ahead.pop()
        if depth < 0:
            order += below
            prefix += [shared] + [len(strings[below[0]])] * (len(below) - 1)
        else:
            children = [below[k] for k in sorted(below)]
            ahead += [(c, depth) for c in reversed(children[1:])]
            ahead.append((children[0], shared))
    return order, prefix


def deep_shallow_sort(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of the strings, and the prefix each shares with the one before it."""
    n, depth = len(strings), SHALLOW_WORDS * 8
    heads = np.frombuffer(b"".join(s[:depth].ljust(depth, b"\0") for s in strings), ">u8").reshape(n, SHALLOW_WORDS)
    heads = heads.astype(np.uint64)
    order, group = np.arange(n), np.zeros(n, np.int64)  # group: the place of the first member of a tied group
    tied = np.arange(n)
    for k in range(SHALLOW_WORDS):
        word = heads[order[tied], k]
        by = np.lexsort((word, group[tied]))
        order[tied], word, own = order[tied][by], word[by], group[tied][by]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (word[1:] != word[:-1]) | (own[1:] != own[:-1])
        lead = np.flatnonzero(new)
        size = np.diff(np.append(lead, len(tied)))
        group[tied] = np.repeat(tied[lead], size)
        tied = tied[np.repeat(size > 1, size)]
        if not len(tied):
            break
    deep = np.full(n, -1)  # prefixes inside the groups that are still tied
    lead, size = np.unique(group[tied], return_counts=True)
    for a, b in zip(lead.tolist(), (lead + size).tolist(), strict=True):
        order[a:b], inner = blind_trie_order(strings, order[a:b].tolist())
        deep[a + 1:b] = inner[1:]
    prefix = np.zeros(n, np.int64)
    if n > 1:
        apart = heads[order[1:]] ^ heads[order[:-1]]
        first = (apart != 0).argmax(axis=1)
        word = apart[np.arange(n - 1), first]
        length = np.fromiter(map(len, strings), np.int64, n)[order]
        equal = sum((word < np.uint64(1 << (8 * b))).astype(np.int64) for b in range(1, 8))
        prefix[1:] = np.minimum(first * 8 + equal, np.minimum(length[1:], length[:-1]))
    prefix = np.where(deep >= 0, deep, prefix)
    return order, prefix


def _nearest(prefix: np.ndarray) -> np.ndarray:
    """The longest prefix that each sorted string shares with any other."""
    return np.maximum(prefix, np.append(prefix[1:], 0))


def byte_windows(window: int = WINDOW_BYTES) -> Units:
    """Passages of ``window`` bytes (at most 1,000); every occurrence is marked."""
    gram = GRAM_WORDS * 8

    def runs(data: np.ndarray, at: np.ndarray) -> Runs:
        if len(data) < window:
            return Runs(*(np.zeros(0, np.int64),) * 4, np.zeros(0, np.uint64))
        words = mix(np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64))
        n = len(data) - gram + 1
        h = words[:n].copy()
        for k in range(1, GRAM_WORDS):
            h *= np.uint64(0x9E3779B97F4A7C15)
            h += words[8 * k:8 * k + n]
        h = mix(h)
        place = window_minima(h, window - gram + 1)
        text, start, count = runs_of(place, at, window)
        return Runs(text, start - at[text], count, place[start] - start, h[place[start]])

    def edges(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        every = np.arange(len(data) + 1)
        return at[:-1], every[:-1], every[1:]

    def judge(rows: dict[str, np.ndarray], strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, anchor = rows["n"].astype(np.int64), rows["anchor"].astype(np.int64)
        texts = strings.to_pylist()
        total = len(texts)
        if total < 2:
            return (np.zeros(0, np.int64),) * 3
        after, shared_after = deep_shallow_sort([t[a:] for t, a in zip(texts, anchor.tolist(), strict=True)])
        before, shared_before = deep_shallow_sort([t[:a][::-1] for t, a in zip(texts, anchor.tolist(), strict=True)])
        place_after, place_before = np.argsort(after), np.argsort(before)
        most_after, most_before = _nearest(shared_after)[place_after], _nearest(shared_before)[place_before]
        # A window that starts r bytes before its anchor needs r equal bytes before it and the rest after it.
        low = np.maximum(anchor - n + 1, window - most_after)
        high = np.minimum(anchor, most_before)
        spans: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = 0
        for r in range(int(low.min()), int(high.max()) + 1):
            fit = np.flatnonzero((low <= r) & (r <= high))
            if len(fit) < 2:
                continue
            a = np.cumsum(shared_after < window - r)[place_after[fit]]
            b = np.cumsum(shared_before < r)[place_before[fit]]
            _, back, count = np.unique(a * (total + 1) + b, return_inverse=True, return_counts=True)
            found = fit[count[back] > 1]
            start = rows["start"][found] + anchor[found] - r
            spans.append((found, start, start + window))
            held += len(found)
            if held > HELD_WINDOWS:
                spans, held = [join_spans(*map(np.concatenate, zip(*spans, strict=True)))], 0
        if not spans:
            return (np.zeros(0, np.int64),) * 3
        return join_spans(*map(np.concatenate, zip(*spans, strict=True)))

    return Units(window, False, runs, edges, judge)


def drop_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else in the corpus.

    Keeps the columns of ``docs`` (of which doc_id and text must be there) and
    adds n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining bytes.  With ``whole_characters`` a character that a span would
    split stays.  Null, empty and short texts lose nothing; a null text has 0
    bytes.  See ``with_repeats`` for repeated rows and missing ids.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    others = {c: f"__{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", *new)}
    found = with_repeats(docs.select("doc_id", "text", *(F.col(c).alias(a) for c, a in others.items())),
                         byte_windows(window)).select("doc_id", "text", *others.values(), "repeats")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, at = buffer_of(part.column("text"))
                gone = covered(part.column("repeats"), at[:-1], len(data))
                if whole_characters and len(data):
                    head = np.flatnonzero((data & 0xC0) != 0x80)
                    whole = np.logical_and.reduceat(gone, head)
                    gone = np.repeat(whole, np.diff(np.append(head, len(data))))
                starts = gone.copy()
                starts[1:] &= ~gone[:-1]
                heads = at[:-1][np.diff(at) > 0]
                starts[heads] = gone[heads]
                kept = np.concatenate(([0], np.cumsum(~gone)))[at]
                spans = np.concatenate(([0], np.cumsum(starts)))[at]
                n = np.diff(at)
                rest = gather(data[~gone], kept[:-1], kept[1:])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(n), pa.array(n - np.diff(kept)), pa.array(np.diff(spans)),
                     rest.cast(pa.binary())], names=[*part.schema.names[:-1], *new])

    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in found.schema if f.name != "repeats")
    out = found.mapInArrow(strip, fields + "n_bytes long, n_removed long, n_spans long, kept binary")
    named = {"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "text": F.col("text"),
             **{c: F.col(a) for c, a in others.items()}}
    return out.select(*(named[c].alias(c) for c in docs.columns if c not in new), *new)


def run_suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes, removed bytes and runs, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                            F.sha2("kept", 256).alias("kept_sha256"))
