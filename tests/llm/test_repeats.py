"""Repeated passages against a brute-force search."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from aerolens.llm.repeats import with_repeats
from aerolens.llm.substrings import drop_repeated_words, word_windows
from aerolens.llm.suffixes import deep_shallow_sort, drop_repeated_bytes
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words_left(texts, k):
    seen, out = set(), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = [False] * len(words)
        for s in range(len(words) - k + 1):
            w = tuple(words[s:s + k])
            if w in seen:
                gone[s:s + k] = [True] * k
            seen.add(w)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return out


def test_repeated_words(docs, texts):
    got = {r[0]: tuple(r[1:]) for r in drop_repeated_words(docs).collect()}
    assert got == _words_left(texts, 20)


def test_crowded_minimisers_change_nothing(docs, texts):
    spans = with_repeats(docs.select("doc_id", "text"), word_windows(), max_group=2)
    plain = with_repeats(docs.select("doc_id", "text"), word_windows())

    def units(df):
        return {r.doc_id: {u for s in r.repeats or [] for u in range(s[0], s[1])} for r in df.collect()}

    assert units(spans) == units(plain)


def test_white_space_does_not_tell_crowded_copies_apart(spark):
    words = prose(21, 40).split()
    copies = [(i, gap.join(words)) for i, gap in enumerate((" ", "\n", "  ", "\t", " \n"))]
    docs = spark.createDataFrame(copies, "doc_id long, text string").repartition(3)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # windows of merged partitions are compared whatever their hashes
    try:
        rows = with_repeats(docs, word_windows(), max_group=2).collect()
    finally:
        spark.conf.unset(merging)
    got = {r.doc_id: {u for s in r.repeats or [] for u in range(s[0], s[1])} for r in rows}
    assert got == {0: set()} | {i: set(range(40)) for i in range(1, 5)}


def test_repeated_bytes(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(t[s:s + 400] for t in data.values() for s in range(len(t) - 399))
    got = {r.doc_id: r for r in drop_repeated_bytes(docs).collect()}
    assert set(got) == set(data)
    for i, t in data.items():
        gone = bytearray(len(t))
        for s in range(len(t) - 399):
            if count[t[s:s + 400]] > 1:
                gone[s:s + 400] = b"\1" * 400
        left = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(t), sum(gone), runs, left)


def test_whole_characters_stay_readable(docs):
    for r in drop_repeated_bytes(docs, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_exactly_repeated_rows_are_one_occurrence(spark, texts):
    twice = spark.createDataFrame([(1, texts[3]), (1, texts[3])], "doc_id long, text string")
    assert {r.n_removed for r in drop_repeated_bytes(twice).collect()} == {0}
    assert {r.n_removed for r in drop_repeated_words(twice).collect()} == {0}


def test_clashing_names_and_no_rows(docs, no_docs):
    named = docs.withColumnRenamed("lang", "key").withColumnRenamed("source", "repeats")
    out = drop_repeated_bytes(named)
    assert out.columns == [*named.columns, "n_bytes", "n_removed", "n_spans", "kept"]
    assert out.count() == docs.count()
    assert drop_repeated_bytes(no_docs).count() == drop_repeated_words(no_docs).count() == 0


def test_deep_shallow_sort():
    r = random.Random(3)
    for _ in range(60):
        strings = [bytes(r.choice(b"ab\0") for _ in range(r.randint(0, 90))) for _ in range(r.randint(1, 30))]
        strings += [b"x" * 70 + s for s in strings]
        order, prefix = deep_shallow_sort(strings)
        ordered = [strings[i] for i in order]
        assert ordered == sorted(strings)
        assert [len(os.path.commonprefix(p)) for p in zip(ordered, ordered[1:])] == prefix[1:].tolist()
