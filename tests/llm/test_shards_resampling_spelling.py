"""Sharding, target resampling and spelling variants against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from aerolens.llm import resampling, shards, spelling

TARGET = ["two words in one line", "here is a word", "changed one", None, ""]


def load(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


# --------------------------------------------------------------------------- sharding

def test_largest_sizes_go_to_the_least_loaded_shard():
    assert shards.place_longest_first([5, 9, 4, 4, 1], 2) == [1, 0, 1, 0, 1]
    assert shards.place_longest_first([], 3) == []


@pytest.mark.parametrize("units", [1000, 10])
def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark, docs, texts, units):
    r = random.Random(4)
    many = {1000 + i: "x" * r.randint(0, 400) + str(i % 700) for i in range(3000)}
    held = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(many.items()), "doc_id long, text string"))
    got = shards.deal_to_shards(held, 4, units).collect()
    known = texts | many
    assert {g.doc_id for g in got} == set(known) and len(got) == len(known)
    homes, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for g in got:
        text = (known[g.doc_id] or "").encode()
        assert (g.size, g.text_crc32) == (len(text) + 1, zlib.crc32(text))
        homes[text].add(g.shard)
        slots[g.shard].append(g.slot)
        loads[g.shard] += g.size
    assert all(len(s) == 1 for s in homes.values())
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest_rest = sum(loads.values()) / (4 * units) + 500
    assert max(loads.values()) <= max(min(loads.values()) + 2 * largest_rest, 200_000)


def test_sharding_repeated_rows_and_no_rows(spark, no_docs):
    again = load(spark, [(1, "same", 3)] * 50 + [(None, None, 4)] * 5, "doc_id long, text string, shard int")
    got = shards.deal_to_shards(again, 2).collect()
    assert sorted(g.slot for g in got if g.doc_id == 1) == list(range(50))
    assert len({g.shard for g in got if g.doc_id == 1}) == 1 and len(got) == 55
    assert shards.deal_to_shards(no_docs).count() == 0


# --------------------------------------------------------------------------- resampling

def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected_draw(texts, target, percent=25, buckets=10_000):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    corpus, wanted = (Counter(bucket(f) for t in held for f in features(t)[1]) for held in (texts.values(), target))
    all_s, all_t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((corpus[b] + 1) * all_t))) for b in corpus}
    out, ranked = {}, []
    for i, t in texts.items():
        words, runs = features(t)
        weight = sum(gain[bucket(f)] for f in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(runs), weight, score, None]
        if len(words) >= 20:
            ranked.append((-score, i))
    for place, (_, i) in enumerate(sorted(ranked)[:percent * len(ranked) // 100], 1):
        out[i][3] = place
    return out


@pytest.mark.parametrize("segment_rows", [20_000, 7])
def test_resampling_equals_a_plain_draw(spark, docs, texts, monkeypatch, segment_rows):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", segment_rows)
    monkeypatch.setattr(resampling, "SAMPLES_PER_SEGMENT", 4)
    target = load(spark, [(i, t) for i, t in enumerate(TARGET)], "item_id long, text string")
    for percent in (25, 100):
        got = resampling.resample_documents(docs, target, percent).collect()
        assert {g.doc_id: list(g)[1:] for g in got} == expected_draw(texts, TARGET, percent)


def test_long_texts_are_weighed_in_pieces(monkeypatch, texts):
    whole = list(resampling.run_buckets(texts[12].encode(), 1000, 3))
    assert len(whole) == 1
    cut = resampling.pieces
    monkeypatch.setattr(resampling, "pieces", lambda text, outside: cut(text, outside, 50))
    parts = list(resampling.run_buckets(texts[12].encode(), 1000, 3))
    assert len(parts) > 1000 and sum(n for n, _ in parts) == whole[0][0]
    assert sorted(b for _, found in parts for b in found) == sorted(whole[0][1])


def test_resampling_odd_rows(spark, docs, no_docs):
    text = "a b c d e f g h i j k l m n o p q r s t"
    rows = load(spark, [(None, text, 1)] * 4 + [(5, text, 1)] * 40, "doc_id long, text string, rank int")
    got = resampling.resample_documents(rows, rows.where("false")).collect()
    assert sorted(g.rank for g in got if g.rank) == list(range(1, 11)) and len(got) == 44
    assert all(g.score is None and g.rank is None for g in got if g.doc_id is None)
    assert resampling.resample_documents(no_docs, docs).count() == 0


# --------------------------------------------------------------------------- spelling variants

def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(texts, min_letters=7, ratio=10):
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if c >= 2 and len(w) >= min_letters}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = set()
    for w in n:
        end = w
        while form[end]:
            end = form[end]
        out.add((w, form[w], end, n[w], len(near[w]), n.get(form[w])))
    return out


def misspelt_corpus():
    r = random.Random(9)
    base = ["".join(r.choice("aabeno") for _ in range(r.randint(7, 12))) for _ in range(40)] + ["Überraschung", "aaaaaaaaaa"]
    words = ["journeying"] * 400 + ["journeyng"] * 30 + ["jurneyng"] * 3 + ["jurneynq"] * 2  # a chain of forms
    for word in base:
        words += [word] * r.choice([3, 40, 500])
        for _ in range(12):
            at = r.randrange(len(word))
            other = r.choice([word[:at] + word[at + 1:], word[:at] + r.choice("abé") + word[at:],
                              word[:at] + r.choice("xé") + word[at + 1:]])
            words += [other] * r.choice([1, 2, 5, 40])
    r.shuffle(words)
    return [" ".join(words[i:i + 50]) + "." for i in range(0, len(words), 50)] + [None, "", "1234 -- short"]


@pytest.mark.parametrize("block", [4096, 8])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    """Small blocks split crowded halves, without changing any result."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    held = misspelt_corpus()
    got = spelling.group_variants(load(spark, [(t, 1) for t in held], "text string, n int")).collect()
    assert len(got) > 200 and {tuple(g) for g in got} == expected_variants(held) and len(got) == len(set(got))
    assert any(g.root != g.form for g in got if g.form)


def test_index_finds_every_single_edit():
    words = ["abcdefg", "abcdefgh", "bcdefg", "abxdefg", "abcdefgx", "xyzxyz", "abcdegf"]
    index = spelling.PositionIndex(words)
    for word in [*words, "éabcdefg"]:
        _, found = index.near(spelling._letters([word])[0])
        assert {words[i] for i in found} == {v for v in words if one_apart(word, v)}


def test_no_variants_without_texts(spark, no_docs):
    assert spelling.group_variants(no_docs).count() == 0
