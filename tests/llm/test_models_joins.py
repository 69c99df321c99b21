"""Similar documents, nearest vectors, languages and mixing, each against a plain computation."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerolens.llm.components import connected_components, tie_to_least
from aerolens.llm.jaccard import LEVEL_BITS, PACKED_BYTES, join_similar, pack_keys, unpack_keys
from aerolens.llm.language import identify_languages, train_language_model
from aerolens.llm.marks import split_by_marks
from aerolens.llm.mixing import estimated_tokens, leaf_budgets, mix_sources
from aerolens.llm.nearest import top_products


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_documents(spark, no_docs, words, percent):
    r = random.Random(5)
    texts = {}
    for group in range(6):
        base = [r.choice("abcdefghijklmnop") + str(r.randint(0, 40)) for _ in range(r.choice([4, 12, 40, 150]))]
        for _ in range(12):
            own = list(base)
            for _ in range(r.randint(0, 4)):
                own[r.randrange(len(own))] = "x" + str(r.randint(0, 9))
            texts[len(texts)] = " ".join(own)
    texts |= {900: None, 901: "", 902: "Short One", 903: "short one"}
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and least[a] > least[b]:
                    least[a], changed = least[b], True
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in join_similar(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in sets}
    assert join_similar(no_docs).count() == 0


def test_packed_keys_agree_where_the_keys_do():
    numbers = np.random.default_rng(3)
    key = numbers.integers(0, 1 << 64, 5000, np.uint64)
    key[3000:] = key[:2000]
    node, level = numbers.integers(0, 1 << 40, 5000, np.uint64), (key % np.uint64(70)).astype(np.int64)
    packs = defaultdict(list)
    for half in (slice(0, 3000), slice(3000, 5000)):
        for of, pack in zip(*pack_keys(key[half], node[half], level[half], 6), strict=True):
            packs[of].append(pack)
    assert sum(len(p) for held in packs.values() for p in held) == 5000 * 2 * PACKED_BYTES
    met, want = defaultdict(set), defaultdict(set)
    for of, held in packs.items():
        for k, n, x in zip(*(a.tolist() for a in unpack_keys(held)), strict=True):
            assert k % (1 << LEVEL_BITS) == x
            met[of, k].add((n, x))
    for k, n, x in zip(key.tolist(), node.tolist(), level.tolist(), strict=True):
        want[k].add((n, x))
    assert sorted(map(sorted, met.values())) == sorted(map(sorted, want.values()))
    assert [len(x) for x in pack_keys(key[:0], node[:0], level[:0], 6)] == [0, 0]


def test_rows_without_a_mark_are_not_shuffled(spark, capsys):
    rows = spark.range(2000).selectExpr("if(id = 7, null, id) doc_id", "repeat('x', 50) text")
    ids = spark.range(0, 2000, 100).withColumnRenamed("id", "doc_id")
    marked, unmarked = split_by_marks(rows, ids, "doc_id")
    kept = [{r.doc_id for r in side.collect()} for side in (marked, unmarked)]
    assert kept[0] >= set(range(0, 2000, 100)) and len(kept[0]) < 30
    assert kept[0] | kept[1] == {None, *range(2000)} - {7} and not kept[0] & kept[1]
    unmarked.explain()
    assert "SortMergeJoin" not in (plan := capsys.readouterr().out) and "BroadcastHashJoin" in plan


def test_batches_of_edges_become_stars():
    numbers = np.random.default_rng(1)
    for n in [0, *numbers.integers(1, 60, 50)]:
        edges = np.column_stack((numbers.integers(-30, 30, (n, 2)), numbers.integers(0, 3, n)))
        least = {(level, node): (level, node) for a, b, level in edges.tolist() for node in (a, b)}
        for _ in least:
            for a, b, level in edges.tolist():
                least[level, a] = least[level, b] = min(least[level, a], least[level, b])
        stars = {(level, node): (level, root) for root, node, level in tie_to_least(edges).tolist()}
        assert stars == {node: root for node, root in least.items() if node != root}


def test_components_of_each_level(spark):
    numbers = np.random.default_rng(2)
    chain = numbers.permutation(200) + 1000
    edges = [*zip(chain[:-1], chain[1:], strict=True)] + [(2000, k) for k in range(2001, 2100)] + [(7, 7)]
    edges = [(int(a), int(b), 0) for a, b in edges] + numbers.integers(0, 60, (50, 3)).clip(max=[60, 60, 1]).tolist()
    least = {(node, level): node for a, b, level in edges if a != b for node in (a, b)}
    for _ in least:
        for a, b, level in edges:
            if a != b:
                least[a, level] = least[b, level] = min(least[a, level], least[b, level])
    got = connected_components(spark.createDataFrame(edges, "a long, b long, level long")).collect()
    assert len(got) == len(least) and {(r.node, r.level): r.component for r in got} == least


def test_nearest_vectors(spark):
    r = random.Random(7)
    rows = [(i, [r.choice([-1.0, 0.0, 0.5, r.uniform(-1, 1)]) for _ in range(8)], "extra") for i in range(700)]
    rows += [(1000, None, ""), (1001, [math.nan] * 8, ""), (1002, [None] * 8, ""), (1003, [math.inf] * 8, ""),
             (1050, [1.0, 2.0], ""), (None, [1.0] * 8, ""), rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    held = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows[:700]}
    want = []
    for q in range(0, 700, 50):
        best = sorted((-sum(a * b for a, b in zip(held[q], v, strict=True)), i) for i, v in held.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_products(df, F.col("vec_id") % 50 == 0).collect())) == want
    assert top_products(df.limit(0), F.lit(True)).count() == 0
    with pytest.raises((Py4JJavaError, PySparkException), match="vector component"):
        top_products(spark.createDataFrame([(1, [2.0 ** 20])], "vec_id long, embedding array<double>"), F.lit(True)).collect()


def test_languages_on_unseen_texts(spark, docs, no_docs):
    r = random.Random(9)
    kinds = {"xx": "the and of with that is".split(), "yy": "der und nicht eine zu für".split()}
    rows = [(k, " ".join(r.choice(w) for _ in range(40))) for k, w in kinds.items() for _ in range(60)]
    model = train_language_model(spark.createDataFrame(rows, "lang string, text string"))
    unseen = [(k, " ".join(r.choice(w) for _ in range(15))) for k, w in kinds.items() for _ in range(20)]
    out = identify_languages(spark.createDataFrame([*unseen, ("und", None), ("und", ""), ("und", "12 $ 34")],
                                                   "lang string, text string"), model).collect()
    assert all(x.lang_pred == x.lang and 0 <= x.score <= 1 for x in out)
    assert identify_languages(docs, train_language_model(no_docs)).where("lang_pred != 'und'").count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "z", "4", 1000)],
                                   "d string, l string, s string, tokens long")
    out = leaf_budgets(leaves, ["d", "l", "s"], 800.0, {(k,): 1 for k in "ab"} | {("a", k): 1 for k in "xy"}
                       | {("a", "x", k): 1 for k in "12"}, max_epochs=1)
    got = {r.s: r.budget for r in out.collect()}
    assert got == pytest.approx({"1": 10, "2": 190, "3": 200, "4": 400})


def test_mixing_fills_budgets_with_whole_epochs_and_a_prefix(spark, no_docs):
    rows = [(i, "abcd" * (1 + i % 5), "en" if i % 3 else None, "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("budget", F.lit(1))
    total = docs.agg(F.sum(estimated_tokens())).first()[0]
    out = mix_sources(docs).select("doc_id", "mix_epoch", "budget", estimated_tokens().alias("n")).collect()
    assert 0.98 * total <= sum(r.n for r in out) <= total
    epochs = defaultdict(set)
    for r in out:
        assert r.mix_epoch not in epochs[r.doc_id]
        epochs[r.doc_id].add(r.mix_epoch)
    assert all(e == set(range(len(e))) for e in epochs.values())
    assert mix_sources(no_docs).count() == 0


def test_query_blocks_are_not_broadcast(spark, capsys):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(100)], "vec_id long, embedding array<double>")
    found = top_products(vectors, F.col("vec_id") % 50 == 0, k=2)
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    assert [tuple(r)[:3] for r in found.where("query_id = 50").orderBy("rank").collect()] == [(50, 1, 99), (50, 2, 98)]
