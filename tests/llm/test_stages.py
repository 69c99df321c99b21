"""Stages of the corpus pipeline, and quality counts against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from aerolens.llm.quality import judge_documents
from tests.llm.conftest import prose


def test_quality_counts_equal_brute_force(docs, texts):
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_a_phrase_fails_short_lines_only(spark):
    long = prose(61, 40) + " see our privacy policy " + prose(62, 40)
    docs = spark.createDataFrame([(1, long), (2, "\n".join([prose(63, 12), "Read the privacy policy", "All rights reserved 2020"]))],
                                 "doc_id long, text string")
    got = {r.doc_id: r.n_words - r.n_kept_words for r in judge_documents(docs).collect()}
    assert got == {1: 0, 2: 8}
