"""Token counts, token files, packing and quality rules on odd texts."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import pytest

from aerolens.llm.packing import pack_documents, pack_texts
from aerolens.llm.quality import clean_lines, judge_documents
from aerolens.llm.tokenfiles import checksums, read_token_files, write_token_files
from aerolens.llm.tokens import count_tokens


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer)
    return {i: own.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_counts_equal_the_library(docs, texts, ids, tokenizer):
    got = {r.doc_id: tuple(r)[1:] for r in count_tokens(docs, tokenizer).collect()}
    assert got == {i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in texts.items()}


def test_other_tokenizers_get_whole_texts(docs, texts, tokenizer):
    import sentencepiece

    path = tokenizer.replace("word_bpe_49k.json", "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert got == {i: len(own.encode(t or "")) for i, t in texts.items()}


def test_files_round_trip(spark, docs, ids, tokenizer, scratch, no_docs):
    write_token_files(docs, f"{scratch}/ids", tokenizer)
    start = 0
    for r in checksums(read_token_files(spark, f"{scratch}/ids")).orderBy("doc_id").collect():
        own = [*ids[r.doc_id], 2]
        assert tuple(r)[1:] == (start, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own)))
        start += len(own)
    write_token_files(no_docs, f"{scratch}/none", tokenizer)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_keeps_all_tokens_and_conflicts(docs, ids, texts, tokenizer, no_docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    bins, held = defaultdict(list), defaultdict(int)
    for r in pack_texts(docs, tokenizer, capacity=512).collect():
        bins[r.bin_id].append(r)
        held[r.doc_id] += r.n_tokens
    assert held == {i: len(x) + 1 for i, x in ids.items()}
    for rows in bins.values():
        assert sum(r.n_tokens for r in rows) <= 512
        assert len({source[r.doc_id] for r in rows}) == len({texts[r.doc_id] for r in rows}) == len(rows)
    assert pack_texts(no_docs, tokenizer).count() == 0


def test_the_tightest_compatible_bin_is_taken(spark):
    rows = [(1, "a", 59), (2, "b", 69), (3, "b", 29), (4, "c", 29)]
    out = pack_documents(spark.createDataFrame([(i, s, i, n) for i, s, n in rows],
                                               "doc_id long, source string, cluster long, n_tokens long"), 100)
    bins = {r.doc_id: r.bin_id for r in out.collect()}
    assert bins[3] == bins[1] and bins[4] == bins[2]  # 2 is fuller, but holds the source of 3


def test_rules(docs, no_docs, texts):
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert got[0].kept and got[4].kept and got[12].kept
    assert not any(got[i].kept for i in (5, 6, 7, 8, 9, 10, 14))
    assert (got[10].n_words, got[10].n_dup_lines, got[10].n_repeat_words) == (360, 119, 360)
    assert (got[5].n_words, got[5].word_chars, got[5].base_failed) == (0, 0, True)
    assert got[11].word_chars == 60 * 10 and judge_documents(no_docs).count() == 0


def test_failed_lines_go():
    text = "A plain sentence of prose stays here.\nHome | News | Contact\nWe use cookies on this site.\n### $$$ %%%"
    assert clean_lines(text) == "A plain sentence of prose stays here.\n"
    assert clean_lines(None) == ""


def test_clean_prose_of_any_script_stays(spark):
    prose = {
        "Cyrillic": "Утром мы вышли из дома и пошли к реке, потому что погода была хорошая.\nВечером все вернулись домой.",
        "Greek": "Το πρωί βγήκαμε από το σπίτι και πήγαμε στο ποτάμι, γιατί ο καιρός ήταν καλός.",
        "Devanagari": "सुबह हम घर से निकले और नदी की ओर चले गए क्योंकि मौसम बहुत अच्छा था।",
        "Chinese": "早上我们离开家去河边散步，因为天气很好。\n今年来这里的人比去年多了5%，大家都很高兴。",
        "Thai": "ตอนเช้าเราออกจากบ้านไปเดินเล่นที่แม่น้ำเพราะอากาศดีมาก",
    }
    junk = {"emoji": "❤️ " * 3 + "★ ☆ ♥ → ← ↑ ↓ ✓ ✗ ●", "laughter": "哈" * 300, "short": "你好"}
    docs = spark.createDataFrame(list((prose | junk).items()), "doc_id string, text string")
    assert {r.doc_id for r in judge_documents(docs).where("readable").collect()} == set(prose)
    assert all(clean_lines(t) == t for t in prose.values())
