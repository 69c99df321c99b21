"""Small documents with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioubdklmnrst") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    base, passage = prose(1, 300), prose(2, 120)
    words = base.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    out = {0: base, 1: near, 2: base, 3: prose(3, 90) + " " + passage, 4: passage + "\n" + prose(4, 200),
           5: None, 6: "", 7: "word", 8: "Two words", 9: " \t\n ", 10: "one line here.\n" * 120,
           11: "Ünï çödé — 漢字 " * 60, 12: prose(5, 30_000), 13: "<|endoftext|> it's, isn't it?", 14: "a" * 3000}
    return out | {100 + i: base for i in range(20)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i == 4 else "en", None if i % 7 == 3 else f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    from aerolens.llm.tokens import default_tokenizer

    return default_tokenizer()
