"""Line-first quality rules.

Every line is judged on its own: a line without letters, of symbols, of
navigation or of known boilerplate fails, and so does a line that repeats an
earlier one.  Failed lines go, and a document that loses too large a share of
its words with them is rejected.  Rules use counts that do not depend on the
language, so that clean prose of any kind stays.  For scripts written without
spaces, such as Chinese or Thai, a second verdict counts every letter as a word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.text import Words, buffer_of, mix, run_hashes, slices, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LOST_SHARE = 0.5
PHRASE_SHARE = 0.2  # of a line's bytes; a long line may name a privacy policy
REPEAT_WINDOW = 5
REPEAT_LETTERS = 10  # likewise in scripts without spaces, whose words have about two letters

# Phrases of web pages that are not part of the prose, matched in lower case.
BOILERPLATE = re.compile(
    rb"accept (all )?cookies|uses? cookies|cookie policy|privacy policy|terms of (use|service)|all rights reserved"
    rb"|javascript is (disabled|required)|enable javascript|sign up for our newsletter|subscribe to our newsletter"
    rb"|click here to|skip to (main )?content|back to top|share (this )?on (facebook|twitter)|lorem ipsum")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
LETTER, MARK, UNSPACED = 1, 2, 3  # a mark, such as an accent or a vowel sign, belongs to the letter before it
# Thai, Lao and Tibetan; Burmese; Khmer; kana; Han.
_UNSPACED_RANGES = ((0x0E00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x31F0, 0x3200),
                    (0x3400, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFF9E), (0x20000, 0x32400))
_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[[*b".!?:;,\"')]", *range(0x80, 0xC0)]] = True
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words",
           "n_units", "n_repeat_units", "n_kept_units")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    kinds = np.fromiter(("LM".find(unicodedata.category(chr(c))[0]) + 1 for c in range(0x110000)), np.int8, 0x110000)
    for a, b in _UNSPACED_RANGES:
        kinds[a:b][kinds[a:b] == LETTER] = UNSPACED
    return kinds


def _kinds_of(data: np.ndarray) -> np.ndarray:
    """The kind of the character that begins at each byte, 0 for other characters and inside of them."""
    kinds = _kinds()
    out = kinds[np.where(data < 0x80, data, 0)]
    lead = np.flatnonzero(data >= 0xC0)
    first = data[lead].astype(np.int64)
    more = 1 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x3F >> more)
    for k in (1, 2, 3):
        has = more >= k
        code[has] = code[has] << 6 | data[np.minimum(lead[has] + k, len(data) - 1)] & 0x3F
    out[lead] = kinds[np.minimum(code, 0x10FFFF)]
    return out


def _repeated(words: Words, window: int) -> np.ndarray:
    """The number of words of each text in windows that it holds twice or more."""
    h = run_hashes(words.hashes(), window)
    text = words.text_of()
    inside = text[:len(h)] == text[window - 1:] if len(h) else np.zeros(0, bool)
    _, back, n = np.unique((h ^ mix(text[:len(h)].astype(np.uint64)))[inside], return_inverse=True, return_counts=True)
    edge = np.zeros(len(text) + 1, np.int64)
    twice = np.flatnonzero(inside)[n[back] > 1]
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + window, -1)
    return _between(np.cumsum(edge[:-1]) > 0, words.at)


def _between(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[at[1:]] - total[at[:-1]]


def _measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text, then every line's first byte, last byte and verdict."""
    data, at = buffer_of(texts)
    words = split_words(data, at)
    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, words.starts, 1)
    np.add.at(in_word, words.ends, -1)
    solid = np.cumsum(in_word[:-1]).astype(bool)
    begins = (data & 0xC0) != 0x80
    out = {"n_words": np.diff(words.at), "word_chars": _between(solid & begins, at),
           "n_symbols": _between(_SYMBOL[data], at), "n_repeat_words": _repeated(words, REPEAT_WINDOW)}

    # Units are words, and single letters in scripts without spaces.
    kinds = _kinds_of(data)
    unspaced = kinds == UNSPACED
    units = split_words(data, at, unspaced) if unspaced.any() else words
    out["n_units"] = np.diff(units.at)
    out["n_repeat_units"] = out["n_repeat_words"] if units is words else np.where(
        _between(unspaced, at) > 0, _repeated(units, REPEAT_LETTERS), out["n_repeat_words"])

    # Lines end at a line feed or with their text.
    feed = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate((at[:-1][np.diff(at) > 0], feed + 1)))
    begin = begin[begin < len(data)]
    bound = np.append(begin, len(data))
    owner = np.searchsorted(at, begin, side="right") - 1
    size = np.diff(bound) - _between(data == 10, bound)
    lines = pa.Array.from_buffers(pa.large_binary(), len(begin), [
        None, pa.py_buffer(np.concatenate(([0], np.cumsum(size)))), pa.py_buffer(data[data != 10])]).dictionary_encode()
    n_words = np.diff(np.searchsorted(words.starts, bound))
    full = np.flatnonzero(n_words > 0)
    key = owner[full] * (len(lines.dictionary) + 1) + lines.indices.to_numpy()[full]
    again = np.zeros(len(begin), dtype=bool)
    again[full] = True
    again[full[np.unique(key, return_index=True)[1]]] = False
    out["n_dup_lines"] = np.bincount(owner[again], minlength=len(texts))

    symbols = _between(_SYMBOL[data], bound)
    pipes = _between(data == ord("|"), bound)
    letters = _between((kinds == LETTER) | unspaced, bound)
    signs = _between(begins & (data != 10) & (kinds != MARK), bound)
    n_units = np.diff(np.searchsorted(units.starts, bound))
    last = np.zeros(len(begin), dtype=bool)
    last[full] = _CLOSING[data[words.ends[np.searchsorted(words.starts, bound[1:])[full] - 1] - 1]]
    hits = np.array([m.span() for m in BOILERPLATE.finditer(data.tobytes().lower())], np.int64).reshape(-1, 2)
    phrases = np.bincount(np.searchsorted(begin, hits[:, 0], side="right") - 1, hits[:, 1] - hits[:, 0], len(begin))
    phrase = (phrases > 0) & (phrases >= PHRASE_SHARE * size)
    navigation = (pipes >= 2) & ((pipes * 4 >= n_units) | ~last)
    failed = again | (letters * 2 < np.maximum(signs, size > 0)) | (symbols * 2 > n_units) | navigation | phrase
    for name, n in (("n_kept_words", n_words), ("n_kept_units", n_units)):
        out[name] = np.bincount(owner, np.where(failed, 0, n), len(texts)).astype(np.int64)
    return out, begin, bound[1:], failed


def clean_lines(text: str | None) -> str:
    """The text without its failed lines."""
    data = (text or "").encode()
    _, begin, end, failed = _measure(pa.array([data], pa.large_binary()))
    return b"".join(data[a:b] for a, b, bad in zip(begin, end, failed, strict=True) if not bad).decode()


def judge_documents(docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Measure every text and say whether it stays.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_kept_words, the words on the lines that pass, and readable.
    ``base_failed`` marks fewer than 10 words or over 20 % of words in repeated
    five-word windows; ``kept`` is never true with it.  ``readable`` is the verdict for
    corpora in scripts without spaces: it applies the same limits, but counts each
    letter of such a script as a word.  A null or empty text has zeros and fails both.
    Repeated rows are judged alike, and other columns are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                m = _measure(part.column("text"))[0]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(m[k].astype(np.int64)) for k in _FIELDS)],
                    names=["doc_id", *_FIELDS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        judge, f"doc_id {kind}, " + ", ".join(f"{k} long" for k in _FIELDS))

    def fails(n: str, repeated: str) -> F.Column:
        return (F.col(n) < MIN_WORDS) | (100 * F.col(repeated) > MAX_REPEAT_PERCENT * F.col(n))

    def whole(kept: str, n: str) -> F.Column:
        return F.col(kept) >= (1 - max_lost_share) * F.col(n)

    failed = fails("n_words", "n_repeat_words")
    return measured.select("doc_id", *_FIELDS[:5], failed.alias("base_failed"),
                           (~failed & whole("n_kept_words", "n_words")).alias("kept"), "n_kept_words",
                           (~fails("n_units", "n_repeat_units") & whole("n_kept_units", "n_units")).alias("readable"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
