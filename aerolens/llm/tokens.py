"""Token counts of whole texts.

Many tokenizers drop white space and never join what it parts; ``Encoder``
finds out by trying.  For these a text is split at safe boundaries (white
space, and the change from a letter to punctuation) and each distinct piece of
a batch is encoded once.  Other tokenizers get the whole texts.  Batches hold a
set number of bytes, so memory does not depend on the lengths of the texts, and
only lengths go back to Spark.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.text import buffer_of, slices, split_words

CONTEXT_TOKENS = 2048
REMEMBERED_BYTES = 64 << 20
PIECE_BYTES = 150  # what a remembered piece takes besides its text

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_TRIALS = ["It's a trial, isn't it?", "don't; we'll (see) 12,5% of x=y!", "Über-große Wörter... l'été: «là»", "a\n\nb\t c"]


class Encoder:
    """Encodes texts with the file of a public tokenizer: ``.json`` or ``.model``."""

    def __init__(self, path: str):
        self._forget()
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.special: list[bytes] = []
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            library = Tokenizer.from_file(path)
            library.no_truncation()
            library.no_padding()
            self.encode = lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
            self.special = [t.content.encode() for t in library.get_added_tokens_decoder().values()]
        self.by_piece = all(self._joined(t, fold=False) == list(self.encode([t])[0]) for t in _TRIALS)
        self.folds = self.by_piece and all(self._joined(t, fold=True) == list(self.encode([t])[0]) for t in _TRIALS)

    def _joined(self, text: str, fold: bool) -> list[int]:
        pieces, _ = self._pieces(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]), fold, True)
        distinct = [list(x) for x in self.encode([p.decode() for p in pieces.distinct.to_pylist()])]
        return [i for c in pieces.codes for i in distinct[c]]

    @staticmethod
    def _pieces(data: np.ndarray, at: np.ndarray, fold: bool, cut: bool):
        before = None
        if cut:
            before = np.zeros(len(data), dtype=bool)
            before[1:] = _LETTER[data[:-1]] & _MARK[data[1:]]
        if fold:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        return split_words(data, at, before), data

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}  # a piece's number
        self.size = 0
        self.held, self.ends = array("i"), array("q", [0])  # all pieces' ids, and where each piece's end

    def _learn(self, ids: list[list[int]]) -> None:
        start = self.ends[-1]
        self.held.extend(chain.from_iterable(ids))
        self.ends.extend(start + end for end in accumulate(map(len, ids)))

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts as numbers of pieces, the bounds of each text's pieces, and all ids with each piece's bounds."""
        data, at = buffer_of(texts)
        held = data.tobytes() if self.special else b""
        named = any(s in held for s in self.special)
        if not self.by_piece or named and any(len(s.split()) > 1 for s in self.special):
            ids = self.encode([t or "" for t in texts.to_pylist()])
            ends = np.concatenate(([0], np.cumsum(list(map(len, ids))))).astype(np.int64)
            codes, at, flat = np.arange(len(ids)), np.arange(len(ids) + 1), np.fromiter(chain.from_iterable(ids), np.int32)
            return codes, at, flat, ends
        words, _ = self._pieces(data, at, self.folds and not named, not named)
        distinct, at = words.distinct.to_pylist(), words.at
        new = [p for p in distinct if p not in self.known]
        if self.size > REMEMBERED_BYTES:
            self._forget()
            new = distinct
        self.size += sum(map(len, new)) + PIECE_BYTES * len(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self._learn(self.encode([p.decode() for p in new]))
        codes = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.codes]
        return codes, at, np.array(self.held, np.int32), np.array(self.ends)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        codes, at, _, ends = self.pieces(texts)
        total = np.concatenate(([0], np.cumsum(np.diff(ends)[codes])))
        return total[at[1:]] - total[at[:-1]]

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, each text followed by ``end_id``, and the bounds of each text's ids."""
        codes, at, held, ends = self.pieces(texts)
        codes = np.insert(codes, at[1:], len(ends) - 1)  # the end id, as one more piece
        held, ends = np.append(held, np.int32(end_id)), np.append(ends, ends[-1] + 1)
        sizes = np.diff(ends)[codes]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        return held[np.arange(bounds[-1]) + np.repeat(ends[codes] - bounds[:-1], sizes)], \
            bounds[at + np.arange(len(at))]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and file; it remembers the pieces it has seen."""
    return Encoder(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS,
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Count the bytes and tokens of every text and mark those longer than ``limit`` tokens.

    Returns the columns in ``keep`` and n_bytes, n_tokens, over_limit.  A null or
    empty text has 0 of both.  Every row is counted, repeated ones too; other
    columns are not read.
    """
    kept = docs.select(*keep, F.col("text").cast("string").alias("__text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                texts = part.column("__text")
                n = encoder(tokenizer).counts(texts)
                sizes = np.diff(buffer_of(texts)[1])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in keep), pa.array(sizes), pa.array(n), pa.array(n > limit)],
                    names=[*keep, "n_bytes", "n_tokens", "over_limit"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema if f.name != "__text")
    return kept.mapInArrow(count, fields + "n_bytes long, n_tokens long, over_limit boolean")


def default_tokenizer() -> str:
    """The word-level file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to see what fits a context window before encoding anything."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
