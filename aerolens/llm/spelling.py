"""Group spelling variants of the words of a corpus.

Two words are near if one letter, added, dropped or replaced, turns one into the
other.  Such words share their first or their last half, so words meet by halves,
a crowded half in blocks of bounded size.  Where they meet, a bit-sliced
position index finds the near ones: for each position and letter it holds the
set of words with that letter there, as bits.  Reading a word letter by letter,
four sets are kept for all indexed words at once: those that agree so far, and
those that agree but for one replaced, added or dropped letter, the latter two
looked up one position on or back.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.text import pieces, slices
from aerolens.workspace import new_run_dir

LETTERS = "a-zÀ-ÿ"
BETWEEN = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
MIN_LETTERS = 7
MIN_COUNT = 2
MIN_RATIO = 10
BLOCK_WORDS = 4096
INDEXED_WORDS = 1024
BLOCK_LETTERS = 1 << 20
QUERIES = 512
REMEMBERED_POSITIONS = 64
COUNTED_WORDS = 200_000


def count_words(texts: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often each run of Latin letters, A-Z lower-cased, occurs in all texts: (word, n)."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                held = b"\n".join(t for t in part.column("text").cast(pa.binary()).to_pylist() if t)
                for piece in pieces(held.lower(), BETWEEN):
                    seen.update(word.findall(piece.decode(errors="replace")))
                if len(seen) > COUNTED_WORDS:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    return (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row of code points per word, filled up with zeros, and the lengths of the words."""
    held = np.array(words, dtype=str)
    return held.view(np.uint32).reshape(len(words), -1), np.array(list(map(len, words)))


class PositionIndex:
    """The words of a block as sets of bits, one for each position and letter."""

    def __init__(self, words: list[str]):
        self.letters, self.lengths = _letters(words)
        self.known = np.unique(self.letters)
        self.of_length = {n: self._pack(self.lengths == n) for n in np.unique(self.lengths).tolist()}
        self.none = self._pack(np.zeros(len(words), bool))
        self._sets: dict[int, np.ndarray] = {}

    @staticmethod
    def _pack(flags: np.ndarray) -> np.ndarray:
        fill = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
        return np.packbits(np.pad(flags, fill), axis=-1, bitorder="little").view(np.uint64)

    def _at(self, position: int) -> np.ndarray:
        """The set for each known letter at a position, and an empty one for all others."""
        if position not in self._sets:
            if len(self._sets) > REMEMBERED_POSITIONS:
                self._sets.clear()
            held = np.zeros((len(self.known) + 1, len(self.lengths)), bool)
            if 0 <= position < self.letters.shape[1]:
                held[:-1] = self.letters[:, position] == self.known[:, None]
            self._sets[position] = self._pack(held)
        return self._sets[position]

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, indexed word) one edit apart; all ``words`` have one length."""
        size = words.shape[1]
        code = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        code = np.where(self.known[code] == words, code, len(self.known))
        same = np.full((len(words), len(self.none)), ~np.uint64(0))
        replaced, added, dropped = (np.zeros_like(same) for _ in range(3))
        back, here, on = self._at(-1), self._at(0), self._at(1)
        for i in range(size):
            c = code[:, i]
            match = here[c]
            dropped = dropped & back[c] | same
            added = (added | same) & on[c]
            replaced = replaced & match | same & ~match
            same = same & match
            back, here, on = here, on, self._at(i + 2)
        found = (replaced & self.of_length.get(size, self.none) | dropped & self.of_length.get(size - 1, self.none)
                 | (added | same) & self.of_length.get(size + 1, self.none))
        row, cell = np.nonzero(found)
        which, bit = np.nonzero(np.unpackbits(found[row, cell].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return row[which], cell[which] * 64 + bit


class _Block:
    """Words that meet by halves: those at home are indexed, visiting ones are only looked up."""

    def __init__(self):
        self.home: list[list] = []
        self.visiting: list[list] = []
        self.index: PositionIndex | None = None

    def full(self) -> bool:
        return len(self.home) >= INDEXED_WORDS or len(self.home) * len(self.home[-1][0]) >= BLOCK_LETTERS

    def look_up(self, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        """The number of near words and the most frequent one for each row that has any in this block.

        A pair counts where its shorter word's halves were taken, and by the last
        half only if the first halves differ.
        """
        if self.index is None:
            self.index = PositionIndex([r[0] for r in self.home])
            self.n, self.short, self.side = (np.array([r[k] for r in self.home]) for k in (1, 2, 3))
            place = sorted(range(len(self.home)), key=lambda i: self.home[i][0])
            self.place = np.empty(len(place), np.int64)
            self.place[place] = np.arange(len(place))
        index = self.index
        rows = sorted(rows, key=lambda r: len(r[0]))
        letters, lengths = _letters([r[0] for r in rows])
        short, side = (np.array([r[k] for r in rows]) for k in (2, 3))
        cuts = np.flatnonzero(np.diff(lengths, prepend=0, append=0))
        for first, last in zip(cuts[:-1], cuts[1:]):
            size = int(lengths[first])
            for begin in range(first, last, QUERIES):
                words = letters[begin:min(begin + QUERIES, last), :size]
                a, b = index.near(words)
                q = a + begin
                ok = (short[q] == self.short[b]) & (side[q] == self.side[b])
                ok &= np.minimum(size, index.lengths[b]) == short[q]
                a, b, q = a[ok], b[ok], q[ok]
                width = min(size, index.letters.shape[1])
                differ = (words[a, :width] != index.letters[b, :width]) & (np.arange(width) < (short[q] // 2)[:, None])
                ok = differ.any(axis=1) == (side[q] == 1)
                b, q = b[ok], q[ok]
                order = np.lexsort((self.place[b], -self.n[b], q))
                at, start, count = np.unique(q[order], return_index=True, return_counts=True)
                best = b[order][start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[i][0] for i in at], pa.string()), pa.array(count.astype(np.int64)),
                     pa.array([self.home[i][0] for i in best], pa.string()), pa.array(self.n[best].astype(np.int64))],
                    names=["word", "n_near", "near", "near_n"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up sorted rows (half, part, visiting, word, n, short, side), the home rows of each part first.

    Several small halves are indexed together; of a crowded one only a part's home
    rows and a few thousand visiting ones are held at a time.
    """
    block, group, visited, last = _Block(), [], False, (None, None)
    for batch in batches:
        columns = [c.to_pylist() if pa.types.is_string(c.type) else c.to_numpy(zero_copy_only=False).tolist()
                   for c in batch.columns]
        for half, part, visiting, *row in zip(*columns, strict=True):
            if (half, part) != last:
                if not visited and len(group) > 1:
                    block.home += group
                if block.home and (visited or half == last[0] or block.full()):
                    yield from block.look_up(block.home + block.visiting)
                    block = _Block()
                group, visited, last = [], False, (half, part)
            if not visiting:
                group.append(row)
            elif group:
                if not visited:
                    block.home += group
                    visited = True
                block.visiting.append(row)
                if len(block.visiting) >= BLOCK_WORDS:
                    yield from block.look_up(block.visiting)
                    block.visiting = []
    if not visited and len(group) > 1:
        block.home += group
    if block.home:
        yield from block.look_up(block.home + block.visiting)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with near ones: word, n_near, and the most frequent near word.

    That is ``near``, with count ``near_n``, the smallest in code-point order on ties.
    """
    size = F.length("word")
    front = F.floor(F.col("short") / 2).cast("int")
    meeting = (words.where(size > 0)
               .select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).where("short > 0")
               .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
               .withColumn("half", F.xxhash64("short", "side", F.when(
                   F.col("side") == 0, F.substring("word", F.lit(1), front)).otherwise(
                   F.substring("word", size - F.col("short") + front + 1, size)))))
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(BLOCK_LETTERS / F.max("short"))))
    crowded = (meeting.groupBy("half").agg(F.count("*").alias("met"), F.ceil(F.count("*") / room).alias("parts"))
               .where("met > 1"))
    home = F.pmod(F.xxhash64("word"), F.col("parts"))
    placed = (meeting.join(crowded, "half")
              .select("half", "word", "n", "short", "side", home.alias("home"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
              .select("half", "part", (F.col("part") != F.col("home")).alias("visiting"), "word", "n", "short", "side"))
    # Halves of words of like length lie together, as the index looks up words of one length at a time.
    found = (placed.repartition("half", "part").sortWithinPartitions("short", "half", "part", "visiting")
             .mapInArrow(_meet, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def group_variants(texts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   min_ratio: int = MIN_RATIO) -> DataFrame:
    """Trace every word of a corpus to the common word that it is a variant of.

    Returns word, form, root, n, n_near and form_n for each run of Latin letters with
    ``min_letters`` letters and ``min_count`` occurrences.  ``form`` is the near word of
    largest count, if that is at least ``min_ratio`` times (2 or more) the word's own;
    ``root`` is where a chain of forms ends, the word itself without one.  Null and
    empty texts hold no words, repeated rows count each time, an empty table gives no
    rows, and other columns are not read.
    """
    spark, root = texts.sparkSession, new_run_dir(texts.sparkSession, "spelling")
    count_words(texts, min_letters).where(F.col("n") >= min_count).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    form = F.col("near_n") >= min_ratio * F.col("n")
    (words.join(near_words(words), "word", "left")
     .select("word", F.when(form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(form, F.col("near_n")).alias("form_n")).write.parquet(f"{root}/forms"))
    forms = spark.read.parquet(f"{root}/forms")

    # Counts grow by min_ratio from form to form, which bounds the chains; each round doubles what is covered.
    chains = forms.where("form is not null").select("word", F.col("form").alias("root"))
    largest = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(largest, min_ratio)))):
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        chains = chains.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return (forms.join(chains, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
