"""Join documents whose sets of word n-grams are nearly equal.

1. Equal sets become one node, named by a hash, so copies cost nothing further.
2. The hash range is cut into more parts than two linked sets can differ in
   elements.  Some part is then equal in both, and sets meet under the hash of
   that part.  Shingles of common lines are left out of the parts, which then
   differ in no more elements, so a shared line alone brings no sets together.
   Sets with many empty parts also send their first elements, the common ones
   last, of which linked sets share one.  No link is lost.  The hashes travel
   packed, as shortened numbers by range, since there are hundreds for each text.
3. Sets that meet form groups.  A group's texts go to one task, or to one task
   for each pair of blocks if the group is large, where a signature tree finds
   the true links: its nodes hold the OR of their sets' bitmaps and the range of
   their sizes, and the traversal of node pairs drops those whose largest
   possible overlap is too small or whose sets are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.components import connected_components, tie_to_least
from aerolens.llm.marks import split_by_marks
from aerolens.llm.text import buffer_of, mix, run_hashes, slices, split_words
from aerolens.workspace import new_run_dir

LEAF_SETS = 32
BITMAP_BITS = 1 << 15
BLOCK_SETS = 4096
BLOCK_SHINGLES = 1 << 21
CHUNK_BYTES = 12 << 20
COMMON_BITS = 20
# Kinds of rows (key, node, more, packed): a document and its set, with the set's size; two sets that met, with the size
# class that they met in, and packed keys of one range.  ``more`` holds its number above the kind's two bits.
NODE, LINK, PACK = 0, 1, 2
# A packed key has 5 bytes: 33 bits after those that name its range, and its size class.  Another 5 hold the start of
# its set's hash.  Chance agreements only bring more sets together, which are then compared.
RANGE_KEYS, LEAST_RANGE_BITS = 1 << 20, 6
PACKED_BYTES, LEVEL_BITS = 5, 7
SHORT = 64 - 8 * PACKED_BYTES

_SIZES = [1]
while _SIZES[-1] < 1 << 40:
    _SIZES.append(max(_SIZES[-1] + 1, _SIZES[-1] * 3 // 2))
SIZE_CLASSES = np.array(_SIZES)  # the largest set of each class; linked sets lie in one class or in neighbours


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's begin.

    Letters A-Z are lowered.  A text with fewer words is one shingle; one without
    words has none.
    """
    data, at = buffer_of(texts)
    found = split_words(np.where((data >= 65) & (data <= 90), data + np.uint8(32), data), at)
    h = found.hashes()
    runs = run_hashes(h, words)
    short = {k: run_hashes(h, k) + np.uint64(k) for k in range(1, words)}
    sets = []
    for a, b in zip(found.at[:-1].tolist(), found.at[1:].tolist(), strict=True):
        n = b - a
        sets.append(np.unique(runs[a:b - words + 1]) if n >= words else short[n][a:a + 1] if n else runs[:0])
    return np.concatenate([runs[:0], *sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)


def _fold(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash for each non-empty run of sorted values."""
    return mix(np.add.reduceat(mix(values + np.uint64(1)), at[:-1])) if len(values) else values


def _place(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << COMMON_BITS) - 1)).astype(np.int64)


def common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, int]:
    """A table of 2^COMMON_BITS marks, set where the shingles of a place occur in far more sets than usual.

    Also returns the number of shingles of all sets.

    Shingles that occur once in a slice of the texts are not counted.  The marks
    steer which sets are compared and have no influence on the links found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << COMMON_BITS) + 1, np.int64)  # the last place counts all shingles
        for batch in batches:
            for part in slices(batch):
                shingle, times = np.unique(shingle_sets(part.column("text"), words)[0], return_counts=True)
                total[-1] += times.sum()
                np.add.at(total, _place(shingle[times > 1]), times[times > 1])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "times"])

    counts = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "place long, times long")
              .groupBy("place").agg(F.sum("times").alias("times")))
    table = counts.toArrow()  # at most one row for each place
    times = np.zeros((1 << COMMON_BITS) + 1, np.int64)
    times[table.column("place").to_numpy()] = table.column("times").to_numpy()
    return times[:-1] > 30 + 2 * times[:-1].mean(), int(times[-1])


def set_parts(flat: np.ndarray, at: np.ndarray, percent: int,
              marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys under which sets meet: the set's number, the key and its size class, for non-empty sets only.

    ``marks`` tells the common shingles, see ``common_shingles``.
    """
    size = np.diff(at)
    common = marks[_place(flat)]
    own = np.searchsorted(SIZE_CLASSES, size)
    owners, keys, levels = [], [], []
    for step in (0, 1):
        # A partner may have up to size / share elements and so lie in the next class.
        use = np.flatnonzero((size > 0) & ((step == 0) | (size * 100 // percent > SIZE_CLASSES[own])))
        if not len(use):
            continue
        level = own[use] + step
        differ = 2 * SIZE_CLASSES[level] * (100 - percent) // (100 + percent)
        spare = differ // 8
        parts = (differ + 1 + spare).astype(np.uint64)
        item = np.arange(size[use].sum()) + np.repeat(at[use] - np.cumsum(size[use]) + size[use], size[use])
        rare = ~common[item]
        owner, values = np.repeat(np.arange(len(use)), size[use])[rare], flat[item[rare]]
        part = ((values >> np.uint64(32)) * parts[owner]) >> np.uint64(32)
        new = np.ones(len(part), dtype=bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        lead = np.flatnonzero(new)
        salt = mix((level[owner[lead]].astype(np.uint64) << np.uint64(40)) + part[lead])
        owners.append(use[owner[lead]])
        keys.append(mix(_fold(values, np.append(lead, len(values))) ^ salt))
        levels.append(level[owner[lead]])
        # Where more parts are empty than were added to spare, only those may agree.
        full = np.bincount(owner[lead], minlength=len(use))
        for i in np.flatnonzero(parts.astype(np.int64) - full > spare).tolist():
            own_items = slice(at[use[i]], at[use[i] + 1])
            s = flat[own_items][np.argsort(common[own_items], kind="stable")]
            first = s[:len(s) - -(-percent * len(s) // 100) + 1]
            owners.append(np.full(len(first), use[i]))
            keys.append(mix(first ^ mix(level[i:i + 1].astype(np.uint64))))
            levels.append(np.full(len(first), level[i]))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(levels)


def _stars(key: np.ndarray, node: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tie the nodes that share keys: the place of the first row of each key, and the ties."""
    order = np.lexsort((node, key))
    new = np.ones(len(order), dtype=bool)
    new[1:] = key[order][1:] != key[order][:-1]
    lead = order[np.flatnonzero(new)]
    head = node[lead][np.cumsum(new) - 1]
    tail = node[order]
    ties = np.stack([head.view(np.int64), tail.view(np.int64), level[order]], axis=1)[head != tail]
    return lead, tie_to_least(ties)


def _rows(kind: int, key: np.ndarray | pa.Array, node: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
    key = key.cast(pa.int64()) if isinstance(key, pa.Array) else pa.array(key.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [key, pa.array(node.view(np.int64)), pa.array(number.astype(np.int64) * 4 + kind), pa.nulls(len(key), pa.binary())],
        names=["key", "node", "more", "packed"])


def pack_keys(key: np.ndarray, node: np.ndarray, level: np.ndarray, range_bits: int) -> tuple[np.ndarray, list[bytes]]:
    """The ranges that the keys lie in, named by their first bits, and each range's keys, levels and shortened nodes."""
    order = np.argsort(key)
    key = key[order]
    of = (key >> np.uint64(64 - range_bits)).astype(np.int64)
    rest = key << np.uint64(range_bits) >> np.uint64(64 - 8 * PACKED_BYTES + LEVEL_BITS) << np.uint64(LEVEL_BITS)
    both = np.stack([rest | level[order].astype(np.uint64), node[order]], axis=1).astype("<u8")
    # Byte by byte, so that the sorted keys' first bytes stand together and compress.
    planes = both.view(np.uint8).reshape(-1, 2, 8)[:, :, :PACKED_BYTES].reshape(-1, 2 * PACKED_BYTES)
    cuts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1], [True]))) if len(of) else np.zeros(1, np.int64)
    return of[cuts[:-1]], [planes[a:b].T.tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def unpack_keys(packs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of one range, each with its level in it, the nodes and the levels."""
    planes = np.concatenate([np.frombuffer(p, np.uint8).reshape(2 * PACKED_BYTES, -1) for p in packs], axis=1)
    both = np.zeros((planes.shape[1], 2, 8), np.uint8)
    both[:, :, :PACKED_BYTES] = planes.T.reshape(-1, 2, PACKED_BYTES)
    key, node = both.view("<u8")[:, :, 0].astype(np.uint64).T
    return key, node, (key & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.int64)


def _meetings(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One NODE row for each document and LINK rows for the sets that share a part, named by their shortened hashes."""
    marks, shingles = common_shingles(docs, words)
    marks = np.packbits(marks)
    range_bits = max(LEAST_RANGE_BITS, (shingles // RANGE_KEYS).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(marks).astype(bool)
        for batch in batches:
            for part in slices(batch):
                flat, at = shingle_sets(part.column("text"), words)
                size = np.diff(at)
                node = np.zeros(len(size), np.uint64)
                full = np.flatnonzero(size)
                node[full] = _fold(flat, np.append(at[:-1][full], len(flat)))
                yield _rows(NODE, part.column("doc_id"), node, size)
                owner, key, level = set_parts(flat, at, percent, common)
                short = node[owner] >> np.uint64(SHORT)
                lead, ties = _stars(key, short, level)
                yield _rows(LINK, ties[:, 0], ties[:, 1], ties[:, 2])
                ranges, packs = pack_keys(key[lead], short[lead], level[lead], range_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges), pa.array(np.zeros_like(ranges)), pa.array(np.full_like(ranges, PACK)),
                     pa.array(packs, pa.binary())], names=["key", "node", "more", "packed"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by key, so the packs of a range follow each other.
        last, held = None, []
        for batch in batches:
            packed = batch.column("packed").is_valid()
            yield batch.filter(pc.invert(packed)).select(["key", "node", "more"])
            some = batch.filter(packed)
            for key, pack in zip(some.column("key").to_pylist(), some.column("packed"), strict=True):
                if key != last and held:
                    yield tied(held)
                    held = []
                last = key
                held.append(pack.as_py())
        if held:
            yield tied(held)

    def tied(packs: list[bytes]) -> pa.RecordBatch:
        ties = _stars(*unpack_keys(packs))[1]
        return _rows(LINK, ties[:, 0], ties[:, 1], ties[:, 2]).select(["key", "node", "more"])

    rows = "key long, node long, more long"
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(send, f"{rows}, packed binary").repartition("key").sortWithinPartitions("key").mapInArrow(meet, rows)
            .select("key", "node", (F.col("more") % 4).alias("kind"), F.floor(F.col("more") / 4).alias("number")))


class SignatureTree:
    """Finds the links among sets held as sorted hashes."""

    def __init__(self, flat: np.ndarray, at: np.ndarray, percent: int):
        self.percent, self.size = percent, np.diff(at)
        least = flat[at[:-1]]
        self.order = np.lexsort((least, np.searchsorted(SIZE_CLASSES, self.size)))
        self.sets = [flat[at[i]:at[i + 1]] for i in self.order]
        self.size = self.size[self.order]
        # Tokens of one set alone are in no overlap and get no bit.
        _, token, count = np.unique(flat, return_inverse=True, return_counts=True)
        common = count[token] > 1
        token = (np.cumsum(count > 1) - 1)[token[common]]
        distinct = max(int((count > 1).sum()), 1)
        width = -(-min(distinct, BITMAP_BITS) // 64) * 64
        self.exact = distinct <= width
        self.room = np.bincount(np.arange(distinct) % width, minlength=width)  # tokens that a bit may stand for
        owner = np.repeat(np.argsort(self.order), np.diff(at))[common]
        bit = (token % width).astype(np.uint64)
        self.bits = np.zeros((len(self.size), width // 64), np.uint64)
        np.bitwise_or.at(self.bits, (owner, bit >> np.uint64(6)), np.uint64(1) << (bit & np.uint64(63)))
        self.common = np.bincount(owner, minlength=len(self.size))
        self.group = np.arange(len(self.size))
        self.links: list[tuple[int, int]] = []
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int]] = {}

    def node(self, a: int, b: int) -> tuple[np.ndarray, int, int]:
        """The OR of the bitmaps of the sets a to b, and their smallest and largest size."""
        if (a, b) not in self.nodes:
            size = self.size[a:b]
            self.nodes[a, b] = np.bitwise_or.reduce(self.bits[a:b], axis=0), int(size.min()), int(size.max())
        return self.nodes[a, b]

    def may_link(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        group = np.concatenate((self.group[slice(*x)], self.group[slice(*y)]))
        if (group == group[0]).all():
            return False
        (p, low_p, high_p), (q, low_q, high_q) = self.node(*x), self.node(*y)
        both = p & q
        shared = int(np.bitwise_count(both).sum()) if self.exact else \
            int(self.room[np.unpackbits(both.view(np.uint8), bitorder="little").astype(bool)].sum())
        most = min(high_p, high_q, shared)
        return most * (100 + self.percent) >= self.percent * (low_p + low_q) and \
            100 * high_p >= self.percent * low_q and 100 * high_q >= self.percent * low_p

    def compare(self, x: tuple[int, int], y: tuple[int, int]) -> None:
        """Link the sets of two leaves."""
        total = self.size[slice(*x)][:, None] + self.size[slice(*y)][None, :]
        shared = np.stack([np.bitwise_count(self.bits[i] & self.bits[slice(*y)]).sum(axis=1, dtype=np.int64)
                           for i in range(*x)])
        if not self.exact:  # then equal bits may hide different tokens
            apart = np.stack([np.bitwise_count(self.bits[i] & ~self.bits[slice(*y)]).sum(axis=1, dtype=np.int64)
                              for i in range(*x)])
            shared = self.common[slice(*x)][:, None] - apart
        for i, j in np.argwhere(shared * (100 + self.percent) >= self.percent * total).tolist():
            a, b = x[0] + i, y[0] + j
            if self.group[a] == self.group[b]:
                continue
            if not self.exact:
                n = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
                if n * (100 + self.percent) < self.percent * int(self.size[a] + self.size[b]):
                    continue
            self.links.append((int(self.order[a]), int(self.order[b])))
            self.group[self.group == self.group[b]] = self.group[a]

    def search(self) -> list[tuple[int, int]]:
        """Links that connect all sets which are connected at all, by a traversal of node pairs."""
        whole = (0, len(self.size))
        ahead = [(whole, whole)]
        while ahead:
            x, y = ahead.pop()
            if not self.may_link(x, y):
                continue
            halves = [self._halves(x), self._halves(y)]
            if len(halves[0]) == len(halves[1]) == 1:
                self.compare(x, y)
            elif x == y:
                a, b = halves[0]
                ahead += [(a, b), (b, b), (a, a)]
            else:
                ahead += [(a, b) for a in halves[0] for b in halves[1]]
        return self.links

    @staticmethod
    def _halves(x: tuple[int, int]) -> list[tuple[int, int]]:
        middle = (x[0] + x[1]) // 2
        return [x] if x[1] - x[0] <= LEAF_SETS else [(x[0], middle), (middle, x[1])]


def _true_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Search each task's sets, given as (task, node, text) in whole sorted tasks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held += [batch] if batch.num_rows else []
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                table = pa.Table.from_batches(held)
                cut = int(np.searchsorted(table.column("task").to_numpy(), table.column("task")[-1].as_py()))
                if cut:
                    yield links(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield links(pa.Table.from_batches(held))

    def links(table: pa.Table) -> pa.RecordBatch:
        task, node = table.column("task").to_numpy(), table.column("node").to_numpy()
        sets = [shingle_sets(b.column("text"), words) for c in table.to_batches() for b in slices(c)]
        flat = np.concatenate([s for s, _ in sets])
        at = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(a) for _, a in sets]))))
        cuts = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1], [True])))
        found = [(a + i, a + j) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True) if b - a > 1
                 for i, j in SignatureTree(flat[at[a]:at[b]], at[a:b + 1] - at[a], percent).search()]
        pairs = node[np.array(found, np.int64).reshape(-1, 2)]
        pairs = tie_to_least(np.column_stack((pairs, np.zeros(len(pairs), np.int64))))
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, k]) for k in range(3)], names=["a", "b", "level"])

    return texts.repartition("task").sortWithinPartitions("task").mapInArrow(search, "a long, b long, level long")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` over ``words``-word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links.  A null text or one without words has 0 shingles and stays alone.
    Repeated rows each return a row; other columns are not read.  doc_id must be
    an integer; a row without one gets the component of its text.  ``percent`` must be
    at least 70, as sets that meet differ in size by one class at most.
    """
    if not 70 <= percent <= 100:
        raise ValueError(f"percent must lie between 70 and 100, not {percent}")
    spark = docs.sparkSession
    root = new_run_dir(spark, "similar")

    def table(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    met = table(_meetings(docs, words, percent), "met")
    nodes = met.where(F.col("kind") == NODE).select(F.col("key").alias("doc_id"), "node",
                                                    F.col("number").alias("n_shingles"))
    # One document stands for each set.
    sets = table(nodes.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")), "sets")
    # A set is a member of a group in each size class that it met others in, so classes do not chain up.
    groups = connected_components(met.where(F.col("kind") == LINK)
                                  .select(F.col("key").alias("a"), F.col("node").alias("b"), F.col("number").alias("level")))
    short = F.shiftrightunsigned("node", SHORT).alias("short")
    groups = table(groups.withColumnRenamed("node", "short").join(sets.select("*", short), "short").drop("short"), "groups")
    # Groups of many or long sets are cut into blocks, and each pair of blocks is a task.
    blocks = groups.groupBy("component", "level").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))"))
    tasks = (groups.join(table(blocks, "blocks"), ["component", "level"], "left").fillna(1, "blocks")
             .withColumn("own", own).withColumn("other", other)
             .select("doc_id", "node", F.xxhash64("component", "level", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    # Only texts that may be in a group are shuffled.
    texts = split_by_marks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                           groups, "doc_id")[0]
    texts = texts.join(tasks.where("doc_id is not null"), "doc_id").select("task", "node", "text")
    linked = table(connected_components(_true_links(texts, words, percent)).join(sets, "node")
                   .select("node", "component", "doc_id"), "linked")
    least = table(linked.groupBy("component").agg(F.min("doc_id").alias("component_id")), "least")
    named = table(sets.select("node", "doc_id").join(linked.join(least, "component").select("node", "component_id"), "node", "left")
                  .select("node", F.coalesce("component_id", "doc_id").alias("component_id")), "named")
    return (nodes.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def run_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
