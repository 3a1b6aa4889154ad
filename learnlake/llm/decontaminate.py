"""Find documents that contain items of a benchmark, so that they can be left out of training data.

Every window of about an item's length gets a SimHash fingerprint, made from running sums over the words.
A window within ``radius`` bits of an item's fingerprint must agree with it, up to one bit, in one of
four 16-bit blocks; tables by block value therefore return every such item.  Shorter windows from all over an
item are looked up as they are: they find copies into which a passage was put, or from which one was taken.
Each find is verified by the exact weighted similarity of its five-word shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.text import batch_column, free_name, word_codes, words
from learnlake.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Four blocks of 16 bits: of at most 7 differing bits, some block has at most one.
RADIUS = 7
BLOCKS = 4
#: One window length and stride serve all items up to this factor longer.
LENGTH_STEP = 1.35
ITEMS_AT_ONCE = 5_000
BLOCK_WORDS = 32_768
PUNCTUATION = re.compile(r"[\W_]+")
LOWER = bytes(range(256)).lower()
ASCII_MARKS = bytes(b for b in range(128) if not chr(b).isalnum())


def plain(word: bytes) -> bytes:
    """A word in lower case without punctuation; joined marks and case don't hide a passage."""
    if word.isascii():
        return word.translate(LOWER, ASCII_MARKS)
    return PUNCTUATION.sub("", word.decode("utf-8", "replace").lower()).encode()


def plain_words(text: str | None) -> list[bytes]:
    return [p for p in map(plain, words(text)) if p]


def shingle_counts(found: list[bytes]) -> Counter:
    return Counter(zip(*(found[i:] for i in range(SHINGLE_WORDS))))


def word_bits(distinct: np.ndarray) -> np.ndarray:
    """For each word the 64 bits of its hash, one per column."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), "<u8", len(distinct))
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def window_prints(sums: np.ndarray, length: int, stride: int, limit: int) -> np.ndarray:
    """Fingerprints of the windows that start at every ``stride``-th of the first ``limit`` words."""
    limit = max(0, min(limit, sums.shape[1] - length))
    ones = sums[:, length:length + limit:stride] - sums[:, :limit:stride]
    packed = np.packbits(ones > length // 2, axis=0, bitorder="little")
    return np.ascontiguousarray(packed.T).view("<u8").ravel()


def running_sums(bits: np.ndarray) -> np.ndarray:
    """For each bit the sums over the words so far, modulo 2**16: differences over shorter windows are exact."""
    sums = np.zeros((64, len(bits) + 1), np.uint16)
    np.cumsum(np.ascontiguousarray(bits.T), axis=1, dtype=np.uint16, out=sums[:, 1:])
    return sums


@dataclass
class WindowTable:
    """The fingerprints of all items searched with one window length, by block value."""

    length: int
    stride: int
    prints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    heads: list[np.ndarray]
    members: list[np.ndarray]

    @classmethod
    def build(cls, length: int, stride: int, rows: list[tuple[int, int, int]]) -> WindowTable:
        prints = np.array([p for p, _, _ in rows], np.uint64)
        items, offsets = np.array([(i, o) for _, i, o in rows], np.int64).T
        variants = np.array([0, *(1 << b for b in range(16))], np.int64)
        heads, members = [], []
        for k in range(BLOCKS):
            value = (prints >> np.uint64(16 * k)).astype(np.int64) & 0xFFFF
            near = (value[:, None] ^ variants).ravel()
            order = np.argsort(near, kind="stable")
            heads.append(np.searchsorted(near[order], np.arange(65_537)))
            members.append(np.repeat(np.arange(len(prints)), len(variants))[order])
        return cls(length, stride, prints, items, offsets, heads, members)

    def matches(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (window, entry) whose fingerprints differ in at most ``RADIUS`` bits."""
        for k in range(BLOCKS):
            value = (prints >> np.uint64(16 * k)).astype(np.int64) & 0xFFFF
            first = self.heads[k][value]
            count = self.heads[k][value + 1] - first
            window = np.repeat(np.arange(len(prints)), count)
            step = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
            entry = self.members[k][first[window] + step]
            close = np.bitwise_count(prints[window] ^ self.prints[entry]) <= RADIUS
            yield window[close], entry[close]


@dataclass
class RunTable:
    """The fingerprints of all short windows of the items searched with one window length, in order."""

    length: int
    stride: int
    prints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, length: int, stride: int, rows: list[tuple[int, np.ndarray]]) -> RunTable:
        prints = np.concatenate([p for _, p in rows])
        items = np.repeat([i for i, _ in rows], [len(p) for _, p in rows])
        offsets = np.concatenate([np.arange(len(p)) for _, p in rows])
        order = np.argsort(prints, kind="stable")
        return cls(length, stride, prints[order], items[order], offsets[order])

    def matches(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (window, entry) with equal fingerprints."""
        first = np.searchsorted(self.prints, prints)
        known = np.flatnonzero(self.prints[np.minimum(first, len(self.prints) - 1)] == prints)
        first, count = first[known], np.searchsorted(self.prints, prints[known], "right") - first[known]
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        yield np.repeat(known, count), np.repeat(first, count) + step


class BenchmarkIndex:
    """Search structure over a bounded number of benchmark items."""

    def __init__(self, texts: list[str | None]):
        self.items = [plain_words(t) for t in texts]
        self.shingles = [shingle_counts(ws) for ws in self.items]
        spread = Counter(s for counts in self.shingles for s in counts)
        #: A shingle that many items share says less about each of them.
        self.weight = {s: 1 / n for s, n in spread.items()}
        rows: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        runs: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
        shortest = 0
        for i in sorted((i for i, ws in enumerate(self.items) if len(ws) >= SHINGLE_WORDS),
                        key=lambda i: len(self.items[i])):
            if len(self.items[i]) >= LENGTH_STEP * shortest:
                shortest = len(self.items[i])
            # Documents are read at every ``stride``-th word.  Wherever an item stands in them, one of its
            # first ``stride`` windows starts at such a word.  Most often one of the next windows does too,
            # which finds the item if a changed word spoils the first.
            stride = max(1, shortest // 4)
            length = -(-2 * shortest // 3)
            offsets = min(2 * stride, len(self.items[i]) - length + 1)
            codes, _, distinct = word_codes([self.items[i]])
            sums = running_sums(word_bits(distinct)[codes])
            prints = window_prints(sums, length, 1, offsets)
            rows.setdefault((length, stride), []).extend((int(p), i, offset) for offset, p in enumerate(prints))
            # A copy that is similar enough and was edited in one place has, before or after it, an unchanged
            # run of two fifths of the item and four words.  One short window at a word that is read lies in it.
            stride = max(1, shortest // 5)
            length = min(stride + SHINGLE_WORDS - 1, len(self.items[i]))
            prints = window_prints(sums, length, 1, len(self.items[i]) - length + 1)
            runs.setdefault((length, stride), []).append((i, prints))
        self.tables = [WindowTable.build(*key, part) for key, part in rows.items()]
        self.tables += [RunTable.build(*key, part) for key, part in runs.items()]

    def similarity(self, item: int, passage: list[bytes]) -> float:
        """Weighted Jaccard similarity of the shingles of an item and of a passage.

        The passage counts from its first to its last shingle that the item has too, so the words around a
        copy don't matter.
        """
        mine = self.shingles[item]
        runs = list(zip(*(passage[i:] for i in range(SHINGLE_WORDS))))
        common = [i for i, s in enumerate(runs) if s in mine]
        other = Counter(runs[common[0]:common[-1] + 1]) if common else Counter()
        both = either = 0.0
        for s in mine.keys() | other.keys():
            weight = self.weight.get(s, 1.0)
            both += weight * min(mine[s], other[s])
            either += weight * max(mine[s], other[s])
        return both / either

    def search(self, texts: list[str | None]) -> list[set[int]]:
        """For each text the numbers of the items that it contains."""
        found: list[set[int]] = [set() for _ in texts]
        codes, owner, distinct = word_codes([words(t) for t in texts])
        plains = [plain(w) for w in distinct]
        bits = word_bits(np.array(plains, dtype=object))
        real = np.fromiter(map(bool, plains), bool, len(plains))[codes]
        codes, owner = codes[real], owner[real]
        longest = max((t.length for t in self.tables), default=0)
        tried = set()
        for begin in range(0, len(codes), BLOCK_WORDS):
            part = codes[begin:begin + BLOCK_WORDS + longest]
            sums = running_sums(bits[part])
            for table in self.tables:
                prints = window_prints(sums, table.length, table.stride, BLOCK_WORDS)
                for window, entry in table.matches(prints):
                    for w, e in zip(window.tolist(), entry.tolist()):
                        item, at = int(table.items[e]), begin + w * table.stride
                        start, text = at - int(table.offsets[e]), int(owner[at])
                        if item in found[text] or (item, start) in tried:
                            continue
                        tried.add((item, start))
                        # Added words make a copy longer than the item, and move its start.
                        size = len(self.items[item])
                        for slack in (0, size // 5, size // 4):
                            where = np.arange(max(start - slack, 0), min(start + size + slack, len(codes)))
                            where = where[owner[where] == text]
                            if self.similarity(item, [plains[c] for c in codes[where]]) >= SIMILARITY:
                                found[text].add(item)
                                break
        return found


def item_column(index: BenchmarkIndex):
    """Column function: the numbers of the items found in a text; none for a null or empty text."""
    def make():
        return lambda texts: pa.array([sorted(f) for f in index.search(texts)], pa.list_(pa.int32()))

    return batch_column(make, "array<int>")


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list, BenchmarkIndex]]:
    """The benchmark in blocks of about ``ITEMS_AT_ONCE`` items, each with its index."""
    blocks = benchmark.count() // ITEMS_AT_ONCE + 1
    block = F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks))
    for k in range(blocks):
        rows = benchmark.where(block == k).select(id_column, text_column).collect()
        yield [r[0] for r in rows], BenchmarkIndex([r[1] for r in rows])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", item_id_column: str = "item_id",
                         item_text_column: str = "text") -> DataFrame:
    """One row (document id, item id) for each benchmark item that a document contains.

    The benchmark is a stated set of queries: it is searched in blocks of bounded size against all
    documents, each document in one pass per block.  Items of fewer words than a shingle, null and empty
    ones name no passage and are never found.  Repeated items are found under each of their ids.
    """
    result, total = None, benchmark.count()
    for ids, index in benchmark_blocks(benchmark, item_id_column, item_text_column):
        names = F.array(*[F.lit(i) for i in ids or [None]]).cast(f"array<{dict(benchmark.dtypes)[item_id_column]}>")
        hits = documents.select(F.col(id_column), item_column(index)(F.col(text_column)).alias("numbers")).where(
            F.size("numbers") > 0).select(F.col(id_column), F.explode("numbers").alias("number"))
        hits = hits.select(id_column, F.get(names, F.col("number")).alias(item_id_column))
        if len(ids) < total:
            # Search with one block before the next is built: only its finds are kept.
            checkpoint_dir(documents.sparkSession)
            hits = hits.checkpoint()
        result = hits if result is None else result.union(hits)
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that contain no benchmark item."""
    name = free_name(documents, "items")
    for _, index in benchmark_blocks(benchmark, item_id_column, item_text_column):
        documents = documents.withColumn(name, item_column(index)(F.col(text_column))).where(
            F.size(name) == 0).drop(name)
    return documents
