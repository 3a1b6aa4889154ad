"""Token ids of a corpus in binary files with Elias-Fano coded document boundaries.

A file holds the ids of its documents one after another and, behind them, where each document ends and
what its id is.  Both are non-decreasing sequences, so Elias-Fano coding stores them in about
2 + log2(largest / count) bits per document and still finds any single value: the lower bits lie packed
side by side, the higher bits are the distances between ones in a bit vector, and sampled positions lead
close to the k-th one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm import byte_tokens
from learnlake.llm.files import read_parts, write_parts

MAGIC = b"LLTOKENS"
FOOTER = "<qqqqq8s"
FOOTER_BYTES = struct.calcsize(FOOTER)
SAMPLE = 256
READ_IDS = 1_000_000


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of integers from zero on."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        largest = int(values[-1]) if count else 0
        low_bits = max(0, (largest // max(1, count)).bit_length() - 1)
        rest = values & np.uint64((1 << low_bits) - 1)
        low = np.packbits((rest[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8),
                          bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(-(-((largest >> low_bits) + count + 1) // 64) * 64, np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little").view("<u8"), ones[::SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = struct.pack("<qqqqq", self.count, self.low_bits, len(self.low), len(self.high), len(self.samples))
        return head + self.high.tobytes() + self.samples.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The sequence at the front of ``data``, and what follows it."""
        count, low_bits, n_low, n_high, n_samples = struct.unpack_from("<qqqqq", data)
        high_at, samples_at, low_at = 40, 40 + 8 * n_high, 40 + 8 * n_high + 4 * n_samples
        return cls(count, low_bits, np.frombuffer(data, np.uint8, n_low, low_at),
                   np.frombuffer(data, "<u8", n_high, high_at),
                   np.frombuffer(data, "<u4", n_samples, samples_at)), data[low_at + n_low:]

    def _joined(self, ones: np.ndarray, index: np.ndarray) -> np.ndarray:
        bits = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(np.int64)
        return (ones - index << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)

    def __getitem__(self, index: int) -> int:
        """One value: from the nearest sample, count ones word by word up to the wanted one."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        at = int(self.samples[index // SAMPLE])
        word, left = at // 64, index % SAMPLE
        bits = int(self.high[word]) >> at % 64 << at % 64
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            word += 1
            bits = int(self.high[word])
        for _ in range(left):
            bits &= bits - 1
        one = 64 * word + (bits & -bits).bit_length() - 1
        return int(self._joined(np.array([one]), np.array([index]))[0])

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))[:self.count]
        return self._joined(ones, np.arange(self.count))


def write_token_files(documents: DataFrame, folder: str, spec: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> list[dict]:
    """Encode the texts and write them to ``folder`` in ascending order of their ids.

    Each document ends with ``end_id``; a null text counts as empty and has only that.  Rows without an id
    come first; rows that share one stand in an order that their texts decide.  Returns one entry per file:
    its path, where its ids start in the whole corpus, and its numbers of documents and ids.
    """
    keys = [F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("tie")]
    # The tie breaker also lets many rows with one id spread over several files.
    ordered = (documents.select(*keys, F.col(text_column).alias("text")).repartitionByRange("id", "tie")
               .sortWithinPartitions("id", "tie"))

    def write(batches: Iterator[pa.RecordBatch], out) -> dict[str, int]:
        encoder = byte_tokens.load(spec)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([end_id], width).tobytes()
        names, sizes, nameless = [], [], 0
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text")
            nameless += ids.null_count
            names.append(ids.drop_null().to_numpy())
            for text in texts:
                packed = encoder.encode(text.as_py() or "")
                out.write(np.frombuffer(packed, "<u4").astype(width).tobytes() + end)
                sizes.append(len(packed) // 4 + 1)
        names = np.concatenate(names) if names else np.empty(0, np.int64)
        first = int(names[0]) if len(names) else 0
        footer = EliasFano.of(np.cumsum(sizes, dtype=np.int64)).to_bytes() + EliasFano.of(names - first).to_bytes()
        out.write(footer + struct.pack(FOOTER, len(footer), int(width[2]), nameless, first, len(sizes), MAGIC))
        return {"documents": len(sizes), "ids": sum(sizes)}

    start, files = 0, []
    for part in write_parts(ordered, folder, ".tokens", write, ["documents", "ids"]):
        files.append({"path": f"{folder}/{part['name']}", "start": start,
                      "documents": part["documents"], "ids": part["ids"]})
        start += part["ids"]
    return files


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail = source.read_at(FOOTER_BYTES, size - FOOTER_BYTES)
        length, self.width, self.nameless, self.first, self.count, magic = struct.unpack(FOOTER, tail)
        if magic != MAGIC:
            raise ValueError("not a token file, or one that was cut off")
        self.ends, rest = EliasFano.from_bytes(source.read_at(length, size - FOOTER_BYTES - length))
        self.names, _ = EliasFano.from_bytes(rest)

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self.source.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def document(self, index: int) -> np.ndarray:
        """The ids of one document, found through the coded boundaries."""
        return self.ids(self.ends[index - 1] if index else 0, self.ends[index])


def read_token_files(spark: SparkSession, files: list[dict], id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``start`` (ids of all documents before it) and its packed ``ids``."""
    starts = [f["start"] for f in files]

    def read(k: int, source) -> Iterator[pa.RecordBatch]:
        file = TokenFile(source)
        ends = np.r_[0, file.ends.values()]
        names = [None] * file.nameless + (file.names.values() + file.first).tolist()
        at = 0
        while at < file.count:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + READ_IDS, side="right")) - 1)
            data = file.ids(int(ends[at]), int(ends[to])).tobytes()
            cuts = 4 * (ends[at:to + 1] - ends[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[at:to], pa.int64()), pa.array(starts[k] + ends[at:to]),
                 pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], [id_column, "start", "ids"])
            at = to

    return read_parts(spark, [f["path"] for f in files], read, f"{id_column} long, start long, ids binary")
