"""Byte-pair encoding of texts into token ids, and back.

Words are encoded one by one.  A word is held as a contiguous list of part boundaries with the merge
rank of every adjacent pair beside it: find the lowest rank, delete the boundary there, refresh the two
neighbouring ranks, repeat.  That beats any cleverer structure while words are short; the few long ones
keep their candidate merges in a heap instead.  Each worker remembers the ids of words it has seen.
"""

from __future__ import annotations

import functools
import heapq
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.text import slices
from learnlake.llm.word_cut import WordCutter, byte_letters

SHORT_WORD = 64
REMEMBERED_WORDS = 400_000
NO_MERGE = 1 << 60
BATCH_CHARS = 1_000_000


class WordBpe(dict):
    """Encoder for a tokenizer file of kind BPE with lower-cased words that end in a suffix.

    As a dictionary it maps the words seen so far to their packed ids.
    """

    def __init__(self, spec: str):
        super().__init__()
        parsed = json.loads(spec)
        model = parsed["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.tokens = {i: token for token, i in self.vocab.items()}
        self.cutter = WordCutter(spec)
        self.special = self.cutter.special
        self.tokens |= {i: token for token, i in self.special.items()}
        self.letters = byte_letters()

    def parts(self, word: str) -> list[str]:
        """The vocabulary entries that make up a word."""
        text = "".join(self.letters[b] for b in word.encode("utf-8", "surrogatepass"))
        ends = [*range(len(text)), len(text) + len(self.suffix)]
        text += self.suffix
        cuts = self.merge_short(text, ends) if len(ends) <= SHORT_WORD else self.merge_long(text, ends)
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def merge_short(self, text: str, cuts: list[int]) -> list[int]:
        rank_of = self.ranks.get

        def rank(i: int) -> int:
            return rank_of((text[cuts[i]:cuts[i + 1]], text[cuts[i + 1]:cuts[i + 2]]), NO_MERGE)

        ranks = [rank(i) for i in range(len(cuts) - 2)]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            i = ranks.index(lowest)
            del cuts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(i)
            if i:
                ranks[i - 1] = rank(i - 1)
        return cuts

    def merge_long(self, text: str, cuts: list[int]) -> list[int]:
        """The same merges in the same order, with the candidates in a heap."""
        following = dict(zip(cuts, cuts[1:]))
        before = dict(zip(cuts[1:], cuts))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int | None) -> None:
            b = following.get(a)
            c = following.get(b)
            if a is not None and c is not None and (rank := self.ranks.get((text[a:b], text[b:c]))) is not None:
                heapq.heappush(heap, (rank, a, b, c))

        for a in cuts[:-2]:
            offer(a)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if following.get(a) == b and following.get(b) == c:
                following[a], before[c] = c, a
                del following[b], before[b]
                offer(before.get(a))
                offer(a)
        return [*following, cuts[-1]]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = array("I", [self.vocab[p] for p in self.parts(word)]).tobytes()
        return ids

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.cutter.words(text)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; the names of special tokens keep their ids."""
        return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special
                        else self.encode_plain(part) for part in self.cutter.split_special(text))

    def decode(self, ids: bytes) -> str:
        """The tokens with a space between them, special ones included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def load(spec: str) -> WordBpe:
    """One encoder per worker process and tokenizer file."""
    return WordBpe(spec)


def read_spec(path: str) -> str:
    """The tokenizer file's text; it travels with the job, so workers need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(documents: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text",
                     with_text: bool = False) -> DataFrame:
    """One row per document: its id and packed ``ids``, and with ``with_text`` also what they decode to.

    A null text counts as empty: no ids, and an empty ``decoded``.  Results leave in small batches, so memory
    does not depend on how many rows Spark sends at once.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), BATCH_CHARS):
                ids = [bpe.encode(t or "") for t in texts]
                columns = [batch.column(0).slice(at, len(texts)), pa.array(ids, pa.binary())]
                if with_text:
                    columns.append(pa.array([bpe.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][:len(columns)])
                at += len(texts)

    schema = f"id {dict(documents.dtypes)[id_column]}, ids binary" + ", decoded string" * with_text
    return documents.select(F.col(id_column).alias("id"), text_column).mapInArrow(work, schema).withColumnRenamed(
        "id", id_column)
