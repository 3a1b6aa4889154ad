"""Count the tokens of every text without encoding it whole.

A text's number of tokens is the sum over its words, so only each word's length in tokens is needed.  It is
looked up in two tiers.  The first is a compact table of the corpus's frequent words, which every worker gets
with the job; the words of all texts are counted for it.  The second remembers what a worker had to encode itself.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.text import batch_column, free_name, most_frequent, slices
from learnlake.llm.word_cut import WordCutter, byte_letters

#: Words in the table that is sent to all workers; longer ones are left to the second tier.
FREQUENT_WORDS = 50_000
LONGEST_WORD = 64
#: A task hands on its counts when it holds so many words; a worker remembers the lengths of so many.
HELD_WORDS = 200_000
REMEMBERED_WORDS = 400_000
BATCH_CHARS = 1_000_000


class WordLengths(dict):
    """The number of tokens of each word: the frequent ones from a table, others encoded once and remembered."""

    def __init__(self, spec: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.cutter = WordCutter(spec)
        self.model = self.cutter.library.model
        self.letters = dict(enumerate(byte_letters()))
        self.frequent = frequent

    def __missing__(self, word: str) -> int:
        if len(self) >= len(self.frequent) + REMEMBERED_WORDS:
            self.clear()
            self.update(self.frequent)
        length = self[word] = len(self.model.tokenize(word.encode("utf-8").decode("latin-1").translate(self.letters)))
        return length

    def count(self, text: str | None) -> int:
        total = 0
        for part in self.cutter.split_special(text or ""):
            total += 1 if part in self.cutter.special else sum(map(self.__getitem__, self.cutter.words(part)))
        return total


@functools.lru_cache(maxsize=2)
def load(spec: str, packed: tuple[bytes, bytes]) -> WordLengths:
    """One set of lengths per worker process, tokenizer file and table."""
    words, lengths = packed
    names = words.decode("utf-8").split("\n") if words else []
    return WordLengths(spec, dict(zip(names, np.frombuffer(lengths, np.uint8).tolist())))


def count_batch(counts: Counter) -> pa.RecordBatch:
    kept = {w: n for w, n in counts.items() if len(w) <= LONGEST_WORD}
    return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                      ["word", "n"])


def frequent_words(documents: DataFrame, spec: str, text_column: str = "text",
                   limit: int = FREQUENT_WORDS) -> tuple[bytes, bytes]:
    """The table of frequent words: the words, a line each, and a byte for each one's number of tokens.

    The words of every text are counted; one that occurs once gains nothing from the table.
    """
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, counts = WordCutter(spec), Counter()
        for batch in batches:
            for texts in slices(batch.column(0), BATCH_CHARS):
                for text in texts:
                    for part in cutter.split_special(text or ""):
                        if part not in cutter.special:
                            counts.update(cutter.words(part))
                if len(counts) > HELD_WORDS:
                    yield count_batch(counts)
                    counts = Counter()
        yield count_batch(counts)

    merged = documents.select(text_column).mapInArrow(survey, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where("n > 1").persist()
    words = [r.word for r in most_frequent(merged, "word", limit).collect()]
    merged.unpersist()
    lengths = WordLengths(spec, {})
    known = [(w, n) for w in words if (n := lengths[w]) < 256]
    return "\n".join(w for w, _ in known).encode(), bytes(n for _, n in known)


def count_tokens(documents: DataFrame, spec: str, text_column: str = "text", limit: int | None = None,
                 count_column: str = "n_tokens", over_column: str = "over_limit") -> DataFrame:
    """``documents`` with ``n_tokens`` and, given a ``limit``, whether it is exceeded.

    Numbers are those of the tokenizers library without tokens added at the ends.  A null, empty or blank text
    has none; the name of a special token inside a text is one token.  Repeated rows are counted each.  Where
    ``documents`` has a column of a new one's name, the new name gets an underscore.
    """
    packed = frequent_words(documents, spec, text_column)

    def make():
        lengths = load(spec, packed)
        return lambda texts: pa.array(map(lengths.count, texts), pa.int64())

    count = free_name(documents, count_column)
    counted = documents.withColumn(count, batch_column(make, "long", BATCH_CHARS)(F.col(text_column)))
    return counted if limit is None else counted.withColumn(free_name(counted, over_column), F.col(count) > limit)
