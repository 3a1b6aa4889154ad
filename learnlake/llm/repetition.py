"""Quality rules on repetition inside a text, found with a suffix array over its words.

The suffixes of a text are sorted by prefix doubling.  Neighbours in that order that share a long
prefix are the occurrences of a repeated passage, and the shared length is the longest repeat that
starts there.  The union of these passages tells how much of the text is said more than once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.text import SPACES, batch_column, free_name, word_codes, words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class RepetitionRules:
    """Limits a text must keep.

    A passage counts as repeated from ``window`` words on.  A text fails with fewer than ``min_words``
    words, with more than ``max_repeat_percent`` of its words inside repeated passages, or with a single
    repeated passage of more than ``max_longest`` words.
    """

    window: int = 8
    min_words: int = 20
    max_repeat_percent: int = 30
    max_longest: int = 100


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes`` and, for each power of two h, the classes of equal h-word prefixes.

    A class is numbered by the place of its first suffix in the sorted order, so a step only has to
    sort the suffixes whose class still has several members.
    """
    n = len(codes)
    _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - counts)[inverse]
    tied = np.flatnonzero(counts[inverse] > 1)
    levels, step = [rank], 1
    while tied.size:
        ahead = tied + step
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + following
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        place = np.arange(len(tied))
        new_class = np.r_[True, key[1:] != key[:-1]]
        old = rank[tied]
        new_group = np.r_[True, old[1:] != old[:-1]]
        first_of_class = np.maximum.accumulate(np.where(new_class, place, 0))
        first_of_group = np.maximum.accumulate(np.where(new_group, place, 0))
        rank = rank.copy()
        rank[tied] = old + first_of_class - first_of_group
        levels.append(rank)
        alone = new_class & np.r_[new_class[1:], True]
        tied = tied[~alone]
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes, levels


def repeated_prefixes(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of repeated passages of at least ``window`` words, with the length of the longest one there."""
    suffixes, levels = suffix_order(codes)
    left, right = suffixes[:-1], suffixes[1:]
    sure = window.bit_length() - 1
    if len(levels) <= sure:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    same = levels[sure][left] == levels[sure][right]
    left, right = left[same], right[same]
    shared = np.zeros(len(left), np.int64)
    n = len(codes)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) < n
        equal = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        shared += equal.astype(np.int64) << k
    long = shared >= window
    return np.concatenate([left[long], right[long]]), np.tile(shared[long], 2)


def repetition_of(word_lists: list[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: how many words lie in repeated passages, and the length of the longest such passage."""
    codes, owner, distinct = word_codes(word_lists)
    covered, longest = np.zeros(len(word_lists), np.int64), np.zeros(len(word_lists), np.int64)
    if len(codes) > window:
        # A word of one text never equals a word of another, so no passage is shared between texts.
        starts, lengths = repeated_prefixes(owner * len(distinct) + codes, window)
        edges = np.bincount(starts, minlength=len(codes) + 1) - np.bincount(
            starts + lengths, minlength=len(codes) + 1)
        covered += np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=len(word_lists))
        np.maximum.at(longest, owner[starts], lengths)
    return covered, longest


def duplicate_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def repetition_stats(window: int = 8):
    """Column function: counts that the quality rules use, over the whole text.

    A null or empty text has zero everywhere.
    """
    def make():
        def work(texts: list[str | None]) -> pa.Array:
            word_lists = [words(t) for t in texts]
            covered, longest = repetition_of(word_lists, window)
            texts = [t or "" for t in texts]
            columns = {
                "n_words": [len(ws) for ws in word_lists],
                "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
                "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
                "n_dup_lines": [duplicate_lines(t) for t in texts],
                "n_repeat_words": covered,
                "longest_repeat": longest,
            }
            return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns.values()],
                                              names=list(columns))
        return work

    return batch_column(make, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                              "n_repeat_words long, longest_repeat long")


def base_failed(stats: Column, rules: RepetitionRules) -> Column:
    """Too few words, or too large a part of them in repeated passages."""
    return ((stats["n_words"] < rules.min_words)
            | (100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]))


def kept(stats: Column, rules: RepetitionRules) -> Column:
    """Whether a text keeps every limit."""
    return ~base_failed(stats, rules) & (stats["longest_repeat"] <= rules.max_longest)


def score_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row per document: its id, the counts, ``base_failed`` and ``kept``.

    Rows are judged one by one, so null or repeated ids and any further columns do no harm.  A null or
    empty text has no words and is not kept.
    """
    measured = documents.select(F.col(id_column), repetition_stats(rules.window)(F.col(text_column)).alias("stats"))
    stats = F.col("stats")
    return measured.select(id_column, "stats.*", base_failed(stats, rules).alias("base_failed"),
                           kept(stats, rules).alias("kept"))


def keep_good_documents(documents: DataFrame, text_column: str = "text",
                        rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text keeps every limit."""
    name = free_name(documents, "stats")
    measured = documents.withColumn(name, repetition_stats(rules.window)(F.col(text_column)))
    return measured.where(kept(F.col(name), rules)).drop(name)
