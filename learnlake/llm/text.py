"""What the text operators share: column functions over Arrow batches, and words as numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
SLICE_CHARS = 4_000_000


def slices(values: pa.Array, max_chars: int) -> Iterator[list]:
    """The values in lists whose lengths sum to about ``max_chars``; a longer value has its own list."""
    part, size = [], 0
    for value in values.to_pylist():
        length = len(value) if value is not None else 0
        if part and size + length > max_chars:
            yield part
            part, size = [], 0
        part.append(value)
        size += length
    if part:
        yield part


def batch_column(make: Callable[[], Callable[[list], pa.Array]], return_type: str,
                 max_chars: int = SLICE_CHARS) -> Callable[[Column], Column]:
    """A column function that works on many texts (or binary values) at once.

    ``make`` runs once in each task and returns a function from a list of values to an Arrow array of
    the same length.  The values come in lists of bounded size, so memory does not depend on the batch.
    The result is marked nondeterministic: Spark then evaluates it once, however often it is used.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for values in batches:
            yield pa.concat_arrays([work(part) for part in slices(values, max_chars)] or [work([])])

    return F.arrow_udf(run, return_type).asNondeterministic()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_codes(word_lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in one array of codes, the text each one stands in, and the distinct words by code."""
    sizes = np.fromiter(map(len, word_lists), np.int64, len(word_lists))
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = [w for ws in word_lists for w in ws]
    codes, distinct = pd.factorize(flat)
    return codes.astype(np.int64), np.repeat(np.arange(len(word_lists)), sizes), distinct


def most_frequent(counted: DataFrame, column: str, limit: int) -> DataFrame:
    """The ``limit`` rows of ``counted`` with the largest ``n``, ties by ``column``.

    Counts are read twice, so they should be stored.  The rows of each count are counted first; tasks then hand on
    only rows that may be among the first, instead of ``limit`` rows each.
    """
    least = total = 0
    for least, rows in sorted(counted.groupBy("n").count().collect(), reverse=True):
        total += rows
        if total >= limit:
            break
    return counted.where(F.col("n") >= least).orderBy(F.desc("n"), column).limit(limit)
