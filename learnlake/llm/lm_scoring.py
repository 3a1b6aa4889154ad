"""Score documents by how well each token can be predicted from the tokens on both sides.

Frequent words are tokens of their own; other words are spelled with frequent parts of words, characters or
bytes, so every text can be told apart from every other.  A network predicts each token from the embeddings
of its neighbours.  Spark counts the words of all documents, from which the vocabulary is made, and deals all
documents to tasks in random order.  Tasks train copies of the network on their share of the documents, and after
every round the copies are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.text import batch_column, most_frequent, slices, word_codes, words
from learnlake.session import checkpoint_dir

FREQUENT_WORDS = 12_000
FREQUENT_PARTS = 4_000
PART_CHARS = 3
#: Parts start with a space, which no word has.
PART = b" "
#: So many tokens on each side are seen.
REACH = 3
PLACES = [p for p in range(-REACH, REACH + 1) if p]
SIZE = 32
#: Tokens are predicted in two steps, group and member, which together give each token's own probability.
GROUPS = 128
BATCH = 4_096
#: So many are scored at once: their numbers stay in a core's cache.
SCORED = 2_048
#: Training sees all words, and no fewer than LEAST_WORDS, if need be by repetition.
LEAST_WORDS = 1_000_000
#: A text is repeated so many times at most.
MOST_PASSES = 100
#: Each task trains on about so many words; several tasks average their networks after every round.
TASK_WORDS = 4_000_000
ROUNDS = 4
#: Multiplications in a matrix product that is done without threads.
UNTHREADED = 2**18
#: Numbers of a network that travel and are averaged together.
SLICE = 4_096
#: Spellings that a task remembers.
REMEMBERED_PARTS = 200_000
#: A task hands on its counts when it holds so many distinct words.
HELD_WORDS = 500_000


def parts(word: bytes) -> list[str]:
    text = word.decode("utf-8", "surrogatepass")
    return [text[i:i + PART_CHARS] for i in range(0, len(text), PART_CHARS)]


def as_part(text: str) -> bytes:
    return PART + text.encode("utf-8", "surrogatepass")


def part_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of all words, one word after another, each as one number, and how many each word has.

    A part's three characters take 21 bits each, and 0 stands for none.
    """
    text = b"".join(word + PART for word in words).decode("utf-8", "surrogatepass")
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
    ends = np.flatnonzero(chars == ord(PART) + 1)
    chars[ends] = 0
    starts = np.r_[0, ends + 1][:-1]
    per_word = -(-(ends - starts) // PART_CHARS)
    at = PART_CHARS * runs_of(np.zeros(len(ends), np.int64), per_word) + np.repeat(starts, per_word)
    chars = np.r_[chars, 0]
    second = chars[at + 1]
    third = np.where(second > 0, chars[np.minimum(at + 2, len(chars) - 1)], 0)
    return chars[at] | second << 21 | third << 42, per_word


def runs_of(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each ``first`` so many whole numbers from it on."""
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def count_batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])


def word_counts(documents: DataFrame, text_column: str) -> DataFrame:
    """One row (token, n) for each distinct word of all texts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for texts in slices(batch.column(0), 2_000_000):
                for text in texts:
                    counts.update(words(text))
                if len(counts) > HELD_WORDS:
                    yield count_batch(counts)
                    counts = Counter()
        yield count_batch(counts)

    return documents.select(text_column).mapInArrow(work, "token binary, n long").groupBy("token").agg(
        F.sum("n").alias("n"))


def part_counts(counted: DataFrame, whole: set[bytes]) -> DataFrame:
    """How often each part, and each character, occurs in the words that are not in ``whole``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in whole:
                    for part in parts(word):
                        for piece in {part, *part}:
                            counts[as_part(piece)] += n
            if len(counts) > HELD_WORDS:
                yield count_batch(counts)
                counts = Counter()
        yield count_batch(counts)

    return counted.mapInArrow(work, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def frequencies(counted: DataFrame, limit: int) -> dict[bytes, int]:
    """The most frequent tokens with their counts."""
    stored = counted.persist()
    found = {bytes(r.token): r.n for r in most_frequent(stored, "token", limit).collect()}
    stored.unpersist()
    return found


@dataclass
class Vocabulary:
    """Tokens numbered by falling frequency; the number after the last stands beside the ends of a text."""

    numbers: dict[bytes, int]
    #: Spellings of parts met before, by key.
    spelled_parts: dict[int, list[int]] = field(default_factory=dict, repr=False)

    @classmethod
    def build(cls, counts: dict[bytes, int]) -> tuple[Vocabulary, np.ndarray]:
        """The vocabulary and the frequency of each token.  All single bytes are in it."""
        counts = {PART * 2 + bytes([b]): 1 for b in range(256)} | counts
        order = sorted(counts, key=lambda t: (-counts[t], t))
        return cls({t: i for i, t in enumerate(order)}), np.array([counts[t] for t in order], float)

    def spell(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words' tokens, one word after another, and how many each word has."""
        whole = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        rare = whole < 0
        keys, per_word = part_keys(distinct[rare])
        codes, different = pd.factorize(keys)
        spelled = [self.spelled_parts.get(k) or self.spell_part(k) for k in different.tolist()]
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        numbers = np.fromiter(chain.from_iterable(spelled), np.int64, int(lengths.sum()))
        per_part = lengths[codes]
        sizes = np.ones(len(distinct), np.int64)
        ends = np.r_[0, np.cumsum(per_part)][np.r_[0, np.cumsum(per_word)]]
        sizes[rare] = np.diff(ends)
        flat, in_rare = np.empty(int(sizes.sum()), np.int64), np.repeat(rare, sizes)
        flat[in_rare] = numbers[runs_of((np.cumsum(lengths) - lengths)[codes], per_part)]
        flat[~in_rare] = whole[~rare]
        return flat, sizes

    def spell_part(self, key: int) -> list[int]:
        """The numbers of a part's tokens, remembered."""
        part = "".join(chr((key >> shift & 0x1FFFFF) - 1) for shift in (0, 21, 42) if key >> shift)
        number = self.numbers.get(as_part(part))
        found = [number] if number is not None else [n for char in map(as_part, part) for n in self.spell_char(char)]
        if len(self.spelled_parts) >= REMEMBERED_PARTS:
            self.spelled_parts.clear()
        self.spelled_parts[key] = found
        return found

    def spell_char(self, char: bytes) -> list[int]:
        number = self.numbers.get(char)
        return [number] if number is not None else [self.numbers[PART * 2 + bytes([b])] for b in char[len(PART):]]

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts as one row of tokens with REACH edges around each; where tokens stand, their texts; words a text."""
        codes, owner, distinct = word_codes([words(t) for t in texts])
        flat, sizes = self.spell(distinct)
        each = sizes[codes]
        tokens = flat[runs_of((np.cumsum(sizes) - sizes)[codes], each)]
        text = np.repeat(owner, each)
        at = np.arange(len(tokens)) + REACH * (text + 1)
        row = np.full(len(tokens) + REACH * (len(texts) + 1), len(self.numbers))
        row[at] = tokens
        return row, at, text, np.bincount(owner, minlength=len(texts))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in pieces too small for the linear algebra library to start threads.

    Spark runs a task on each core already; further threads would wait for work at full speed.
    """
    rows = max(1, UNTHREADED // b.size)
    even = len(a) // rows * rows
    out = np.empty((len(a), b.shape[1]), np.float32)
    np.matmul(a[:even].reshape(-1, rows, a.shape[1]), b, out=out[:even].reshape(-1, rows, b.shape[1]))
    np.matmul(a[even:], b, out=out[even:])
    return out


def summed_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` in such pieces."""
    rows = max(1, UNTHREADED // (a.shape[1] * b.shape[1]))
    even = len(a) // rows * rows
    parts = np.matmul(a[:even].reshape(-1, rows, a.shape[1]).transpose(0, 2, 1), b[:even].reshape(-1, rows, b.shape[1]))
    return parts.sum(axis=0) + a[even:].T @ b[even:]


def log_totals(scores: np.ndarray) -> np.ndarray:
    """Log of the summed exponentials of each row; ``scores`` becomes the exponentials over their sum."""
    kept = scores.copy() if np.abs(scores).max() > 80 else None
    if kept is not None:
        scores -= kept.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    total = scores.sum(axis=1)
    scores *= (1 / total)[:, None]
    return np.log(total) if kept is None else np.log(total) + kept.max(axis=1)


def log_shares(inputs: np.ndarray, weights: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each row of ``inputs @ weights`` the log of its softmax at the column ``own``."""
    out = np.empty(len(inputs), np.float32)
    for k in range(0, len(inputs), SCORED):
        part = inputs[k:k + SCORED]
        scores = product(part, weights)
        mine = scores.ravel()[np.arange(0, scores.size, scores.shape[1]) + own[k:k + SCORED]]
        with np.errstate(over="ignore"):
            total = np.exp(scores, out=scores).sum(axis=1)
        if 1e-30 < total.min() and total.max() < np.inf:
            out[k:k + SCORED] = mine - np.log(total)
        else:
            out[k:k + SCORED] = mine - log_totals(product(part, weights))
    return out


@dataclass
class TokenNetwork:
    """Embeddings, weighted by place and summed, give a hidden layer that predicts the group and the token in it."""

    bounds: np.ndarray
    params: list[np.ndarray]
    squares: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 0) -> TokenNetwork:
        """A network that predicts each token by its frequency alone.

        Groups are runs of tokens, shorter where tokens are frequent.
        """
        mass = np.cumsum(np.sqrt(counts))
        bounds = np.unique(np.r_[0, np.searchsorted(mass, mass[-1] * np.arange(1, GROUPS) / GROUPS), len(counts)])
        group = np.add.reduceat(counts, bounds[:-1])
        rng = np.random.default_rng(seed)
        params = [rng.normal(0, 0.3, (len(counts) + 1, SIZE)), np.ones((2 * REACH, SIZE)),
                  rng.normal(0, 0.05, (SIZE, len(group))), np.log(group / group.sum()),
                  rng.normal(0, 0.05, (len(counts), SIZE)), np.log(counts / np.repeat(group, np.diff(bounds)))]
        params[1] += rng.normal(0, 0.5, params[1].shape)
        params = [p.astype(np.float32) for p in params]
        return cls(bounds, params, [np.full_like(p, 1e-6) for p in params])

    def packed(self) -> np.ndarray:
        """All numbers of the network and its training in one row."""
        return np.concatenate([p.ravel() for p in (*self.params, *self.squares)])

    @classmethod
    def unpacked(cls, bounds: np.ndarray, shapes: list[tuple[int, ...]], numbers: np.ndarray) -> TokenNetwork:
        ends = np.cumsum([np.prod(shape, dtype=int) for shape in shapes * 2])
        parts = [part.reshape(shape).copy() for part, shape in zip(np.split(numbers, ends[:-1]), shapes * 2)]
        return cls(bounds, parts[:len(shapes)], parts[len(shapes):])

    def hidden(self, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.params[0][row]
        inner = np.zeros_like(embedded)
        middle, weighted = inner[REACH:-REACH], np.empty_like(embedded[2 * REACH:])
        for place, weight in zip(PLACES, self.params[1]):
            middle += np.multiply(embedded[REACH + place:len(row) - REACH + place], weight, out=weighted)
        return embedded, np.tanh(inner[at])

    def by_group(self, tokens: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, int, np.ndarray]]]:
        """Each token's group, and for each group its first and last token and where its tokens stand."""
        group = np.searchsorted(self.bounds, tokens, "right") - 1
        order = np.argsort(group.astype(np.int16), kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.bounds)))
        return group, ((self.bounds[g], self.bounds[g + 1], order[ends[g]:ends[g + 1]])
                       for g in np.flatnonzero(np.diff(ends)))

    def log_chances(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log probability of each token at ``at``, given its neighbours."""
        _, _, out, out_bias, member, member_bias = self.params
        tokens = row[at]
        group, runs = self.by_group(tokens)
        # The last input is always 1, and the last weights are the biases.
        hidden = np.ones((len(at), SIZE + 1), np.float32)
        for k, (part, places) in zip(range(0, len(at), SCORED), cut(row, at, SCORED)):
            hidden[k:k + SCORED, :-1] = self.hidden(part, places)[1]
        chances = log_shares(hidden, np.vstack([out, out_bias]), group)
        for low, high, where in runs:
            if high - low > 1:
                weights = np.vstack([member[low:high].T, member_bias[low:high]])
                chances[where] += log_shares(hidden[where], weights, tokens[where] - low)
        return chances

    def learn(self, row: np.ndarray, at: np.ndarray, rate: float = 0.1) -> None:
        """One step of Adagrad on the cross entropy of the tokens at ``at``."""
        table, weights, out, out_bias, member, member_bias = self.params

        def step(k: int, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
            gradient = gradient / np.float32(len(at))
            squares = self.squares[k][rows] + gradient * gradient
            self.squares[k][rows] = squares
            self.params[k][rows] -= np.float32(rate) * gradient / np.sqrt(squares)

        tokens, (embedded, hidden) = row[at], self.hidden(row, at)
        group, runs = self.by_group(tokens)
        error = product(hidden, out) + out_bias
        log_totals(error)
        error[np.arange(len(at)), group] -= 1
        back = product(error, out.T)
        step(2, slice(None), summed_products(hidden, error))
        step(3, slice(None), error.sum(axis=0))
        for low, high, where in runs:
            if high - low == 1:
                continue
            here = hidden[where]
            error = product(here, member[low:high].T) + member_bias[low:high]
            log_totals(error)
            error[np.arange(len(where)), tokens[where] - low] -= 1
            back[where] += product(error, member[low:high])
            step(4, slice(low, high), summed_products(error, here))
            step(5, slice(low, high), error.sum(axis=0))
        inner = np.zeros_like(embedded)
        inner[at] = back * (1 - hidden ** 2)
        inner, spread = inner[REACH:-REACH], np.zeros_like(embedded)
        moved = np.empty_like(weights)
        for k, place in enumerate(PLACES):
            seen = slice(REACH + place, len(row) - REACH + place)
            moved[k] = np.einsum("ij,ij->j", inner, embedded[seen])
            spread[seen] += weights[k] * inner
        step(1, slice(None), moved)
        order = np.argsort(row, kind="stable")
        used, first = np.unique(row[order], return_index=True)
        step(0, used, np.add.reduceat(spread[order], first))


def batches(texts: Iterable[str | None], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of tokens, as the network takes them, of BATCH tokens each; long texts are spread over several."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size > 50 * BATCH:
            yield from cut(*vocabulary.read(held)[:2])
            held, size = [], 0
    if held:
        yield from cut(*vocabulary.read(held)[:2])


def cut(row: np.ndarray, at: np.ndarray, size: int = BATCH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for k in range(0, len(at), size):
        part = at[k:k + size]
        yield row[part[0] - REACH:part[-1] + REACH + 1], part - part[0] + REACH


def averaged(copies: DataFrame) -> DataFrame:
    """The mean of all networks, slice by slice."""
    def mean(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), np.float32).astype(float) for v in group["numbers"])
        numbers = (total / group.num_rows).astype(np.float32).tobytes()
        return pa.table({"place": group["place"][:1], "numbers": pa.array([numbers], pa.binary())})

    return copies.groupBy("place").applyInArrow(mean, "place int, numbers binary")


def train(documents: DataFrame, text_column: str, n_words: int, vocabulary: Vocabulary, network: TokenNetwork) -> TokenNetwork:
    """Train on all documents in random order; only the averaged network reaches the driver."""
    passes = min(MOST_PASSES, max(1, round(LEAST_WORDS / n_words)))
    tasks = max(1, round(n_words / TASK_WORDS))
    rounds = ROUNDS if tasks > 1 else 1
    checkpoint_dir(documents.sparkSession)
    dealt = documents.select(
        F.col(text_column).alias("text"), F.floor(F.rand(2) * rounds).alias("round"),
        F.floor(F.rand(3) * tasks).cast("int").alias("task"), F.rand(4).alias("turn")).checkpoint()

    def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = TokenNetwork.unpacked(network.bounds, shapes, packed)
        texts = (text for part in parts for text in part["text"].to_pylist())
        # Only a corpus of fewer than LEAST_WORDS words is repeated, so it fits in memory.
        for row, at in batches(texts if passes == 1 else chain.from_iterable(repeat(list(texts), passes)), vocabulary):
            mine.learn(row, at)
        numbers = mine.packed()
        for place in range(0, len(numbers), SLICE):
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array(
                [numbers[place:place + SLICE].tobytes()], pa.binary())], ["place", "numbers"])

    shapes, packed = [p.shape for p in network.params], network.packed()
    for k in range(rounds):
        share = dealt.where(F.col("round") == k).repartitionById(tasks, F.col("task")).sortWithinPartitions("turn")
        slices = averaged(share.select("text").mapInArrow(learn, "place int, numbers binary")).collect()
        packed = np.frombuffer(b"".join(r.numbers for r in sorted(slices)), np.float32)
    return TokenNetwork.unpacked(network.bounds, shapes, packed)


@dataclass(frozen=True)
class WindowModel:
    """Log probability of every token of a text, given the tokens on both sides."""

    vocabulary: Vocabulary
    network: TokenNetwork

    @classmethod
    def fit(cls, documents: DataFrame, text_column: str = "text") -> WindowModel:
        """Count the words of every document and train on batches drawn from all of them."""
        counted = word_counts(documents, text_column).persist()
        n_words = counted.agg(F.sum("n")).first()[0] or 0
        whole = {bytes(r.token): r.n for r in most_frequent(counted, "token", FREQUENT_WORDS).collect()}
        pieces = frequencies(part_counts(counted, set(whole)), FREQUENT_PARTS)
        counted.unpersist()
        vocabulary, counts = Vocabulary.build(whole | pieces)
        network = TokenNetwork.start(counts)
        if n_words:
            network = train(documents, text_column, n_words, vocabulary, network)
        return cls(vocabulary, TokenNetwork(network.bounds, network.params))

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and summed log probability of each text."""
        row, at, text, sizes = self.vocabulary.read(texts)
        return sizes, np.bincount(text, self.network.log_chances(row, at), len(texts))


def score_column(model: WindowModel):
    """Column function: ``n_words`` and ``log_likelihood`` of a text."""
    def work(texts: list[str | None]) -> pa.Array:
        sizes, sums = model.score(texts)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())],
                                          ["n_words", "log_likelihood"])

    return batch_column(lambda: work, "n_words long, log_likelihood double", max_chars=1_000_000)


def score_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` per word.

    A null or empty text has no words, a log likelihood of zero and a null mean.
    """
    score = score_column(WindowModel.fit(documents, text_column))
    return documents.select(F.col(id_column), score(F.col(text_column)).alias("score")).select(
        id_column, "score.*", F.expr("score.log_likelihood / nullif(score.n_words, 0)").alias("mean_log_likelihood"))
