"""Personal data in texts: patterns with checks, made consistent over each document by a skip-chain CRF.

Patterns find the clear cases (base spans).  Other numbers and addresses of a text are candidates.  All of
them are nodes of a conditional random field with edges between neighbours and, across any distance,
between mentions of the same or nearly the same value.  Loopy message passing then labels a candidate by
its own looks and by what its other mentions are, so "(918) 555-3922" counts as a phone number where the
text also has "+1 (918) 555-3922".  Base spans keep their labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.text import batch_column, free_name

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: the kinds, then "none of them".
OTHER = len(KINDS)
LABELS = OTHER + 1
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind keep long runs of digits from being tried from every start.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}|\(?[0-9](?:[ ().-]{0,3}[0-9])++")
HINT = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]+")

DIGIT_STEPS = (1, 4, 7, 9, 12, 16, 20)
FEATURES = len(DIGIT_STEPS) + 1 + 5
SAME_DIGITS = 7
ROUNDS = 10
#: How strongly mentions of one value agree before any data says so.
SKIP_PRIOR = 6.0


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end()))
        last = match.end() if match else at + 1
        at = text.find("@", last)
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the clear cases, by start and then kind; kinds may overlap each other."""
    if not HINT.search(text):
        return []
    found = [(a, b, 0) for a, b in emails(text)]
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def mentions(text: str) -> list[tuple[int, int, int]]:
    """Base spans and, clear of them, all other candidates, with label -1 for the latter."""
    base = base_spans(text)
    if not HINT.search(text):
        return base
    free, k, covered = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while k < len(base) and base[k][0] < m.end():
            covered = max(covered, base[k][1])
            k += 1
        if covered <= m.start():
            free.append((m.start(), m.end(), -1))
    return sorted(base + free)


def looks(text: str) -> int:
    """What a mention looks like, as a bit set: its number of digits by steps, and its marks."""
    digits = NOT_DIGIT.sub("", text)
    step = sum(len(digits) >= s for s in DIGIT_STEPS)
    marks = (text.startswith("+"), "@" in text, text.count(".") == 3, "(" in text,
             12 <= len(digits) <= 19 and luhn(digits))
    return 1 << step | sum(bool(mark) << len(DIGIT_STEPS) + 1 + i for i, mark in enumerate(marks))


def value_key(text: str) -> str:
    """Mentions with the same key name the same value: the last digits of numbers, the name before an @."""
    if "@" in text:
        return text.lower().partition("@")[0]
    digits = NOT_DIGIT.sub("", text)
    return digits[-10:] if len(digits) >= SAME_DIGITS else ""


@dataclass
class Field:
    """The mentions of several texts as one graph."""

    owner: np.ndarray
    spans: list[tuple[int, int, int]]
    looks: np.ndarray
    #: For each mention the next one in its text, and the next one with the same value; -1 if none.
    following: np.ndarray
    again: np.ndarray
    #: The first mention with the same value.
    value: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Field:
        owner, spans, shapes, following, again, first = [], [], [], [], [], []
        for t, text in enumerate(texts):
            latest: dict[str, int] = {}
            found = mentions(text or "")
            for i, (start, end, label) in enumerate(found):
                node, value = len(spans), text[start:end]
                key = value_key(value) or f"{node}"
                if key in latest:
                    again[latest[key]] = node
                first.append(first[latest[key]] if key in latest else node)
                latest[key] = node
                owner.append(t)
                spans.append((start, end, label))
                shapes.append(looks(value))
                following.append(node + 1 if i + 1 < len(found) else -1)
                again.append(-1)
        return cls(*(np.array(owner, np.int64), spans, np.array(shapes, np.int64)),
                   *(np.array(column, np.int64) for column in (following, again, first)))

    def given(self) -> np.ndarray:
        """Labels to learn from: those of the base spans, and OTHER for candidates.

        Candidates that share their value with a base span have LABELS, for unknown: whether they are
        personal data is what the model is asked.
        """
        labels = np.array([s[2] for s in self.spans], np.int64)
        unknown = np.isin(self.value, self.value[labels >= 0])
        return np.where(labels >= 0, labels, np.where(unknown, LABELS, OTHER))


def feature_rows(shapes: np.ndarray) -> np.ndarray:
    return (shapes[:, None] >> np.arange(FEATURES) & 1).astype(float)


@dataclass(frozen=True)
class SkipChain:
    """Log potentials: looks by label, label by following label, label by label of the same value."""

    node: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(cls, rows: list[tuple[int, int, int, int, int, int, int]], steps: int = 400) -> SkipChain:
        """Maximise the pseudo-likelihood of counted cases.

        A case is (looks, label, label before, label after, label of the value's earlier mention, of its
        later mention, count), with LABELS where there is none.
        """
        prior = SKIP_PRIOR * np.eye(LABELS)
        if not rows:
            return cls(np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS)), prior)
        shapes, label, before, after, earlier, later, count = np.array(rows, np.int64).T
        x, y = feature_rows(shapes), np.eye(LABELS)[label]
        one_hot = np.eye(LABELS + 1)[:, :LABELS]
        before, after, same = one_hot[before], one_hot[after], one_hot[earlier] + one_hot[later]
        # The square root keeps rare cases from drowning among common ones.
        weight = np.sqrt(count)[:, None] / np.sqrt(count).sum()
        node, chain, skip = np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS)), prior
        for _ in range(steps):
            score = x @ node + before @ chain + after @ chain.T + same @ skip
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            error = weight * (y - chance / chance.sum(axis=1, keepdims=True))
            node += x.T @ error - 1e-4 * node
            chain += before.T @ error + error.T @ after - 1e-4 * chain
            change = same.T @ error
            skip = skip + change + change.T - 1e-3 * (skip - prior)
        return cls(node, chain, skip)

    def label(self, field: Field) -> np.ndarray:
        """The likeliest label of each mention after loopy message passing; base spans stay what they are."""
        local = feature_rows(field.looks) @ self.node
        known = np.array([s[2] for s in field.spans], np.int64)
        local[known >= 0] = -1e3
        local[np.flatnonzero(known >= 0), known[known >= 0]] = 0
        parts = []
        for target, table in ((field.following, self.chain), (field.again, self.skip)):
            a = np.flatnonzero(target >= 0)
            parts += [(a, target[a], table), (target[a], a, table.T)]
        source, target = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        tables = np.concatenate([np.broadcast_to(t, (len(a), LABELS, LABELS)) for a, _, t in parts])
        sizes = [len(p[0]) for p in parts]
        place = np.arange(len(source))
        back = np.concatenate([place[sizes[0]:2 * sizes[0]], place[:sizes[0]],
                               place[2 * sizes[0] + sizes[2]:], place[2 * sizes[0]:2 * sizes[0] + sizes[2]]])
        messages = np.zeros((len(source), LABELS))
        for _ in range(ROUNDS):
            belief = local.copy()
            np.add.at(belief, target, messages)
            leaving = belief[source] - messages[back]
            joint = leaving[:, :, None] + tables
            top = joint.max(axis=1)
            messages = top + np.log(np.exp(joint - top[:, None]).sum(axis=1))
            messages -= messages.max(axis=1, keepdims=True)
        np.add.at(local, target, messages)
        return np.where(known >= 0, known, local.argmax(axis=1))


def case_column():
    """Column function: the cases of a text that a model learns from, as packed integers."""
    def work(texts: list[str | None]) -> pa.Array:
        field = Field.of(texts)
        given = np.r_[field.given(), LABELS]
        before, earlier = np.full(len(given), LABELS), np.full(len(given), LABELS)
        before[field.following] = given[:-1]
        earlier[field.again] = given[:-1]
        columns = (field.looks, given[:-1], before[:-1], given[field.following], earlier[:-1], given[field.again])
        packed = np.zeros(len(field.looks), np.int64)
        for column in columns:
            packed = packed << (0 if column is field.looks else 4) | column
        ends = np.searchsorted(field.owner, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(packed))

    return batch_column(lambda: work, "array<long>")


def learn(documents: DataFrame, text_column: str = "text") -> SkipChain:
    """A model of all mentions in all documents.

    Spark counts equal cases first.  Their number is bounded by the kinds of looks and labels, a few
    thousand at most, whatever the size of the corpus; only these counts reach the driver.
    """
    cases = (documents.select(F.explode(case_column()(F.col(text_column))).alias("case"))
             .where(F.shiftright("case", 16).bitwiseAND(15) < LABELS).groupBy("case").count().collect())
    return SkipChain.fit(sorted((c >> 20, *(c >> shift & 15 for shift in (16, 12, 8, 4, 0)), n) for c, n in cases))


def span_column(model: SkipChain):
    """Column function: all spans of personal data in a text, by start and then kind.

    ``base`` tells pattern finds from those that the model adds.  A null or empty text has none.
    """
    def work(texts: list[str | None]) -> pa.Array:
        field = Field.of(texts)
        spans: list[list[tuple]] = [[] for _ in texts]
        if field.spans:
            for t, (start, end, given), label in zip(field.owner, field.spans, model.label(field)):
                if label != OTHER:
                    spans[t].append((start, int(label), end, given >= 0))
        rows = [[{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in sorted(found)]
                for found in spans]
        return pa.array(rows, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])))

    return batch_column(lambda: work, SPAN_TYPE)


def find_pii(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, base) in code points."""
    spans = span_column(learn(documents, text_column))
    return documents.select(F.col(id_column), spans(F.col(text_column)).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each span; of overlapping spans the first one names the place."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        ahead = span["start"] >= state["at"]
        done = F.when(ahead, F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                                      F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(
        text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_pii(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with personal data in the text replaced by its kind; all else unchanged.

    Null and empty texts stay as they are, and a repeated row gives the same result each time.
    """
    name = free_name(documents, "spans")
    spans = span_column(learn(documents, text_column))
    found = documents.withColumn(name, spans(F.col(text_column)))
    return found.withColumn(text_column, masked(F.col(text_column), F.col(name))).drop(name)
