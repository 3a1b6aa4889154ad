"""Chat conversations as token sequences with a mask of the tokens to learn from.

Texts are encoded apart from the template, whose marks are reserved ids spliced in between: no text can
therefore produce a mark.  Control strings inside a text are escaped all the same, so that the formatted
text read as text is unambiguous too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from learnlake.llm import byte_tokens

BATCH_ROWS = 500


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start`` role ``middle`` text ``end``; the marks take the ids after the vocabulary.

    ``escaped`` lists further control strings, those of other common templates.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    escaped: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learn_from: str = "assistant"

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.start, self.middle, self.end

    def _inside(self) -> re.Pattern:
        """The backslashes, if any, behind the first character of a control string."""
        return re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})"
                                   for c in (*self.marks, *self.escaped)))

    def escape(self, text: str) -> str:
        """Put one more backslash behind the first character of every control string."""
        return self._inside().sub(lambda m: "\\" + m[0], text)

    def unescape(self, text: str) -> str:
        """Take that backslash out again."""
        return self._inside().sub(lambda m: m[0][1:], text)


def encode_turn(encoder: byte_tokens.ByteEncoder, template: ChatTemplate, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a turn, and a mask that is 1 where the text of a learnt role stands."""
    first = encoder.tokenizer.get_vocab_size()
    name, content = (np.frombuffer(encoder.encode(template.escape(s)), "<u4") for s in (role, text))
    ids = np.concatenate([[first], name, [first + 1], content, [first + 2]]).astype(np.int32)
    steps = np.zeros(len(ids) + 1, np.int8)
    if role == template.learn_from:
        begin = len(name) + 2
        steps[begin] += 1
        steps[begin + len(content)] -= 1
    return ids, np.cumsum(steps[:-1], dtype=np.int8)


def format_conversations(conversations: DataFrame, spec: str, template: ChatTemplate = ChatTemplate(),
                         id_column: str = "conv_id") -> DataFrame:
    """One row per turn: conversation id, ``position`` from 0, ``ids`` and ``mask``.

    Turns stand by ``turn``, equal ones by role and text.  A conversation is its rows' ids one after another;
    kept apart, they need no task to hold a long conversation.  Null roles and texts count as empty; rows
    without a conversation id form one conversation.  Repeated rows are repeated turns.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(F.col(id_column).alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.xxhash64(text).alias("tie"), text.alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokens.load(spec, special_as_text=True)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                done = [encode_turn(encoder, template, role.as_py(), text.as_py())
                        for role, text in zip(batch.column("role"), batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], pa.array([ids for ids, _ in done], pa.list_(pa.int32())),
                     pa.array([mask for _, mask in done], pa.list_(pa.int8()))],
                    ["conv", "turn", "role", "tie", "ids", "mask"])

    kinds = dict(turns.dtypes)
    encoded = turns.mapInArrow(work, f"conv {kinds['conv']}, turn {kinds['turn']}, role string, tie long, "
                                     "ids array<int>, mask array<tinyint>")
    order = Window.partitionBy("conv").orderBy("turn", "role", "tie")
    return encoded.select(F.col("conv").alias(id_column), (F.row_number().over(order) - 1).alias("position"),
                          "ids", "mask")


def read_turn(encoder: byte_tokens.ByteEncoder, template: ChatTemplate, ids: np.ndarray,
              mask: np.ndarray) -> tuple[str, str, str, str]:
    """Role, text, formatted text and learnt text of a turn, from its ids and mask alone."""
    first = encoder.tokenizer.get_vocab_size()
    start, middle, end = np.flatnonzero(ids >= first)
    role, text = (encoder.decode(part.tolist()) for part in (ids[start + 1:middle], ids[middle + 1:end]))
    formatted = template.start + role + template.middle + text + template.end
    learnt = encoder.decode(ids[mask == 1].tolist())
    return template.unescape(role), template.unescape(text), formatted, template.unescape(learnt)


def conversation_digests(formatted: DataFrame, spec: str, template: ChatTemplate = ChatTemplate(),
                         id_column: str = "conv_id") -> DataFrame:
    """What formatted conversations say, one row each, to compare with their source.

    ``turns_sha256`` covers role, line end, text, line end of every turn; ``loss_chars`` and ``loss_sha256``
    the learnt text; ``formatted_chars`` is the length of the conversation with its marks.  Turns stream
    through in order, so a conversation of any length takes the memory of one batch.
    """
    ordered = formatted.select(F.col(id_column).alias("conv"), "position", "ids", "mask").repartition(
        "conv").sortWithinPartitions("conv", "position")
    kind = to_arrow_type(ordered.schema["conv"].dataType)
    schema = pa.schema([("conv", kind), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokens.load(spec, special_as_text=True)
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, ids, mask in zip(batch.column("conv").to_pylist(), batch.column("ids"), batch.column("mask")):
                if digest is None or conv != current:
                    if digest:
                        done.append({"conv": current} | digest.row())
                    current, digest = conv, Digest()
                digest.add(*read_turn(encoder, template, np.array(ids.values), np.array(mask.values)))
            yield pa.RecordBatch.from_pylist(done, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv": current} | digest.row()], schema)

    return ordered.mapInArrow(work, f"conv {dict(ordered.dtypes)['conv']}, n_turns long, turns_sha256 string, "
                                    "loss_chars long, loss_sha256 string, formatted_chars long").withColumnRenamed(
        "conv", id_column)


class Digest:
    """Running digests of one conversation."""

    def __init__(self):
        self.turns, self.learnt = hashlib.sha256(), hashlib.sha256()
        self.count = self.learnt_chars = self.chars = 0

    def add(self, role: str, text: str, formatted: str, learnt: str) -> None:
        self.turns.update(f"{role}\n{text}\n".encode())
        self.learnt.update(learnt.encode())
        self.count += 1
        self.learnt_chars += len(learnt)
        self.chars += len(formatted)

    def row(self) -> dict[str, int | str]:
        return {"n_turns": self.count, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.learnt_chars,
                "loss_sha256": self.learnt.hexdigest(), "formatted_chars": self.chars}
