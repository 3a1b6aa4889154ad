"""Fast byte-level encoding with the tokenizers library, which sees each distinct piece of text once."""

from __future__ import annotations

import functools
import os
from array import array

import regex

from learnlake.llm.word_cut import byte_letters

#: How byte-level vocabularies of this kind cut a text before merging; merges never cross a cut.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_PIECES = 250_000


class ByteEncoder(dict):
    """Encoder for a byte-level tokenizer file that remembers the ids of the pieces it has seen."""

    def __init__(self, spec: str, special_as_text: bool = False):
        super().__init__()
        # Spark runs one task per core; the library's own threads would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = [] if special_as_text else special

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        # The library's merge step alone: a piece needs no more cutting, only its bytes written as letters.
        letters = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        ids = self[piece] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as packed unsigned 32-bit integers, the same as the library gives for the whole text."""
        if any(name in text for name in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, PIECES.findall(text)))

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def load(spec: str, special_as_text: bool = False) -> ByteEncoder:
    """One encoder per worker process and tokenizer file."""
    return ByteEncoder(spec, special_as_text)
