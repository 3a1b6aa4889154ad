"""Cut texts into the words that a lower-casing word tokenizer merges, the same as the tokenizers library does."""

from __future__ import annotations

import json
import os
import unicodedata

import regex


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordCutter:
    """Words of plain text, which holds no special token.

    Python's modules cut fastest.  They and the library may class a character differently that one of them
    doesn't know yet, so a text with characters unknown to Python is cut by the library.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self.spec = spec
        self.pattern = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: set[str] = set()
        self._library = None

    @property
    def library(self):
        if self._library is None:
            # Spark runs one task per core; the library's own threads would only compete with them.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_str(self.spec)
        return self._library

    def all_known(self, text: str) -> bool:
        if text.isascii():
            return True
        new = set(text) - self.known
        unknown = {c for c in new if unicodedata.category(c) == "Cn"}
        self.known |= new - unknown
        return not unknown

    def words(self, text: str) -> list[str]:
        if self.all_known(text):
            # Runs of white space need no collapsing: they never belong to a word.
            return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        bytes_of = {letter: b for b, letter in enumerate(byte_letters())}
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(bytes_of.__getitem__, piece)).decode() for piece, _ in pieces]

    def split_special(self, text: str) -> list[str]:
        """The text cut at special tokens, which come as parts of their own; one part if there are none."""
        if not self.special or not any(name in text for name in self.special):
            return [text]
        return self.special_pattern.split(text)
