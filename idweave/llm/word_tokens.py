"""Token ids of whole texts by a file of the tokenizers library, encoding each distinct word once.

Both byte-level and word-end BPE split a text into pieces before they merge
letters, and no such piece spans a single space or line end followed by
something else, or a letter followed by ASCII punctuation (apostrophes
excepted).  So a text's ids are those of its parts cut there, joined.  A text
with two white-space characters in a row, or a NUL, is encoded as it is.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

# Size of the known parts and their ids after which the store starts anew.
STORE_BYTES = 160 << 20
ENTRY_BYTES = 200  # what Python adds to each entry, about
LATIN = 0x100
NO_CUT = re.compile(r"\s\s|\0")
PART = re.compile(r"(\n?)( ?[^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer(dict):
    """The ids of the parts seen so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        # How this tokenizer hands a space and the Latin letters to its model, each by itself.
        self.spelling = {ord(c): self._spell(c) for c in map(chr, range(LATIN)) if c == " " or c.isalpha()}
        self.size = 0

    def _spell(self, char: str) -> str:
        if self.tokenizer.normalizer:
            char = self.tokenizer.normalizer.normalize_str(char)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(char))

    def direct(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        split = PART.fullmatch(part)
        if split and split[2] != part:
            ids = b"".join(self[p] for p in split.groups() if p)
        elif split and part.lstrip(" ").isalpha() and ord(max(part)) < LATIN:
            ids = array("I", [t.id for t in self.model.tokenize(part.translate(self.spelling))]).tobytes()
        else:
            ids = self.direct(part)
        self[part] = ids
        self.size += ENTRY_BYTES + len(part) + len(ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, without special tokens added."""
        if self.size > STORE_BYTES:
            self.clear()
            self.size = 0
        if NO_CUT.search(text):
            return self.direct(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")))


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of this Python process, which later tasks find with its known parts."""
    return WordTokenizer(tokenizer_file)
