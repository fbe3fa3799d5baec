"""Token ids of whole texts under a BPE tokenizer that lower-cases, drops white space and marks word ends."""

from __future__ import annotations

import re
import struct

import regex

REMEMBERED = 250_000

# The tokenizer's own split pattern.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters whose class or normal form could depend on the Unicode version in use, and the start of a special token.
_UNSURE = re.compile(r"[^\x20-\x7e\xa1-ɏ‐-‧‰-›€]|<\|")
# Control characters that Python takes for white space and the tokenizer doesn't.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write each byte: visible characters as themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of words, as little-endian 32-bit integers; a word is encoded when first asked for.

    White space always separates pieces, so a text has the ids of its words in turn. Words of
    Latin letters are split into pieces here and go straight to the vocabulary's merges; others
    go through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if _UNSURE.search(word):
            found = self._whole(word)
        else:
            low = word.lower()
            pieces = [low] if low.isascii() and low.isalpha() else _PIECE.findall(low)
            if not low.isascii():
                pieces = [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
            ids = [token.id for piece in pieces for token in self.merge(piece)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text, without special tokens at its ends."""
        return self._whole(text) if _SEPARATORS.search(text) else b"".join(map(self.__getitem__, text.split()))
