"""Token ids of whole texts, encoded word by word."""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
from tokenizers import Tokenizer

#: Words a Python worker remembers before it starts afresh; bounds its memory.
MOST_WORDS = 600_000

#: Letters up to here are told from other characters alike by Python and by the tokenizer.
LAST_LATIN = "\u024f"

_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level vocabularies write a printable byte as its Latin-1 character, the others in order from U+0100.
BYTE_LETTERS = [chr(b) if b in _PRINTED else chr(256 + b - sum(x < b for x in _PRINTED)) for b in range(256)]


class WordIds(dict):
    """Maps a word to its token ids as little-endian bytes; unknown words are encoded on first use.

    For byte-level vocabularies that lower the case and drop white space:
    there a text's ids are those of its space-separated words, one after the
    other. Remembering words spares the tokenizer most of its work.
    """

    def __init__(self, path: str, dtype: str = "<u4", specials_as_text: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.model = self.tokenizer.model
        self.dtype = np.dtype(dtype)
        if self.tokenizer.get_vocab_size() > np.iinfo(self.dtype).max + 1:
            raise ValueError(f"{path} has ids beyond {dtype}")

    def __missing__(self, word: str) -> bytes:
        stem, mark = (word[:-1], word[-1]) if word[-1:] in (",", ".") else (word, "")
        stem = stem if stem.islower() and stem.isascii() else unicodedata.normalize("NFC", stem).lower()
        if not stem.isalpha() or max(stem) > LAST_LATIN:
            ids = self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif stem != word:
            ids = self[stem] + (self[mark] if mark else b"")
        else:  # one run of letters is one word to the merges; this spares the splitting rules
            letters = stem if stem.isascii() else "".join(map(BYTE_LETTERS.__getitem__, stem.encode()))
            ids = self._pack([t.id for t in self.model.tokenize(letters)])
        if len(word) < 64:
            self[word] = ids
        return ids

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.cache
def word_ids(path: str, dtype: str = "<u4", specials_as_text: bool = False) -> WordIds:
    """This process's encoder for a tokenizer file; it outlives the task."""
    return WordIds(path, dtype, specials_as_text)
