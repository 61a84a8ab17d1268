"""Token ids of whole texts, with words as the unit of work.

The tokenizers served here drop white space and never join words, so a text's ids are
those of its words in a row. A worker encodes each word once and keeps its ids, which is
many times faster than encoding every text in full.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4
KEPT_WORDS = 1_000_000

# Byte-level models write each byte as a character: printable ones as themselves, the others from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
_LAST_LATIN = "\u017f"

_ENCODERS: dict[int, WordEncoder] = {}


def tokenizer_json(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder`` (``TOKENIZER_DIR`` unless given), read on the driver for the workers."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder(dict):
    """Maps a word (UTF-8) to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        # Whether letters are lower-cased and cut from punctuation, so that plain words can go straight to the model.
        self.plain = self._ids("Déjà,") == self._model_ids("déjà") + self._ids(",")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(".,")
        lower = letters.lower()
        if not self.plain or not lower.isalpha() or max(lower) > _LAST_LATIN:
            out = self._ids(text)
        elif lower == text:
            out = self._model_ids(lower)
        else:
            out = self[lower.encode()] + (self[text[len(letters) :].encode()] if len(letters) < len(text) else b"")
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = out
        return out

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model_ids(self, word: str) -> bytes:
        return np.array([token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_CHARS))], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null text."""
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


def encoder(tokenizer: str) -> WordEncoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    key = hash(tokenizer)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer)
    return _ENCODERS[key]
