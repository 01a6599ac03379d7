"""Text tokenization. Token ids are stored in binary columns as little-endian unsigned 32-bit integers."""

import os
import re
import string
import struct
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

TOKEN_BYTES = 4

REMEMBERED_WORDS = 750_000
LONGEST_REMEMBERED_WORD = 40

_SPACING_PROBE = " One  two's,\tthree.\n\n4 5\r\nsix\x0b7\x0c! "
# A plain word is Latin letters with optional trailing punctuation. Apostrophes are excluded because of contractions.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_MARKS)}]*)")


def load_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """Encodes whole texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, words are encoded independently and the ids of frequent words are cached.
    If it also only lowercases plain words and splits off their punctuation, cache misses go directly to its model.
    Both fast paths are checked against the tokenizer first; together they are several times faster than tokenizing
    the full text.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = self._ids(_SPACING_PROBE) == b"".join(
            map(self._ids, _SPACING_PROBE.split())
        )
        self._spelling = (
            self._model_spelling()
            if self._by_word and self._tokenizer.pre_tokenizer
            else None
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        if self._by_word:
            return b"".join(map(self.__getitem__, text.split()))
        return self._ids(text.decode(errors="replace"))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (plain_match := self._spelling and _PLAIN_WORD.fullmatch(text)):
            ids = self._ids(text)
        elif (letters := plain_match[1].lower()) == text:
            ids = self._model_ids(letters.translate(self._spelling))
        else:
            ids = self[letters.encode()] + self[plain_match[2].encode()]
        if len(self) >= REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(REMEMBERED_WORDS // 8):
                self.popitem()
        if len(word) <= LONGEST_REMEMBERED_WORD:
            self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _model_ids(self, piece: str) -> bytes:
        return pack_ids([token.id for token in self._model.tokenize(piece)])

    def _model_spelling(self) -> dict[int, str] | None:
        """Map each letter to the model's alphabet, or return None if plain words need further preprocessing."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        char_map = {
            ord(letter): "".join(piece for piece, _ in pre_tokenize(letter))
            for letter in _LETTERS
        }
        probes = [
            (_LETTERS, _MARKS),
            *(("Word", mark) for mark in _MARKS),
            *((f"a{char}b", "") for char in _LETTERS),
        ]
        ids_match = all(
            self._ids(letters + marks)
            == self._model_ids(letters.lower().translate(char_map)) + self._ids(marks)
            for letters, marks in probes
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            char_map
            if ids_match
            and not any(_PLAIN_WORD.fullmatch(f"a{t.content}") for t in added_tokens)
            else None
        )


@lru_cache(1)
def shared_encoder(definition: str) -> Encoder:
    """Return the worker's shared encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
