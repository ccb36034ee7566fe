"""Words and word shingles of whole texts as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

CACHED_WORDS = 1 << 18
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)
#: Everything in ASCII but digits and letters becomes a space; A-Z are lower-cased.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


class WordHashes(dict):
    """Hash of each word seen, kept for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """Texts of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def lowered_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with only A-Z lower-cased; none for a null text."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any character beyond ASCII."""
    return text.translate(_PLAIN).split() if text else []


def shingle_set(words: list[bytes], hashes: WordHashes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one shingle, an empty one none."""
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(codes))
    last = len(codes) - size + 1
    mixed = np.full(last, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> _SHIFT)) * _MIX + codes[k : last + k]
    mixed = (mixed ^ (mixed >> _SHIFT)) * _MIX
    return np.unique(mixed ^ (mixed >> _SHIFT))
