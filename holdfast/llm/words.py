"""Word tokenization and n-grams, as Spark expressions and as NumPy arrays inside tasks.

Only ASCII characters separate words and only A-Z are lowercased. Results are therefore independent
of locale and Unicode version, and UTF-8 text can be split without decoding it.
"""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from holdfast.llm.tasks import sizes_to_offsets, concat_ranges

# Separator sets: whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = " \t\n\v\f\r"
NON_ALPHANUMERIC = "".join(c for c in map(chr, range(128)) if not c.isalnum())
ALPHANUMERIC_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Matches any character other than A-Z that Unicode lowercasing might change.
_NON_ASCII_UPPERCASE_PATTERN = r"[^\x00-\x7F\p{Ll}\p{Lo}\p{P}\p{Z}]"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` wherever it gives the same result."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    needs_translate = (octet_length(text) != length(text)) & text.rlike(
        _NON_ASCII_UPPERCASE_PATTERN
    )
    return when(needs_translate, translated).otherwise(F.lower(text))


def alphanumeric_words(text: Column) -> Column:
    """Split text into lowercased words on ``NON_ALPHANUMERIC``. Null gives an empty array."""
    lowered = ascii_lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(ALPHANUMERIC_WORD), 0)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the argsort of ``values`` and the start and length of each sorted equal-value run."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_first)
    return order, starts, np.diff(starts, append=len(values))


class TokenizedTexts:
    """A batch of texts tokenized into words, indexed consecutively across the batch.

    Word i is ``data[starts[i]:ends[i]]``. Text t has ``counts[t]`` words starting at ``firsts[t]``.
    """

    def __init__(
        self, texts: list[bytes], separators: str = WHITESPACE, lower: bool = True
    ):
        # Pad with spaces so that an 8-byte read from the start of any word stays in bounds.
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if lower else joined
        is_word_byte = bytes(chr(byte) not in separators for byte in range(256))
        self._inside = np.frombuffer(self.data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        word_offsets = (
            np.searchsorted(
                boundaries, sizes_to_offsets([len(text) + 1 for text in texts]), "right"
            )
            // 2
        )
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64(block + remaining.astype(np.uint64) * _GOLDEN_RATIO)

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks)
        np.add.at(
            hashes,
            indices,
            hash_block(self.starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def gram_starts(self, width: int) -> np.ndarray:
        """Return the first word index of each ``width``-word n-gram within a single text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - width + 1, 0))

    def gram_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word n-gram at each index in ``starts``."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes *= _GOLDEN_RATIO
            hashes += self.hashes[offset:][starts]
        return splitmix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all texts in order, and the shingle count per text.

        A text shorter than ``width`` words has one shingle of all its words, or none if it has no
        words.
        """
        sizes = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        starts = concat_ranges(self.firsts, sizes)
        widths = np.minimum(self.counts, width)
        hashes = np.zeros(len(starts), np.uint64)
        for shingle_width in set(widths.tolist()) - {0}:
            mask = np.repeat(widths == shingle_width, sizes)
            hashes[mask] = self.gram_hashes(starts[mask], shingle_width)
        return hashes, sizes
