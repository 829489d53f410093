"""Vectorized tokenization and hashing of text batches within a task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte translation tables applied before splitting on whitespace. Non-ASCII bytes are never changed.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
LOWERCASE_NO_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TABLE
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: ``flat`` holds all words in order and ``counts`` the word count per text."""

    flat: pa.StringArray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = LOWERCASE_TABLE) -> "Words":
        """Translate the bytes of ``texts`` and split on ASCII whitespace. ``texts`` must not contain nulls."""
        offsets, data = buffers(texts)
        normalized = pa.StringArray.from_buffers(
            len(texts),
            pa.py_buffer(offsets),
            pa.py_buffer(data.translate(translation_table)),
        )
        tokens = pc.ascii_split_whitespace(normalized)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        counts = np.diff(np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()])
        return cls(tokens.values.filter(is_word), counts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.append(0, np.cumsum(self.counts))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def distinct(self) -> pa.StringArray:
        """The unique words. Run expensive operations on these and look up the results by ``codes``."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()


def buffers(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the zero-based offsets of ``strings``, including the final end offset, and their concatenated bytes."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.zeros(1, np.int32), b""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return offsets - offsets[0], (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned 64-bit values into an order-sensitive hash using the SplitMix64 finalizer."""
    state = left * np.uint64(0x9E3779B97F4A7C15) + np.asarray(right, np.uint64)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``keys`` and their counts."""
    return np.unique(keys, return_counts=True)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``keys`` and each key's index among them, sorting only the unique values."""
    encoded = pa.array(keys).dictionary_encode()
    unique_keys, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_keys, inverse[encoded.indices.to_numpy()]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )
