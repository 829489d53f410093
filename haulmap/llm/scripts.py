"""Split text into words (runs of letters in one Unicode script) and compute their offsets and character n-grams."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulmap.llm.words import buffers, combine_hashes

# Unicode ranges for each script. Letters outside these ranges are assigned to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [
        (0x0000, 0x036F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 1; 0 is reserved for non-word characters.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1


@dataclass(frozen=True)
class ScriptWords:
    """The lowercased, dictionary-encoded words of a batch of texts.

    Attributes:
        owners, starts, ends, codes: per word, its text index, its start and end code point offsets in that text,
            and its dictionary index.
        scripts, n_letters, offsets: per distinct word, its script id, its letter count excluding combining marks,
            and its start offset in ``points``.
        points: the concatenated code points of the distinct words.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    scripts: np.ndarray
    n_letters: np.ndarray
    offsets: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "ScriptWords":
        """Split ``texts`` at non-word characters and script changes. The input must not contain nulls."""
        _, joined = buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        code_points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(texts).to_numpy() + 1
        text_starts = np.cumsum(lengths) - lengths
        script_table, lowercase_table, is_letter = _character_tables(code_points)
        script_ids = script_table[code_points]
        boundaries = np.flatnonzero(
            np.concatenate([[True], script_ids[1:] != script_ids[:-1], [True]])
        )
        is_word = script_ids[boundaries[:-1]] > 0
        arrow_buffers = [
            None,
            pa.py_buffer(4 * boundaries),
            pa.py_buffer(lowercase_table[code_points]),
        ]
        words = (
            pa.Array.from_buffers(pa.large_binary(), len(is_word), arrow_buffers)
            .filter(is_word)
            .dictionary_encode()
        )
        offsets, data = buffers(words.dictionary)
        offsets = offsets[:-1] // 4
        vocab_points = np.frombuffer(data, "<u4")
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        text_idx = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(starts, text_starts), append=len(starts)),
        )
        n_letters = np.add.reduceat(is_letter[vocab_points], offsets, dtype=np.int64)
        spans = (starts - text_starts[text_idx], ends - text_starts[text_idx])
        return cls(
            text_idx,
            *spans,
            words.indices.to_numpy(),
            script_table[vocab_points[offsets]],
            n_letters,
            offsets,
            vocab_points
        )

    def n_grams(self, n_buckets: int) -> list[np.ndarray]:
        """For each of ``points``, return the hash buckets of its unigram, the bigram ending at it and its centred trigram."""
        chars = self.points.astype(np.uint64)
        prev_chars = np.roll(chars, 1)
        next_chars = np.roll(chars, -1)
        prev_chars[self.offsets] = next_chars[self.offsets - 1] = ord(" ")
        bigrams = chars | prev_chars << 21
        return [
            (combine_hashes(ngrams, 0) % n_buckets).astype(np.int64)
            for ngrams in (chars, bigrams, bigrams | next_chars << 42)
        ]


def get_script_id(character: str) -> int:
    """Return the script id of a letter or combining mark, or 0 for any other character."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    scripts = enumerate(SCRIPT_RANGES.values(), 1)
    return next(
        (
            script_id
            for script_id, ranges in scripts
            for low, high in ranges
            if low <= ord(character) <= high
        ),
        OTHER_SCRIPT,
    )


def _character_tables(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build script id, lowercase and is-letter lookup tables, indexed by code point, for the given code points."""
    script_table, lowercase_table, is_letter = (
        np.zeros(0x110000, dtype) for dtype in (np.uint8, "<u4", bool)
    )
    for point in np.flatnonzero(np.bincount(code_points)).tolist():
        lowercase_table[point] = lower = ord(chr(point).lower()[0])
        script_table[[point, lower]], is_letter[[point, lower]] = (
            get_script_id(chr(point)),
            chr(point).isalpha(),
        )
    return script_table, lowercase_table, is_letter
