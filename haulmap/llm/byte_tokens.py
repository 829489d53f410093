"""Byte-level tokenization and sentence boundary detection on token ids."""

import json
import re
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from haulmap.llm.tokens import ID_BYTES, SIMPLE_LETTERS, CachingEncoder
from haulmap.llm.words import buffers

# Maximum size of the distinct text whose token ids a task caches.
MAX_CACHE_BYTES = 4 << 20
# The first pattern ends a sentence only when followed by whitespace; the second always does.
SENTENCE_END_BEFORE_SPACE = re.compile(r"""[.!?…]["')\]”’»]*\s*\Z""")
SENTENCE_END = re.compile(r"[\n。！？]\Z")

_OTHER, _LETTER, _SIGN, _SPACE, _BREAK = range(5)
_CHARS_BY_CLASS = {
    _LETTER: string.ascii_letters,
    _SIGN: string.digits + string.punctuation,
    _SPACE: " ",
    _BREAK: "\t\n\r",
}
_BYTE_CLASSES = bytes(
    next(
        (kind for kind, chars in _CHARS_BY_CLASS.items() if chr(byte) in chars), _OTHER
    )
    for byte in range(256)
)
_IS_SIMPLE_LETTER = np.isin(np.arange(0x800), list(map(ord, SIMPLE_LETTERS)))
# Byte-level vocabularies map visible bytes to their Latin-1 characters and the rest to code points from U+0100 up.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _REMAPPED_BYTES.index(byte) if byte in _REMAPPED_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


def create_encoder(tokenizer_json: str) -> "ChunkEncoder | Encoder":
    """Return the fastest encoder that produces exactly the same ids as the tokenizer in ``tokenizer_json``."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    can_chunk = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        ChunkEncoder(tokenizer_json)
        if can_chunk and not config["normalizer"]
        else CachingEncoder(tokenizer_json)
    )


class ChunkEncoder:
    """A byte-level tokenizer that encodes each distinct chunk of text once and caches the result.

    Regardless of context, a byte-level tokenizer always splits between a letter and a following ASCII digit,
    punctuation mark or whitespace, and before a space followed by a letter, ASCII digit or ASCII punctuation mark.
    Texts are chunked at these boundaries. Texts containing a special token are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known = self._ids = pa.array([], pa.binary())
        patterns = (
            re.escape(token.content.encode())
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._special = re.compile(b"|".join(patterns) or b"(?!)")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the token count of each text."""
        offsets, data = buffers(texts)
        boundaries = self._borders(offsets, data)
        chunks = _make_binary_array(boundaries, data).dictionary_encode()
        id_offsets, packed_ids = buffers(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            np.frombuffer(packed_ids, "<u4"),
            np.diff(id_offsets[np.searchsorted(boundaries, offsets)]) // ID_BYTES,
        )

    def _borders(self, offsets: np.ndarray, data: bytes) -> np.ndarray:
        raw = np.frombuffer(data, np.uint8)
        classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).copy()
        lead_idx = np.flatnonzero(raw >> 5 == 0b110)
        is_boundary = np.zeros(len(data) + 1, bool)
        lead_idx = lead_idx[
            _IS_SIMPLE_LETTER[
                (raw[lead_idx] & 31).astype(np.int16) << 6 | raw[lead_idx + 1] & 63
            ]
        ]
        classes[lead_idx] = classes[lead_idx + 1] = _LETTER
        is_letter = classes == _LETTER
        is_boundary[1:-1] = is_letter[:-1] & (classes[1:] > _LETTER)
        is_boundary[:-2] |= (classes[:-1] == _SPACE) & (
            is_letter[1:] | (classes[1:] == _SIGN)
        )
        special_offsets = [match.start() for match in self._special.finditer(data)]
        for end_idx in np.unique(np.searchsorted(offsets, special_offsets, "right")):
            is_boundary[offsets[end_idx - 1] : offsets[end_idx]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _ids_of(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._known = self._ids = pa.array([], pa.binary())
        cache_idx = pc.index_in(chunks, self._known).fill_null(-1).to_numpy().copy()
        misses = chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        self._known, self._ids = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays([self._ids, self._encoded(misses)])
        return self._ids.take(cache_idx)

    def _encoded(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Encode ``chunks``. Plain words go directly to the model, since tokenizer overhead dominates the runtime."""
        (offsets, data), tokenize, ids, id_offsets = (
            buffers(chunks),
            self._tokenizer.model.tokenize,
            [],
            [0],
        )
        mapped_text = (
            _BYTE_TO_UNICODE[np.frombuffer(data, np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        word_mask = pc.match_substring_regex(
            chunks.cast(pa.string()), f"^ ?[{SIMPLE_LETTERS}]+$"
        ).to_numpy(False)
        for (start, end), is_word in zip(
            pairwise(offsets.tolist()), word_mask.tolist()
        ):
            if is_word:
                ids += [token.id for token in tokenize(mapped_text[start:end])]
            else:
                ids += self._tokenizer.encode(
                    data[start:end].decode(), add_special_tokens=False
                ).ids
            id_offsets.append(len(ids))
        return _make_binary_array(
            ID_BYTES * np.array(id_offsets, np.int32), np.array(ids, "<u4")
        )


def _make_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class SentenceMarks:
    """Boolean masks for sentence boundary detection, indexed by token id.

    Attributes:
        stops: the token always ends a sentence.
        may_stop: the token ends a sentence if followed by whitespace.
        starts_apart: the token starts with whitespace.
    """

    stops: np.ndarray
    may_stop: np.ndarray
    starts_apart: np.ndarray

    @classmethod
    def of(cls, tokenizer_json: str) -> "SentenceMarks":
        """Build the masks from decoded tokens. If the vocabulary drops whitespace, ``starts_apart`` is all true."""
        tokenizer = Tokenizer.from_str(tokenizer_json)
        texts = [
            tokenizer.decode([token_id])
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        end_masks = (
            np.array([bool(pattern.search(text)) for text in texts])
            for pattern in (SENTENCE_END, SENTENCE_END_BEFORE_SPACE)
        )
        has_leading_space = np.array([text[:1].isspace() for text in texts])
        return cls(
            *end_masks,
            has_leading_space if has_leading_space.any() else ~has_leading_space,
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens in ``ids`` that end a sentence or a line."""
        is_end = self.stops[ids]
        candidates = np.flatnonzero(self.may_stop[ids[:-1]])
        is_end[candidates] |= self.starts_apart[ids[candidates + 1]]
        return is_end
