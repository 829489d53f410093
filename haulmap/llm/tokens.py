"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from haulmap.llm.texts import iter_text_slices, sanitize_text
from haulmap.llm.words import IDENTITY_TABLE, Words, buffers, concat_ranges
from haulmap.runtime.columns import Columns
from haulmap.runtime.tasks import map_batches

ID_BYTES = 4
# A task's token id cache is cleared once it exceeds this many words.
MAX_CACHED_WORDS = 300_000
# Latin, Greek and Cyrillic letters, none of which combine with their neighbours when text is normalised.
SIMPLE_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x250), *range(0x386, 0x3CF), *range(0x400, 0x482)]),
    )
)
PROBE_TEXT = "It's  a Test,\tof ÜBER-words...\n\n 12 times!"


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids`` for each document piece, reading only the id and text columns.

    Each document is encoded without special tokens and followed by ``end_id``; null or empty text yields only
    ``end_id``. Documents over ``max_length`` tokens are split into pieces of that length plus any remainder.
    ``ids`` holds little-endian unsigned 32-bit integers. Every row is tokenized separately, regardless of its id.

    ``tokenizer_path`` points to a ``tokenizers`` library file, which is read on the driver and shipped with the job.
    """
    texts = docs.select(col(doc_id).alias("doc_id"), sanitize_text(text).alias("text"))
    piece_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    tokenize = partial(
        _tokenize_batches,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        max_length,
    )
    return map_batches(
        texts, tokenize, StructType([texts.schema["doc_id"], *piece_schema])
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when a word's encoding does not depend on its context.

    This holds for tokenizers that use an end-of-word suffix and drop whitespace. Other tokenizers fall back to
    encoding each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model, self._known = tokenizer.model, {}
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        required = (
            getattr(self._model, "end_of_word_suffix", None),
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )
        self.by_word = all(required) and all(
            token[0] in string.punctuation and " " not in token
            for token in added_tokens
        )
        if self.by_word:
            normalized = {letter: self._pre_tokens(letter) for letter in SIMPLE_LETTERS}
            word_letters = [
                letter
                for letter in normalized
                if len(self._pre_tokens(f"a{letter}a")) == 1
            ]
            self._spelling = {
                ord(letter): "".join(normalized[letter]) for letter in word_letters
            }
            self._letters = frozenset(word_letters)
            self._plain_word = f"^[{''.join(word_letters)}]+[[:punct:]]+$"
            self.by_word = np.array_equal(
                *(
                    encode(pa.array([PROBE_TEXT]))[0]
                    for encode in (self._word_by_word, self._whole)
                )
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the token count of each text."""
        return self._word_by_word(texts) if self.by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, IDENTITY_TABLE)
        parts = self._stems_and_endings(words.distinct).dictionary_encode()
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        get_cached, encode = self._known.get, self._learn
        ids = pa.array(
            [
                get_cached(part) or encode(part)
                for part in parts.dictionary.to_numpy(False)
            ],
            pa.binary(),
        )
        offsets, data = buffers(ids.take(parts.indices))
        offsets, data = buffers(_to_binary_array(offsets[::2], data).take(words.codes))
        return np.frombuffer(data, "<u4"), np.diff(offsets[words.offsets]) // ID_BYTES

    def _stems_and_endings(self, words: pa.StringArray) -> pa.StringArray:
        """Split each word into a stem and a suffix: the punctuation after a word of simple letters, otherwise empty."""
        offsets, data = buffers(words)
        is_plain = pc.match_substring_regex(words, self._plain_word)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), words)
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2] += pc.binary_length(stems).to_numpy()
        return _to_binary_array(part_offsets, data).view(pa.string())

    def _learn(self, part: str) -> bytes:
        if part and self._letters.issuperset(part):
            # Normalising with a per-letter lookup skips the tokenizer's pipeline overhead, most of its run time.
            ids = [
                token.id
                for token in self._model.tokenize(part.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(part, add_special_tokens=False).ids
        self._known[part] = packed = pack(f"<{len(ids)}I", *ids)
        return packed

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = self._tokenizer.normalizer.normalize_str(text)
        return [
            token
            for token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.BinaryArray:
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def _tokenize_batches(
    definition: str, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = None
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    ):
        encoder = encoder or CachingEncoder(definition)
        ids, counts = encoder.encode(docs["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        counts = counts + 1
        n_pieces = -(-counts // max_length)
        doc_index = np.repeat(np.arange(len(docs)), n_pieces)
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        length = np.minimum(counts[doc_index] - piece * max_length, max_length)
        yield {
            "doc_id": docs["doc_id"].take(doc_index),
            "piece": piece,
            "start": piece * max_length,
            "length": length,
            "ids": _to_binary_array(ID_BYTES * np.append(0, np.cumsum(length)), ids),
        }
