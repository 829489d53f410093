"""A sparse matrix of corpus bigram counts, hash-partitioned by context and word into a grid of cells.

This spreads a frequent word across a whole row or column of cells. Per-word statistics are stored in as many
shards as there are cells, and each cell exchanges messages only with the shards of its own row and column.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulmap.llm.parcels import (
    Inbox,
    Message,
    messages_to_columns,
    pack,
    read_messages,
    unpack,
)
from haulmap.llm.texts import iter_text_slices
from haulmap.llm.words import Words, hash_strings, factorize, count_unique
from haulmap.runtime.columns import Columns, runs

# The two roles of a word in a bigram. A cell's messages use the sender id 2 * cell_id + role.
CONTEXT, WORD = 0, 1
# The end-of-text token, also used as the context of a text's first word. "" is safe because words are never empty.
END_TOKEN_HASH = hash_strings(pa.array([""]))[0]
# Number of tokens a task aggregates locally before emitting them.
TOKEN_BATCH_SIZE = 2_000_000


class Cell(NamedTuple):
    """Sorted context and word hashes, with the ``counts`` of ``pairs`` encoded as context * len(words) + word."""

    contexts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    @property
    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """The context index and word index of each pair."""
        return np.divmod(self.pairs, len(self.words))

    def renumbered(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the pairs re-encoded against supersets of this cell's contexts and words."""
        rows, cols = self.members
        return (
            np.searchsorted(contexts, self.contexts)[rows] * len(words)
            + np.searchsorted(words, self.words)[cols]
        )


class RoutingTable(NamedTuple):
    """Maps senders to their words in a shard: ``positions``, in each sender's word order, split by ``lengths``."""

    senders: np.ndarray
    lengths: np.ndarray
    positions: np.ndarray

    def by_cell(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the cell id, role and word positions of each sender."""
        for sender, positions in zip(
            self.senders.tolist(), np.split(self.positions, np.cumsum(self.lengths))
        ):
            yield *divmod(sender, 2), positions


@dataclass(frozen=True)
class Grid:
    """A grid of ``side`` by ``side`` cells. Shards are hash ranges, with ``side`` shards per row or column.

    In a large grid, a batch of texts would have only a few bigrams per cell. With ``relayed`` set, bigrams first go
    to one of their row's ``side`` relays, which coalesces many batches and repartitions them by column.
    """

    side: int
    relayed: bool

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each word hash. Shard ids are monotonic in the hash."""
        return ((hashes >> 32) * self.side**2 >> 32).astype(
            np.min_scalar_type(self.side**2)
        )

    def split_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Convert ``tag, text`` rows into ``uses`` messages containing bigram counts per tag.

        Messages from one batch of texts share a sender id, which is used to regroup the replies.
        """

        def tokenize(rows: pa.RecordBatch) -> tuple:
            words = Words.of(rows["text"])
            tokens = np.insert(
                hash_strings(words.distinct)[words.codes],
                words.offsets[1:],
                END_TOKEN_HASH,
            )
            return tokens, words.counts + 1, pa.concat_arrays([rows["tag"]])

        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        for tokens, lengths, tags in _coalesce_batches(map(tokenize, chunks)):
            tags = tags.dictionary_encode("encode").take(
                np.repeat(np.arange(len(tags), dtype=np.int32), lengths)
            )
            yield self._uses(np.roll(tokens, 1), tokens, None, tags, self.relayed)

    def relay(
        self, _: int, __: Inbox, messages: Iterator[Message]
    ) -> Iterator[Columns]:
        """Coalesce a grid row's ``uses`` messages and forward them to its cells."""

        def decode_entries(message: Message) -> tuple:
            cell, tag_idx = decode_usage_message(message)
            context_idx, word_idx = cell.members
            return (
                cell.contexts[context_idx],
                cell.words[word_idx],
                cell.counts,
                message.tags.take(tag_idx),
            )

        for *columns, tags in _coalesce_batches(map(decode_entries, messages)):
            yield self._uses(*columns, tags.dictionary_encode("encode"), to_relay=False)

    def count_cell(
        self, cell_id: int, _: Inbox, messages: Iterator[Message]
    ) -> Iterator[Columns]:
        """Sum the bigram counts whose tag is true into a ``cell`` message; other pairs get a count of 0.

        A pair that occurs once always has exactly one table in the Chinese restaurant process, so pairs that occur
        more than once are also emitted separately as ``repeated``.
        """
        partials, n_entries = [], 0
        for message in messages:
            partial, tag_idx = decode_usage_message(message)
            partials.append(
                partial._replace(
                    counts=partial.counts
                    * message.tags.to_numpy(zero_copy_only=False)[tag_idx]
                )
            )
            n_entries += len(tag_idx)
            if sum(len(pending.pairs) for pending in partials[1:]) > max(
                len(partials[0].pairs), TOKEN_BATCH_SIZE
            ):
                partials = [_merged(partials)]
        cell = _merged(partials)
        is_repeated, role_arrays = cell.counts > 1, []
        for keys, key_idx in zip(cell, cell.members):
            unique_idx, inverse = factorize(key_idx[is_repeated])
            role_arrays += [self.shard_of(keys[unique_idx]).astype(np.int64), inverse]
        repeated = Message(
            cell_id, "repeated", data=pack(cell.counts[is_repeated], *role_arrays)
        )
        yield messages_to_columns(
            [
                Message(cell_id, "cell", data=pack(*cell), amount=float(n_entries)),
                repeated,
            ]
        )

    def report_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Emit each cell's ``census`` messages to the shards: token, pair and repeated-pair counts by word and role."""
        for message in read_messages(batches):
            cell = Cell(*unpack(message))
            for role, (keys, key_idx) in enumerate(zip(cell, cell.members)):
                sums = sum_by_group(
                    key_idx, cell.counts, cell.counts > 0, cell.counts > 1
                )
                yield messages_to_columns(
                    scatter_to_shards(
                        self.shard_of(keys),
                        "census",
                        2 * message.block + role,
                        keys,
                        *sums,
                    )
                )

    def _uses(
        self,
        previous: np.ndarray,
        current: np.ndarray,
        counts: np.ndarray | None,
        tags: pa.DictionaryArray,
        to_relay: bool,
    ) -> Columns:
        """Partition tagged bigrams into ``uses`` messages. If ``counts`` is None, each occurrence counts once."""
        sender = zlib.crc32(current, zlib.crc32(str(tags[0]).encode()))
        tag_codes = tags.indices.to_numpy()
        messages = []
        column = sender % self.side if to_relay else self.shard_of(current) // self.side
        block = self.shard_of(previous) // self.side * self.side + column
        order = np.argsort(block, kind="stable")
        for rows in (order[run] for run in runs(block[order])):
            (contexts, context_idx), (words, word_idx) = factorize(
                previous[rows]
            ), factorize(current[rows])
            unique_tags, tag_idx = factorize(tag_codes[rows])
            entries = (context_idx * len(words) + word_idx) * len(unique_tags) + tag_idx
            entries = (
                count_unique(entries)
                if counts is None
                else (np.sort(entries), counts[rows][np.argsort(entries)])
            )
            data = pack(contexts, words, *entries)
            messages.append(
                Message(
                    int(block[rows[0]]),
                    "uses",
                    sender,
                    data,
                    tags=tags.dictionary.take(unique_tags),
                )
            )
        return messages_to_columns(messages)


def decode_usage_message(message: Message) -> tuple[Cell, np.ndarray]:
    """Decode a ``uses`` message into its entries and their tag indices. A pair appears once per tag."""
    contexts, words, entries, counts = unpack(message)
    pairs, tag_idx = np.divmod(entries, len(message.tags))
    return Cell(contexts, words, pairs, counts), tag_idx


def count_shard(shard: int, inbox: Inbox, _: Iterator[Message]) -> Iterator[Columns]:
    """Aggregate a shard's ``census`` messages into ``words``: token counts and distinct pair counts for each role.

    The hashes are dropped, since ``all_routes`` and ``repeated_routes`` record which words each sender needs.
    """
    senders = np.array([message.sender for message in inbox["census"]])
    payloads = [unpack(message) for message in inbox["census"]]
    lengths = np.array([len(keys) for keys, *_ in payloads])
    keys, n_tokens, n_pairs, n_repeated = map(np.concatenate, zip(*payloads))
    (_, word_idx), sender_idx = factorize(keys), np.repeat(
        np.arange(len(payloads)), lengths
    )
    is_word_role = senders[sender_idx] % 2 == WORD
    is_repeated = n_repeated > 0
    sums = sum_by_group(
        word_idx,
        n_tokens * is_word_role,
        n_pairs * ~is_word_role,
        n_pairs * is_word_role,
    )
    repeated = RoutingTable(
        senders,
        np.bincount(sender_idx[is_repeated], minlength=len(payloads)),
        word_idx[is_repeated],
    )
    yield messages_to_columns(
        [
            Message(
                shard,
                "words",
                data=pack(*sums),
                amount=float(np.count_nonzero(sums[0])),
            ),
            Message(shard, "tokens", amount=float(sums[0].sum())),
            Message(shard, "all_routes", data=pack(senders, lengths, word_idx)),
            Message(shard, "repeated_routes", data=pack(*repeated)),
        ]
    )


def scatter_to_shards(
    shards: np.ndarray, kind: str, sender: int, *columns: np.ndarray
) -> Iterator[Message]:
    """Partition the rows of ``columns`` into one message per shard. ``shards`` must be sorted in ascending order."""
    for run in runs(shards):
        yield Message(
            int(shards[run.start]),
            kind,
            sender,
            pack(*(column[run] for column in columns)),
        )


def gather_from_shards(replies: Iterable[Message]) -> list[np.ndarray]:
    """Concatenate the columns returned by the shards for one role, in the cell's word order."""
    return list(map(np.concatenate, zip(*map(unpack, replies))))


def sum_by_group(groups: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Sum each of ``columns`` by ``groups``. Group ids must be contiguous and start at 0."""
    return [np.bincount(groups, column).astype(np.int64) for column in columns]


def _coalesce_batches(batches: Iterable[tuple]) -> Iterator[tuple]:
    """Concatenate ``batches`` (NumPy arrays, then an Arrow array) until the first array has ``TOKEN_BATCH_SIZE`` rows."""
    buffer, n_rows = [], 0
    for batch in chain(batches, [None]):
        if batch:
            buffer.append(batch)
            n_rows += len(batch[0])
        if buffer and (not batch or n_rows >= TOKEN_BATCH_SIZE):
            coalesced = *map(np.concatenate, list(zip(*buffer))[:-1]), pa.concat_arrays(
                [item[-1] for item in buffer]
            )
            buffer, n_rows = [], 0
            yield coalesced


def _merged(partials: Sequence[Cell]) -> Cell:
    contexts, words = (
        count_unique(np.concatenate([cell[role] for cell in partials]))[0]
        for role in (CONTEXT, WORD)
    )
    pairs = np.concatenate([cell.renumbered(contexts, words) for cell in partials])
    pairs, inverse = np.unique(pairs, return_inverse=True)
    return Cell(
        contexts,
        words,
        pairs,
        *sum_by_group(inverse, np.concatenate([cell.counts for cell in partials])),
    )
