"""Executor-side step of the shortest-path search: vectorised label relaxation over one block of links."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from haulmap.runtime.columns import to_numpy_arrays, factorize_keys, runs

# Searches are batched together as long as their label table stays below this many entries.
TABLE_ENTRIES = 2_000_000
# Searches that reach few nodes share a hash table instead, in batches sized for this target load factor.
HASH_LOAD_FACTOR = 0.1
# Bounds are only an optimisation, so a block caches them for at most this many searches.
MAX_BOUNDED_SEARCHES = 16
NO_SOURCE = np.iinfo(np.int64).max


class Labels(NamedTuple):
    """Labels stored as parallel arrays. ``rank`` is the sort key: cost, source, then any further tie-breakers."""

    search: np.ndarray
    node: np.ndarray
    rank: list[np.ndarray]

    @staticmethod
    def concat(parts: Iterable["Labels"]) -> "Labels":
        """Concatenate ``parts`` in order."""
        searches, nodes, ranks = zip(*parts)
        return Labels(
            np.concatenate(searches),
            np.concatenate(nodes),
            [*map(np.concatenate, zip(*ranks))],
        )

    def take(self, indexer: np.ndarray) -> "Labels":
        """Select labels by boolean mask or index array."""
        return Labels(
            self.search[indexer], self.node[indexer], _take(self.rank, indexer)
        )

    def without(self, other: "Labels") -> "Labels":
        """Return the labels that are not in ``other``. Assumes ``self`` has no duplicates."""
        combined = Labels.concat([other, self])
        is_duplicate = pd.DataFrame(
            dict(enumerate([combined.search, combined.node, *combined.rank]))
        ).duplicated()
        return self.take(~is_duplicate.to_numpy()[len(other.node) :])

    def among(self, other: "Labels") -> np.ndarray:
        """Return a mask of the labels that are in ``other``. Duplicates are allowed."""
        labels = Labels.concat([other, self])
        other_keys, self_keys = np.split(
            factorize_keys(labels.search, labels.node, *labels.rank)[0],
            [len(other.node)],
        )
        return np.isin(self_keys, other_keys)

    def matches(self, keys: pa.Table) -> np.ndarray:
        """Return a mask of the labels that match ``keys`` on ``node`` and, if that column is present, ``search``."""
        label_keys, lookup_keys = 0, 0
        for name, values in zip(
            keys.column_names, to_numpy_arrays(keys, *keys.column_names)
        ):
            codes, uniques = pd.factorize(np.concatenate([values, getattr(self, name)]))
            lookup_keys = lookup_keys * len(uniques) + codes[: len(values)]
            label_keys = label_keys * len(uniques) + codes[len(values) :]
        return np.isin(label_keys, lookup_keys)


class BlockSearch:
    """Shortest-path search within one block, holding its adjacency arrays and path cost limits."""

    def __init__(
        self, packed: pa.Table, keep: int, budget: float, ceilings: pa.Table | None
    ):
        nodes, a, b, cost = (
            packed[name][0].values.to_numpy() for name in ("nodes", "a", "b", "cost")
        )
        tails = np.concatenate([a, b])
        tail_order = np.argsort(tails)
        self.keep = keep
        self.nodes = nodes
        self.degree = np.bincount(tails)
        self.last_arc = np.cumsum(self.degree)
        self.stride = (np.roll(tails, len(a)) - tails)[tail_order]
        self.arc_cost = np.tile(cost, 2)[tail_order]
        self.ceiling = np.full(len(nodes), float(budget))
        if ceilings is not None:
            node, max_cost = to_numpy_arrays(ceilings, "node", "ceiling")
            np.minimum.at(self.ceiling, np.searchsorted(nodes, node), max_cost)

    def spread(
        self, offers: Labels, bounds: Mapping[int, np.ndarray]
    ) -> Iterator[Labels]:
        """Propagate the candidate labels in ``offers`` and yield the best labels in batches of complete searches.

        Each search's labels are sorted by node, then rank. ``bounds`` maps some searches to a per-node upper
        bound on cost, above which labels can be pruned.
        """
        yield from self._settle(
            offers.take(~np.isin(offers.search, list(bounds))), self.ceiling
        )
        for search, bound in bounds.items():
            yield from self._settle(
                offers.take(offers.search == search), np.minimum(self.ceiling, bound)
            )

    def best_of(self, offers: Labels) -> Labels:
        """Return the best labels in ``offers`` for each search and node, without propagating them."""
        if not len(offers.node):
            return offers
        slot, first_idx = factorize_keys(offers.search, offers.node)
        search = offers.search[first_idx]
        node = offers.node[first_idx]
        rank = offers.rank
        table = LabelTable(
            self.ceiling[self.nodes.searchsorted(node)], self.keep, len(rank)
        )
        while len(slot):
            _, pending = table.offer(slot, rank)
            slot, rank = slot[pending], _take(rank, pending)
        slot, rank = table.drain()
        return Labels(search[slot], node[slot], rank)

    def tightened(
        self, bounds: Mapping[int, np.ndarray], labels: Labels
    ) -> dict[int, np.ndarray]:
        """Return ``bounds`` tightened to the worst label's cost at each node that has ``keep`` labels.

        New bounds are only added for searches that cover much of the block.
        """
        bounds, offset = dict(bounds), self.keep - 1
        for run in runs(labels.search):
            search = int(labels.search[run.start])
            node = labels.node[run]
            cost = labels.rank[0][run]
            if search in bounds or (
                len(node) > len(self.nodes) / 2 and len(bounds) < MAX_BOUNDED_SEARCHES
            ):
                worst = offset + np.flatnonzero(
                    node[offset:] == node[: max(0, len(node) - offset)]
                )
                bound = np.full(len(self.nodes), np.inf, dtype=np.float32)
                bound[self.nodes.searchsorted(node[worst])] = np.nextafter(
                    cost[worst].astype(np.float32), np.inf
                )
                bounds[search] = np.minimum(bound, bounds.get(search, bound))
        return bounds

    def _settle(self, offers: Labels, max_cost: np.ndarray) -> Iterator[Labels]:
        """Run the searches to convergence in batches, addressing each (search, node) pair by a flat ``key``.

        For a large block, a dense table fits only a few searches. If it stays sparse, larger batches share a
        hash table instead, so that the work scales with the nodes reached rather than with the block size.
        """
        if not len(offers.node):
            yield offers
            return
        offers = offers.take(np.argsort(offers.search, kind="stable"))
        n_nodes = len(self.nodes)
        searches, search_idx = np.unique(offers.search, return_inverse=True)
        node_idx = np.searchsorted(self.nodes, offers.node)
        batch_size = dense_batch_size = min(
            len(searches), max(1, TABLE_ENTRIES // (n_nodes * self.keep))
        )
        batch_start = 0
        n_slots = dense_batch_size * n_nodes
        table = LabelTable(np.full(n_slots, np.inf), self.keep, len(offers.rank))
        while batch_start < len(searches):
            batch = slice(
                *search_idx.searchsorted([batch_start, batch_start + batch_size])
            )
            hash_index = (
                _HashedSlots(n_slots) if batch_size > dense_batch_size else None
            )
            key = (search_idx[batch] - batch_start) * n_nodes + node_idx[batch]
            converged = self._relax(
                table, hash_index, key, _take(offers.rank, batch), max_cost
            )
            key, rank = table.drain()
            if not converged:
                batch_size = max(dense_batch_size, batch_size // 8)
                continue
            if hash_index:
                order = np.argsort(hash_index.spots[key], kind="stable")
                key = hash_index.spots[key[order]]
                rank = _take(rank, order)
            yield Labels(
                searches[batch_start + key // n_nodes], self.nodes[key % n_nodes], rank
            )
            batch_start += batch_size
            batch_size = max(
                dense_batch_size,
                int(
                    batch_size
                    * min(4, HASH_LOAD_FACTOR * n_slots * self.keep / max(1, len(key)))
                ),
            )

    def _relax(
        self,
        table: "LabelTable",
        hash_index: "_HashedSlots | None",
        key: np.ndarray,
        rank: list[np.ndarray],
        max_cost: np.ndarray,
    ) -> bool:
        """Relax labels until convergence. Return ``False`` if ``hash_index`` runs out of capacity first."""
        has_cost_limit = max_cost.min() < np.inf
        while len(key):
            if has_cost_limit:
                within_limit = np.flatnonzero(
                    rank[0] <= max_cost[key % len(self.nodes)]
                )
                key, rank = key[within_limit], _take(rank, within_limit)
            if hash_index and len(key) > hash_index.room:
                return False
            inserted, pending = table.offer(
                hash_index.slots_of(key) if hash_index else key, rank
            )
            next_key, next_rank = self._extend(key, rank, inserted)
            key = np.concatenate([key[pending], next_key])
            rank = [
                np.concatenate(pair) for pair in zip(_take(rank, pending), next_rank)
            ]
        return True

    def _extend(self, slot: np.ndarray, rank: list[np.ndarray], indices: np.ndarray):
        """Extend the labels at ``indices`` along every outgoing arc of their nodes."""
        node = slot[indices] % len(self.nodes)
        degree = self.degree[node]
        label_idx = np.repeat(indices, degree)
        arc_idx = np.arange(len(label_idx)) + np.repeat(
            self.last_arc[node] - np.cumsum(degree), degree
        )
        next_rank = [rank[0][label_idx] + self.arc_cost[arc_idx], rank[1][label_idx]]
        if len(rank) > 2:
            next_rank += [rank[2][label_idx] + 1, np.repeat(self.nodes[node], degree)]
        return slot[label_idx] + self.stride[arc_idx], next_rank


class _HashedSlots:
    """Fixed-capacity hash index that maps visited (search, node) keys to slots using linear probing."""

    def __init__(self, n_slots: int):
        self.spots = np.full(n_slots, -1)
        self.room = 3 * n_slots // 4

    def slots_of(self, key: np.ndarray) -> np.ndarray:
        """Look up or allocate a slot for each key. ``len(key)`` must not exceed the remaining capacity, ``room``."""
        slot = (pd.util.hash_array(key) % len(self.spots)).astype(np.int64)
        unresolved = np.flatnonzero(self.spots[slot] != key)
        while len(unresolved):
            to_insert = unresolved[self.spots[slot[unresolved]] < 0]
            self.spots[slot[to_insert]] = key[to_insert]
            self.room -= len(pd.unique(slot[to_insert]))
            unresolved = unresolved[self.spots[slot[unresolved]] != key[unresolved]]
            slot[unresolved] = (slot[unresolved] + 1) % len(self.spots)
        return slot


class LabelTable:
    """Stores the best ``keep`` labels from distinct sources per slot, where a slot is a (search, node) pair.

    Empty entries hold the slot's cost limit as their cost, so labels above the limit are never inserted.
    """

    def __init__(self, max_cost: np.ndarray, keep: int, n_fields: int):
        self.ceiling, self.keep = max_cost, keep
        self.rank = [np.repeat(max_cost, keep)]
        self.rank += [
            np.full(len(max_cost) * keep, NO_SOURCE) for _ in range(n_fields - 1)
        ]
        self.lowest = np.empty(len(max_cost))
        self.winner = np.empty(len(max_cost), dtype=np.int64)
        self.used = [np.zeros(0, dtype=np.int64)]

    @classmethod
    def holding(cls, rank: list[np.ndarray], keep: int) -> "LabelTable":
        """Create a table with no cost limits that updates an earlier table's ``rank`` arrays in place."""
        table = cls(np.full(len(rank[0]) // keep, np.inf), keep, 1)
        table.rank = rank
        return table

    def improvements(
        self, slot: np.ndarray, rank: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the labels that would improve their slot, and the entry each would replace."""
        last_entry = slot * self.keep + (self.keep - 1)
        candidates = np.flatnonzero(rank[0] <= self.rank[0][last_entry])
        last_entry = last_entry[candidates]
        source = rank[1][candidates]
        entry = last_entry
        for offset in range(1, self.keep):
            entry = np.where(
                self.rank[1][last_entry - offset] == source, last_entry - offset, entry
            )
        is_better = _precedes(_take(rank, candidates), _take(self.rank, entry))
        return candidates[is_better], entry[is_better]

    def offer(
        self, slot: np.ndarray, rank: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert the lowest-cost improving label for each slot.

        Return the indices of the inserted labels and of the improving labels that are still pending.
        """
        candidates, entry = self.improvements(slot, rank)
        slot, cost = slot[candidates], rank[0][candidates]
        self.lowest[slot] = cost
        np.minimum.at(self.lowest, slot, cost)
        is_min_cost = cost == self.lowest[slot]
        self.winner[slot[is_min_cost]] = candidates[is_min_cost]
        is_selected = self.winner[slot] == candidates
        self._enter(
            slot[is_selected], entry[is_selected], _take(rank, candidates[is_selected])
        )
        return candidates[is_selected], candidates[~is_selected]

    def _enter(
        self, slot: np.ndarray, entry: np.ndarray, rank: list[np.ndarray]
    ) -> None:
        """Overwrite ``entry``, then restore the slot's order with an insertion sort step."""
        self.used.append(slot[self.rank[1][slot * self.keep] == NO_SOURCE])
        for column, value in zip(self.rank, rank):
            column[entry] = value
        for _ in range(self.keep - 1):
            entry = entry[entry % self.keep > 0]
            entry = entry[
                _precedes(_take(self.rank, entry), _take(self.rank, entry - 1))
            ]
            for column in self.rank:
                column[entry - 1], column[entry] = column[entry], column[entry - 1]
            entry = entry - 1

    def drain(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Remove and return all labels. Run time scales with the label count, not the table size."""
        slots, self.used = np.sort(np.concatenate(self.used)), [
            np.zeros(0, dtype=np.int64)
        ]
        entry = (slots[:, None] * self.keep + np.arange(self.keep)).ravel()
        entry = entry[self.rank[1][entry] != NO_SOURCE]
        slot = entry // self.keep
        rank = _take(self.rank, entry)
        self.rank[0][entry], self.rank[1][entry] = self.ceiling[slot], NO_SOURCE
        return slot, rank


def _take(columns: list[np.ndarray], indexer: np.ndarray) -> list[np.ndarray]:
    return [column[indexer] for column in columns]


def _precedes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return a mask of the rows where ``left`` is lexicographically less than ``right``."""
    is_less = left[-1] < right[-1]
    for left_col, right_col in zip(left[-2::-1], right[-2::-1]):
        is_less = (left_col < right_col) | ((left_col == right_col) & is_less)
    return is_less
