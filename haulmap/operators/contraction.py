"""Task-local steps of the shortcut overlay: contract a block's interior nodes and propagate costs through it.

Contracting a node connects its neighbors with shortcuts, preserving shortest-path costs among the remaining nodes
(Geisberger et al., 2008). Its arcs at that point are stored as upward arcs. Every shortest path then follows upward
arcs, crosses the core graph and descends again, so two sweeps replace a search (Delling et al., 2011).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from haulmap.runtime.columns import mark_run_starts

# Nodes above this degree are not contracted, since the shortcut count grows quadratically with degree.
MAX_DEGREE = 24
# Stop contracting once the arc count exceeds this multiple of the lowest count so far.
DEGREE_SLACK = 1.25
# Limits the number of detours (witness paths) evaluated per batch.
DETOUR_BATCH_SIZE = 2_000_000


class Arcs(NamedTuple):
    """Directed, weighted edges between integer node IDs."""

    tail: np.ndarray
    head: np.ndarray
    cost: np.ndarray

    @staticmethod
    def concat(*parts: "Arcs") -> "Arcs":
        """Concatenate ``parts`` in order."""
        return Arcs(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray | slice) -> "Arcs":
        """Select arcs by boolean mask, slice or index array."""
        return Arcs(self.tail[indexer], self.head[indexer], self.cost[indexer])

    def both_ways(self) -> "Arcs":
        """Return these arcs followed by their reverse arcs."""
        return Arcs.concat(self, Arcs(self.head, self.tail, self.cost))


class UpwardArcs(NamedTuple):
    """Upward ``arcs`` from contracted nodes. Within a step they are sorted by tail, and no tail is also a head."""

    arcs: Arcs
    step_sizes: np.ndarray

    def climb(self, costs: np.ndarray) -> None:
        """Propagate ``costs`` (one row per node, one column per search) up to the core nodes, in place."""
        for step in self._steps():
            step = step.take(np.isfinite(costs[step.tail]).any(axis=1))
            np.minimum.at(costs, step.head, costs[step.tail] + step.cost[:, None])

    def descend(self, costs: np.ndarray) -> None:
        """Finalize ``costs`` of contracted nodes in place. Call after ``climb``, once core node costs are final."""
        for step in reversed(self._steps()):
            run_starts = np.flatnonzero(mark_run_starts(step.tail))
            downward_costs = np.minimum.reduceat(
                costs[step.head] + step.cost[:, None], run_starts
            )
            costs[step.tail[run_starts]] = np.minimum(
                costs[step.tail[run_starts]], downward_costs
            )

    def _steps(self) -> list[Arcs]:
        return [
            self.arcs.take(slice(*bounds))
            for bounds in pairwise([0, *np.cumsum(self.step_sizes)])
        ]


def contract_graph(edges: Arcs, is_boundary: np.ndarray) -> tuple[Arcs, UpwardArcs]:
    """Return the smallest undirected edge set found that preserves costs between boundary nodes, and its upward arcs.

    Each step contracts every eligible node with a lower degree than all its eligible neighbors, breaking ties randomly.
    """
    n_nodes = len(is_boundary)
    rng = np.random.default_rng(0)
    arcs, _ = _deduplicate_arcs(
        edges.take(edges.tail != edges.head).both_ways(), n_nodes
    )
    steps, best_arcs, n_best_steps = [], arcs, 0
    while len(arcs.tail) <= DEGREE_SLACK * len(best_arcs.tail):
        degree = np.bincount(arcs.tail, minlength=n_nodes)
        should_contract = ~is_boundary & (degree > 0) & (degree <= MAX_DEGREE)
        priority = np.where(
            should_contract,
            degree * n_nodes + rng.permutation(n_nodes),
            np.iinfo(np.int64).max,
        )
        should_contract[arcs.tail[priority[arcs.head] < priority[arcs.tail]]] = False
        if not should_contract.any():
            break
        steps.append(arcs.take(should_contract[arcs.tail]))
        remaining = arcs.take(~should_contract[arcs.tail] & ~should_contract[arcs.head])
        arcs, source_idx = _deduplicate_arcs(
            Arcs.concat(remaining, _build_shortcuts(steps[-1]).both_ways()), n_nodes
        )
        arcs = _drop_dominated_arcs(
            arcs,
            np.flatnonzero(
                (source_idx >= len(remaining.tail)) & (arcs.tail < arcs.head)
            ),
            n_nodes,
        )
        if len(arcs.tail) <= len(best_arcs.tail):
            best_arcs, n_best_steps = arcs, len(steps)
    del steps[n_best_steps:]
    step_sizes = np.array([len(step.tail) for step in steps], np.int64)
    return best_arcs.take(best_arcs.tail < best_arcs.head), UpwardArcs(
        Arcs.concat(best_arcs.take(slice(0)), *steps), step_sizes
    )


def _deduplicate_arcs(arcs: Arcs, n_nodes: int) -> tuple[Arcs, np.ndarray]:
    """Return the minimum-cost arc per (tail, head) in sorted order, and the index of each pair's first occurrence."""
    keys = arcs.tail.astype(np.int64) * n_nodes + arcs.head
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(mark_run_starts(keys[order]))
    return (
        Arcs(
            *np.divmod(keys[order[run_starts]], n_nodes),
            np.minimum.reduceat(arcs.cost[order], run_starts),
        ),
        order[run_starts],
    )


def _build_shortcuts(upward_arcs: Arcs) -> Arcs:
    """Build a shortcut for each pair of upward arcs with the same tail."""
    arc_idx = np.arange(len(upward_arcs.tail))
    left, right = _expand_ranges(
        arc_idx + 1,
        np.searchsorted(upward_arcs.tail, upward_arcs.tail, "right") - arc_idx - 1,
    )
    return Arcs(
        upward_arcs.head[left],
        upward_arcs.head[right],
        upward_arcs.cost[left] + upward_arcs.cost[right],
    )


def _drop_dominated_arcs(arcs: Arcs, candidate_idx: np.ndarray, n_nodes: int) -> Arcs:
    """Drop each candidate arc and its reverse if a path of two cheaper arcs replaces it at no greater total cost."""
    keys = arcs.tail * n_nodes + arcs.head
    degree = np.bincount(arcs.tail, minlength=n_nodes)
    arc_offsets = np.cumsum(degree) - degree
    is_needed = np.ones(len(keys), bool)
    reverse_idx = np.searchsorted(
        keys, arcs.head[candidate_idx] * n_nodes + arcs.tail[candidate_idx]
    )
    from_lower_degree = np.where(
        degree[arcs.tail[candidate_idx]] <= degree[arcs.head[candidate_idx]],
        candidate_idx,
        reverse_idx,
    )
    for batch in np.array_split(
        np.arange(len(candidate_idx)),
        1 + degree[arcs.tail[from_lower_degree]].sum() // DETOUR_BATCH_SIZE,
    ):
        direct = arcs.take(from_lower_degree[batch])
        direct_idx, first_hop = _expand_ranges(
            arc_offsets[direct.tail], degree[direct.tail]
        )
        second_hop_keys = arcs.head[first_hop] * n_nodes + direct.head[direct_idx]
        second_hop = np.searchsorted(keys, second_hop_keys) % max(1, len(keys))
        first_cost = arcs.cost[first_hop]
        second_cost = arcs.cost[second_hop]
        direct_cost = direct.cost[direct_idx]
        dominated = batch[
            direct_idx[
                (keys[second_hop] == second_hop_keys)
                & (first_cost + second_cost <= direct_cost)
                & (np.maximum(first_cost, second_cost) < direct_cost)
            ]
        ]
        is_needed[candidate_idx[dominated]] = is_needed[reverse_idx[dominated]] = False
    return arcs.take(is_needed)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and value of every element in the given ranges."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )
