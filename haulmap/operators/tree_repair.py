"""Executor-side step of incremental shortest-path tree maintenance: repair the labels of one block.

A label is supported if its node is the source, or if a neighbouring node or block offers that source at no greater
cost and, at equal cost, with no more hops. The hop count increases over every link and gate (boundary node), so labels
cannot support each other in a cycle, even over zero-cost links. After a change, unsupported labels are invalidated and
recomputed from their neighbours (Ramalingam and Reps, 1996). The work is proportional to the number of changed labels.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from haulmap.operators.relaxation import NO_SOURCE, Labels, LabelTable
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    build_list_array,
    mark_run_starts,
)
from haulmap.runtime.packing import pack, unpack

_LABEL_FIELDS = "cost: double, source: bigint"
# Per-block state, stored as arrays. A slot identifies a node in one search: ``search * len(nodes)`` plus its index.
_ARRAY_TYPES = {
    **{
        "nodes": "bigint",
        "edge_id": "bigint",
        "a": "int",
        "b": "int",
        "cost": "double",
    },
    **{
        "gate": "int",
        "sharer": "int",
        "source_slots": "bigint",
        "wanted_slots": "bigint",
        "open_slots": "bigint",
    },
    **{"label_cost": "double", "label_source": "bigint", "label_hops": "bigint"},
}
_STATIC_COLUMNS = ("nodes", "edge_id", "a", "b", "gate", "sharer", "wanted_slots")
_OFFER_FIELDS = ("search", "node", "cost", "source", "hops", "block")
FOUND_TYPE = (
    f"struct<search: bigint, node: bigint, labels: array<struct<{_LABEL_FIELDS}>>>"
)
_PAYLOAD_TYPES = _ARRAY_TYPES | {"found": FOUND_TYPE}
# ``held`` lists the sources that are located in the block or referenced by any of its labels.
_HEADER_SCHEMA = f"""block int, held array<struct<search: bigint, node: bigint>>,
    offers array<struct<search: bigint, node: bigint, {_LABEL_FIELDS}, hops: bigint, block: int>>,
    news struct<neighbours: array<int>, woken: array<int>, alarmed: array<int>, is_open: boolean, matters: boolean>"""
STORED_BLOCK_SCHEMA = ", ".join(
    [
        _HEADER_SCHEMA,
        *(f"{name} array<{dtype}>" for name, dtype in _PAYLOAD_TYPES.items()),
    ]
)
PACKED_BLOCK_SCHEMA = ", ".join(
    [_HEADER_SCHEMA, *(f"{name} binary" for name in _PAYLOAD_TYPES)]
)


def on_packed(
    work: Callable[..., Iterator[Columns]], block: int, **tables: pa.Table
) -> Iterator[Columns]:
    """Run ``plant`` or ``visit`` on ``PACKED_BLOCK_SCHEMA`` rows, converting to and from ``STORED_BLOCK_SCHEMA``."""
    static_columns = {}
    if stored := tables.get("stored"):
        static_columns, unpacked = {name: stored[name] for name in _STATIC_COLUMNS}, {
            name: unpack(stored[name][0]) for name in _ARRAY_TYPES
        }
        state = {
            name: build_list_array([len(values)], values)
            for name, values in unpacked.items()
        }
        tables["stored"] = pa.table(state | {"offers": stored["offers"]})
    for row in work(block, **tables):
        yield row | {
            name: static_columns.get(name) or [pack(row[name].values)]
            for name in _PAYLOAD_TYPES
        }


def plant(
    keep: int,
    n_searches: int,
    block: int,
    links: pa.Table,
    gates: pa.Table,
    sources: pa.Table,
    wanted: pa.Table,
) -> Iterator[Columns]:
    """Initialize a block and compute its labels from its local sources. Closed links have an infinite cost."""
    edge_id, a, b, cost = to_numpy_arrays(
        links.sort_by("edge_id"), "edge_id", "a", "b", "cost"
    )
    nodes, endpoints = np.unique([a, b], return_inverse=True)
    gate, neighbour_block = to_numpy_arrays(gates, "node", "sharer")
    state = {
        "nodes": nodes,
        "edge_id": edge_id,
        "a": np.int32(endpoints[0]),
        "b": np.int32(endpoints[1]),
        "cost": cost,
    }
    state |= {"gate": np.searchsorted(nodes, gate), "sharer": neighbour_block}
    state |= {
        "source_slots": _slot_indices(nodes, sources),
        "wanted_slots": _slot_indices(nodes, wanted),
    }
    return _Block(_reset_labels(state, keep, n_searches), keep).mend(
        block, may_spread=True, is_changed=True
    )


def visit(
    keep: int,
    may_spread: bool,
    afresh: bool,
    block: int,
    stored: pa.Table,
    offers: pa.Table | None = None,
    costs: pa.Table | None = None,
    sources: pa.Table | None = None,
    closed: pa.Table | None = None,
) -> Iterator[Columns]:
    """Apply updated ``costs``, ``sources`` and neighbours' ``offers`` to a block, and yield it only if it changed.

    If ``may_spread`` is false, labels are only invalidated and their slots stay open. ``afresh`` discards all labels.
    Removing ``closed`` sources sends no invalidation, so all blocks that hold or are offered them must be updated at once.
    """
    if not len(stored):
        return iter(())
    state = {name: stored[name][0].values.to_numpy().copy() for name in _ARRAY_TYPES}
    n_nodes = len(state["nodes"])
    dirty_slots = [np.zeros(0, np.int64)]
    n_searches = len(state["label_cost"]) // keep // n_nodes
    if costs is not None:
        edge_id, cost = to_numpy_arrays(costs, "edge_id", "cost")
        link_idx = np.searchsorted(state["edge_id"], edge_id)
        changed_links, state["cost"][link_idx] = (
            link_idx[state["cost"][link_idx] != cost],
            cost,
        )
        dirty_slots += [
            state[end][changed_links] + search * n_nodes
            for end in "ab"
            for search in range(n_searches)
        ]
    if sources is not None:
        opened_sources = _slot_indices(
            state["nodes"], sources.filter(sources["is_open"])
        )
        unchanged_sources = np.setdiff1d(
            state["source_slots"], _slot_indices(state["nodes"], sources)
        )
        prev_sources, state["source_slots"] = state["source_slots"], np.union1d(
            unchanged_sources, opened_sources
        )
        dirty_slots.append(np.setxor1d(prev_sources, state["source_slots"]))
    dirty_slots = np.concatenate(dirty_slots)
    state["open_slots"] = _sorted_union(state["open_slots"], dirty_slots)
    if afresh:
        return _Block(_reset_labels(state, keep, n_searches), keep).mend(
            block, may_spread=True, is_changed=True
        )
    sent_offers = pa.Table.from_struct_array(stored["offers"][0].values)
    return _Block(state, keep, offers, sent_offers).mend(
        block, may_spread, len(dirty_slots) > 0, closed
    )


class _Block:
    """In-memory state of a block: adjacency arrays of its open links, its labels, and its received and sent offers."""

    def __init__(
        self,
        state: dict,
        keep: int,
        received: pa.Table | None = None,
        sent: pa.Table | None = None,
    ):
        self.state = state
        self.keep = keep
        self.nodes = state["nodes"]
        is_open = np.isfinite(state["cost"])
        tails = np.concatenate([state["a"][is_open], state["b"][is_open]])
        tail_order = np.argsort(tails)
        self.degree = np.bincount(tails, minlength=len(self.nodes))
        self.last_arc = np.cumsum(self.degree)
        self.stride = (np.roll(tails, len(tails) // 2) - tails)[tail_order]
        self.arc_cost = np.tile(state["cost"][is_open], 2)[tail_order]

        self.table = LabelTable.holding(
            [state[f"label_{field}"] for field in ("cost", "source", "hops")], keep
        )
        self.searches = np.arange(len(self.table.ceiling) // len(self.nodes))
        self.received = _offers_to_labels(received)
        self.made = _offers_to_labels(sent)
        self._find_roots()

    def _find_roots(self) -> None:
        source_slots = self.state["source_slots"]
        source_rank = [
            np.zeros(len(source_slots)),
            self.nodes[source_slots % len(self.nodes)],
            np.zeros_like(source_slots),
        ]
        self.root_slot = np.concatenate([source_slots, self._slot_of(self.received)])
        self.root_rank = [
            np.concatenate(pair) for pair in zip(source_rank, self.received.rank)
        ]

    def mend(
        self,
        block: int,
        may_spread: bool,
        is_changed: bool,
        closed: pa.Table | None = None,
    ) -> Iterator[Columns]:
        """Repair the labels to match the current links, sources and offers, and yield the block if it changed."""
        gate_slots = (
            self.searches[:, None] * len(self.nodes) + self.state["gate"]
        ).ravel()
        prev_rank = [field.copy() for field in self.table.rank]
        prev_open_slots = self.state["open_slots"]
        purged_slots = self._forget(closed) if closed else prev_open_slots[:0]
        invalidated = _sorted_union(
            prev_open_slots, self._withdraw(_sorted_union(prev_open_slots, gate_slots))
        )
        open_slots = _sorted_union(invalidated, purged_slots)
        if may_spread:
            open_slots = _sorted_union(open_slots, self.root_slot)
            # A label can outlive its supporting label only through rounding, so a second iteration is rare.
            while len(open_slots):
                open_slots = self._withdraw(
                    _sorted_union(self._arcs(self._fill(open_slots))[1])
                )
                invalidated = _sorted_union(invalidated, open_slots)
        self.state["open_slots"] = open_slots

        change_masks = [
            (old != new).reshape(-1, self.keep).any(axis=1)
            for old, new in zip(prev_rank, self.table.rank)
        ]
        if (
            is_changed
            or closed
            or np.any(change_masks)
            or len(open_slots) != len(prev_open_slots)
        ):
            offers = self._offers(gate_slots)
            retracted = self.made.without(offers)
            invalid_offers = retracted.take(
                np.isin(self._slot_of(retracted), invalidated)
            )
            notifications = {
                "neighbours": self.state["sharer"],
                "woken": np.append(
                    offers.without(self.made).rank[-1], invalid_offers.rank[-1]
                ),
                # A retracted offer that would still be accepted was not superseded: the cost at its gate increased.
                "alarmed": retracted.rank[-1][
                    self.table.improvements(
                        self._slot_of(retracted), retracted.rank[:-1]
                    )[0]
                ],
            }
            notifications = {
                name: np.unique(blocks).tolist()
                for name, blocks in notifications.items()
            }
            affects_output = (change_masks[0] | change_masks[1])[
                self.state["wanted_slots"]
            ].any()
            yield {
                name: build_list_array([len(self.state[name])], self.state[name])
                for name in _ARRAY_TYPES
            } | {
                "block": [block],
                "held": self._held(),
                "offers": build_list_array(
                    [len(offers.node)],
                    dict(
                        zip(_OFFER_FIELDS, [offers.search, offers.node, *offers.rank])
                    ),
                ),
                "found": self._found(),
                "news": pa.array(
                    [
                        notifications
                        | {
                            "is_open": len(open_slots) > 0,
                            "matters": bool(affects_output),
                        }
                    ]
                ),
            }

    def _forget(self, closed: pa.Table) -> np.ndarray:
        """Remove the ``closed`` sources (``search, node``), their labels and offers; return the slots that lost a label."""
        search, node = to_numpy_arrays(closed, "search", "node")

        def is_closed(search_ids: np.ndarray, source: np.ndarray) -> np.ndarray:
            return np.any(
                [
                    (search_ids == search_id)
                    & np.isin(source, node[search == search_id])
                    for search_id in set(search)
                ],
                axis=0,
            )

        source_slots = self.state["source_slots"]
        n_nodes = len(self.nodes)
        self.state["source_slots"] = source_slots[
            ~is_closed(source_slots // n_nodes, self.nodes[source_slots % n_nodes])
        ]
        self.received, self.made = (
            offers.take(~is_closed(offers.search, offers.rank[1]))
            for offers in (self.received, self.made)
        )
        self._find_roots()
        is_removed = is_closed(
            np.repeat(self.searches, n_nodes)[:, None],
            self.table.rank[1].reshape(-1, self.keep),
        )
        affected_slots = np.flatnonzero(is_removed.any(axis=1))
        self._keep_only(affected_slots, ~is_removed[affected_slots])
        return affected_slots

    def _keep_only(self, slots: np.ndarray, keep_mask: np.ndarray) -> None:
        compact_order = np.argsort(~keep_mask, axis=1, kind="stable")
        for field, fill_value in zip(self.table.rank, (np.inf, NO_SOURCE, NO_SOURCE)):
            field = field.reshape(-1, self.keep)
            field[slots] = np.take_along_axis(
                np.where(keep_mask, field[slots], fill_value), compact_order, axis=1
            )

    def _withdraw(self, frontier: np.ndarray) -> np.ndarray:
        """Invalidate unsupported labels in the sorted ``frontier`` slots and all their dependents; return their slots."""
        invalidated = [frontier[:0]]
        fields = [field.reshape(-1, self.keep) for field in self.table.rank]
        while len(frontier := frontier[fields[1][frontier, 0] != NO_SOURCE]):
            slot, offer_rank = self._offers_to(frontier)
            cost, source, hops = (field[slot] for field in fields)
            offer_cost, offer_source, offer_hops = (
                field[:, None] for field in offer_rank
            )
            supports = (offer_source == source) & (
                (offer_cost < cost) | ((offer_cost == cost) & (offer_hops <= hops))
            )
            offer_idx, label_idx = np.nonzero(supports)
            is_supported = np.zeros((len(frontier), self.keep), bool)
            is_supported[np.searchsorted(frontier, slot[offer_idx]), label_idx] = True

            has_unsupported = (~is_supported & (fields[1][frontier] != NO_SOURCE)).any(
                axis=1
            )
            self._keep_only(
                affected_slots := frontier[has_unsupported],
                is_supported[has_unsupported],
            )
            invalidated.append(affected_slots)
            frontier = _sorted_union(self._arcs(affected_slots)[1])
        return _sorted_union(*invalidated)

    def _fill(self, slots: np.ndarray) -> np.ndarray:
        """Relax the sorted ``slots`` with their offers and propagate the accepted labels.

        Returns the slots where a label improved so little that rounding may produce a tie at the next node.
        Elsewhere, the dependents of a replaced label are superseded too and need no revalidation.
        """
        (slot, rank), near_ties = self._offers_to(slots), [slots[:0]]
        costs = self.table.rank[0].reshape(-1, self.keep)
        max_arc_cost = self.arc_cost.max(initial=0)
        prev_costs = costs.copy()
        while len(slot):
            accepted, deferred = self.table.offer(slot, rank)
            changed = slot[accepted]
            relabelled = changed[prev_costs[changed, 0] < np.inf]
            near_ties.append(
                relabelled[
                    _is_near_tie(
                        prev_costs[relabelled], costs[relabelled], max_arc_cost
                    )
                ]
            )
            prev_costs[changed] = costs[changed]
            slot_idx, neighbour_slots, arc_cost = self._arcs(changed)
            cost, source, hops = (field[accepted[slot_idx]] for field in rank)
            slot = np.concatenate([slot[deferred], neighbour_slots])
            rank = [
                np.concatenate([old[deferred], new])
                for old, new in zip(rank, (cost + arc_cost, source, hops + 1))
            ]
        return _sorted_union(*near_ties)

    def _offers_to(self, slots: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return all candidate labels for ``slots``: from adjacent nodes, from other blocks, and as sources."""
        slot_idx, neighbour_slots, arc_cost = self._arcs(slots)
        arc, (cost, source, hops) = self._labels_at(neighbour_slots)
        is_requested = (
            slots[np.searchsorted(slots, self.root_slot) % len(slots)] == self.root_slot
        )
        link_offers = cost + arc_cost[arc], source, hops + 1
        rank = [
            np.append(field, root_field[is_requested])
            for field, root_field in zip(link_offers, self.root_rank)
        ]
        return np.append(slots[slot_idx[arc]], self.root_slot[is_requested]), rank

    def _arcs(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``slots``, the neighbouring slot and the cost of every open link at ``slots``."""
        node_idx = slots % len(self.nodes)
        degree = self.degree[node_idx]
        slot_idx = np.repeat(np.arange(len(slots)), degree)
        arc = (
            np.arange(len(slot_idx))
            + (self.last_arc[node_idx] - np.cumsum(degree))[slot_idx]
        )
        return slot_idx, slots[slot_idx] + self.stride[arc], self.arc_cost[arc]

    def _labels_at(self, slots: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the index into ``slots`` and the fields of every label at ``slots``, best first within each slot."""
        slot_idx, label_idx = np.nonzero(
            self.table.rank[1].reshape(-1, self.keep)[slots] != NO_SOURCE
        )
        return slot_idx, [
            field[slots[slot_idx] * self.keep + label_idx] for field in self.table.rank
        ]

    def _offers(self, gate_slots: np.ndarray) -> Labels:
        """Return each gate's labels for the blocks that share it, excluding those they all already get elsewhere."""
        slot_idx, (cost, source, hops) = self._labels_at(gate_slots)
        search, node_idx = np.divmod(gate_slots[slot_idx], len(self.nodes))
        gate_labels = Labels(search, self.nodes[node_idx], [cost, source, hops])
        is_local = (hops > 0) & ~gate_labels.among(
            self.received._replace(rank=self.received.rank[:-1])
        )
        neighbour_block = np.tile(self.state["sharer"], len(self.searches))[slot_idx]
        return gate_labels._replace(
            rank=[cost, source, hops + 1, neighbour_block]
        ).take(is_local)

    def _held(self) -> pa.Array:
        search, node_idx = np.divmod(self.state["source_slots"], len(self.nodes))
        by_search = enumerate(self.table.rank[1].reshape(len(self.searches), -1))
        source_ids = [
            _sorted_union(
                source[source != NO_SOURCE], self.nodes[node_idx[search == search_id]]
            )
            for search_id, source in by_search
        ]
        search = np.repeat(self.searches, [*map(len, source_ids)])
        return build_list_array(
            [len(search)], {"search": search, "node": np.concatenate(source_ids)}
        )

    def _found(self) -> pa.Array:
        slot_idx, (cost, source, _) = self._labels_at(self.state["wanted_slots"])
        reached_slots, n_labels = np.unique(
            self.state["wanted_slots"][slot_idx], return_counts=True
        )
        search, node_idx = np.divmod(reached_slots, len(self.nodes))
        labels = build_list_array(n_labels, {"cost": cost, "source": source})
        return build_list_array(
            [len(reached_slots)],
            {"search": search, "node": self.nodes[node_idx], "labels": labels},
        )

    def _slot_of(self, labels: Labels) -> np.ndarray:
        return labels.search * len(self.nodes) + np.searchsorted(
            self.nodes, labels.node
        )


def _is_near_tie(
    prev_costs: np.ndarray, new_costs: np.ndarray, max_arc_cost: float
) -> np.ndarray:
    """Flag rows where a new cost is so little below a previous one that adding a link cost may round them to a tie."""
    with np.errstate(invalid="ignore", over="ignore"):
        bounds = [
            (old, old - 2 * np.spacing(old + max_arc_cost)) for old in prev_costs.T
        ]
    return np.any(
        [
            (new < old) & (old < np.inf) & ~(new < low)
            for old, low in bounds
            for new in new_costs.T
        ],
        axis=0,
    )


def _sorted_union(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values of ``arrays``. Sorting is much faster than the hashing in ``np.unique``."""
    values = np.sort(np.concatenate(arrays))
    return values[mark_run_starts(values)]


def _reset_labels(state: dict, keep: int, n_searches: int) -> dict:
    empty_labels = LabelTable(
        np.full(n_searches * len(state["nodes"]), np.inf), keep, 3
    ).rank
    return state | dict(
        zip(("label_cost", "label_source", "label_hops"), empty_labels),
        open_slots=state["source_slots"],
    )


def _slot_indices(nodes: np.ndarray, table: pa.Table) -> np.ndarray:
    search, node = to_numpy_arrays(table, "search", "node")
    return np.unique(search * len(nodes) + np.searchsorted(nodes, node))


def _offers_to_labels(offers: pa.Table | None) -> Labels:
    """Convert offers to labels whose last field is the destination block, or 0 for received offers."""
    if offers is None:
        empty = np.zeros(0, np.int64)
        return Labels(empty, empty, [empty.astype(float), empty, empty, empty])
    search, node, *rank = to_numpy_arrays(offers, *_OFFER_FIELDS[:-1])
    return Labels(
        search,
        node,
        rank
        + (
            to_numpy_arrays(offers, "block")
            if "block" in offers.column_names
            else [0 * node]
        ),
    )
