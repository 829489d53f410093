"""Executor-side transportation problem solver: allocate depot capacity within one region."""

import numpy as np

from haulmap.runtime.columns import mark_run_starts

# Softmax temperature per iteration, relative to the maximum cost. Lower values favour the cheapest option more.
_TEMPERATURE_SCHEDULE = np.geomspace(0.25, 0.0005, 300)
# A node with more options than this is flexible: it has lower priority, and its units are assigned in bulk.
MANY_OPTIONS_THRESHOLD = 64


class TransportProblem:
    """Assignment options ``node, depot, cost`` sorted by node, with ``units`` per node and ``capacity`` per depot."""

    def __init__(
        self,
        node: np.ndarray,
        depot: np.ndarray,
        cost: np.ndarray,
        units: np.ndarray,
        capacity: np.ndarray,
    ):
        self.node = node
        self.depot = depot
        self.cost = cost
        self.units = units
        self.capacity = capacity
        self.first = np.flatnonzero(mark_run_starts(node))
        self.n_options = np.diff(self.first, append=len(node))
        self.flexible = self.n_options > MANY_OPTIONS_THRESHOLD
        self.scale = cost.max(initial=0) or 1.0

    def clear(self) -> tuple[np.ndarray, np.ndarray]:
        """Return prices that keep every depot within capacity, and the resulting fractional flow per option.

        Uses Sinkhorn scaling with temperature annealing. Leaving a unit unassigned is an extra, high-cost option.
        """
        prices = np.zeros(len(self.capacity))
        unassigned_cost = 2 * self.scale
        for temperature in self.scale * _TEMPERATURE_SCHEDULE:
            adjusted_cost = self.cost + prices[self.depot]
            best = np.minimum(
                np.minimum.reduceat(adjusted_cost, self.first), unassigned_cost
            )
            weight = np.exp(
                np.maximum((best[self.node] - adjusted_cost) / temperature, -50)
            )
            total = np.add.reduceat(weight, self.first) + np.exp(
                np.maximum((best - unassigned_cost) / temperature, -50)
            )
            flow = weight * (self.units / total)[self.node]
            prices = np.maximum(
                0,
                prices
                + temperature * np.log(self._booked(flow) / self.capacity + 1e-9),
            )
        # Quantize to a power-of-two step so a price can be added to a path cost and subtracted without rounding error.
        step = 2.0 ** np.floor(np.log2(self.scale) - 16)
        return np.round(prices / step) * step, flow

    def settle(self, flow: np.ndarray, prices: np.ndarray) -> np.ndarray:
        """Round ``flow`` to a feasible integer plan, then assign as many remaining units as capacity allows."""
        plan = np.floor(flow + 0.5 / self.n_options[self.node])
        self._evict(plan, plan > 0)
        adjusted_cost = self.cost + prices[self.depot]
        reduced_cost = (
            adjusted_cost
            - np.minimum.reduceat(adjusted_cost, self.first)[self.node]
            + 1e-9 * self.scale
        )
        # Assign flexible nodes last: if this region runs out of capacity, they are likely to have options elsewhere.
        deferred = plan * self.flexible[self.node]
        plan -= deferred
        while self._place_waiting(plan, reduced_cost, ~self.flexible):
            pass
        plan += deferred
        self._evict(plan, deferred > 0)
        while self._place_waiting(plan, reduced_cost, self.flexible):
            pass
        return plan

    def fits(self, plan: np.ndarray) -> bool:
        """Return whether ``plan`` keeps every depot within capacity."""
        return bool((self._booked(plan) <= self.capacity).all())

    def waiting(self, plan: np.ndarray) -> np.ndarray:
        """Return the number of units per node that ``plan`` leaves unassigned."""
        return self.units - np.bincount(self.node, plan)

    def _evict(self, plan: np.ndarray, evictable: np.ndarray) -> None:
        """Remove units that exceed depot capacity from the ``evictable`` options, highest cost first."""
        excess = self._booked(plan) - self.capacity
        for option in sorted(
            np.flatnonzero((excess[self.depot] > 0) & evictable),
            key=lambda i: -self.cost[i],
        ):
            evicted = min(plan[option], excess[self.depot[option]])
            plan[option] -= evicted
            excess[self.depot[option]] -= evicted

    def _place_waiting(
        self, plan: np.ndarray, reduced_cost: np.ndarray, node_mask: np.ndarray
    ) -> bool:
        """Route the selected nodes' unassigned units to spare capacity along the cheapest augmenting paths."""
        unassigned = self.waiting(plan) * node_mask
        slack = self.capacity - self._booked(plan)
        used = np.flatnonzero(plan)
        if not unassigned.any():
            return False
        depot_dist = np.where(slack > 0, 0, np.inf)
        previous_dist = None
        while not np.array_equal(depot_dist, previous_dist):
            option_dist = reduced_cost + depot_dist[self.depot]
            previous_dist = depot_dist.copy()
            node_dist = np.minimum.reduceat(option_dist, self.first)
            np.minimum.at(depot_dist, self.depot[used], node_dist[self.node[used]])
        forward_arc = np.zeros(len(self.units), dtype=int)
        reverse_arc = np.zeros(len(self.capacity), dtype=int)
        best = np.flatnonzero(option_dist == node_dist[self.node])
        movable = used[node_dist[self.node[used]] == depot_dist[self.depot[used]]]
        forward_arc[self.node[best]], reverse_arc[self.depot[movable]] = best, movable

        source_nodes = np.flatnonzero((unassigned > 0) & (node_dist < np.inf))
        for node in source_nodes:
            options = [forward_arc[node]]
            target_unassigned = unassigned[node] // 2
            if self.flexible[node]:
                options = self.first[node] + np.argsort(
                    option_dist[self.first[node] :][: self.n_options[node]]
                )
            for option in options:
                if (
                    unassigned[node] <= target_unassigned
                    or option_dist[option] == np.inf
                ):
                    break
                to_increase, to_decrease = [option], []
                while depot_dist[last_depot := self.depot[to_increase[-1]]]:
                    to_decrease.append(reverse_arc[last_depot])
                    to_increase.append(forward_arc[self.node[to_decrease[-1]]])
                if bottleneck := min(
                    unassigned[node], slack[last_depot], *plan[to_decrease]
                ):
                    plan[to_increase] += bottleneck
                    plan[to_decrease] -= bottleneck
                    slack[last_depot] -= bottleneck
                    unassigned[node] -= bottleneck
        return len(source_nodes) > 0

    def _booked(self, plan: np.ndarray) -> np.ndarray:
        return np.bincount(self.depot, plan, len(self.capacity))
