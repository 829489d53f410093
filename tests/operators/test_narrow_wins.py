"""Test that newly propagated labels are revalidated only where rounding could have invalidated their paths."""

import math
import random

import numpy as np
import pytest

from haulmap.operators import tree_repair
from tests.operators.test_path_trees import InProcessPathTrees, reference_labels


def make_grid_edges(
    size: int, cost_choices: list[float], rng: random.Random
) -> list[tuple]:
    endpoints = [(n, n + 1) for n in range(size * size) if (n + 1) % size]
    endpoints += [(n, n + size) for n in range(size * size - size)]
    return [(n, a, b, rng.choice(cost_choices)) for n, (a, b) in enumerate(endpoints)]


def test_skips_revalidation_of_labels_unaffected_by_rounding(monkeypatch):
    edges = make_grid_edges(20, [1.0, 2.0, 7.0], random.Random(1))
    sources = [(0, 0), (0, 210), (0, 399)]
    checked = []
    withdraw = tree_repair._Block._withdraw
    monkeypatch.setattr(
        tree_repair._Block,
        "_withdraw",
        lambda block, slots: checked.extend(slots) or withdraw(block, slots),
    )
    trees = InProcessPathTrees(edges, {edge[0]: 0 for edge in edges}, sources, keep=2)
    assert trees.labels() == reference_labels(edges, sources, 2)
    assert len(checked) <= len(sources)


@pytest.mark.parametrize("seed", range(6))
def test_labels_match_full_revalidation_despite_rounding(monkeypatch, seed):
    def collect_label_snapshots() -> list:
        rng = random.Random(seed)
        cost_choices = [0.0, 0.1, 0.2, 0.3, 0.1 + 0.2, 100.0, math.inf]
        edges = make_grid_edges(6, cost_choices, rng)
        sources = [(0, node) for node in rng.sample(range(36), 6)]
        trees = InProcessPathTrees(
            edges, {n: a // 12 for n, a, _, _ in edges}, sources, 1 + seed % 3
        )
        snapshots = []
        for _ in range(15):
            trees.update(
                [(edge[0], rng.choice(cost_choices)) for edge in rng.sample(edges, 6)],
                [],
            )
            snapshots.append(trees.labels())
        return snapshots

    actual = collect_label_snapshots()
    original_fill = tree_repair._Block._fill

    def fill_and_flag_all_changes(block, slots):
        before = [field.copy() for field in block.table.rank]
        original_fill(block, slots)
        changed = np.any(
            [old != new for old, new in zip(before, block.table.rank)], axis=0
        )
        return np.flatnonzero(changed.reshape(-1, block.keep).any(axis=1))

    monkeypatch.setattr(tree_repair._Block, "_fill", fill_and_flag_all_changes)
    assert actual == collect_label_snapshots()
