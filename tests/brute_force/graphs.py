"""Reference connected components and near-duplicate clustering by pairwise comparison."""

from itertools import combinations

import numpy as np

from tests.brute_force.tables import group_by


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node |= dict.fromkeys(
                component_by_node[b], component_by_node[a]
            )
    return [
        members for node, members in component_by_node.items() if node == min(members)
    ]


def near_duplicate_clusters(structures):
    """Return (structure ID, smallest ID in its cluster, cluster size) for each structure."""
    edges = [
        (a.structure_id, b.structure_id)
        for formula_group in group_by(structures, lambda s: s.formula_sum).values()
        for a, b in combinations(formula_group, 2)
        if _are_near_duplicates(a, b)
    ]
    clusters = components([s.structure_id for s in structures], edges)
    return [
        (member, min(cluster), len(cluster))
        for cluster in clusters
        for member in cluster
    ]


def _are_near_duplicates(a, b):
    tolerances = [0.02] * 3 + [0.5] * 3
    if any(
        round(abs(p - q), 9) > tolerance
        for p, q, tolerance in zip(a.cell_values, b.cell_values, tolerances)
    ):
        return False
    deltas = a.positions[:, None] - b.positions
    within_tolerance = (np.abs(deltas - np.rint(deltas)).round(9) <= 0.01).all(axis=2)
    atom_matches = within_tolerance & [
        [p.element == q.element for q in b.atoms] for p in a.atoms
    ]
    return atom_matches.any(axis=0).all() and atom_matches.any(axis=1).all()
