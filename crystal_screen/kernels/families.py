"""Cluster near-duplicate structures within groups of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crystal_screen.kernels.ragged import (
    enumerate_items,
    list_lengths,
    lengths_to_offsets,
    to_matrix,
    to_rows,
)
from crystal_screen.schemas import AXES

_MAX_ATOM_PAIRS = 2**18


class StructureMatcher:
    """Compare structures by their profiles and atom lists. Structures are identified by batch index."""

    def __init__(
        self,
        profiles: pa.ListArray,
        atom_lists: pa.ListArray,
        profile_tolerances: np.ndarray,
        atom_tolerance: float,
    ):
        self._profiles = to_rows(profiles, len(profile_tolerances))
        self._limits = profile_tolerances
        atoms = atom_lists.flatten()
        self._counts = list_lengths(atom_lists)
        self._offsets = lengths_to_offsets(self._counts)
        self._species = atoms.field("element").dictionary_encode().indices.to_numpy()
        self._coordinates = to_matrix(atoms, AXES).T.copy()
        self._atom_limit = atom_tolerance

    def families(self, candidates: np.ndarray) -> Iterator[list[int]]:
        """Split the candidates into families (connected components) by breadth-first search.

        Each search step only checks unassigned structures, so a group of duplicates costs one
        comparison per structure, not one per pair.
        """
        while len(candidates):
            family = [candidates[0]]
            candidates = candidates[1:]
            n_visited = 0
            while n_visited < len(family) and len(candidates):
                is_match = self.are_near(family[n_visited], candidates)
                family.extend(candidates[is_match])
                candidates = candidates[~is_match]
                n_visited = n_visited + 1
            yield family

    def bridges(
        self, left: np.ndarray, right: np.ndarray, family_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield pairs of distinct family IDs linked by a match between ``left`` and ``right``."""
        for left_family in np.unique(family_ids[left]):
            unlinked = right[family_ids[right] != left_family]
            for member in left[family_ids[left] == left_family]:
                for right_family in np.unique(
                    family_ids[unlinked[self.are_near(member, unlinked)]]
                ):
                    unlinked = unlinked[family_ids[unlinked] != right_family]
                    yield left_family, right_family

    def are_near(self, query: int, candidates: np.ndarray) -> np.ndarray:
        is_match = (
            np.abs(self._profiles[candidates] - self._profiles[query]) < self._limits
        ).all(axis=1)
        if is_match.any():
            is_match[is_match] = self._atoms_agree(query, candidates[is_match])
        return is_match

    def _atoms_agree(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Check, per candidate, that each of its atoms matches a query atom and vice versa."""
        query_atoms = slice(*self._offsets[query : query + 2])
        candidate_idx, atom_idx = enumerate_items(self._counts[candidates])
        candidate_atoms = self._offsets[candidates][candidate_idx] + atom_idx
        all_candidate_atoms_matched = np.ones(len(candidates), bool)
        query_atom_matched = np.zeros((len(candidates), self._counts[query]), bool)

        chunk_size = max(_MAX_ATOM_PAIRS // self._counts[query], 1)
        for start in range(0, len(candidate_atoms), chunk_size):
            chunk = candidate_atoms[start : start + chunk_size]
            owner = candidate_idx[start : start + chunk_size]
            matches = self._species[chunk, None] == self._species[query_atoms]
            for coordinate in self._coordinates:
                delta = coordinate[chunk, None] - coordinate[query_atoms]
                matches &= np.abs(delta - np.rint(delta)) < self._atom_limit
            all_candidate_atoms_matched[owner[~matches.any(axis=1)]] = False
            chunk_atom_idx, query_atom_idx = matches.nonzero()
            query_atom_matched[owner[chunk_atom_idx], query_atom_idx] = True
        return all_candidate_atoms_matched & query_atom_matched.all(axis=1)
