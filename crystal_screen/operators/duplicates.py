"""Detect exact and near-duplicate structures, comparing them in their stored unit cells."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, inline, struct

from crystal_screen.functions import sql
from crystal_screen.functions.lattice import periodic_distance
from crystal_screen.functions.numbers import EPSILON
from crystal_screen.kernels.families import StructureMatcher
from crystal_screen.kernels.ragged import (
    list_lengths,
    lengths_to_offsets,
    to_lists,
    to_structs,
)
from crystal_screen.operators.components import connected_components
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.skew import (
    salted_cogroup,
    grid_blocking_keys,
    join_summary,
    find_skewed_keys,
    with_group_stats,
)
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.schemas import AXES, CELL_FIELDS
from crystal_screen.storage import materialize

LENGTH_TOLERANCE = 0.02
ANGLE_TOLERANCE = 0.5
POSITION_TOLERANCE = 0.01
CHUNK_SIZE = 2000

# Arbitrary points in the cell. The distance from each to the nearest atom of an element changes by at
# most the atomic displacement, so it distinguishes structures independently of site order.
_PROBE_POINTS = ((0.13, 0.29, 0.71), (0.59, 0.83, 0.17), (0.89, 0.43, 0.37))
_PROFILE_TOLERANCES = (
    [LENGTH_TOLERANCE] * 3 + [ANGLE_TOLERANCE] * 3 + [POSITION_TOLERANCE] * 3
)
_MEMBER_COLUMNS = ("structure_id", "profile", "atoms")


def fingerprint() -> str:
    """Return SQL that hashes ``cell`` and the multiset of ``atoms``, rounded to five decimals."""

    def quantize(value: str) -> str:
        return f"rint(({value} + {EPSILON}) * 1e5)"

    atom = sql.struct(
        e="atom.element",
        **{axis: f"int({quantize(f'atom.{axis}')}) % 100000" for axis in AXES},
        o=f"int({quantize('atom.occupancy')})",
    )
    content = sql.struct(
        cell=sql.array(quantize(f"cell.{field}") for field in CELL_FIELDS),
        atoms=f"sort_array(transform(atoms, atom -> {atom}))",
    )
    return f"unhex(sha2(to_json({content}), 256))"


def find_duplicate_structures(valid_df: DataFrame) -> DataFrame:
    """Return each valid structure's canonical (smallest) id and group size, grouping by fingerprint."""
    digests = materialize(
        with_atoms(valid_df).selectExpr("structure_id", f"{fingerprint()} AS digest")
    )
    grouped = with_group_stats(digests, "digest", "structure_id")
    return grouped.selectExpr(
        "structure_id", "smallest_id AS canonical_id", "group_size"
    )


def find_near_duplicate_families(
    valid_df: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Group valid structures into families, the exact connected components of near-duplicate pairs.

    Two structures are near-duplicates if they have the same sum formula, their cells match within
    tolerance, and every atom in each has a nearby atom of the same element in the other. A formula with
    at most ``chunk_size`` structures is processed in one pass; larger groups are split first.
    """
    profiles = materialize(
        with_composition(with_atoms(valid_df)).selectExpr(
            "structure_id", "formula_sum", f"{_profile_expr()} AS profile", "atoms"
        )
    )
    skewed_keys = find_skewed_keys(profiles, "formula_sum", chunk_size)
    if skewed_keys.isEmpty():
        return _link_within_groups(profiles, "formula_sum")
    with_chunk_counts = join_summary(profiles, skewed_keys, ["formula_sum"])
    unskewed_families = _link_within_groups(
        with_chunk_counts.filter("n_chunks IS NULL"), "formula_sum"
    )
    return unskewed_families.union(
        _link_oversized_groups(with_chunk_counts.filter("n_chunks > 1"), chunk_size)
    )


def _profile_expr() -> str:
    """Return SQL for a vector that differs by at most ``_PROFILE_TOLERANCES`` between near-duplicates."""

    def nearest_atom_distance(probe: tuple[float, ...]) -> str:
        axis_distances = ", ".join(
            periodic_distance(f"atom.{axis}", f"{coord}D")
            for axis, coord in zip(AXES, probe)
        )
        distance = f"if(atom.element = composition[0].element, greatest({axis_distances}), NULL)"
        return f"array_min(transform(atoms, atom -> {distance}))"

    return sql.array(
        [
            *(f"cell.{field}" for field in CELL_FIELDS),
            *map(nearest_atom_distance, _PROBE_POINTS),
        ]
    )


def _link_within_groups(profiles: DataFrame, *keys: str) -> DataFrame:
    """Find families using only the pairs within each group. Groups must be of bounded size."""
    groups = profiles.groupBy(*keys).agg(
        collect_list(struct(*_MEMBER_COLUMNS)).alias("members")
    )
    return_type = (
        "array<struct<structure_id:bigint, family_id:bigint, family_size:bigint>>"
    )
    return groups.select(inline(arrow_udf(_assign_family_ids, return_type)("members")))


def _link_oversized_groups(profiles: DataFrame, chunk_size: int) -> DataFrame:
    """Find families for formulas with too many structures for a single task.

    Structures are assigned to overlapping blocks by profile, so every near-duplicate pair shares a
    block. A block that is still too large is typically dominated by one family. Linking within the
    chunks of two different hash partitionings connects that family, so only the structures outside
    it have to be compared with the whole block.
    """
    blocking_keys = grid_blocking_keys("formula_sum", "profile", _PROFILE_TOLERANCES)
    blocked = materialize(
        profiles.selectExpr(*_MEMBER_COLUMNS, f"explode({blocking_keys}) AS block")
    )
    blocked = join_summary(
        blocked, find_skewed_keys(blocked, "block", chunk_size), ["block"]
    )
    replicated = blocked.selectExpr(
        "*", "explode(if(n_chunks > 1, array(0, 1), array(0))) AS division"
    )
    chunked = sql.add(
        replicated, chunk="pmod(xxhash64(structure_id, division), n_chunks)"
    )
    local_families = _link_within_groups(chunked, "block", "division", "chunk")
    components = connected_components(
        local_families.selectExpr("structure_id AS node", "family_id AS parent")
    )

    edges = materialize(
        _find_cross_family_edges(
            _with_family_id(blocked.filter("n_chunks > 1"), components), chunk_size
        )
    )
    if not edges.isEmpty():
        components = connected_components(components.union(edges))
    families = with_group_stats(
        _with_family_id(profiles, components), "family_id", "structure_id"
    )
    return families.selectExpr("structure_id", "family_id", "group_size AS family_size")


def _find_cross_family_edges(members: DataFrame, chunk_size: int) -> DataFrame:
    """Find cross-family edges by comparing members outside a block's largest family with the whole block."""
    members = materialize(members)
    block_stats = sql.aggregate(
        members.groupBy("block", "family_id").count(),
        ["block"],
        largest="max_by(family_id, struct(count, family_id))",
        n_families="count(*)",
    )
    candidates = join_summary(
        members, block_stats.filter("n_families > 1"), ["block"], "inner"
    )
    tiles = salted_cogroup(
        candidates.filter("family_id != largest"), candidates, "block", chunk_size
    )
    return tiles.applyInArrow(_find_tile_edges, "node bigint, parent bigint")


def _with_family_id(profiles: DataFrame, components: DataFrame) -> DataFrame:
    joined = profiles.join(
        components.withColumnRenamed("node", "structure_id"), "structure_id", "left"
    )
    return sql.add(joined, family_id="coalesce(parent, structure_id)").drop("parent")


def _build_comparer(members: pa.StructArray) -> StructureMatcher:
    """Build a matcher with tolerances widened by ``EPSILON / 2``, equivalent to rounding the differences."""
    tolerances = np.add(_PROFILE_TOLERANCES, EPSILON / 2)
    return StructureMatcher(
        members.field("profile"),
        members.field("atoms"),
        tolerances,
        POSITION_TOLERANCE + EPSILON / 2,
    )


def _assign_family_ids(groups: pa.Array) -> pa.Array:
    members = groups.flatten()
    matcher = _build_comparer(members)
    ids = members.field("structure_id").to_numpy()
    family_id, family_size = np.empty((2, len(ids)), np.int64)
    for start, stop in pairwise(lengths_to_offsets(list_lengths(groups))):
        for family in matcher.families(np.arange(start, stop)):
            family_id[family], family_size[family] = ids[family].min(), len(family)
    families = to_structs(
        structure_id=ids, family_id=family_id, family_size=family_size
    )
    return to_lists(families, list_lengths(groups))


def _find_tile_edges(outsiders: pa.Table, block: pa.Table) -> pa.Table:
    members = pa.concat_tables(
        [outsiders, block], promote_options="default"
    ).to_struct_array()
    members = members.combine_chunks()
    left_indices, right_indices = np.split(np.arange(len(members)), [len(outsiders)])
    pairs = _build_comparer(members).bridges(
        left_indices, right_indices, members.field("family_id").to_numpy()
    )
    parent, node = np.sort(np.array(list(pairs), np.int64).reshape(-1, 2)).T
    return pa.table({"node": node, "parent": parent})
