"""Match structures to known crystals regardless of cell choice, origin, orientation or supercell."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from crystal_screen.functions import lattice, sql
from crystal_screen.kernels.isometries import matches_under_isometry
from crystal_screen.kernels.ragged import map_in_slices
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.duplicates import fingerprint
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.operators.prefilter import prefilter_by_key
from crystal_screen.operators.primitive_cells import (
    SPECIES_HASH_EXPR,
    read_cells,
    with_primitive_cell,
)
from crystal_screen.operators.skew import (
    grid_blocking_keys,
    join_in_tiles,
    find_skewed_keys,
    salted_join,
)
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.storage import materialize, run_concurrently

# Tolerances in angstroms: for primitive cell edges and face diagonals, and for matched atom positions.
CELL_TOLERANCE = 0.1
SITE_TOLERANCE = 0.3
INITIAL_CANDIDATES = 8
CHUNK_SIZE = 500


def match_equivalent(
    new_df: DataFrame, archive_df: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the smallest equivalent archive id for each valid new structure, or null if unmatched.

    Exact duplicates are processed once, and candidate pairs come from a join on cell invariants (the
    species and edge lengths of the primitive cell). Mirror images are treated as equivalent.
    The result has ``path``, ``formula`` and ``structure_id``.
    """
    keyed_new, keyed_archive = run_concurrently(
        new_df.sparkSession,
        lambda: materialize(_with_match_keys(new_df, "path")),
        lambda: materialize(_with_match_keys(archive_df, "structure_id")),
    )
    queries, candidates = run_concurrently(
        new_df.sparkSession,
        lambda: _deduplicate_and_block(keyed_new, keyed_archive, "path"),
        lambda: _deduplicate_and_block(keyed_archive, keyed_new, "structure_id"),
    )

    # In a block dominated by duplicates, nearly every file matches one of the first few archive rows.
    matches = []
    for n_candidates in (min(INITIAL_CANDIDATES, chunk_size), chunk_size):
        top_candidates = top_per_group(
            candidates, ["block"], ["structure_id"], n_candidates
        )
        matches.append(
            materialize(_compare_candidates(queries, top_candidates, chunk_size))
        )
        unmatched = queries.join(matches[-1], ["block", "digest"], "left_anti")
        oversized_blocks = find_skewed_keys(candidates, "block", n_candidates)
        queries = materialize(
            salted_join(unmatched, oversized_blocks, ["block"], "left_semi")
        )
        if queries.isEmpty():
            break
    else:
        matches.append(_compare_candidates(queries, candidates, chunk_size))

    min_match_ids = sql.aggregate(
        reduce(DataFrame.union, matches), ["digest"], structure_id="min(structure_id)"
    )
    return salted_join(keyed_new, min_match_ids, ["digest"]).select(
        "path", "formula", "structure_id"
    )


def _with_match_keys(valid_df: DataFrame, id_col: str) -> DataFrame:
    """Add match keys. ``mixture`` hashes the species fractions and, unlike a formula, is supercell-invariant."""
    fraction = f"{sql.count_occurrences('species', 's')} / size(species)"
    hashes = (
        f"transform(sort_array(array_distinct(species)), s -> xxhash64(s, {fraction}))"
    )
    mixture = f"xxhash64({sql.let('species', f'transform(atoms, atom -> {SPECIES_HASH_EXPR})', hashes)}) AS mixture"
    return with_composition(with_atoms(valid_df)).selectExpr(
        id_col,
        "formula_reduced AS formula",
        mixture,
        f"{fingerprint()} AS digest",
        "cell",
        "atoms",
    )


def _deduplicate_and_block(
    df: DataFrame, other_df: DataFrame, id_col: str
) -> DataFrame:
    """Prefilter by the mixtures in ``other_df``, drop exact duplicates and assign grid blocking keys."""
    deduplicated = top_per_group(
        prefilter_by_key(df, other_df, "mixture"), ["digest"], [id_col], 1
    )
    edge_lengths = sql.array(
        f"sqrt({lattice.dot(v, v)})" for v in lattice.matrix_rows("crystal.lattice")
    )
    reduced = sql.add(
        with_primitive_cell(deduplicated, sql.double(CELL_TOLERANCE)),
        edges=edge_lengths,
    )
    blocking_keys = grid_blocking_keys(
        "sort_array(crystal.species)", "edges", [CELL_TOLERANCE] * 3, width=4
    )
    return materialize(
        reduced.selectExpr(
            id_col, "digest", "crystal", "edges", f"explode({blocking_keys}) AS block"
        )
    )


def _compare_candidates(
    queries: DataFrame, candidates: DataFrame, chunk_size: int
) -> DataFrame:
    prefiltered = prefilter_by_key(candidates, queries, "block")
    archived = prefiltered.selectExpr(
        "block", "structure_id", "struct(edges, crystal) AS old"
    )
    edges_match = sql.all_of(
        f"abs(edges[{i}] - old.edges[{i}]) <= {CELL_TOLERANCE}" for i in range(3)
    )
    pairs = join_in_tiles(queries, archived, "block", chunk_size).filter(edges_match)
    is_match = arrow_udf(map_in_slices(_are_equivalent), "boolean")(
        "crystal", "old.crystal"
    )
    compared = sql.expand_struct_once(pairs, struct(is_match.alias("is_match")))
    return sql.aggregate(
        compared.filter("is_match"),
        ["block", "digest"],
        structure_id="min(structure_id)",
    )


def _are_equivalent(first: pa.Array, second: pa.Array) -> pa.Array:
    a, b = read_cells(np.full(len(first), SITE_TOLERANCE), first, second)
    return pa.array(
        matches_under_isometry(a, b, CELL_TOLERANCE)
        & matches_under_isometry(b, a, CELL_TOLERANCE)
    )
