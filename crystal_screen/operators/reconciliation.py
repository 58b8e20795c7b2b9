"""Check that the frames of a run's XYZ files also exist as CIF files, with the same content."""

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.lattice import periodic_distance
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.operators.skew import grid_blocking_keys, join_in_tiles, salted_join
from crystal_screen.schemas import AXES, CELL_FIELDS
from crystal_screen.sources.cif import parse_cif
from crystal_screen.sources.xyz import split_frames
from crystal_screen.storage import materialize

TOLERANCE = 1e-4
CHUNK_SIZE = 2000

# Matches single-frame file names. Frame numbers are 1-based for "cand" and 0-based otherwise.
_FRAME_FILE_PATTERN = r"(?:\A|/)(cand|gen|generated_crystals)_([0-9]+)\.cif\z"
_FRAME_KEYS = ["run_id", "frame"]
_CONTENT_KEYS = [*_FRAME_KEYS, "digest"]


def reconcile_frames(
    xyz_files: DataFrame, cif_files: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the ``status`` (``match``, ``differs`` or ``missing``) and ``cif_path`` of each valid frame.

    A frame's candidates are the CIF files from the same run with its frame number in their name. A run can
    have many of both, so each side is deduplicated and then blocked by geometry before comparison.
    Large blocks of near-duplicates are compared in tiles of ``chunk_size`` by ``chunk_size``.
    """
    frames = materialize(_select_valid_with_digest(split_frames(xyz_files)))
    frame_files = _select_frame_files(cif_files)

    candidates = _deduplicate_and_block(
        _select_valid_with_digest(parse_cif(frame_files)), "cif"
    ).select("block", "cif")
    pairs = join_in_tiles(
        _deduplicate_and_block(frames, "xyz"), candidates, "block", chunk_size
    )
    first_matches = sql.aggregate(
        pairs.filter(_same_structure_expr()), _CONTENT_KEYS, first_match="min(cif.path)"
    )
    first_candidates = sql.aggregate(
        frame_files, _FRAME_KEYS, first_sibling="min(path)"
    )
    cif_lookup = (
        frames.select(_CONTENT_KEYS).distinct().join(first_candidates, _FRAME_KEYS)
    )
    return salted_join(
        frames, cif_lookup.join(first_matches, _CONTENT_KEYS, "left"), _CONTENT_KEYS
    ).selectExpr(
        "path",
        "frame",
        """CASE WHEN first_match IS NOT NULL THEN 'match'
                WHEN first_sibling IS NOT NULL THEN 'differs' ELSE 'missing' END AS status""",
        "coalesce(first_match, first_sibling) AS cif_path",
    )


def _select_frame_files(cif_files: DataFrame) -> DataFrame:
    pattern = sql.text(_FRAME_FILE_PATTERN)
    prefix, frame_no = (f"regexp_extract(path, {pattern}, {group})" for group in (1, 2))
    frame_files = cif_files.filter(f"run_id IS NOT NULL AND path RLIKE {pattern}")
    return sql.add(
        frame_files, frame=f"try_cast({frame_no} AS int) - int({prefix} = 'cand')"
    )


def _select_valid_with_digest(structures: DataFrame) -> DataFrame:
    digest = "unhex(sha2(to_json(struct(cell, sites)), 256)) AS digest"
    return structures.filter("reason IS NULL").selectExpr(
        "path", *_FRAME_KEYS, "cell", "sites", digest
    )


def _deduplicate_and_block(structures: DataFrame, alias: str) -> DataFrame:
    """Deduplicate, keeping the first path, and emit each structure as the struct ``alias`` once per blocking key."""
    # A coordinate's periodic distance to the origin changes no more than the coordinate, even across a cell boundary.
    values = [f"cell.{field}" for field in CELL_FIELDS] + [
        f"{sql.total('sites', 'site', periodic_distance(f'site.{axis}', '0D'))} / size(sites)"
        for axis in AXES
    ]
    blocks = grid_blocking_keys(
        "run_id, frame, sites.element",
        sql.array(values),
        [TOLERANCE] * len(values),
        width=20,
    )
    struct_expr = f"struct(path, run_id, frame, cell, sites) AS {alias}"
    deduplicated = top_per_group(structures, _CONTENT_KEYS, ["path"], 1)
    return materialize(
        deduplicated.selectExpr(
            *_CONTENT_KEYS, struct_expr, f"explode({blocks}) AS block"
        )
    )


def _same_structure_expr() -> str:
    same_position = sql.all_of(
        f"{periodic_distance(f'p.{axis}', f'q.{axis}')} <= {TOLERANCE}" for axis in AXES
    )
    return sql.all_of(
        [
            *(
                f"xyz.{field} = cif.{field}"
                for field in (*_FRAME_KEYS, "sites.element")
            ),
            *(
                f"abs(xyz.cell.{field} - cif.cell.{field}) <= {TOLERANCE}"
                for field in CELL_FIELDS
            ),
            f"array_min(zip_with(xyz.sites, cif.sites, (p, q) -> {same_position}))",
        ]
    )
