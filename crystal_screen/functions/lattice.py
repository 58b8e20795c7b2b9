"""Unit cells, lattice vectors and periodic coordinates. Lengths are in angstroms, angles in degrees."""

from collections.abc import Sequence

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import EPSILON, is_finite
from crystal_screen.schemas import ANGLES, CELL_FIELDS, LENGTHS

Vector = Sequence[str]


def _unit_volume_squared(cell: str) -> str:
    """Compute the squared volume of a cell with the same angles and unit-length edges."""
    ca, cb, cg = (f"cos(radians({cell}.{angle}))" for angle in ANGLES)
    return (
        f"(1D - pow({ca}, 2) - pow({cb}, 2) - pow({cg}, 2) + 2D * {ca} * {cb} * {cg})"
    )


def is_in_range(cell: str, field: str) -> str:
    """Check that a length is positive and finite, or that an angle is strictly between 0 and 180."""
    value = f"{cell}.{field}"
    return f"({value} > 0D AND {is_finite(value) if field in LENGTHS else f'{value} < 180D'})"


def is_valid_cell(cell: str) -> str:
    """Check that the six cell parameters describe a valid, non-degenerate cell. Never evaluates to null."""
    checks = [
        *(is_in_range(cell, field) for field in CELL_FIELDS),
        f"{_unit_volume_squared(cell)} > {EPSILON}",
    ]
    return f"coalesce({sql.all_of(checks)}, false)"


def volume(cell: str) -> str:
    return f"({cell}.a * {cell}.b * {cell}.c * sqrt({_unit_volume_squared(cell)}))"


def wrap_coordinate(coordinate: str) -> str:
    """Wrap a fractional coordinate into [0, 1). Values within ``EPSILON`` of an integer become 0."""
    return f"""CASE WHEN {coordinate} > {EPSILON} AND {coordinate} < 1D - {EPSILON} THEN {coordinate}
                    WHEN abs({coordinate} - rint({coordinate})) <= {EPSILON} THEN 0D
                    ELSE pmod({coordinate}, 1D) END"""


def periodic_distance(first: str, second: str) -> str:
    """Compute the minimum-image distance between two fractional coordinates."""
    return f"abs({first} - {second} - rint({first} - {second}))"


def dot(u: Vector, v: Vector) -> str:
    return f"({u[0]} * {v[0]} + {u[1]} * {v[1]} + {u[2]} * {v[2]})"


def cross(u: Vector, v: Vector) -> Vector:
    return [f"({u[i]} * {v[j]} - {u[j]} * {v[i]})" for i, j in ((1, 2), (2, 0), (0, 1))]


def matrix_rows(matrix: str) -> list[Vector]:
    """Split a flattened, row-major 3x3 matrix into its row vectors."""
    return [
        [f"get({matrix}, {3 * row + column})" for column in range(3)]
        for row in range(3)
    ]


def matrix_to_cell(matrix: str) -> str:
    """Convert a lattice matrix in any orientation to cell lengths and angles."""

    def norm(u: Vector) -> str:
        return f"sqrt({dot(u, u)})"

    def angle(u: Vector, v: Vector) -> str:
        return f"degrees(acos(try_divide({dot(u, v)}, {norm(u)} * {norm(v)})))"

    a, b, c = matrix_rows(matrix)
    lengths = {"a": norm(a), "b": norm(b), "c": norm(c)}
    return sql.struct(**lengths, alpha=angle(b, c), beta=angle(a, c), gamma=angle(a, b))


def reciprocal_matrix(matrix: str) -> str:
    """Compute the reciprocal vectors, whose dot products with a Cartesian position give its fractional coordinates."""
    a, b, c = matrix_rows(matrix)
    cofactors = sql.array([*cross(b, c), *cross(c, a), *cross(a, b)])
    scaled = f"transform({cofactors}, cofactor -> try_divide(cofactor, determinant))"
    return sql.let("determinant", dot(a, cross(b, c)), scaled)
