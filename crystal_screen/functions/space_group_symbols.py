"""Derive the short Hermann-Mauguin symbol of a space group from its symmetry elements.

The symbol follows the rules of the International Tables, volume A: the centring of the
conventional cell, then the mirror, glide or axis found along each symmetry direction.
"""

import re
from itertools import permutations

from crystal_screen.functions import sql

# Standard settings of the orthorhombic groups (16 to 74), listed explicitly as no rule determines their axis order.
ORTHORHOMBIC_SYMBOLS = """
    P222 P222_1 P2_12_12 P2_12_12_1 C222_1 C222 F222 I222 I2_12_12_1
    Pmm2 Pmc2_1 Pcc2 Pma2 Pca2_1 Pnc2 Pmn2_1 Pba2 Pna2_1 Pnn2 Cmm2 Cmc2_1 Ccc2
    Amm2 Aem2 Ama2 Aea2 Fmm2 Fdd2 Imm2 Iba2 Ima2
    Pmmm Pnnn Pccm Pban Pmma Pnna Pmna Pcca Pbam Pccn Pbcm Pnnm Pmmn Pbcn Pbca Pnma
    Cmcm Cmce Cmmm Cccm Cmme Ccce Fmmm Fddd Immm Ibam Ibca Imma
""".split()


def symbol() -> str:
    """Build a symbol such as ``P4_2/mnm`` from ``crystal_system``, ``centring``, ``has_inversion`` and ``axes_meet``.

    The ``along_a``, ``along_b``, ``along_c`` and ``along_diagonal`` columns list the symmetry elements
    in each direction, such as ``2_1`` or ``n``.
    """
    return f"""CASE crystal_system
        WHEN 'triclinic' THEN if(has_inversion, 'P-1', 'P1')
        WHEN 'monoclinic' THEN centring || concat_ws('/', {_axis_symbol("b", 2)}, {_plane_symbol("b", "m", "'c'")})
        WHEN 'orthorhombic' THEN {_orthorhombic_symbol()}
        WHEN 'trigonal' THEN {_uniaxial_symbol(3)}
        WHEN 'tetragonal' THEN {_uniaxial_symbol(4)}
        WHEN 'hexagonal' THEN {_uniaxial_symbol(6)}
        ELSE {_cubic_symbol()}
    END"""


def point_group(space_group: str) -> str:
    """Derive the point group by removing the centring and the screw and glide parts, then normalizing the setting."""
    setting = f"translate(regexp_replace(substring({space_group}, 2), '_.', ''), 'abcden', 'mmmmmm')"
    return f"""if(crystal_system = 'trigonal', replace({setting}, '1', ''),
                  replace(replace({setting}, '-4m2', '-42m'), '-62m', '-6m2'))"""


def _first_present(direction: str, candidates: list[str]) -> str:
    return f"get(array_intersect({sql.array(map(sql.text, candidates))}, along_{direction}), 0)"


def _axis_symbol(direction: str, order: int) -> str:
    """Select the rotation, lowest screw axis or rotoinversion of the given order, or null if there is none."""
    return _first_present(
        direction,
        [f"{order}", *(f"{order}_{screw}" for screw in range(1, order)), f"-{order}"],
    )


def _plane_symbol(direction: str, priority: str, default: str) -> str:
    """Select the first plane in ``priority`` that is present, else ``default``. Null if there is no plane at all."""
    fallback = f"nvl2({_first_present(direction, list('mabcdn'))}, {default}, NULL)"
    return f"coalesce({_first_present(direction, list(priority))}, {fallback})"


def _orthorhombic_symbol() -> str:
    """Look up the standard symbol that matches under some permutation of the axes."""
    settings = []
    for standard in ORTHORHOMBIC_SYMBOLS:
        for order in map("".join, permutations("abc")):
            centring, *names = re.findall(
                "2_1|.",
                standard.translate(str.maketrans("abcABC", order + order.upper())),
            )
            settings.append(
                {"symbol": standard, "centring": centring, **dict(zip(order, names))}
            )
    lookup = sql.constant(
        settings,
        "array<struct<symbol string, centring string, a string, b string, c string>>",
    )
    conditions = ["s.centring = centring"]
    for axis in "abc":
        has_no_plane = f"{_first_present(axis, list('mabcdn'))} IS NULL"
        conditions.append(
            f"""CASE WHEN s.{axis} = 'e' THEN size(array_intersect(along_{axis}, array('a', 'b', 'c'))) = 2
            ELSE array_contains(along_{axis}, s.{axis}) AND startswith(s.{axis}, '2') = ({has_no_plane}) END"""
        )
    matched_symbol = f"get(filter({lookup}, s -> {sql.all_of(conditions)}), 0).symbol"
    return f"replace({matched_symbol}, 'I222', if(axes_meet, 'I222', 'I2_12_12_1'))"


def _cubic_symbol() -> str:
    plane = f"translate({_plane_symbol('c', 'mabd', "'n'")}, 'b', 'a')"
    primary = f"coalesce({plane}, {_axis_symbol('c', 4)}, if(centring = 'I' AND NOT axes_meet, '2_1', {_axis_symbol('c', 2)}))"
    tertiary = f"coalesce({_plane_symbol('diagonal', 'm', "translate(centring, 'PFI', 'ncd')")}, {_axis_symbol('diagonal', 2)}, '')"
    return f"centring || {primary} || if(has_inversion, '-3', '3') || {tertiary}"


def _uniaxial_symbol(order: int) -> str:
    with_inversion = (
        "'-3'"
        if order == 3
        else f"{_axis_symbol('c', order)} || '/' || {_plane_symbol('c', 'ma', "'n'")}"
    )
    glide = "if(centring = 'I', 'd', 'c')"
    secondary = f"coalesce({_plane_symbol('a', 'mcbn' if order == 4 else 'm', "'c'")}, {_axis_symbol('a', 2)})"
    tertiary = f"coalesce({_plane_symbol('diagonal', 'm', glide)}, {_axis_symbol('diagonal', 2)})"
    placeholder = "if(centring = 'P' AND array_max(parts) IS NOT NULL, '1', '')"
    suffix = sql.let(
        "parts",
        sql.array([secondary, tertiary]),
        f"array_join(parts, '', {placeholder})",
    )
    return f"centring || if(has_inversion, {with_inversion}, {_axis_symbol('c', order)}) || {suffix}"
