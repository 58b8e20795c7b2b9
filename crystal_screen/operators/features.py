"""Compute model features from a structure's element statistics and packing.

The element statistics follow Ward et al., npj Computational Materials 2, 16028 (2016).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crystal_screen.functions import sql
from crystal_screen.functions.lattice import volume
from crystal_screen.functions.numbers import is_finite
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.elements import Elements

# Maps each feature prefix to the element property that its four statistics summarise.
PROPERTIES = {"z": "atomic_number", "mass": "mass", "en": "electronegativity"}
# Inclusive atomic number ranges of the magnetic element families.
ELEMENT_FAMILY_RANGES = {"frac_3d": (21, 30), "frac_lanthanide": (57, 71)}
# Converts atomic mass units per cubic angstrom to grams per cubic centimetre.
DENSITY_CONVERSION_FACTOR = 1.66053907

FEATURES = (
    *(
        f"{prefix}_{stat}"
        for prefix in PROPERTIES
        for stat in ("mean", "min", "max", "dev")
    ),
    "n_atoms",
    "n_elements",
    "volume_per_atom",
    "density",
    *ELEMENT_FAMILY_RANGES,
)
FEATURE_VECTOR = sql.array(f"double({name})" for name in FEATURES)
IS_COMPLETE = sql.all_of(map(is_finite, FEATURES))


def with_features(structures: DataFrame, elements: Elements) -> DataFrame:
    """Add the composition, the :data:`FEATURES`, ``unknown_elements`` and ``featurized``.

    The features are only meaningful where ``featurized`` is true: the structure is valid and all
    its elements are known. If any element lacks a property, that property's four features are null.
    """
    element_struct = sql.struct(
        element="part.element",
        amount="part.amount",
        fraction="part.fraction",
        known=elements.lookup("part.element", *PROPERTIES.values()),
    )
    features = sql.let(
        "parts", f"transform(composition, part -> {element_struct})", _features_expr()
    )
    return sql.expand_struct_once(with_composition(structures), expr(features))


def _features_expr() -> str:
    """Return SQL for a struct of the features computed from ``parts`` and ``cell``."""

    def weighted_mean(value: str) -> str:
        return sql.total("parts", "part", f"part.fraction * {value}")

    means, statistics = {}, {}
    for prefix, name in PROPERTIES.items():
        mean = f"means.{prefix}"
        means[prefix] = weighted_mean(f"part.known.{name}")
        statistics |= {
            f"{prefix}_mean": mean,
            f"{prefix}_min": f"if({mean} IS NULL, NULL, array_min(parts.known.{name}))",
            f"{prefix}_max": f"if({mean} IS NULL, NULL, array_max(parts.known.{name}))",
            f"{prefix}_dev": weighted_mean(f"abs(part.known.{name} - {mean})"),
        }
    for name, (min_z, max_z) in ELEMENT_FAMILY_RANGES.items():
        atomic_number = "part.known.atomic_number"
        statistics[name] = weighted_mean(
            f"if({atomic_number} >= {min_z} AND {atomic_number} <= {max_z}, 1D, 0D)"
        )

    mass = sql.total("parts", "part", "part.amount * part.known.mass")
    features = sql.struct(
        **statistics,
        volume_per_atom=f"{volume('cell')} / n_atoms",
        density=f"try_divide({DENSITY_CONVERSION_FACTOR}D * {mass}, {volume('cell')})",
        unknown_elements="filter(parts, part -> part.known IS NULL).element",
        featurized="coalesce(forall(parts, part -> part.known IS NOT NULL), false)",
    )
    return sql.let("means", sql.struct(**means), features)
