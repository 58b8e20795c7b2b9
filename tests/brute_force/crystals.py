"""Reference implementations of structure validation, atoms, composition, features and distances."""

import math
import re
from collections import namedtuple
from fractions import Fraction
from functools import cache, cached_property
from itertools import product

import numpy as np

CELL_FIELDS = ("a", "b", "c", "alpha", "beta", "gamma")

Atom = namedtuple("Atom", "site_no op_no element x y z occupancy label")


def shape_factor(cell):
    ca, cb, cg = (math.cos(math.radians(cell[angle])) for angle in CELL_FIELDS[3:])
    return 1 - ca * ca - cb * cb - cg * cg + 2 * ca * cb * cg


def is_finite(value):
    return value is not None and math.isfinite(value)


def is_good_cell(cell):
    return (
        cell is not None
        and all(is_finite(cell[name]) and cell[name] > 0 for name in CELL_FIELDS)
        and all(cell[angle] < 180 for angle in CELL_FIELDS[3:])
        and shape_factor(cell) > 1e-9
    )


def wrap(value):
    return 0.0 if abs(value - round(value)) <= 1e-9 else value % 1


def gap(first, second):
    return abs(first - second - round(first - second))


@cache
def read_operation(text):
    """Parse a symmetry operation into three rows of x, y, z coefficients and a translation; None if invalid."""
    components = (text or "").replace(" ", "").lower().split(",")
    rows = []
    for component in components:
        row = [0, 0, 0, Fraction(0)]
        for sign, term in re.findall(
            "([+-])([^+-]*)",
            component if component[:1] in ("+", "-") else f"+{component}",
        ):
            if term in ("x", "y", "z"):
                row["xyz".index(term)] += int(f"{sign}1")
            elif re.fullmatch(r"\d+\.?\d*|\.\d+|\d+/\d*[1-9]\d*", term, re.ASCII):
                row[3] += Fraction(sign + term)
            else:
                return None
        rows.append(tuple(row))
    return tuple(rows) if len(rows) == 3 else None


def plain(amount):
    return f"{amount:.6f}".rstrip("0").rstrip(".")


class Structure:
    """A row with a cell, sites and symmetry operations. Columns are exposed as attributes."""

    def __init__(self, row, rejected=None):
        self.__dict__.update(row)
        self.source = re.split(r"[/\\]", row["path"])[0]
        self.reason = rejected or self._defect()
        self.valid = self.reason is None

    def _defect(self):
        if not is_good_cell(self.cell):
            return "bad_cell"
        if not self.sites:
            return "no_sites"
        for site in self.sites:
            if not (
                site
                and site["element"]
                and all(is_finite(site[axis]) for axis in "xyz")
            ):
                return "bad_site"
            if site["occupancy"] is not None and not 0 < site["occupancy"] <= 1:
                return "bad_site"
        return None if all(map(read_operation, self.symops or [])) else "bad_operation"

    @property
    def cell_values(self):
        return [self.cell[name] for name in CELL_FIELDS]

    @property
    def volume(self):
        return math.prod(self.cell_values[:3]) * math.sqrt(shape_factor(self.cell))

    @cached_property
    def lattice(self):
        a, b, c = self.cell_values[:3]
        alpha, beta, gamma = map(math.radians, self.cell_values[3:])
        b_x = b * (math.cos(gamma) - math.cos(alpha) * math.cos(beta)) / math.sin(beta)
        b_z = b * math.cos(alpha)
        b_y = math.sqrt(b * b - b_x * b_x - b_z * b_z)
        return np.array(
            [[a * math.sin(beta), 0, a * math.cos(beta)], [b_x, b_y, b_z], [0, 0, c]]
        )

    @cached_property
    def operations(self):
        return [read_operation(text) for text in self.symops or ["x,y,z"]]

    @cached_property
    def atoms(self):
        matrices = np.array(self.operations, float)
        atoms = []
        for site_no, site in enumerate(self.sites):
            transformed = matrices @ [site["x"], site["y"], site["z"], 1]
            images = np.array(
                [[wrap(value) for value in image] for image in transformed.tolist()]
            )
            deltas = images[:, None] - images
            is_duplicate = (np.abs(deltas - np.rint(deltas)).round(9) < 0.001).all(
                axis=2
            )
            occupancy = 1.0 if site["occupancy"] is None else site["occupancy"]
            label = site["element"] if site["label"] is None else site["label"]
            for op_no, image in enumerate(images.tolist()):
                if not is_duplicate[op_no, :op_no].any():
                    atoms.append(
                        Atom(site_no, op_no, site["element"], *image, occupancy, label)
                    )
        return atoms

    @cached_property
    def positions(self):
        return np.array([(atom.x, atom.y, atom.z) for atom in self.atoms])

    @cached_property
    def amounts(self):
        return {
            element: round(
                sum(atom.occupancy for atom in self.atoms if atom.element == element), 6
            )
            for element in sorted({atom.element for atom in self.atoms})
        }

    @cached_property
    def fractions(self):
        return {
            element: n / sum(self.amounts.values())
            for element, n in self.amounts.items()
        }

    @cached_property
    def z(self):
        amounts = self.amounts.values()
        return (
            math.gcd(*map(int, amounts)) if all(n.is_integer() for n in amounts) else 1
        )

    @cached_property
    def formula_sum(self):
        return " ".join(element + plain(n) for element, n in self.amounts.items())

    @cached_property
    def formula_reduced(self):
        return "".join(
            e + ("" if n == self.z else plain(n / self.z))
            for e, n in self.amounts.items()
        )

    @property
    def system(self):
        return "-".join(self.amounts)

    @cached_property
    def content(self):
        """The deduplication key: rounded cell parameters and sorted, rounded atoms."""

        def quantize(value):
            return round(value + 1e-9, 5)

        atoms = (
            (
                a.element,
                *(quantize(v) % 1 for v in (a.x, a.y, a.z)),
                quantize(a.occupancy),
            )
            for a in self.atoms
        )
        return *map(quantize, self.cell_values), *sorted(atoms)

    def features_from(self, elements):
        if not self.valid or not self.amounts.keys() <= elements.keys():
            return None
        features = {}
        atomic_fractions = np.array(list(self.fractions.values()))
        for prefix, name in (
            ("z", "atomic_number"),
            ("mass", "mass"),
            ("en", "electronegativity"),
        ):
            values = np.array(
                [elements[element][name] for element in self.amounts], float
            )
            mean = atomic_fractions @ values
            statistics = [
                mean,
                values.min(),
                values.max(),
                atomic_fractions @ abs(values - mean),
            ]
            for stat_name, value in zip(("mean", "min", "max", "dev"), statistics):
                features[f"{prefix}_{stat_name}"] = (
                    None if math.isnan(mean) else float(value)
                )
        atomic_numbers = np.array(
            [elements[element]["atomic_number"] for element in self.amounts]
        )
        mass = sum(n * elements[element]["mass"] for element, n in self.amounts.items())
        return features | {
            "n_atoms": len(self.atoms),
            "n_elements": len(self.amounts),
            "volume_per_atom": self.volume / len(self.atoms),
            "density": 1.66053907 * mass / self.volume,
            "frac_3d": float(
                atomic_fractions[(atomic_numbers >= 21) & (atomic_numbers <= 30)].sum()
            ),
            "frac_lanthanide": float(
                atomic_fractions[(atomic_numbers >= 57) & (atomic_numbers <= 71)].sum()
            ),
        }

    def translations(self, cutoff):
        """Return all lattice translations that can bring two points of the stored cell within ``cutoff``."""
        max_offsets = np.ceil(
            cutoff * np.linalg.norm(np.linalg.inv(self.lattice), axis=0)
        ).astype(int)
        return (
            np.array(list(product(*(range(-n, n + 1) for n in max_offsets))))
            @ self.lattice
        )

    def distances(self, cutoff):
        """For each atom, yield its distances to every atom (rows) in every neighboring cell (columns)."""
        cartesian = self.positions @ self.lattice
        translations = self.translations(cutoff)
        for i, origin in enumerate(cartesian):
            distances = np.linalg.norm(
                cartesian[:, None] + translations - origin, axis=2
            )
            distances[i, len(translations) // 2] = np.inf
            yield distances

    @cached_property
    def min_distance(self):
        return float(
            min(
                distances.min()
                for distances in self.distances(min(self.cell_values[:3]))
            )
        )

    @cached_property
    def plausible(self):
        return all(
            round(distances.min(), 9) >= 0.5 for distances in self.distances(0.5)
        )
