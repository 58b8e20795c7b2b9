"""Reference parsers for CIF and extended XYZ that scan character by character or line by line."""

import math
import re

import numpy as np

from tests.brute_force.crystals import (
    CELL_FIELDS,
    Structure,
    is_finite,
    is_good_cell,
    read_operation,
    wrap,
)

WHITESPACE = " \t\r\n"
TAG_ALIASES = {
    "_space_group_name_h-m_alt": "_symmetry_space_group_name_h-m",
    "_space_group_it_number": "_symmetry_int_tables_number",
    "_space_group_symop_operation_xyz": "_symmetry_equiv_pos_as_xyz",
}


def number(value):
    match = re.fullmatch(
        r"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)(\(\d+\))?", value or "", re.ASCII
    )
    return float(match[1]) if match else None


def parse_integer(value):
    parsed = number(value)
    is_int32 = parsed is not None and parsed.is_integer() and -(2**31) <= parsed < 2**31
    return int(parsed) if is_int32 else None


def has_warning(text):
    lines = re.split("[\r\n]", (text or "").removeprefix("\ufeff"))
    return any(
        line.startswith("# WARNING") and "could not post-process" in line
        for line in lines
    )


def tokenize_cif(text, located=False):
    """Yield (kind, value) tokens, where kind is tag, data, loop or value.

    If ``located`` is true, value tokens hold a (text, line number) pair.
    """
    text, pos = "\n" + text.removeprefix("\ufeff") + "\n", 0

    def find_index(start, predicate):
        return next(
            (i for i in range(start, len(text) - 1) if predicate(i)), len(text) - 1
        )

    def make_value_token(raw_value, is_null=False):
        return "value", (
            (raw_value, text.count("\n", 0, pos))
            if located
            else None if is_null else raw_value
        )

    while pos < len(text):
        char = text[pos]
        if char in WHITESPACE:
            pos += 1
            continue
        if char == "#":
            pos = find_index(pos, lambda i: text[i] in "\r\n")
            continue
        if char == ";" and text[pos - 1] in "\r\n":
            end = find_index(pos, lambda i: text[i] in "\r\n" and text[i + 1] == ";")
            yield make_value_token(text[pos + 1 : end].strip("\r\n"))
            pos = find_index(end + 1, lambda i: text[i] in WHITESPACE)
            continue
        if char in "'\"":
            end = find_index(
                pos + 1,
                lambda i: text[i] in "\r\n"
                or text[i] == char
                and text[i + 1] in WHITESPACE,
            )
            if text[end] == char:
                yield make_value_token(text[pos + 1 : end])
                pos = end + 1
                continue
        end = find_index(pos, lambda i: text[i] in WHITESPACE)
        word, pos = text[pos:end], end
        if word.startswith("_"):
            yield "tag", TAG_ALIASES.get(word.lower(), word.lower())
        elif word.lower().startswith("data_"):
            yield "data", word[5:]
        elif word.lower() == "loop_":
            yield "loop", None
        else:
            yield make_value_token(word, word in ("?", "."))


def parse_cif_content(text, located=False):
    """Return the block name, its items by tag, and a function that looks up a loop's rows by tag."""
    tokens = list(tokenize_cif(text, located))[::-1]
    items, loops, block_name = {}, [], None

    def consume_tokens(kind):
        consumed = []
        while tokens and tokens[-1][0] == kind:
            consumed.append(tokens.pop()[1])
        return consumed

    while tokens:
        kind, value = tokens.pop()
        if kind == "data":
            block_name = value
        elif kind == "tag" and (values := consume_tokens("value")):
            items[value] = values[0]
        elif kind == "loop" and (tags := consume_tokens("tag")):
            values = consume_tokens("value")
            values += [None] * (-len(values) % len(tags))
            rows = [
                dict(zip(tags, values[i:])) for i in range(0, len(values), len(tags))
            ]
            loops.append((tags, rows))

    def get_loop_rows(tag):
        return next((rows for tags, rows in reversed(loops) if tag in tags), [])

    return block_name, items, get_loop_rows


def cif_fields(text):
    """Parse CIF text into a dictionary of structure archive columns."""
    block_name, items, get_loop_rows = parse_cif_content(text)

    def get_formula(tag):
        return items.get(tag) and re.sub("[ \t\r\n]+", " ", items[tag]).strip(" ")

    return {
        "block_name": block_name,
        "cell": {
            name: number(
                items.get(f"_cell_{'length' if len(name) == 1 else 'angle'}_{name}")
            )
            for name in CELL_FIELDS
        },
        "space_group": items.get("_symmetry_space_group_name_h-m"),
        "space_group_no": parse_integer(items.get("_symmetry_int_tables_number")),
        "symops": [
            row["_symmetry_equiv_pos_as_xyz"]
            for row in get_loop_rows("_symmetry_equiv_pos_as_xyz")
        ],
        "sites": [
            {
                "element": row.get("_atom_site_type_symbol"),
                "label": row.get("_atom_site_label"),
                "multiplicity": parse_integer(
                    row.get("_atom_site_symmetry_multiplicity")
                ),
                **{axis: number(row.get(f"_atom_site_fract_{axis}")) for axis in "xyz"},
                "occupancy": number(row.get("_atom_site_occupancy")),
            }
            for row in get_loop_rows("_atom_site_fract_x")
        ],
        "declared": {
            "formula_structural": get_formula("_chemical_formula_structural"),
            "formula_sum": get_formula("_chemical_formula_sum"),
            "volume": number(items.get("_cell_volume")),
            "z": parse_integer(items.get("_cell_formula_units_z")),
        },
    }


def find_cif_faults(text):
    """Yield (reason, row number, field, token) per validation error, where token is (text, line number) or None."""
    fields, (_, items, get_loop_rows) = cif_fields(text), parse_cif_content(
        text, located=True
    )
    invalid = [
        name
        for name, value in fields["cell"].items()
        if not 0 < (value or 0) < (180 if name[1:] else math.inf)
    ]
    for name in invalid:
        yield "bad_cell", 0, name, items.get(
            f"_cell_{'angle' if name[1:] else 'length'}_{name}"
        )
    if not invalid and not is_good_cell(fields["cell"]):
        yield "bad_cell", 0, "angles", None
    if not fields["sites"]:
        yield "no_sites", 0, "", None
    for row_no, (site, row) in enumerate(
        zip(fields["sites"], get_loop_rows("_atom_site_fract_x")), 1
    ):
        checks = [("element", "type_symbol", site["element"])]
        checks += [(axis, f"fract_{axis}", is_finite(site[axis])) for axis in "xyz"]
        checks += [
            (
                "occupancy",
                "occupancy",
                site["occupancy"] is None or 0 < site["occupancy"] <= 1,
            )
        ]
        yield from (
            ("bad_site", row_no, name, row.get(f"_atom_site_{tag}"))
            for name, tag, ok in checks
            if not ok
        )
    for row_no, (operation, row) in enumerate(
        zip(fields["symops"], get_loop_rows("_symmetry_equiv_pos_as_xyz")), 1
    ):
        if not read_operation(operation):
            yield "bad_operation", row_no, "", row["_symmetry_equiv_pos_as_xyz"]


def read_cif(file):
    """Build a Structure from a file record and the fields parsed from its CIF text."""
    text = file["text"] or ""
    row = {**file, **cif_fields(text), "frame": 0, "has_warning": has_warning(text)}
    return Structure(row, rejected=None if text else "empty_file")


def read_xyz(file):
    """Return one Structure per frame of an extended XYZ file."""
    lines = re.split("\r?\n", file["text"] or "")
    starts = [
        i for i, line in enumerate(lines) if re.fullmatch("[ \t]*[0-9]+[ \t]*", line)
    ]
    frames = []
    for frame, (start, stop) in enumerate(zip(starts, [*starts[1:], len(lines)])):
        reason, cell, sites = _parse_frame(lines[start:stop])
        row = {**file, "frame": frame, "cell": cell, "sites": sites, "symops": None}
        frames.append(Structure(row, rejected=reason))
    return frames


def _parse_frame(lines):
    match = re.search(r'\bLattice="([^"]*)"', lines[1] if len(lines) > 1 else "")
    lattice_values = [number(field) for field in match[1].split()] if match else []
    if len(lattice_values) != 9 or None in lattice_values:
        return "bad_lattice", None, None
    vectors = np.reshape(lattice_values, (3, 3))
    lengths = np.linalg.norm(vectors, axis=1)
    if not lengths.all():
        return "bad_lattice", None, None
    cosines = [
        vectors[i] @ vectors[j] / lengths[i] / lengths[j]
        for i, j in ((1, 2), (0, 2), (0, 1))
    ]
    angles = [math.degrees(math.acos(np.clip(cosine, -1, 1))) for cosine in cosines]
    cell = dict(zip(CELL_FIELDS, [*lengths.tolist(), *angles]))
    if not is_good_cell(cell):
        return "bad_lattice", None, None

    atoms = [fields for line in lines[2:] if (fields := re.findall("[^ \t]+", line))]
    if not atoms or len(atoms) != int(lines[0]):
        return "bad_count", None, None
    positions = [[number(field) for field in fields[1:4]] for fields in atoms]
    if any(len(position) < 3 or None in position for position in positions):
        return "bad_atom", None, None
    fractional = np.linalg.solve(vectors.T, np.transpose(positions)).T.tolist()
    sites = [
        {
            "element": fields[0],
            "label": None,
            "occupancy": 1.0,
            **dict(zip("xyz", map(wrap, xyz))),
        }
        for fields, xyz in zip(atoms, fractional)
    ]
    return None, cell, sites


def parse_structural_formula(formula):
    """Parse a formula into element amounts by repeatedly expanding the innermost parentheses."""
    text = (formula or "").replace(" ", "")
    multiplier = r"([0-9]+(?:\.[0-9]+)?)?"
    groups = []

    def parse_amounts(flat_formula):
        unit_pattern = rf"([A-Z][a-z]?|\0[0-9]+\0){multiplier}"
        if not re.fullmatch(f"(?:{unit_pattern})+", flat_formula):
            return None
        amounts = {}
        for symbol, factor in re.findall(unit_pattern, flat_formula):
            unit_amounts = (
                groups[int(symbol[1:-1])] if symbol[0] == "\0" else {symbol: 1}
            )
            for element, amount in unit_amounts.items():
                amounts[element] = amounts.get(element, 0) + amount * float(factor or 1)
        return amounts

    while match := re.search(r"\(([^()]*)\)", text):
        groups.append(parse_amounts(match[1]))
        if groups[-1] is None:
            return None
        text = f"{text[: match.start()]}\0{len(groups) - 1}\0{text[match.end() :]}"
    return parse_amounts(text)
