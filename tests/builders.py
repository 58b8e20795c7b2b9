"""Builders for small test inputs. All data is synthetic, including the deliberately malformed text."""

from datetime import UTC, datetime, timedelta

from tests.brute_force.crystals import CELL_FIELDS

WARNING_LINE = "# WARNING: the generator could not post-process this file\n"
CUBIC_CELL = (4.0, 4.0, 4.0, 90.0, 90.0, 90.0)
IRON_OXIDE = (("Fe", 0.0, 0.0, 0.0), ("O", 0.5, 0.5, 0.5))


def at(**offset):
    """Return the timestamp at the given offset from 2024-07-01 00:00 UTC."""
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(**offset)


def site(element, x, y, z, occupancy=None, label=None, multiplicity=None):
    numeric_fields = {"x": x, "y": y, "z": z, "occupancy": occupancy}
    float_fields = {
        name: None if value is None else float(value)
        for name, value in numeric_fields.items()
    }
    return {
        "element": element,
        "label": label,
        "multiplicity": multiplicity,
        **float_fields,
    }


def make_structure(
    structure_id, sites=IRON_OXIDE, cell=CUBIC_CELL, symops=None, **columns
):
    return {
        "structure_id": structure_id,
        "path": f"lab/{structure_id}.cif",
        "frame": 0,
        "has_warning": False,
        "cell": cell
        and {k: v if v is None else float(v) for k, v in zip(CELL_FIELDS, cell)},
        "symops": symops,
        "sites": sites and [values and site(*values) for values in sites],
        **columns,
    }


def make_cif_text(sites=IRON_OXIDE, cell=CUBIC_CELL, symops=()):
    lines = ["data_test"]
    for name, value in zip(CELL_FIELDS, cell):
        lines.append(f"_cell_{'length' if len(name) == 1 else 'angle'}_{name} {value}")
    if symops:
        lines += [
            "loop_",
            "_symmetry_equiv_pos_as_xyz",
            *(f"'{text}'" for text in symops),
        ]
    lines += [
        "loop_",
        "_atom_site_type_symbol",
        *(f"_atom_site_fract_{axis}" for axis in "xyz"),
    ]
    lines += [" ".join(map(str, values)) for values in sites]
    return "\n".join(lines) + "\n"


def make_xyz_frame(
    atoms=("Fe 0 0 0", "O 2 2 2"), lattice="4 0 0 0 4 0 0 0 4", count=None
):
    header = f'Lattice="{lattice}" Properties=species:S:1:pos:R:3 pbc="T T T"'
    return (
        "\n".join([str(len(atoms) if count is None else count), header, *atoms]) + "\n"
    )


def file(path, text, run_id=None, modified_at=at(days=-10)):
    return {
        "path": path,
        "run_id": run_id,
        "size_bytes": len((text or "").encode()),
        "modified_at": modified_at,
        "text": text,
    }


def make_event(event_id, path, text, event_ts, op="put", run_id=None):
    timestamps = {"event_ts": event_ts, "queued_at": event_ts}
    return {
        "event_id": event_id,
        "path": path,
        "run_id": run_id,
        "op": op,
        **timestamps,
        "text": text,
    }


def make_logged_error(
    path, error="reader found no structures", batch_id=1, logged_at=at(), **columns
):
    return {
        "batch_id": batch_id,
        "path": path,
        "error": error,
        "logged_at": logged_at,
        **columns,
    }
