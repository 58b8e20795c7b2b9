"""Edge-case rows appended to the sample tables. All are synthetic, and many are intentionally malformed."""

import math

from tests.builders import (
    CUBIC_CELL,
    IRON_OXIDE,
    WARNING_LINE,
    at,
    make_cif_text,
    make_event,
    file,
    make_logged_error,
    make_structure,
    make_xyz_frame,
)

FIRST_ID = 9_000_000_000
VALID_CIF = make_cif_text()
SITE_LOOP = "loop_ _atom_site_fract_z _atom_site_label _atom_site_type_symbol _atom_site_fract_y"


def cif_files():
    texts = [
        None,
        "",
        " \r\n\t",
        "\ufeff",
        "loop_",
        "<html>not found</html>",
        WARNING_LINE + VALID_CIF,
        "\ufeff" + WARNING_LINE + VALID_CIF[:40],
        " " + WARNING_LINE + VALID_CIF,
        VALID_CIF.replace("\n", "\r\n"),
        VALID_CIF.replace("\n", " "),
        VALID_CIF.upper(),
        VALID_CIF[:-5],
        VALID_CIF + "_atom_type_symbol Fe _atom_type_radius 1",
        VALID_CIF
        + "loop_ _atom_type_symbol O LOOP_ _ATOM_TYPE_RADIUS _x _Atom_Type_Symbol 1.4(2) x 'Fe' 0..2 x fe 3 x ? 4",
        "\ufeffloop_ _atom_type_symbol _atom_type_electronegativity\r\nHe 1 Fe 1.83 Fe . _atom_type_ionic_radius 1",
        VALID_CIF + "_cell_length_a ?",
        VALID_CIF + "_cell_length_a\n_cell_length_b '5.5(3)' stray data_ DATA_last",
        VALID_CIF
        + "_cell_length_a\n;\n6.5\n;\n_chemical_formula_sum\n;\r\n Fe1\r\n\tO1 \r\n;",
        VALID_CIF
        + "_note\n;\nloop_ _atom_site_fract_x 1\n# inside\n; _cell_volume 1e2",
        VALID_CIF + "_note\n;never closed\n_cell_length_a 0",
        VALID_CIF
        + "_space_group_name_H-M_alt 'it's P 1' _symmetry_Int_Tables_number 2.0",
        VALID_CIF
        + "_symmetry_space_group_name_H-M 'P 1\n_space_group_IT_number 99999999999",
        VALID_CIF
        + '_chemical_formula_structural "?" _cell_formula_units_Z 1.5 # _cell_length_a 0',
        VALID_CIF
        + f"{SITE_LOOP} _atom_site_fract_x .5 '_a b' Co -1.5e-1 +1. 0 a#1 Ni 0 0",
        VALID_CIF
        + f"{SITE_LOOP} _atom_site_fract_x _atom_site_occupancy 0 ;x Co 0 0 junk 0 . Ni .5 0",
        VALID_CIF + f"{SITE_LOOP} _atom_site_fract_x",
        *(
            make_cif_text([("Fe", value, 0, 0)])
            for value in ("0..2", "nan", "0.25d", "0x1p0", "٣", "1e999")
        ),
        make_cif_text([("Qq", 0, 0, 0)]),
        make_cif_text([("He", 0, 0, 0)]),
        make_cif_text([("Fe", 0, 0, 0), ("Co", 0.01, 0, 0)]),
        make_cif_text(cell=(4, 4, 4, 120, 120, 120)),
        make_cif_text(symops=["x, y", "x,y,z"]),
        make_cif_text(
            [("Gd", 0.3333, 0.6667, 0)],
            symops=["X,Y,Z", "-y,x-y,z", " - x + y , -x, z+.5"],
        ),
    ]
    path_cases = {
        "no_folder.cif": VALID_CIF,
        "lab/outputs/outputs/a_20240230/cif_a/cif_b/FM01_002.cif": VALID_CIF,
        "lab/outputs/outputs/a_20240230/cif_a/cif_b/FM1_2.cif": "",
        "lab/outputs/outputs/a_20240230/cif_a/cif_b/FM1_7_2.cif": VALID_CIF + " ",
        "lab/cif_a/123456789_20240101_235960/FM9_3.cif": "",
        "lab/cif_a/123456789_20240101_235960/FM9_3_9999999999.cif": VALID_CIF,
        "lab/20240101_1234567/s_0000000000000000005.cif": VALID_CIF,
        "lab/20240101_1234567/s_999999999999999999.cif": VALID_CIF,
        "lab/20240101_1234567/s_007.cif": VALID_CIF,
        "lab/20240101_1234567/s_7.cif": VALID_CIF,
        "lab/a_b_OFeOFe__1.cif": VALID_CIF,
        "lab/Fe2O3__1.cif": VALID_CIF,
        "lab/Fe0O__1.cif": VALID_CIF,
        'lab/_ 100% [old], "é".CIF': VALID_CIF,
        "lab/packed.cif.gz": VALID_CIF,
    }
    sibling_files = {
        "lab/x/cand_0001.cif": make_cif_text([("Fe", 0.99995, 0, 0), IRON_OXIDE[1]]),
        "lab/x/gen_00.cif": VALID_CIF,
        "lab/w/gen_0.cif": make_cif_text(IRON_OXIDE[::-1]),
        "lab/x/generated_crystals_1.cif": "",
    }
    return [
        *(file(f"lab/text_{i}.cif", text) for i, text in enumerate(texts)),
        *(file(path, text, FIRST_ID + 1) for path, text in path_cases.items()),
        *(file(path, text, FIRST_ID) for path, text in sibling_files.items()),
    ]


def xyz_files():
    frames = [
        make_xyz_frame(),
        make_xyz_frame(
            ["O\t1 1 1 extra", "", " Fe -1 9 4 ", "Fe 0 0 1.5(2)", "O 3 3 3"],
            count=" 04",
        ),
        make_xyz_frame(lattice="0 4 0 4 0 0 1 1 4"),
        make_xyz_frame(lattice="4 0 0 0 4 0 4 4 0"),
        make_xyz_frame(lattice="0 0 0 0 4 0 0 0 4"),
        make_xyz_frame(lattice="4 0 0 0 4 0 0 0"),
        make_xyz_frame(lattice="4 0 0 0 4 0 0 0 4 4"),
        make_xyz_frame(count=10**30),
        make_xyz_frame([]),
        make_xyz_frame(["Fe 0 0"]),
        make_xyz_frame(["Fe 0 0 nan"]),
        make_xyz_frame(["_odd' 0 0 0", "# 1 1 1"]),
        "3",
    ]
    texts = [
        "".join(frames),
        "preamble\r\n" + frames[0].replace("\n", "\r\n"),
        "no frames",
        "",
        None,
    ]
    return [
        file(f"lab/x/frames_{i}.extxyz", text, FIRST_ID) for i, text in enumerate(texts)
    ]


def structures():
    def with_declared(**declared):
        return {"declared": declared}

    formulas = [
        "Fe2(Co(OH)2)3",
        "O Fe2.5O",
        "((Fe))0",
        "(Fe",
        "Fe)(O",
        "()",
        "2Fe",
        "Fe2.",
        "fe",
        "",
    ]
    sum_formulas = [
        "O Fe0.5\tFe.5",
        "Fe1 O1 Co0",
        "Fe1O1",
        "fe1 O1",
        "",
        "Fe1.000001 O1",
        "Fe1.00001 O1",
    ]
    labels = [
        "",
        "?",
        "a b",
        "it's",
        "a' b",
        "a' b\" c",
        "_tag",
        "loop_",
        "#1",
        ";",
        "two\nlines",
    ]
    variants = [
        {"cell": None},
        *(
            {"cell": (value, *CUBIC_CELL[1:])}
            for value in (None, math.nan, math.inf, 0, -4)
        ),
        {"cell": (4, 4, 4, 90, 90, 180)},
        {"cell": (4, 4, 4, 30, 30, 90)},
        {"sites": None},
        {"sites": []},
        {"sites": [None]},
        {"sites": [("", 0, 0, 0)]},
        *({"sites": [("Fe", value, 0, 0)]} for value in (None, math.nan, -math.inf)),
        *({"sites": [("Fe", 0, 0, 0, value)]} for value in (0, 1.01, math.nan, 1e-6)),
        *(
            {"symops": [text]}
            for text in (None, "", "x,y,z,", "2x,y,z", "x+1/0,y,z", "--x,y,z")
        ),
        {"symops": ["x,y,z;x,y,z"]},
        {"symops": ["x, y, z", None]},
        {"symops": []},
        {"symops": ["x, y, z", "x, y, z"]},
        {"symops": ["x-1/2,y,z", "1/2+X,y,z"]},
        {"symops": ["x+x,y,z"]},
        {"symops": ["x+y,y,z", "x,y,z"]},
        {"symops": ["x,x,0", "y,z,x+0.33"]},
        {"symops": ["x,y,z", "x+0.0009,y,z", "x+0.0018,y,z", "x-0.001,y,z"]},
        {"sites": [("O", -0.5, 1.5, 0.5), ("Fe", 0.9999999, -1e-12, 3)]},
        {
            "sites": [
                ("Fe", 0, 0, 0, 0.5, "a", 1),
                ("Co", 0, 0, 0, 0.5, "b", 2),
                ("Fe", 0.5, 0, 0),
            ]
        },
        {"sites": [("Fe", 0.1, 0.2, 0.3)], "cell": (0.7, 0.8, 30, 90, 90, 90)},
        {"cell": (4, 20.3, 32.1, 14.2, 7.1, 11.3)},
        {
            "sites": [
                ("Fe", i / 11, 0, 0, None, label) for i, label in enumerate(labels)
            ]
        },
        {
            "sites": [
                ("Qq", 0, 0, 0),
                ("He", 0.5, 0, 0),
                ("O", 0, 0.5, 0),
                ("fe", 0, 0, 0.5),
            ]
        },
        {"sites": [("He", 0, 0, 0)], "path": "lab\\windows.cif"},
        *({"cell": (4 + 0.02 * step, *CUBIC_CELL[1:])} for step in (3, 1, 2, 4.01)),
        *(with_declared(formula_structural=text) for text in formulas),
        *(with_declared(formula_sum=text, z=1) for text in sum_formulas),
        *(with_declared(volume=value, z=2) for value in (math.nan, 64.6, 64.7)),
    ]
    return [
        make_structure(FIRST_ID + i, **variant) for i, variant in enumerate(variants)
    ]


def moment_labels():
    last_id = structures()[-1]["structure_id"]
    labels = [
        (last_id, 1.0, 1),
        (last_id, 2.0, 1),
        (last_id, math.nan, 2),
        (last_id - 1, None, 1),
        (-1, 1.0, 1),
    ]
    labels += [(last_id - 2, math.inf, 1), (last_id - 3, 0.5, 1), (last_id - 3, 0.5, 1)]
    return [
        {"structure_id": i, "moment": m, "computed_at": at(days=day)}
        for i, m, day in labels
    ]


def file_events():
    high_moment_cif = make_cif_text([("Gd", 0, 0, 0)])
    changes = [
        ("lab/late.cif", None, at(hours=2), "delete"),
        ("lab/late.cif", high_moment_cif, at(hours=1)),
        ("lab/tie.cif", VALID_CIF, at()),
        ("lab/tie.cif", "", at()),
        ("lab/tie.cif", VALID_CIF, at(hours=24)),
        ("lab/slow.cif", None, at(minutes=30)),
        ("lab/slow.cif", "junk", at(hours=24, minutes=29, microseconds=500)),
        ("lab/slow.cif", high_moment_cif, at(hours=24, minutes=30, microseconds=1)),
        ("lab/slow.cif", "", at(days=3), "PUT"),
        ("lab/with_text.cif", high_moment_cif, at(), "delete"),
        ("lab/text_6.cif", VALID_CIF, at(days=-10)),
        ("lab/text_7.cif", VALID_CIF, at(days=-11)),
    ]
    events = [
        make_event(FIRST_ID + i, *change, run_id=FIRST_ID)
        for i, change in enumerate(changes)
    ]
    return events + events[1:4]


def prediction_errors():
    stack_trace = 'Traceback:\r\n  File "C:\\jobs/a.py", line 7, in <module>\r\n'
    details = [
        "ends in \\",
        ' "a",\n b ',
        '"',
        '""',
        "a\r\nb\rc\r",
        "#",
        "\\N",
        "é" * 70_000,
        "",
        "\t",
    ]
    return [
        make_logged_error(None, None),
        make_logged_error("", ""),
        make_logged_error("\\rooted.cif", "a | `b`\nc"),
        make_logged_error("LAB/text_9.cif"),
        *(
            make_logged_error(f"lab\\text_{i}.cif", batch_id=batch_id)
            for i in range(10)
            for batch_id in (1, 3)
        ),
        make_logged_error("lab/text_9.cif", None, batch_id=99),
        make_logged_error("lab/text_9.cif", "No Structures", traceback=stack_trace),
        make_logged_error(
            "lab/text_9.cif",
            traceback=stack_trace + "\tcode\r\n\r\nKeyboardInterrupt\r\nx: y",
        ),
        make_logged_error(
            "lab/text_9.cif", traceback='ValueError: file "a", line 1, in b'
        ),
        *(
            make_logged_error("lab/text_5.cif", detail=text, traceback=text)
            for text in details
        ),
    ]


EDGE_CASE_ROWS = {
    builder.__name__: builder
    for builder in (
        cif_files,
        xyz_files,
        structures,
        moment_labels,
        file_events,
        prediction_errors,
    )
}
