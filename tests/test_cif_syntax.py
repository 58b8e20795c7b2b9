"""Test the batch CIF parser against the character-by-character reference on synthetic and corrupted text."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crystal_screen.sources.cif import atom_types, parse_cif, read_fields
from crystal_screen.sources.cif_faults import _written_tokens
from tests.brute_force.formats import cif_fields
from tests.builders import make_cif_text, file
from tests.support import assert_rows_equal, table

WORDS = """
    loop_ LOOP_ loop_x data_a DATA_ _ _other _cell_length_a _CELL_VOLUME _cell_formula_units_Z
    _space_group_name_H-M_alt _symmetry_space_group_name_H-M _chemical_formula_sum
    _symmetry_equiv_pos_as_xyz _space_group_symop_operation_xyz
    _atom_site_fract_x _atom_site_label _atom_site_symmetry_multiplicity
    1 2.0 +.5 -1.e+2(3) 1e999 0..2 ? . ' " 'a b' "c d" '' 'loop_' '?' # a#b ; ;e é ;
""".split()
TEXTS = st.lists(
    st.tuples(
        st.sampled_from(WORDS), st.sampled_from([" ", "\t", "\n", "\r\n", "\n\n"])
    ),
    max_size=30,
).map(
    lambda pairs: "".join(token + separator for token, separator in pairs).removesuffix(
        " "
    )
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=8))
def test_random_token_batches_match_reference_parser(texts):
    assert read_fields(pa.array(texts, pa.string())).to_pylist() == list(
        map(cif_fields, texts)
    )


def test_truncated_files_match_reference_parser():
    text = "# note\n_chemical_formula_sum\n;\nFe1 O1\n;\n" + make_cif_text(
        symops=["x, y, z"]
    )
    prefixes = [text[:length] for length in range(len(text) + 1)]
    assert read_fields(pa.array(prefixes)).to_pylist() == list(
        map(cif_fields, prefixes)
    )


def test_large_file_is_fully_parsed(spark):
    sites = [("Fe", i / 10**5, 0, 0) for i in range(10**5)]
    texts = {
        "whole": make_cif_text(sites),
        "broken": make_cif_text([*sites, ("Fe", "0..1", 0, 0)]),
    }
    files_df = table(
        spark, "cif_files", [file(path, text) for path, text in texts.items()]
    )
    assert_rows_equal(
        parse_cif(files_df).selectExpr("path", "reason", "size(sites) AS n"),
        [("whole", None, 10**5), ("broken", "bad_site", 10**5 + 1)],
    )


@pytest.mark.parametrize("read", [read_fields, _written_tokens])
def test_tokenizer_memory_does_not_grow_with_batch_size(read):
    # Most tokens are in a loop that is not returned, so the result itself stays small.
    text = (
        make_cif_text()
        + "loop_ _refln_index_h _refln_index_k _refln_index_l\n"
        + "1 0 2\n" * 200
    )

    def measure_peak_bytes(n_files):
        texts = pa.array([f"{text}# {i}" for i in range(n_files)])
        tracemalloc.start()
        try:
            assert len(read(texts)) == n_files
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(8000) < 1.5 * measure_peak_bytes(1000)


def test_multi_megabyte_batch_matches_reference_parser():
    paddings = [1_500_000, 0, 400_000, 400_000, 400_000, 0, 0, 1_500_000]
    texts = [
        f"#{'x' * n}\n{make_cif_text([('Fe', i / 10, 0, 0)] * i)}"
        for i, n in enumerate(paddings)
    ] + [""]
    assert read_fields(pa.array(texts)).to_pylist() == list(map(cif_fields, texts))


def test_atom_types_map_to_source_files_in_multi_megabyte_batch(spark):
    def make_text(i):
        return f"#{'x' * 300_000}\n{make_cif_text() if i % 2 else ''}loop_ _atom_type_symbol _atom_type_radius Fe {i} O ?"

    files_df = table(
        spark, "cif_files", [file(str(i), make_text(i % 10)) for i in range(12)]
    ).coalesce(1)
    assert_rows_equal(
        atom_types(files_df).select("path", "parsed", "type_no", "element", "radius"),
        [
            (str(i), i % 2 == 1, *row)
            for i in range(12)
            for row in [(0, "Fe", float(i % 10)), (1, "O", None)]
        ],
    )
