"""Test CSV read and write compatibility with other tools. All records are synthetic."""

import csv
import io
from itertools import product

from crystal_screen.jobs.diagnose import import_failure_logs
from crystal_screen.sources.commits import OutputFolder
from crystal_screen.sources.csv_files import parse_csv_records, read_csv, write_csv
from tests.support import assert_rows_equal, read_csv_rows, write_tree

CHARACTERS = '"\\,\n\r é#\0\ufeff'
EDGE_CASE_ROWS = [
    (number, "".join(chars), "".join(chars))
    for number, chars in enumerate(
        c for n in (1, 2, 3, 4) for c in product(CHARACTERS, repeat=n)
    )
]
SCHEMA = "number int, value string, last string"
HEADER = "path,frame,stage,error,detail"


def test_special_characters_round_trip_through_spark_and_stdlib_readers(
    spark, tmp_path
):
    write_csv(spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA), str(tmp_path / "out"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), SCHEMA), EDGE_CASE_ROWS)
    stdlib_rows = [tuple(row.values()) for row in read_csv_rows(tmp_path / "out")]
    assert_rows_equal(
        stdlib_rows, [(str(number), *rest) for number, *rest in EDGE_CASE_ROWS]
    )


def test_parses_stdlib_writer_output_exactly(spark):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("number", "value", "last"), *EDGE_CASE_ROWS])
    records_df = parse_csv_records(
        spark.createDataFrame([(buffer.getvalue(),)], "text string"), SCHEMA
    )
    assert_rows_equal(
        records_df.drop("record"), [(*row, False) for row in EDGE_CASE_ROWS]
    )


def test_import_failure_logs_quarantines_malformed_records(spark, tmp_path):
    malformed = [
        "a,0,s,e",
        "a,0,s,e,d,extra",
        "a,1.0,s,e,d",
        "a,2147483648,s,e,d",
        " ",
        '""',
    ]
    logs = {
        "mixed.csv": f'\ufeff{HEADER}\r\nd:\\a\\,-1, s ,"x ""y""\r\nz",\n\r\n\n,"","",,d\\',
        "sub/bad.CSV": "\n".join([HEADER, *malformed]),
        "header.csv": HEADER,
        "empty.csv": "",
    }
    output = str(tmp_path / "out")
    assert_rows_equal(
        import_failure_logs(spark, write_tree(tmp_path / "logs", logs), output),
        [
            ("mixed.csv", "d:\\a\\", -1, " s ", 'x "y"\r\nz', None, False),
            ("mixed.csv", None, None, None, None, "d\\", False),
            *[("sub/bad.CSV", None, None, None, None, None, True)] * len(malformed),
        ],
    )
    quarantine_df = OutputFolder(spark, output).read(
        "quarantine", "file_name string, record string"
    )
    assert_rows_equal(quarantine_df, [("sub/bad.CSV", record) for record in malformed])
