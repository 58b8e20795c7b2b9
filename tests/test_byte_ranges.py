"""Test that results do not depend on how a large file is split across tasks. All records and frames are synthetic."""

import bz2
import csv
import gzip
import io
import random
import zlib
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from crystal_screen.cli import main
from crystal_screen.jobs.diagnose import ingest_error_log
from crystal_screen.kernels.csv_syntax import CsvLines
from crystal_screen.sources import byte_ranges
from crystal_screen.sources.commits import OutputFolder
from crystal_screen.sources.csv_files import read_csv_by_header, read_csv_records
from crystal_screen.sources.decompression import CODECS
from crystal_screen.sources.file_tree import FileTree
from crystal_screen.sources.xyz import read_frames, split_frames
from tests.builders import file, make_xyz_frame
from tests.odd_rows import xyz_files
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    collect_records,
    table,
    write_tree,
)

SCHEMA = "number int, value string, last string"
# Includes quoted text that looks like CSV records, and a value that spans many byte ranges.
VALUES = [
    "",
    "é漢",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    ",",
    " \\ ",
    '",\n7,"',
    "\n8,a,b\n9,c,d\n\n",
    "x\n" * 150,
    "y" * 300,
]


def to_csv_line(row, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return buffer.getvalue().removesuffix("\r\n") + line_ending


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(['"', '"', ",", "\n", "\r\n", "a"]), max_size=30))
def test_record_boundaries_match_stdlib_reader_with_unbalanced_quotes(tokens):
    text = "".join(tokens)
    reader = csv.reader(io.StringIO(text, newline=""))
    field_counts, end_lines = zip(
        (0, 0), *((len(fields), reader.line_num) for fields in reader)
    )
    expected = [
        (line, n_fields)
        for line, n_fields in zip(end_lines, field_counts[1:])
        if n_fields
    ]
    lines = CsvLines(text.encode())
    assert list(zip(lines.record_lines(False), map(len, lines.fields()))) == expected

    for split_line, offset in enumerate(lines.starts[1:], 1):
        head = CsvLines(text[:offset].encode())
        tail = CsvLines(text[offset:].encode())
        resumed_lines = tail.record_lines(head.ends_quoted(False)) + split_line
        assert resumed_lines.tolist() == [
            line for line, _ in expected if line >= split_line
        ]


@pytest.mark.parametrize("range_bytes", [1, 37, 10**6])
def test_csv_records_are_independent_of_range_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(byte_ranges, "RANGES_PER_TASK", 1000)
    rng = random.Random(0)
    rows = [(number, *rng.choices(VALUES, k=2)) for number in range(1, 80)]
    texts = [
        to_csv_line(row, rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])) for row in rows
    ]
    rows += [(80, '5" disk', "a"), (81, "no line end", "z")]
    texts += ['80,5" disk,a\n', '81,"no line end",z']
    write_tree(
        tmp_path, {"a 50%.csv": '\ufeff"number",value,last\r\n' + "".join(texts)}
    )
    line_nos = accumulate((text.count("\n") for text in texts), initial=2)

    actual = read_csv_records(
        spark, f"{tmp_path}/a 50%.csv", SCHEMA, ["number"], range_bytes
    )
    actual = collect_records(
        actual.select(
            "record_no", "line_no", "row.*", spark_partition_id().alias("task")
        )
    )
    expected = [
        (row[0], line_no, *(value or None for value in row))
        for row, line_no in zip(rows, line_nos)
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert (len({row.task for row in actual}) > 4) == (range_bytes < 100)


def test_ingests_and_diagnoses_log_with_malformed_records(spark, tmp_path):
    # The last record is intentionally truncated.
    malformed = ["junk", "a,e,soon,", 'a,e,,"cut\noff']
    valid_record = 'lm\\a.cif,"no\nstructures",2024-07-01T00:00:00.000001Z,x'
    log = "\n".join(["path,error,logged_at,note", valid_record, *malformed])
    root = write_tree(tmp_path, {"log.csv": log, "lm/a.cif": ""})
    output = f"{tmp_path}/ingested"
    logged_at = datetime(2024, 7, 1, microsecond=1, tzinfo=UTC)
    assert_rows_equal(
        ingest_error_log(spark, f"{root}/log.csv", output, range_bytes=9),
        [
            (
                1,
                2,
                None,
                "lm\\a.cif",
                None,
                None,
                "no\nstructures",
                None,
                None,
                logged_at,
            )
        ],
    )
    main(["ingest-log", f"{root}/log.csv", "--output", output])
    malformed_df = OutputFolder(spark, output).read(
        "malformed", "record_no bigint, line_no bigint, record string"
    )
    assert_rows_equal(malformed_df, zip([2, 3, 4], [4, 5, 6], malformed))

    main(
        [
            "diagnose",
            "--errors-csv",
            output,
            "--dir",
            root,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    (row,) = read_csv_rows(
        Path(OutputFolder(spark, f"{tmp_path}/out").current(), "diagnosis_detailed")
    )
    assert (row["category"], row["line_no"]) == ("empty_file", "2")


def test_csv_directory_requires_matching_headers(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            "a.csv": "number,,x,x\n1,a,b,c",
            "b.csv": "number,,x,x\n2,,,\n",
            "c.csv": "",
            "d.csv": "\n",
        },
    )
    valid_df, _ = read_csv_by_header(spark, str(tmp_path), SCHEMA, ["number"])
    assert valid_df.columns == ["number", "_c1", "x2", "x3"]
    assert_rows_equal(valid_df.collect(), [(1, "a", "b", "c"), (2, None, None, None)])
    write_tree(tmp_path, {"e.csv": "number\n3"})
    with pytest.raises(ValueError, match="different headers"):
        read_csv_by_header(spark, str(tmp_path), SCHEMA, ["number"])


def test_reads_all_records_from_compressed_csv(spark, tmp_path):
    write_tree(
        tmp_path, {"log.csv.gz": gzip.compress(b'number,value\n1,"a\nb"\none,c\n')}
    )
    valid_df, malformed_df = read_csv_by_header(
        spark, str(tmp_path), SCHEMA, ["number"]
    )
    assert valid_df.collect() == [(1, "a\nb")] and malformed_df.collect() == [
        ("one,c",)
    ]


def test_compressed_csv_is_split_across_tasks_and_matches_uncompressed(spark, tmp_path):
    rows = [(number, VALUES[number % len(VALUES)], "z") for number in range(1, 60)]
    content = (
        "number,value,last\n" + "".join(to_csv_line(row, "\n") for row in rows)
    ).encode()
    files = {
        "plain.csv": content,
        "appended.csv.gz": gzip.compress(content[:500]) + gzip.compress(content[500:]),
        "a 50%.csv.bz2": bz2.compress(content),
        "log.csv.deflate": zlib.compress(content),
        "log.csv.lz4": pa.compress(content, "lz4", asbytes=True),
        "log.csv.zst": pa.compress(content, "zstd", asbytes=True),
    }
    root = write_tree(tmp_path, files | {"empty.csv.gz": gzip.compress(b"")})
    actual = read_csv_records(spark, root, SCHEMA, ["number"], range_bytes=100)
    actual = collect_records(
        actual.selectExpr(
            "'/' || file AS file", "record_no", "row.*", "spark_partition_id() AS task"
        )
    )
    expected = [
        (f"{root}/{name}", n, n, value or None, last)
        for name in files
        for n, value, last in rows
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert len({row.task for row in actual if row.file.endswith(".gz")}) > 4


def test_truncated_archive_raises_error_with_file_name(spark, tmp_path):
    write_tree(
        tmp_path, {"log.csv.gz": gzip.compress(b"number\n" + b"1\n" * 1000)[:-12]}
    )
    with pytest.raises(Exception, match="Could not unpack .*log.csv.gz"):
        read_csv_records(spark, str(tmp_path), SCHEMA, ["number"])


@pytest.mark.parametrize("codec", ["lz4", "snappy"])
def test_hadoop_block_compressed_file_is_split_across_tasks(spark, tmp_path, codec):
    # The long value spans several chunks within one block.
    value_expr = (
        r"if(id = 7, repeat('long\n', 200000), sha2(string(id), 256) || '\n,') AS value"
    )
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "int(id) AS number", value_expr
    )
    lines_df = df.selectExpr(
        r"""if(number = 0, 'number,value\n', '') || number || ',"' || value || '"' AS line"""
    )
    lines_df.write.text(f"{tmp_path}/log", compression=codec)
    actual = read_csv_records(
        spark, f"{tmp_path}/log", SCHEMA, ["number"], range_bytes=200_000
    )
    actual = sorted(
        actual.selectExpr(
            "record_no", "row.*", "spark_partition_id() AS task"
        ).collect()
    )
    assert [row[:-1] for row in actual] == [
        (row.number + 1, *row) for row in df.collect()
    ]
    assert len({row.task for row in actual}) > 4

    (compressed,) = (
        part_path.read_bytes() for part_path in Path(tmp_path, "log").glob("part-*")
    )
    for corrupt in (
        compressed[:2],
        compressed[:6],
        compressed[:-1],
        b"\0\0\0\1" + compressed[4:],
        b"not compressed at all",
    ):
        with pytest.raises(OSError):
            list(CODECS[codec](io.BytesIO(corrupt)))


def test_reads_directory_of_small_snappy_files(spark, tmp_path):
    spark.range(3).toDF("number").write.csv(
        f"{tmp_path}/log", header=True, compression="snappy"
    )
    valid_df, malformed_df = read_csv_by_header(
        spark, f"{tmp_path}/log", SCHEMA, ["number"]
    )
    assert sorted(valid_df.collect()) == [(0,), (1,), (2,)] and malformed_df.isEmpty()


def test_unterminated_quote_raises_error_at_max_span_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "MAX_SPAN_BYTES", 100)
    write_tree(tmp_path, {"log.csv": 'number\n"' + "1\n" * 100})
    with pytest.raises(Exception, match="does not end within 100 bytes"):
        read_csv_records(
            spark, str(tmp_path), SCHEMA, ["number"], range_bytes=20
        ).collect()


@pytest.mark.parametrize("range_bytes", [3, 200])
def test_splitting_xyz_files_preserves_frames_and_frame_numbers(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(byte_ranges, "RANGES_PER_TASK", 1000)
    frames_text = "".join(
        make_xyz_frame([f"Fe {number / 50} 0 0"]) for number in range(50)
    )
    files = [
        *xyz_files(),
        file("many.xyz", "late start\n" * 30 + frames_text),
        file("none.xyz", "1 2\n" * 99 + "7\r"),
    ]
    root = write_tree(tmp_path, {row["path"]: row["text"] or "" for row in files})
    columns = (
        "path",
        "frame",
        "reason",
        "to_json(cell) AS cell",
        "to_json(sites) AS sites",
    )
    actual = collect_records(
        read_frames(spark, root, range_bytes).selectExpr(
            *columns, "spark_partition_id() AS task"
        )
    )
    expected_df = split_frames(table(spark, "xyz_files", files)).selectExpr(*columns)
    assert_rows_equal([row[:-1] for row in actual], collect_records(expected_df))
    assert len({row.task for row in actual if row.path == "many.xyz"}) > 4


def test_compressed_xyz_frames_match_uncompressed(spark, tmp_path):
    frames_text = "".join(
        make_xyz_frame([f"Fe {number / 50} 0 0"]) for number in range(50)
    )
    texts = {
        "run/many.xyz.gz": frames_text,
        "run/one.xyz.gz": make_xyz_frame(["Co 0 0 0"]),
        "empty.xyz.gz": "",
    }
    plain = {"plain.xyz": frames_text, "unwritten.xyz.gz": ""}
    root = write_tree(
        tmp_path,
        {path: gzip.compress(text.encode()) for path, text in texts.items()} | plain,
    )
    columns = "path", "frame", "reason", "to_json(sites) AS sites"
    df = read_frames(spark, FileTree(root, pattern="*.xyz*"), range_bytes=200)
    actual = collect_records(
        df.filter("modified_at IS NOT NULL").selectExpr(
            *columns, "spark_partition_id() AS task"
        )
    )
    expected_df = split_frames(
        table(spark, "xyz_files", [file(*entry) for entry in (texts | plain).items()])
    )
    assert_rows_equal(
        [row[:-1] for row in actual], collect_records(expected_df.selectExpr(*columns))
    )
    assert len({row.task for row in actual if row.path == "run/many.xyz.gz"}) > 4
