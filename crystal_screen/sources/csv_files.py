"""Read and write RFC 4180 CSV, preserving Windows paths and multi-line tracebacks."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, when

from crystal_screen.functions import sql
from crystal_screen.functions.text import TEXT_WITHOUT_BOM
from crystal_screen.schemas import parse_column_types
from crystal_screen.sources.compressed import read_with_decompression
from crystal_screen.sources.csv_ranges import split_csv_files
from crystal_screen.sources.folders import split_uri
from crystal_screen.storage import Location, materialize, write_single_file

# Spark's defaults escape with a backslash, trim values and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True, timeZone="UTC").csv(output_dir)


def write_csv_file(df: DataFrame, path: str, *sort_columns: str) -> None:
    """Write an aggregated DataFrame as a single sorted CSV file."""
    sorted_df = df.repartition(1).sortWithinPartitions(*sort_columns)
    write_single_file(
        df.sparkSession, path, lambda output_dir: write_csv(sorted_df, output_dir)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with the given schema. Empty strings are read as null."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        **_CSV_OPTIONS,
    )


def read_csv_records(
    spark: SparkSession,
    path: str,
    known_schema: str,
    required_columns: Collection[str],
    range_bytes: int | None = None,
) -> DataFrame:
    """Read the records of a CSV file or directory, splitting files of any size across tasks.

    Each record has its ``file``, its 1-based ``record_no`` within that file, and its starting ``line_no``.
    Well-formed records are parsed into a ``row`` struct of the header's columns, typed by ``known_schema``
    (string by default), with null for empty fields. Malformed records are returned as raw ``record`` text.
    Files may be compressed in any format supported by :mod:`decompression`.

    Raises ``ValueError`` if the header is missing any of ``required_columns`` or differs between files.
    """
    files_df = _list_csv_files(spark, path)
    headers = []

    def split_files(uncompressed_df: DataFrame, uri: str) -> DataFrame:
        file_headers, file_records_df = split_csv_files(
            uncompressed_df, uri, range_bytes
        )
        headers.extend(file_headers)
        return file_records_df

    scheme, authority, _ = split_uri(Location(spark, path).uri)
    records_df = read_with_decompression(
        files_df, f"{scheme}://{authority}/", split_files, "file"
    )
    if any(header != headers[0] for header in headers):
        raise ValueError(f"The files in {path} have different headers.")
    names = _resolve_column_names(headers[0] if headers else [], required_columns, path)
    fields = _unquote_fields(
        "transform(fields, field -> make_valid_utf8(string(field)))"
    )
    casts, is_valid = _cast_fields(
        parse_column_types(known_schema).get(name, "string") for name in names
    )
    validated_df = sql.with_columns_once(
        sql.with_columns_once(records_df, _fields=fields),
        is_good=f"{is_valid} AND NOT is_cut_off",
    )
    row = when(
        validated_df.is_good,
        struct(*(expr(cast).alias(name) for name, cast in zip(names, casts))),
    )
    record = expr(
        "if(is_good, NULL, make_valid_utf8(array_join(cast(fields AS array<string>), ',')))"
    )
    return validated_df.select(
        "file", "record_no", "line_no", row.alias("row"), record.alias("record")
    )


def read_csv_by_header(
    spark: SparkSession, path: str, known_schema: str, required_columns: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize :func:`read_csv_records` and return the well-formed rows and the malformed ``record`` text."""
    records_df = materialize(
        read_csv_records(spark, path, known_schema, required_columns).select(
            "row", "record"
        )
    )
    return (
        records_df.filter("record IS NULL").select("row.*"),
        records_df.select("record").dropna(),
    )


def parse_csv_records(files_df: DataFrame, schema: str) -> DataFrame:
    """Explode ``text`` into one row per record, skipping the header and casting fields to ``schema`` by position.

    Each row has its raw ``record`` and a ``malformed`` flag, set when the field count is wrong or a field
    is invalid for its type. All fields of a malformed row are null. Unlike Spark's CSV source, this accepts
    mixed line endings within a file and preserves quoted line breaks exactly.
    """
    column_types = parse_column_types(schema)
    passthrough_columns = [f"`{name}`" for name in files_df.columns if name != "text"]
    records = f"array_remove(regexp_extract_all({TEXT_WITHOUT_BOM}, {sql.text(_RECORD_PATTERN)}), '')"
    records_df = files_df.selectExpr(
        *passthrough_columns,
        f"explode(filter({records}, (record, i) -> i > 0)) AS record",
    )

    fields = f"regexp_extract_all(',' || record, {sql.text(f',({_FIELD_PATTERN})')})"
    casts, is_valid = _cast_fields(column_types.values())
    return sql.add(
        sql.with_columns_once(records_df, _fields=_unquote_fields(fields)),
        malformed=f"NOT {is_valid}",
    ).selectExpr(
        *passthrough_columns,
        *(
            f"if(malformed, NULL, {cast}) AS {name}"
            for name, cast in zip(column_types, casts)
        ),
        "malformed",
        "record",
    )


def _unquote_fields(fields: str) -> str:
    unquoted = """CASE
        WHEN field IN ('', '""') THEN NULL
        WHEN field LIKE '"%"' THEN replace(substring(field, 2, length(field) - 2), '""', '"')
        ELSE field END"""
    return f"transform({fields}, field -> {unquoted})"


def _cast_fields(data_types: Iterable[str]) -> tuple[list[str], str]:
    """Return a SQL cast for each element of ``_fields``, and a predicate validating the field count and types."""
    casts, checks = [], []
    for position, data_type in enumerate(data_types):
        field = f"get(_fields, {position})"
        casts.append(f"try_cast({field} AS {data_type})")
        if data_type != "string":
            is_valid = rf"{casts[-1]} IS NOT NULL AND {field} NOT RLIKE '\\A\\s|\\s\\z'"
            checks.append(f"({field} IS NULL OR {is_valid})")
    return casts, sql.all_of([f"size(_fields) = {len(casts)}", *checks])


def _list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files Spark would read, with their ``path`` relative to the store's root and ``size_bytes``."""
    relative_path = (
        rf"regexp_replace(path, {sql.text(r'^[^/]+(?://[^/]*)?/')}, '') AS path"
    )
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(relative_path, "length AS size_bytes")
    )


def _resolve_column_names(
    header: list[str], required_columns: Collection[str], path: str
) -> list[str]:
    """Suffix empty and duplicate names with their position, as Spark does, and check for required columns."""
    lower_names = [name.lower() for name in header]
    names = [
        name if name and lower_names.count(name.lower()) == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    ]
    if missing_columns := [name for name in required_columns if name not in names]:
        raise ValueError(
            f"The header of {path} lacks the columns {', '.join(missing_columns)}."
        )
    return names
