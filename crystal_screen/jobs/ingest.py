"""Ingest generated files into tables, either all as raw text or the valid ones as typed structures."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions.paths import SOURCE
from crystal_screen.sources.cif import CIF_GLOB, parse_cif
from crystal_screen.sources.commits import atomic_overwrite
from crystal_screen.sources.file_tree import (
    FileSource,
    FileTree,
    as_file_table,
    scan_files,
)
from crystal_screen.storage import write_table, write_tables

INVENTORY_TABLE = "files"

_STRUCTURE_COLUMNS = (
    "frame",
    "block_name",
    "has_warning",
    "cell",
    "space_group",
    "space_group_no",
    "symops",
    "sites",
    "declared",
)


def build_inventory(
    spark: SparkSession, root: FileTree | str, pattern: str, output_dir: str
) -> DataFrame:
    """Load the matching files of a directory tree, including empty ones, into the ``files`` table.

    Downstream jobs can read this table much faster than they can open the files individually.
    """
    files = scan_files(spark, root, pattern)
    with atomic_overwrite(spark, output_dir) as folder:
        return write_table(files, f"{folder}/{INVENTORY_TABLE}")


def ingest_for_inference(
    spark: SparkSession, files: FileSource, output_dir: str
) -> DataFrame:
    """Write valid CIF files to ``structures`` and invalid ones to ``quarantine``, both partitioned by source.

    Returns one row per file, read back from the two tables.
    """
    parsed_files = parse_cif(as_file_table(spark, files, CIF_GLOB))
    quarantine_text_expr = "if(reason IS NULL, NULL, text) AS text"
    target_table_expr = "if(reason IS NULL, 'structures', 'quarantine') AS verdict"
    routed_files = parsed_files.selectExpr(
        "path",
        *_STRUCTURE_COLUMNS,
        "reason",
        quarantine_text_expr,
        SOURCE,
        target_table_expr,
    )
    with atomic_overwrite(spark, output_dir) as folder:
        valid_files, quarantined_files = write_tables(
            routed_files, folder, "verdict", ["structures", "quarantine"], "source"
        )
    return valid_files.unionByName(quarantined_files).selectExpr(
        "path",
        SOURCE,
        "reason IS NULL AS admitted",
        "reason",
        "if(reason IS NULL, size(sites), NULL) AS n_sites",
        "has_warning",
    )
