"""A deduplicated table of crystal structures that new batches are merged into incrementally.

The archive also stores a fingerprint of every distinct valid structure. A merge deduplicates incoming
records against these fingerprints only, so it does not reprocess or rewrite existing structures. Each
merge atomically commits one directory containing the new rows, their fingerprints and the links.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crystal_screen.functions import sql
from crystal_screen.operators.duplicates import fingerprint
from crystal_screen.operators.ordering import with_positions
from crystal_screen.operators.prefilter import prefilter_by_key
from crystal_screen.operators.skew import salted_join
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.operators.validation import with_invalid_reason
from crystal_screen.schemas import STRUCTURES_SCHEMA, parse_column_types
from crystal_screen.sources.cif import CIF_GLOB, parse_cif
from crystal_screen.sources.commits import KeyedTable, OutputFolder
from crystal_screen.sources.csv_files import write_csv
from crystal_screen.sources.file_tree import (
    FileSource,
    FileTree,
    stat_files,
    read_files,
)
from crystal_screen.sources.xyz import read_frames
from crystal_screen.storage import (
    StoreFn,
    run_concurrently,
    scratch_tables,
    write_table,
)

STRUCTURES_TABLE = "structures"
FINGERPRINTS_TABLE = "fingerprints"
LINKS_TABLE = "links"
SKIPPED_CSV = "skipped"
INPUT_KEY_COLUMNS = ["kind", "path", "frame"]

# One row per distinct structure, pointing to its lowest id. `kind` is null unless the row was added by a merge.
_FINGERPRINTS_SCHEMA = (
    "digest binary, structure_id bigint, kind string, path string, frame int"
)
_LINKS_SCHEMA = (
    "kind string, path string, frame int, added boolean, structure_id bigint"
)
_MAX_ID = 2**63 - 1


class Archive:
    """An append-only structure archive stored in an output directory. Concurrent merges are not supported."""

    def __init__(self, spark: SparkSession, archive_dir: str):
        self.output = OutputFolder(spark, archive_dir)
        self._links = KeyedTable(
            self.output, LINKS_TABLE, _LINKS_SCHEMA, INPUT_KEY_COLUMNS
        )

    def structures(self) -> DataFrame:
        return self.output.read(STRUCTURES_TABLE, STRUCTURES_SCHEMA)

    def links(self) -> DataFrame:
        """Map each merged input record to its archive row: ``structure_id``, ``stored_path`` and ``stored_frame``.

        ``added`` is true if that row was inserted from this record. If the same input key was merged with
        different contents, the latest merge takes precedence.
        """
        stored_df = self.structures().selectExpr(
            "structure_id", "path AS stored_path", "frame AS stored_frame"
        )
        joined_df = salted_join(
            self._links.read(), stored_df, ["structure_id"], "inner"
        )
        return joined_df.select(
            *parse_column_types(_LINKS_SCHEMA), "stored_path", "stored_frame"
        )

    def start_from(self, structures: DataFrame) -> None:
        """Initialize the archive from a table with unique ids, keeping all rows, even invalid ones and duplicates."""
        if self.output.visible():
            raise ValueError(f"{self.output.root} already holds an archive.")
        with self.output.write(replace=False, number=0) as commit_dir:
            stored_df = write_table(
                self._in_layout(structures), f"{commit_dir}/{STRUCTURES_TABLE}"
            )
            valid_df = _with_digest(
                with_invalid_reason(stored_df).filter("reason IS NULL")
            )
            min_id_df = sql.aggregate(
                valid_df,
                ["digest"],
                row="min(struct(structure_id, string(NULL) AS kind, path, frame))",
            )
            min_id_df.select("digest", "row.*").write.parquet(
                f"{commit_dir}/{FINGERPRINTS_TABLE}"
            )
            self._links.read().write.parquet(f"{commit_dir}/{LINKS_TABLE}")

    def merge(
        self, cif_files: FileSource | None = None, xyz_files: FileSource | None = None
    ) -> int:
        """Insert new, deduplicated structures from valid CIF files and XYZ frames, and return the number inserted.

        Among duplicates in the input, the first by ``modified_at``, kind, path and frame is stored; input without
        timestamps is ordered by the remaining columns. New ids continue from the archive's in that order.
        Every valid record is linked to its archive row, and rejected files and frames are written to ``skipped``
        with the reason. The merge is idempotent: repeating it with the same input changes no row, id or link.
        """
        spark = self.output.spark
        commit_number = self.output.last_number() + 1
        with scratch_tables() as store, self.output.write(
            replace=False, number=commit_number
        ) as commit_dir:
            parsed_df = store(_with_digest(self._parse(cif_files, xyz_files)))
            incoming_df = parsed_df.filter("reason IS NULL")
            existing_df = store(
                prefilter_by_key(
                    self.output.read(FINGERPRINTS_TABLE, _FINGERPRINTS_SCHEMA),
                    incoming_df,
                    "digest",
                )
            )
            new_df = write_table(
                self._new_fingerprints(incoming_df, existing_df, store),
                f"{commit_dir}/{FINGERPRINTS_TABLE}",
            )

            # Prefilter before the join so that site data is shuffled only for the records being inserted.
            join_keys = [*INPUT_KEY_COLUMNS, "digest"]
            inserts_df = (
                prefilter_by_key(incoming_df, new_df, ", ".join(join_keys))
                .join(new_df, join_keys)
                .dropDuplicates(join_keys)
            )
            links_df = self._changed_links(
                incoming_df.select(join_keys), existing_df.unionByName(new_df)
            )
            skipped_df = parsed_df.filter("reason IS NOT NULL").select(
                *INPUT_KEY_COLUMNS, "reason"
            )
            run_concurrently(
                spark,
                lambda: self._in_layout(inserts_df).write.parquet(
                    f"{commit_dir}/{STRUCTURES_TABLE}"
                ),
                lambda: sql.add(links_df, write_no=f"{commit_number}L").write.parquet(
                    f"{commit_dir}/{LINKS_TABLE}"
                ),
                lambda: write_csv(skipped_df, f"{commit_dir}/{SKIPPED_CSV}"),
            )
        return new_df.count()

    def _parse(
        self, cif_files: FileSource | None, xyz_files: FileSource | None
    ) -> DataFrame:
        spark, dfs_by_kind = self.output.spark, {}
        if isinstance(cif_files, FileTree | str):
            tree = FileTree.of(spark, cif_files, CIF_GLOB)
            cif_files = read_files(stat_files(tree.paths(spark), tree.root), tree.root)
        if cif_files is not None:
            dfs_by_kind["cif"] = parse_cif(cif_files)
        if xyz_files is not None:
            dfs_by_kind["xyz"] = read_frames(spark, xyz_files)
        if not dfs_by_kind:
            raise ValueError("Give CIF files, extended-XYZ files or both.")
        schema = (
            f"kind string, modified_at timestamp, reason string, {STRUCTURES_SCHEMA}"
        )
        dfs = (
            sql.add(df, kind=sql.text(kind)).to(StructType.fromDDL(schema))
            for kind, df in dfs_by_kind.items()
        )
        return reduce(DataFrame.union, dfs).drop("structure_id")

    def _new_fingerprints(
        self, incoming_df: DataFrame, existing_df: DataFrame, store: StoreFn
    ) -> DataFrame:
        sort_columns = ["modified_at", *INPUT_KEY_COLUMNS]
        earliest_df = sql.aggregate(
            incoming_df, ["digest"], arrival=f"min(struct({', '.join(sort_columns)}))"
        )
        new_df = store(
            earliest_df.join(existing_df, "digest", "left_anti").select(
                "digest", "arrival.*"
            )
        )
        min_id, max_id = (
            self.structures()
            .selectExpr("min(structure_id)", "coalesce(max(structure_id), 0)")
            .first()
        )
        new_count = new_df.count()
        first_id = (
            max_id + 1 if max_id + max(new_count, 1) <= _MAX_ID else min_id - new_count
        )
        with_ids_df = sql.add(
            with_positions(new_df, [], sort_columns, store),
            structure_id=f"{first_id}L + position",
        )
        return with_ids_df.select(*parse_column_types(_FINGERPRINTS_SCHEMA))

    def _changed_links(
        self, incoming_df: DataFrame, fingerprints_df: DataFrame
    ) -> DataFrame:
        input_key = f"struct({', '.join(INPUT_KEY_COLUMNS)})"
        canonical_df = fingerprints_df.selectExpr(
            "digest", "structure_id", f"{input_key} AS holder"
        )
        links_df = sql.add(
            salted_join(incoming_df, canonical_df, ["digest"], "inner"),
            added=f"holder <=> {input_key}",
        )
        return links_df.select(*parse_column_types(_LINKS_SCHEMA)).subtract(
            self._links.read(keys_of=incoming_df.select(INPUT_KEY_COLUMNS))
        )

    @staticmethod
    def _in_layout(df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(STRUCTURES_SCHEMA))


def _with_digest(structures: DataFrame) -> DataFrame:
    return sql.with_columns_once(
        with_atoms(structures), digest=f"if(reason IS NULL, {fingerprint()}, NULL)"
    ).drop("atoms")
