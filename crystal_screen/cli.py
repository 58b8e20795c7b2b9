"""Screen generated crystal structures on Spark. Each command runs one job."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.jobs import (
    convert,
    diagnose,
    incremental,
    ingest,
    pack,
    predict,
    screen,
    train,
)
from crystal_screen.jobs.archive import Archive
from crystal_screen.models.loading import load_model
from crystal_screen.operators.elements import Elements
from crystal_screen.operators.provenance import Selection
from crystal_screen.operators.scoring import Model
from crystal_screen.plans import (
    changes,
    failures,
    files,
    generation,
    modelling,
    screening,
    structures,
)
from crystal_screen.plans.inputs import Inputs
from crystal_screen.session import build_session
from crystal_screen.sources.cif import CIF_GLOB
from crystal_screen.sources.commits import resolve_committed_path, atomic_overwrite
from crystal_screen.sources.file_tree import FileSource, FileTree
from crystal_screen.sources.periodic_table import periodic_table
from crystal_screen.streaming import monitoring, scoring
from crystal_screen.streaming.feed import read_event_stream

QUERIES = {
    name: function
    for module in (
        changes,
        failures,
        files,
        generation,
        modelling,
        screening,
        structures,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
TRAINERS = {
    "ridge": train.train_ridge,
    "forest": train.train_moment_model,
    "magnetic": train.train_magnetic_classifier,
}
SCORING_STREAMS = {
    "predictions": scoring.Predictions,
    "top-candidates": scoring.TopCandidates,
}
OTHER_STREAMS = {
    "inference-queue": scoring.InferenceQueue,
    "error-monitor": monitoring.ErrorMonitor,
    "file-catalog": monitoring.FileCatalog,
    "run-sessions": monitoring.RunSessions,
    "repair-times": monitoring.RepairTimes,
}


class Commands:
    """The jobs, bound to a session and to the parsed options."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.output = options.output

    def predict(self) -> None:
        """Score CIF files; write the predictions and the compact and debug failures."""
        predict.predict_cif(self.spark, self._files(), *self._scoring(), self.output)

    def predict_xyz(self) -> None:
        """Score the frames of extended-XYZ files, with the same outputs."""
        predict.predict_xyz(self.spark, self._files(), *self._scoring(), self.output)

    def diagnose(self) -> None:
        """Classify the failures in a CSV by their files; write the diagnosis and the report."""
        errors = self.options.errors_csv
        diagnose.diagnose_failures(
            self.spark, errors, self._files(), self.output, follow_up=True
        )

    def screen(self) -> None:
        """Score and diagnose in one job."""
        screen.screen(self.spark, self._files(), *self._scoring(), self.output).show(
            100, False
        )

    def faults(self) -> None:
        """List the missing and wrong values of unreadable CIF files, with their lines."""
        diagnose.list_faults(self.spark, self._files(), self.output)

    def compare(self) -> None:
        """Compare the failures per category of two diagnosed runs, given their output folders."""
        runs = self.options.before, self.options.after
        diagnose.compare_diagnoses(self.spark, *runs, self.output).show(truncate=False)

    def resume(self) -> None:
        """Score the CIF files that have no outcome in the output folder yet."""
        job = incremental.ResumableScoring(self.spark, self.output, *self._scoring())
        print(
            f"Scored {job.run(self._files(), self.options.attempt, self.options.files_per_commit)} files."
        )

    def merge(self) -> None:
        """Bring the outcomes in the output folder up to date with a table of files or of changes."""
        table = incremental.PredictionTable(self.spark, self.output, *self._scoring())
        rows = self._table(self.options.table)
        (table.merge if "op" in rows.columns else table.load)(rows)

    def inventory(self) -> None:
        """Pack a folder tree into a table of path, size and text."""
        ingest.build_inventory(
            self.spark, self._tree(self.options.root), CIF_GLOB, self.output
        )

    def archive(self) -> None:
        """Add the structures of CIF and extended-XYZ files to the archive in the output folder, each only once."""
        options = self.options
        archive = Archive(self.spark, self.output)
        if options.start_from:
            archive.start_from(self.spark.read.parquet(options.start_from))
        tables = options.cif_table, options.xyz_table
        if options.dir or any(tables):
            print(
                f"Added {archive.merge(*(self._files_in(options.dir, table) for table in tables))} structures."
            )

    def explain(self) -> None:
        """Divide a tree ensemble's prediction for each CIF file among the features."""
        predict.explain_cif(self.spark, self._files(), *self._scoring(), self.output)

    def admit(self) -> None:
        """Store valid CIF files as typed structures, and quarantine the others."""
        ingest.ingest_for_inference(self.spark, self._files(), self.output)

    def import_logs(self) -> None:
        """Load the failure CSV files of earlier jobs, and quarantine malformed records."""
        diagnose.import_failure_logs(self.spark, self._files(), self.output)

    def ingest_log(self) -> None:
        """Load one failure CSV of any size into a typed table; the output folder then serves as --errors-csv."""
        diagnose.ingest_error_log(self.spark, self.options.csv_file, self.output)

    def convert(self) -> None:
        """Split extended-XYZ files into one P 1 CIF file per frame."""
        convert.convert_xyz(self.spark, self._files(), self.output)

    def pack(self) -> None:
        """Pack each folder's CIF files into a few multi-frame extended-XYZ files."""
        pack.pack_cif(self.spark, self._files(), self.output)

    def clean(self) -> None:
        """Rewrite CIF files with all atoms listed in the standard order."""
        convert.clean_cif(self.spark, self._files(), self._elements(), self.output)

    def export(self) -> None:
        """Write every valid structure of the archive as a P 1 CIF file."""
        convert.export_structures(self._inputs().structures(), self.output)

    def train(self) -> None:
        """Train a model on the archive; the output folder then serves as --model-file."""
        TRAINERS[self.options.kind](self._inputs().examples(), self.output)

    def stream(self) -> None:
        """Follow a feed of file changes, continuing where the output folder left off."""
        if self.options.job in SCORING_STREAMS:
            job = SCORING_STREAMS[self.options.job](
                self.spark, self.output, *self._scoring()
            )
        else:
            job = OTHER_STREAMS[self.options.job](self.spark, self.output)
        events = read_event_stream(
            self.spark, self.options.feed_dir, self.options.files_per_batch
        )
        job.start(events, self.options.every).awaitTermination()

    def query(self) -> None:
        """Run a ready-made query on a folder of tables, and store its result as Parquet."""
        result = QUERIES[self.options.name](self.spark, self.options.data_dir)
        with atomic_overwrite(self.spark, self.output) as folder:
            result.write.parquet(f"{folder}/result")

    def _files(self) -> FileSource:
        return self._files_in(self.options.dir, self.options.files_table)

    def _files_in(self, root: str | None, table: str | None) -> FileSource | None:
        return (
            self._selection().apply(self._table(table))
            if table
            else root and self._tree(root)
        )

    def _tree(self, root: str) -> FileTree:
        listing = None
        if path := self.options.listing:
            table = self.spark.read.parquet(
                resolve_committed_path(self.spark, path, screen.LISTING_TABLE)
            )
            sizes = [
                table[name].alias("size_bytes")
                for name in table.columns
                if name == self.options.size_column
            ]
            listing = table.select(
                table[self.options.listing_column].alias("path"), *sizes
            )
        return FileTree(root, listing, self._selection(), self.options.pattern)

    def _selection(self) -> Selection:
        return Selection(
            self.options.source,
            self.options.run,
            self.options.since,
            self.options.until,
        )

    def _table(self, path: str) -> DataFrame:
        return self.spark.read.parquet(
            resolve_committed_path(self.spark, path, ingest.INVENTORY_TABLE)
        )

    def _inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.data_dir)

    def _elements(self) -> Elements:
        path = self.options.elements
        return Elements(
            self.spark.read.parquet(path) if path else periodic_table(self.spark)
        )

    def _scoring(self) -> tuple[Elements, Model]:
        model = load_model(
            self.spark,
            self.options.model_file,
            self.options.model_name,
            self.options.features,
        )
        return self._elements(), model


def build_parser() -> argparse.ArgumentParser:
    tree, elements, model, tables = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    tree.add_argument(
        "--listing",
        help="Parquet table of the paths below the root, in place of walking it",
    )
    tree.add_argument(
        "--listing-column", default="path", help="that table's column of paths"
    )
    tree.add_argument(
        "--size-column", default="size_bytes", help="its column of sizes, if it has one"
    )
    tree.add_argument(
        "--pattern", help="shell pattern for file names, in place of the usual one"
    )
    tree.add_argument(
        "--source",
        action="append",
        default=[],
        help="only this source; may be repeated",
    )
    tree.add_argument(
        "--run", action="append", default=[], help="only this run; may be repeated"
    )
    tree.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="only runs whose folder is dated then or later",
    )
    tree.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="only runs whose folder is dated earlier",
    )
    source = argparse.ArgumentParser(add_help=False, parents=[tree])
    either = source.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--dir",
        "--cif-dir",
        help="root of a folder tree, or the output folder of a job",
    )
    either.add_argument(
        "--files-table",
        help="Parquet table of path, size_bytes and text, or an inventory",
    )
    elements.add_argument(
        "--elements", help="Parquet table of element properties; else built in"
    )
    model.add_argument(
        "--model-file", required=True, help="pickle, ONNX, MLlib or Parquet model"
    )
    model.add_argument("--model-name", help="which of several linear models in a table")
    features = {
        "type": lambda names: names.split(","),
        "help": "a model file's inputs, in order, with commas",
    }
    model.add_argument("--features", **features)
    tables.add_argument("--data-dir", required=True, help="folder of Parquet tables")

    parser = argparse.ArgumentParser(prog="crystal-screen", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        about = action.__doc__
        added = commands.add_parser(name, parents=shared, help=about, description=about)
        added.add_argument("--output", required=True, help="folder for the results")
        added.set_defaults(action=action)
        return added

    for action in (
        Commands.predict,
        Commands.predict_xyz,
        Commands.screen,
        Commands.explain,
    ):
        command(action, source, elements, model)
    command(Commands.diagnose, source).add_argument(
        "--errors-csv",
        required=True,
        help="failures as CSV, or the output folder of predict or ingest-log",
    )
    resume = command(Commands.resume, source, elements, model)
    resume.add_argument("--attempt", type=int, default=1)
    resume.add_argument(
        "--files-per-commit", type=int, default=incremental.FILES_PER_COMMIT
    )
    command(Commands.merge, elements, model).add_argument("table")
    for action in (
        Commands.admit,
        Commands.faults,
        Commands.import_logs,
        Commands.convert,
        Commands.pack,
    ):
        command(action, source)
    command(Commands.clean, source, elements)
    command(Commands.export, tables)
    command(Commands.train, tables).add_argument("kind", choices=TRAINERS)
    command(Commands.query, tables).add_argument(
        "name", choices=sorted(QUERIES), metavar="name"
    )

    compare = command(Commands.compare)
    compare.add_argument("before")
    compare.add_argument("after")

    command(Commands.inventory, tree).add_argument("root")
    command(Commands.ingest_log).add_argument("csv_file")

    archive = command(Commands.archive, tree)
    archive.add_argument(
        "--start-from",
        help="Parquet table of structures with which a new archive begins",
    )
    archive.add_argument(
        "--dir", help="root of a folder tree with files of either kind"
    )
    archive.add_argument(
        "--cif-table", help="Parquet table of CIF files, in place of those in the tree"
    )
    archive.add_argument(
        "--xyz-table", help="Parquet table of extended-XYZ files, likewise"
    )

    stream = command(Commands.stream, elements)
    stream.add_argument("job", choices=SCORING_STREAMS | OTHER_STREAMS)
    stream.add_argument(
        "--feed-dir", required=True, help="folder that event files arrive in"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every", help='keep running at an interval, such as "1 minute"'
    )
    stream.add_argument(
        "--model-file", help=f"needed for {' and '.join(SCORING_STREAMS)}"
    )
    stream.add_argument("--model-name")
    stream.add_argument("--features", **features)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "job", None) in SCORING_STREAMS and not options.model_file:
        parser.error(f"the {options.job} stream needs --model-file")
    if getattr(options, "files_table", None) and (options.listing or options.pattern):
        parser.error(
            "--listing and --pattern go with a folder tree, not with --files-table"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crystal_screen").setLevel(logging.INFO)
    options.action(
        Commands(SparkSession.getActiveSession() or build_session(), options)
    )
