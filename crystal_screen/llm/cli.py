"""Prepare a text corpus on Spark. Each command runs one operator, and takes another's output as its input."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.llm import decontamination, simhash, spelling, toxicity
from crystal_screen.llm.class_model import score_texts, train_class_model
from crystal_screen.llm.corpus import anti_join_ids
from crystal_screen.llm.line_dedup import drop_duplicate_lines
from crystal_screen.llm.line_variants import UNITS, Closeness
from crystal_screen.llm.merkle import Layout, Manifest, verify, write_manifest
from crystal_screen.llm.mixing import mix_sources, compute_source_rates
from crystal_screen.llm.personal_data import mask_personal_data
from crystal_screen.llm.quality import fit_language_profiles, evaluate_quality
from crystal_screen.llm.token_store import write_tokens
from crystal_screen.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from crystal_screen.llm.vector_index import (
    IndexSettings,
    VectorIndex,
    build_vector_index,
)
from crystal_screen.session import build_session
from crystal_screen.sources.commits import resolve_committed_path, atomic_overwrite
from crystal_screen.storage import write_table

DOCUMENTS = "documents"
VERDICTS = "verdicts"
SCORES = "scores"
MODEL = "model"
PROOFS = "proofs"
UNLISTED = "unlisted"
CHANGES = "changes"
SPELLINGS = "spellings"
NEIGHBOURS = "neighbours"


class Commands:
    """The operators, bound to a session and to the parsed options."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def rows(self) -> DataFrame:
        return self._read(self.options.input)

    def detoxify(self) -> None:
        """Train on labelled documents and drop the toxic ones; the model is stored beside the rest."""
        model = toxicity.train_toxicity(self.rows, self._read(self.options.labels))
        with atomic_overwrite(self.spark, self.options.output) as folder:
            write_table(model.to_table(self.spark), f"{folder}/{MODEL}")
            write_table(
                toxicity.drop_toxic(self.rows, model, self.options.threshold),
                f"{folder}/{DOCUMENTS}",
            )

    def drop_junk(self) -> None:
        """Drop documents that are short, repetitive or unlike their language; the verdicts tell why."""
        judged = evaluate_quality(
            self.rows, fit_language_profiles(self._training_rows())
        )
        with atomic_overwrite(self.spark, self.options.output) as folder:
            verdicts = write_table(judged, f"{folder}/{VERDICTS}")
            write_table(
                anti_join_ids(self.rows, verdicts.filter("NOT kept")),
                f"{folder}/{DOCUMENTS}",
            )

    def dedup(self) -> None:
        """Keep one document of each group of near duplicates."""
        self._write(
            simhash.drop_near_duplicates(
                self.rows, self.options.shingle_words, self.options.max_distance
            )
        )

    def dedup_lines(self) -> None:
        """Remove the lines that repeat an earlier one, exactly or nearly."""
        closeness = Closeness(
            self.options.max_edits, self.options.unit, self.options.min_words
        )
        self._write(drop_duplicate_lines(self.rows, closeness))

    def decontaminate(self) -> None:
        """Drop the documents that quote a benchmark."""
        benchmark = self._read(self.options.benchmark)
        self._write(
            decontamination.drop_contaminated(
                self.rows, benchmark, self.options.window, self.options.slop
            )
        )

    def mask(self) -> None:
        """Replace personal data by tags."""
        self._write(mask_personal_data(self.rows))

    def mix(self) -> None:
        """Draw a shuffled mixture in which the sources have their target weights."""
        weights = {
            source: float(weight) for source, weight in self.options.weight
        } or None
        rates = compute_source_rates(
            self.rows, weights, self.options.temperature, self.options.epochs
        )
        self._write(mix_sources(self.rows, rates, self.options.seed))

    def tokenize(self) -> None:
        """Write the documents as binary files of token ids."""
        options = self.options
        write_tokens(
            self.rows,
            options.output,
            options.tokenizer,
            options.end_id,
            not options.keep_order,
        )

    def score(self) -> None:
        """Give each document its perplexity under a class-based language model."""
        self._write(
            score_texts(self.rows, train_class_model(self._training_rows())), SCORES
        )

    def judge_urls(self) -> None:
        """Allow or block each page of a table, by rules and by the links between hosts."""
        rules = [
            _parse_rule(verdict, text)
            for verdict in (ALLOW, BLOCK)
            for text in getattr(self.options, verdict)
        ]
        seeds = self._read(self.options.seeds) if self.options.seeds else None
        self._write(judge_urls(self.rows, rules, seeds), VERDICTS)

    def manifest(self) -> None:
        """Write a Merkle manifest of the documents, and print its root."""
        layout = Layout(
            self.options.fields,
            self.options.group,
            self.options.fanout,
            self.options.stride,
        )
        print(write_manifest(self.rows, self.options.output, layout).root)

    def prove(self) -> None:
        """Extract from a manifest the proofs for the ids in the input."""
        self._write(
            Manifest(self.spark, self.options.manifest).proofs(self.rows), PROOFS
        )

    def verify(self) -> None:
        """Check documents against their proofs and a published root, and end with an error if one fails."""
        proofs = self.spark.read.parquet(
            resolve_committed_path(self.spark, self.options.proofs, PROOFS)
        )
        verdicts = self._write(
            verify(self.rows, proofs, self.options.root, self.options.fields), VERDICTS
        )
        if n_failed := verdicts.filter("NOT verified").count():
            raise SystemExit(
                f"{n_failed} of {verdicts.count()} rows are not proven to belong to that root."
            )

    def changes(self) -> None:
        """List the ids whose rows differ between the manifest given as input and an older one."""
        newer, older = (
            Manifest(self.spark, folder)
            for folder in (self.options.input, self.options.since)
        )
        self._write(newer.changes_since(older), CHANGES)

    def audit(self) -> None:
        """Check a copy of a dataset against its manifest, and end with an error if they differ."""
        manifest = Manifest(self.spark, self.options.manifest)
        if self.options.root not in (None, manifest.root):
            raise SystemExit(
                f"The manifest has the root {manifest.root}, not the expected one."
            )
        with atomic_overwrite(self.spark, self.options.output) as folder:
            verdicts = write_table(
                manifest.audit(self.rows).select("doc_id", "verified"),
                f"{folder}/{VERDICTS}",
            )
            unlisted = write_table(manifest.unlisted(self.rows), f"{folder}/{UNLISTED}")
        n_listed = verdicts.count()
        n_verified = verdicts.filter("verified").count()
        n_rows = self.rows.count()
        if not (n_listed == n_verified == n_rows and unlisted.isEmpty()):
            raise SystemExit(
                f"The copy differs: its {n_rows} rows verify {n_verified} of {n_listed} listed ones."
            )

    def spellings(self) -> None:
        """Group the spellings of the words in the documents."""
        options = self.options
        groups = spelling.find_spelling_variants(
            self.rows, options.min_length, options.min_count, options.ratio
        )
        self._write(groups, SPELLINGS)

    def index_vectors(self) -> None:
        """Build a nearest-neighbour index of a table of vec_id and embedding."""
        settings = IndexSettings(
            self.options.k, self.options.recall, n_trees=self.options.trees
        )
        build_vector_index(self.rows, self.options.output, settings)

    def neighbours(self) -> None:
        """Find the nearest indexed vectors for each vec_id and embedding of the input."""
        index = VectorIndex(self.spark, self.options.index)
        skip_own_id = not self.options.foreign_ids
        found = self._write(index.search(self.rows, skip_own_id), NEIGHBOURS)
        if self.options.measure_recall:
            print(f"Recall: {index.recall_of(self.rows, found, skip_own_id):.4f}")

    def _training_rows(self) -> DataFrame:
        return self._read(self.options.fit_on) if self.options.fit_on else self.rows

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(
            resolve_committed_path(self.spark, path, DOCUMENTS)
        )

    def _write(self, rows: DataFrame, name: str = DOCUMENTS) -> DataFrame:
        with atomic_overwrite(self.spark, self.options.output) as folder:
            return write_table(rows, f"{folder}/{name}")


def _parse_rule(verdict: str, text: str) -> Rule:
    host, _, path = text.partition("/")
    return Rule(verdict, host.lower(), f"/{path}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m crystal_screen.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable) -> Callable:
        name = action.__name__.replace("_", "-")
        about = action.__doc__
        added = commands.add_parser(name, help=about, description=about)
        added.add_argument(
            "input", help="Parquet table, or the output folder of another command"
        )
        added.add_argument("--output", required=True, help="folder for the results")
        added.set_defaults(action=action)
        return added.add_argument

    command(Commands.mask)
    for action in (Commands.drop_junk, Commands.score):
        command(action)(
            "--fit-on", help="trusted documents to learn from, in place of the input"
        )

    option = command(Commands.detoxify)
    option("--labels", required=True, help="Parquet table of doc_id and toxic")
    option(
        "--threshold",
        type=float,
        default=toxicity.THRESHOLD,
        help="the least score that is dropped",
    )

    option = command(Commands.dedup)
    option("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    option(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="in bits of a fingerprint",
    )

    option = command(Commands.dedup_lines)
    option("--max-edits", type=int, default=1)
    option(
        "--unit",
        choices=UNITS,
        default="word",
        help="what one edit inserts, deletes or replaces",
    )
    option(
        "--min-words",
        type=int,
        default=Closeness.min_words,
        help="shorter lines are compared by characters",
    )

    option = command(Commands.decontaminate)
    option("--benchmark", required=True, help="Parquet table of item_id and text")
    option(
        "--window",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="how many words make a quote",
    )
    option(
        "--slop",
        type=int,
        default=0,
        help="how many other words may stand between them",
    )

    option = command(Commands.mix)
    option(
        "--weight", nargs=2, action="append", default=[], metavar=("SOURCE", "WEIGHT")
    )
    option(
        "--temperature",
        type=float,
        default=2.0,
        help="without weights, how far to lift small sources",
    )
    option("--epochs", type=float, default=1.0)
    option("--seed", type=int, default=0)

    option = command(Commands.tokenize)
    option("--tokenizer", required=True, help="JSON file of the tokenizers library")
    option(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    option(
        "--keep-order",
        action="store_true",
        help="do not sort by doc_id, as for a shuffled mixture",
    )

    option = command(Commands.judge_urls)
    option(
        "--seeds",
        help="Parquet table of host and verdict, from which trust and distrust spread",
    )
    for verdict in (ALLOW, BLOCK):
        option(
            f"--{verdict}", nargs="+", action="extend", default=[], metavar="HOST/PATH"
        )

    option = command(Commands.manifest)
    option(
        "--fields",
        nargs="+",
        default=Layout.fields,
        help="the columns that a leaf covers",
    )
    option(
        "--group",
        default=Layout.group,
        help="the column by whose values there are subroots",
    )
    option("--fanout", type=int, default=Layout.fanout)
    option(
        "--stride",
        type=int,
        default=Layout.stride,
        help="store only one level in so many",
    )

    command(Commands.prove)(
        "--manifest", required=True, help="output folder of the manifest command"
    )

    command(Commands.changes)(
        "--since", required=True, help="the manifest of the older version"
    )

    option = command(Commands.verify)
    option(
        "--proofs",
        required=True,
        help="Parquet table of proofs, or the output folder of the prove command",
    )
    option("--root", required=True, help="the published root")
    option(
        "--fields",
        nargs="+",
        default=Layout.fields,
        help="the columns that a leaf covers",
    )

    option = command(Commands.audit)
    option("--manifest", required=True, help="output folder of the manifest command")
    option("--root", help="the published root, which the manifest must have")

    option = command(Commands.spellings)
    option("--min-length", type=int, default=spelling.MIN_LENGTH)
    option("--min-count", type=int, default=spelling.MIN_COUNT)
    option(
        "--ratio",
        type=float,
        default=spelling.RATIO,
        help="how much more frequent the right spelling is",
    )

    option = command(Commands.index_vectors)
    option(
        "--k",
        type=int,
        default=IndexSettings.k,
        help="how many neighbours a search returns",
    )
    option(
        "--recall",
        type=float,
        default=IndexSettings.recall,
        help="the share of true neighbours to find",
    )
    option("--trees", type=int, default=IndexSettings.n_trees)

    option = command(Commands.neighbours)
    option("--index", required=True, help="output folder of the index-vectors command")
    option(
        "--foreign-ids",
        action="store_true",
        help="the input's ids are not the index's, so skip none",
    )
    option(
        "--measure-recall",
        action="store_true",
        help="also compare with all vectors, and print the recall",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.action(
        Commands(SparkSession.getActiveSession() or build_session(), options)
    )
