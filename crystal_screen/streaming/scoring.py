"""Validate and score files as they arrive."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import round_for_ranking
from crystal_screen.functions.paths import SOURCE
from crystal_screen.functions.text import TEXT_SHA256
from crystal_screen.operators.changes import IS_CHANGE, IS_PUT, VERSION_EXPR
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.elements import Elements
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.operators.scoring import (
    Model,
    outcomes,
    split_outcomes,
    with_prediction,
)
from crystal_screen.schemas import (
    CELL_TYPE,
    DEBUG_FAILURES_SCHEMA,
    PREDICTIONS_SCHEMA,
    SITE_TYPE,
)
from crystal_screen.sources.cif import parse_cif
from crystal_screen.sources.commits import KeyedTable, OutputFolder
from crystal_screen.storage import materialized
from crystal_screen.streaming.feed import FeedJob

_EVENT_SCHEMA = "event_id bigint, event_ts timestamp"


class Predictions(FeedJob):
    """Append the outcome of each put to ``predictions`` or ``failures`` exactly once."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, output_dir: str, elements: Elements, model: Model
    ):
        super().__init__(spark, output_dir)
        self._elements = elements
        self._model = model

    def transform(self, events_df: DataFrame) -> DataFrame:
        # Deduplicate after scoring: duplicates are rare, so scoring them is cheaper than shuffling all file contents.
        structures_df = parse_cif(events_df.filter(IS_PUT))
        scored_df = outcomes(
            structures_df, self._elements, self._model, "event_id", "event_ts"
        )
        return scored_df.dropDuplicates(["event_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as staged_df:
            predictions_df, failures_df = split_outcomes(
                staged_df, "event_id", "event_ts"
            )
            self.append_tables(
                batch_id, predictions=predictions_df, failures=failures_df
            )

    def result(self) -> DataFrame:
        predictions_df = self.output.read(
            "predictions", f"{_EVENT_SCHEMA}, {PREDICTIONS_SCHEMA}"
        )
        failures_df = self.output.read(
            "failures", f"{_EVENT_SCHEMA}, {DEBUG_FAILURES_SCHEMA}"
        )
        return predictions_df.unionByName(failures_df, allowMissingColumns=True)


class InferenceQueue(FeedJob):
    """Append valid files to ``queue``, deduplicated by content hash, and rejected puts to ``quarantine``."""

    output_mode = "append"

    def transform(self, events_df: DataFrame) -> DataFrame:
        puts_df = sql.with_columns_once(events_df.filter(IS_PUT), sha256=TEXT_SHA256)
        keyed_df = with_composition(parse_cif(puts_df)).selectExpr(
            "if(reason IS NULL, sha256, string(event_id)) AS identity",
            "event_id",
            "event_ts",
            "reason",
            "sha256",
            "path",
            "formula_sum AS formula",
            "n_atoms",
            "has_warning",
            "cell",
            "symops",
            "sites",
        )
        # Deduplicate locally first: streaming dropDuplicates has no map-side step, and one hash can be a hot key.
        locally_deduped_df = keyed_df.mapInArrow(
            _deduplicate_by_identity, keyed_df.schema
        )
        return locally_deduped_df.dropDuplicates(["identity"]).drop("identity")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_cols = ["event_id", "event_ts", "reason"]
        with materialized(batch_df) as staged_df:
            self.append_tables(
                batch_id,
                queue=staged_df.filter("reason IS NULL").drop(*quarantine_cols),
                quarantine=staged_df.filter("reason IS NOT NULL").select(
                    *quarantine_cols, "path"
                ),
            )

    def result(self) -> DataFrame:
        return self.output.read(
            "queue",
            "sha256 string, path string, formula string, n_atoms int, has_warning boolean,"
            f" cell {CELL_TYPE}, symops array<string>, sites array<{SITE_TYPE}>",
        )

    def quarantine(self) -> DataFrame:
        return self.output.read(
            "quarantine", f"{_EVENT_SCHEMA}, reason string, path string"
        )


def _deduplicate_by_identity(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["identity"].unique(), batch["identity"]))


class TopCandidates(FeedJob):
    """Publish the top ``k`` predictions per source after each batch, reflecting updates and deletes.

    The latest prediction for every path is stored, but a source is only rescanned when one of its
    top ``k`` predictions decreases or is removed. Otherwise the ranking is updated incrementally
    from the previous ranking and the batch.
    """

    _CANDIDATE = "path string, formula string, prediction double"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        elements: Elements,
        model: Model,
        k: int = 10,
    ):
        super().__init__(spark, output_dir)
        self._elements = elements
        self._model = model
        self._k = k
        self._store = OutputFolder(spark, f"{output_dir}/candidates")
        schema = f"source string, {self._CANDIDATE}"
        self._candidates = KeyedTable(
            self._store, "candidates", schema, ["source", "path"]
        )

    def transform(self, events_df: DataFrame) -> DataFrame:
        changes_df = sql.add(
            events_df.filter(IS_CHANGE), text=f"if({IS_PUT}, text, NULL)"
        )
        scored_df = with_prediction(parse_cif(changes_df), self._elements, self._model)
        prediction_struct = sql.struct(formula="formula_sum", prediction="prediction")
        latest_df = sql.aggregate(
            scored_df, ["path"], answer=f"max_by({prediction_struct}, {VERSION_EXPR})"
        )
        return latest_df.selectExpr(SOURCE, "path", "answer.*")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as staged_df:
            if batch_id > self._store.last_number():
                self._candidates.upsert(staged_df, batch_id)
            order_by = [expr(round_for_ranking("prediction")).desc(), "path"]
            scored_df = self._contenders(staged_df).filter("prediction IS NOT NULL")
            with self.output.write(replace=True, number=batch_id) as commit_dir:
                top_per_group(scored_df, ["source"], order_by, self._k).write.parquet(
                    f"{commit_dir}/ranking"
                )

    def result(self) -> DataFrame:
        return self.output.read(
            "ranking", f"source string, rank int, {self._CANDIDATE}"
        )

    def _contenders(self, updates_df: DataFrame) -> DataFrame:
        top_k_df = self.result().select(updates_df.columns)
        merged_df = top_k_df.join(updates_df, "path", "left_anti").unionByName(
            updates_df
        )
        rescored_df = top_k_df.join(
            updates_df.selectExpr("path", "prediction AS now"), "path"
        )
        stale_sources_df = (
            rescored_df.filter("now IS NULL OR now < prediction")
            .select("source")
            .distinct()
        )
        min_source, max_source = stale_sources_df.agg(
            F.min("source"), F.max("source")
        ).first()
        if min_source is None:
            return merged_df
        # The range filter is pushed down to the Parquet files, which are sorted by source.
        stored_df = self._candidates.read(keys_of=stale_sources_df).filter(
            col("source").between(min_source, max_source)
        )
        return merged_df.join(stale_sources_df, "source", "left_anti").unionByName(
            stored_df
        )
