"""Shared inputs for the predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.models.examples import select_complete_features, with_label
from crystal_screen.models.linear import (
    MultiLinearModel,
    LinearModel,
    load_linear_models,
)
from crystal_screen.operators.elements import Elements
from crystal_screen.operators.scoring import select_scored
from crystal_screen.operators.validation import with_invalid_reason
from crystal_screen.sources.tables import read_table

DEFAULT_MODEL = "linear_v1"


class Inputs:
    """Load tables from a data directory and apply the preprocessing shared by most queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str, spread_by: str | None = None) -> DataFrame:
        return read_table(self._spark, self._data_dir, name, spread_by)

    @cached_property
    def elements(self) -> Elements:
        return Elements(self.table("element_properties"))

    def model(self, name: str = DEFAULT_MODEL) -> LinearModel:
        return LinearModel.load(self.table("model_weights"), name)

    def every_model(self) -> MultiLinearModel:
        return MultiLinearModel(load_linear_models(self.table("model_weights")))

    def cif_files(self) -> DataFrame:
        return self.table("cif_files", spread_by="path")

    def xyz_files(self) -> DataFrame:
        return self.table("xyz_files", spread_by="path")

    def structures(self) -> DataFrame:
        """Return the archived structures, with ``reason`` set for those that fail validation."""
        return with_invalid_reason(self.table("structures", spread_by="structure_id"))

    def valid_structures(self) -> DataFrame:
        return self.structures().filter("reason IS NULL")

    def scored_structures(self) -> DataFrame:
        return select_scored(self.valid_structures(), self.elements, self.model())

    def complete_structures(self) -> DataFrame:
        return select_complete_features(
            self.valid_structures(), self.elements, "structure_id"
        )

    def labelled(self, structures_df: DataFrame) -> DataFrame:
        """Add the calculated ``label`` where available, keeping all input rows."""
        return with_label(structures_df, self.table("moment_labels"))

    def examples(self) -> DataFrame:
        return self.labelled(self.complete_structures()).filter("label IS NOT NULL")
