"""In-memory reference tables loaded from a data folder, with every structure featurized and scored."""

import re
from collections import defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from tests.brute_force.crystals import Structure, is_finite
from tests.brute_force.formats import read_cif, read_xyz


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def match_path_suffix(structures, pattern):
    """Return (structure, match) pairs for structures whose path ends with a match of the pattern."""
    return [
        (s, m)
        for s in structures
        if (m := re.search(pattern + r"\Z", s.path, re.ASCII | re.S))
    ]


def compute_yield_stats(files):
    """Return file counts (total, empty, parsed, post-processing failures, other failures) and the failure rate."""
    warning_flags = [s.has_warning for s in files if s.text and not s.valid]
    n_empty = sum(not s.text for s in files)
    n_parsed = sum(s.valid for s in files)
    failure_rate = (len(files) - n_parsed) / len(files)
    return (
        len(files),
        n_empty,
        n_parsed,
        warning_flags.count(True),
        warning_flags.count(False),
        failure_rate,
    )


class ReferenceTables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def elements(self):
        return {row["element"]: row for row in self.rows("element_properties")}

    @cached_property
    def models(self):
        by_model = group_by(self.rows("model_weights"), lambda row: row["model"])
        return {
            name: {r["feature"]: r["weight"] for r in rows}
            for name, rows in by_model.items()
        }

    @cached_property
    def cif_files(self):
        return [self._scored(read_cif(row)) for row in self.rows("cif_files")]

    @cached_property
    def frames(self):
        return [
            self._scored(frame)
            for row in self.rows("xyz_files")
            for frame in read_xyz(row)
        ]

    @cached_property
    def changes(self):
        """Put and delete events, deduplicated by event ID and sorted oldest first."""
        events = {row["event_id"]: row for row in self.rows("file_events")}.values()
        changes = [
            self._scored(read_cif(row))
            for row in events
            if row["op"] in ("put", "delete")
        ]
        return sorted(changes, key=lambda event: (event.event_ts, event.event_id))

    @cached_property
    def structures(self):
        moments = [
            row for row in self.rows("moment_labels") if is_finite(row["moment"])
        ]
        moments.sort(key=lambda row: (row["computed_at"], row["moment"]))
        labels = {row["structure_id"]: row["moment"] for row in moments}
        return [
            self._scored(Structure({**row, "label": labels.get(row["structure_id"])}))
            for row in sorted(
                self.rows("structures"), key=lambda row: row["structure_id"]
            )
        ]

    @property
    def valid(self):
        return [s for s in self.structures if s.valid]

    @property
    def scored(self):
        return [s for s in self.structures if s.prediction is not None]

    @property
    def complete(self):
        return [s for s in self.structures if s.is_complete]

    @property
    def examples(self):
        return [s for s in self.complete if s.label is not None]

    def standard_order(self, element):
        electronegativity = self.elements.get(element, {}).get("electronegativity")
        return electronegativity is None, electronegativity or 0, element

    def fold(self, structure):
        return (
            sum(
                self.elements[element]["atomic_number"] for element in structure.amounts
            )
            % 5
        )

    def predict(self, structure, model):
        if structure.features is None:
            return None
        values = {**structure.features, "intercept": 1}
        weights = self.models[model]
        if any(values.get(name) is None for name in weights):
            return None
        return sum(weight * values[name] for name, weight in weights.items())

    @staticmethod
    def stage(structure, prediction):
        if not structure.valid:
            return "scan" if structure.reason == "empty_file" else "parse"
        if structure.features is None:
            return "featurize"
        return "predict" if prediction is None else None

    def _scored(self, structure):
        structure.features = structure.features_from(self.elements)
        structure.is_complete = (
            bool(structure.features) and None not in structure.features.values()
        )
        structure.prediction = self.predict(structure, "linear_v1")
        structure.stage = self.stage(structure, structure.prediction)
        return structure
