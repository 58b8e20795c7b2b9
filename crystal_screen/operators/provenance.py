"""Extract a file's generator, run and sample from its path."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.paths import (
    extract_file_name,
    extract_source,
    normalize_separators,
)

_RUN_TIMESTAMP_PATTERN = r"(?<![0-9])[0-9]{8}(?![0-9])(?:_[0-9]{6}(?![0-9]))?"
_CONDITIONED_STEM_PATTERN = r"FM([0-9]+)(?:_([0-9]+))?_[0-9]+\z"
# Generic folders excluded from the run name: an optional one after the source, and any trailing ones.
_OUTPUTS_FOLDER = "outputs"
_GENERIC_PREFIX = "cif_"
_GENERIC_FOLDER = "generated_crystals_cif"


def with_provenance(files: DataFrame) -> DataFrame:
    """Normalize ``path`` to forward slashes and add the provenance columns parsed from it.

    Adds ``source``, ``run`` (the folder path without generic folders), ``run_ts`` and ``sample_no``,
    plus ``condition_no`` and ``snapshot_no`` for names like ``FM<condition>[_<snapshot>]_<sample>``.
    Missing or out-of-range values are null.
    """
    normalized = sql.add(files, path=normalize_separators("path"))
    stem = rf"regexp_replace({extract_file_name('path')}, '\\.[^.]*\\z', '')"
    parsed = sql.with_columns_once(
        normalized, source=extract_source("path"), run=_run_expr("path"), _stem=stem
    )
    return sql.add(
        parsed,
        run_ts=_run_timestamp_expr("run"),
        sample_no=_stem_number_expr(r"(?<![0-9])([0-9]+)\z", 1),
        condition_no=_stem_number_expr(_CONDITIONED_STEM_PATTERN, 1),
        snapshot_no=_stem_number_expr(_CONDITIONED_STEM_PATTERN, 2),
    ).drop("_stem")


@dataclass(frozen=True)
class Selection:
    """A file filter on ``sources``, ``runs`` and the time range ``since <= run_ts < until``.

    Values are defined as in :func:`with_provenance`, and unset criteria are ignored. All of them are
    derived from folder names, so a directory walk can prune folders that contain no matching files.
    """

    sources: Collection[str] = ()
    runs: Collection[str] = ()
    since: datetime | None = None
    until: datetime | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter rows by ``path``. Scans of a Parquet table sorted by path skip the row groups of other sources."""
        run = _run_expr(normalize_separators("path"))
        if self.sources:
            df = df.filter(
                " OR ".join(
                    f"startswith(path, {sql.text(source)})" for source in self.sources
                )
            )
        for expr, allowed in ((extract_source("path"), self.sources), (run, self.runs)):
            if allowed:
                df = df.filter(f"{expr} IN ({', '.join(map(sql.text, allowed))})")
        for comparison, bound in ((">=", self.since), ("<", self.until)):
            if bound:
                df = df.filter(
                    f"{_run_timestamp_expr(run)} {comparison} timestamp_ntz'{bound:%Y-%m-%d %H:%M:%S}'"
                )
        return df

    def may_lie_in(self, folder: str) -> bool:
        """Return whether ``folder`` or any of its subfolders could contain a matching file."""
        source, *segments = re.split(r"[/\\]", folder)
        segments = segments[1:] if segments[:1] == [_OUTPUTS_FOLDER] else segments
        return (
            (not self.sources or source in self.sources)
            and (
                not self.runs
                or any(_matches_run_path(segments, run.split("/")) for run in self.runs)
            )
            and self._may_be_in_time("/".join(segments))
        )

    def _may_be_in_time(self, run_prefix: str) -> bool:
        if not (match := re.search(_RUN_TIMESTAMP_PATTERN, run_prefix)):
            return True
        timestamp = match[0] if "_" in match[0] else f"{match[0]}_000000"
        since, until = (
            bound and f"{bound:%Y%m%d_%H%M%S}" for bound in (self.since, self.until)
        )
        return (not since or timestamp >= since) and (not until or timestamp < until)


def _matches_run_path(segments: list[str], run_segments: list[str]) -> bool:
    """Return whether ``segments`` is a prefix of the run's path, or extends it with only generic folders."""
    has_generic_suffix = all(
        s.startswith(_GENERIC_PREFIX) or s == _GENERIC_FOLDER
        for s in segments[len(run_segments) :]
    )
    return (
        segments[: len(run_segments)] == run_segments[: len(segments)]
        and has_generic_suffix
    )


def _run_expr(path: str) -> str:
    folders = f"""filter(segments, (name, i) ->
        i > 0 AND i < size(segments) - 1 AND NOT (i = 1 AND name = '{_OUTPUTS_FOLDER}'))"""
    is_generic = f"startswith(name, '{_GENERIC_PREFIX}') OR name = '{_GENERIC_FOLDER}'"
    depth = f"array_max(transform(folders, (name, i) -> if({is_generic}, NULL, i + 1)))"
    run = sql.let("folders", folders, f"array_join(slice(folders, 1, {depth}), '/')")
    return sql.let("segments", f"split({path}, '/')", run)


def _run_timestamp_expr(run: str) -> str:
    year, *middle_fields, second = (
        f"int(substring(stamp, {start}, {length}))"
        for start, length in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))
    )
    parsed_timestamp = (
        f"try_make_timestamp_ntz({', '.join([year, *middle_fields, second])})"
    )
    raw_timestamp = (
        f"regexp_substr({run}, {sql.text(_RUN_TIMESTAMP_PATTERN)}) || '_000000'"
    )
    return sql.let(
        "stamp",
        raw_timestamp,
        f"if({year} > 0 AND {second} < 60, {parsed_timestamp}, NULL)",
    )


def _stem_number_expr(pattern: str, group: int) -> str:
    return f"try_cast(nullif(regexp_extract(_stem, {sql.text(pattern)}, {group}), '') AS int)"
