"""Build shortlists of scored structures for further analysis."""

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import round_for_ranking
from crystal_screen.operators.contacts import with_overlap_screen
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.operators.skew import salted_cogroup, join_summary
from crystal_screen.storage import create_local_df, materialize

# Objectives to minimise for the Pareto front.
_COSTS = {
    "moment_cost": f"-{round_for_ranking('prediction')}",
    "lanthanide_cost": round_for_ranking("frac_lanthanide"),
    "density_cost": round_for_ranking("density"),
}
_POINT_COLUMNS = ["n_elements", *_COSTS]


def get_top_formulas(scored: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` formulas per source, excluding files with warnings or overlapping atoms."""
    valid = with_overlap_screen(scored.filter("NOT has_warning"), measure=False).filter(
        "passes"
    )
    sort_key = sql.struct(
        cost=_COSTS["moment_cost"], path="path", prediction="prediction"
    )
    formulas = sql.aggregate(
        valid,
        ["source", "formula_reduced"],
        best=f"min({sort_key})",
        n_files="count(*)",
    )
    return top_per_group(formulas, ["source"], ["best"], k).selectExpr(
        "source",
        "rank",
        "best.path",
        "formula_reduced AS formula",
        "best.prediction",
        "n_files",
    )


def compute_pareto_front(scored: DataFrame, chunk_size: int = 200_000) -> DataFrame:
    """Return the Pareto front over moment, lanthanide fraction and density for each element count.

    A row dominated within any subset is also dominated globally. Each task therefore prunes its own rows
    first, the results are merged in chunks while that keeps shrinking them, and the remaining chunks are
    compared pairwise. No task holds more than about two chunks.
    """
    columns = [
        "structure_id",
        "n_elements",
        "formula",
        "prediction",
        "frac_lanthanide",
        "density",
    ]
    with_costs = sql.add(scored, formula="formula_reduced", **_COSTS).select(
        *columns, *_COSTS
    )
    prune = partial(_prune_dominated, chunk_size)
    candidates = materialize(with_costs.mapInArrow(prune, with_costs.schema))

    points = candidates.select(*_POINT_COLUMNS).distinct()
    count = candidates.count()
    previous_count = math.inf
    while chunk_size < count < previous_count / 2:
        chunks = points.repartition(math.ceil(count / chunk_size), *_POINT_COLUMNS)
        points = materialize(chunks.mapInArrow(prune, points.schema))
        count, previous_count = points.count(), count

    dominated = salted_cogroup(points, points, "n_elements", chunk_size).applyInArrow(
        _find_dominated_points, points.schema
    )
    front = points.join(dominated, _POINT_COLUMNS, "left_anti")
    return join_summary(candidates, front, _POINT_COLUMNS, "left_semi").select(*columns)


def _prune_dominated(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a running Pareto front, pruning when the buffer doubles and flushing when it exceeds ``chunk_size``."""
    buffer, front_size = [], 0
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * front_size:
            buffer = _compute_local_front(buffer)
            front_size = sum(map(len, buffer))
        if front_size > chunk_size:
            yield from buffer
            buffer, front_size = [], 0
    if buffer:
        yield from _compute_local_front(buffer)


def _compute_local_front(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    return table.filter(_is_non_dominated(table)).combine_chunks().to_batches()


def _find_dominated_points(points: pa.Table, rivals: pa.Table) -> pa.Table:
    combined = pa.concat_tables(
        [points.select(_POINT_COLUMNS), rivals.select(_POINT_COLUMNS)]
    )
    return points.select(_POINT_COLUMNS).filter(
        ~_is_non_dominated(combined)[: len(points)]
    )


def _is_non_dominated(table: pa.Table) -> np.ndarray:
    """Flag non-dominated rows by sweeping over the first cost while maintaining a 2D skyline of the other two."""
    points = list(zip(*(table[name].to_pylist() for name in _POINT_COLUMNS)))
    front = set()
    for _, group in groupby(sorted(set(points)), key=lambda point: point[0]):
        skyline = []
        for point in group:
            cost_pair = point[2:]
            start = stop = bisect_right(skyline, cost_pair)
            if start and skyline[start - 1][1] <= cost_pair[1]:
                continue
            while stop < len(skyline) and skyline[stop][1] >= cost_pair[1]:
                stop += 1
            skyline[start:stop] = [cost_pair]
            front.add(point)
    return np.array([point in front for point in points], bool)


def select_diverse_shortlist(
    scored: DataFrame,
    size: int = 25,
    min_prediction: float = 1.0,
    pool_size: int = 1000,
) -> DataFrame:
    """Select high-scoring structures by greedy farthest-point sampling in composition space.

    Each pass over the data collects the top ``pool_size`` candidates. Distances can only decrease, so while
    the pool's best candidate still meets the pool's original cutoff, no row outside the pool can outrank it
    and sampling continues on the driver. The result is identical to running one pass per selection.
    """
    eligible = scored.filter(col("prediction") >= min_prediction).selectExpr(
        "structure_id",
        "formula_reduced AS formula",
        "prediction",
        "composition.element AS elements",
        "composition.fraction AS fractions",
    )
    by_prediction = [expr(round_for_ranking("prediction")).desc(), "structure_id"]
    candidates = materialize(
        top_per_group(eligible, ["elements", "fractions"], by_prediction, 1)
    )

    selected = []
    while len(selected) < size:
        with_distance = sql.with_columns_once(
            candidates, distance=_nearest_distance_expr(selected)
        )
        ranked = with_distance.filter(f"{round_for_ranking('distance')} > 0").orderBy(
            expr(round_for_ranking("distance")).desc(), *by_prediction
        )
        pool = [row.asDict() for row in ranked.limit(pool_size).collect()]
        is_last_pool = len(pool) < pool_size
        selected += _select_farthest_points(pool, size - len(selected), is_last_pool)
        if is_last_pool:
            break

    rows = [
        {
            **candidate,
            "pick_no": pick_no,
            "distance": candidate["distance"] if pick_no > 1 else None,
        }
        for pick_no, candidate in enumerate(selected, start=1)
    ]
    schema = "pick_no int, structure_id bigint, formula string, prediction double, distance double"
    return create_local_df(scored.sparkSession, rows, schema)


def _nearest_distance_expr(selected: list[dict]) -> str:
    compositions = sql.constant(
        [_get_element_fractions(row) for row in selected], "array<map<string, double>>"
    )
    diffs = """map_values(map_zip_with(map_from_arrays(elements, fractions), pick,
                                      (element, p, q) -> coalesce(p, 0D) - coalesce(q, 0D)))"""
    distances = f"transform({compositions}, pick -> sqrt({sql.total(diffs, 'gap', 'gap * gap')}))"
    return f"coalesce(array_min({distances}), double('inf'))"


def _get_element_fractions(candidate: dict) -> dict[str, float]:
    return dict(zip(candidate["elements"], candidate["fractions"]))


def _select_farthest_points(
    pool: list[dict], limit: int, is_last_pool: bool
) -> list[dict]:
    def sort_key(candidate: dict) -> tuple:
        distance = candidate["distance"]
        prediction = candidate["prediction"]
        return -round(distance, 9), -round(prediction, 9), candidate["structure_id"]

    selected = []
    cutoff = (math.inf,) if is_last_pool else max(map(sort_key, pool))
    while (
        pool
        and len(selected) < limit
        and sort_key(best := min(pool, key=sort_key)) <= cutoff
    ):
        selected.append(dict(best))
        best_fractions = _get_element_fractions(best)
        for candidate in pool:
            fractions = _get_element_fractions(candidate)
            diffs = (
                fractions.get(element, 0) - best_fractions.get(element, 0)
                for element in fractions | best_fractions
            )
            candidate["distance"] = min(candidate["distance"], math.hypot(*diffs))
        pool = [candidate for candidate in pool if round(candidate["distance"], 9) > 0]
    return selected
