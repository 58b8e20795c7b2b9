"""Mix sources to target weights using Poisson resampling.

Each source is assigned the sampling rate needed to reach its target share of the mixture. A document's
copy count is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash
of its id. Sampling is therefore deterministic: reruns and task retries produce the same mixture.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from crystal_screen.functions import sql
from crystal_screen.operators.skew import join_summary
from crystal_screen.storage import create_local_df, materialize

# Character count plus one for the end-of-text marker, used as a proxy for the token count.
SIZE_IN_CHARACTERS = "coalesce(length(text), 0) + 1"
SIZE_IN_DOCUMENTS = "1"
# Rows with a sampling rate above this threshold are repartitioned across all tasks before being replicated.
SKEW_RATE_THRESHOLD = 4
RANGES_PER_TASK = 4

# Null-safe join key: null is a valid source and must match its rate.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS key"


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size_expr: str = SIZE_IN_CHARACTERS,
) -> DataFrame:
    """Return the ``size``, target ``share`` and sampling ``rate`` of each ``source``, including null.

    Shares are proportional to ``weights``. Sources missing from ``weights`` get a share of zero, and weights
    for sources without documents are ignored. Without weights, shares are proportional to each source's size
    to the power 1 / ``temperature``, which upweights small sources. The expected size of the mixture is
    ``epochs`` times that of the corpus.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive, and weights and epochs finite and not negative."
        )
    doc_sizes = docs.selectExpr(
        "string(source) AS source", f"bigint({size_expr}) AS size"
    )
    source_sizes = sql.aggregate(doc_sizes, ["source"], size="sum(size)")
    if weights is None:
        weighted = sql.add(
            source_sizes, weight=f"pow(size, {sql.double(1 / temperature)})"
        )
    else:
        rows = [
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        weights_df = create_local_df(
            docs.sparkSession, rows, "name string, weight double"
        )
        weighted = source_sizes.join(
            broadcast(weights_df), expr("source <=> name"), "left"
        )
    weighted = materialize(weighted)
    total_size, total_weight = weighted.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(sum(weight), 0)"
    ).first()
    share = f"coalesce(try_divide(weight, {sql.double(total_weight)}), 0)"
    rate = f"coalesce(try_divide({share} * {sql.double(epochs * total_size)}, size), 0)"
    return weighted.selectExpr("source", "size", f"{share} AS share", f"{rate} AS rate")


def poisson_quantile(mean: str, probability: str) -> str:
    """Return a SQL expression for the smallest count whose Poisson CDF exceeds ``probability``.

    Probability masses are computed in log space to avoid underflow for large means.
    """
    next_log_mass = f"s.log_mass + ln({mean} / k)"
    next_state = sql.struct(
        count="k", log_mass=next_log_mass, total=f"s.total + exp({next_log_mass})"
    )
    initial_state = sql.struct(count="0L", log_mass=f"-{mean}", total=f"exp(-{mean})")
    counts = f"sequence(1L, ceil({mean} + 9 * sqrt({mean}) + 12))"
    return f"aggregate({counts}, {initial_state}, (s, k) -> if(s.total > {probability}, s, {next_state})).count"


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Replicate each row by its sampled copy count and return all copies in one global random order.

    ``rates`` has one ``rate`` per ``source``, including null; sources missing from it are dropped. Rows with the
    same id get the same copy count and shuffle keys, with ties broken by text hash. Rows with a null id are
    sampled by their text instead. Null, empty and very long texts need no special handling, and empty input
    gives an empty mixture. If ``numbered`` is true, the output includes a 1-based ``copy_no`` and the
    ``shuffle_key`` it is sorted by, replacing any existing columns with those names. Other columns are preserved.
    """
    numbering_cols = ["copy_no", "shuffle_key"] if numbered else []
    sample_hash = (
        f"xxhash64({int(seed)}L, bigint(doc_id), if(doc_id IS NULL, text, NULL))"
    )
    rows = docs.drop(*numbering_cols).selectExpr(
        _SOURCE_KEY, f"{sample_hash} AS draw", "struct(*) AS row"
    )
    rows_with_rates = join_summary(
        rows, rates.selectExpr(_SOURCE_KEY, "double(rate) AS rate"), ["key"], "inner"
    )
    copies = _split_copy_ranges(rows_with_rates).selectExpr(
        "row", "draw", "explode(sequence(first, last)) AS copy_no"
    )
    # Identical rows have identical sort keys. Also sorting by input partition lets a large group span many tasks.
    sort_keys = {
        "shuffle_key": "xxhash64(draw, copy_no)",
        "tie": "xxhash64(row.text)",
        "origin": "spark_partition_id()",
    }
    return (
        sql.add(copies, **sort_keys)
        .orderBy(*sort_keys)
        .select("row.*", *numbering_cols)
    )


def _with_copy_counts(rows: DataFrame) -> DataFrame:
    with_uniform = sql.add(
        rows, level=f"shiftrightunsigned(draw, 11) / {sql.double(2**53)}"
    )
    return sql.with_columns_once(
        with_uniform, copies=poisson_quantile("rate", "level")
    ).filter("copies > 0")


def _split_copy_ranges(rows: DataFrame) -> DataFrame:
    """Return each ``row`` and its ``draw`` with ranges of copy numbers, ``first`` to ``last``, covering its copy count.

    A small source with a large weight occupies few partitions, so a few tasks would generate much of the mixture.
    To avoid this skew, its copies are split into equal-sized ranges, and only one row per range is shuffled to
    the task that expands it.
    """
    low_rate = rows.filter(f"rate > 0 AND rate <= {SKEW_RATE_THRESHOLD}")
    high_rate = rows.filter(f"rate > {SKEW_RATE_THRESHOLD}")
    unsplit_ranges = _with_copy_counts(low_rate).selectExpr(
        "row", "draw", "1L AS first", "copies AS last"
    )
    (expected_copies,) = high_rate.selectExpr("sum(rate)").first()
    if expected_copies is None:
        return unsplit_ranges
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_size = max(
        math.ceil(expected_copies / (n_partitions * RANGES_PER_TASK)),
        SKEW_RATE_THRESHOLD,
    )
    range_starts = _with_copy_counts(high_rate).selectExpr(
        "*", f"explode(sequence(1L, copies, {range_size}L)) AS first"
    )
    split_ranges = range_starts.selectExpr(
        "row", "draw", "first", f"least(first + {range_size - 1}L, copies) AS last"
    )
    return unsplit_ranges.union(
        split_ranges.repartition(
            n_partitions, "draw", "first", expr("xxhash64(row.text)")
        )
    )
