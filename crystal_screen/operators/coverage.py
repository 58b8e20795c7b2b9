"""Metrics for how well the data sources cover chemical space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import round_for_ranking
from crystal_screen.functions.paths import SOURCE
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.contacts import with_overlap_screen
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.storage import materialize

# 2^14 buckets give a standard error below 1%.
SKETCH_BITS = 14


def compute_element_prevalence(valid_structures: DataFrame) -> DataFrame:
    """Compute structure counts and element abundance per source and element."""
    exploded = with_composition(valid_structures).selectExpr(
        SOURCE, "posexplode(composition) AS (position, part)"
    )
    counts = sql.aggregate(
        exploded.selectExpr("source", "position", "part.*"),
        ["source", "element"],
        n_structures="count(*)",
        n_as_first="count_if(position = 0)",
        total_amount="sum(amount)",
        mean_fraction="avg(fraction)",
    )
    # Every structure has exactly one first element, so n_as_first sums to the source's structure count.
    return counts.selectExpr(
        "source",
        "element",
        "n_structures",
        "n_structures / sum(n_as_first) OVER (PARTITION BY source) AS share",
        "total_amount",
        "mean_fraction",
        "row_number() OVER (PARTITION BY source ORDER BY n_structures DESC, element) AS rank",
    )


def compute_element_pair_moments(scored: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, lift, and mean and maximum prediction for each element pair.

    Structures are pre-aggregated by element set. The size of the pair table is bounded by the
    periodic table, and its diagonal holds the per-element counts.
    """
    systems = sql.aggregate(
        scored.selectExpr("composition.element AS elements", "prediction"),
        ["elements"],
        n="count(*)",
        total="sum(prediction)",
        best="max(prediction)",
    )
    pairs = systems.selectExpr(
        "*", "posexplode(elements) AS (i, element_a)"
    ).selectExpr(
        "*", "posexplode(slice(elements, i + 1, size(elements))) AS (j, element_b)"
    )
    counts = sql.aggregate(
        pairs,
        ["element_a", "element_b"],
        n_structures="sum(n)",
        n_as_first="sum(if(i + j = 0, n, 0))",
        mean_prediction="sum(total) / sum(n)",
        max_prediction="max(best)",
    )
    marginal_count = "max(if(element_a = element_b, double(n_structures), NULL))"
    expected = f"{marginal_count} OVER (PARTITION BY element_a) * {marginal_count} OVER (PARTITION BY element_b)"
    counts = materialize(counts)
    with_total = counts.withColumn("n_scored", counts.agg(F.sum("n_as_first")).scalar())
    with_lift = sql.add(
        with_total, lift=f"double(n_structures) * n_scored / ({expected})"
    )
    return with_lift.filter("element_a != element_b").select(
        "element_a",
        "element_b",
        "n_structures",
        "lift",
        "mean_prediction",
        "max_prediction",
    )


def build_chemical_system_catalog(scored: DataFrame) -> DataFrame:
    """Return coverage counts and the top-scoring structure for each chemical system.

    ``scored`` must have a nullable ``label`` column.
    """
    sort_key = sql.struct(
        cost=f"-{round_for_ranking('prediction')}",
        best_id="structure_id",
        best_formula="formula_reduced",
        best_prediction="prediction",
    )
    formula_stats = sql.aggregate(
        scored,
        ["chemical_system", "formula_reduced", "source"],
        n="count(*)",
        n_labelled="count(label)",
        best=f"min({sort_key})",
    )
    systems = sql.aggregate(
        formula_stats,
        ["chemical_system"],
        n_structures="sum(n)",
        n_formulas="count(DISTINCT formula_reduced)",
        n_sources="count(DISTINCT source)",
        n_labelled="sum(n_labelled)",
        best="min(best)",
    )
    return systems.select("*", "best.*").drop("best", "cost")


def estimate_distinct_formulas(valid_structures: DataFrame) -> DataFrame:
    """Estimate distinct formula and system counts per source, merging the HyperLogLog sketches for the total."""
    sketches = sql.aggregate(
        with_composition(valid_structures).selectExpr(
            SOURCE, "formula_reduced", "chemical_system"
        ),
        ["source"],
        n="count(*)",
        formulas=f"hll_sketch_agg(formula_reduced, {SKETCH_BITS})",
        systems=f"hll_sketch_agg(chemical_system, {SKETCH_BITS})",
    )
    scoped_sketches = sketches.selectExpr(
        "stack(2, 'source', source, 'all', '') AS (scope, source)",
        "n",
        "formulas",
        "systems",
    )
    default_total = valid_structures.sparkSession.sql(
        "SELECT 'all' AS scope, '' AS source, 0L AS n"
    )
    return sql.aggregate(
        scoped_sketches.unionByName(default_total, allowMissingColumns=True),
        ["scope", "source"],
        n_structures="sum(n)",
        n_formulas="hll_sketch_estimate(hll_union_agg(formulas, true))",
        n_systems="hll_sketch_estimate(hll_union_agg(systems, true))",
    )


def build_source_scorecard(
    parsed_files: DataFrame, valid_archive: DataFrame
) -> DataFrame:
    """Count total, parsed and plausible files, and distinct, novel and exclusive formulas, per source."""
    screened = with_overlap_screen(
        with_composition(with_atoms(parsed_files)), measure=False
    )
    formulas = sql.aggregate(
        screened.selectExpr(
            SOURCE, "reason", "if(passes, formula_reduced, NULL) AS formula"
        ),
        ["source", "formula"],
        n_files="count(*)",
        n_parsed="count_if(reason IS NULL)",
    )
    known_formulas = (
        with_composition(valid_archive)
        .selectExpr("formula_reduced AS formula")
        .distinct()
    )
    joined = formulas.join(
        known_formulas.withColumn("is_known", lit(True)), "formula", "left"
    )
    scores = sql.aggregate(
        sql.add(joined, n_sources="count(*) OVER (PARTITION BY formula)"),
        ["source"],
        n_files="sum(n_files)",
        n_parsed="sum(n_parsed)",
        n_plausible="sum(if(formula IS NULL, 0, n_files))",
        n_formulas="count(formula)",
        n_novel="count(formula) - count(is_known)",
        n_exclusive="count_if(formula IS NOT NULL AND n_sources = 1)",
    )
    return sql.add(scores, novel_rate="n_novel / n_files")
