"""Compute error report metrics as DataFrames and render them as Markdown."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, isnull

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import percent
from crystal_screen.operators.diagnosis import HINTS, POSTPROCESS_FAILED, with_hint
from crystal_screen.operators.ordering import top_per_group

TOP_CATEGORIES = 5
TOP_MESSAGES = 3
EXAMPLE_FILES = 3

RECOMMENDATIONS = f"""
## Quick Recommendations

1. Empty files never reach the parser. Many in one run mean that its generator stopped writing.
2. Files in `{POSTPROCESS_FAILED}` are not usable output: post-process them again.
3. Admit generated files only after validating them, so that inference sees none of these errors.
4. Compare these counts with those of the next run to see which way quality is moving."""


def count_errors(diagnosis: DataFrame) -> DataFrame:
    """Count error rows; a file that failed twice counts twice."""
    return diagnosis.agg(count("*").alias("n"))


def count_errors_by_category(diagnosis: DataFrame) -> DataFrame:
    return with_hint(_count_errors_by(diagnosis, "category"))


def count_errors_by_source(diagnosis: DataFrame) -> DataFrame:
    return _count_errors_by(diagnosis, "source")


def get_top_messages(diagnosis: DataFrame, k: int = TOP_MESSAGES) -> DataFrame:
    """Return the ``k`` most frequent original error messages per category."""
    return _rank_messages(_count_by(diagnosis, "category", "error"), k)


def get_example_files(diagnosis: DataFrame, k: int = EXAMPLE_FILES) -> DataFrame:
    """Return the first ``k`` distinct paths per category, ranked by path."""
    files = diagnosis.filter("path IS NOT NULL").select("category", "path").distinct()
    return top_per_group(files, ["category"], ["path"], k).select(
        "category", "rank", "path"
    )


def get_top_categories(diagnosis: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Return the ``k`` largest categories, each with its most frequent message and first path."""
    messages = get_top_messages(diagnosis, 1).selectExpr(
        "category", "error AS top_error"
    )
    examples = sql.aggregate(diagnosis, ["category"], example_path="min(path)")
    top_categories = _count_errors_by(diagnosis, "category").filter(col("rank") <= k)
    return top_categories.join(messages, "category", "left").join(examples, "category")


def build_report_entries(
    diagnosis: DataFrame, n_detailed: int = TOP_CATEGORIES
) -> DataFrame:
    """Return one row per report entry. Scans ``diagnosis`` once for counts and once for examples."""
    base_counts = _count_by(diagnosis, "source", "category", "error")
    ranked_counts = _rank_counts(base_counts, "category", "source")
    top_categories = ranked_counts.filter(
        f"section = 'category' AND rank <= {n_detailed}"
    ).selectExpr("item AS detailed")
    total = base_counts.selectExpr(
        "coalesce(sum(n), 0) AS n", "'total' AS section", "1 AS rank"
    )
    messages = sql.add(
        _rank_messages(base_counts, TOP_MESSAGES), section="'message'", item="error"
    )
    examples = sql.add(get_example_files(diagnosis), section="'example'", item="path")

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    # Spark computes base_counts once as long as no filter, not even a null check, is pushed down below it.
    details = union(messages, examples).join(
        top_categories, expr("category <=> detailed"), "left_semi"
    )
    entries = reduce(union, [total, ranked_counts, details]).fillna({"category": ""})
    return entries.select("section", "category", "rank", "item", "n", "share")


def render_markdown_report(
    entries: DataFrame, n_detailed: int = TOP_CATEGORIES
) -> DataFrame:
    """Render the report as one sorted partition of ``text`` fragments, each of one or more lines."""
    category_rank = """min(if(section = 'category', rank, NULL))
                       OVER (PARTITION BY if(section = 'category', item, category))"""
    when_clauses = " ".join(
        f"WHEN '{section}' THEN {sql.array(fragments)}"
        for section, fragments in _build_section_templates(n_detailed).items()
    )
    return (
        sql.add(entries.repartition(1), category_rank=category_rank)
        .selectExpr(f"inline(CASE section {when_clauses} END)")
        .filter("text IS NOT NULL")
        .sortWithinPartitions("place")
        .select("text")
    )


def _count_by(diagnosis: DataFrame, *columns: str) -> DataFrame:
    return sql.aggregate(diagnosis, columns, n="count(*)")


def _rank_messages(base_counts: DataFrame, k: int) -> DataFrame:
    message_counts = sql.aggregate(base_counts, ["category", "error"], n="sum(n)")
    top_messages = top_per_group(
        message_counts, ["category"], [isnull("error"), desc("n"), "error"], k
    )
    return top_messages.filter("error IS NOT NULL").select(
        "category", "rank", "error", "n"
    )


def _rank_counts(base_counts: DataFrame, *columns: str) -> DataFrame:
    """Compute ``rank``, ``n`` and ``share`` for each value (``item``) of each column (``section``)."""
    unpivoted = base_counts.unpivot(["n"], list(columns), "section", "item")
    return sql.aggregate(unpivoted, ["section", "item"], n="sum(n)").selectExpr(
        "section",
        "row_number() OVER (PARTITION BY section ORDER BY n DESC, item) AS rank",
        "item",
        "n",
        f"{percent('n', 'sum(n) OVER (PARTITION BY section)')} AS share",
    )


def _count_errors_by(diagnosis: DataFrame, column: str) -> DataFrame:
    return (
        _rank_counts(_count_by(diagnosis, column), column)
        .drop("section")
        .withColumnRenamed("item", column)
    )


def _build_section_templates(n_detailed: int) -> dict[str, list[str]]:
    """Map each section to SQL for the Markdown fragments and sort keys emitted per entry."""

    def fragment(sort_key: str, template: str, *values: str, when: str = "true") -> str:
        formatted = f"format_string({', '.join([sql.text(template), *values])})"
        return sql.struct(
            place=f"array({sort_key})", text=f"if({when}, {formatted}, NULL)"
        )

    one_line = r"regexp_replace(item, '[\r\n]+', ' ')"
    code_span = f"if(contains(item, '`'), '`` ' || {one_line} || ' ``', '`' || {one_line} || '`')"
    table_cell = rf"replace({code_span}, '|', '\\|')"
    return {
        "total": [
            fragment(
                "0", "# Error Report for CIF Parsing\n\n- Total error rows: **%d**", "n"
            ),
            fragment("1", "\n## Errors by Category\n"),
            fragment(
                "1, 0", "| Category | Count | Share %% | Hint |\n|---|---:|---:|---|"
            ),
            fragment("2", "\n## Errors by Source\n"),
            fragment("2, 0", "| Source | Count | Share %% |\n|---|---:|---:|"),
            fragment("3", f"\n## Category Details (Top {n_detailed})"),
            fragment("4", RECOMMENDATIONS),
        ],
        "category": [
            fragment(
                "1, rank",
                "| %s | %d | %.2f | %s |",
                table_cell,
                "n",
                "share",
                sql.map_lookup("item", HINTS),
            ),
            fragment(
                "3, rank, 0",
                "\n### %s\n\n- Count: **%d**\n- Share: **%.2f%%**\n- Top original errors:",
                code_span,
                "n",
                "share",
                when=f"rank <= {n_detailed}",
            ),
            fragment("3, rank, 1", "- Example files:", when=f"rank <= {n_detailed}"),
        ],
        "source": [fragment("2, rank", "| %s | %d | %.2f |", table_cell, "n", "share")],
        "message": [
            fragment("3, category_rank, 0, rank", "  - %dx: %s", "n", code_span)
        ],
        "example": [fragment("3, category_rank, 1, rank", "  - %s", code_span)],
    }
