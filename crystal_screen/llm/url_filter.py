"""Classify URLs using allow/block rules and trust and distrust propagation over the host link graph.

Trust is a personalized PageRank propagated along links from trusted hosts (Gyongyi et al., VLDB
2004). Distrust is propagated backward from blocked hosts to the hosts that link to them (Krishnan and
Raj, AIRWeb 2006). Implemented entirely in Spark SQL.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.llm.corpus import HOT_KEY_ROWS
from crystal_screen.operators.skew import salted_join
from crystal_screen.storage import StoreFn, materialize, materialized, scratch_tables

ALLOW, BLOCK = "allow", "block"

_NODE_KEYS = ["flow", "host"]
_URL_PATTERN = sql.text(r"://([^/?#]*)([^?#]*)")
_LINK_PATTERN = sql.text(
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """A verdict for a lowercase host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for rank propagation and the threshold for blocking a host.

    Every seed starts with a rank of 1, and each host distributes a ``damping`` fraction of its incoming rank
    evenly among its neighbors. Iteration stops once the total error across all hosts is below ``tolerance``.
    A host is blocked if its distrust is at least ``threshold`` and exceeds its trust.

    The last two settings only affect performance. A host's links are salted into buckets of about
    ``links_per_part``, and ``steps_per_job`` iterations share one shuffle of the links and one materialized result.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.1
    links_per_part: int = 10_000
    steps_per_job: int = 4

    def __post_init__(self):
        if (
            not 0 < self.damping < 1
            or self.tolerance <= 0
            or min(self.links_per_part, self.steps_per_job) < 1
        ):
            raise ValueError(
                "The damping must lie between 0 and 1, and the tolerance and sizes be positive."
            )

    def still_to_come(self, residual: float) -> float:
        """Return an upper bound on the rank still to be added, given the last iteration's gain at non-dangling hosts."""
        return residual * self.damping / (1 - self.damping)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``host``, ``target``) pairs where a page on one host links to a different host."""
    page_targets = pages.selectExpr(
        f"{_host_expr('url')} AS host",
        f"regexp_extract_all(html, {_LINK_PATTERN}, 1) AS targets",
    )
    links = page_targets.selectExpr(
        "host", "explode_outer(array_distinct(targets)) AS target"
    )
    return (
        sql.add(links, target=_ascii_lower_expr("target"))
        .filter("host NOT IN ('', target)")
        .distinct()
    )


def select_seed_hosts(
    urls: DataFrame, links: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return ``host`` and ``verdict`` for hosts where the rules give a majority of URLs (``host``, ``path``) that verdict.

    A host that appears only as a link target uses the rule for its root path.
    """
    root_urls = links.selectExpr("target", "'/'", "false").distinct()
    all_urls = urls.selectExpr("host", "path", "true AS is_page").union(root_urls)
    verdict_counts = sql.aggregate(
        sql.add(
            all_urls,
            verdict=f"{_longest_matching_rule_expr(rules, 'host', 'path')}.verdict",
        ),
        ["host"],
        half="count_if(is_page) / 2",
        allowed=f"count_if(is_page AND verdict = '{ALLOW}')",
        blocked=f"count_if(is_page AND verdict = '{BLOCK}')",
        front="max(verdict) FILTER (WHERE NOT is_page)",
    )
    verdict = f"CASE WHEN half = 0 THEN front WHEN allowed > half THEN '{ALLOW}' WHEN blocked > half THEN '{BLOCK}' END"
    return verdict_counts.selectExpr("host", f"{verdict} AS verdict").filter(
        "verdict IS NOT NULL"
    )


def rank_hosts(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``verdict`` for every host that receives any rank.

    ``seeds`` has ``host`` and ``verdict`` columns. A seed keeps its verdict, and is blocked if listed with both.
    A host with equal trust and distrust is allowed. Links are deduplicated, and self-links and links with a
    null endpoint are ignored. The residual decays by the damping factor in each iteration, so the number of
    iterations is logarithmic in the number of seeds.
    """
    bidirectional_edges_expr = f"stack(2, '{ALLOW}', host, target, '{BLOCK}', target, host) AS (flow, host, target)"
    with scratch_tables() as store:
        edges = store(
            links.filter("host != target")
            .selectExpr(bidirectional_edges_expr)
            .distinct()
        )
        degrees = store(sql.aggregate(edges, _NODE_KEYS, degree="count(*)"))
        degrees = sql.add(degrees, n_parts=f"ceil(degree / {settings.links_per_part})")
        seed_nodes = sql.aggregate(
            seeds.filter("host IS NOT NULL"), ["host"], flow="max(verdict)"
        ).dropna()
        seed_nodes = store(
            seed_nodes.join(degrees, _NODE_KEYS, "left").select(*_NODE_KEYS, "n_parts")
        )
        ranks = _propagate_ranks(
            store(_with_edge_weights(edges, degrees, settings, store)),
            seed_nodes,
            settings,
            store,
        )
        host_scores = sql.aggregate(
            ranks.unionByName(
                sql.add(seed_nodes, seed="flow"), allowMissingColumns=True
            ),
            ["host"],
            trust=f"coalesce(sum(rank) FILTER (WHERE flow = '{ALLOW}'), 0)",
            distrust=f"coalesce(sum(rank) FILTER (WHERE flow = '{BLOCK}'), 0)",
            seed="max(seed)",
        )
        is_distrusted = (
            f"distrust >= {sql.double(settings.threshold)} AND distrust > trust"
        )
        verdict = f"coalesce(seed, if({is_distrusted}, '{BLOCK}', '{ALLOW}'))"
        return materialize(sql.add(host_scores, verdict=verdict).drop("seed"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every row.

    The longest matching rule applies, and block rules win ties. If no rule matches, the verdict comes from the
    host's rank in the link graph, propagated from ``seeds`` (such as a blocklist) or, by default, from
    :func:`select_seed_hosts`. Hosts that are unreachable from any seed are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, and a null or empty ``html`` has no links.
    Neither column is truncated. Rows with null or duplicate ids are preserved, extra columns are ignored
    regardless of name, and empty input produces an empty result.
    """
    urls = pages.selectExpr(
        "page_id", f"{_host_expr('url')} AS host", f"{_url_part_expr('url', 2)} AS path"
    )
    with materialized(extract_host_links(pages)) as links:
        ranks = rank_hosts(
            links,
            select_seed_hosts(urls, links, rules) if seeds is None else seeds,
            settings,
        )
    ranked_urls = salted_join(urls, ranks, ["host"], hot_key_rows=HOT_KEY_ROWS)
    return sql.add(
        ranked_urls, fitting=_longest_matching_rule_expr(rules, "host", "path")
    ).selectExpr(
        *urls.columns,
        "fitting.rule AS rule",
        f"coalesce(fitting.verdict, verdict, '{ALLOW}') AS verdict",
        "coalesce(trust, 0) AS trust",
        "coalesce(distrust, 0) AS distrust",
    )


def _with_edge_weights(
    edges: DataFrame, degrees: DataFrame, settings: PropagationSettings, store: StoreFn
) -> DataFrame:
    """Add each edge's salt (``part``), its ``weight`` and its target's ``n_parts``, which is null for dangling targets."""
    weighted_edges = salted_join(
        edges, degrees, _NODE_KEYS, "inner", HOT_KEY_ROWS
    ).selectExpr(
        *edges.columns,
        "pmod(xxhash64(target), n_parts) AS part",
        f"{sql.double(settings.damping)} / degree AS weight",
    )
    targets = degrees.selectExpr("flow", "host AS target", "n_parts")
    return salted_join(
        store(weighted_edges), targets, ["flow", "target"], hot_key_rows=HOT_KEY_ROWS
    )


def _propagate_ranks(
    edges: DataFrame,
    seed_nodes: DataFrame,
    settings: PropagationSettings,
    store: StoreFn,
) -> DataFrame:
    """Run power iteration, tracking each host's cumulative ``rank`` and its ``gain`` in the last iteration."""
    ranks = sql.add(seed_nodes, rank="1D", gain="1D")
    restart_ranks = sql.add(seed_nodes, rank="1D", gain="0D")
    while True:
        (residual,) = ranks.selectExpr(
            "coalesce(sum(gain) FILTER (WHERE n_parts > 0), 0)"
        ).first()
        if (error_bound := settings.still_to_come(residual)) < settings.tolerance:
            return ranks
        remaining_steps = (
            math.floor(math.log(settings.tolerance / error_bound, settings.damping)) + 1
        )
        for _ in range(min(remaining_steps, settings.steps_per_job)):
            salted_ranks = ranks.selectExpr(
                *_NODE_KEYS,
                "explode(sequence(0L, n_parts - 1)) AS part",
                "rank",
                "gain",
            )
            contribs = edges.join(salted_ranks, [*_NODE_KEYS, "part"]).selectExpr(
                "flow",
                "target AS host",
                "n_parts",
                "rank * weight AS rank",
                "gain * weight AS gain",
            )
            ranks = sql.aggregate(
                contribs.union(restart_ranks),
                [*_NODE_KEYS, "n_parts"],
                rank="sum(rank)",
                gain="sum(gain)",
            )
        ranks = store(ranks)


def _ascii_lower_expr(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _url_part_expr(url: str, group_index: int) -> str:
    return f"coalesce(regexp_extract({url}, {_URL_PATTERN}, {group_index}), '')"


def _host_expr(url: str) -> str:
    return _ascii_lower_expr(_url_part_expr(url, 1))


def _longest_matching_rule_expr(rules: Sequence[Rule], host: str, path: str) -> str:
    """Build a SQL expression for a struct of the longest matching ``rule`` and its ``verdict``, or null if none matches."""
    branches = ["WHEN false THEN named_struct('rule', '', 'verdict', '')"]
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {rule.verdict}.")
        in_domain = f"endswith(concat('.', {host}), {sql.text(f'.{rule.host}')})"
        rule_struct = sql.struct(
            rule=sql.text(rule.host + rule.path), verdict=sql.text(rule.verdict)
        )
        branches.append(
            f"WHEN {in_domain} AND startswith({path}, {sql.text(rule.path)}) THEN {rule_struct}"
        )
    return f"(CASE {' '.join(branches)} END)"
