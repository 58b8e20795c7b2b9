"""Tests for URL filtering and host ranking. All hosts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from crystal_screen.llm import queries
from crystal_screen.llm.url_filter import (
    PropagationSettings,
    Rule,
    extract_host_links,
    judge_urls,
    rank_hosts,
)
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

PAGES_SCHEMA = "page_id bigint, url string, html string"
SEEDS_SCHEMA = "host string, verdict string"


def make_html_with_links(hosts):
    return "".join(f'<a href="//{host}">' for host in hosts)


def assert_verdicts_match_reference(results, pages):
    rules = queries.URL_RULES
    verdicts_by_host = defaultdict(list)
    links = set()
    for page in pages:
        host, _, rule = brute_force.match_url_rule(page["url"], rules)
        verdicts_by_host[host].append(rule and rule.verdict)
        links.update(
            (host, target)
            for target in re.findall('href="//([^"]+)', page["html"] or "")
        )
    for host in {target for _, target in links} - verdicts_by_host.keys():
        rule = brute_force.match_url_rule(f"http://{host}/", rules)[2]
        verdicts_by_host[host].append(rule and rule.verdict)
    seeds = {
        h: v
        for h, verdicts in verdicts_by_host.items()
        for v, n in Counter(verdicts).items()
        if v and 2 * n > len(verdicts)
    }
    trust, distrust = brute_force.host_ranks(links, seeds)

    results = {row.page_id: row for row in collect_records(results)}
    assert len(results) == len(pages)
    for page in pages:
        row, (host, path, rule) = results[page["page_id"]], brute_force.match_url_rule(
            page["url"], rules
        )
        host_verdict = seeds.get(
            host,
            (
                "block"
                if distrust[host] >= 0.1 and distrust[host] > trust[host]
                else "allow"
            ),
        )
        assert row[1:5] == (
            host,
            path,
            rule and rule.host + rule.path,
            rule.verdict if rule else host_verdict,
        )
        assert (row.trust, row.distrust) == pytest.approx(
            (trust[host], distrust[host]), abs=1e-3
        )


def test_query_matches_reference(spark, corpus):
    assert_verdicts_match_reference(
        queries.url_verdicts(spark, corpus.folder), corpus.rows("pages")
    )


def test_link_farm_does_not_dilute_hub_distrust(spark, tmp_path):
    farm_hosts = [f"farm{i}.test" for i in range(900)]
    links = {
        "http://hub.test/": farm_hosts,
        "http://bad.net/es/": [],
        "http://shop.com/": ["friend.test", "cited.com"],
    }
    links |= {f"http://{host}/": ["bad.net"] for host in farm_hosts}
    pages = [
        {"page_id": n, "url": url, "html": make_html_with_links(hosts)}
        for n, (url, hosts) in enumerate(links.items())
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert_verdicts_match_reference(verdicts_df, pages)
    assert_rows_equal(
        verdicts_df.filter("verdict = 'block'").select("host", "distrust"),
        [("bad.net", 1.0), ("hub.test", 0.7225)],
    )


def test_extracts_links_regardless_of_quoting_and_case(spark):
    html = """<A class=x HREF='HTTPS://B.test/p'>b</A> <a href=//c.test>c</a> <a href="/local">d</a>
        <a href="http://a.test/">self</a> <a data-href="http://e.test/"> <img src="http://f.test/">"""
    pages = spark.createDataFrame(
        [(1, "http://a.test/", html), (2, None, html), (3, "http://g.test", None)],
        PAGES_SCHEMA,
    )
    assert_rows_equal(
        extract_host_links(pages), [("a.test", "b.test"), ("a.test", "c.test")]
    )


@pytest.mark.parametrize(
    "settings",
    [
        PropagationSettings(),
        PropagationSettings(0.3, 1e-5, links_per_part=2, steps_per_job=3),
    ],
)
def test_ranks_converge_to_pagerank_solution_on_cyclic_graph(spark, settings):
    rng = random.Random(1)
    seeds = {"0": "allow", "1": "allow", "2": "block"}
    links = [(str(rng.randrange(30)), str(rng.randrange(30))) for _ in range(90)]
    links_df = spark.createDataFrame(
        [*links, (None, "1")], "host string, target string"
    )
    seeds_df = spark.createDataFrame(
        [*seeds.items(), ("2", "allow"), ("3", None), (None, "block")], SEEDS_SCHEMA
    )
    ranks = collect_records(rank_hosts(links_df, seeds_df, settings))
    trust, distrust = brute_force.host_ranks(links, seeds, settings.damping)
    assert all(
        row.trust <= trust[row.host] + 1e-12
        and row.distrust <= distrust[row.host] + 1e-12
        for row in ranks
    )
    assert (
        trust.total()
        + distrust.total()
        - sum(row.trust + row.distrust for row in ranks)
        < settings.tolerance
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted_or_allowed_by_rule(spark):
    links = {
        "http://good.test/": ["cited.test"],
        "http://cited.test/": ["casino.test"],
        "http://farm.test/": ["casino.test"],
        "http://feeder.test/": ["farm.test"],
        "http://feeder.test/about/": [],
        "http://casino.test/": ["victim.test"],
        "http://victim.test/": [],
    }
    rows = [(None, url, make_html_with_links(hosts)) for url, hosts in links.items()]
    pages = spark.createDataFrame(rows + rows[:1] * 600, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS verdict"
    )
    seeds_df = spark.createDataFrame(
        [("good.test", "allow"), ("casino.test", "block")], SEEDS_SCHEMA
    )
    verdicts_df = judge_urls(pages, [Rule("allow", "feeder.test", "/about/")], seeds_df)
    assert verdicts_df.count() == len(rows) + 600
    assert_rows_equal(
        verdicts_df.filter("verdict = 'block'").select("host", "path"),
        [("casino.test", "/"), ("farm.test", "/"), ("feeder.test", "/")],
    )


def test_block_rule_takes_precedence_on_tie(spark):
    pages = spark.createDataFrame([(1, "http://a.b.test/x/", None)], PAGES_SCHEMA)
    rules = [
        Rule("allow", "a.b.test", "/"),
        Rule("block", "b.test", "/x/"),
        Rule("allow", "b.test", "/x/"),
    ]
    assert_rows_equal(
        judge_urls(pages, rules).select("rule", "verdict"), [("b.test/x/", "block")]
    )


def test_long_url_and_html_are_parsed_without_truncation(spark):
    path = "/" + "p" * 2_000_000
    html = "<a name=x>text</a> " * 500_000 + make_html_with_links(["bad.test"])
    pages = spark.createDataFrame([(1, f"http://a.test{path}?q", html)], PAGES_SCHEMA)
    verdicts_df = judge_urls(
        pages, [], spark.createDataFrame([("bad.test", "block")], SEEDS_SCHEMA)
    )
    assert_rows_equal(verdicts_df.select("path", "verdict"), [(path, "block")])
