import random

import numpy as np
import pytest

from loadbay.llm.corpus_jobs import URL_RULES
from loadbay.llm.url_filters import (
    PropagationConfig,
    UrlRule,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from tests.helpers import assert_rows, get_executed_plan

PAGES_SCHEMA = "url string, html string"


def make_page_with_links(host: str, *targets: str) -> tuple[str, str]:
    return f"http://{host}/", "".join(
        f'<a href="https://{target}/x">link</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(frame):
    expected = {
        "HTTP://Shop.Example.NET/en/a?b#c": (
            "shop.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://other.net?to=http://a.org/fr/": ("other.net", "", None, "allow"),
        "http://internet/\n": ("internet", "/\n", None, "allow"),
        "http://Ä.org/fr/#x": ("Ä.org", "/fr/", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        frame(PAGES_SCHEMA, *((url, None) for url in expected)), URL_RULES
    )
    assert_rows(
        classified_df.drop("trust", "distrust"),
        [(url, *fields) for url, fields in expected.items()],
    )
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Python", "InArrow")
    )


def test_extracts_only_followable_external_links(frame):
    html = (
        "<A class=x HREF='//B.example:8080/p'>b</A><a href=http://b.example>b</a><a href='/own'>own</a>"
        '<a href="http://a.example/">own</a><a href="http://c.example" rel="external nofollow">c</a>'
        '<!-- <a href="http://d.example"> --><script>"<a href=http://e.example>"</script><area href="//f.example">'
    )
    pages_df = frame(
        PAGES_SCHEMA,
        ("http://a.example/", "<p>filler</p>" * 100_000 + html),
        (None, html),
    )
    assert_rows(extract_host_links(pages_df), [("a.example", "b.example")])


def test_scores_match_personalised_pagerank(frame):
    rng = random.Random(0)
    edges = {
        (rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(150)
    }
    links_df = frame(
        "source string, target string", *((str(src), str(dst)) for src, dst in edges)
    )
    seeds_df = frame(
        "host string, verdict string",
        ("1", "allow"),
        ("2", "allow"),
        ("2", "allow"),
        ("0", "block"),
    )
    scores = propagate_trust(
        links_df, seeds_df, PropagationConfig(damping=0.4, tolerance=1e-3)
    ).collect()

    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    for score_col, matrix, seed_hosts in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.4 * transition.T, np.eye(30)[seed_hosts].sum(axis=0)
        )
        actual = {int(row.host): row[score_col] for row in scores}
        assert [actual.get(host, 0) for host in range(30)] == pytest.approx(
            expected, abs=2e-3
        )


def test_scores_are_within_tolerance_at_default_damping(frame):
    """A chain of 25 hosts fans out to 40 hosts that link back to its start, so each of the 40 gets a very low score."""
    edges = [(host, host + 1) for host in range(24)] + [
        edge for host in range(25, 65) for edge in ((24, host), (host, 0))
    ]
    links_df = frame(
        "source string, target string", *((str(src), str(dst)) for src, dst in edges)
    )
    scores = propagate_trust(
        links_df, frame("host string, verdict string", ("0", "allow"), ("0", "block"))
    ).collect()

    default_config = PropagationConfig()
    adjacency = np.zeros((65, 65))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    for score_col, matrix in (("trust", adjacency), ("distrust", adjacency.T)):
        transition = matrix / matrix.sum(axis=1, keepdims=True)
        expected = np.linalg.solve(
            np.eye(65) - default_config.damping * transition.T, np.eye(65)[0]
        )
        actual = {int(row.host): row[score_col] for row in scores}
        assert (
            np.abs(expected - [actual.get(host, 0) for host in range(65)]).sum()
            < default_config.tolerance
        )


@pytest.mark.parametrize(
    "settings", [{"damping": 1}, {"damping": -0.1}, {"tolerance": 0}]
)
def test_rejects_invalid_convergence_settings(settings):
    with pytest.raises(ValueError, match="damping must"):
        PropagationConfig(**settings)


def test_distrust_propagates_backwards_and_trust_outweighs_it(frame):
    pages = {
        "block": [
            make_page_with_links("bad.example", "victim.example"),
            make_page_with_links("fan.example", "bad.example"),
        ]
        + [
            make_page_with_links("fan-of-fan.example", "fan.example"),
            make_page_with_links("listed.example"),
            make_page_with_links("my-casino.example"),
        ],
        "allow": [
            make_page_with_links("good.example", "reporter.example"),
            make_page_with_links("reporter.example", "bad.example"),
        ]
        + [
            make_page_with_links("victim.example"),
            make_page_with_links("alphabets.example"),
        ],
    }
    rules = [UrlRule("block", "bad.example"), UrlRule("allow", "good.example")]
    seeds_df = frame(
        "host string, verdict string", ("listed.example", "block"), (None, None)
    )
    classified_df = classify_urls(
        frame(PAGES_SCHEMA, *pages["block"], *pages["allow"]), rules, seeds=seeds_df
    )
    assert_rows(
        classified_df.select("url", "verdict"),
        [(url, verdict) for verdict in pages for url, _ in pages[verdict]],
    )


def test_handles_ties_duplicates_column_collisions_and_empty_input(frame):
    df = frame(
        f"page_id long, {PAGES_SCHEMA}, verdict int, site int",
        *[(None, "http://a.example/", "", 1, 2)] * 2,
    )
    classified_df = classify_urls(
        df, [UrlRule("allow", "example"), UrlRule("block", "example")]
    )
    assert_rows(
        classified_df.select("page_id", "site", "verdict"), [(None, 2, "block")] * 2
    )
    assert classify_urls(df.limit(0), []).collect() == []
