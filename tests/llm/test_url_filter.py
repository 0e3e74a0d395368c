"""Test connected components, URL rules and their propagation to aliases. All URLs are synthetic."""

import random

import pytest

from cabtrail.llm.components import connected_components
from cabtrail.llm.url_filter import normalize_url, extract_url_aliases, classify_urls
from cabtrail.plans.frames import literal_table
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    with_conflicting_columns,
)

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("bad.example", None, "block"),
    ("tie.example", "/", "block"),
    ("tie.example", "/", "allow"),
    ("tie.example", "/", "allow"),
    (None, "/", "block"),
    ("org", "/", None),
]


def create_pages_df(spark, rows):
    return literal_table(spark, rows, "url string, html string")


def rules(spark, rows=RULES):
    return literal_table(spark, rows, "host string, path string, verdict string")


def build_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    chain = rng.sample(range(-500, 0), 80)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(300, 400))]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)] + [
        (7, 7),
        edges[0],
    ]
    edges_df = literal_table(spark, [*edges, (None, 1)], "one long, other long")
    expected = {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    actual = connected_components(edges_df, edges_per_task).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/a?x=/y#z": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/a": ("example.net", "/EN/a", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://a.planet/": ("a.planet", "/", None, "allow"),
        "http://É.net?to=http://b.net/": ("É.net", "", None, "allow"),
        "http://x.bad.example#/": ("x.bad.example", "", "bad.example", "block"),
        "http://tie.example/": ("tie.example", "/", "tie.example/", "allow"),
        "http://a.org/": ("a.org", "/", None, "allow"),
        f"http://{'a.' * 50_000}net{'/b' * 50_000}": (
            f"{'a.' * 50_000}net",
            "/b" * 50_000,
            "net/",
            "block",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    duplicated_df = with_conflicting_columns(
        create_pages_df(spark, [(url, None) for url in expected] * 2)
    )
    classified_df = classify_urls(duplicated_df, rules(spark))
    assert_conflicting_columns_preserved(classified_df, replaced=["host", "verdict"])
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert (
        len(rows) == 2 * len(expected) and {row[0]: row[1:] for row in rows} == expected
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, no_broadcasts):
    page_rows = [
        ("https://a.com/1", build_canonical_html("http://www.b.com/2/?utm_source=x")),
        (
            "https://b.com/2",
            "x" * 500_000 + '<meta http-equiv="refresh" content="0; url=/3">',
        ),
        ("https://c.com/4", None),
        ("https://example.net/en/5", build_canonical_html("https://a.com/1")),
        ("https://d.com/6", build_canonical_html("https://d.com/7")),
        ("https://d.com/7", build_canonical_html("6")),
        ("https://e.com/8", f"<!-- {build_canonical_html('https://a.com/1')} -->"),
    ]
    redirect_rows = [
        ("https://b.com/3", "https://bad.example/"),
        ("https://c.com/4", "https://b.com/3"),
    ]
    redirects_df = literal_table(
        spark,
        [*redirect_rows, (None, "https://d.com/6")],
        "source string, target string",
    )
    rows = collect_by_id(
        classify_urls(create_pages_df(spark, page_rows), rules(spark), redirects_df),
        "url",
    )
    assert [(rows[url].verdict, rows[url].blocked_alias) for url, _ in page_rows] == [
        *[("block", "https://bad.example/")] * 3,
        *[("allow", None)] * 4,
    ]


def test_resolves_relative_links_against_page_url(spark):
    expected = {
        build_canonical_html("//b.com/x"): "b.com/x",
        build_canonical_html("/x"): "a.com/x",
        build_canonical_html("x"): "a.com/one/two/x",
        build_canonical_html("../x/./y"): "a.com/one/x/y",
        build_canonical_html("?b=2&amp;a=1"): "a.com/one/two/page?a=1&b=2",
        "<LINK HREF='https://c.com:443/#top' REL=canonical>": "c.com",
        '<link rel="stylesheet" href="/style.css">': None,
        f"<script>write('{build_canonical_html('/x')}')</script>": None,
    }
    aliases_df = extract_url_aliases(
        create_pages_df(
            spark, [("https://a.com/one/two/page?q", html) for html in expected]
        )
    )
    normalized_urls = [
        row[0] for row in aliases_df.select(normalize_url(aliases_df.target)).collect()
    ]
    assert sorted(normalized_urls) == sorted(filter(None, expected.values()))


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(create_pages_df(spark, []), rules(spark)).collect() == []
    assert (
        classify_urls(create_pages_df(spark, [("http://a.net/", "")]), rules(spark, []))
        .first()
        .verdict
        == "allow"
    )
