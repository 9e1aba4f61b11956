"""Tests for URL rule matching and block propagation to aliases. All hosts and pages are synthetic."""

from urllib.parse import urljoin

import pytest

from scorebook.llm import queries
from scorebook.llm.url_filter import extract_alias_links, filter_urls, create_rule_table
from tests.llm.corpus import assert_columns_equal, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_executed_plan

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS_SCHEMA = "source string, target string"


@pytest.fixture
def rules(spark):
    return create_rule_table(spark, queries.URL_RULES)


def test_longest_matching_rule_takes_precedence(spark, rules):
    long_host = "a." * 5000 + "net"
    cases = [
        (
            "http://Example.COM/en/1?q=/x#y",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("https://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("ftp://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = make_df(spark, [(None, url, None) for url, *_ in cases], PAGES_SCHEMA)
    result_df = filter_urls(
        with_conflicting_columns(pages_df, "host", "verdict", "action", "source"), rules
    )
    assert "Python" not in get_executed_plan(result_df)
    assert_columns_equal(result_df, ("url", "host", "path", "rule", "verdict"), cases)


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    valid_rules = [
        ("block", "A.org", None),
        ("block", "a.org", "/x"),
        ("allow", "a.org", "/x"),
    ]
    rules_df = create_rule_table(
        spark,
        [
            *valid_rules,
            ("block", None, "/"),
            (None, "b.org", "/"),
            ("maybe", "b.org", "/"),
        ],
    )
    pages_df = make_df(
        spark,
        [("http://a.org/x",), ("http://a.org",), ("http://b.org/",)],
        "url string",
    )
    result_df = filter_urls(pages_df, rules_df).select("rule", "verdict")
    assert_rows_equal(
        result_df, ("a.org/x", "allow"), ("a.org", "block"), (None, "allow")
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, rules, as_if_large
):
    blocked_url = "http://uncrawled.net/es/1"
    redirect_chain = [(f"http://hop.org/{hop}", f"/{hop + 1}") for hop in range(40)]
    pages = [
        (1, "https://HOP.org/0?utm_source=feed#top", "x" * 200_000),
        (2, "http://copy.org/a/b", '<LINK href="//hop.org/7" rel="canonical">'),
        (3, "http://copy.org/c/d", "<meta content='0; URL=../a/b' http-equiv=refresh>"),
        (4, "http://allowed.com/", '<link rel=canonical href="http://hop.org/9">'),
        (5, "http://behind.org/", '<link rel="canonical" href="http://allowed.com/">'),
        (
            6,
            "http://hop.org/0?page=2",
            '<!-- <link rel="canonical" href="/1"> --><link rel="icon" href="/2">',
        ),
        (7, "http://loop.org/", '<link rel="canonical" href="/">'),
    ]
    result_df = filter_urls(
        make_df(spark, pages, PAGES_SCHEMA),
        rules,
        make_df(
            spark, [*redirect_chain, ("http://hop.org/40", blocked_url)], LINKS_SCHEMA
        ),
    )
    expected = [(page_id, "block", blocked_url) for page_id in (1, 2, 3, 5)] + [
        (page_id, "allow", None) for page_id in (4, 6, 7)
    ]
    assert_rows_equal(
        result_df.select("page_id", "verdict", "blocked_alias"), *expected
    )


def test_relative_url_resolution_matches_urljoin(spark):
    base_url = "https://site.org/a/b/c.html?x=1"
    targets = [
        "d",
        "./d/",
        "../d?y=2",
        "../../../../d",
        "/d",
        "//other.org/d",
        "?y=2",
        "..",
        "http://other.org",
    ]
    invalid_links = [
        (base_url, None),
        (None, "/d"),
        (base_url, "mailto:someone"),
        ("no host", "/d"),
    ]
    links_df = extract_alias_links(
        make_df(spark, [], PAGES_SCHEMA),
        make_df(
            spark,
            [(base_url, target) for target in targets] + invalid_links,
            LINKS_SCHEMA,
        ),
    )
    assert_rows_equal(
        links_df, *{(base_url, urljoin(base_url, target)) for target in targets}
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert_rows_equal(
        filter_urls(make_df(spark, [], PAGES_SCHEMA), create_rule_table(spark, []))
    )
