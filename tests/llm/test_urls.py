"""Tests for URL filtering, comparing the trie with a linear scan of the rules. All URLs are synthetic."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.jobs import URL_RULES
from tallyhouse.llm.urls import build_trie, filter_urls, find_longest_match
from tests.llm.corpora import make_corpus_df, count_findings
from tests.support import make_df

SCHEMA = "host string, path string, verdict string"
FIELDS = [f"url_filter.{name}" for name in ("host", "path", "rule", "verdict")]


def test_trie_finds_longest_matching_rule():
    rng = random.Random(8)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices("//x.", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    trie = build_trie(rules)
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matches = [
            (h, p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest = max(
            ((len(h + p), len(h), verdict, h + p) for h, p, verdict in matches),
            default=None,
        )
        assert find_longest_match(trie, host, path) == longest


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 30], ids=["one block", "several blocks"]
)
def test_parses_urls_and_applies_rules(spark, block_bytes):
    long_path = "/en/" + "x/" * 100_000
    cases = {
        "https://WWW.Example.NET/en/1?to=x://a.org/fr/#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "block"),
        "http://example.net:80/": ("example.net:80", "/", None, "block"),
        "http://example.net.:80/en/": ("example.net.:80", "/en/", None, "allow"),
        "http://a.org@example.com./de/": ("a.org@example.com.", "/de/", None, "block"),
        "http://a.net:80@example.org/": ("a.net:80@example.org", "/", None, "allow"),
        "http://me@example.net/en/": ("me@example.net", "/en/", "net/", "block"),
        "http://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://both.test": ("both.test", "", "both.test", "block"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("Both.test", None, "allow"),
        ("both.test", "", "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    pages = make_corpus_df(spark, [(None, url) for url in cases] * 2).selectExpr(
        "*", "text AS url"
    )
    result = filter_urls(
        pages,
        make_df(spark, [*URL_RULES, *URL_RULES, *edge_case_rules], SCHEMA),
        block_bytes=block_bytes,
    )
    expected = Counter([(None, *case) for case in cases.values()] * 2)
    assert count_findings(result.drop("url"), "url_filter", *FIELDS) == expected


def test_uses_default_verdict_without_rules(spark):
    result = filter_urls(
        make_df(spark, [("http://a.net/",)], "url string"),
        make_df(spark, [], SCHEMA),
        default="block",
    )
    assert result.first().url_filter.verdict == "block"
