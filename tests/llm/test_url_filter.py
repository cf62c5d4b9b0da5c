"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import itertools
import re

import pytest

from tests.builders import frame
from tests.compare import assert_rows_equal
from tests.llm.corpus import lower_ascii
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.url_filter import apply_url_rules, create_rules_df

RULES = [
    *URL_RULES,
    ("block", "a.net", ""),
    ("allow", "a.net", "/es/pa"),
    ("allow", "b.net", "/e"),
    ("allow", "example.com", "/en/"),
    *[("block", f"site{i}.org", "/") for i in range(600)],
]

HOSTS = [
    "com",
    "example.com",
    "WWW.Example.com",
    "x.www.example.com",
    "notexample.com",
    "É.com",
]
HOSTS += [
    "a.net",
    "b.net",
    "site7.org",
    "example.com:80",
    "example.com.",
    "telecom",
    ".com",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/es/page?x=/fr/",
    "?/en/",
    "/fr/#a\n",
    "//en/",
    "/e://b",
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [None, "", "example.com/en/", f"://{'a.' * 5_000}net/es{'/a' * 5_000}"]


def pages(spark, rows):
    extended_rows = [(*row, "clash", 1) for row in rows]
    return frame(spark, "page_id long, url string, host string, row int", extended_rows)


def reference_verdict(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    raw_host, slash, path_suffix = host_and_path.partition("/")
    host = lower_ascii(raw_host)
    path = slash + path_suffix
    matching_rules = [
        (
            len(domain + path_prefix),
            verdict == "block",
            len(domain),
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [4, 1])
@pytest.mark.usefixtures("at_both_sizes")
def test_applies_longest_matching_rule_despite_prefix_collisions(spark, prefix_bytes):
    rows = [*enumerate(URLS), *[(None, URLS[13])] * 2, *[(1, URLS[1])] * 60]
    verdicts_df = apply_url_rules(
        pages(spark, rows), create_rules_df(spark, RULES), prefix_bytes=prefix_bytes
    )
    assert_rows_equal(
        verdicts_df, [(page_id, *reference_verdict(url), url) for page_id, url in rows]
    )


def test_bare_hosts_strips_port_userinfo_and_trailing_dot(spark):
    hosts = ["example.com:80", "www.x@example.com", "example.com."]
    pages_df = pages(spark, [(1, f"http://{host}/en/") for host in hosts])
    verdicts_df = apply_url_rules(
        pages_df, create_rules_df(spark, URL_RULES), bare_hosts=True
    )
    assert_rows_equal(
        verdicts_df.select("host", "verdict"), [("example.com", "block")] * 3
    )


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    verdicts_df = apply_url_rules(
        pages(spark, [(1, "http://a/")]), create_rules_df(spark, []), default="block"
    )
    assert_rows_equal(verdicts_df.select("rule", "verdict"), [(None, "block")])
    assert_rows_equal(
        apply_url_rules(pages(spark, []), create_rules_df(spark, URL_RULES)), []
    )


def test_rejects_malformed_rules(spark):
    rules = [
        ("deny", "a", "/"),
        ("block", None, "/"),
        ("block", "a/b", "/"),
        ("block", "a", "b"),
    ]
    with pytest.raises(ValueError, match="4 URL rules"):
        apply_url_rules(pages(spark, []), create_rules_df(spark, rules))
