import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm.globs import GlobAutomaton, escape
from tabulon.llm.queries import SITE_POLICY, SPAM_HOST_WORDS, url_filters
from tabulon.llm.url_filter import (
    UrlRule,
    build_host_keyword_rules,
    classify_urls,
    build_site_rules,
)
from tabulon.sources.tables import get_table_path
from tests.llm.samples import assert_passed_through, with_clashing_columns
from tests.support import create_df, get_executed_plan

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    "*?": "[^/]+",
    "\\*": r"\*",
}
PATTERNS = st.tuples(
    st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5),
    st.sampled_from(["", "*", "**"]),
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(PATTERNS, max_size=40),
    st.lists(st.text("aé/*🙂", max_size=7), max_size=20),
)
def test_automaton_finds_first_matching_pattern(patterns, strings):
    suffix_to_regex = {"": "", "*": "[^/]*", "**": ".*"}
    regexes = [
        "".join(map(GLOB_TO_REGEX.get, symbols)) + suffix_to_regex[suffix]
        for symbols, suffix in patterns
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if re.fullmatch(regex, s)), -1)
        for s in strings
    ]
    automaton = GlobAutomaton.compile(
        ["".join(symbols) + suffix for symbols, suffix in patterns]
    )
    assert automaton.first_match(pa.array(strings, pa.string())).tolist() == expected


def test_pattern_can_span_multiple_bitset_words():
    literal = "a*b?\\" * 40
    automaton = GlobAutomaton.compile(["x", f"**{escape(literal)}*"])
    assert len(automaton.start) > 3
    assert automaton.first_match(
        pa.array([f"/a*{literal}!", literal[:-1], "x"])
    ).tolist() == [1, -1, 0]


# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.ORG/en/17?x=/es/": (
        "www.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "https://example.org?a/b": ("example.org", "", None, "allow"),
    "x://org/": ("org", "/", "org/", "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://a.example.net/x.com/de/://y": (
        "a.example.net",
        "/x.com/de/://y",
        None,
        "allow",
    ),
    "http://É.example.com/de/ü\n": ("É.example.com", "/de/ü\n", "com/de/", "block"),
    "http://m.casino-win.example.com/en/": (
        "m.casino-win.example.com",
        "/en/",
        None,
        "block",
    ),
    "http://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/", "allow"),
    "http://alphabets.example.net/a.bets.b": (
        "alphabets.example.net",
        "/a.bets.b",
        None,
        "allow",
    ),
    f"http://example.com/de/{'x' * 20_000}": (
        "example.com",
        f"/de/{'x' * 20_000}",
        "com/de/",
        "block",
    ),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("max_states", [200, 10_000])
def test_edge_case_urls_with_single_or_multiple_automata(spark, max_states):
    pages_df = with_clashing_columns(
        create_df(spark, [(url, "old") for url in CASES] * 2, "url string, host string")
    )
    classified_df = classify_urls(
        pages_df,
        build_site_rules(SITE_POLICY) + build_host_keyword_rules(SPAM_HOST_WORDS),
        max_states=max_states,
    )
    rows = classified_df.collect()
    assert len(rows) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert_passed_through(classified_df)
    assert "Exchange" not in get_executed_plan(classified_df)


def test_host_only_rule_and_default_verdict(spark):
    pages_df = create_df(
        spark, [("a://x.test",), ("a://x.test/p",), ("a://x.tests",)], "url string"
    )
    classified_df = classify_urls(
        pages_df, build_site_rules({"TEST": "allow"}), default="block"
    )
    assert [row.verdict for row in classified_df.collect()] == [
        "allow",
        "allow",
        "block",
    ]
    assert {row.verdict for row in classify_urls(pages_df, []).collect()} == {"allow"}
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "*")


def test_sample_pages(spark, sample_tables):
    rows_by_page_id = {
        row.page_id: row for row in url_filters(spark, sample_tables).collect()
    }
    pages = pq.read_table(
        get_table_path(sample_tables, "pages"), columns=["page_id", "url"]
    ).to_pylist()
    assert len(rows_by_page_id) == len(pages)
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        host, site_parts = host.lower(), {
            site: site.partition("/") for site in SITE_POLICY
        }
        matching_sites = [
            s
            for s, (h, _, p) in site_parts.items()
            if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")
        ]
        rule, row = (
            max(matching_sites, key=len, default=None),
            rows_by_page_id[page["page_id"]],
        )
        spam_keywords = set(re.split("[.-]", host)[:-1]) & set(SPAM_HOST_WORDS)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == SITE_POLICY.get(
            rule, "block" if spam_keywords else "allow"
        )
