"""The wildcard automaton selects the same rule as a regex reference. All URLs are synthetic."""

import random

import pytest

from termselect.llm import queries
from termselect.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from tests.llm import plain, tables


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = tables.create_df(
        spark, list(enumerate(urls)), "page_id BIGINT, url STRING"
    )
    rows = tables.collect_sorted(
        judge_urls(tables.with_conflicting_columns(pages_df), rules, **options)
    )
    assert all(
        tables.preserves_conflicting_columns(row, {"host", "rule"}) for row in rows
    )
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Example.COM/en/a?b/c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com#/en/": ("example.com", "", None, ALLOW),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW),
        "http://net/fr/\nx://y": ("net", "/fr/\nx://y", "net/fr/", BLOCK),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert collect_url_verdicts(spark, cases, queries.URL_RULES) == list(cases.values())


def test_random_wildcard_rules_match_regex_reference(spark):
    rng = random.Random(2)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    rules = [
        UrlRule(
            rng.choice([ALLOW, BLOCK]),
            "a" + random_string("aBé.*?", 4),
            "/" + random_string("ab😀/*?", 5),
        )
        for _ in range(300)
    ]
    urls = [
        f"x://{random_string('aAbé.', 6)}/{random_string('ab😀/', 8)}"
        for _ in range(1500)
    ]
    expected = [plain.evaluate_url_rules(url, rules, BLOCK) for url in urls]
    assert collect_url_verdicts(spark, urls, rules, default=BLOCK) == expected
    assert len({rule for _, _, rule, _ in expected}) > 40


def test_handles_ties_duplicates_and_long_urls(spark):
    rules = [
        UrlRule(ALLOW, "a.b", "/*z"),
        UrlRule(BLOCK, "?.b", "/*z"),
        UrlRule(ALLOW, "b"),
    ]
    urls = ["x://a.b/" + "y" * 30_000 + suffix for suffix in ("z", "z", "")]
    verdicts = [row[2:] for row in collect_url_verdicts(spark, urls, rules * 2)]
    assert verdicts == [("?.b/*z", BLOCK), ("?.b/*z", BLOCK), ("b", ALLOW)]


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []
    assert collect_url_verdicts(spark, ["x://a/b"], []) == [("a", "/b", None, ALLOW)]
    with pytest.raises(ValueError):
        UrlRule("maybe", "com")


def test_url_verdicts_query_matches_reference(spark, data_dir):
    pages = tables.read(data_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *plain.evaluate_url_rules(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert tables.collect_sorted(queries.url_verdicts(spark, data_dir)) == expected
