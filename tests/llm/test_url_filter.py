"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import get_executed_plan, lower, with_conflicting_columns
from tests.support import assert_same_rows
from threadtone.llm.queries import URL_RULES
from threadtone.llm.url_filter import RULES_PER_SLOT, classify_urls
from threadtone.runtime import create_inline_table


def run_url_filter(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_inline_table(spark, pages, "page_id long, url string")
    )
    rules = create_inline_table(
        spark, rules, "host string, path string, verdict string"
    )
    return classify_urls(
        pages.repartition(3), with_conflicting_columns(rules), **options
    )


def reference_url_filter(page_id, url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = lower(host_and_path.split("/")[0])
    path = host_and_path[len(host) :]
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_parses_and_classifies_example_urls(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example-x.com/en/": ("example-x.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/\n://com/": ("net", "/fr/\n://com/", "net/fr/", "block"),
        "http://É.net?/es/": ("É.net", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = sorted(run_url_filter(spark, enumerate(expected), URL_RULES).collect())
    assert [row[1:] for row in rows] == list(expected.values())


@pytest.mark.parametrize("rules_per_slot", [0, 3, RULES_PER_SLOT])
def test_nested_rules_apply_across_range_boundaries(spark, many_tasks, rules_per_slot):
    rng = random.Random(0)

    def generate_host(max_depth):
        return ".".join(
            rng.choices(["a", "b", "a-b", "ab", "é", ""], k=rng.randint(1, max_depth))
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/y/"], k=rng.randrange(3)))

    rules = [
        (generate_host(3), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [f"http://{generate_host(5)}{generate_path()}" for _ in range(2000)]
    urls += [f"http://b.a{generate_path()}" for _ in range(2000)] + [
        "http://" + "a." * 50_000 + "b/x"
    ]
    pages = [*enumerate(urls), (None, urls[0]), (0, urls[0])]
    result_df = run_url_filter(spark, pages, rules, rules_per_slot=rules_per_slot)
    assert_same_rows(
        result_df.collect(), [reference_url_filter(*page, rules) for page in pages]
    )
    assert not re.search("Join|Python|Arrow", get_executed_plan(result_df))


def test_handles_rules_and_urls_skewed_to_one_host(spark):
    n_rules = 100_000
    rules_df = spark.range(n_rules).selectExpr(
        "'blogs.test' AS host",
        "'/' || id AS path",
        "if(id % 2 = 0, 'allow', 'block') AS verdict",
    )
    pages_df = spark.range(3 * n_rules).selectExpr(
        "id AS page_id", "'x://m.blogs.test/' || id AS url"
    )
    longest_match = f"if(page_id < {n_rules}, page_id, page_id DIV 10)"
    is_correct = f"rule = 'blogs.test/' || {longest_match} AND (verdict = 'allow') = ({longest_match} % 2 = 0)"
    counts = (
        classify_urls(pages_df, rules_df)
        .selectExpr("count(*)", f"count_if({is_correct})")
        .first()
    )
    assert counts == (3 * n_rules, 3 * n_rules)


def test_tie_breaking_and_incomplete_rules(spark):
    rules = [("A.test", None, "allow"), ("a.test", "", "block"), (None, "/", "x")]
    rules += [("test", "/", None), ("b.test", "/", "allow"), ("test", "/xy", "block")]
    pages = enumerate(["http://a.test", "http://b.test/xy", "http://c.test/"])
    verdicts_df = run_url_filter(spark, pages, rules, default="review").select(
        "page_id", "verdict"
    )
    assert sorted(verdicts_df.collect()) == [(0, "block"), (1, "allow"), (2, "review")]


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert run_url_filter(spark, [(1, "http://a/")], []).collect() == [
        (1, "a", "/", None, "allow")
    ]
