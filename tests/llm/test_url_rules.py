import random

import pytest

from lakescope.llm import queries
from lakescope.llm.url_rules import classify_urls
from lakescope.plans import equivalent_sql
from tests.helpers import assert_same_rows, get_executed_plan, run_sql
from tests.llm.corpus import documents

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_url_parsing_and_rule_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/es/x?q=/en/1#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/123", "example.org", "/EN/123", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://com/de/://org/\nÄ", "com", "/de/://org/\nÄ", "com/de/", "block"),
        (
            "://É.com/de/" + "x" * 100_000,
            "É.com",
            "/de/" + "x" * 100_000,
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    expected = [(i, *case) for i, case in enumerate(cases)] + [
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    pages = documents(spark, [row[:2] for row in expected], PAGES_SCHEMA)
    assert_same_rows(
        classify_urls(pages, documents(spark, queries.URL_RULES, RULES_SCHEMA)),
        expected,
    )


def test_ties_and_incomplete_rules(spark):
    rules = [
        ("a.b", "/", "allow"),
        ("b", "/xy", "block"),
        ("C", None, "allow"),
        ("c", "", "block"),
        ("c", "", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("d", "/", None),
        ("d", "/", "maybe"),
    ]
    pages = documents(
        spark, list(enumerate(["h://a.b/xy", "h://c", "h://d/", None])), PAGES_SCHEMA
    )
    result = classify_urls(pages, documents(spark, rules, RULES_SCHEMA)).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        result,
        [
            (0, "a.b/", "allow"),
            (1, "c", "block"),
            (2, None, "allow"),
            (3, None, "allow"),
        ],
    )


def test_resolves_hash_prefix_collisions(spark):
    rng = random.Random(2)

    def generate_host_and_path():
        labels = rng.choices("abcd", k=rng.randint(1, 4))
        path_chars = rng.choices("xyz/", k=rng.randint(1, 5))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    expected = []
    for i, (host, path) in enumerate(url_parts):
        host_rules = [(h, p, v) for h, p, v in rules if f".{host}".endswith(f".{h}")]
        matches = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in host_rules
            if path.startswith(p)
        ]
        _, _, verdict, rule = max(matches, default=(0, 0, "block", None))
        expected.append((i, rule, verdict))
    pages = documents(
        spark,
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(url_parts)],
        PAGES_SCHEMA,
    )
    result = classify_urls(
        pages, documents(spark, rules, RULES_SCHEMA), default="block", prefix_bytes=1
    )
    assert_same_rows(result.select("page_id", "rule", "verdict"), expected)


@pytest.mark.parametrize(
    ("pages", "rules"), [([], queries.URL_RULES), ([(1, "http://a.org/")], [])]
)
def test_empty_tables(spark, pages, rules):
    result = classify_urls(
        documents(spark, pages, PAGES_SCHEMA), documents(spark, rules, RULES_SCHEMA)
    )
    assert_same_rows(result.select("rule", "verdict"), [(None, "allow")] * len(pages))


def test_url_verdicts_query(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert "Python" not in get_executed_plan(
        result
    ) and "html" not in get_executed_plan(result)
    assert_same_rows(result, run_sql(sample_dir, equivalent_sql(queries.url_verdicts)))
