import random

import pytest

from forecourt.definitions import render_sql_definition
from forecourt.llm.queries import URL_RULES, url_verdicts
from forecourt.llm.urls import RULE_COLUMNS, apply_url_rules
from forecourt.runtime.frames import create_local_df
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows

# Synthetic test cases: (url, host, path, rule, verdict).
URL_CASES = [
    (
        "https://A.Example.ORG/es/x?q=/1#f",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
    ("http://É.com/de", "É.com", "/de", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    (
        "http://x.net/a://example.org/es/",
        "x.net",
        "/a://example.org/es/",
        None,
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def evaluate_urls(spark, urls, rules, **options):
    pages_df = with_clashing_columns(create_local_df(spark, zip(urls), "url string"))
    result_df = apply_url_rules(
        pages_df, create_local_df(spark, rules, RULE_COLUMNS), **options
    )
    return result_df.select("url", "host", "path", "rule", "verdict")


def test_url_verdicts_match_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        url_verdicts(spark, data_dir), render_sql_definition("url_verdicts"), data_dir
    )


def test_verdicts_for_example_duplicate_and_long_urls(spark, any_scale):
    host, path = "a." * 5000 + "com", "/de/" * 5000
    expected = [
        *URL_CASES,
        *URL_CASES,
        (f"ftp://{host}{path}", host, path, "com/de/", "block"),
    ]
    assert_same_rows(
        evaluate_urls(spark, [row[0] for row in expected], URL_RULES), expected
    )


def test_url_variants_are_blocked_after_canonicalization(spark):
    # The username and password are fake test credentials.
    url_variants = {
        "https://example.org:443/es/": "/es/",
        "http://me:testonly@Example.org./es/a+b": "/es/a+b",
        "http://%45xample.org/%65s/100%": "/es/100%",
        "http://example.org//fr/../../es/./x/..": "/es/",
    }
    rules = [*URL_RULES, ("x.net", "/%C3%A9", "block")]
    assert (
        evaluate_urls(spark, url_variants, rules).filter("verdict = 'block'").isEmpty()
    )
    expected = [
        *(
            (url, "example.org", path, "example.org/es/", "block")
            for url, path in url_variants.items()
        ),
        ("http://example.org/es/../fr", "example.org", "/fr", "org/", "allow"),
        ("http://example.org", "example.org", "/", "org/", "allow"),
        ("http://example.org@x.net/é", "x.net", "/é", "x.net/é", "block"),
        ("http://[::1]:80/es/", "[::1]", "/es/", None, "allow"),
        *URL_CASES[-3:],
    ]
    assert_same_rows(
        evaluate_urls(spark, [row[0] for row in expected], rules, canonical=True),
        expected,
    )


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    rng = random.Random(2)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "d"], k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    expected = []
    for host, path in (random_host_and_path() for _ in range(500)):
        matching_rules = [
            (
                len(domain + path_prefix),
                verdict == "block",
                len(domain),
                domain + path_prefix,
                verdict,
            )
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        decision = max(matching_rules, default=(None, "block"))[-2:]
        expected.append((f"http://{host}{path}", host, path, *decision))
    result_df = evaluate_urls(
        spark, [row[0] for row in expected], rules, default="block", prefix_bytes=1
    )
    assert_same_rows(result_df, expected)


def test_rule_edge_cases_and_empty_inputs(spark):
    rules = [("X.org", None, "block"), (None, "/", "block")]
    blocked = ("http://x.org", "x.org", "", "x.org", "block")
    assert_same_rows(
        evaluate_urls(spark, [blocked[0], None], rules), [blocked, URL_CASES[-1]]
    )
    assert_same_rows(evaluate_urls(spark, [None], []), URL_CASES[-1:])
    assert_same_rows(evaluate_urls(spark, [], rules), [])
    with pytest.raises(Exception, match="must be allow or block"):
        evaluate_urls(spark, [], [("org", "/", None)])
