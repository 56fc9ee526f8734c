"""Test URL filtering against hand-computed verdicts and a brute-force scan of all rules."""

from random import Random

import pytest

from pagetide.llm import queries
from pagetide.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import run_sql, add_conflicting_columns
from tests.samples import make_df

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"

# Synthetic URLs with their expected host, path, rule and verdict under the crawl policy.
CASES = [
    (
        "ftp://WWW.Example.com/en/1?a=/b",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/#x",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/es/://É.com/", "net", "/es/://É.com/", "net/es/", "block"),
    ("http://É.net/de/\n", "É.net", "/de/\n", None, "allow"),
    ("http://me@a.net.:80//fr/1", "me@a.net.:80", "//fr/1", None, "block"),
    ("a.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_returns_expected_verdicts_with_null_and_duplicate_ids(spark):
    host, path = "a." * 50_000 + "net", "/es" * 50_000
    cases = [*CASES, *CASES, (f"http://{host}{path}", host, path, "net/es/", "block")]
    pages_df = add_conflicting_columns(
        make_df(spark, [(n % 2 or None, c[0]) for n, c in enumerate(cases)], PAGES)
    )
    rules_df = make_df(
        spark, [*queries.URL_RULES * 2, (None, "/", "block"), ("com", "", None)], RULES
    )
    result_df = apply_url_rules(pages_df, rules_df)
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)


@pytest.mark.parametrize("lists", ["small", "too large to broadcast"])
def test_hash_prefix_collisions_do_not_affect_verdicts(spark, request, lists):
    if lists != "small":
        request.getfixturevalue("nothing_fits_a_broadcast")
    rng = Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "cc"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices(["x", "y", "x/"], k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "unlisted",
            )
        )

    pages_df = make_df(
        spark, [(n, "http://" + "".join(url)) for n, url in enumerate(urls)], PAGES
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, rules, RULES), "unlisted", prefix_bytes=1
    )
    assert_same_rows(result_df.select("page_id", "rule", "verdict"), expected)


def test_handles_empty_tables(spark):
    rules_df = make_df(spark, queries.URL_RULES, RULES)
    assert collect_rows(apply_url_rules(make_df(spark, [], PAGES), rules_df)) == []
    result_df = apply_url_rules(
        make_df(spark, [(1, "a://b/c")], PAGES), make_df(spark, [], RULES)
    )
    assert collect_rows(result_df) == [(1, "a://b/c", "b", "/c", None, "allow")]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.URL_VERDICTS_SQL, data_dir)
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)
