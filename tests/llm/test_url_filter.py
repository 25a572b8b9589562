"""Test URL filter verdicts against brute-force matching of every rule on every URL."""

import random
from collections import Counter

import pytest

from tallystick.llm import queries, queries_sql, url_filter
from tests.llm.corpus import (
    count_rows,
    count_sql_rows,
    capture_plans,
    uses_python_execution,
    table,
)

COLUMNS = ["page_id", "host", "path", "rule", "verdict"]

# These URLs are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://example.com?next=/en/",
    "http://example.com/en",
    "http://example.com/EN/",
    "HTTP://WWW.Example.COM/en/a#b?c",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com./en/",
    "http://example.com:80/en/",
    "http://.com/",
    "http://ÉX.net/fr/\U0010ffff",
    "http://x.net/es/\n",
    "http://x.org/?u=http://example.com/en/",
    "http://" + "a." * 20_000 + "net/fr/" + "b" * 200_000,
]


def judged(spark, urls, rules=queries.URL_RULES, **options):
    return url_filter.apply_url_rules(
        table(spark, urls, "page_id", "url"),
        url_filter.create_rules_df(spark, rules),
        **options,
    )


def test_sample_pages(spark, sample_dir):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    assert count_rows(queries.url_verdicts(spark, sample_dir)) == count_sql_rows(
        queries_sql.URL_VERDICTS, pages=pages_df
    )


def test_edge_case_rows(each_session):
    urls = [*enumerate(EDGE_CASE_URLS), (None, "http://x.net/es/")]
    pages_df = table(each_session, urls, "page_id", "url").select("page_id", "url")
    expected = count_sql_rows(queries_sql.URL_VERDICTS, pages=pages_df)
    result_df = judged(each_session, urls + urls)
    assert count_rows(result_df, *COLUMNS) == expected + expected
    assert set(count_rows(result_df, "row", "key")) == {("row", "key")}


def test_deeply_nested_rules_across_partitions(each_session):
    rng = random.Random(2)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 5))
        for _ in range(150)
    ]
    url_parts = [generate_host_and_path(4, 7) for _ in range(1500)] + [
        ("a.b", "/ab")
    ] * 700
    expected = Counter()
    for page_id, (host, path) in enumerate(url_parts):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for verdict, h, p in host_rules
            if path.startswith(p)
        ]
        expected[
            page_id, host, path, *max(matches, default=(0, 0, None, "block"))[2:]
        ] += 1
    urls = [(n, f"https://{host}{path}") for n, (host, path) in enumerate(url_parts)]
    assert (
        count_rows(judged(each_session, urls, rules, default="block"), *COLUMNS)
        == expected
    )


def test_empty_tables_and_incomplete_rules(spark):
    assert judged(spark, []).isEmpty()
    urls = [(1, "http://a.org"), (2, None)]
    assert count_rows(judged(spark, urls, []), "rule", "verdict") == Counter(
        [(None, "allow")] * 2
    )
    rules = [("block", None, "/"), ("block", "", ""), ("block", "ORG", None)]
    assert count_rows(judged(spark, urls, rules), "rule", "verdict") == Counter(
        [("org", "block"), (None, "allow")]
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="a verdict is allow or block"):
        judged(spark, [], [("deny", "org", "/")])


def test_uses_no_python_udfs(spark):
    plans = capture_plans(
        spark, lambda: judged(spark, [(1, "http://a.com/")]).collect()
    )
    assert (
        "rangepartitioning" in plans
        and "NestedLoop" not in plans
        and not uses_python_execution(plans)
    )
