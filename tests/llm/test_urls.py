"""Tests for URL filtering against a brute-force check of every rule on every URL."""

from __future__ import annotations

import re

from barsignals import runtime
from barsignals.llm import queries, urls
from tests.llm.corpora import sort_rows, make_documents_df, read_table_rows

PAGE_SCHEMA = "page_id long, url string"


def brute_force_url_verdicts(rows, rules):
    for page_id, url in rows:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, rest = host_and_path.partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        yield page_id, host, path, best_rule and best_rule[0] + best_rule[1], (
            best_rule[2] if best_rule else "allow"
        )


def judged(spark, rows, rules, **options):
    rules_df = runtime.create_local_df(spark, rules, urls.RULE_SCHEMA)
    return urls.apply_url_rules(
        make_documents_df(spark, rows, PAGE_SCHEMA), rules_df, **options
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/5?a=/en/1": ("example.org/es/", "block"),
        "http://example.org/en/19": ("example.org/en/1", "block"),
        "http://example.org/ES/5": ("org/", "allow"),
        "http://badexample.org/es/5": ("org/", "allow"),
        "http://example.org": (None, "allow"),
        "http://example.org?/es/": (None, "allow"),
        "http://example.org:80/es/": (None, "allow"),
        "http://example.org.net/es/": (None, "allow"),
        "x://com/de/\n#://org/": ("com/de/", "block"),
        "http://É..com/de/": ("com/de/", "block"),
        "example.org/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [
        *enumerate(cases),
        (0, next(iter(cases))),
        (None, "http://" + "a." * 5000 + "com/de/" + "x" * 100_000),
    ]
    results = judged(spark, rows, queries.URL_RULES).collect()
    assert sort_rows(results) == sort_rows(
        brute_force_url_verdicts(rows, queries.URL_RULES)
    )
    assert {row.page_id: row[3:] for row in results if row.page_id is not None} == dict(
        enumerate(cases.values())
    )


def test_full_digests_reject_hash_prefix_false_positives(scaled_spark):
    rules = [(f"h{n}.net", f"/{n % 7}", ("allow", "block")[n % 2]) for n in range(400)]
    rules += [("net", "/", "allow"), ("net", "/", "block"), ("net", "/3/ab", "allow")]
    rows = [(n, f"http://w.h{n % 500}.net/{n % 5}/abc") for n in range(1000)]
    assert sort_rows(judged(scaled_spark, rows, rules, prefix_bytes=1)) == sort_rows(
        brute_force_url_verdicts(rows, rules)
    )


def test_handles_empty_tables_and_rules_with_nulls(spark):
    rows = [(1, "http://a.b"), (2, "http://c/")]
    rules = [("B", None, "allow"), (None, "/", "allow"), ("c", "/", None)]
    assert judged(spark, [], rules).collect() == []
    assert (
        sort_rows(judged(spark, rows, []).select("rule", "verdict"))
        == [(None, "allow")] * 2
    )
    assert sort_rows(
        judged(spark, rows, rules, default="block").select("page_id", "verdict")
    ) == [(1, "allow"), (2, "block")]


def test_url_verdicts_query_matches_brute_force(spark, data_dir):
    expected = sort_rows(
        brute_force_url_verdicts(
            read_table_rows(data_dir, "pages", "page_id", "url"), queries.URL_RULES
        )
    )
    assert sort_rows(queries.url_verdicts(spark, data_dir)) == expected
