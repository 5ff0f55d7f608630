"""Test URL rules against SQL, hand-computed cases and a brute-force reference. All URLs are synthetic."""

import itertools
import random

from caskline.llm import queries
from caskline.llm.statements import URL_VERDICTS_SQL
from caskline.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from tests.llm.support import assert_matches_sql, table, with_conflicting_columns
from tests.support import assert_same_rows


def create_urls_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def test_url_verdicts_match_sql_on_sample(spark, sample):
    assert_matches_sql(
        queries.url_verdicts(spark, sample), sample, "pages", URL_VERDICTS_SQL
    )


def test_classifies_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/" + "x/" * 20_000
    expected = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.net/de/", "", "", None, ALLOW),
        ("http://a.net", "a.net", "", None, ALLOW),
        ("http://a.net?to=/x", "a.net", "", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("://net/\nx", "net", "/\nx", "net/", BLOCK),
        (
            "HTTP://WWW.Example.NET/en/#x",
            "www.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://Éexample.net/en/", "Éexample.net", "/en/", "net/", BLOCK),
        ("http://example.com/de", "example.com", "/de", None, ALLOW),
        (
            "x://example.org/fr/?u=http://a.net/",
            "example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/", BLOCK),
        *[("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", BLOCK)]
        * 2,
    ]
    urls_df = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected]), "host", "winner", "prefix"
    )
    classified_df = classify_urls(urls_df, create_rules_df(spark, queries.URL_RULES))
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect(),
        expected,
    )
    assert (
        classified_df.columns == [*urls_df.columns, "path", "rule", "verdict"]
        and classified_df.first().winner == "own winner"
    )


def test_many_rules_with_hash_prefix_collisions_and_host_skew(spark, as_if_large):
    rng = random.Random(3)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product(["a", "ba", "c"], repeat=count)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for count in range(4)
            for chars in itertools.product("xy/", repeat=count)
        ),
    ]
    rules = [
        (rng.choice([ALLOW, BLOCK]), rng.choice(hosts), rng.choice(paths))
        for _ in range(400)
    ]
    host_path_pairs = [
        (rng.choice([*hosts, *["c.a"] * 30]), rng.choice(paths)) for _ in range(600)
    ]

    def classify_brute_force(host, path):
        matching_rules = [
            (
                len(rule_host + rule_path),
                verdict == BLOCK,
                len(rule_host),
                rule_host + rule_path,
                verdict,
            )
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return host, path, *max(matching_rules, default=(None, BLOCK))[-2:]

    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        (ALLOW, None, "/"),
        (ALLOW, "", ""),
    ]
    rules_df = table(
        spark, rules + invalid_rules, "verdict string, host string, path string"
    )
    classified_df = classify_urls(
        create_urls_df(
            spark, [f"http://{host}{path}" for host, path in host_path_pairs]
        ),
        rules_df,
        BLOCK,
        1,
    )
    assert_same_rows(
        classified_df.drop("url").collect(),
        list(itertools.starmap(classify_brute_force, host_path_pairs)),
    )


def test_handles_empty_urls_or_rules(spark):
    assert (
        classify_urls(
            create_urls_df(spark, []), create_rules_df(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            create_urls_df(spark, ["http://a.net/"]), create_rules_df(spark, [])
        )
        .first()
        .verdict
        == ALLOW
    )
