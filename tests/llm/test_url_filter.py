"""Tests for URL filtering rules and the underlying prefix join."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ludolens.llm import jobs, jobs_sql
from ludolens.llm.prefix_join import join_prefixes
from ludolens.llm.url_filter import apply_url_rules
from tests.llm.corpus import (
    assert_equals_sql,
    count_row_occurrences,
    with_conflicting_columns,
)
from tests.support import create_dataframe


def run_url_filter(spark, pages, rules, **options):
    rules = create_dataframe(
        spark, "host string, path string, verdict string", list(rules)
    )
    return apply_url_rules(
        with_conflicting_columns(
            create_dataframe(spark, "page_id long, url string", pages)
        ),
        rules,
        **options,
    )


def test_host_and_path_matching_handles_edge_case_urls(spark):
    long_path = "/es/" + "x" * 100_000
    expected = {
        "https://Blog.EXAMPLE.org/es/A?b=/#c": (
            "blog.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "block"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "block"),
        "http://a.com/fr/?to=http://b.com/de/": ("a.com", "/fr/", "com/fr/", "allow"),
        "://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = [(page_id, url) for url in expected for page_id in (1, 1, None)]
    result_df = run_url_filter(spark, pages, jobs.URL_RULES, default="block")
    assert count_row_occurrences(result_df) == Counter(
        (page_id, *expected[url]) for page_id, url in pages
    )


def test_tie_breaking_and_invalid_rules(spark):
    rules = [
        ("a.net", "/", "allow"),
        ("net", "/xy", "block"),
        ("B.net", None, "allow"),
        ("b.net", "", "block"),
    ]
    rules += [(None, "/", "block"), ("", "", "block"), ("c.net", "/", None)]
    result_df = run_url_filter(
        spark,
        [(1, "x://a.net/xy"), (2, "x://b.net"), (3, "x://c.net/"), (4, None)],
        rules,
    )
    assert set(count_row_occurrences(result_df, "page_id", "rule", "verdict")) == {
        (1, "a.net/", "allow"),
        (2, "b.net", "block"),
        (3, None, "allow"),
        (4, None, "allow"),
    }
    with pytest.raises(Exception, match="must be allow or block"):
        run_url_filter(spark, [], [("net", "/", "maybe")])


def test_nested_rules_match_brute_force(spark, like_a_cluster):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/é", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [generate_host_and_path() for _ in range(1500)]

    def find_longest_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_rule), rules[longest_rule])
            if longest_rule
            else (None, "allow")
        )

    pages = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    result_df = run_url_filter(
        spark, pages, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    assert count_row_occurrences(result_df, "page_id", "rule", "verdict") == Counter(
        (page_id, *find_longest_match(*url)) for page_id, url in enumerate(urls)
    )


def test_skewed_key_is_split_across_partitions(spark, like_a_cluster):
    probes_df = spark.range(4000).select(
        F.lit("hot key").alias("key"), F.col("id").alias("row")
    )
    prefixes_df = create_dataframe(
        spark,
        "key string, value int",
        [("h", 1), ("hot key", 2), ("hot keys", 3), ("", 0)],
    )
    joined_rows = (
        join_prefixes(probes_df, prefixes_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.matches for row in joined_rows] == [[0, 1, 2]] * 4000
    assert max(Counter(row.task for row in joined_rows).values()) < 1600


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], jobs.URL_RULES).count() == 0
    assert list(
        count_row_occurrences(run_url_filter(spark, [(1, "http://a.org/")], []))
    ) == [(1, "a.org", "/", None, "allow")]


def test_url_filter_job_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        jobs.filter_urls(spark, sample_dir), jobs_sql.FILTER_URLS, sample_dir
    )
