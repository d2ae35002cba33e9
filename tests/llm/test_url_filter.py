"""Test the URL filter's range join against brute-force rule matching. All URLs used here are synthetic."""

import random

from pyspark.sql import functions as F

from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    make_pages_table,
    fetch_sql_rows,
    read_stored_rows,
)
from tickgauge.llm import definitions, queries, url_filter


def run_url_filter(spark, pages, rules, default="allow"):
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages_df = make_df(spark, make_pages_table((*page, None) for page in pages))
    return to_sorted_tuples(url_filter.evaluate_urls(pages_df, rules_df, default))


def run_reference_filter(pages, rules, default="allow"):
    matches = (
        (page_id, *brute_force.match_url_rule(url, rules)) for page_id, url in pages
    )
    return [(*row, verdict or default) for *row, verdict in matches]


def test_query_applies_longest_matching_rule(spark, sample_feed):
    expected = run_reference_filter(
        read_stored_rows(sample_feed, "pages", "page_id", "url"), queries.URL_RULES
    )
    assert to_sorted_tuples(queries.url_verdicts(spark, sample_feed)) == expected
    assert fetch_sql_rows(definitions.URL_VERDICTS, sample_feed) == expected


def test_handles_nested_rules_spanning_range_partitions(spark):
    rng = random.Random(2)

    def generate_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(["/", *rng.choices(["a", "/", "é", "~"], k=rng.randint(0, 4))])[
            : rng.choice([0, 9, 9, 9])
        ]

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [
        (
            n,
            f"x://{generate_host().replace('b', 'B')}{generate_path()}{rng.choice(['', '?/a', '#/a'])}",
        )
        for n in range(2000)
    ]
    assert run_url_filter(spark, pages, rules, "review") == run_reference_filter(
        pages, rules, "review"
    )


def test_handles_edge_case_urls_and_noncanonical_hosts(spark):
    edge_case_urls = [
        None,
        "",
        "net/es/",
        "://",
        "http://a.com",
        "http://notnet/es/",
        "http://a.net?/es/",
        "u?to=x://b.NET/fr/",
    ]
    edge_case_urls += [
        "http://" + "a." * 50_000 + "net/es/" + "b" * 100_000,
        "http://.net/es/\n",
        "http://a.net/ES/",
    ]
    pages = [(None, "http://example.com/en/"), *enumerate(edge_case_urls)]
    noncanonical_pages = [(20, "http://a.net:8080/es/"), (21, "http://me@a.net./fr/x")]
    rules = [
        *queries.URL_RULES,
        (None, "/", "block"),
        ("", None, "block"),
        ("com", None, None),
    ]
    assert run_url_filter(spark, [*pages, *noncanonical_pages, pages[0]], rules) == [
        *run_reference_filter(pages, queries.URL_RULES),
        (20, "a.net:8080", "/es/", None, "block"),
        (21, "me@a.net.", "/fr/x", None, "block"),
    ]
    assert {row[-1] for row in run_url_filter(spark, pages, [], "block")} == {"block"}


def test_hot_url_is_distributed_across_range_partitions(spark):
    urls_df = spark.range(4000).selectExpr(
        "id AS page_id", "'hot' AS host", "'/' AS path"
    )
    points_df = url_filter._build_lookup_points(urls_df, 1).withColumn(
        "rule", F.lit(None)
    )
    assert (
        url_filter._assign_range_partitions(points_df)
        .groupBy("range")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )
