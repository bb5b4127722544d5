import re

import pytest
from pyspark.sql.functions import col

from facetloom.llm.bloom_cascade import build_cascade, key_digest
from facetloom.llm.url_filter import classify_urls
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support.data import as_tuples, assert_same_rows, create_df

RULES = "host string, path string, verdict string"
PAGES = "page_id bigint, url string"


def brute_force_url_filter(page_id, url, rules) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return page_id, host, path, rule, verdict


def test_bloom_cascade_is_exact_over_universe_and_smaller_than_key_list(spark):
    keys_df = spark.range(200_000).select(
        "id", key_digest(col("id").cast("string")).alias("digest")
    )
    cascade = build_cascade(
        keys_df.where("id % 40 = 0").select("digest"), keys_df.select("digest")
    )
    table = keys_df.toArrow()
    assert (
        cascade.contains(table["digest"].combine_chunks())
        == (table["id"].to_numpy() % 40 == 0)
    ).all()
    assert len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * 5000


@pytest.mark.parametrize("shard_rules", [10_000, 40])
def test_verdicts_match_brute_force(spark, rng, shard_rules):
    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length: int) -> str:
        return ("/" + "".join(rng.choices("/xé", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (generate_host(3), generate_path(4), rng.choice(["allow", "block"]))
        for _ in range(70)
    ]
    urls = [
        f"https://{generate_host(4)}{generate_path(6)}{rng.choice(['', '?x/', '#/x'])}"
        for _ in range(800)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "HTTP://B.A/X",
        "http://É/",
        "x?y://a/://b",
        "http://a:80/",
    ]
    urls.append("http://a/" + "x" * 10**6)
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    classified_df = classify_urls(
        create_df(spark, PAGES, pages),
        create_df(spark, RULES, rules),
        shard_rules=shard_rules,
    )
    assert_same_rows(
        classified_df.drop("url"),
        [brute_force_url_filter(*page, rules) for page in pages],
    )


def test_preserves_page_columns_without_join_or_shuffle(spark):
    rules = [
        ("A.example", None, "block"),
        (None, "/", "allow"),
        ("a.example", "/x", None),
        ("a.exam", "ple/", "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, [(1, "http://a.example/x")]),
        "host",
        "keys",
        "best",
        "row",
    )
    classified_df = classify_urls(pages_df, create_df(spark, RULES, rules))
    assert as_tuples(
        classified_df.select("host", "keys", "best", "rule", "verdict")
    ) == [("a.example", "keys", "best", "a.example", "block")]
    assert "Join" not in get_physical_plan(
        classified_df
    ) and "Exchange" not in get_physical_plan(classified_df)


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            create_df(spark, PAGES, []), create_df(spark, RULES, [("a", "/", "block")])
        ).count()
        == 0
    )
    classified_df = classify_urls(
        create_df(spark, PAGES, [(1, "http://a/")]),
        create_df(spark, RULES, []),
        default="block",
    )
    assert as_tuples(classified_df.select("rule", "verdict")) == [(None, "block")]
