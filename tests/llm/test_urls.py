"""Test URL rules on known cases and the classifier on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from pulsemart.llm.queries import URL_RULES
from pulsemart.llm.rows import alias_columns
from pulsemart.llm.urls import UrlClassifier, classify_urls, lexical_features, url_parts
from tests.llm.corpus import SYLLABLES, assert_columns_preserved

LABELLED_URLS_SCHEMA = "url string, blocked boolean"

# Expected (host, path, rule, verdict) for each URL when the classifier allows everything.
EXPECTED_URL_DECISIONS = {
    "http://a.COM/x?y=/z": ("a.com", "/x", "com/", "allow"),
    "https://É.Example.com/en/1#top": (
        "É.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "ftp://net/es/a\nb://c": ("net", "/es/a\nb://c", "net/es/", "block"),
    "https://a.net/es": ("a.net", "/es", None, "allow"),
    "https://a.com?q=/": ("a.com", "", None, "allow"),
    "https://a.com:80/": ("a.com:80", "/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate benign URLs and three kinds of blocked ones: random hosts, trackers and a suspicious TLD."""
    rng = random.Random(seed)
    examples = []
    for kind in rng.choices(range(6), k=count):
        name, page = (
            "".join(rng.choices(SYLLABLES[:12], k=rng.randint(2, 6))) for _ in "ab"
        )
        host = f"{rng.getrandbits(48):x}" if kind == 0 else name
        query = "&".join(
            f"{key}=1" for key in "abcdef"[: 6 if kind == 1 else rng.randrange(3)]
        )
        tld = "top" if kind == 2 else rng.choice(["org", "edu", "dev"])
        examples.append((f"https://{host}.{tld}/{page}?{query}", kind < 3))
    return examples


def test_longest_matching_rule_takes_precedence(spark):
    pages = spark.createDataFrame(
        [(url,) for url in EXPECTED_URL_DECISIONS], "url string"
    )
    classified_df = classify_urls(
        pages,
        URL_RULES,
        UrlClassifier.fit(spark.createDataFrame([], LABELLED_URLS_SCHEMA)),
    )
    assert {
        row.url: row[1:5] for row in classified_df.collect()
    } == EXPECTED_URL_DECISIONS


def test_lexical_features_match_expected_values(spark):
    urls = spark.createDataFrame([("x://aab-.1cd/p/%20?k=1&l#m&n",)], "url string")
    row = (
        urls.select(*alias_columns(url_parts()))
        .select(*alias_columns(lexical_features()))
        .first()
    )
    assert (row.length, row.host_depth, row.path_depth, row.n_parameters) == (
        28,
        2,
        2,
        2,
    )
    assert (row.digit_ratio, row.host_hyphens, row.n_escapes) == (4 / 28, 1, 1)
    assert row.host_entropy == pytest.approx(2.75)


@pytest.fixture(scope="module")
def classifier(spark) -> UrlClassifier:
    noisy_examples = [
        (url, blocked != (i % 40 == 0))
        for i, (url, blocked) in enumerate(generate_labelled_urls(0, 3000))
    ]
    labelled_df = spark.createDataFrame(
        [*noisy_examples, *noisy_examples[:9], (None, True), ("", None)],
        LABELLED_URLS_SCHEMA,
    )
    return UrlClassifier.fit(labelled_df, max_urls=2000)


def test_classifier_accuracy_on_held_out_urls(spark, classifier):
    classified_df = classify_urls(
        spark.createDataFrame(generate_labelled_urls(1, 1000), LABELLED_URLS_SCHEMA),
        [],
        classifier,
    )
    assert (
        classified_df.where((col("verdict") == "block") == col("blocked")).count() > 970
    )


def test_single_class_training_set_gives_constant_predictions(spark):
    labelled_df = spark.createDataFrame(
        [("http://a.org/", True), ("http://a.org/", False)], LABELLED_URLS_SCHEMA
    )
    classified_df = classify_urls(
        labelled_df, URL_RULES, UrlClassifier.fit(labelled_df)
    )
    assert [row.verdict for row in classified_df.collect()] == ["block", "block"]


def test_handles_edge_case_pages(odd_pages, classifier):
    classified_df = classify_urls(odd_pages, URL_RULES, classifier)
    assert_columns_preserved(
        classified_df, odd_pages, ["host", "path", "rule", "verdict", "block_score"]
    )
    rows = classified_df.collect()
    assert [row.host for row in rows] == [
        "example.com",
        "example.com",
        "",
        "",
        "long.net",
    ]
    assert all(
        row.verdict in ("allow", "block") and 0 < row.block_score < 1 for row in rows
    )
    assert classify_urls(odd_pages.limit(0), URL_RULES, classifier).collect() == []
