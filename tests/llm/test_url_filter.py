"""URL rules take precedence, and the tree-based classifier handles unseen URLs."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.jobs import URL_RULES, judge_page_urls
from riskloom.llm.url_filter import (
    UrlClassifier,
    apply_rules,
    classify_urls,
    lexical_features,
    weak_labels,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text
from tests.support import assert_same_rows, make_dataframe, get_physical_plan


def make_pages(spark, urls):
    return make_dataframe(spark, "page_id long, url string", enumerate(urls))


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate synthetic labelled URLs. Bad URLs have a random host, many query parameters, or a bad TLD."""
    rng, urls = random.Random(seed), []
    for n in range(count):
        site, page = generate_text(seed * count + n, 2).lower().strip(".").split()
        random_host = "".join(
            rng.choices(string.ascii_lowercase + string.digits * 2, k=18)
        )
        good_url = f"https://www.{site}.{rng.choice(['example', 'test'])}/{page}{rng.choice(['', '?p=1'])}"
        bad_urls = [
            f"https://{random_host}.test/{page}",
            f"{good_url}?a=1&b=2&c=3&d=4",
            f"https://www.{site}.invalid/{page}",
        ]
        urls.append((rng.choice(bad_urls), 1) if n % 3 == 0 else (good_url, 0))
    return urls


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.COM/en/x?q=1#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, None),
        "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())]
    assert_same_rows(
        apply_rules(make_pages(spark, cases), URL_RULES).drop("url"), expected
    )


def test_lexical_features(spark):
    def entropy(text: str) -> float:
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    url = "https://a-1.example.org/x//y2?k=1&&m=22#a&b"
    features_df = (
        apply_rules(make_pages(spark, [url, ""]), [])
        .orderBy("page_id")
        .select(*lexical_features().values())
    )
    url_features, empty_url_features = features_df.collect()
    expected = (
        43,
        15,
        6,
        9,
        3,
        2,
        1,
        5 / 43,
        1 / 15,
        entropy(url),
        entropy("a-1.example.org"),
        2,
    )
    assert tuple(url_features) == pytest.approx(expected) and set(
        empty_url_features
    ) == {0}


def test_classifies_unseen_urls_without_python_udfs(spark):
    train_df = make_dataframe(
        spark,
        "url string, label int",
        [*make_labelled_urls(1, 900), (None, 1), ("x", None)],
    )
    classifier = UrlClassifier.fit(train_df, trees=8, max_examples=600)
    urls, labels = zip(*make_labelled_urls(2, 300))
    classified_df = classify_urls(
        make_pages(spark, urls).repartition(2), [], classifier
    )
    predictions = [
        row.verdict == "block" for row in classified_df.orderBy("page_id").collect()
    ]
    assert sum(
        prediction == label for prediction, label in zip(predictions, labels)
    ) >= 0.97 * len(labels)
    assert "Python" not in get_physical_plan(
        classified_df
    ) and "UDF" not in get_physical_plan(classified_df)


def test_classifier_trained_from_rules_handles_edge_case_rows(spark):
    rule_matched_urls = [
        f"https://s{n}.{'com' if n % 2 else 'net'}/es/{n}" for n in range(40)
    ]
    edge_case_urls = [
        None,
        "",
        "https://x.org/" + "a1/" * 50_000,
        "https://s1.net/de/1",
        "https://s1.net/de/1",
    ]
    pages_df = make_pages(spark, edge_case_urls + rule_matched_urls).withColumn(
        "page_id", F.when(F.col("page_id") > 1, F.col("page_id") % 7)
    )
    pages_df = pages_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )
    classified = classify_urls(pages_df, URL_RULES).toPandas()
    assert len(classified) == 45 and classified.block_score.between(0, 1).all()
    assert set(classified.verdict) == {"allow", "block"}
    assert list(classified.verdict[classified.path == "/de/1"]) == ["block", "block"]


def test_weak_labels_match_whole_words_in_host(spark):
    # These hosts are synthetic test data.
    cases = {
        "https://Best-CASINO24.test/": 1,
        "http://ads.news.test/a": 1,
        "http://roads.test/": 0,
        "http://news.test/casino": 0,
        "": 0,
    }
    assert_same_rows(
        weak_labels(make_pages(spark, [*cases, None])), [*cases.items(), ("", 0)]
    )


def test_job_allows_benign_sites_and_prefers_provided_labels(spark, tmp_path):
    # These hosts are synthetic test data.
    benign_urls = [f"https://garden.example.net/de/{n}" for n in range(40)]
    suspicious_urls = [f"https://lucky-poker.example.net/de/{n}" for n in range(20)]
    rule_matched_urls = [f"https://garden.example.net/es/{n}" for n in range(20)]
    make_pages(spark, benign_urls + suspicious_urls + rule_matched_urls).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    reviewed_labels = [
        (url, int(url in benign_urls)) for url in benign_urls + suspicious_urls
    ]
    make_dataframe(spark, "url string, label int", reviewed_labels).write.parquet(
        f"{tmp_path}/reviewed.parquet"
    )

    def get_blocked_page_ids(labels_table: str | None) -> list[int]:
        classified_df = judge_page_urls(spark, str(tmp_path), labels_table)
        return sorted(
            row.page_id for row in classified_df.collect() if row.verdict == "block"
        )

    assert get_blocked_page_ids(None) == list(range(40, 80))
    assert get_blocked_page_ids("reviewed") == [*range(40), *range(60, 80)]


def test_allows_all_urls_without_labels(spark):
    assert (
        classify_urls(make_pages(spark, ["https://x.org/"]), URL_RULES).first().verdict
        == "allow"
    )
    assert classify_urls(make_pages(spark, []), URL_RULES).isEmpty()
