"""Exact deduplication matches a pure-Python reference for both heavy hitters and rare duplicates."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from riskloom.llm.exact_dedup import (
    drop_duplicates,
    find_heavy_hitters,
    mark_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_intact,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan


def expected_duplicate_groups(rows) -> dict[str, list[tuple]]:
    """Group rows by digest, with the canonical row first in each group."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        normalized_text = re.sub("[ \t-\r]", "", text or "")
        groups[hashlib.sha256(normalized_text.encode()).hexdigest()].append(
            (doc_id, text)
        )
    return groups


def expected_deduplicated_rows(rows) -> list[tuple]:
    return [group[0] for group in expected_duplicate_groups(rows).values()]


def expected_dedup_decisions(rows) -> list[tuple]:
    return [
        (doc_id, group[0][0], len(group), doc_id == group[0][0], digest)
        for digest, group in expected_duplicate_groups(rows).items()
        for doc_id, _ in group
    ]


@pytest.fixture(scope="module")
def skewed_rows():
    """Rows where a third share one text. Duplicates differ in whitespace, which excludes no-break spaces."""
    rng = random.Random(0)
    seeds = [0] * 200 + [1] * 70 + [rng.randrange(2, 200) for _ in range(330)]
    rng.shuffle(seeds)
    separators = [" ", " ", "  ", "\t", "\x0b", "\x0c", "\r\n", "", "\xa0"]
    return [
        (n, f"😀{generate_text(seed, 8)}".replace(" ", rng.choice(separators)))
        for n, seed in enumerate(seeds)
    ]


@pytest.mark.parametrize("counters", [1, 12, 10_000])
def test_result_is_independent_of_heavy_hitter_threshold(spark, skewed_rows, counters):
    docs = documents(spark, skewed_rows)
    assert_same_rows(
        mark_duplicates(docs, counters), expected_dedup_decisions(skewed_rows)
    )
    assert_same_rows(
        drop_duplicates(docs, counters), expected_deduplicated_rows(skewed_rows)
    )


def test_only_digests_above_frequency_threshold_are_heavy_hitters(spark):
    digest = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 = 1 THEN -2 WHEN id % 18 = 2 THEN -3 ELSE id END"
    digests_df = spark.range(1800).selectExpr(
        "id AS doc_id", "5 AS n_chars", f"{digest} AS digest"
    )
    assert_same_rows(
        find_heavy_hitters(digests_df, counters=10), [(-1, 0, 600), (-2, 1, 200)]
    )


@pytest.mark.parametrize("counters", [1, 10_000])
def test_handles_edge_case_rows(awkward, counters):
    assert_same_rows(
        mark_duplicates(awkward, counters), expected_dedup_decisions(EDGE_CASE_ROWS)
    )
    deduplicated_df = drop_duplicates(awkward, counters)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        expected_deduplicated_rows(EDGE_CASE_ROWS),
    )
    assert_columns_intact(deduplicated_df, awkward)


def test_handles_empty_input(awkward):
    assert (
        mark_duplicates(awkward.limit(0)).isEmpty()
        and drop_duplicates(awkward.limit(0)).isEmpty()
    )


def test_plan_broadcasts_heavy_hitters_and_shuffles_and_hashes_once(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    mark_plan = get_physical_plan(mark_duplicates(docs))
    drop_plan = get_physical_plan(drop_duplicates(docs))
    for plan in (mark_plan, drop_plan):
        assert (
            plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
        )
    assert drop_plan.count("sha2(") == 1
