"""Golay keys find every near-duplicate pair, and groups match an all-pairs fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.golay import fuzzy_keys, nearby_indices
from riskloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_near_duplicates,
    link_fingerprints,
)
from riskloom.runtime import checkpoint_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_intact,
    documents,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    settings_of,
)


def mask(bits) -> int:
    return sum(1 << bit for bit in bits)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if component_by_node.get(a) is None or component_by_node[
            a
        ] is not component_by_node.get(b):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def collect_components(components_df) -> set[frozenset]:
    grouped_df = components_df.groupBy("component").agg(F.collect_list("node"))
    return {frozenset(nodes) for _, nodes in grouped_df.collect()}


def test_word_decodes_to_one_or_six_codewords():
    indices = nearby_indices(np.arange(2**11))
    n_distinct = [len(set(row)) for row in indices.tolist()]
    assert (n_distinct.count(1), n_distinct.count(6)) == (1 + 23 + 253, 1771)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_fingerprints_within_max_hamming_distance_share_a_key(max_distance):
    flip_masks = [
        mask(bits)
        for n in range(max_distance + 1)
        for bits in combinations(range(64), n)
    ]
    rng = random.Random(0)
    for original in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        keys, row_indices = fuzzy_keys(
            np.array([signed(original ^ flip_mask) for flip_mask in flip_masks]),
            max_distance,
        )
        assert len(
            np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])
        ) == len(flip_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    keys, _ = fuzzy_keys(fingerprints, 3)
    assert 40 < len(keys) / len(fingerprints) < 50
    assert len(keys) - len(np.unique(keys)) < 1e-7 * len(fingerprints) ** 2 / 2


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        "One",
        "One\x0bTWO",
        "a b c d",
        "É é\xa0x\x1cy İ z",
        "a a a a b",
        generate_text(1),
    ]
    expected = [(n, signed(fingerprint_by_hand(text))) for n, text in enumerate(texts)]
    assert_same_rows(compute_fingerprints(documents(spark, enumerate(texts))), expected)


@pytest.mark.parametrize(
    "max_distance, part_rows", [(3, 1024), (3, 16), (2, 16), (0, 1024)]
)
def test_components_match_all_pairs_comparison_with_skewed_buckets(
    spark, max_distance, part_rows
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        rng.choice([centres[0], rng.choice(centres)])
        ^ mask(rng.sample(range(64), rng.randrange(6)))
        for _ in range(700)
    }
    pairs = combinations(fingerprints, 2)
    expected_edges = [
        (signed(a), signed(b)) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = make_dataframe(
        spark, "fingerprint long", [(signed(value),) for value in fingerprints] * 2
    )
    edges = link_fingerprints(fingerprints_df, max_distance, part_rows).collect()
    assert expected_components(edges) == expected_components(expected_edges)


def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, as_if_large
):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(25)] + [(1000, n) for n in range(1001, 1300)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(120)
    ]
    edges_df = make_dataframe(
        spark, "a long, b long", [*edges, (3, 2), (7, 7), (9999, 9999)]
    )
    assert collect_components(connected_components(edges_df)) == expected_components(
        edges
    )
    # Tasks that read one edge at a time cannot merge locally, so the distributed iterations do all the work.
    monkeypatch.setattr("riskloom.llm.components._BATCHES_AT_ONCE", 1)
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_components(
            connected_components(edges_df, links_per_task=50)
        ) == expected_components(edges)
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_groups_near_duplicates_and_keeps_one_per_group(spark, either_size):
    texts = [
        f"{generate_text(n % 6, 400)} {generate_text(n, n % 5)}" for n in range(40)
    ] + [generate_text(n) for n in range(50, 60)]
    fingerprints = [fingerprint_by_hand(text) for text in texts]
    expected_edges = [
        (a, b)
        for a in range(50)
        for b in range(a + 1)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    groups = expected_components(expected_edges)
    docs = documents(spark, enumerate(texts))
    assert 16 <= len(groups) < len(set(fingerprints))
    expected = [
        (n, signed(fingerprints[n]), min(group)) for group in groups for n in group
    ]
    assert_same_rows(group_near_duplicates(docs), expected)
    assert_same_rows(
        drop_near_duplicates(docs),
        [(min(group), texts[min(group)]) for group in groups],
    )


def test_drops_small_duplicate_set_without_shuffling_texts(spark):
    rows = [(n, generate_text(n % 20)) for n in range(30)]
    deduplicated_df = drop_near_duplicates(
        checkpoint_to_parquet(documents(spark, rows))
    )
    assert_same_rows(deduplicated_df, rows[:20])
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_repeated_canonical_and_duplicate_rows_deduplicate_to_one_row(
    spark, as_if_large
):
    unique_rows = [(n, generate_text(n)) for n in range(3, 13)]
    docs = documents(
        spark,
        [(1, generate_text(1))] * 40
        + [(2, generate_text(1).upper())] * 40
        + unique_rows,
    )
    assert_same_rows(drop_near_duplicates(docs), [(1, generate_text(1)), *unique_rows])


def test_handles_edge_case_rows(awkward):
    component_ids = [1, 1, 1, 4, 5, 5, 6, 6, 6, None, 5, 1]
    ids, texts = zip(*EDGE_CASE_ROWS)
    expected = zip(ids, map(signed, map(fingerprint_by_hand, texts)), component_ids)
    assert_same_rows(group_near_duplicates(awkward), expected)
    deduplicated_df = drop_near_duplicates(awkward)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[n] for n in (0, 3, 4, 6, 7, 9)],
    )
    assert_columns_intact(deduplicated_df, awkward)
    assert drop_near_duplicates(awkward.limit(0)).isEmpty()


def test_rejects_unsupported_max_distance(awkward):
    with pytest.raises(ValueError, match="from 0 to 3"):
        link_fingerprints(compute_fingerprints(awkward), max_distance=4)
