"""Tests that skew-aware windows and joins match the standard results and balance load across tasks."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators.ordering import (
    GroupWindows,
    deduplicate_by_key,
    with_row_number,
)
from riskloom.operators.skew import compute_slice_boundaries, lookup_join
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    settings_of,
)

N_ROWS = 240_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one hot key and the earliest day.

    AQE is disabled so that shuffle partitions are not coalesced or split.
    """
    conf_overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.riskloom.minSliceRows": "1000",
    }
    with settings_of(spark, conf_overrides):
        yield spark.range(N_ROWS, numPartitions=32).selectExpr(
            "id",
            "if(id % 3 = 0, 'hot', string(id % 50000)) AS key",
            "id % 3 * (1 + id % 7) AS day",
        )


def get_max_partition_size(df) -> int:
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("checked"))
        .toPandas()
        .iloc[:, 1]
        .max()
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "hot", "", "b", None]),
            st.sampled_from([None, -1.5, 0.0, 2.0, float("inf")]),
            st.sampled_from(["x", "X", "y", None]),
            st.none() | st.integers(-9, 9),
        ),
        min_size=30,
        max_size=80,
    )
)
def test_sliced_windows_match_reference_implementation(spark, as_if_large, records):
    rows = [(row_id, *record) for row_id, record in enumerate(records)]
    totals = defaultdict(int)
    running_sums = defaultdict(int)
    seen = defaultdict(set)
    expected = []
    for _, key, _, _, amount in rows:
        totals[key] += amount or 0
    for row_id, key, _, kind, amount in sorted(
        rows, key=lambda r: (r[2] is not None, r[2], r[0])
    ):
        running_sums[key] += amount or 0
        is_first = kind not in seen[key]
        seen[key].add(kind)
        expected.append(
            (row_id, is_first, len(seen[key]), running_sums[key], totals[key])
        )

    df = make_dataframe(
        spark, "id int, key string, day double, kind string, amount int", rows
    )
    assert compute_slice_boundaries(df, ["key"], ["day", "id"])
    running_cols = {"so_far": F.col("amount")}
    total_cols = {"total": F.col("amount")}
    result = GroupWindows(
        df, ["key"], ["day", "id"], running_cols, total_cols, distinct="kind"
    ).attach(df)
    assert_same_rows(
        result.select("id", "is_first", "distinct_so_far", "so_far", "total"), expected
    )


def test_only_hot_keys_are_sliced_and_slice_count_is_bounded(skewed):
    boundaries = compute_slice_boundaries(skewed, ["key"], ["day", "id"])
    assert len({boundary["_key_hash"] for boundary in boundaries}) == 1
    assert 30 <= len(boundaries) <= 55


@pytest.mark.parametrize("by", [["key"], []])
def test_row_number_spreads_hot_group_across_partitions(skewed, by):
    numbered_df = with_row_number(skewed, "checked", ["day", "id"], by=by)
    assert get_max_partition_size(numbered_df) < N_ROWS / 8
    hot_key_df = numbered_df.where("key = 'hot'")
    assert hot_key_df.where("checked <> id / 3 + 1").isEmpty()


def test_lookup_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").agg(F.count("*").alias("checked"))
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_size(joined_df) < N_ROWS / 8
    assert joined_df.where("checked IS NOT NULL").count() == N_ROWS


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe_and_distinguishes_null_from_empty_string(
    spark, either_size, how
):
    keys = ["hot"] * 20 + [None] * 9 + ["", "cold", "absent"]
    values = {"hot": 1, None: 2, "cold": 3}
    expected = {
        "left": [(key, values.get(key)) for key in keys],
        "inner": [(key, values[key]) for key in keys if key in values],
        "left_semi": [(key,) for key in keys if key in values],
        "left_anti": [("",), ("absent",)],
    }
    df = make_dataframe(spark, "key string", [(key,) for key in keys])
    lookup_df = make_dataframe(spark, "key string, value int", values.items())
    assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected[how])


def test_deduplicate_by_key_takes_all_columns_from_same_row(spark):
    df = make_dataframe(
        spark, "key string, day int, x int", [("a", 2, 7), ("a", 1, None), (None, 5, 1)]
    )
    assert_same_rows(
        deduplicate_by_key(df, ["key"], ["day"]), [("a", 1, None), (None, 5, 1)]
    )
    assert_same_rows(
        deduplicate_by_key(df, ["key"], ["day"], last=True), [("a", 2, 7), (None, 5, 1)]
    )
