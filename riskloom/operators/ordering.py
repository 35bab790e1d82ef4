"""Exact, skew-tolerant window calculations over groups of any size, including a whole table.

A Spark window sends each group to a single task. Here, groups with hot keys are range-partitioned
into slices by their sort keys. The window runs within each slice, and a small table of slice sums
supplies the contribution of the group's other slices. Without hot keys, the plan is a plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskloom.functions.values import array_literal, flag
from riskloom.operators.skew import (
    compute_slice_boundaries,
    key_hash_in,
    key_hash,
    lookup_join,
)
from riskloom.runtime import checkpoint, checkpoint_to_parquet

IS_FIRST = "is_first"
RUNNING_DISTINCT_COUNT = "distinct_so_far"

_SLICE = "_slice"
_CUT_SEARCH_KEY = "_place_among_cuts"


class GroupWindows:
    """Compute window columns over ordered groups with a single shuffle of the input.

    The constructor scans the relevant columns to detect and aggregate hot keys, so checkpoint the
    input first if it is expensive to recompute.

    Args:
        rows: The DataFrame to plan the windows for.
        keys: Partition columns. Null is treated as a regular key value.
        order: Ascending sort keys that uniquely order the rows of a group.
        running: Expressions to sum up to and including the current row, keyed by output name.
            Nulls count as 0.
        totals: Expressions to sum over the whole group, keyed by output name. Nulls count as 0.
        distinct: A column whose running distinct count, including null, is added as
            ``distinct_so_far``. The ``is_first`` flag marks each value's first occurrence.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        running: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        distinct: str | None = None,
    ):
        self._keys, self._distinct = list(keys), distinct
        self._running = dict(running or {})
        self._totals = dict(totals or {})
        self._order = {
            f"_order_{index}": (
                F.col(sort_key) if isinstance(sort_key, str) else sort_key
            )
            for index, sort_key in enumerate(order_by)
        }
        self._cuts = compute_slice_boundaries(
            rows.withColumns(self._order), keys, list(self._order)
        )
        if self._cuts:
            self._is_hot = key_hash_in(
                keys, (boundary["_key_hash"] for boundary in self._cuts)
            )
            self._sum_up_slices(self._sliced(rows).filter(self._is_hot))

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the window columns. ``rows`` must match the constructor input but may have extra columns."""
        rows = self._sliced(rows)
        partition_keys = [*self._keys, _SLICE] if self._cuts else self._keys
        running = dict(self._running)
        if self._distinct:
            rows = self._with_first_flag(rows, partition_keys)
            running[RUNNING_DISTINCT_COUNT] = flag(F.col(IS_FIRST))
        window = (
            W.partitionBy(*partition_keys).orderBy(*self._order)
            if running
            else W.partitionBy(*partition_keys)
        )
        running_window = window.rowsBetween(W.unboundedPreceding, W.currentRow)
        full_window = window.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
        sums = {
            name: _coalesce_zero(F.sum(expr).over(running_window))
            for name, expr in running.items()
        }
        sums |= {
            name: _coalesce_zero(F.sum(expr).over(full_window))
            for name, expr in self._totals.items()
        }
        rows = rows.withColumns(sums)
        if self._cuts:
            adjusted_sums = {
                name: _coalesce_zero(F.col(f"_hot_{name}")) + F.col(name)
                for name in running
            }
            adjusted_sums |= {
                name: F.coalesce(f"_hot_{name}", name) for name in self._totals
            }
            rows = lookup_join(
                rows, self._slice_sums, partition_keys, bounded=True
            ).withColumns(adjusted_sums)
        return rows.drop(_SLICE, *self._order, *(f"_hot_{name}" for name in sums))

    def _sliced(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumns(self._order)
        if not self._cuts:
            return rows
        search_key = F.struct(key_hash(self._keys).alias("_key_hash"), *self._order)
        return _with_slice_index(rows, F.when(self._is_hot, search_key), self._cuts)

    def _sum_up_slices(self, hot_df: DataFrame) -> None:
        """Compute slice offsets, group totals and each value's first slice from one aggregation.

        The table of slice sums has at most two rows per boundary, regardless of input size.
        """
        exprs, slice_keys = self._running | self._totals, [*self._keys, _SLICE]
        if self._distinct:
            first_slice = F.min(_SLICE).over(W.partitionBy(*self._keys, self._distinct))
            per_value_df = hot_df.groupBy(*slice_keys, self._distinct).agg(
                (F.col(_SLICE) == first_slice).alias("_in_first_slice"),
                *_sum_exprs(exprs),
            )
            hot_df = checkpoint_to_parquet(per_value_df)
            self._first_slices = hot_df.select(
                *slice_keys, self._distinct, "_in_first_slice"
            )
            exprs = {name: F.col(name) for name in exprs}
            exprs[RUNNING_DISTINCT_COUNT] = flag(F.col("_in_first_slice"))
        window = W.partitionBy(*self._keys).orderBy(_SLICE)
        preceding_window = window.rowsBetween(W.unboundedPreceding, -1)
        full_window = window.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
        cross_slice_sums = [
            F.sum(name)
            .over(full_window if name in self._totals else preceding_window)
            .alias(f"_hot_{name}")
            for name in exprs
        ]
        per_slice_df = hot_df.groupBy(*slice_keys).agg(*_sum_exprs(exprs))
        self._slice_sums = checkpoint(
            per_slice_df.select(*slice_keys, *cross_slice_sums)
        )

    def _with_first_flag(self, rows: DataFrame, partition_keys: list[str]) -> DataFrame:
        value_window = W.partitionBy(*partition_keys, self._distinct).orderBy(
            *self._order
        )
        is_first = F.row_number().over(value_window) == 1
        if self._cuts:
            rows = lookup_join(
                rows, self._first_slices, [*partition_keys, self._distinct]
            )
            is_first &= F.coalesce("_in_first_slice", F.lit(True))
        # Repartition without the distinct column so the other windows can reuse this shuffle.
        rows = rows.repartition(*partition_keys) if partition_keys else rows
        return rows.withColumn(IS_FIRST, is_first).drop("_in_first_slice")


def _sum_exprs(exprs: Mapping[str, Column]) -> list[Column]:
    return [F.sum(expr).alias(name) for name, expr in exprs.items()]


def _coalesce_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))


def _with_slice_index(
    rows: DataFrame, search_key: Column, boundaries: list[dict]
) -> DataFrame:
    """Add the slice index: the number of sorted boundaries below ``search_key``, or 0 if it is null.

    Uses binary search with one projection per step, because Spark generates code for projections
    but interprets lambda expressions.
    """
    rows = rows.withColumns({_CUT_SEARCH_KEY: search_key, _SLICE: F.lit(0)})
    boundary_array = array_literal(boundaries, dict(rows.dtypes)[_CUT_SEARCH_KEY])
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_index = F.col(_SLICE) + 2**bit
        exceeds_boundary = F.col(_CUT_SEARCH_KEY) > F.get(
            boundary_array, candidate_index - 1
        )
        rows = rows.withColumn(
            _SLICE, F.when(exceeds_boundary, candidate_index).otherwise(F.col(_SLICE))
        )
    return rows.drop(_CUT_SEARCH_KEY)


def with_row_number(
    rows: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by ascending ``order_by``, globally or partitioned by ``by``."""
    return GroupWindows(rows, by, order_by, running={output_column: F.lit(1)}).attach(
        rows
    )


def get_top_k(
    rows: DataFrame, rank_column: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` sorted rows, ranked from 1. Only these go through a single-task window."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_column, F.row_number().over(W.orderBy(*order_by)))
    )


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    last: bool = False,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, or the last row if ``last`` is set.

    With partial aggregation, each task shuffles only one candidate row per key.
    """
    agg_func = F.max_by if last else F.min_by
    selected_row = agg_func(F.struct(*rows.columns), F.struct(*order_by)).alias(
        "_winner"
    )
    return rows.groupBy(*keys).agg(selected_row).select("_winner.*")
