"""Consecutive row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskloom.llm.columns import unique_column_names


def with_rank(
    df: DataFrame,
    rank_col: str,
    group: Column,
    bucket: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``bucket`` and then ``order_by``.

    Buckets are sorted independently and offset by the cumulative size of earlier buckets. The offset
    table is broadcast, so the caller must bound the number of buckets. Neither ``group`` nor
    ``bucket`` may be null.
    """
    group_col, bucket_col, offset_col = unique_column_names(
        df, "group", "part", "before"
    )
    key_cols = [group_col, bucket_col]
    keyed = df.withColumns({group_col: group, bucket_col: bucket})
    running_count = F.sum("count").over(W.partitionBy(group_col).orderBy(bucket_col))
    offsets = (
        keyed.groupBy(*key_cols)
        .count()
        .select(*key_cols, (running_count - F.col("count")).alias(offset_col))
    )
    rank_in_bucket = (
        F.row_number().over(W.partitionBy(*key_cols).orderBy(*order_by)) - 1
    )
    ranked = keyed.join(F.broadcast(offsets), key_cols).withColumn(
        rank_col, F.col(offset_col) + rank_in_bucket
    )
    return ranked.drop(*key_cols, offset_col)
