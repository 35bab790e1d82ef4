"""Exact data profiling: column statistics, value counts, histograms and medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import GroupWindows, get_top_k
from riskloom.operators.reshape import (
    COLUMN,
    LEVEL,
    NUMBER,
    TEXT,
    count_levels,
    unpivot_columns,
    reindex_by_names,
)
from riskloom.operators.skew import lookup_join
from riskloom.runtime import checkpoint, checkpoint_to_parquet


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's type, range and exact non-null, distinct and negative counts in one scan."""
    has_value = F.col(TEXT).isNotNull() | F.col(NUMBER).isNotNull()
    profile_df = (
        count_levels(df, columns)
        .groupBy(COLUMN)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(has_value, F.col("n_rows"))).alias("n_present"),
            F.count_if(has_value).alias("n_distinct"),
            F.sum(F.when(F.col(NUMBER) < 0, F.col("n_rows"))).alias("n_negative"),
            F.min(NUMBER).alias("min_value"),
            F.max(NUMBER).alias("max_value"),
        )
    )
    data_type = F.create_map(*(F.lit(item) for pair in df.dtypes for item in pair))[
        F.col(COLUMN)
    ]
    return (
        reindex_by_names(profile_df, columns)
        .fillna(0, ["n_rows", "n_present", "n_distinct", "n_negative"])
        .select(
            COLUMN,
            data_type.alias("data_type"),
            "n_rows",
            "n_present",
            "n_distinct",
            F.when(data_type != "string", F.col("n_negative")).alias("n_negative"),
            "min_value",
            "max_value",
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null level, ranked by frequency. The share denominator includes nulls."""
    order_by = [F.col(LEVEL).isNull(), -F.col("n_rows"), LEVEL]
    counts_df = checkpoint(count_levels(df, columns))
    n_rows = F.col("n_rows")
    windows = GroupWindows(
        counts_df,
        [COLUMN],
        order_by,
        {"level_rank": F.lit(1)},
        totals={"n_all": n_rows},
    )
    share = (n_rows / F.col("n_all")).alias("share")
    ranked_df = windows.attach(counts_df).filter(F.col(LEVEL).isNotNull())
    return ranked_df.select(COLUMN, LEVEL, "n_rows", share, "level_rank")


def profile_levels(
    df: DataFrame, columns: Sequence[str], top_ks: Sequence[int] = (1, 2, 12)
) -> DataFrame:
    """Return each column's cardinality, most frequent level and share of rows in its top-k levels."""
    rank = F.col("level_rank")
    shares = {f"top{k}_share": F.sum(F.when(rank <= k, F.col("share"))) for k in top_ks}
    profile_df = (
        value_counts(df, columns)
        .groupBy(COLUMN)
        .agg(
            F.count("*").alias("n_levels"),
            F.min_by(LEVEL, rank).alias("top_level"),
            *(F.least(share, F.lit(1.0)).alias(name) for name, share in shares.items()),
        )
    )
    return reindex_by_names(profile_df, columns).fillna(0, ["n_levels", *shares])


def preview(
    df: DataFrame, columns: Sequence[str], key: str, n_records: int = 5
) -> DataFrame:
    """Return the first records by a unique ``key``, unpivoted to one row per record and column.

    The keys are collected first so that predicate pushdown can limit the scan of the other columns.
    """
    keys = [row[key] for row in df.select(key).orderBy(key).take(n_records)]
    head_df = get_top_k(df.filter(F.col(key).isin(keys)), "record_no", [key], n_records)
    unpivoted_df = unpivot_columns(head_df, columns, keep=["record_no", key])
    return unpivoted_df.select("record_no", COLUMN, key, TEXT, NUMBER)


def compute_histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bins: int = 100
) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins.

    The last bin includes its upper edge. A constant group uses a range of width 1 around its value.
    """
    keys = [*by, COLUMN]
    values_df = unpivot_columns(df, [column], keep=by).filter(F.col(NUMBER).isNotNull())
    padding = F.when(F.min(NUMBER) == F.max(NUMBER), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy(*keys).agg(
        (F.min(NUMBER) - padding).alias("start"), (F.max(NUMBER) + padding).alias("end")
    )
    start = F.col("start")
    width = F.col("end") - F.col("start")
    bin_no = F.col("bin_no")
    raw_bin_no = F.floor(F.try_divide(bins * (F.col(NUMBER) - start), width))
    return (
        lookup_join(values_df, checkpoint_to_parquet(ranges_df), keys, "inner")
        .groupBy(
            *by,
            "start",
            "end",
            F.least(raw_bin_no, F.lit(bins - 1)).cast("int").alias("bin_no"),
        )
        .count()
        .groupBy(*by, "start", "end")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *by,
            "bin_no",
            (start + bin_no * width / bins).alias("lo"),
            (start + (bin_no + 1) * width / bins).alias("hi"),
            F.coalesce(F.col("counts")[bin_no], F.lit(0)).alias("n_rows"),
        )
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric column's count, maximum and exact median. No task holds a whole column."""
    counts_df = count_levels(df, columns).filter(F.col(NUMBER).isNotNull())
    counts_df = checkpoint(counts_df.select(COLUMN, NUMBER, "n_rows"))
    n_rows = F.col("n_rows")
    windows = GroupWindows(
        counts_df, [COLUMN], [NUMBER], {"up_to": n_rows}, totals={"n_values": n_rows}
    )
    lower_median = F.min(F.when(2 * F.col("up_to") >= F.col("n_values"), F.col(NUMBER)))
    upper_median = F.min(F.when(2 * F.col("up_to") > F.col("n_values"), F.col(NUMBER)))
    cumulative_df = windows.attach(counts_df)
    summary_df = cumulative_df.groupBy(COLUMN).agg(
        F.sum("n_rows").alias("n_present"),
        F.max(NUMBER).alias("max_value"),
        ((lower_median + upper_median) / 2).alias("median_value"),
    )
    return reindex_by_names(summary_df, columns).fillna(0, ["n_present"])
