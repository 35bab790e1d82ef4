"""Measures of association between columns, and between columns and the loan default label."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskloom.functions.values import MISSING_TEXT, array_literal, number
from riskloom.operators.reshape import (
    COLUMN,
    LEVEL,
    NUMBER,
    count_levels,
    unpivot_columns,
    reindex_by_names,
)
from riskloom.runtime import checkpoint, register_pickle_by_value
from riskloom.schema import LABEL

register_pickle_by_value(__name__)

# An indicator correlation matrix has one row per pair of levels. This limit fits all four-digit codes.
MAX_MATRIX_LEVELS = 10_001

_MOMENTS_SCHEMA = (
    "a long, b long, n double, mean_a double, mean_b double, squares_a double, squares_b double, "
    "products double, min_a double, min_b double, max_a double, max_b double"
)


def _clamp_correlation(r: Column) -> Column:
    """Clamp a correlation to [-1, 1] to guard against rounding error."""
    return F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)


def _batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute six matrices where entry [a, b] summarises column a over rows with both a and b non-null."""
    moments = np.zeros((6, len(values), len(values)))
    for b, b_values in enumerate(values):
        paired = values.compress(~np.isnan(b_values), axis=1)
        mins = np.fmin.reduce(paired, axis=1, initial=np.inf)
        maxs = np.fmax.reduce(paired, axis=1, initial=-np.inf)
        is_valid = ~np.isnan(paired)
        n = np.count_nonzero(is_valid, axis=1)
        np.putmask(paired, ~is_valid, 0.0)
        mean = paired.sum(axis=1) / np.maximum(n, 1)
        paired -= mean[:, None]
        paired *= is_valid
        squares = np.einsum("ar,ar->a", paired, paired)
        products = np.einsum("ar,r", paired, paired[b])
        moments[:, :, b] = n, mean, squares, products, mins, maxs
    return moments


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of centred moments per pair of columns."""
    batch_moments = [
        _batch_moments(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        for batch in batches
    ]
    if not batch_moments:
        return
    counts, means, squares, products, batch_mins, batch_maxs = np.stack(
        batch_moments, axis=1
    )
    n = counts.sum(axis=0)
    mean = (counts * means).sum(axis=0) / np.maximum(n, 1)
    deltas = means - mean
    squares = (squares + counts * deltas**2).sum(axis=0)
    products = (products + counts * deltas * deltas.transpose(0, 2, 1)).sum(axis=0)
    mins = batch_mins.min(axis=0)
    maxs = batch_maxs.max(axis=0)
    a, b = np.triu_indices(len(n))
    fields = {"a": a, "b": b, "n": n[a, b], "mean_a": mean[a, b], "mean_b": mean[b, a]}
    fields |= {
        "squares_a": squares[a, b],
        "squares_b": squares[b, a],
        "products": products[a, b],
    }
    fields |= {
        "min_a": mins[a, b],
        "min_b": mins[b, a],
        "max_a": maxs[a, b],
        "max_b": maxs[b, a],
    }
    yield pa.RecordBatch.from_pydict(fields)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, using pairwise-complete rows.

    The input is scanned once and never shuffled: each partition emits centred moments, which are
    pooled as in Chan, Golub and LeVeque (1983). ``r`` is null if either column is constant.
    """
    numeric_df = df.select(*(number(name).alias(name) for name in columns))
    # An all-null row does not affect the statistics, but ensures empty input still yields a matrix.
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double(NULL)"] * len(columns)
    )
    moments_df = numeric_df.union(null_row_df).mapInArrow(
        _partition_moments, _MOMENTS_SCHEMA
    )

    n = F.col("n")
    pair_window = W.partitionBy("a", "b")
    for side in "ab":
        mean = F.col(f"mean_{side}")
        pooled_mean = F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )
        moments_df = moments_df.withColumn(f"shift_{side}", mean - pooled_mean)

    def pool_moment(name: str, left: str, right: str) -> Column:
        return F.sum(F.col(name) + n * F.col(f"shift_{left}") * F.col(f"shift_{right}"))

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    denominator = F.sqrt(pool_moment("squares_a", "a", "a")) * F.sqrt(
        pool_moment("squares_b", "b", "b")
    )
    r = _clamp_correlation(F.try_divide(pool_moment("products", "a", "b"), denominator))
    triangle_df = moments_df.groupBy("a", "b").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        F.when(both_vary, F.when(F.col("a") == F.col("b"), 1.0).otherwise(r)).alias(
            "r"
        ),
    )
    names = array_literal(columns, "string")
    pair = F.array(names[F.col("a")], names[F.col("b")])
    symmetric_df = triangle_df.withColumn(
        "cell", F.explode(F.array_distinct(F.array(pair, F.reverse(pair))))
    )
    return symmetric_df.selectExpr(
        "cell[0] AS column_a", "cell[1] AS column_b", "n_rows", "r"
    )


def label_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` between each column and the label, omitting undefined correlations."""
    denominator = F.stddev_pop(NUMBER) * F.stddev_pop(LABEL)
    r = _clamp_correlation(F.try_divide(F.covar_pop(NUMBER, LABEL), denominator))
    both_vary = (F.min(NUMBER) < F.max(NUMBER)) & (F.min(LABEL) < F.max(LABEL))
    return (
        unpivot_columns(df, columns, keep=[LABEL])
        .filter(F.col(NUMBER).isNotNull())
        .groupBy(COLUMN)
        .agg(
            F.when(both_vary, F.when(F.col(COLUMN) == LABEL, 1.0).otherwise(r)).alias(
                "r"
            )
        )
        .filter(F.col("r").isNotNull())
    )


def _phi(n: Column, n_a: Column, n_b: Column, n_both: Column) -> Column:
    """Compute the phi coefficient of two binary variables from marginal and joint counts in ``n`` rows."""
    n, n_a, n_b = (count.cast("double") for count in (n, n_a, n_b))
    denominator = F.sqrt((n_a * (n - n_a)) * (n_b * (n - n_b)))
    return _clamp_correlation(F.try_divide(n * n_both - n_a * n_b, denominator))


def _label_counts_by_level(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = count_levels(df, columns, LABEL).fillna(MISSING_TEXT, [LEVEL])
    return checkpoint(counts_df.select(COLUMN, LEVEL, "n_rows", "n_defaults"))


def level_label_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each level's indicator with the label, treating missing values as a separate level.

    Correlations are computed from counts, so no indicator columns are materialised.
    """
    counts_df = _label_counts_by_level(df, columns)
    first_column_df = counts_df.filter(F.col(COLUMN) == columns[0])
    total_rows, total_defaults = first_column_df.agg(
        F.sum("n_rows"), F.sum("n_defaults")
    ).first()
    r = _phi(
        F.lit(total_rows), F.col("n_rows"), F.lit(total_defaults), F.col("n_defaults")
    )
    return counts_df.withColumn("r", r)


def indicator_correlations(df: DataFrame, column: str) -> DataFrame:
    """Compute the correlation matrix of the label and the one-hot indicators of ``column``."""
    counts_df = _label_counts_by_level(df, [column]).drop(COLUMN)
    level_counts = [level.asDict() for level in counts_df.take(MAX_MATRIX_LEVELS + 1)]
    if len(level_counts) > MAX_MATRIX_LEVELS:
        raise ValueError(
            f"{column} has over {MAX_MATRIX_LEVELS} levels, too many for a matrix"
        )
    total_rows = sum(level["n_rows"] for level in level_counts)
    total_defaults = sum(level["n_defaults"] for level in level_counts)
    label_counts = {
        LEVEL: LABEL,
        "n_rows": total_defaults,
        "n_defaults": total_defaults,
    }
    variables = array_literal(
        [label_counts, *level_counts], counts_df.schema.simpleString()
    )

    a, b = F.col("a"), F.col("b")
    n_both = (
        F.when(F.col("place_a") == 0, b["n_defaults"])
        .when(F.col("place_b") == 0, a["n_defaults"])
        .when(F.col("place_a") == F.col("place_b"), a["n_rows"])
        .otherwise(0)
    )
    return (
        df.sparkSession.range(len(level_counts) + 1)
        .select(F.col("id").alias("place_a"), variables[F.col("id")].alias("a"))
        .select("*", F.posexplode(variables).alias("place_b", "b"))
        .select(
            a[LEVEL].alias("variable_a"),
            b[LEVEL].alias("variable_b"),
            _phi(F.lit(total_rows), a["n_rows"], b["n_rows"], n_both).alias("r"),
        )
    )


def _label_entropy(n_rows: Column, n_defaults: Column) -> Column:
    """Compute a group's label entropy in nats, multiplied by its row count."""
    default_term, non_default_term = (
        F.when(count > 0, -count * F.log(count / n_rows)).otherwise(0.0)
        for count in (n_defaults, n_rows - n_defaults)
    )
    return default_term + non_default_term


def mutual_information(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each categorical column's exact mutual ``information`` with the binary label, in nats."""
    total_entropy = _label_entropy(F.sum("n_rows"), F.sum("n_defaults"))
    conditional_entropy = F.sum(_label_entropy(F.col("n_rows"), F.col("n_defaults")))
    information = F.greatest(
        (total_entropy - conditional_entropy) / F.sum("n_rows"), F.lit(0.0)
    )
    information_df = (
        count_levels(df, columns, LABEL)
        .groupBy(COLUMN)
        .agg(information.alias("information"))
    )
    return reindex_by_names(information_df, columns).fillna(0.0)
