"""Single-pass estimates for datasets too large to sort. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import array_literal, quoted, value_sql
from riskloom.operators.reshape import COLUMN, NUMBER, unpivot_columns, reindex_by_names

# Coalesce the input to at most this many partitions to limit the sketches one task must merge.
MAX_SKETCHES = 8192


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], log2_sketch_size: int = 14
) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count.

    A theta sketch keeps the ``2**log2_sketch_size`` smallest hashes. It is exact below that
    cardinality and has a relative error of about ``2**(-log2_sketch_size / 2)`` above it.
    Duplicates and row order do not affect the estimate.
    """
    hash_exprs, estimate_exprs = [], []
    for name in columns:
        value_expr = value_sql(df, name)
        hash_column = quoted(name)
        hash_exprs.append(
            f"if({value_expr} IS NULL, NULL, xxhash64({value_expr})) AS {hash_column}"
        )
        estimate_exprs.append(
            f"struct({name!r} AS {COLUMN}, count({hash_column}) AS n_present, "
            f"theta_sketch_estimate(theta_sketch_agg({hash_column}, {log2_sketch_size})) AS n_distinct)"
        )
    hashed_df = df.selectExpr(*hash_exprs).coalesce(MAX_SKETCHES)
    return hashed_df.selectExpr(f"inline(array({', '.join(estimate_exprs)}))")


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate each column's percentiles with a rank error of at most about ``n_present / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        unpivot_columns(df.coalesce(MAX_SKETCHES), columns)
        .groupBy(COLUMN)
        .agg(
            F.count(NUMBER).alias("n_present"),
            F.percentile_approx(NUMBER, probabilities, accuracy).alias("estimates"),
        )
    )
    return (
        reindex_by_names(quantiles_df, columns)
        .fillna(0, ["n_present"])
        .select(
            "*", F.posexplode(array_literal(percentiles, "int")).alias("place", "pct")
        )
        .select(
            COLUMN, "pct", "n_present", F.get("estimates", "place").alias("estimate")
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.001
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows.

    The frequent-items sketch never undercounts a retained value and is sized to overcount by less
    than half of ``min_share``, so no frequent value is missed and no rare value is reported.
    """
    n_candidates = math.ceil(2 / min_share)
    sketch = F.expr(
        f"approx_top_k({quoted(column)}, {n_candidates}, {4 * n_candidates})"
    )
    return (
        df.filter(F.col(column).isNotNull())
        .coalesce(MAX_SKETCHES)
        .agg(sketch.alias("top"), F.count("*").alias("n_total"))
        .select(F.inline("top").alias(column, "n_rows"), "n_total")
        .filter(F.col("n_rows") >= F.col("n_total") * min_share)
    )
