"""Unpivot columns to long format so that a single aggregation can cover many columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import (
    format_code,
    array_literal,
    is_string_column,
    number_sql,
    quoted,
)

COLUMN = "column_name"
TEXT = "text_value"
NUMBER = "number_value"
LEVEL = "level_text"


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and column, with the value in ``text_value`` or ``number_value``.

    Both are null for a missing value.
    """
    stack_args = ", ".join(
        (
            f"{name!r}, {quoted(name)}, double(NULL)"
            if is_string_column(df, name)
            else f"{name!r}, string(NULL), {number_sql(name)}"
        )
        for name in columns
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS ({COLUMN}, {TEXT}, {NUMBER})"
    return df.selectExpr(*map(quoted, keep), stack_expr)


def count_levels(
    df: DataFrame,
    columns: Sequence[str],
    label: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``n_rows`` per column and level and, if ``label`` is given, sum it as ``n_defaults``.

    ``level_text`` is null for missing values. Numbers are formatted only after aggregation.
    """
    label_columns = [label] if label else []
    return (
        unpivot_columns(df, columns, keep=[*by, *label_columns])
        .groupBy(*by, COLUMN, TEXT, NUMBER)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.sum(name).alias("n_defaults") for name in label_columns),
        )
        .withColumn(LEVEL, F.coalesce(TEXT, format_code(NUMBER)))
    )


def reindex_by_names(
    summary_df: DataFrame, names: Sequence[str], key: str = COLUMN
) -> DataFrame:
    """Reindex a summary with at most one row per name, adding a null row for each missing name."""
    single_row_df = summary_df.sparkSession.range(1, numPartitions=1)
    names_df = single_row_df.select(
        F.explode(array_literal(names, "string")).alias(key)
    )
    return names_df.join(F.broadcast(summary_df), key, "left")
