"""Scalar expressions for missing values, category formatting, logarithms and deterministic sampling."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_TEXT = "nan"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number_sql(name: str) -> str:
    """Return the SQL for ``number``. Adding zero normalises -0.0 to 0.0, so numbers compare by value."""
    return f"(nanvl(double({quoted(name)}), NULL) + 0D)"


def number(name: str) -> Column:
    """Cast the column to double and replace NaN with null."""
    return F.expr(number_sql(name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype == "double"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def is_string_column(df: DataFrame, name: str) -> bool:
    """Return whether the column has string type."""
    return df.schema[name].dataType.typeName() == "string"


def value_sql(df: DataFrame, name: str) -> str:
    """Return SQL that selects a string column unchanged and converts any other as ``number`` does."""
    return quoted(name) if is_string_column(df, name) else number_sql(name)


def format_code(name: str) -> Column:
    """Format a numeric code as a string. Integers get one decimal, even where Spark would print ``1.0E7``."""
    code = number_sql(name)
    is_integer = f"{code} = rint({code}) AND abs({code}) < 1e16D"
    return F.expr(
        f"if({is_integer}, concat(string(bigint({code})), '.0'), string({code}))"
    )


def format_level(df: DataFrame, name: str) -> Column:
    """Format a categorical level as a string: strings unchanged, codes like ``3.0``, null if missing."""
    return F.col(name) if is_string_column(df, name) else format_code(name)


def format_level_or_missing(df: DataFrame, name: str) -> Column:
    """Apply ``format_level`` and fill missing values with the string ``nan``."""
    return F.coalesce(format_level(df, name), F.lit(MISSING_TEXT))


def cross_categories(
    df: DataFrame, names: Sequence[str], separator: str = "_"
) -> Column:
    """Build a feature cross of categorical columns, with levels like ``1.0_nan``. The result is never null."""
    return F.concat_ws(
        separator, *(format_level_or_missing(df, name) for name in names)
    )


def positive_log1p(name: str) -> Column:
    """Return ``ln(1 + x)`` for positive values, and 0 for zero, negative or missing values."""
    return F.log1p(F.greatest(number(name), F.lit(0.0)))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def uniform_draw(key: str, salt: str, seed: int) -> Column:
    """Hash the key to a uniform value in [0, 1) that is stable across retries and repartitioning.

    Different salts produce independent values.
    """
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string to avoid sending each element to Spark separately."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
