"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import quoted

DOC_ID = "doc_id"
TEXT = "text"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def select_texts(
    docs: DataFrame, id_col: str = DOC_ID, text_col: str = TEXT
) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        column(id_col).alias(DOC_ID), text_or_empty(text_col).alias(TEXT)
    )


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with any column of ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not reuse subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    Uses log n passes, doubling the stride each time, because growing an array element by element is
    quadratic in Spark.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)
