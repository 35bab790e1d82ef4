"""Map categorical levels to values using inline literals or a lookup join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import (
    array_literal,
    is_string_column,
    format_level,
    number,
)
from riskloom.operators.reshape import COLUMN, LEVEL
from riskloom.operators.skew import lookup_join

# Maximum levels per column to inline in the query plan; larger mappings are joined.
MAX_INLINE_LEVELS = 512
# Maximum levels per column to collect to the driver; larger mappings cannot be listed.
MAX_LISTED_LEVELS = 10_000


class LevelMap:
    """A materialised lookup table with one ``value`` per ``column_name`` and ``level_text``."""

    def __init__(self, lookup_df: DataFrame, value: str):
        self._table = lookup_df.select(COLUMN, LEVEL, F.col(value).alias("_value"))
        self._too_many = {}
        collected_rows = self._table.take(MAX_LISTED_LEVELS + 1)
        if len(collected_rows) > MAX_LISTED_LEVELS:
            cardinality_df = self._table.groupBy(COLUMN).count()
            self._too_many = dict(
                cardinality_df.filter(F.col("count") > MAX_LISTED_LEVELS).collect()
            )
            collected_rows = self._table.filter(
                ~F.col(COLUMN).isin(*self._too_many)
            ).collect()
        self._listed = {}
        for column, level, level_value in collected_rows:
            self._listed.setdefault(column, {})[level] = level_value

    def size(self, column: str) -> int:
        """Return the number of levels in the column."""
        return self._too_many.get(column) or len(self.values(column))

    def require_listed(self, column: str) -> None:
        """Raise ``ValueError`` if the column has too many levels to collect to the driver."""
        if column in self._too_many:
            raise ValueError(
                f"{column} has over {MAX_LISTED_LEVELS} levels; give it codes instead"
            )

    def values(self, column: str) -> dict:
        """Return the column's level-to-value mapping."""
        self.require_listed(column)
        return self._listed.get(column, {})

    def attach(self, df: DataFrame, source_columns: Mapping[str, str]) -> DataFrame:
        """Add each output column by looking up its source column's level; null if unmatched."""
        inline_exprs = {}
        for name, column in source_columns.items():
            if self.size(column) <= MAX_INLINE_LEVELS:
                inline_exprs[name] = self._inline(df, column)
            else:
                lookup_df = (
                    self._table.filter(F.col(COLUMN) == column)
                    .drop(COLUMN)
                    .toDF("_level", name)
                )
                keyed_df = df.withColumn("_level", format_level(df, column))
                df = lookup_join(keyed_df, lookup_df, ["_level"]).drop("_level")
        return df.withColumns(inline_exprs)

    def _inline(self, df: DataFrame, column: str) -> Column:
        """Build a lookup expression from array literals.

        Numeric codes are compared as numbers, which is much cheaper than formatting them as strings.
        """
        value_by_level = dict(self.values(column))
        null_level_value = value_by_level.pop(None, None)
        value_type = self._table.schema["_value"].dataType.simpleString()
        values = array_literal(
            [null_level_value, None, *value_by_level.values()], value_type
        )
        level = F.col(column)
        levels = array_literal(list(value_by_level), "string")
        if not is_string_column(df, column):
            level = number(column)
            levels = levels.cast("array<double>")
        return values[F.coalesce(F.array_position(levels, level) + 1, F.lit(0))]
