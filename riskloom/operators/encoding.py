"""Encode loan columns as model features, using a vocabulary that is fitted once and reused."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import (
    MISSING_TEXT,
    array_literal,
    format_level_or_missing,
    flag,
    number,
    positive_log1p,
    quoted,
    value_sql,
)
from riskloom.operators.level_map import LevelMap
from riskloom.operators.ordering import with_row_number
from riskloom.operators.reshape import COLUMN, LEVEL, NUMBER, TEXT, count_levels
from riskloom.runtime import checkpoint, empty_dataframe, checkpoint_to_parquet
from riskloom.schema import LABEL, require_columns


@dataclass(frozen=True)
class FeatureRoles:
    """Input columns grouped by how they are encoded.

    ``one_hot`` columns become one binary indicator per level, ``ordinal`` columns become level codes
    and ``categorical`` columns become nominal strings. ``log`` columns are log-transformed, and
    ``numeric`` columns are cast to double.
    """

    one_hot: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    log: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    target: str = LABEL

    @classmethod
    def from_dict(cls, roles: dict) -> Self:
        """Build an instance from ``dataclasses.asdict`` output, including after a JSON round trip."""
        return cls(
            **{role: v if role == "target" else tuple(v) for role, v in roles.items()}
        )

    @property
    def categories(self) -> tuple[str, ...]:
        """The columns whose levels must be learned."""
        return tuple(dict.fromkeys((*self.one_hot, *self.ordinal, *self.categorical)))

    @property
    def inputs(self) -> tuple[str, ...]:
        """All columns that have a feature role."""
        return tuple(dict.fromkeys((*self.categories, *self.log, *self.numeric)))


def learn_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's levels: numbers by value, text by code point, nulls last."""
    if not columns:
        schema = f"{COLUMN} string, level_code bigint, {LEVEL} string, n_rows bigint"
        return empty_dataframe(df.sparkSession, schema)
    sort_keys = [F.col(LEVEL).isNull(), NUMBER, TEXT]
    ranked_df = with_row_number(
        checkpoint(count_levels(df, columns)), "place", sort_keys, by=[COLUMN]
    )
    return ranked_df.select(
        COLUMN, (F.col("place") - 1).alias("level_code"), LEVEL, "n_rows"
    )


class Vocabulary(LevelMap):
    """A level-to-code lookup backed by materialised ``learn_levels`` output. Excludes the null level."""

    def __init__(self, levels: DataFrame):
        super().__init__(levels.filter(F.col(LEVEL).isNotNull()), "level_code")
        self.table = levels

    def levels(self, column: str) -> list[str]:
        """Return a column's levels as strings, sorted by code."""
        codes = self.values(column)
        return sorted(codes, key=codes.get)

    def with_codes(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add level codes as ``<column>_code``. With k levels, missing values get k and unseen get k + 1."""
        source_cols = {f"{column}_code": column for column in columns}
        code_exprs = {
            name: F.expr(
                f"coalesce({quoted(name)}, "
                f"{self.size(column)} + int({value_sql(df, column)} IS NOT NULL))"
            )
            for name, column in source_cols.items()
        }
        return self.attach(df, source_cols).withColumns(code_exprs)


class Indicator(NamedTuple):
    """The indicator for one level of a one-hot encoded column.

    ``name`` contains the raw level, e.g. ``contract_currency_40.0``. Spark column names are
    case-insensitive and treat dots as field access, so the data uses the sanitised name in ``column``.
    """

    name: str
    column: str
    source: str
    code: int


@dataclass(frozen=True)
class Encoder:
    """Encodes any input DataFrame to the same feature columns in the same order.

    Fails on construction if a one-hot or categorical column has too many levels to enumerate.
    """

    roles: FeatureRoles
    vocabulary: Vocabulary
    drop_first: bool = False

    def __post_init__(self):
        for column in (*self.roles.one_hot, *self.roles.categorical):
            self.vocabulary.require_listed(column)

    @classmethod
    def learn(
        cls, df: DataFrame, roles: FeatureRoles, drop_first: bool = False
    ) -> Self:
        """Fit an encoder on the levels in ``df``, for use within the current run."""
        return cls(
            roles,
            Vocabulary(checkpoint_to_parquet(learn_levels(df, roles.categories))),
            drop_first,
        )

    @cached_property
    def indicators(self) -> list[Indicator]:
        """All indicators in column order, omitting each column's first level if ``drop_first`` is set."""
        return [
            Indicator(
                f"{source}_{level}",
                f"{source}_{code}_{_sanitise_level_name(level)}",
                source,
                code,
            )
            for source in self.roles.one_hot
            for code, level in enumerate(self.vocabulary.levels(source))
            if code > 0 or not self.drop_first
        ]

    @property
    def value_features(self) -> list[str]:
        """The feature columns other than indicators."""
        code_cols = [f"{column}_code" for column in self.roles.ordinal]
        log_cols = [f"log_{column}" for column in self.roles.log]
        return [*code_cols, *self.roles.categorical, *log_cols, *self.roles.numeric]

    @property
    def features(self) -> list[str]:
        """All feature columns, with indicators last."""
        return self.value_features + [indicator.column for indicator in self.indicators]

    @property
    def feature_names(self) -> dict[str, str]:
        """A mapping from feature column to display name. Indicator display names contain the raw level."""
        display_names = {
            indicator.column: indicator.name for indicator in self.indicators
        }
        return {column: display_names.get(column, column) for column in self.features}

    def encode(self, df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
        """Return the ``keep`` columns, then the features. Missing and unseen levels get all-zero indicators."""
        roles = self.roles
        require_columns(df, roles.inputs)
        return self.vocabulary.with_codes(df, [*roles.one_hot, *roles.ordinal]).select(
            *keep,
            *(f"{column}_code" for column in roles.ordinal),
            *(self._unordered(df, column) for column in roles.categorical),
            *(positive_log1p(column).alias(f"log_{column}") for column in roles.log),
            *(number(column).alias(column) for column in roles.numeric),
            *self._indicator_columns,
        )

    def unseen_count(self) -> Column:
        """Count the unseen one-hot and ordinal values per row. Pass this to ``encode`` in ``keep``."""
        unseen_flags = (
            flag(F.col(f"{column}_code") > self.vocabulary.size(column))
            for column in dict.fromkeys((*self.roles.one_hot, *self.roles.ordinal))
        )
        return sum(unseen_flags, F.lit(0))

    def indicator_summary(self) -> list[Column]:
        """Build ``n_indicators`` and ``hot`` (pipe-delimited active indicator names) for encoded rows."""
        active_names = []
        for _, source_indicators in groupby(
            self.indicators, key=lambda indicator: indicator.source
        ):
            names, columns, _, _ = zip(*source_indicators)
            position = F.expr(
                f"int(array_position(array({', '.join(map(quoted, columns))}), 1))"
            )
            active_names.append(F.get(array_literal(names, "string"), position - 1))
        joined_names = F.array_join(F.sort_array(F.array(*active_names)), "|")
        return [
            F.lit(len(self.indicators)).alias("n_indicators"),
            joined_names.alias("hot"),
        ]

    @cached_property
    def _indicator_columns(self) -> list[Column]:
        return [
            F.expr(f"int({quoted(source + '_code')} = {code}) AS {quoted(column)}")
            for _, column, source, code in self.indicators
        ]

    def _unordered(self, df: DataFrame, column: str) -> Column:
        """Format the column as a string and attach MLlib nominal attribute metadata."""
        levels = list(dict.fromkeys([*self.vocabulary.levels(column), MISSING_TEXT]))
        attribute = {"type": "nominal", "ord": False, "vals": levels}
        return format_level_or_missing(df, column).alias(
            column, metadata={"ml_attr": attribute}
        )


def _sanitise_level_name(level: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", level.lower())
