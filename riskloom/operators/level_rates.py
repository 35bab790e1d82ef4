"""Target encoding with a smoothed default rate per level: ``(defaults + prior) / (rows + 1)``.

The prior is the overall default rate, which is also the fallback for unseen levels.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.level_map import LevelMap
from riskloom.operators.reshape import COLUMN, LEVEL, count_levels
from riskloom.operators.splits import FOLD
from riskloom.runtime import checkpoint_to_parquet
from riskloom.schema import LABEL


@dataclass(frozen=True)
class LevelRates:
    """Target encoder with an overall ``rate`` and out-of-fold ``fold_rates`` per column and level."""

    table: DataFrame
    columns: Sequence[str]
    prior: float

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str], folds: int = 5) -> Self:
        """Fit on labelled rows with a ``fold`` below ``folds``. Missing values form their own level."""
        row_filters = [F.lit(True), *(F.col(FOLD) != fold for fold in range(folds))]
        means = df.agg(
            *(F.avg(F.when(row_filter, F.col(LABEL))) for row_filter in row_filters)
        ).first()
        priors = [mean or 0.0 for mean in means]
        overall_rate, *out_of_fold_rates = map(_smoothed_rate, row_filters, priors)
        rates_df = (
            count_levels(df, columns, LABEL, by=[FOLD])
            .groupBy(COLUMN, LEVEL)
            .agg(
                overall_rate.alias("rate"),
                F.array(*out_of_fold_rates).alias("fold_rates"),
            )
        )
        return cls(checkpoint_to_parquet(rates_df), tuple(columns), priors[0])

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Encode training rows using rates computed only from the other folds."""
        return self._replaced(df, "fold_rates", lambda rates: rates[F.col(FOLD)])

    def apply(self, df: DataFrame) -> DataFrame:
        """Encode rows outside the training set using rates computed from all folds."""
        return self._replaced(
            df, "rate", lambda rate: F.coalesce(rate, F.lit(self.prior))
        )

    def _replaced(
        self, df: DataFrame, rate_column: str, select_rate: Callable[[Column], Column]
    ) -> DataFrame:
        source_columns = {f"_{column}_{rate_column}": column for column in self.columns}
        rates = {
            column: select_rate(F.col(name)) for name, column in source_columns.items()
        }
        return (
            LevelMap(self.table, rate_column)
            .attach(df, source_columns)
            .withColumns(rates)
            .drop(*source_columns)
        )


def _smoothed_rate(part: Column, prior: float) -> Column:
    n_defaults, n_rows = (
        F.sum(F.when(part, F.col(name)).otherwise(0))
        for name in ("n_defaults", "n_rows")
    )
    return (n_defaults + prior) / (n_rows + 1)
