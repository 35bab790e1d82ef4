"""Deterministic holdout splits and folds, based on each row's key and the seed, not on row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import uniform_draw
from riskloom.operators.ordering import GroupWindows
from riskloom.runtime import checkpoint_to_parquet
from riskloom.schema import LABEL, ROW_ID

SPLIT = "side"
FIT = "fit"
HOLDOUT = "holdout"
FOLD = "fold"

_MAX_TOTAL_FOLDS = 500


def with_holdout_split(
    df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = ROW_ID
) -> DataFrame:
    """Add a ``side`` column: ``holdout`` for a random fraction of the keys, otherwise ``fit``.

    Pass the borrower column as ``key`` to keep each borrower's records in the same split.
    """
    is_holdout = uniform_draw(key, HOLDOUT, seed) < fraction
    return df.withColumn(SPLIT, F.when(is_holdout, HOLDOUT).otherwise(FIT))


def with_stratified_fold(
    df: DataFrame, folds: int = 5, seed: int = 42, strata: Sequence[str] = (LABEL,)
) -> DataFrame:
    """Add a random ``fold`` column. Within each stratum, fold sizes differ by at most one row.

    Only the id hashes are sorted, to find the fold boundaries. Rows are then compared with those
    few boundaries, which avoids shuffling them. Strata must be low-cardinality, like class labels.
    """
    stratum = F.xxhash64(*strata, *(F.col(name).isNull() for name in strata))
    id_hash = F.xxhash64(F.lit(f"{FOLD}:{seed}"), ROW_ID)
    hashes_df = checkpoint_to_parquet(
        df.select(stratum.alias("stratum"), id_hash.alias("draw"))
    )
    windows = GroupWindows(
        hashes_df, ["stratum"], ["draw"], {"place": F.lit(1)}, {"size": F.lit(1)}
    )
    assigned_df = windows.attach(hashes_df).withColumn(
        FOLD, F.expr(f"int((place - 1) * {folds} DIV size)")
    )
    boundaries = (
        assigned_df.groupBy("stratum", FOLD).min("draw").take(_MAX_TOTAL_FOLDS + 1)
    )
    if len(boundaries) > _MAX_TOTAL_FOLDS:
        raise ValueError(
            f"There are over {_MAX_TOTAL_FOLDS} folds in all strata; use random_fold"
        )
    candidate_folds = (
        F.when((stratum == key) & (id_hash >= start), fold)
        for key, fold, start in boundaries
        if fold
    )
    return df.withColumn(FOLD, F.array_max(F.array(F.lit(0), *candidate_folds)))


def modulo_fold(folds: int = 5) -> Column:
    """Assign folds as ``row_id`` modulo ``folds``, so that other systems can reproduce them."""
    return F.pmod(ROW_ID, F.lit(folds)).cast("int")


def random_fold(salt: str, folds: int = 5, seed: int = 42) -> Column:
    """Assign each row an independent random fold. Needs no shuffle, but sizes are only roughly equal."""
    return F.floor(uniform_draw(ROW_ID, salt, seed) * folds).cast("int")
