"""Global feature importance and per-record SHAP attributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskloom.functions.values import array_literal, is_string_column, number_sql
from riskloom.operators.ordering import get_top_k
from riskloom.runtime import repartition_if_small
from riskloom.schema import ROW_ID, require_columns
from riskloom.trees.ensemble import LEAF, MARGIN, Ensemble


def split_importance(nodes: DataFrame) -> DataFrame:
    """Compute split count, mean gain, normalized gain, and ranks by gain and split count per model and feature."""
    model_window = W.partitionBy("model_name")
    return (
        nodes.filter(F.col("node_kind") != LEAF)
        .groupBy("model_name", "feature")
        .agg(F.count("*").alias("n_splits"), F.avg("gain").alias("mean_gain"))
        .withColumns(
            {
                "importance": F.try_divide(
                    "mean_gain", F.sum("mean_gain").over(model_window)
                ),
                "gain_rank": F.row_number().over(
                    model_window.orderBy(F.desc("mean_gain"), "feature")
                ),
                "split_rank": F.row_number().over(
                    model_window.orderBy(F.desc("n_splits"), "feature")
                ),
            }
        )
    )


def compute_shap_values(
    df: DataFrame,
    model: Ensemble,
    features: Sequence[str] | Mapping[str, str] = (),
    id_columns: Sequence[str] = (ROW_ID,),
    with_values: bool = False,
) -> DataFrame:
    """Return one row per record and feature, with the exact SHAP value as ``contribution``.

    The value of a feature subset is the expected margin when splits on those features follow the record
    and all other splits take the cover-weighted mean of their children (Lundberg, Erion and Lee, 2018).
    A record's contributions and ``base_value`` sum to its margin.

    Args:
        features: Columns to include in addition to those the model splits on; they contribute 0. A mapping
            also sets each column's display name.
        id_columns: The columns that identify a record.
        with_values: Add the record's ``margin`` and ``feature_value``, which is null for string columns.
    """
    aliases = features if isinstance(features, Mapping) else {}
    columns = list(dict.fromkeys([*model.features, *features]))
    require_columns(df, model.features, "input of the model")
    inputs = repartition_if_small(
        df.select(*id_columns, *(columns if with_values else model.features))
    )
    record_columns = {"shares": model.contributions(inputs)}
    output_columns = [
        F.coalesce(F.get("shares", "place"), F.lit(0.0)).alias("contribution"),
        F.lit(model.base_value).alias("base_value"),
    ]
    if with_values:
        values_sql = ", ".join(
            "double(NULL)" if is_string_column(df, name) else number_sql(name)
            for name in columns
        )
        record_columns |= {
            "values": F.expr(f"array({values_sql})"),
            MARGIN: model.margin(inputs),
        }
        output_columns = [
            F.get("values", "place").alias("feature_value"),
            *output_columns,
            MARGIN,
        ]
    display_names = array_literal(
        [aliases.get(name, name) for name in columns], "string"
    )
    return (
        inputs.withColumns(record_columns)
        .select(
            *id_columns,
            *record_columns,
            F.posexplode(display_names).alias("place", "feature"),
        )
        .select(*id_columns, "feature", *output_columns)
    )


def mean_abs_attributions(attributions: DataFrame) -> DataFrame:
    """Compute each feature's mean absolute contribution."""
    mean_abs = F.avg(F.abs("contribution")).alias("mean_abs_contribution")
    return attributions.groupBy("feature").agg(mean_abs)


def rank_features(importances: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` rows of a ``mean_abs_attributions`` result, with their rank as ``feature_rank``."""
    return get_top_k(
        importances, "feature_rank", [F.desc("mean_abs_contribution"), "feature"], top_k
    )
